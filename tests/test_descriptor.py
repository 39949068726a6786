"""A data product run from descriptor files that differ only in what they declare."""

from __future__ import annotations

import copy
import json

import pytest

from lakekit.operators.quality import ContractError
from lakekit.plans.data_product import RUN_DATE, RUN_NOW
from lakekit.plans.descriptor import data_product_from_descriptor
from lakekit.sources.history import HistoryError, TableHistory


def port(side: str, table: str, declared: dict) -> list[dict]:
    return [{side: {"api": {"definition": {"schema": {"databaseName": table, "tables": [declared]}}}}}]


DESCRIPTOR = {
    "interfaceComponents": {
        "inputPorts": port("expectations", "trips", {"Tip_amount": {"type": "number", "quality": [{"rule": "null", "mustBeEqualTo": "0"}]}, "gone": {"type": "string"}}),
        "outputPorts": port(
            "promises",
            "stats",
            {
                "quality": [{"rule": "freshness", "mustBeLessThan": "1", "unit": "day"}],
                "properties": {"tripDate": {"type": "string", "quality": [{"rule": "duplicateCount", "mustBeEqualTo": "0"}]}, "avgTip": {"type": "number"}},
            },
        ),
    }
}


def run(spark, sf, root, descriptor, trip_date=RUN_DATE):
    path = f"{root}/descriptor.json"
    with open(path, "w", encoding="utf-8") as file:
        json.dump(descriptor, file)
    return [tuple(r) for r in data_product_from_descriptor(spark, sf, path, trip_date, RUN_NOW, root=f"{root}/product").collect()]


def test_every_declared_check_is_reported_and_promises_gate_the_output(spark, sf, scratch_dir):
    nulls = spark.read.parquet(f"{sf}/yellow_trips.parquet").where("Tip_amount is null").count()
    inputs = [("input", "trips", "Tip_amount", "type", "number", "double", True), ("input", "trips", "Tip_amount", "null", "0", str(nulls), nulls == 0), ("input", "trips", "gone", "type", "string", None, False)]
    outputs = [("output", "stats", "tripDate", "type", "string", "string", True), ("output", "stats", "tripDate", "duplicateCount", "0", "0", True), ("output", "stats", "avgTip", "type", "number", "double", True)]
    stale = run(spark, sf, scratch_dir, DESCRIPTOR, "29/03/2024")
    assert stale == [*inputs, ("output", "stats", None, "freshness", "1", "2024-03-29", False), *outputs]
    history = TableHistory(spark, f"{scratch_dir}/product")
    failed = history.audit_history("stats").first()
    assert failed["status"] == "failed" and history.staged("stats", history.log()[0]["load_id"]).count() == failed["row_count"]
    assert history.read("stats").count() == 0

    assert all(row[-1] for row in run(spark, sf, scratch_dir, DESCRIPTOR) if row[0] == "output")
    assert TableHistory(spark, f"{scratch_dir}/product").read("stats").count() > 0


def test_an_unknown_rule_stops_the_job(spark, sf, scratch_dir):
    other = copy.deepcopy(DESCRIPTOR)
    table = other["interfaceComponents"]["outputPorts"][0]["promises"]["api"]["definition"]["schema"]["tables"][0]
    table["properties"]["avgTip"]["quality"] = [{"rule": "looksNice", "mustBeEqualTo": "1"}]
    with pytest.raises(ContractError):
        run(spark, sf, scratch_dir, other)
    with pytest.raises(HistoryError):
        TableHistory(spark, f"{scratch_dir}/product").read("stats")
