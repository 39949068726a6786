"""Run a data product from its descriptor, a JSON file that names its tables, columns and rules.

Input ports state what the product expects of the tables it reads, output
ports what it promises about those it publishes. Every declared type and rule
becomes one row of a report. What an input breaks is only reported; an output
is published only when it keeps all its promises, and stays readable for
inspection when it does not.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakekit.operators.quality import ContractError, expect_fresh, expect_schema, no_nulls, run_checks, unique
from lakekit.plans.data_product import RUN_DATE, RUN_NOW, daily_amount_stats
from lakekit.session import run_scope
from lakekit.sources.history import TableHistory
from lakekit.sources.tables import read_table

#: Where each kind of port keeps the description of its tables.
PORTS = {"input": ("inputPorts", "expectations"), "output": ("outputPorts", "promises")}
#: Rules on a column, and the check that counts what breaks them.
COLUMN_RULES = {"duplicateCount": unique, "null": no_nulls}
REPORT = "port string, table_name string, column string, rule string, expected string, observed string, passed boolean"


@dataclass(frozen=True)
class Declared:
    """One declared type or rule; a rule without a column holds for the whole table."""

    port: str
    table: str
    column: str | None
    rule: str
    expected: str


def read_descriptor(spark: SparkSession, path: str) -> dict:
    """The descriptor at ``path``, in any store that Spark reads."""
    return json.loads(spark.read.text(path, wholetext=True).first()["value"])


def declared_checks(descriptor: dict) -> list[Declared]:
    """Every type and rule in the order of the file. A rule of an unknown kind, or without its bound, raises."""
    found = []

    def add(port: str, table: str, column: str | None, rule: dict) -> None:
        kind = rule.get("rule")
        bound = "mustBeLessThan" if kind == "freshness" else "mustBeEqualTo"
        if (kind not in COLUMN_RULES if column else kind != "freshness") or not str(rule.get(bound, "")).isdigit():
            raise ContractError(f"unsupported rule on {table}, column {column}: {rule}")
        found.append(Declared(port, table, column, kind, str(rule[bound])))

    for port, (ports, side) in PORTS.items():
        for described in descriptor["interfaceComponents"].get(ports, []):
            schema = described[side]["api"]["definition"]["schema"]
            for table in schema["tables"]:
                for rule in table.get("quality", []):
                    add(port, schema["databaseName"], None, rule)
                columns = table["properties"] if "properties" in table else {c: about for c, about in table.items() if c != "quality"}
                for column, about in columns.items():
                    found.append(Declared(port, schema["databaseName"], column, "type", about["type"]))
                    for rule in about.get("quality", []):
                        add(port, schema["databaseName"], column, rule)
    return found


def check_table(df: DataFrame, checks: list[Declared], run_date: str, now: datetime | str) -> list[tuple]:
    """Report rows of ``checks`` on ``df``. All counts come from one pass over the rows; a missing column breaks its rules."""
    spark = df.sparkSession
    types = {r["column"]: r for r in expect_schema(df, [(c.column, c.expected) for c in checks if c.rule == "type"]).collect()}
    counted = [c for c in checks if c.rule in COLUMN_RULES and c.column in df.columns]
    counts = run_checks(df, [COLUMN_RULES[c.rule](c.column) for c in counted]).collect()
    observed = {(c.column, c.rule): row["observed"] for c, row in zip(counted, counts)}
    rows = []
    for c in checks:
        if c.rule == "type":
            seen, passed = types[c.column]["actual"], types[c.column]["passed"]
        elif c.rule == "freshness":
            seen, passed = expect_fresh(spark, int(c.expected), now, literal=run_date).select("observed", "passed").first()
        else:
            seen = observed.get((c.column, c.rule))
            passed = seen is not None and int(seen) == int(c.expected)
        rows.append((c.port, c.table, c.column, c.rule, c.expected, seen, passed))
    return rows


def run_data_product(
    history: TableHistory,
    descriptor: dict,
    inputs: dict[str, DataFrame],
    compute: Callable[..., DataFrame],
    run_date: str,
    now: datetime | str,
) -> DataFrame:
    """Check the inputs, compute the output from them, and publish it in ``history`` if it keeps its promises.

    ``inputs`` holds a table for each name that the input ports give, and
    ``compute`` takes them in the ports' order. Returns the report.
    """
    checks = declared_checks(descriptor)
    tables = {port: list(dict.fromkeys(c.table for c in checks if c.port == port)) for port in PORTS}
    if len(tables["output"]) != 1 or not set(tables["input"]) <= set(inputs):
        raise ContractError(f"expected one output table and inputs for {tables['input']}, got {tables['output']} and {sorted(inputs)}")
    report = []
    for name in tables["input"]:
        report += check_table(inputs[name], [c for c in checks if (c.port, c.table) == ("input", name)], run_date, now)
    output = tables["output"][0]
    load = history.stage(output, compute(*(inputs[name] for name in tables["input"])), "REPLACE")
    promised = check_table(history.staged(output, load.load_id), [c for c in checks if c.port == "output"], run_date, now)
    history.commit([load], "published" if all(row[-1] for row in promised) else "failed", job_id="data_product")
    return history.spark.createDataFrame(report + promised, REPORT)


def data_product_from_descriptor(
    spark: SparkSession, data_dir: str, descriptor_file: str, trip_date: str = RUN_DATE, now: datetime | str = RUN_NOW, root: str | None = None
) -> DataFrame:
    """Run the daily trip-amount product as its descriptor file declares it, and report every declared check."""
    descriptor = read_descriptor(spark, descriptor_file)
    trips = read_table(spark, data_dir, "yellow_trips")
    inputs = {c.table: trips for c in declared_checks(descriptor) if c.port == "input"}
    history = TableHistory(spark, root or run_scope(spark, "data_product"))
    return run_data_product(history, descriptor, inputs, daily_amount_stats, trip_date, now)
