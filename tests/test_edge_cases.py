"""Small hand-built inputs for the traps of each operator: library defaults, nulls, NaN, ties."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions import minutes_between, parse_event_time, parse_yes_no, price_range
from lakekit.operators.model_calls import RateLimited, map_calls
from lakekit.operators.quality import (
    ContractError,
    QualityGateError,
    audit_contract,
    condition,
    expect_fresh,
    no_nulls,
    quality_gate,
    run_checks,
)
from lakekit.operators.regression import standardize
from lakekit.operators.relational import enrich_with_zones
from lakekit.plans.commerce import clean_events, daily_kpis_of, funnel_metrics, kpi_deltas_of
from lakekit.plans.data_product import AMOUNT_STATS_CONTRACT
from lakekit.plans.matching import ingest_csv
from lakekit.plans.trips import clean_trips

UTC = timezone.utc


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def test_minutes_between_counts_boundaries(spark):
    df = spark.createDataFrame(
        [(ts("2023-01-01 10:00:59"), ts("2023-01-01 10:01:01")), (ts("2023-01-01 10:01:01"), ts("2023-01-01 10:00:59")), (ts("2023-01-01 10:00:00"), None)],
        "a timestamp, b timestamp",
    )
    assert [r[0] for r in df.select(minutes_between("a", "b")).collect()] == [1, -1, None]


def test_price_range_rounds_up_to_power_of_ten(spark):
    df = spark.createDataFrame([(0.05,), (0.5,), (1.0,), (100.0,), (100.01,), (0.005,), (None,), (float("nan"),), (0.0,)], "p double")
    got = [r[0] for r in df.select(price_range("p")).collect()]
    assert got == ["0.1", "1", "1", "100", "1000", "0.01", None, None, None]


def test_yes_no_parsing(spark):
    # Replies made up for the test.
    df = spark.createDataFrame([("Yes, they are.",), ("NO.",), ("maybe",), ("",), ("  yes\n",), (None,)], "r string")
    assert [r[0] for r in df.select(parse_yes_no("r")).collect()] == [True, False, False, False, True, None]


def test_clean_trips_keeps_only_plausible_miles(spark):
    rows = [(ts("2023-01-05 00:00:00"), m) for m in (0.0, 0.01, 199.99, 200.0, None, float("nan"))]
    rows.append((ts("2021-06-01 00:00:00"), 5.0))
    df = spark.createDataFrame(rows, "pickup_datetime timestamp, trip_miles double")
    assert sorted(r[0] for r in clean_trips(df).select("trip_miles").collect()) == [0.01, 199.99]


def test_unknown_zone_kept_by_left_join_and_null_group(spark):
    trips = spark.createDataFrame([(1, 5.0), (999, 7.0)], "PULocationID bigint, trip_miles double")
    zones = spark.createDataFrame([(1, "B", "Z", "S"), (2, "B", "Y", "S")], "LocationID bigint, Borough string, Zone string, service_zone string")
    joined = enrich_with_zones(trips, zones).collect()
    assert len(joined) == 2
    assert {r["PULocationID"]: r["Zone"] for r in joined} == {1: "Z", 999: None}


def test_event_time_parsing_rejects_impossible_times(spark):
    df = spark.createDataFrame([("2023-11-05 08:10:48 UTC",), ("",), ("2023-11-31 25:61:00 UTC",), (None,)], "event_time string")
    got = [r[0] for r in df.select(parse_event_time("event_time")).collect()]
    assert got[0] == datetime(2023, 11, 5, 8, 10, 48) and got[1:] == [None, None, None]


def _events(spark, rows):
    return spark.createDataFrame(
        rows, "event_time string, event_type string, product_id bigint, category_code string, brand string, price double, user_id bigint, user_session string"
    )


def test_orders_count_sessions_buying_any_brand_in_the_hour(spark):
    # One session views brand A and buys brand B in the same hour; another only views A.
    rows = [
        ("2023-11-01 10:00:00 UTC", "view", 1, None, "A", 5.0, 1, "s1"),
        ("2023-11-01 10:05:00 UTC", "purchase", 2, None, "B", 7.5, 1, "s1"),
        ("2023-11-01 10:06:00 UTC", "view", 1, None, "A", 5.0, 2, "s2"),
        ("2023-11-01 11:06:00 UTC", "view", 1, None, "A", 5.0, 2, "s1"),
    ]
    funnel = funnel_metrics(clean_events(_events(spark, rows)))
    by = {(r["event_hour"].hour, r["brand"]): r for r in funnel.collect()}
    assert by[(10, "A")]["orders"] == 1 and by[(10, "B")]["orders"] == 1
    assert by[(10, "A")]["unique_sessions"] == 2 and by[(10, "A")]["views"] == 2
    assert by[(11, "A")]["orders"] == 0
    assert by[(10, "B")]["revenue"] == 7.5 and by[(10, "A")]["revenue"] == 0.0
    daily = daily_kpis_of(funnel).first()
    assert daily["total_orders"] == 2


def test_deltas_are_null_without_previous_or_zero_previous(spark):
    hourly = spark.createDataFrame(
        [(ts("2023-11-01 10:00:00"), 0.0, 0, 0, None), (ts("2023-11-01 12:00:00"), 10.0, 4, 2, 0.5)],
        "event_hour timestamp, revenue double, total_sessions bigint, orders bigint, click_through_rate double",
    )
    rows = kpi_deltas_of(hourly).orderBy("event_hour").collect()
    assert all(rows[0][c] is None for c in ("revenue_delta", "sessions_delta", "orders_delta", "ctr_delta"))
    assert rows[1]["revenue_delta"] is None and rows[1]["ctr_delta"] is None


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(0.0, 5.0), (1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    out = standardize(df, ["x", "c"]).collect()
    assert math.isclose(out[3]["x"], 1.5 / math.sqrt(1.25), rel_tol=1e-12)
    assert all(r["c"] == 0.0 for r in out)


def test_csv_header_names_and_quoted_newlines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('A B,Title\n1,"first line\nsecond ""quoted"" line"\n2,plain\n')
    rows = ingest_csv(spark, path, os.path.join(scratch_dir, "typed")).orderBy("a_b").collect()
    assert [r["a_b"] for r in rows] == [1, 2]
    assert rows[0]["title"] == 'first line\nsecond "quoted" line'


def test_csv_colliding_names_fail(spark, scratch_dir):
    path = os.path.join(scratch_dir, "clash.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Model No,model_no\n1,2\n")
    with pytest.raises(ValueError):
        ingest_csv(spark, path, os.path.join(scratch_dir, "typed"))


def test_freshness_edges(spark):
    now = "2024-03-31T00:00:00+00:00"
    got = {
        day: expect_fresh(spark, 1, now, literal=day).first()["passed"]
        for day in ("30/03/2024", "31/03/2024", "01/04/2024", "31/02/2024")
    }
    assert got == {"30/03/2024": False, "31/03/2024": True, "01/04/2024": False, "31/02/2024": False}


def test_unknown_contract_rule_raises_before_reporting(spark):
    contract = {"quality": [{"rule": "freshness", "mustBeLessThan": "1"}, {"rule": "rowCount", "mustBeGreaterThan": "0"}]}
    df = spark.createDataFrame([("01/01/2024",)], "tripDate string")
    with pytest.raises(ContractError):
        audit_contract(df, contract, "2024-01-01T12:00:00+00:00", "01/01/2024")


def test_contract_reports_every_rule(spark):
    df = spark.createDataFrame([("01/01/2024",), ("01/01/2024",), (None,)], "tripDate string")
    rows = audit_contract(df, AMOUNT_STATS_CONTRACT, "2024-01-01T12:00:00+00:00", "01/01/2024").orderBy("position").collect()
    assert [(r["rule"], r["observed"], r["passed"]) for r in rows] == [
        ("freshness", "2024-01-01", True),
        ("duplicateCount", "1", False),
        ("null", "1", False),
    ]


def test_conditions_treat_nan_and_null_as_violations(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (-1.0,)], "x double")
    assert run_checks(df, [condition("x > 0")]).first()["observed"] == "3"


def test_quality_gate_stops_or_reports(spark):
    df = spark.createDataFrame([(None,), (1,)], "x int")
    report = run_checks(df, [no_nulls("x")])
    assert quality_gate(report, "report").first()["passed"] is False
    with pytest.raises(QualityGateError):
        quality_gate(report, "stop")


def test_model_calls_keep_rows_aligned_with_retries_and_errors(spark):
    attempts = {}

    def flaky(value):
        # Replies come back out of order in time; one value is rate limited once, one always fails.
        import random
        import time

        time.sleep(random.random() / 200)
        if value == 3 and attempts.setdefault(3, 0) < 1:
            attempts[3] += 1
            raise RateLimited("slow down")
        if value == 5:
            raise RuntimeError("hard failure")
        return f"reply-{value}"

    df = spark.range(20).select(F.col("id").cast("int").alias("v")).repartition(1)
    out = map_calls(df, flaky, "v", "reply", T.StringType(), workers=8, base_wait=0.01).collect()
    by = {r["v"]: r for r in out}
    assert all(by[v]["reply"] == f"reply-{v}" for v in by if v != 5)
    assert by[5]["reply"] is None and "hard failure" in by[5]["error"]
    assert by[3]["error"] is None


def test_batched_calls_reject_wrong_length_replies(spark):
    df = spark.range(5).select(F.col("id").cast("string").alias("t"))
    out = map_calls(df, lambda batch: batch[:-1], "t", "r", T.StringType(), batched=True).collect()
    assert all(r["r"] is None and r["error"] for r in out)


def test_binary_files_round_trip_into_the_manifest(spark, scratch_dir):
    from lakekit.plans.filings import documents_to_text, manifest_columns
    from lakekit.sources.files import binary_files

    # Made-up report files for the test.
    os.makedirs(os.path.join(scratch_dir, "drop_1"))
    texts = {
        "2023 Q2 ABCD.pdf": "# A\n| Net income | Q2 2023 | 1,000 |\nForward-Looking Statements\nlater",
        "2022 Q1 abcd.pdf": "Forward-Looking Statements only",
        "2021 Q3 abcd.pdf": "",
    }
    for name, text in texts.items():
        with open(os.path.join(scratch_dir, "drop_1", name), "w", encoding="utf-8") as f:
            f.write(text)
    with open(os.path.join(scratch_dir, "drop_1", "notes.txt"), "w") as f:
        f.write("not a report")
    companies = spark.createDataFrame([("abcd", "Abcd Corp.")], "ticker string, company string")
    files = binary_files(spark, scratch_dir, "*.pdf")
    docs = manifest_columns(files, companies)
    rows = {r["stem"]: r for r in documents_to_text(docs, lambda b: bytes(b).decode("utf-8")).collect()}
    assert set(rows) == {"2023_q2_abcd", "2022_q1_abcd", "2021_q3_abcd"}
    assert rows["2021_q3_abcd"]["markdown_text"] == "" and rows["2021_q3_abcd"]["error"] is None
    assert [(r["length"], bytes(r["content"])) for r in files.where("length = 0").collect()] == [(0, b"")]
    assert rows["2023_q2_abcd"]["markdown_text"] == "# A\n| Net income | Q2 2023 | 1,000 |\n"
    assert rows["2022_q1_abcd"]["markdown_text"] == "" and rows["2022_q1_abcd"]["year"] == 2022
    assert binary_files(spark, scratch_dir, "*.pdf", content=False).columns == ["path", "modificationTime", "length"]


def test_trip_table_profile_counts_window_rows(spark, sf):
    from lakekit.plans import trips
    from tests.sql_check import duck

    row = trips.trip_table_profile(spark, sf).first()
    assert row["row_count"] == duck(sf).execute(trips.TRIP_TABLE_PROFILE_ROWS_SQL).fetchone()[0]
    assert row["size_gib"] >= 0
    empty = trips.trip_table_profile(spark, sf, "2030-01-01T00:00:00Z", "2030-02-01T00:00:00Z").first()
    assert (empty["row_count"], empty["size_gib"]) == (0, 0.0)
