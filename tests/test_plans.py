"""Physical plans: filters reach the scan, columns are pruned, dimensions broadcast, Python stays out."""

from __future__ import annotations

import contextlib
import io

from lakekit.plans import commerce, trips


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    return out.getvalue()


def test_window_filter_and_projection_reach_the_scan(spark, sf):
    plan = _plan(trips.trip_window_scan(spark, sf))
    for pushed in ("GreaterThanOrEqual(pickup_datetime,2023-01-01 05:00:00", "LessThan(pickup_datetime,2023-02-01 05:00:00", "GreaterThan(tips,0.0)"):
        assert pushed in plan
    assert "ReadSchema: struct<pickup_datetime:timestamp,PULocationID:bigint,trip_miles:double,base_passenger_fare:double,tips:double>" in plan


def test_zone_dimension_is_broadcast(spark, sf):
    plan = _plan(trips.normalized_trips(spark, sf))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_full_join_after_cleaning_plans_as_broadcast_left_join(spark, sf):
    plan = _plan(trips.zone_median_log_distance(spark, sf))
    assert "BroadcastHashJoin" in plan and "FullOuter" not in plan


def test_funnel_reduces_before_every_shuffle(spark, sf):
    plan = _plan(commerce.funnel_metrics(commerce.clean_events(spark.read.parquet(f"{sf}/shop_events.parquet"))))
    assert plan.count("Exchange hashpartitioning(event_hour") == 3
    assert "RoundRobinPartitioning" not in plan
    first_exchange = plan.rindex("Exchange hashpartitioning(event_hour")
    assert "HashAggregate(keys=[event_hour" in plan[first_exchange:]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
