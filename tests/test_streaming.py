"""Streams of file drops give the batch result after late files, a restart and a replayed batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lakekit.plans.commerce import BRAND_ORDER_METRICS_SQL, HOURLY_BRAND_FUNNEL_SQL, PURCHASE_SESSIONS_SQL
from lakekit.plans.data_product import TRIP_AMOUNT_DATA_PRODUCT_SQL
from lakekit.streaming.clickstream import ClickstreamRefresh, EventIngest
from lakekit.streaming.data_product import AmountStatsRefresh
from tests.sql_check import check


def _write_drops(spark, sf, table, folder, ks, drops=3):
    df = spark.read.parquet(f"{sf}/{table}.parquet")
    total = df.count()
    pos = F.col("_metadata.row_index")
    for k in ks:
        lo, hi = total * k // drops, total * (k + 1) // drops
        df.where((pos >= lo) & (pos < hi)).select(*df.columns).coalesce(1).write.parquet(f"{folder}/drops/d{k}")


def _forget_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))


def test_clickstream_refresh_equals_batch(spark, sf, scratch_dir):
    job = ClickstreamRefresh(spark, f"{scratch_dir}/tables")
    checkpoint = f"{scratch_dir}/checkpoint"
    _write_drops(spark, sf, "shop_events", scratch_dir, [0])
    job.start(f"{scratch_dir}/drops/*", checkpoint).awaitTermination()
    _write_drops(spark, sf, "shop_events", scratch_dir, [1, 2])  # the last drop holds the late rows
    job.start(f"{scratch_dir}/drops/*", checkpoint).awaitTermination()
    _forget_last_commit(checkpoint)
    job.start(f"{scratch_dir}/drops/*", checkpoint).awaitTermination()
    check(job.funnel(), sf, HOURLY_BRAND_FUNNEL_SQL)
    check(job.purchase_sessions(), sf, PURCHASE_SESSIONS_SQL)
    check(job.brand_metrics(), sf, BRAND_ORDER_METRICS_SQL)
    assert job.events().count() == spark.read.parquet(f"{sf}/shop_events.parquet").count()


def test_cleaned_events_have_a_folder_per_day_and_late_ones_count(spark, scratch_dir, monkeypatch):
    from lakekit.streaming import clickstream

    monkeypatch.setattr(clickstream, "ROWS_PER_FILE", 30)
    job = ClickstreamRefresh(spark, f"{scratch_dir}/tables")
    # Events made up for the test: two quiet days of 24 events and a busy one of 96, then a late event.
    event = lambda day, hour, i: (f"2023-11-{day:02d} {hour:02d}:10:00 UTC", "purchase", i, None, "b", 2.0, i, f"s{i}")
    rows = [event(day, hour, i) for day, n in ((1, 1), (2, 4), (3, 1)) for hour in range(24) for i in range(n)]
    for load, drop in enumerate([rows, [event(1, 5, 7)]]):
        job.process_batch(spark.createDataFrame(drop, clickstream.EVENT_SCHEMA), load)
    files = [f.split("ecommerce_clean/")[1].rsplit("/", 1)[0] for f in job.clean().inputFiles()]
    assert {*files} == {*(f"load_id=0/day_key=2023110{d}" for d in (1, 2, 3)), "load_id=1/day_key=20231101"}
    assert len(files) <= 1 + 4 + 1 + 1
    assert [(r["total_orders"], r["total_revenue"]) for r in job.daily_kpis().orderBy("date").collect()] == [(25, 50.0), (96, 192.0), (24, 48.0)]
    assert sorted(r["orders"] for r in job.hourly_kpis().collect()) == [1] * 47 + [2] + [4] * 24
    assert sorted((r["brand"], r["revenue"]) for r in job.brand_daily_funnel().collect()) == [("b", 48.0), ("b", 50.0), ("b", 192.0)]


def test_drop_with_wrong_schema_is_rejected_whole(spark, sf, scratch_dir):
    ingest = EventIngest(spark, f"{scratch_dir}/tables")
    run = lambda: ingest.start(f"{scratch_dir}/drops/*", f"{scratch_dir}/checkpoint").awaitTermination()
    _write_drops(spark, sf, "shop_events", scratch_dir, [0])
    run()
    good_rows = ingest.events().count()
    bad = spark.read.parquet(f"{sf}/shop_events.parquet").limit(5).drop("brand").withColumn("extra", F.lit(1))
    bad.coalesce(1).write.parquet(f"{scratch_dir}/drops/bad")
    run()
    assert ingest.events().count() == good_rows
    _write_drops(spark, sf, "shop_events", scratch_dir, [1])
    run()
    assert ingest.events().count() > good_rows
    assert [r["status"] for r in ingest.loads().orderBy("load_id").collect()] == ["appended", "rejected", "appended"]


def test_amount_stats_stream_publishes_audited_refreshes(spark, sf, scratch_dir):
    job = AmountStatsRefresh(spark, f"{scratch_dir}/tables", "31/03/2024", "2024-03-31T12:00:00+00:00")
    _write_drops(spark, sf, "yellow_trips", scratch_dir, [0, 1, 2])
    job.start(f"{scratch_dir}/drops/*", f"{scratch_dir}/checkpoint").awaitTermination()
    check(job.published(), sf, TRIP_AMOUNT_DATA_PRODUCT_SQL)
    stale = AmountStatsRefresh(spark, f"{scratch_dir}/stale", "01/01/2024", "2024-03-31T12:00:00+00:00")
    stale.start(f"{scratch_dir}/drops/*", f"{scratch_dir}/checkpoint2").awaitTermination()
    assert not os.path.exists(f"{scratch_dir}/stale/amountStatsTable")
    assert stale.product().count() == job.published().count()


def test_each_drop_is_judged_at_its_own_time(spark, scratch_dir):
    job = AmountStatsRefresh(spark, f"{scratch_dir}/tables")
    # Trips made up for the test.
    drop = lambda day: spark.range(3).select(day.alias("tpep_pickup_datetime"), *[F.lit(1.0).alias(c) for c in ("Tip_amount", "Tolls_amount", "Total_amount")])
    job.process_batch(drop(F.lit("10/03/2024")), 0)
    job.process_batch(drop(F.lit(None).cast("string")), 1)
    assert not os.path.exists(f"{scratch_dir}/tables/amountStatsTable")
    job.process_batch(drop(F.date_format(F.current_date(), "dd/MM/yyyy")), 2)
    assert job.published().count() == 2


def test_approximate_session_stream_equals_batch_sketches(spark, sf, scratch_dir):
    from lakekit.plans.commerce import approx_hourly_brand_sessions
    from lakekit.streaming.clickstream import read_approx_hourly_sessions, start_approx_hourly_sessions

    checkpoint = f"{scratch_dir}/checkpoint"
    _write_drops(spark, sf, "shop_events", scratch_dir, [0])
    start_approx_hourly_sessions(spark, f"{scratch_dir}/drops/*", f"{scratch_dir}/tables", checkpoint).awaitTermination()
    _write_drops(spark, sf, "shop_events", scratch_dir, [1, 2])
    start_approx_hourly_sessions(spark, f"{scratch_dir}/drops/*", f"{scratch_dir}/tables", checkpoint).awaitTermination()

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], r[1] or ""))

    streamed = rows(read_approx_hourly_sessions(spark, f"{scratch_dir}/tables"))
    assert streamed == rows(approx_hourly_brand_sessions(spark, sf))
    assert any(r[1] is None for r in streamed)


def test_a_drop_passes_the_session_sketches_once(spark, scratch_dir):
    from lakekit.streaming.clickstream import EVENT_SCHEMA, read_approx_hourly_sessions, start_approx_hourly_sessions

    # Events made up for the test.
    rows = [("2023-11-01 10:00:00 UTC", "view", i, None, f"brand{i % 3}", 1.0, i, f"session{i}") for i in range(30)]
    run = lambda: start_approx_hourly_sessions(spark, f"{scratch_dir}/drops/*", f"{scratch_dir}/tables", f"{scratch_dir}/checkpoint")
    for drop in range(2):
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/drops/d{drop}")
        query = run()
        query.awaitTermination()
        assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [30]
    assert sorted((r["brand"], r["events"]) for r in read_approx_hourly_sessions(spark, f"{scratch_dir}/tables").collect()) == [(f"brand{i}", 20) for i in range(3)]


def test_schemas_of_a_drop_are_read_at_the_same_time(spark, scratch_dir, monkeypatch):
    import threading

    from lakekit.streaming import clickstream

    together = threading.Barrier(4, timeout=30)  # breaks unless four files are checked at once
    monkeypatch.setattr(clickstream, "check_schema", lambda *_: together.wait())
    for _ in range(4):
        spark.range(1).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/drop")
    assert EventIngest(spark, f"{scratch_dir}/tables").check_drop(spark.read.parquet(f"{scratch_dir}/drop")) is None
