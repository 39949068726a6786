"""Summaries that merge, refreshes that show together, and comparisons of table states."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakekit.operators.relational import bag_difference
from lakekit.plans import commerce
from lakekit.sources.history import TableHistory
from lakekit.streaming import refresh
from lakekit.streaming.clickstream import EVENT_SCHEMA
from lakekit.streaming.summaries import cart_stream, visitor_stream
from tests.sql_check import duck


def event(second: int, kind: str, session: str | None = "s", price: float = 1.0, product: int = 1, brand: str | None = "b"):
    """A made-up storefront event of one user on one day."""
    return (f"2023-11-05 10:00:{second:02d} UTC", kind, product, None, brand, price, 1, session)


def test_a_cart_ends_with_a_removal_or_purchase_in_the_same_second(spark):
    rows = [
        *[event(5, "cart", "open", p) for p in (2.0, 3.0)], event(4, "purchase", "open"), event(9, "view", "open"),
        event(5, "cart", "bought"), event(5, "purchase", "bought"),
        event(5, "cart", "removed"), event(6, "remove_from_cart", "removed"),
        event(5, "cart", None), event(5, "purchase", "never carted"), ("2023-11-31 25:61:00 UTC", "cart", 1, None, "b", 1.0, 1, "bad time"),
    ]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    carts = commerce.open_carts_of(commerce.cart_states(events.unionByName(events))).collect()
    assert [(r["user_session"], r["price"], r["carted_at"].second) for r in carts] == [("open", 3.0, 5)]


def test_visitors_are_within_five_per_cent_of_exact_numbers(spark, sf, scratch_dir):
    found = {(r["period"], r["start"]): r["visitors"] for r in commerce.period_visitors(spark, sf, root=scratch_dir).collect()}
    exact = {(p, d): n for p, d, n in duck(sf).execute(commerce.PERIOD_VISITORS_SQL).fetchall()}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_summaries_of_drops_equal_those_of_all_events(spark, sf, scratch_dir):
    """Drops in reverse order of time, one of them twice."""
    events = spark.read.parquet(f"{sf}/shop_events.parquet")
    carts, visitors = cart_stream(spark, f"{scratch_dir}/carts"), visitor_stream(spark, f"{scratch_dir}/visitors")
    for load, part in [(0, "event_time >= '2023-11-15'"), (1, "event_time < '2023-11-15'"), (1, "event_time < '2023-11-15'")]:
        for stream in (carts, visitors):
            stream.process_batch(events.where(part), load)
    ordered = lambda df: sorted(map(tuple, df.collect()))
    assert ordered(carts.current()) == ordered(commerce.open_carts_of(commerce.cart_states(events)))
    near = {r[:2]: r[2] for r in ordered(visitors.current())}
    whole = {r[:2]: r[2] for r in ordered(commerce.visitors_of(commerce.visitor_sketches(events)))}
    assert near.keys() == whole.keys() and all(abs(near[k] - whole[k]) <= 1 + 0.03 * whole[k] for k in near)


def test_tables_of_a_failed_refresh_stay_as_they_were(spark, sf, scratch_dir, monkeypatch):
    events = spark.read.parquet(f"{sf}/shop_events.parquet")
    first, second = events.where("event_time < '2023-11-15'"), events.where("event_time >= '2023-11-15'")
    job = refresh.PublishedRefresh(TableHistory(spark, scratch_dir))
    job.refresh(first, "1")
    tables = (refresh.CLEAN, refresh.SESSIONS, refresh.BRANDS, refresh.FUNNEL)
    sizes = lambda: [job.visible(t).count() for t in tables]
    before = sizes()

    stage = job.history.stage
    with monkeypatch.context() as patch:
        patch.setattr(job.history, "stage", lambda table, *a: 1 / 0 if table == refresh.FUNNEL else stage(table, *a))
        with pytest.raises(ZeroDivisionError):
            job.refresh(second, "2")
    assert sizes() == before

    seq = job.refresh(second, "2")
    assert job.refresh(second, "2") == seq  # published already
    clean = commerce.clean_events(events)
    expected = (clean, commerce.purchase_sessions_of(clean), commerce.brand_order_metrics_of(clean), commerce.funnel_metrics(clean))
    for table, whole in zip(tables, expected):
        assert bag_difference(whole, job.visible(table)).count() == 0, table


def test_difference_counts_whole_rows(spark):
    row = "a double, b string"
    before = spark.createDataFrame([(1.0, "x"), (1.0, "x"), (float("nan"), None), (None, "X "), (2.0, "gone")], row)
    after = spark.createDataFrame([(1.0, "x"), (float("nan"), None), (None, "X"), (None, "X ")], row)
    found = {(r["a"], r["b"], r["change"], r["copies"]) for r in bag_difference(before, after).collect()}
    assert found == {(1.0, "x", "removed", 1), (2.0, "gone", "removed", 1), (None, "X", "added", 1)}
    swapped = bag_difference(after, before).replace({"added": "removed", "removed": "added"}, subset=["change"])
    assert set(map(tuple, swapped.collect())) == found
    assert bag_difference(before, before).count() == 0
    with pytest.raises(ValueError):
        bag_difference(before.withColumn("copies", F.lit(1)), after.withColumn("copies", F.lit(1)))


def test_rows_name_their_load_whatever_its_id_holds(spark, scratch_dir):
    history = TableHistory(spark, scratch_dir)
    ids = ["plain", "with blank", "a+b", "50%", "é"]
    for load_id in ids:
        history.write_audit_publish("t", spark.createDataFrame([(load_id,)], "name string"), load_id=load_id)
    assert {r["name"]: r["load_seq"] for r in history.read("t").collect()} == {name: i for i, name in enumerate(ids, 1)}
