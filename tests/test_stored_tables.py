"""Stored tables under simultaneous writers, and answers that must not depend on file layout."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from lakekit.functions.scalar import parse_yes_no
from lakekit.plans.data_product import trip_amount_data_product
from lakekit.plans.filings import classify_documents
from lakekit.plans.tips import train_validation_test_split
from lakekit.sources.store import materialize, read_stored


def test_simultaneous_writers_keep_their_own_rows(spark, scratch_dir):
    write = lambda n: materialize(spark.range(n), "numbers", root=scratch_dir)
    with ThreadPoolExecutor(4) as pool:
        tables = list(pool.map(write, [10, 20, 30, 40]))
    assert [t.count() for t in tables] == [10, 20, 30, 40]
    assert read_stored(spark, "numbers", root=scratch_dir).count() in (10, 20, 30, 40)


def test_reply_is_cut_at_the_first_blank_only(spark):
    replies = spark.createDataFrame([("Yes, they are.",), ("Yes\nbecause",), ("no",), (None,)], "reply string")
    assert [r[0] for r in replies.select(parse_yes_no("reply")).collect()] == [True, False, False, None]


def test_unreadable_report_keeps_its_error_and_gets_no_label(spark):
    docs = spark.createDataFrame(
        [("a", "A", 2023, 1, "fine", None), ("b", "B", 2023, 1, None, "not a document")],
        "stem string, company string, year int, quarter int, markdown_text string, error string",
    )
    rows = {r["stem"]: r for r in classify_documents(docs, lambda text: "neutral").collect()}
    assert (rows["a"]["sentiment"], rows["a"]["error"]) == ("neutral", None)
    assert (rows["b"]["sentiment"], rows["b"]["error"]) == (None, "not a document")


def test_split_does_not_depend_on_the_files(spark, sf, scratch_dir):
    trips = spark.read.parquet(f"{sf}/fhv_trips.parquet")
    trips.orderBy(F.rand(1)).repartition(7).write.parquet(f"{scratch_dir}/fhv_trips.parquet")
    key = ["pickup_datetime", "tips", "split"]
    sets = [sorted(map(tuple, train_validation_test_split(spark, d).select(*key).collect()), key=str) for d in (sf, scratch_dir)]
    assert sets[0] == sets[1] and len(sets[0]) > 0


def test_changed_trip_files_replace_the_earlier_import(spark, sf, scratch_dir):
    trips = spark.read.parquet(f"{sf}/yellow_trips.parquet").limit(50)
    source = f"{scratch_dir}/yellow_trips.parquet"
    means = []
    for total in (1.0, 9.0):
        trips.withColumn("Total_amount", F.lit(total)).coalesce(1).write.mode("overwrite").parquet(source)
        stats = trip_amount_data_product(spark, scratch_dir, root=f"{scratch_dir}/product")
        means.append({row["avgTotal"] for row in stats.collect()})
    assert means == [{1.0}, {9.0}]
