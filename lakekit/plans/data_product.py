"""The daily trip-amount data product: import, compute, audit against its contract, publish.

Raw trip files are imported into an input table (created from the files'
schema when missing). Daily averages per pickup-day text are computed,
staged apart from the published table, audited against the data contract,
and published only on an explicit pass of every rule; a failed stage stays
readable for inspection.
"""

from __future__ import annotations

import hashlib
import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.quality import audit_contract, expect_fresh, expect_schema, expect_unique
from lakekit.sources.files import create_table_from_files, import_files
from lakekit.sources.history import TableHistory
from lakekit.sources.store import table_path
from lakekit.sources.tables import read_table

log = logging.getLogger(__name__)

# The published product's contract: freshness under one day; tripDate unique and never null.
AMOUNT_STATS_CONTRACT = {
    "quality": [{"rule": "freshness", "mustBeLessThan": "1", "unit": "day"}],
    "properties": {
        "tripDate": {
            "type": "string",
            "quality": [
                {"rule": "duplicateCount", "mustBeEqualTo": "0", "unit": "row"},
                {"rule": "null", "mustBeEqualTo": "0"},
            ],
        },
        "avgTotal": {"type": "number"},
        "avgTolls": {"type": "number"},
        "avgTip": {"type": "number"},
    },
}

# Declared columns of the raw trip table.
TRIPS_DECLARED = [
    ("tpep_pickup_datetime", "string"),
    ("Tip_amount", "number"),
    ("Tolls_amount", "number"),
    ("Total_amount", "number"),
]

RUN_DATE = "31/03/2024"
RUN_NOW = "2024-03-31T12:00:00+00:00"


def daily_amount_stats(trips: DataFrame) -> DataFrame:
    """Mean total, tolls and tip per non-null pickup-day text (compared exactly as stored)."""
    return (
        trips.where(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy(F.col("tpep_pickup_datetime").alias("tripDate"))
        .agg(
            F.avg("Total_amount").alias("avgTotal"),
            F.avg("Tolls_amount").alias("avgTolls"),
            F.avg("Tip_amount").alias("avgTip"),
        )
    )


def publish_if_passed(
    staged: DataFrame,
    published_path: str,
    contract: dict,
    now: datetime | str,
    run_date: str,
) -> tuple[bool, DataFrame]:
    """Audit staged rows against ``contract``; copy them to ``published_path`` only on a full pass."""
    report = audit_contract(staged, contract, now, run_date)
    rows = report.collect()
    passed = bool(rows) and all(r["passed"] for r in rows)
    if passed:
        staged.write.mode("overwrite").parquet(published_path)
    else:
        log.warning("audit failed; nothing published: %s", [r.asDict() for r in rows if not r["passed"]])
    return passed, report


def files_fingerprint(spark: SparkSession, source: str) -> str:
    """An id for the files under ``source`` that changes with their paths, lengths or modification times."""
    about = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    files = spark.read.parquet(source).select(F.xxhash64(*about).alias("file")).distinct()
    total = files.agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0]
    return hashlib.sha1(str(total).encode()).hexdigest()[:16]


def trip_amount_data_product(
    spark: SparkSession,
    data_dir: str,
    trip_date: str = RUN_DATE,
    now: datetime | str = RUN_NOW,
    contract: dict = AMOUNT_STATS_CONTRACT,
    root: str | None = None,
) -> DataFrame:
    """Import trips, compute daily stats, stage, audit and publish ``amountStatsTable``.

    The trip files are imported into the input table ``tripsTable`` as one
    load whose id is the files' fingerprint: importing the same files again
    adds nothing, and changed files replace the earlier load; the table is created from the files' schema when
    missing. Returns the computed rows whether or not they were published.
    Without ``root`` the product lives in the warehouse under a folder named
    after the source location.
    """
    source = f"{data_dir.rstrip('/')}/yellow_trips.parquet"
    if root is None:
        root = table_path(spark, f"trip_amount_product/{hashlib.sha1(source.encode()).hexdigest()[:12]}")
    history = TableHistory(spark, root)
    files = spark.read.parquet(source)
    history.write_audit_publish(
        "tripsTable", files, [], "REPLACE", load_id=files_fingerprint(spark, source), job_id="import_trips"
    )
    imported = history.read("tripsTable", with_seq=False)
    staged_path = f"{root}/amountStatsTable_staged"
    daily_amount_stats(imported).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    publish_if_passed(staged, f"{root}/amountStatsTable", contract, now, trip_date)
    return staged


def audit_trip_amount_contract(
    spark: SparkSession,
    data_dir: str,
    trip_date: str = RUN_DATE,
    now: datetime | str = RUN_NOW,
    contract: dict = AMOUNT_STATS_CONTRACT,
) -> DataFrame:
    """Every rule of the contract evaluated on the daily stats rows."""
    stats = daily_amount_stats(read_table(spark, data_dir, "yellow_trips"))
    return audit_contract(stats, contract, now, trip_date)


def expect_fresh_trips(
    spark: SparkSession, data_dir: str, days: int = 1, now: datetime | str = RUN_NOW
) -> DataFrame:
    """Freshness of the latest pickup day among strictly parseable ``dd/MM/yyyy`` texts."""
    trips = read_table(spark, data_dir, "yellow_trips")
    return expect_fresh(spark, days, now, df=trips, column="tpep_pickup_datetime")


def expect_trips_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trip table's columns against their declared kinds."""
    return expect_schema(read_table(spark, data_dir, "yellow_trips"), TRIPS_DECLARED)


def expect_unique_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the second catalog held more than once."""
    return expect_unique(read_table(spark, data_dir, "products_b").select("id"), "id")


def create_trips_table(spark: SparkSession, data_dir: str, replace: bool = True, root: str | None = None) -> DataFrame:
    """Create the empty raw trip table from the trip files' schema."""
    source = f"{data_dir.rstrip('/')}/yellow_trips.parquet"
    return create_table_from_files(spark, table_path(spark, "tripsTable", root), source, replace=replace)


def import_trip_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append the trip files to the raw trip table after a schema check."""
    source = f"{data_dir.rstrip('/')}/yellow_trips.parquet"
    table = table_path(spark, "tripsTable_imports", root)
    create_table_from_files(spark, table, source, replace=True)
    return import_files(spark, table, source)


TRIP_AMOUNT_DATA_PRODUCT_SQL = """
SELECT tpep_pickup_datetime AS tripDate, avg(Total_amount) AS avgTotal, avg(Tolls_amount) AS avgTolls,
       avg(Tip_amount) AS avgTip
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
"""

AUDIT_CONTRACT_SQL = f"""
WITH s AS ({TRIP_AMOUNT_DATA_PRODUCT_SQL})
SELECT 1 AS position, 'freshness' AS rule, NULL AS "column", '2024-03-31' AS observed,
       (TIMESTAMPTZ '2024-03-31 00:00:00+00' > TIMESTAMPTZ '2024-03-31 12:00:00+00' - INTERVAL 1 DAY
        AND TIMESTAMPTZ '2024-03-31 00:00:00+00' <= TIMESTAMPTZ '2024-03-31 12:00:00+00') AS passed
UNION ALL
SELECT 2, 'duplicateCount', 'tripDate', CAST(count(tripDate) - count(DISTINCT tripDate) AS VARCHAR),
       count(tripDate) - count(DISTINCT tripDate) = 0 FROM s
UNION ALL
SELECT 3, 'null', 'tripDate', CAST(count(*) FILTER (WHERE tripDate IS NULL) AS VARCHAR),
       count(*) FILTER (WHERE tripDate IS NULL) = 0 FROM s
"""

EXPECT_FRESH_SQL = """
WITH d AS (
  SELECT max(try_strptime(tpep_pickup_datetime, '%d/%m/%Y'))::DATE AS day FROM yellow_trips
  WHERE regexp_full_match(tpep_pickup_datetime, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
)
SELECT 'freshness' AS rule, 'tpep_pickup_datetime' AS "column", strftime(day, '%Y-%m-%d') AS observed,
       coalesce(day::TIMESTAMP > TIMESTAMP '2024-03-31 12:00:00' - INTERVAL 1 DAY
                AND day::TIMESTAMP <= TIMESTAMP '2024-03-31 12:00:00', false) AS passed
FROM d
"""

EXPECT_UNIQUE_SQL = """
SELECT 'duplicate_count' AS rule, 'id' AS "column", CAST(count(id) - count(DISTINCT id) AS VARCHAR) AS observed,
       count(id) - count(DISTINCT id) = 0 AS passed
FROM products_b
"""

EXPECT_SCHEMA_SQL = """
SELECT * FROM (VALUES ('tpep_pickup_datetime', 'string', 'string', true), ('Tip_amount', 'number', 'double', true),
                      ('Tolls_amount', 'number', 'double', true), ('Total_amount', 'number', 'double', true))
  AS t("column", declared, actual, passed)
"""

CREATE_TRIPS_TABLE_SQL = """
SELECT * FROM (VALUES (1, 'tpep_pickup_datetime', 'string'), (2, 'Tip_amount', 'double'),
                      (3, 'Tolls_amount', 'double'), (4, 'Total_amount', 'double')) AS t(position, name, type)
"""

IMPORT_TRIP_FILES_SQL = "SELECT * FROM yellow_trips"
