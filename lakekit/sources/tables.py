"""Reading input tables: scans with pushed-down predicates and table profiles."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.session import as_instant, use_utc

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``data_dir`` (``<dir>/<name>.parquet``)."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def in_window(column: str, start: str | datetime, end: str | datetime) -> Column:
    """Half-open instant window ``start <= column < end``.

    Bounds are UTC instants; ISO texts may carry offsets, so
    ``2023-01-01T00:00:00-05:00`` is 05:00 UTC. The comparison stays a plain
    timestamp predicate so Parquet row groups are skipped by their statistics.
    """
    lo, hi = as_instant(start), as_instant(end)
    return (F.col(column) >= F.lit(lo)) & (F.col(column) < F.lit(hi))


def scan(
    df: DataFrame,
    columns: list[str] | None = None,
    where: str | Column | None = None,
) -> DataFrame:
    """Filter first, then project: the predicate may use columns not selected.

    Catalyst pushes the predicate into the Parquet scan and prunes the read
    schema to the selected and filtered columns.
    """
    if where is not None:
        df = df.where(F.expr(where) if isinstance(where, str) else where)
    if columns is not None:
        df = df.select(*columns)
    return df


def scan_with_params(spark: SparkSession, df: DataFrame, where: str, **params) -> DataFrame:
    """Filter with a SQL predicate whose ``:name`` markers are bound to run parameters.

    Parameters are bound by Spark's parameterised SQL, never pasted into text.
    """
    return spark.sql(f"SELECT * FROM {{source}} WHERE {where}", args=params, source=df)


# Bytes per value used to estimate stored size from a row count. Strings and
# binaries use Spark's default size estimate for variable-width values.
_WIDTHS = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.DateType: 4,
    T.FloatType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DecimalType: 16,
}


def row_width(schema: T.StructType) -> int:
    """Estimated bytes per row of ``schema``."""
    return sum(_WIDTHS.get(type(f.dataType), 20) for f in schema.fields)


def table_profile(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and the stored ``size_gib`` of those rows (rounded to 3 decimals).

    For a file scan the size is the byte length of the files it reads,
    scaled by the share of their rows that ``df`` keeps: file lengths come
    from a listing that never reads contents, and the files' total row count
    from Parquet footers. For other DataFrames the size is estimated from
    the schema's value widths.
    """
    spark = df.sparkSession
    files = df.inputFiles()
    row_count = df.count()
    if files and row_count:
        listing = spark.read.format("binaryFile").load(files).select("length")
        stored_bytes = listing.agg(F.sum("length")).first()[0] or 0
        stored_rows = spark.read.parquet(*files).count()
        size = stored_bytes * row_count / stored_rows / 1024**3 if stored_rows else 0.0
    else:
        size = row_count * row_width(df.schema) / 1024**3
    return spark.createDataFrame([(row_count, round(size, 3))], "row_count bigint, size_gib double")


def log_profile(df: DataFrame, name: str) -> tuple[int, float]:
    """Log the row count and estimated size of ``df`` as trip jobs do before running."""
    row = table_profile(df).first()
    log.info("%s: %d rows, %.3f GiB", name, row["row_count"], row["size_gib"])
    return row["row_count"], row["size_gib"]
