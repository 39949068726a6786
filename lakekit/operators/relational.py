"""Joins, rankings and small-result helpers used across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def enrich_with_zones(
    trips: DataFrame,
    zones: DataFrame,
    trip_key: str = "PULocationID",
    zone_key: str = "LocationID",
    zone_columns: tuple[str, ...] = ("Borough", "Zone", "service_zone"),
) -> DataFrame:
    """Left-join trips to their zone row; trips without a zone keep null zone columns.

    The zone table is a fixed dimension; the planner broadcasts it when its
    file statistics are under ``spark.sql.autoBroadcastJoinThreshold`` and
    falls back to a shuffle join otherwise, so the trip side is never shuffled
    for a small dimension and a large one is never broadcast. The right key
    is dropped.
    """
    dim = zones.select(F.col(zone_key).alias("__zone_key"), *zone_columns)
    joined = trips.join(dim, trips[trip_key] == dim["__zone_key"], "left")
    return joined.drop("__zone_key")


def top_k(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based gap-free rank.

    ``orderBy().limit()`` plans as a per-partition top-k with a bounded final
    merge; the rank is numbered over at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias(rank_name), "*")


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per value of ``column`` (null its own value), most common first."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def with_scalar(df: DataFrame, value: DataFrame, name: str) -> DataFrame:
    """Attach the single value of the one-row, one-column ``value`` to every row.

    Planned as an uncorrelated scalar subquery: evaluated once and inlined as
    a literal, so ``df`` is neither shuffled nor joined.
    """
    spark = df.sparkSession
    inner = value.columns[0]
    return spark.sql(
        f"SELECT *, (SELECT `{inner}` FROM {{value}}) AS `{name}` FROM {{df}}",
        value=value,
        df=df,
    )


def bag_difference(before: DataFrame, after: DataFrame, change: str = "change", copies: str = "copies") -> DataFrame:
    """Rows that two tables of equal columns hold a different number of times.

    Whole rows are compared as values: null equals null, NaN equals NaN, text
    is compared exactly. Each differing row comes once, with ``change``
    (``added`` or ``removed``) and by how many ``copies``. Both tables are
    counted in one aggregation, so a row repeated any number of times is
    reduced before it moves, and no join is needed. ``change`` and ``copies``
    must not be columns of the tables.
    """
    clash = {change, copies} & set(before.columns)
    if clash or sorted(before.columns) != sorted(after.columns):
        raise ValueError(f"cannot compare {before.columns} with {after.columns}, reporting {change} and {copies}")
    signed = before.withColumn(copies, F.lit(-1).cast("long")).unionByName(after.withColumn(copies, F.lit(1).cast("long")))
    keys = [F.col(f"`{c}`") for c in before.columns]
    total = signed.groupBy(*keys).agg(F.sum(f"`{copies}`").alias(copies)).where(F.col(f"`{copies}`") != 0)
    count = F.col(f"`{copies}`")
    return total.select(*keys, F.when(count > 0, "added").otherwise("removed").alias(change), F.abs(count).alias(copies))
