"""Column statistics computed in one pass: correlations, ranges, medians."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.functions import finite


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` (diagonal included).

    Each pair uses the rows where both values are present and not NaN.
    A pair with fewer than two such rows, or a constant column over them, is
    null. Every row is expanded in-stage into one ``(pair, a, b)`` row per
    unordered pair and the pairs are aggregated with map-side partial
    aggregation, so the only shuffle carries one small buffer per pair and
    task, and code generation stays on however many columns there are. The
    result is mirrored to both orders, symmetric by construction.
    """
    clean = {c: finite(F.col(c).cast("double")) for c in columns}
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    expanded = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), clean[columns[i]].alias("a"), clean[columns[j]].alias("b"))
            for i, j in pairs
        ]
    )
    both = df.select(F.inline(expanded)).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    stats = both.groupBy("i", "j").agg(
        F.covar_samp("a", "b").alias("cov"), F.stddev_samp("a").alias("sa"), F.stddev_samp("b").alias("sb")
    )
    corr = F.when((F.col("sa") > 0) & (F.col("sb") > 0), F.col("cov") / (F.col("sa") * F.col("sb")))
    names = F.array(*[F.lit(c) for c in columns])
    orders = F.when(
        F.col("i") == F.col("j"), F.array(F.struct(F.col("i").alias("x"), F.col("j").alias("y")))
    ).otherwise(F.array(F.struct(F.col("i").alias("x"), F.col("j").alias("y")), F.struct(F.col("j").alias("x"), F.col("i").alias("y"))))
    mirrored = stats.select(F.explode(orders).alias("o"), corr.alias("corr")).select(
        F.col("o.x").alias("i"), F.col("o.y").alias("j"), "corr"
    )
    every = df.sparkSession.createDataFrame([(i, j) for i in range(len(columns)) for j in range(len(columns))], "i int, j int")
    return every.join(mirrored, ["i", "j"], "left").select(
        F.element_at(names, F.col("i") + 1).alias("col_a"), F.element_at(names, F.col("j") + 1).alias("col_b"), "corr"
    )


def value_range(df: DataFrame, column: str) -> DataFrame:
    """Smallest and largest non-null, non-NaN value of ``column``."""
    c = finite(F.col(column).cast("double"))
    return df.agg(F.min(c).alias("min_value"), F.max(c).alias("max_value"))
