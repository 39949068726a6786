"""Feature scaling, reproducible splits, least squares and residual diagnostics.

All statistics are single-pass Spark aggregates; only the handful of numbers
they produce (means, deviations, a small covariance matrix, coefficients)
reach the driver, so the cost is one scan whatever the table size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scaling(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population deviation (divide by n) of each column, from one aggregate."""
    stats = df.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(columns)],
    ).first()
    return {c: (stats[f"m_{i}"], stats[f"s_{i}"]) for i, c in enumerate(columns)}


def z_score(column: str, mean: float | None, deviation: float | None) -> Column:
    """The column's distance from ``mean`` in deviations; 0 everywhere when there is no deviation."""
    if mean is None or deviation is None or deviation == 0 or math.isnan(deviation):
        return F.lit(0.0)
    return (F.col(column).cast("double") - F.lit(mean)) / F.lit(deviation)


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column by its z-score within ``df``."""
    return df.withColumns({c: z_score(c, *of) for c, of in scaling(df, columns).items()})


def assign_split(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.1, 0.1),
    names: Sequence[str] = ("train", "validation", "test"),
    seed: int = 42,
    key_columns: Sequence[str] | None = None,
    resolution: int = 1_000_000,
) -> DataFrame:
    """Add ``split``: each row lands in exactly one named set, in proportion to ``weights``.

    The bucket is a hash of the seed and the row's values, so the same input
    and seed give the same assignment whatever the partitioning or row order.
    """
    total = float(sum(weights))
    cols = list(key_columns or df.columns)
    bucket = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(resolution))
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(int(round(acc * resolution)))
    expr = F.lit(names[-1])
    for edge, name in reversed(list(zip(edges, names[:-1]))):
        expr = F.when(bucket < F.lit(edge), F.lit(name)).otherwise(expr)
    return df.withColumn("split", expr)


def least_squares(df: DataFrame, features: Sequence[str], label: str) -> dict[str, float] | None:
    """Ordinary least-squares coefficients with an intercept; None when features are collinear.

    Uses centred second moments (``covar_pop``), which Spark accumulates with a
    numerically stable online update in one pass; the small system is solved
    on the driver.
    """
    k = len(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(label).alias("my")]
    aggs += [F.avg(f).alias(f"m{i}") for i, f in enumerate(features)]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.covar_pop(features[i], features[j]).alias(f"c{i}_{j}"))
        aggs.append(F.covar_pop(features[i], label).alias(f"cy{i}"))
    row = df.agg(*aggs).first()
    if not row["n"]:
        return None
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    rhs = np.array([row[f"cy{i}"] for i in range(k)])
    scale = max(1e-300, float(np.abs(np.diag(cov)).max()))
    if np.linalg.matrix_rank(cov / scale, tol=1e-10) < k:
        return None
    beta = np.linalg.solve(cov, rhs)
    intercept = row["my"] - float(sum(beta[i] * row[f"m{i}"] for i in range(k)))
    return {"intercept": float(intercept), **{f: float(b) for f, b in zip(features, beta)}}


def predict(df: DataFrame, coefficients: dict[str, float] | None, name: str = "prediction") -> DataFrame:
    """Add the linear prediction ``intercept + sum(coefficient x feature)``; null without coefficients."""
    if coefficients is None:
        return df.withColumn(name, F.lit(None).cast("double"))
    expr = F.lit(coefficients["intercept"])
    for f, b in coefficients.items():
        if f != "intercept":
            expr = expr + F.lit(b) * F.col(f)
    return df.withColumn(name, expr)


def r_squared_by(df: DataFrame, label: str, prediction: str, group: str) -> DataFrame:
    """Per group: rows and ``1 - SSE / SST`` (SST around the group's own mean); null when SST is 0."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col(label) - F.col(prediction)) ** 2).alias("sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("sst"),
    ).select(group, "rows", F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"))


def histogram_with_density(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of ``column`` plus a Gaussian kernel density at each bin centre.

    Bins span the minimum to the maximum; a bin holds ``lo <= x < hi`` and the
    last one also ``x = hi``. The bandwidth is the sample deviation times
    ``n^(-1/5)``, and the density averages the kernel over all ``n`` values.
    The counts and all ``bins`` densities come from one aggregate each.
    """
    spark = df.sparkSession
    x = F.col(column)
    stats = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(x).alias("n"), F.stddev_samp(x).alias("sd")).first()
    schema = "bin int, lo double, hi double, count bigint, density double"
    if not stats["n"]:
        return spark.createDataFrame([], schema)
    lo, hi, n, sd = stats["lo"], stats["hi"], stats["n"], stats["sd"]
    if hi == lo:
        return spark.createDataFrame([(1, float(lo), float(hi), int(n), None)], schema)
    width = (hi - lo) / bins
    index = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = {r["b"]: r["c"] for r in df.where(x.isNotNull()).groupBy(index.alias("b")).agg(F.count(F.lit(1)).alias("c")).collect()}
    h = sd * n ** (-0.2) if sd else 0.0
    centres = [lo + (b - 0.5) * width for b in range(1, bins + 1)]
    densities = [None] * bins
    if h and h > 0:
        norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
        sums = df.agg(
            *[F.sum(F.exp(-0.5 * ((F.lit(c) - x) / F.lit(h)) ** 2)).alias(f"k{i}") for i, c in enumerate(centres)]
        ).first()
        densities = [float(sums[f"k{i}"]) * norm for i in range(bins)]
    rows = [
        (b, float(lo + (b - 1) * width), float(lo + b * width) if b < bins else float(hi), int(counts.get(b, 0)), densities[b - 1])
        for b in range(1, bins + 1)
    ]
    return spark.createDataFrame(rows, schema)
