"""Seeded uniform sampling without replacement, reproducible under any partitioning."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.session import checkpoint_root, cut_lineage


def _row_keys(df: DataFrame, seed: int) -> DataFrame:
    """Attach a uniform key in [0, 1) per stored row.

    The key hashes the seed with the row's file and its position inside the
    file, so it depends on neither Spark's partitioning nor task order, and
    two identical stored rows are still two independent draws.
    """
    meta = df.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__pos"))
    h = F.xxhash64(F.lit(seed), F.col("__file"), F.col("__pos"))
    return meta.withColumn("__u", (F.abs(h % F.lit(2**62)).cast("double") / F.lit(float(2**62))))


def sample_rows(df: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """``min(n, rows)`` rows of a file-backed ``df``, each stored row used at most once.

    Every row receives an independent uniform key and the ``n`` smallest keys
    win, so every subset of size ``n`` is equally likely. The ``n``-th key is
    found without sorting the table: a hash threshold slightly above ``n /
    rows`` keeps a candidate set only a few standard deviations larger than
    ``n``, and only the small surplus is ordered to cut it back to exactly
    ``n``. No step gathers the sample into one task. With a checkpoint
    folder configured the candidates are materialised once, so the table is
    scanned a single time.
    """
    columns = df.columns
    total = df.count()
    if n >= total:
        return df
    if n <= 0:
        return df.limit(0)
    keyed = _row_keys(df, seed)
    p = n / total
    slack = 6.0 * math.sqrt(p * (1 - p) / total) + 1.0 / total
    threshold = min(1.0, p + slack)
    while True:
        candidates = keyed.where(F.col("__u") < F.lit(threshold))
        if checkpoint_root(df.sparkSession) is not None:
            # The candidates (about n rows) are kept once, so the table is scanned once, not three times.
            candidates = cut_lineage(candidates)
        found = candidates.count()
        if found >= n or threshold >= 1.0:
            break
        threshold = min(1.0, threshold + slack * 2)
    surplus = found - n
    if surplus > 0:
        cut = (
            candidates.select("__u", "__file", "__pos")
            .orderBy(F.desc("__u"), F.desc("__file"), F.desc("__pos"))
            .limit(surplus)
            .agg(F.min(F.struct("__u", "__file", "__pos")).alias("m"))
            .first()["m"]
        )
        u, f, p = F.col("__u"), F.col("__file"), F.col("__pos")
        cu, cf, cp = F.lit(cut["__u"]), F.lit(cut["__file"]), F.lit(cut["__pos"])
        before = (u < cu) | ((u == cu) & ((f < cf) | ((f == cf) & (p < cp))))
        candidates = candidates.where(before)
    return candidates.select(*columns)
