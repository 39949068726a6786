"""Things that occur together in lists, learned by factorisation, and what else belongs in each list.

MLlib's alternating least squares learns one vector per list and per item, so
that their product is high where the item is in the list. Both sides stay
distributed: no vocabulary is kept on the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakekit.sources.store import materialize

# Lists and items are scored in blocks of this many of each.
LIST_BLOCK, ITEM_BLOCK = 8_192, 16_384
# Lists whose scores are in memory together.
ROWS = 256


def store_numbered(df: DataFrame, name: str, number: str, root: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` and return its rows with the column ``number``, counting from 0 without gaps.

    A row's place in its partition is stored with it, so later reads agree.
    What reaches the driver is one count per partition.
    """
    placed = materialize(df.withColumn(number, F.monotonically_increasing_id()), name, root=root)
    part, within = F.shiftright(number, 33), F.col(number).bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    starts = np.cumsum([0, *(r["n"] for r in sizes)]).tolist()
    before = df.sparkSession.createDataFrame([(r["part"], s) for r, s in zip(sizes, starts)], "part bigint, before bigint")
    counted = placed.join(F.broadcast(before), part == F.col("part"))
    return counted.withColumn(number, (F.col("before") + within).cast("int")).drop("part", "before")


def factorise(pairs: DataFrame, rank: int = 32, iterations: int = 10, strength: float = 20.0, penalty: float = 0.05, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """``number, vector`` of every list and of every item from the ``list, item`` numbers that occur together."""
    if pairs.isEmpty():
        nothing = pairs.sparkSession.createDataFrame([], "number int, vector array<float>")
        return nothing, nothing
    als = ALS(
        rank=rank, maxIter=iterations, alpha=strength, regParam=penalty, seed=seed, implicitPrefs=True, userCol="list", itemCol="item", ratingCol="weight"
    )
    model = als.fit(pairs.withColumn("weight", F.lit(1.0)))
    return tuple(f.select(F.col("id").alias("number"), F.col("features").alias("vector")) for f in (model.userFactors, model.itemFactors))


def _best_of_block(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The ``k`` items of a block that suit each list best, without those in the list."""

    def score(lists: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 3))]
        if len(lists) and len(items):
            items = items.sort_values("number")
            numbers, vectors = items["number"].to_numpy(), np.stack(items["vector"]).astype(float)
            for start in range(0, len(lists), ROWS):
                part = lists.iloc[start : start + ROWS]
                scores = np.stack(part["vector"]).astype(float) @ vectors.T
                for row, own in enumerate(part["own"]):
                    scores[row, np.isin(numbers, own, assume_unique=True)] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                values = np.take_along_axis(scores, best, axis=1)
                of = np.repeat(part["number"].to_numpy(), best.shape[1])
                rows = np.column_stack([of, numbers[best].ravel(), values.ravel()])
                found.append(rows[np.isfinite(rows[:, 2])])
        return pd.DataFrame(np.concatenate(found), columns=["list", "item", "score"]).astype({"list": "int32", "item": "int32"})

    return score


def complete_lists(lists: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``list, item, score, rank``: the ``k`` items that suit each list best and are not in it; fewer only if no more exist.

    ``lists`` has ``number, vector`` and ``own``, the numbers of its items;
    ``items`` has ``number, vector``. Only the best of each block of lists and
    items leave it, so pairs are never stored.
    """
    blocks = [max(1, -(-df.count() // size)) for df, size in ((lists, LIST_BLOCK), (items, ITEM_BLOCK))]
    place = lambda count: F.pmod(F.xxhash64("number"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = lists.select("number", "vector", "own", place(blocks[0]).alias("a"), every(blocks[1]).alias("b"))
    right = items.select("number", "vector", place(blocks[1]).alias("b"), every(blocks[0]).alias("a"))
    best = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(_best_of_block(k), "list int, item int, score double")
    order = Window.partitionBy("list").orderBy(F.desc("score"), "item")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
