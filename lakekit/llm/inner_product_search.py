"""Exact search for the largest inner products with two cover trees.

Queries and data are both indexed: every node covers its vectors by a ball
around a centre. For a query ball with centre q and radius r, and a data ball
with centre p and radius s, no inner product exceeds
``q.p + |q| s + |p| r + r s``. A pair of nodes whose bound is below the worst
k-th score found so far in the query node is skipped with all it holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries searched in one pass over the data, and vectors indexed by one tree.
QUERIES_AT_ONCE = 20_000
TREE_VECTORS = 8_192
LEAF = 128
#: Balls per node; what they leave uncovered becomes a ball of its own.
CHILDREN = 12


@dataclass
class Node:
    """The vectors ``rows``, all within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    def __post_init__(self):
        self.norm = float(np.linalg.norm(self.centre))


def cover_tree(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """Cover ``rows`` of ``vectors`` by balls of about half their parent's radius, down to leaves."""
    centre = vectors[rows].mean(axis=0)
    away = np.linalg.norm(vectors[rows] - centre, axis=1)
    node = Node(rows, centre, float(away.max()))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    reach, left, farthest = node.radius / 2, rows, int(away.argmax())
    parts = []
    while len(left) and len(parts) < CHILDREN:
        near = np.linalg.norm(vectors[left] - vectors[left[farthest]], axis=1)
        parts.append(left[near <= reach])
        left, near = left[near > reach], near[near > reach]
        farthest = int(near.argmax()) if len(near) else 0
    parts += [left] if len(left) else []
    if max(map(len, parts)) > 0.9 * len(rows):
        return node
    node.children = [cover_tree(vectors, part) for part in parts]
    return node


class Search:
    """The best ``k`` scores of a block of queries over the trees shown to it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.tree = cover_tree(vectors, np.arange(len(ids)))
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search a block of at most ``TREE_VECTORS`` data vectors."""
        self.visit(self.tree, cover_tree(vectors, np.arange(len(ids))), ids, vectors)

    def visit(self, query: Node, data: Node, ids: np.ndarray, vectors: np.ndarray) -> None:
        bound = float(query.centre @ data.centre) + query.norm * data.radius + data.norm * query.radius + query.radius * data.radius
        if bound * (1 + 1e-9 * np.sign(bound)) + 1e-6 < self.scores[query.rows, -1].min():
            return
        if query.children and (not data.children or query.radius > data.radius):
            for child in query.children:
                self.visit(child, data, ids, vectors)
        elif data.children:
            for child in sorted(data.children, key=lambda c: -float(query.centre @ c.centre)):
                self.visit(query, child, ids, vectors)
        else:
            self.compare(query.rows, ids[data.rows], vectors[data.rows])

    def compare(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score every query of a leaf with every vector of a leaf; ties go to the smaller id."""
        scores = self.vectors[rows] @ vectors.T
        scores[self.ids[rows][:, None] == ids] = -np.inf
        scores = np.hstack([self.scores[rows], scores])
        found = np.hstack([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        best = np.lexsort((found, -scores), axis=1)[:, : self.k]
        self.scores[rows], self.found[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(found, best, 1)


def integer_vectors(table: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """``id, v`` with each component x as floor(scale * x); vectors that are null or hold null or non-finite parts are left out."""
    x = F.col(f"`{vector}`")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("double"))
    return table.where(F.col(vec_id).isNotNull() & x.isNotNull() & finite).select(F.col(vec_id).cast("long").alias("id"), whole.alias("v"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows[:, :width]


def largest_inner_products(queries: DataFrame, data: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """Each query's ``k`` data vectors of the largest integer inner product: ``query_id, rank, vec_id, score``.

    Ties go to the smaller id and a query never finds its own id. Vectors of
    unequal length are compared as if the shorter ended in zeros. Scores are
    exact up to 2**53. The queries are read in blocks of bounded size; each
    block is sent to all tasks, which keep its best ``k`` over their share of
    the data.
    """
    asked, rows = integer_vectors(queries, vec_id, vector, scale), integer_vectors(data, vec_id, vector, scale)
    spark = queries.sparkSession
    results = spark.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    parts = math.ceil(asked.count() / QUERIES_AT_ONCE * 1.2)
    for part in range(parts):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        if block.num_rows:
            results = results.union(search_block(spark, block, rows, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_block(spark, block: pa.Table, rows: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of one block of queries within each partition of ``rows``."""
    vectors = block["v"].combine_chunks()
    width = int(pc.max(pc.list_value_length(vectors)).as_py())
    shared = spark.sparkContext.broadcast((block["id"].to_numpy(), matrix(vectors, width)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked = shared.value
        search = Search(ids, asked, k)
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_VECTORS):
                part = batch.slice(start, TREE_VECTORS)
                search.add(part.column("id").to_numpy(), matrix(part.column("v"), width))
        query, place = np.nonzero(np.isfinite(search.scores))
        columns = ids[query], search.found[query, place], search.scores[query, place].astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return rows.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
