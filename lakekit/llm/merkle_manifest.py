"""A Merkle tree over a table's rows, with a proof for every row.

Rows are the leaves. Those of one group (a source) form a tree of their own,
and the groups' roots form the tree above, so one digest stands for the whole
table and a row is checked against it with a few sibling digests.

Trees are cut into blocks of :data:`HEIGHT` levels. A block is a row that holds
its nodes in van Emde Boas order: the upper half of its levels first, then each
subtree below, each laid out the same way, so that a path from leaf to root
touches few memory pages whatever their size. The roots of blocks are the
leaves of the next round of blocks. No task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.llm.kept import keep

#: Nodes hashed together.
FAN = 3
#: Levels that one block spans; it has up to FAN ** HEIGHT leaves.
HEIGHT = 6
#: Hex digits of a digest.
DIGITS = 64


def digest(text: str) -> str:
    """Lower-case hex SHA-256 of a text."""
    return sha256(text.encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and itself, or a dash for null."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def levels_above(leaves: int) -> int:
    """Levels of hashing until ``leaves`` nodes have become one."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


@cache
def addresses(levels: int) -> list[np.ndarray]:
    """Van Emde Boas address of every node of a complete tree: one array per level from the root, left to right."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    above, below = addresses(levels // 2), addresses(levels - levels // 2)
    subtrees = np.arange(FAN * len(above[-1]))
    starts = sum(map(len, above)) + sum(map(len, below)) * subtrees
    return above + [(starts[:, None] + level).ravel() for level in below]


def build_block(leaves: list[str], height: int) -> list[str]:
    """Digests of a block's nodes at their addresses; empty where an incomplete tree has no node."""
    where = addresses(height + 1)
    nodes = [""] * sum(map(len, where))
    for level in reversed(where):
        for address, node in zip(level.tolist(), leaves):
            nodes[address] = node
        leaves = [digest("".join(leaves[i : i + FAN])) for i in range(0, len(leaves), FAN)]
    return nodes


def block_proofs(nodes: list[str], leaves: int, height: int, proof: str, turns: str) -> list[tuple[str, str]]:
    """Proof and turns of each leaf of a block, given those of the block's root.

    A proof is the digests of the siblings on each level, from the leaf up and
    from left to right. Turns say, in two digits per level, how many of them
    stand left and right of the path.
    """
    found = [(proof, turns)]
    for depth, level in enumerate(addresses(height + 1)[1:], 1):
        count = -(-leaves // FAN ** (height - depth))
        row = [nodes[address] for address in level[:count].tolist()]
        below = []
        for parent, start in enumerate(range(0, count, FAN)):
            run, (proof, turns) = row[start : start + FAN], found[parent]
            below += [("".join(run[:i] + run[i + 1 :]) + proof, f"{i}{len(run) - 1 - i}{turns}") for i in range(len(run))]
        found = below
    return found


def fold(leaf: str, proof: str, turns: str) -> str:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""
    at = 0
    for i in range(0, len(turns), 2):
        middle = at + DIGITS * int(turns[i])
        end = middle + DIGITS * int(turns[i + 1])
        leaf, at = digest(proof[at:middle] + leaf + proof[middle:end]), end
    return leaf


def number_leaves(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with each one's ``place`` within its ``tree`` in the given order, and the tree's ``size``.

    Rows are dealt out by range, so that a large tree spreads over many tasks;
    only the number of rows per tree and task is summed up to find the places.
    """
    by = ["tree", *order]
    ordered = keep(leaves.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("task", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    spans = ordered.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    spans = spans.select("tree", "task", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"), F.sum("rows").over(tree).alias("size"))
    return ordered.join(spans, ["tree", "task"]).withColumn("place", F.expr("row - first + before")).drop("row", "task", "first", "before")


def build_blocks(leaves: DataFrame, carried: list[str]) -> DataFrame:
    """One round of blocks over ``tree, place, size, leaf``; ``carried`` columns stay with their leaves as arrays."""
    listed = [T.StructField(c, T.ArrayType(leaves.schema[c].dataType)) for c in carried]
    schema = T.StructType.fromDDL("tree string, block bigint, size bigint, height int, leaves int, root string, nodes array<string>")
    schema = T.StructType(schema.fields + listed)
    span = FAN**HEIGHT

    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        size = rows.column("size")[0].as_py()
        height = min(HEIGHT, levels_above(size))
        nodes = build_block(rows.column("leaf").to_pylist(), height)
        made = [key[0].as_py(), key[1].as_py(), -(-size // FAN**height), height, rows.num_rows, nodes[0], nodes]
        arrays = [pa.array([value], type=kind) for value, kind in zip(made, (pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.list_(pa.string())))]
        for c in carried:
            values = rows.column(c).combine_chunks()
            arrays.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
        return pa.Table.from_arrays(arrays, names=schema.names)

    columns = ["tree", F.expr(f"place div {span}").alias("block"), "place", "size", "leaf", *carried]
    return keep(leaves.select(*columns).groupBy("tree", "block").applyInArrow(build, schema))


def build_tree(leaves: DataFrame, carried: list[str]) -> list[DataFrame]:
    """Rounds of blocks, from the leaves up to one block per tree."""
    largest = leaves.agg(F.max("size")).first()[0] or 1
    rounds = [build_blocks(leaves, carried)]
    for _ in range(HEIGHT, levels_above(largest), HEIGHT):
        rounds.append(build_blocks(rounds[-1].select("tree", F.col("block").alias("place"), "size", F.col("root").alias("leaf")), []))
    return rounds


def open_tree(rounds: list[DataFrame], above: DataFrame, carried: list[str]) -> DataFrame:
    """Every leaf with its proof, from ``above``: ``tree, subroot, top, proof, turns`` of each tree's root.

    Proofs pass from the upper blocks to those below, one row per block; the
    result has ``tree, place, leaf, subroot, top, proof, turns`` and the carried columns.
    """
    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        kept = [blocks.schema[c] for c in carried if c in blocks.columns]
        schema = T.StructType.fromDDL("tree string, block bigint, leaf string, subroot string, top string, proof string, turns string")
        schema = T.StructType(schema.fields + [T.StructField(f.name, f.dataType.elementType) for f in kept])
        names = [f.name for f in kept]

        def run(batches: Iterator[pa.RecordBatch], schema: T.StructType = schema, names: list[str] = names) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    block = batch.slice(i, 1)
                    row = block.drop_columns(names).to_pylist()[0] if names else block.to_pylist()[0]
                    found = block_proofs(row["nodes"], row["leaves"], row["height"], row["proof"], row["turns"])
                    count, first = len(found), row["block"] * FAN**HEIGHT
                    leaves = [row["nodes"][a] for a in addresses(row["height"] + 1)[-1][:count].tolist()]
                    same = [pa.repeat(pa.scalar(row[c], pa.string()), count) for c in ("tree", "subroot", "top")]
                    columns = [same[0], pa.array(range(first, first + count), pa.int64()), pa.array(leaves, pa.string()), *same[1:]]
                    columns += [pa.array(part, pa.string()) for part in zip(*found)]
                    yield pa.RecordBatch.from_arrays(columns + [block.column(c).flatten() for c in names], names=schema.names)

        above = blocks.drop("size", "root").join(above.select("tree", "block", "subroot", "top", "proof", "turns"), ["tree", "block"]).mapInArrow(run, schema)
    return above.withColumnRenamed("block", "place")


def prove_rows(docs: DataFrame, columns: list[str], group: str = "source", order: str = "doc_id", presented: dict[str, Column] | None = None) -> DataFrame:
    """Build the tree over ``docs`` and check every row, as presented, against its root.

    A leaf is the digest of ``columns``. Leaves of one ``group`` ascend by
    ``order``; groups ascend bytewise, null first. ``presented`` gives columns
    as a copy of the table shows them; where they differ from the stored ones,
    the proof leads to another root.

    Returns per row the column ``order`` and ``leaf, subroot, root, proof,
    turns, folded_root, verified``. Other columns take no part, whatever their
    names. Null ids come first; rows equal in id follow their digests. An
    empty table gives no rows.
    """
    column = {c: F.col(f"`{c}`") for c in columns}
    leaf, shown = row_digest(list(column.values())), row_digest(list((column | (presented or {})).values()))
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tree")
    leaves = number_leaves(docs.select(tree, F.col(f"`{order}`").alias("id"), leaf.alias("leaf"), shown.alias("shown")), ["id", "leaf"])
    groups = build_tree(leaves, ["id", "shown"])

    roots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("leaf"))
    over_groups = build_tree(number_leaves(roots, ["group"]), ["group"])
    start = over_groups[-1].select("tree", F.lit("").alias("subroot"), F.col("root").alias("top"), F.lit("").alias("proof"), F.lit("").alias("turns"))
    above = open_tree(over_groups, start, ["group"]).select(F.col("group").alias("tree"), F.col("leaf").alias("subroot"), "top", "proof", "turns")

    proven = open_tree(groups, above, ["id", "shown"])
    folded = F.arrow_udf(lambda *parts: pa.array(map(fold, *(p.to_pylist() for p in parts)), pa.string()), "string")
    result = proven.select(F.col("id").alias(order), "leaf", "subroot", F.col("top").alias("root"), "proof", "turns", folded("shown", "proof", "turns").alias("folded_root"))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
