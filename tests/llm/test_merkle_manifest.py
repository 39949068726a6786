"""Merkle proofs against a tree built level by level, and on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakekit.llm import merkle_manifest
from lakekit.llm.merkle_manifest import addresses, build_block, digest, fold, prove_rows

SCHEMA = "doc_id bigint, source string, text string, leaf string, root string"


def leaf_of(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def reduce_level(level: list[str]) -> str:
    while len(level) > 1:
        level = [digest("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    return level[0]


def test_addresses_are_a_permutation_with_subtrees_together():
    for levels in range(1, 8):
        where = addresses(levels)
        assert sorted(a for level in where for a in level) == list(range(sum(3**i for i in range(levels))))
    assert addresses(4)[1].tolist() == [1, 2, 3] and addresses(4)[3][:3].tolist() == [5, 6, 7]


@pytest.mark.parametrize("height", [1, 6])
def test_roots_and_proofs_equal_a_plain_tree(spark, monkeypatch, height):
    """Sources of 1 to 41 rows, a null source, nulls in any column, a missing id and repeated rows, in blocks of one and of six levels."""
    monkeypatch.setattr(merkle_manifest, "HEIGHT", height)
    rows = [(i, source, None if i % 7 == 0 else f"line {i}\nend é" * (i % 4)) for source, ids in [("b", range(41)), ("é", range(50, 59)), (None, [70, 71]), ("a", [80])] for i in ids]
    rows += [(None, "a", "x\ny"), (80, "a", None), (80, "a", None)]
    docs = spark.createDataFrame([(*r, "mine", "mine") for r in rows], SCHEMA).repartition(5)
    found = prove_rows(docs, ["doc_id", "source", "text"], presented={"text": F.replace("text", F.lit("\n"), F.lit(""))}).collect()

    trees = {}
    for r in rows:
        trees.setdefault(r[1], []).append(r)
    subroots = {s: reduce_level([leaf for _, leaf in sorted((r[0] is not None, r[0], leaf_of(*r))[1:] if r[0] is not None else (-1, leaf_of(*r)) for r in g)]) for s, g in trees.items()}
    root = reduce_level([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    expected = sorted((leaf_of(*r), subroots[r[1]], root, "\n" not in (r[2] or "")) for r in rows)
    assert sorted((r["leaf"], r["subroot"], r["root"], r["verified"]) for r in found) == expected
    assert all(fold(r["leaf"], r["proof"], r["turns"]) == root for r in found)


def test_block_of_a_single_leaf_is_that_leaf():
    assert build_block(["x"], 0) == ["x"]


def test_empty_table_gives_no_rows(spark):
    assert prove_rows(spark.createDataFrame([], SCHEMA), ["doc_id", "source", "text"]).count() == 0
