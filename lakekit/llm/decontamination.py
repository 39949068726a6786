"""Benchmark decontamination by greedy string tiling.

Fingerprints of five neighbouring words, rolled over every text as Karp and
Rabin do, find the places where a document shares words with a benchmark item.
Each such pair is tiled: the longest common passage not yet covered is marked,
again and again, until none of five words is left. Tiles may stand in any
order, so an item whose sentences were rearranged is covered as well as a
plain copy.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.llm.kept import free_name
from lakekit.llm.texts import hash_words, map_texts, plain_words, shingles

TILE = 5
COVERAGE = 0.6
#: Benchmark items matched in one pass over the documents; more items take more passes.
ITEMS_AT_ONCE = 50_000
LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("coverage", T.DoubleType())]))


def greedy_tiles(pairs: list[tuple[int, int]], shortest: int = TILE) -> list[tuple[int, int, int]]:
    """Tiles ``(place in document, place in item, length)`` from the places where ``shortest`` words agree.

    Neighbouring places on one diagonal form a common passage. The longest
    passage over unmarked words is taken first, then the earliest.
    """
    tiles: list[tuple[int, int, int]] = []
    open_ = set(pairs)
    while open_:
        best = (0, 0, 0)
        for i, j in open_:
            if (i - 1, j - 1) not in open_:
                length = 1
                while (i + length, j + length) in open_:
                    length += 1
                best = min(best, (-length, i, j))
        length, i, j = -best[0] + shortest - 1, best[1], best[2]
        tiles.append((i, j, length))
        open_ = {(a, b) for a, b in open_ if not (i - shortest < a < i + length or j - shortest < b < j + length)}
    return tiles


class ItemIndex:
    """Fingerprints of a bounded number of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = plain_words(pa.array(texts, pa.string()))
        lengths = np.diff(words.starts)
        prints, starts = shingles(hash_words(words.vocabulary)[words.codes], words.starts, TILE)
        owner = np.repeat(np.arange(len(ids)), np.diff(starts))
        long_enough = lengths[owner] >= TILE
        order = np.argsort(prints[long_enough], kind="stable")
        self.ids, self.lengths = ids, lengths
        self.prints, self.owner = prints[long_enough][order], owner[long_enough][order]
        self.place = (np.arange(len(prints)) - starts[owner])[long_enough][order]
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.prints & np.uint64(0xFFFFF)] = True

    def leaks(self, texts: pa.Array, coverage: float) -> list[list[dict]]:
        """Per text the items it covers to at least ``coverage``."""
        words = plain_words(texts)
        prints, starts = shingles(hash_words(words.vocabulary)[words.codes], words.starts, TILE)
        at = np.flatnonzero(self.filter[prints & np.uint64(0xFFFFF)])
        low, high = (np.searchsorted(self.prints, prints[at], side=side) for side in ("left", "right"))
        shared = defaultdict(list)
        text = np.searchsorted(starts, at, side="right") - 1
        for hit in np.flatnonzero(high > low):
            for k in range(low[hit], high[hit]):
                shared[int(text[hit]), int(self.owner[k])].append((int(at[hit] - starts[text[hit]]), int(self.place[k])))
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for (i, item), pairs in shared.items():
            if most_covered(pairs) >= coverage * self.lengths[item]:
                covered = sum(length for _, _, length in greedy_tiles(pairs)) / int(self.lengths[item])
                if covered >= coverage:
                    found[i].append({"item_id": self.ids[item], "coverage": covered})
        return found


def most_covered(pairs: list[tuple[int, int]]) -> int:
    """Item words that lie in any shared passage: no tiling covers more."""
    return len({j + k for j in {j for _, j in pairs} for k in range(TILE)})


def item_indexes(benchmark: DataFrame, item_id: str, text: str) -> Iterator[ItemIndex]:
    """The benchmark in indexes of a bounded number of items; items without id or text take no part."""
    items = benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(text).alias("text")).dropna()
    parts = math.ceil(items.count() / ITEMS_AT_ONCE * 1.2)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        yield ItemIndex(rows["item"].to_pylist(), rows["text"].to_pylist())


def mark_leaks(docs: DataFrame, index: ItemIndex, coverage: float = COVERAGE, text: str = "text", leaks: str = "leaks", keep_text: bool = True) -> DataFrame:
    """``docs`` with the array ``leaks`` of benchmark items that each whole text covers."""
    broadcast = docs.sparkSession.sparkContext.broadcast(index)

    def compute() -> Callable[[pa.Array], list[pa.Array]]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())]))
        return lambda texts: [pa.array(broadcast.value.leaks(texts, coverage), kind)]

    return map_texts(docs, text, [T.StructField(leaks, LEAKS)], compute, keep_text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row ``doc_id, item_id, coverage`` per document and benchmark item it holds.

    Words are compared in lower case without punctuation. Null and empty
    texts hold nothing; items of fewer than five words are in no document.
    """
    pairs = docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, coverage double")
    for index in item_indexes(benchmark, item_id, text):
        marked = mark_leaks(docs.select("doc_id", "text"), index, coverage, keep_text=False)
        pairs = pairs.union(marked.select("doc_id", F.inline("leaks")))
    return pairs.distinct()


def drop_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    columns, leaks = [f"`{c}`" for c in docs.columns], free_name(docs, "leaks")
    for index in item_indexes(benchmark, item_id, text):
        docs = mark_leaks(docs, index, coverage, text, leaks).where(F.size(leaks) == 0).select(*columns)
    return docs
