"""Shared steps of the text operators: columns computed from whole texts, words and shingles.

Texts are split and hashed per Arrow block with vectorised kernels, so the
Python cost follows the number of distinct words, not of all words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Text bytes handled at once inside a task; one longer text forms a block of its own.
BLOCK_BYTES = 8 << 20
EMPTY = np.uint64(0)


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into slices whose ``column`` holds at most ``limit`` bytes, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def release_memory() -> None:
    """Give freed memory back to the system, which a Python worker would else hold on to between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def map_texts(
    docs: DataFrame,
    text: str,
    fields: list[T.StructField],
    compute: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with ``fields`` computed from its column ``text``; null texts count as empty.

    ``compute`` runs once per task and returns the function that turns a
    block of texts into one Arrow array per field. Other columns pass through
    unchanged; one that has the name of a new field is replaced by it.
    """
    names = {field.name for field in fields}
    kept = [c for c in docs.columns if c not in names]
    source = docs.select(*[f"`{c}`" for c in dict.fromkeys([*kept, text])])
    passed = [c for c in kept if keep_text or c != text]
    schema = T.StructType([source.schema[c] for c in passed] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = compute()
        for batch in batches:
            for block in blocks(batch, text):
                made = apply(pc.fill_null(block.column(text), ""))
                yield pa.RecordBatch.from_arrays([*(block.column(c) for c in passed), *made], names=schema.names)
        apply = batch = block = made = None
        release_memory()

    return source.mapInArrow(run, schema)


class Words(NamedTuple):
    """Words of a block: vocabulary ``codes`` of text i lie in ``codes[starts[i]:starts[i + 1]]``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Words between ASCII white space, unchanged."""
    split = pc.ascii_split_whitespace(texts)
    encoded = split.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False), dtype=np.int64)])
    return drop_words(Words(codes, starts, encoded.dictionary), pc.equal(encoded.dictionary, ""))


def drop_words(words: Words, unwanted: pa.Array) -> Words:
    """Remove every occurrence of the vocabulary entries marked in ``unwanted``."""
    marked = unwanted.to_numpy(zero_copy_only=False)
    if not marked.any():
        return words
    keep = ~marked[words.codes]
    before = np.concatenate([[0], np.cumsum(keep)])
    return Words(words.codes[keep], before[words.starts], words.vocabulary)


def plain_words(texts: pa.Array) -> Words:
    """Words in lower case, without punctuation or symbols; words of only those are left out."""
    words = split_words(texts)
    plain = pc.utf8_lower(pc.replace_substring_regex(words.vocabulary, r"[^\p{L}\p{N}]+", ""))
    return drop_words(Words(words.codes, words.starts, plain), pc.equal(plain, ""))


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash per vocabulary entry, the same in every process."""
    if not len(vocabulary):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over all 64 bits (two rounds of multiply and shift)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's runs start.

    A text of fewer words has one shingle, all its words; an empty text has none.
    """
    lengths = np.diff(starts)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(offsets[-1]) + np.repeat(starts[:-1] - offsets[:-1], counts)
    short = bool((lengths < size).any())
    ends = np.repeat(starts[1:], counts) if short else None
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for step in range(size):
        word = padded[at + step]
        if short:
            word = np.where(at + step < ends, word, EMPTY)
        total = total * np.uint64(0x9E3779B97F4A7C15) + word
    return mix(total), offsets
