"""Removal of long passages that an earlier document already holds.

A window is a run of 50 words. Every window picks one of its short phrases by
hash, so equal windows pick the same phrase, and a phrase picked in several
documents is the trace of a recurring passage. Documents with such phrases are
taken in bounded shards: an Aho-Corasick automaton of the shard's recurring
phrases runs over its texts and finds each occurrence. Only windows around an
occurrence are then compared over the whole corpus, by 128-bit hashes, to find
the first document that holds them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.llm.kept import keep
from lakekit.llm.texts import Words, blocks, hash_words, map_texts, mix, split_words

WINDOW = 50
PHRASE = 8
#: Text bytes whose phrases share an automaton.
SHARD_BYTES = 2 << 20
#: The bits of a window's place that tag its text.
TAG = 0x7FFFFFFF << 32
FACTORS = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def runs(hashes: np.ndarray, size: int, factor: int = FACTORS[0]) -> np.ndarray:
    """A hash of every run of ``size`` neighbouring words, across texts too."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for step in range(size):
        total = total * np.uint64(factor) + hashes[step : step + count]
    return mix(total)


def picked_phrases(words: Words, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest phrase hash of each window, and the text of each, without neighbouring repeats."""
    reach, width, least = WINDOW - PHRASE + 1, 1, phrases
    while 2 * width <= reach:
        least, width = np.minimum(least[: len(least) - width], least[width:]), 2 * width
    rest = reach - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    text = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    inside = text[: len(least)] == text[WINDOW - 1 : WINDOW - 1 + len(least)]
    least, text = least[inside], text[: len(inside)][inside]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    return least[new], text[new]


def digest(words: list[str]) -> str:
    """SHA-256 of the words joined by one blank."""
    return hashlib.sha256(" ".join(words).encode()).hexdigest()


def describe(docs: DataFrame) -> DataFrame:
    """``docs`` without their text, with ``n_words, digest, phrases``: the digest of all words, and the phrases the windows pick."""

    def compute() -> Callable[[pa.Array], list[pa.Array]]:
        def apply(texts: pa.Array) -> list[pa.Array]:
            words = split_words(texts)
            picked, text = picked_phrases(words, runs(hash_words(words.vocabulary)[words.codes], PHRASE)) if len(words.codes) >= WINDOW else (np.zeros(0, np.uint64), np.zeros(0, int))
            ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
            joined = pc.binary_join(pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts)), " ")
            digests = [hashlib.sha256(t.as_buffer() or b"").hexdigest() for t in joined]
            return [pa.array(np.diff(words.starts)), pa.array(digests), pa.ListArray.from_arrays(pa.array(ends), pa.array(picked.view(np.int64)))]

        return apply

    fields = [T.StructField("n_words", T.LongType()), T.StructField("digest", T.StringType()), T.StructField("phrases", T.ArrayType(T.LongType()))]
    return map_texts(docs, "text", fields, compute, keep_text=False)


def occurrences(words: Words, recurring: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Per text, the places where a recurring phrase of the shard begins."""
    vocabulary = np.array(words.vocabulary.to_pylist(), object)
    phrases = runs(hash_words(words.vocabulary)[words.codes], PHRASE)
    at = np.flatnonzero(np.isin(phrases, np.concatenate(recurring)))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for i in at[np.unique(phrases[at], return_index=True)[1]]:
        automaton.add_word(f" {' '.join(vocabulary[words.codes[i : i + PHRASE]])} ")
    automaton.make_automaton()
    for start, end in zip(words.starts, words.starts[1:]):
        text = vocabulary[words.codes[start:end]]
        last = np.cumsum([len(w) + 1 for w in text])
        found = [stop for stop, _ in automaton.iter(f" {' '.join(text)} ")] if len(automaton) else []
        yield np.searchsorted(last, found) - PHRASE + 1


def candidate_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, place, h1, h2`` of each window of ``docs`` that holds a phrase recurring in the corpus.

    ``place`` is where the window begins, below a tag of its text that tells the texts of a repeated id apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", SHARD_BYTES):
                words = split_words(block.column("text"))
                hashes = hash_words(words.vocabulary)[words.codes]
                h1, h2 = (runs(hashes, WINDOW, factor).view(np.int64) for factor in FACTORS)
                ids, tags = block.column("doc_id").to_numpy(), block.column("text_key").to_numpy() & TAG
                recurring = [block.column("phrases").flatten().to_numpy().view(np.uint64)]
                for i, found in enumerate(occurrences(words, recurring)):
                    start, count = words.starts[i], words.starts[i + 1] - words.starts[i] - WINDOW + 1
                    if count <= 0 or not len(found):
                        continue
                    edges = np.zeros(count + 1, np.int64)
                    np.add.at(edges, np.clip(found - (WINDOW - PHRASE), 0, count), 1)
                    np.add.at(edges, np.clip(found + 1, 0, count), -1)
                    at = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
                    columns = np.full(len(at), ids[i]), tags[i] | at, h1[start + at], h2[start + at]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "place", "h1", "h2"])

    return docs.mapInArrow(run, "doc_id bigint, place bigint, h1 bigint, h2 bigint")


def cut_windows(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text_key, text, places) with ``n_removed`` and the ``kept`` words after removing the windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for key, text, places in zip(batch.column("text_key").to_pylist(), batch.column("text"), batch.column("places")):
                split = split_words(pa.array([text.as_py()]))
                words = np.array(split.vocabulary.to_pylist(), object)[split.codes]
                at = places.values.to_numpy()
                at = (at & ~TAG)[at & TAG == key & TAG]
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + WINDOW, -1)
                left = np.cumsum(edges[:-1]) == 0
                kept.append(" ".join(words[left]))
                removed.append(len(words) - int(left.sum()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["doc_id", "text_key", "n_removed", "kept"])

    return docs.mapInArrow(run, "doc_id bigint, text_key bigint, n_removed bigint, kept string")


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``doc_id, n_words, n_removed, kept, kept_sha256`` after removing repeated passages.

    A word goes when it lies in a window of 50 words that also starts in a
    document with a smaller id. Words are what stands between ASCII white
    space. ``kept`` is null where nothing was removed: the text's words all
    stay. Null and empty texts have no words. Documents without an id lose
    nothing; a repeated id is one document with several texts.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), body.alias("text"), F.xxhash64(body).alias("text_key"))
    described = keep(describe(rows))
    # Of equal texts only the first is searched: each window of the others starts in it too.
    first = described.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    searched = described.where(F.size("phrases") > 0).join(first, "digest").where("doc_id = first_id")
    picked = keep(searched.select("doc_id", F.explode(F.array_distinct("phrases")).alias("phrase")))
    recurring = picked.groupBy("phrase").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("phrase")
    traced = picked.join(recurring, "phrase").groupBy("doc_id").agg(F.collect_set("phrase").alias("phrases"))
    suspects = keep(rows.join(traced, "doc_id").dropDuplicates(["doc_id", "text_key"]))
    windows = keep(candidate_windows(suspects))
    earliest = windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest").drop("latest")
    covered = windows.join(earliest, ["h1", "h2"]).where("earliest < doc_id").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    cut = cut_windows(suspects.select("doc_id", "text_key", "text").join(covered, "doc_id"))
    result = described.select("doc_id", "text_key", "n_words", "digest").join(first, "digest", "left").join(cut, ["doc_id", "text_key"], "left")
    whole = (F.col("first_id") < F.col("doc_id")) & (F.col("n_words") >= WINDOW)
    kept = F.when(whole, F.lit("")).otherwise(F.col("kept"))
    return result.select(
        "doc_id",
        "n_words",
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        kept.alias("kept"),
        F.coalesce(F.sha2(kept, 256), "digest").alias("kept_sha256"),
    )

