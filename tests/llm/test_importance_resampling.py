"""Resampling and the radix sort against plain Python, and on odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lakekit.llm import importance_resampling
from lakekit.llm.importance_resampling import feature_buckets, radix_sort, resample


def features(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def draw(docs: dict[int, str | None], target: list[str | None]) -> dict[int, tuple]:
    bucket = lambda f: crc32(f.encode()) % 10_000
    corpus, wanted = (Counter(bucket(f) for t in texts for f in features(t)) for texts in (docs.values(), target))
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000))))
    rows, able = {}, []
    for i, text in docs.items():
        found = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        noise = (int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise))))
        able += [i] if len(found) >= 39 else []
    ranks = {i: r for r, i in enumerate(sorted(able, key=lambda i: (-rows[i][2], i))[: 25 * len(able) // 100], 1)}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


def test_draw_equals_plain_python(spark, sf):
    docs, target = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = draw({r["doc_id"]: r["text"] for r in docs.collect()}, [r["text"] for r in target.collect()])
    assert {r[0]: tuple(r)[1:] for r in resample(docs, target).collect()} == expected


def test_pairs_of_words_have_the_checksum_of_their_text():
    texts = ["", "One", "a B\x00c9 é日本 " + "x" * 5000 + " y", "it's " + "long" * 400 + " end"]
    found, at, words = feature_buckets(pa.array(texts))
    assert [sorted(found[at == i].tolist()) for i in range(4)] == [sorted(crc32(f.encode()) % 10_000 for f in features(t)) for t in texts]
    assert words.tolist() == [0, 1, 6, 4]


def test_radix_sort_orders_any_numbers_and_keeps_ties_in_order(spark, monkeypatch):
    """Digits of three bits and stretches of 16 rows make many passes and many small groups."""
    monkeypatch.setattr(importance_resampling, "DIGIT_BITS", 3)
    monkeypatch.setattr(importance_resampling, "STRETCH_BITS", 4)
    draws = np.random.default_rng(3)
    rows = [(int(a), int(b)) for a, b in zip(draws.integers(0, 90, 500), draws.zipf(1.5, 500) % 60)]
    found = radix_sort(spark.createDataFrame(rows, "low bigint, high bigint"), ["low", "high"]).orderBy("place").collect()
    assert [(r["high"], r["low"]) for r in found] == sorted((b, a) for a, b in rows)
    assert [r["place"] for r in found] == list(range(500))


def test_odd_rows(spark):
    """Nulls, a missing id, negative and repeated ids, extra columns named like results, and empty tables."""
    long = "Word other " * 30
    rows = [(None, long), (-5, long), (3, long), (3, long), (4, None), (5, ""), (6, "few words"), (2**62, long)]
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], "doc_id bigint, text string, score int, place int")
    found = resample(docs, docs.limit(0), percent=100).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    drawn = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == [1, 2, 3, 4, 5] and [r["score"] for r in drawn] == sorted((r["score"] for r in drawn), reverse=True)
    assert {r["weight"] for r in found if r["doc_id"] in (4, 5)} == {0}
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs.where(F.col("doc_id") > 3).limit(2), docs).where("rank is not null").count() == 0
