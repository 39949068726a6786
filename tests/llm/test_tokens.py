"""Encoding, decoding and token files against the tokenizers library."""

from __future__ import annotations

import hashlib
import json
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakekit.llm import byte_bpe, token_files
from lakekit.llm.token_files import Monotone, read_token_files, token_file_checksums, write_token_files

# Made up: white space of all kinds, contractions, special tokens, letters with marks.
PARTS = ["a", "the", "Hello", " world", "aaaa", "ing", "'ll", "'s", "é", "日本", "🎉", "²", "12", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "<|endoftext|>", "==", "\x00"]
TEXTS = [None, "", " ", "word " * 3000] + ["".join(random.Random(i).choices(PARTS, k=i % 15)) for i in range(300)]


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.mark.parametrize("method", [byte_bpe.text_encoder, byte_bpe.library_text_encoder])
def test_texts_are_encoded_as_the_library_does(tokenizer_path, method):
    library = Tokenizer.from_file(tokenizer_path)
    encode = method(byte_bpe.read_tokenizer(tokenizer_path))
    texts = [t or "" for t in TEXTS]
    for text, ids in zip(texts, encode(pa.array(texts)).to_pylist()):
        assert ids == library.encode(text, add_special_tokens=False).ids, text


def test_decoding_restores_every_text(spark, tokenizer_path):
    spec = byte_bpe.read_tokenizer(tokenizer_path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").selectExpr("*", "'x' AS decoded")
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, spec), spec).collect()
    assert len(rows) == len(TEXTS) and all(r["decoded"] == (r["text"] or "") for r in rows)


def test_decoding_needs_no_merges(tokenizer_path):
    """Workers that only decode keep the bytes of every id, not the merges, which take most of a tokenizer's memory."""
    spec = json.loads(byte_bpe.read_tokenizer(tokenizer_path))
    whole = byte_bpe.token_bytes(byte_bpe.Vocabulary(json.dumps(spec)))
    del spec["model"]["merges"]
    assert byte_bpe.decoding_table(json.dumps(spec)).equals(whole)


def test_token_files_return_ids_and_offsets(spark, tokenizer_path, scratch_dir):
    library = Tokenizer.from_file(tokenizer_path)
    rows = [(None, "no id")] + [(7 * i - 50, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    write_token_files(docs, byte_bpe.read_tokenizer(tokenizer_path), 2, f"{scratch_dir}/tokens")
    found = sorted(read_token_files(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: r["start"])
    start = 0
    for (doc_id, text), row in zip(rows, found, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, start, len(ids))
        assert zlib.crc32(row["token_ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_checksums_equal_those_of_the_library(spark, tokenizer_path, scratch_dir):
    library = Tokenizer.from_file(tokenizer_path)
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, start string").repartition(3)
    encoded = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [(i, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))) for i, ids in enumerate(encoded)]
    spec = byte_bpe.read_tokenizer(tokenizer_path)
    assert sorted(map(tuple, byte_bpe.round_trip_digests(docs, spec).collect())) == expected

    starts = np.cumsum([0, *(len(ids) + 1 for ids in encoded)]).tolist()
    crc = lambda ids: zlib.crc32(np.array([*ids, 2], "<u4").tobytes())
    found = token_file_checksums(docs, spec, 2, scratch_dir).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, found)) == [(i, starts[i], len(ids) + 1, crc(ids)) for i, ids in enumerate(encoded)]


def test_long_documents_fill_shards_of_their_own(spark, tokenizer_path, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_IDS", 50)
    docs = spark.createDataFrame([(i, "word " * n) for i, n in enumerate([10, 20, 300, 0, 49, 1, 48, 60, 60])], "doc_id bigint, text string").coalesce(1)
    write_token_files(docs, byte_bpe.read_tokenizer(tokenizer_path), 2, f"{scratch_dir}/tokens")
    shards = spark.read.parquet(f"{scratch_dir}/tokens").collect()
    assert sum(s["n_docs"] for s in shards) == 9 and all(s["n_ids"] <= 51 or s["n_docs"] == 1 for s in shards)


def test_monotone_sequences_select_every_value():
    draw = np.random.default_rng(1)
    for high in (1, 50, 10**6, 2**40):
        values = np.sort(draw.integers(-5, high, 500))
        packed = Monotone.encode(values)
        assert [packed.select(i) for i in range(500)] == values.tolist()
