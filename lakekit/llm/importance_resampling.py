"""Draw documents that look like a target collection, by importance resampling.

Words and pairs of words are counted in hashed buckets, once over the corpus
and once over the target. What a bucket gains in the target is an array that
scores every document; random noise added to the scores turns the largest ones
into a weighted draw without replacement. They are ranked by a radix sort that
Spark carries out one digit of the key at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakekit.llm.kept import keep
from lakekit.llm.texts import Words, blocks, split_words

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
#: Bits of the sort key that one pass orders by, at most.
DIGIT_BITS = 11
#: Rows in a stretch of the current order within which one pass counts digits, at most.
STRETCH_BITS = 14


def lowered_letters() -> np.ndarray:
    """Per byte what it counts as: A to Z as a to z, other letters and digits as they are, anything else in ASCII as a blank."""
    byte = np.arange(256, dtype=np.uint8)
    lower = np.where((byte >= 0x41) & (byte <= 0x5A), byte + 32, byte)
    kept = (byte >= 0x80) | ((lower >= 0x61) & (lower <= 0x7A)) | ((byte >= 0x30) & (byte <= 0x39))
    return np.where(kept, lower, 0x20).astype(np.uint8)


def words_of(texts: pa.Array) -> Words:
    """Runs of ASCII letters, digits and any characters beyond ASCII; A to Z in lower case."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])  # offsets from 0
    _, offsets, data = texts.buffers()
    if data is None:
        return split_words(texts)
    mapped = lowered_letters()[np.frombuffer(data, np.uint8)]
    return split_words(pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(mapped)))


@cache
def crc_tables(doublings: int) -> np.ndarray:
    """Four tables of 256 that carry a CRC-32 over 2 ** ``doublings`` further bytes, one per byte of the checksum."""
    if doublings:
        half = crc_tables(doublings - 1)
        return carry(carry_input(), half, half)
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (table >> np.uint32(1))
    values = carry_input()
    return table[values & 0xFF] ^ (values >> np.uint32(8))


def carry_input() -> np.ndarray:
    """Every value of each single byte of a 32-bit number."""
    return np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]


def carry(checksums: np.ndarray, *steps: np.ndarray) -> np.ndarray:
    """Apply the tables of each step to an array of checksums."""
    for tables in steps:
        checksums = tables[0][checksums & 0xFF] ^ tables[1][checksums >> 8 & 0xFF] ^ tables[2][checksums >> 16 & 0xFF] ^ tables[3][checksums >> 24]
    return checksums


def joined_checksums(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """CRC-32 of each two strings put together, from their own checksums and the length of the second."""
    first = first.copy()
    for doublings in range(int(second_length.max(initial=0)).bit_length()):
        at = np.flatnonzero(second_length >> doublings & 1)
        first[at] = carry(first[at], crc_tables(doublings))
    return first ^ second


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every word and every two neighbours, the text each belongs to, and each text's number of words."""
    words = words_of(texts)
    vocabulary = words.vocabulary.cast(pa.large_binary())
    plain = vocabulary.to_pylist()
    alone = np.fromiter(map(crc32, plain), np.uint32, len(plain))
    opening = np.fromiter((crc32(b" ", c) for c in alone.tolist()), np.uint32, len(plain))
    length = pc.binary_length(vocabulary).to_numpy(zero_copy_only=False)
    counts = np.diff(words.starts)
    text = np.repeat(np.arange(len(counts)), counts)
    pair = np.flatnonzero(text[1:] == text[:-1])
    left, right = words.codes[pair], words.codes[pair + 1]
    pairs = joined_checksums(opening[left], alone[right], length[right])
    return np.concatenate([alone[words.codes], pairs]) % BUCKETS, np.concatenate([text, text[pair]]), counts


def count_buckets(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts. Every task counts its own texts; their sums are :data:`BUCKETS` numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in blocks(batch, "text"):
                total += np.bincount(feature_buckets(pc.fill_null(block.column("text"), ""))[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    counted = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found, counts = counted.toArrow().columns
    total = np.zeros(BUCKETS, np.int64)
    total[found.to_numpy()] = counts.to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus."""
    ratio = (target + 1) * (int(corpus.sum()) + BUCKETS) / ((corpus + 1) * (int(target.sum()) + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, doc_id: str, text: str) -> DataFrame:
    """``id, n_features, n_words, weight`` per document: the floored mean gain of all its features, 0 without any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                bucket, at, words = feature_buckets(pc.fill_null(block.column("text"), ""))
                features = np.bincount(at, minlength=block.num_rows)
                gain = np.zeros(block.num_rows, np.int64)
                np.add.at(gain, at, gains[bucket])
                weight = np.where(features, gain // np.maximum(features, 1), 0)
                yield pa.RecordBatch.from_arrays([block.column("id"), *map(pa.array, (features, words, weight))], names=["id", "n_features", "n_words", "weight"])

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(run, "id bigint, n_features bigint, n_words bigint, weight bigint")


def digits(rows: DataFrame, key: str) -> list[str]:
    """SQL for the digits of a 64-bit key, lowest first, leaving out bits that all rows share. Keys count as unsigned."""
    bits = rows.agg(F.bit_or(key).alias("any"), F.bit_and(key).alias("all")).first()
    if bits["any"] is None:
        return []
    differing = (bits["any"] ^ bits["all"]) % 2**64
    low, high = (differing & -differing).bit_length() - 1, differing.bit_length()
    passes = -(-(high - low) // DIGIT_BITS) if differing else 0
    width = -(-(high - low) // passes) if passes else 0
    return [f"shiftrightunsigned({key}, {low + i * width}) & {2**width - 1}" for i in range(passes)]


def radix_sort(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with their ``place`` from 0 on in ascending order of ``keys``, the last of which counts most.

    A pass takes one digit and sorts by counting: it counts each digit per
    stretch of the current order, sums the counts up to find where every digit
    of every stretch begins, and moves rows there in the order they had. So
    rows equal in one digit keep the order of the passes before. Stretches are
    bounded, and with them all groups, however many rows share a digit.
    """
    rows = keep(rows.withColumn("place", F.monotonically_increasing_id()))
    within = Window.partitionBy("digit", "stretch").orderBy("place")
    for digit in [d for key in keys for d in digits(rows, key)] or ["0"]:
        rows = rows.withColumns({"digit": F.expr(digit).cast("int"), "stretch": F.shiftright("place", STRETCH_BITS)})
        counts = rows.groupBy("digit", "stretch").agg(F.count("*").alias("n"))
        sizes = counts.groupBy("digit").agg(F.sum("n").alias("n"))  # one row per digit, at most 2 ** DIGIT_BITS
        begins = sizes.select("digit", (F.sum("n").over(Window.orderBy("digit")) - F.col("n")).alias("begin"))
        earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("stretch")) - F.col("n")
        offsets = counts.withColumn("earlier", earlier).join(F.broadcast(begins), "digit").select("digit", "stretch", (F.col("begin") + F.col("earlier")).alias("offset"))
        ranked = rows.withColumn("nth", F.row_number().over(within)).join(offsets, ["digit", "stretch"])
        rows = keep(ranked.withColumn("place", F.col("offset") + F.col("nth") - 1).drop("digit", "stretch", "offset", "nth"))
    return rows


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least :data:`MIN_WORDS` words, likelier the more they resemble ``target``.

    Returns per document ``doc_id, n_features, weight, score, rank``; the
    rank is null where it was not drawn. Null and empty texts have no features
    and weight 0. Equal scores go by the smaller id; a missing id counts as an
    empty one in the noise and comes last. An empty corpus gives no rows, and
    an empty target leaves all to the corpus counts and the noise.
    """
    gains = bucket_gains(count_buckets(docs, text), count_buckets(target, text))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0**32)))
    scored = keep(weigh(docs, gains, doc_id, text).withColumn("score", F.col("weight") + noise))

    able = F.col("n_words") >= MIN_WORDS
    totals = scored.agg(F.count_if(able).alias("able"), F.max("score").alias("best"), F.min("score").alias("worst")).first()
    if not totals["able"]:
        ordered = scored.withColumn("place", F.lit(0).cast("long"))
    else:
        #: Ids in unsigned order; then falling scores, with the documents that are never drawn behind all others.
        id_key = F.coalesce(F.col("id").bitwiseXOR(F.lit(-(2**63)).cast("long")), F.lit(-1).cast("long"))
        score_key = F.when(able, totals["best"] - F.col("score")).otherwise(totals["best"] - totals["worst"] + 1)
        ordered = radix_sort(scored.withColumns({"id_key": id_key, "score_key": score_key}), ["id_key", "score_key"])
    rank = F.when(F.col("place") < percent * totals["able"] // 100, F.col("place") + 1)
    return ordered.select(F.col("id").alias(doc_id), "n_features", "weight", "score", rank.alias("rank"))
