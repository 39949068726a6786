"""Tokenised corpora as concatenated ids with Elias-Fano encoded document boundaries.

A token file is a Parquet table, so it can be written to any store Spark
reaches. Each row is one shard: documents next to each other in doc_id order,
their ids in one binary array of the narrowest width that holds the
vocabulary, and two monotone sequences, the documents' ends in that array and
their doc_ids, in Elias-Fano form. A sequence of n values up to u takes about
n * (2 + log2(u / n)) bits, and :func:`select` finds any value without
unpacking the others.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.llm.byte_bpe import library_text_encoder
from lakekit.llm.texts import blocks

#: Ids after which a shard is closed; a longer document fills one alone.
SHARD_IDS = 1 << 21
#: Shards whose starts are sent to every executor, at most; each takes about 200 bytes.
BROADCAST_SHARDS = 100_000
#: One position of the upper bits is stored for so many values.
SAMPLED = 64

SHARDS = """first_doc bigint, n_docs int, n_null int, n_ids bigint, id_bytes int, ids binary,
ends_base bigint, ends_low_bits int, ends_low binary, ends_high binary, ends_samples binary,
docs_base bigint, docs_low_bits int, docs_low binary, docs_high binary, docs_samples binary"""


class Monotone:
    """A non-decreasing sequence in Elias-Fano form.

    Each value less ``base`` is cut in two: the ``low_bits`` lower bits are
    packed side by side, and value i sets bit ``(value >> low_bits) + i`` of
    ``high``. ``samples`` holds the position of every 64th set bit.
    """

    def __init__(self, base: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.base, self.low_bits, self.low, self.high, self.samples = base, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> Monotone:
        if not len(values):
            return cls(0, 0, b"", b"", b"")
        base = int(values[0])
        rest = (values - values[0]).astype(np.uint64)
        low_bits = max(0, (int(rest[-1]) // len(rest)).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = ((rest[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
        at = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(rest))
        high = np.zeros(int(at[-1]) + 1, np.uint8)
        high[at] = 1
        pack = lambda bits: np.packbits(bits.ravel(), bitorder="little").tobytes()
        return cls(base, low_bits, pack(low), pack(high), at[::SAMPLED].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """Value i: the position of the i-th set upper bit gives its upper part."""
        at = int(np.frombuffer(self.samples, "<u4", 1, i // SAMPLED * 4)[0])
        left = i % SAMPLED
        byte, skip = divmod(at, 8)
        word = self.high[byte] >> skip << skip
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        upper = byte * 8 + (word & -word).bit_length() - 1 - i
        first = i * self.low_bits
        packed = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little")
        return self.base + (upper << self.low_bits | packed >> first % 8 & (1 << self.low_bits) - 1)

    def fields(self) -> list:
        return [self.base, self.low_bits, self.low, self.high, self.samples]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str, text: str = "text", doc_id: str = "doc_id") -> None:
    """Write the ids of every whole text, each closed by ``end_id``, to a new table at ``path``.

    Documents lie in ascending ``doc_id`` order over the shards; those
    without one come first. Null and empty texts hold the end id alone.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def shard(ids: list[pa.Array], ends: list[np.ndarray], tokens: list[np.ndarray]) -> pa.RecordBatch:
        places = pa.concat_arrays(ids)
        known = places.drop_null().to_numpy()
        joined = np.concatenate(tokens)
        row = [int(known[0]) if len(known) else None, len(places), places.null_count, len(joined), joined.itemsize, joined.tobytes()]
        row += Monotone.encode(np.concatenate(ends)).fields() + Monotone.encode(known).fields()
        return pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, row))], SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_text_encoder(broadcast.value)
        wide = "<u2" if max(end_id, encoder.largest_id) < 1 << 16 else "<u4"
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            for block in blocks(batch, "text"):
                encoded = encoder(pc.fill_null(block.column("text"), ""))
                ends = encoded.offsets.to_numpy()[1:]
                tokens = np.insert(encoded.values.to_numpy().astype(wide), ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1, dtype=np.int64)
                first = 0
                while first < len(ends):  # documents that fit into the shard, or a single one that is larger
                    begin = int(ends[first - 1]) if first else 0
                    last = int(np.searchsorted(ends, begin + SHARD_IDS - size, side="right"))
                    if last <= first and held:
                        yield shard(*zip(*held))
                        held, size = [], 0
                        continue
                    last = max(last, first + 1)
                    held.append((block.column("doc_id")[first:last], ends[first:last] - begin + size, tokens[begin : ends[last - 1]]))
                    size += int(ends[last - 1]) - begin
                    first = last
        if held:
            yield shard(*zip(*held))

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, SHARDS).write.parquet(path)


def arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(","))])


SCHEMA = arrow_schema(SHARDS)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document ``doc_id, start, n_tokens, token_ids``: start counts the ids of all documents before it."""
    return read_with(spark, path, "token_ids binary", lambda ids: ids.astype("<u4").tobytes(), pa.binary())


def read_with(spark: SparkSession, path: str, field: str, compute, kind: pa.DataType) -> DataFrame:
    """Documents of a token file with ``compute`` applied to each one's ids.

    Shard starts are sums over the shards' small headers, one row per shard.
    """
    shards = spark.read.parquet(path)
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "shard").rowsBetween(Window.unboundedPreceding, -1)
    keyed = shards.withColumn("shard", F.struct("_metadata.file_path", "_metadata.row_index"))
    starts = keyed.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", field.split()[0]]
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in (*SCHEMA.names, "shard_start")}
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
                ends = Monotone(*(row[f"ends_{k}"] for k in ("base", "low_bits", "low", "high", "samples")))
                docs = Monotone(*(row[f"docs_{k}"] for k in ("base", "low_bits", "low", "high", "samples")))
                bounds = [0, *map(ends.select, range(row["n_docs"]))]
                known = [None] * row["n_null"] + [docs.select(k) for k in range(row["n_docs"] - row["n_null"])]
                spans = list(zip(bounds, bounds[1:]))
                columns = [
                    pa.array(known, pa.int64()),
                    pa.array([row["shard_start"] + a for a, _ in spans], pa.int64()),
                    pa.array([b - a for a, b in spans], pa.int64()),
                    pa.array([compute(ids[a:b]) for a, b in spans], kind),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    if shards.count() <= BROADCAST_SHARDS:
        starts = F.broadcast(starts)  # else the shards themselves would move
    return keyed.join(starts, "shard").drop("shard").mapInArrow(run, f"doc_id bigint, start bigint, n_tokens bigint, {field}")


def token_file_checksums(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Write ``docs`` as token files under ``folder`` and report each document's place, length and CRC-32 as read back."""
    path = f"{folder.rstrip('/')}/token-files-{uuid.uuid4().hex}"
    write_token_files(docs, tokenizer, end_id, path)
    return read_with(docs.sparkSession, path, "ids_crc32 bigint", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), pa.int64())
