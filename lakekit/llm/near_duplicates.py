"""Near-duplicate classes of documents by probability MinHash.

Each distinct five-word shingle of a text is a Poisson process; every arrival
falls into one register of the signature, and the first arrival in a register
wins it. All processes have the same rate, however often a shingle occurs, so
two signatures agree in a register with the probability that links are defined
by: the share of distinct shingles that the texts have in common. A text's later
arrivals are not drawn once they cannot win any register.

Equal texts are put together first. Bands of the signatures deal the rest into
buckets. In each bucket the texts that share most buckets with others, the
likely originals, lead: all members of other classes are compared with them.
A few such rounds settle all small buckets and join most members of large ones.
A large bucket that stays apart after a round, as where texts only share a
passage, is given no more leaders. What is left of the large buckets is
compared in blocks of bounded size, inside tasks that return only the pairs
whose finer signatures agree, so the pairs of a bucket are never listed and
none is passed over. Every link is confirmed on the whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.llm.kept import keep
from lakekit.llm.texts import blocks, hash_words, map_texts, mix, shingles, split_words

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5
#: Pairs whose signatures agree in a smaller share of the registers are not read again. A pair of
#: similarity 0.8 stays below it with a probability of about one in fifty thousand.
AGREEMENT = 0.65
#: Leaders per bucket in each round; the buckets that are larger than their sum go on in blocks.
LEADERS = (1, 2, 4, 8)
#: Registers of the finer signature that large buckets are compared by, and the share that must agree.
#: A pair of similarity 0.8 stays below it with a probability of about one in a million.
FINE, FINE_AGREEMENT = 1024, 0.74
#: Members in a block. Two blocks meet in one task.
BLOCK = 1024
UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)


def signatures(keys: np.ndarray, starts: np.ndarray, registers: int) -> np.ndarray:
    """Probability MinHash signatures, one row of 32-bit values per text.

    ``keys`` are distinct within each text; the keys of text i lie in
    ``keys[starts[i]:starts[i + 1]]``. A text without keys gets a row of ones.
    """
    texts = len(starts) - 1
    best = np.full(texts * registers, UNSET)
    owner = np.repeat(np.arange(texts), np.diff(starts))
    time = np.zeros(len(keys))
    draws, until = 0, 1
    while len(keys):
        while draws < until:
            draws += 1
            random = mix(keys + np.uint64(draws * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
            time = time - np.log(((random >> np.uint64(24)).astype(float) + 0.5) * 2.0**-40)
            register = ((random & np.uint64(0xFFFFFF)) * np.uint64(registers) >> np.uint64(24)).astype(np.int64)
            arrival = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(best, owner * registers + register, arrival | (keys & np.uint64(0xFFFFFFFF)))
        last = best.reshape(texts, registers).max(axis=1)
        open_ = (last == UNSET)[owner] | (time < (last >> np.uint64(32)).astype(np.uint32).view(np.float32)[owner])
        keys, owner, time = keys[open_], owner[open_], time[open_]
        until += min(until, 32)
    return (best & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(texts, registers)


def text_signatures(texts: pa.Array, registers: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the texts' distinct shingles, and their number."""
    words = split_words(texts)
    hashes, starts = shingles(hash_words(words.vocabulary)[words.codes], words.starts, SHINGLE)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(starts))
    order = np.argsort(mix(hashes + owner * np.uint64(0x9E3779B97F4A7C15)), kind="stable")
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])) if len(hashes) else order
    first = first[np.argsort(owner[first], kind="stable")]
    sizes = np.bincount(owner[first].astype(np.int64), minlength=len(texts))
    return signatures(hashes[first], np.concatenate([[0], np.cumsum(sizes)]), registers), sizes


def sign_documents(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` without its text, with ``signature`` (one byte per register) and the hash of each ``band``."""

    def compute() -> Callable[[pa.Array], list[pa.Array]]:
        def apply(texts: pa.Array) -> list[pa.Array]:
            rows, sizes = text_signatures(texts, BANDS * ROWS)
            bands = np.zeros((len(rows), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for column in np.moveaxis(rows.reshape(-1, BANDS, ROWS), 2, 0):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + column)
            ends = pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32))
            return [pa.array([r.tobytes() for r in rows.astype(np.uint8)], pa.binary()), pa.ListArray.from_arrays(ends, pa.array(bands[sizes > 0].ravel().view(np.int64)))]

        return apply

    return map_texts(docs, text, [T.StructField("signature", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))], compute, keep_text=False)


def finer_signatures(texts: DataFrame) -> DataFrame:
    """``node, fine``: long signatures that estimate the share of common distinct shingles."""

    def compute() -> Callable[[pa.Array], list[pa.Array]]:
        return lambda block: [pa.array([r.tobytes() for r in text_signatures(block, FINE)[0].astype(np.uint8)], pa.binary())]

    return map_texts(texts.select("node", "text"), "text", [T.StructField("fine", T.BinaryType())], compute, keep_text=False)


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those ``pairs`` (a, b) whose texts share at least the required part of their distinct shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text_a"):
                words = split_words(pa.concat_arrays([block.column("text_a"), block.column("text_b")]))
                hashes, starts = shingles(hash_words(words.vocabulary)[words.codes], words.starts, SHINGLE)
                sets = [np.unique(hashes[s:e]) for s, e in zip(starts, starts[1:])]
                n = block.num_rows
                common = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(sets[:n], sets[n:])])
                total = np.array([len(a) + len(b) for a, b in zip(sets[:n], sets[n:])]) - common
                similar = pa.array(common >= SIMILARITY * total)
                yield pa.RecordBatch.from_arrays([block.column(c).filter(similar) for c in ("a", "b")], names=["a", "b"])

    pairs = keep(pairs)  # of known size, so that only the texts of pairs move where the pairs are few
    side = lambda key: texts.select(F.col("node").alias(key), F.col("text").alias(f"text_{key}"))
    second = side("b").join(pairs.select("b"), "b", "left_semi")
    return pairs.join(side("a"), "a").join(second, "b").mapInArrow(run, "a bigint, b bigint")


def join_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (node, class) after joining the classes that ``links`` (a, b) connect; the smallest node names a class."""
    named = links.join(classes.select(F.col("node").alias("a"), F.col("class").alias("x")), "a").join(classes.select(F.col("node").alias("b"), F.col("class").alias("y")), "b")
    edges = keep(named.where("x <> y").select("x", "y").distinct())
    edges = edges.union(edges.select("y", "x"))
    labels = keep(edges.select(F.col("x").alias("old"), F.col("x").alias("new")).distinct())
    while True:
        near = edges.join(labels.select(F.col("old").alias("y"), "new"), "y").groupBy(F.col("x").alias("old")).agg(F.min("new").alias("near"))
        lower = labels.join(near, "old").select("old", F.least("new", "near").alias("via"), F.col("new").alias("was"))
        step = lower.join(labels.select(F.col("old").alias("via"), F.col("new").alias("far")), "via").select("old", F.least("via", "far").alias("new"), "was")
        step = keep(step)
        labels = step.select("old", "new")
        if step.where("new <> was").isEmpty():
            break
    renamed = classes.join(labels.withColumnRenamed("old", "class"), "class", "left")
    return keep(renamed.select("node", F.coalesce("new", "class").alias("class")))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, class_id``, the smallest id among the documents it is linked to.

    Documents are linked when their texts are equal or share at least 0.8 of
    their distinct five-word shingles; a text of fewer words has one shingle,
    all its words. Null texts count as empty, and all empty texts are equal.
    Documents without an id are left out; repeated ids are one document per
    distinct text, all in one class.
    """
    rows = docs.where(F.col(f"`{doc_id}`").isNotNull()).select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    same_text = ["long_hash", "short_hash", "length"]
    signed = keep(sign_documents(rows.select("*", F.xxhash64("text").alias("long_hash"), F.hash("text").alias("short_hash"), F.length("text").alias("length")), "text"))
    first = signed.groupBy(*same_text).agg(F.min("doc_id").alias("node"))
    same = keep(signed.select("doc_id", *same_text).join(first, same_text).select("doc_id", "node"))
    signed = keep(signed.join(first, same_text).where("doc_id = node").select("node", "signature", "bands").dropDuplicates(["node", "signature"]))
    classes = signed.select("node", F.col("node").alias("class")).distinct()
    banded = signed.select("node", F.explode("bands").alias("bucket"))
    size = banded.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("size")).where("low < high")
    shared = keep(banded.join(size, "bucket").select("bucket", "node", "size"))
    members = keep(shared.join(shared.groupBy("node").agg(F.sum(F.col("size") - 1).alias("company")), "node").drop("size"))
    texts = rows.withColumnRenamed("doc_id", "node")
    crowds = members.limit(0)
    for count in LEADERS:
        if members.isEmpty():
            break
        turn = F.struct(-F.col("company"), F.xxhash64("node", F.lit(3)))
        slots = F.pmod(F.xxhash64("node", F.lit(5)), F.lit(count))
        leaders = members.groupBy("bucket", slots.alias("slot")).agg(F.min_by("node", turn).alias("leader")).select("bucket", "leader")
        named = members.join(classes, "node")
        led = leaders.join(classes.select(F.col("node").alias("leader"), F.col("class").alias("leader_class")), "leader")
        pairs = named.join(led, "bucket").where(F.col("class") != F.col("leader_class"))
        pairs = pairs.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
        links = keep(similar_pairs(agreeing(pairs, signed), texts))
        if not links.isEmpty():
            classes = join_classes(classes, links)
        rest = members.join(leaders.withColumnRenamed("leader", "node"), ["bucket", "node"], "left_anti")
        firsts = F.count_if(F.col("class") == F.col("node")).alias("firsts")
        split = rest.join(classes, "node").groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("size"), firsts).where("low < high")
        # Where most members are the first of their class, leaders join few of them.
        apart = (F.col("size") > sum(LEADERS)) & (F.col("firsts") > F.col("size") / 2)
        members = keep(rest.join(split.select("bucket", apart.alias("apart")), "bucket"))
        if count == LEADERS[0]:
            texts = keep(texts.join(members.select("node").distinct(), "node", "left_semi"))
        crowds = crowds.unionByName(members.where("apart").drop("apart"))
        members = members.where("NOT apart").drop("apart")
    members = crowds.unionByName(members)
    if not members.isEmpty():
        links = keep(similar_pairs(agreeing_in_blocks(members, classes, signed, texts), texts))
        if not links.isEmpty():
            classes = join_classes(classes, links)
    return same.join(classes, "node").groupBy("doc_id").agg(F.min("class").alias("class_id"))


def agreeing(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The ``pairs`` whose signatures agree in enough registers to be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("of_a", "of_b"))
            enough = pa.array((a == b).mean(axis=1) >= AGREEMENT) if batch.num_rows else pa.array([], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(enough) for c in ("a", "b")], names=["a", "b"])

    side = lambda key: signed.select(F.col("node").alias(key), F.col("signature").alias(f"of_{key}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a bigint, b bigint")


def agreeing_in_blocks(members: DataFrame, classes: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs (a, b) of a bucket's ``members`` in different classes whose signatures, coarse and fine, agree enough.

    A pair that shares several buckets is returned from the first of them only.
    """

    def compare(group: pa.Table) -> pa.Table:
        node, label, part, low, high, bucket = (group.column(c).to_numpy() for c in ("node", "class", "part", "low", "high", "bucket"))
        registers = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(len(node), -1)
        bands = group.column("bands").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        same = np.zeros((len(left), len(right)), np.uint8)
        for column in registers.T:
            same += column[left][:, None] == column[right]
        x, y = np.nonzero((same >= AGREEMENT * registers.shape[1]) & (label[left][:, None] != label[right]))
        x, y = left[x], right[y]
        first = (bands[x] == bands[y]).argmax(axis=1)
        once = (bands[x, first] == bucket[0]) & ((part[x] != part[y]) | (node[x] < node[y]))
        x, y = x[once], y[once]
        fine = np.frombuffer(b"".join(group.column("fine").to_pylist()), np.uint8).reshape(len(node), -1)
        share = [(fine[x[i : i + BLOCK]] == fine[y[i : i + BLOCK]]).mean(axis=1) for i in range(0, len(x), BLOCK)]
        close = np.concatenate([np.zeros(0), *share]) >= FINE_AGREEMENT
        x, y = node[x[close]], node[y[close]]
        return pa.table({"a": np.minimum(x, y), "b": np.maximum(x, y)})

    parts = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node", F.lit(7)), F.col("parts")).cast("int")
    dealt = members.select("bucket", "node").join(parts, "bucket").withColumn("part", part)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("bucket", "node", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    left = members.select("node").distinct()
    fine = keep(finer_signatures(texts.join(left, "node", "left_semi")).distinct())
    rows = dealt.join(classes, "node").join(signed, "node").join(fine, "node")
    return rows.groupBy("bucket", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those whose class has a document with a smaller id; documents without an id stay."""
    classes = near_duplicate_classes(docs, doc_id, text)
    copies = classes.where("class_id < doc_id").select(F.col("doc_id").alias(doc_id))
    return docs.join(copies, doc_id, "left_anti")
