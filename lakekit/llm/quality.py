"""Quality scores from random-indexing word vectors and a small neural network.

Random indexing gives every word unit a fixed sparse vector of signs; a unit's
meaning is the sum of the vectors around all its occurrences in the corpus.
Those sums are plain additions, so each task adds up its own texts and Spark
adds the tasks. A document is the mean of its units, and a two-layer network
with a calibrated temperature turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.llm.labelled import MAX_LABELLED, labelled_sample
from lakekit.llm.texts import blocks, hash_words, map_texts, mix, split_words

#: Hashed word units; a fixed number keeps the vectors small at any corpus size.
UNITS = 1 << 14
SIZE = 32
#: Units that stand for a shape instead of a word.
CAPITALS, REPEATED = 0, 1


def word_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed units of each text in order, and where each text's units start.

    A word gives its letters and digits in lower case, its symbols if it has
    any, and marks for capitals and for repeating the word before it.
    """
    words = split_words(texts)
    bare = pc.replace_substring_regex(words.vocabulary, r"[^\p{L}\p{N}]+", "")
    marks = pc.replace_substring_regex(words.vocabulary, r"[\p{L}\p{N}]+", "")
    unit = lambda part, seed: np.where(pc.not_equal(part, "").to_numpy(zero_copy_only=False), (mix(hash_words(part) + np.uint64(seed)) % np.uint64(UNITS - 2)).astype(np.int32) + 2, -1)
    capitals = pc.and_(pc.utf8_is_upper(bare), pc.greater(pc.utf8_length(bare), 1)).to_numpy(zero_copy_only=False)
    by_word = np.stack([unit(pc.utf8_lower(bare), 0), unit(marks, 1), np.where(capitals, CAPITALS, -1)], axis=1).astype(np.int32)
    again = np.full(len(words.codes), -1, np.int32)
    again[1:][words.codes[1:] == words.codes[:-1]] = REPEATED
    first = words.starts[:-1]
    again[first[first < len(again)]] = -1
    units = np.hstack([by_word[words.codes], again[:, None]])
    present = units >= 0
    starts = np.concatenate([[0], np.cumsum(present.sum(axis=1))])[words.starts]
    return units[present], starts


def index_vectors() -> np.ndarray:
    """The two coordinates, one added and one subtracted, of each unit's fixed vector."""
    draws = mix(np.arange(2 * UNITS, dtype=np.uint64) + np.uint64(1 << 40)).reshape(2, UNITS)
    plus = draws[0] % np.uint64(SIZE)
    return np.stack([plus, (plus + 1 + draws[1] % np.uint64(SIZE - 1)) % np.uint64(SIZE)]).astype(np.int64)


def word_vectors(docs: DataFrame, text: str = "text", reach: int = 2) -> np.ndarray:
    """Vectors of all units from their neighbours up to ``reach`` away in every text of the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = index_vectors(), np.zeros(UNITS * SIZE, np.int64)
        for batch in batches:
            for block in blocks(batch, text):
                units, starts = word_units(pc.fill_null(block.column(text), ""))
                owner = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
                for step in range(1, reach + 1):
                    inside = owner[step:] == owner[:-step]
                    a, b = units[:-step][inside].astype(np.int64), units[step:][inside].astype(np.int64)
                    for one, other in ((a, b), (b, a)):
                        total += np.bincount(one * SIZE + index[0][other], minlength=len(total))
                        total -= np.bincount(one * SIZE + index[1][other], minlength=len(total))
        rows = total.reshape(UNITS, SIZE)
        used = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(rows[used, i]) for i in range(SIZE))], names=["unit", *sums])

    sums = [f"v{i}" for i in range(SIZE)]
    parts = docs.select(F.col(f"`{text}`").alias(text)).mapInArrow(run, ", ".join(f"{c} bigint" for c in ["unit", *sums]))
    table = parts.groupBy("unit").agg(*(F.sum(c).alias(c) for c in sums)).toArrow()
    vectors = np.zeros((UNITS, SIZE), np.float32)
    if table.num_rows:
        vectors[table["unit"].to_numpy()] = np.stack([table[c].to_numpy() for c in sums], axis=1)
    vectors -= vectors.sum(axis=0) / max(1, np.abs(vectors).sum()) * np.abs(vectors).sum(axis=1, keepdims=True)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean unit vector of each text, and zeros for a text without units."""
    units, starts = word_units(texts)
    pooled = np.zeros((len(texts), vectors.shape[1]), np.float32)
    filled = np.flatnonzero(np.diff(starts))
    step = 1 << 18
    for i in range(0, len(units), step):
        first, last = np.searchsorted(starts[1:], i, side="right"), np.searchsorted(starts[:-1], min(i + step, len(units)), side="left")
        own = filled[(filled >= first) & (filled < last)]
        pooled[own] += np.add.reduceat(vectors[units[i : i + step]], np.maximum(starts[own] - i, 0), axis=0)
    return pooled / np.maximum(np.diff(starts), 1)[:, None]


@dataclass
class Network:
    """Two dense layers over standardised inputs, and the temperature that calibrates their output."""

    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh((x - self.mean) / self.spread @ w1 + b1) @ w2 + b2)[:, 0]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 48, epochs: int = 60, rate: float = 0.01, seed: int = 7) -> Network:
    """Train on four fifths of the rows by Adam; the rest choose the temperature with the least log loss."""
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(x))
    held, order = order[: len(x) // 5], order[len(x) // 5 :]
    layers = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), draw.normal(0, hidden**-0.5, (hidden, 1)), np.zeros(1)]
    net = Network(x[order].mean(axis=0), x[order].std(axis=0) + 1e-6, layers)
    moments, count, size = [[np.zeros_like(p), np.zeros_like(p)] for p in layers], 0, 128
    for _ in range(max(epochs, 4000 * size // max(1, len(order)) // 4)):
        draw.shuffle(order)
        for i in range(0, len(order), size):
            rows = order[i : i + size]
            z = (x[rows] - net.mean) / net.spread
            h = np.tanh(z @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3], -30, 30))) - y[rows, None]) / len(rows)
            back = error @ layers[2].T * (1 - h**2)
            count += 1
            for p, g, m in zip(layers, (z.T @ back, back.sum(axis=0), h.T @ error, error.sum(axis=0)), moments):
                g = g + 1e-5 * p
                m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.999 * m[1] + 0.001 * g * g
                p -= rate * (m[0] / (1 - 0.9**count)) / (np.sqrt(m[1] / (1 - 0.999**count)) + 1e-8)
    if len(held):
        logits, loss = net.logits(x[held]), {}
        for temperature in np.geomspace(0.25, 16, 49):
            signed = np.where(y[held] > 0, logits, -logits) / temperature
            loss[float(temperature)] = np.logaddexp(0, -signed).mean()
        net.temperature = min(loss, key=loss.get)
    return net


@dataclass
class QualityModel:
    """Word vectors and the network that reads their means."""

    vectors: np.ndarray
    network: Network


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_LABELLED) -> QualityModel:
    """Word vectors from every document; the network from at most ``max_rows`` labelled ones outside the held-out fifth.

    With no labelled documents every score is one half.
    """
    vectors = word_vectors(docs)
    sample = labelled_sample(docs, labels, label, max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                pooled = pool(pc.fill_null(block.column("text"), ""), vectors)
                yield pa.RecordBatch.from_arrays([block.column("label"), pa.FixedSizeListArray.from_arrays(pooled.ravel(), SIZE).cast(pa.list_(pa.float32()))], names=["label", "x"])

    rows = sample.mapInArrow(run, "label int, x array<float>").toArrow()
    if not rows.num_rows:
        return QualityModel(vectors, Network(np.zeros(SIZE), np.ones(SIZE), [np.zeros((SIZE, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)]))
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, SIZE).astype(float)
    return QualityModel(vectors, fit_network(x, (rows["label"].to_numpy() > 0).astype(float)))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score", keep_text: bool = True) -> DataFrame:
    """``docs`` with the probability that each whole text is of good quality; null and empty texts are scored as texts without words."""
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def compute() -> Callable[[pa.Array], list[pa.Array]]:
        fitted = broadcast.value
        return lambda texts: [pa.array(fitted.network(pool(texts, fitted.vectors)), pa.float64())]

    return map_texts(docs, text, [T.StructField(score, T.DoubleType())], compute, keep_text)
