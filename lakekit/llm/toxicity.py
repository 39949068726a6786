"""Toxicity scores by weak supervision.

Many weak voters, each a word or a beginning of words, mark texts that contain
them. A generative model of the votes estimates how often each voter speaks in
toxic and in clean texts and which voters repeat each other, without looking
at labels, and gives every training text a probability. A linear classifier
learned from those probabilities scores the corpus.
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
from lakekit.llm.texts import blocks, map_texts, plain_words

#: Insults that vote whatever the labels hold, as words or, with a dash, as beginnings of words.
LEXICON = ["asshole", "bastard", "bitch", "crap-", "cunt", "damn", "disgust-", "dumb-", "fuck-", "idiot-", "loser-", "moron-", "pathetic", "retard-", "scum-", "shit-", "slut", "stupid-", "trash", "whore", "worthless"]
#: Lengths of the beginnings that may vote.
BEGINNINGS = (4, 5, 6, 7, 8)
MAX_VOTERS = 600
#: Share of the toxic texts in which a pattern must occur to vote.
SUPPORT = 0.02
#: Correlation inside a class from which two voters repeat each other.
REPEATS = 0.7


def patterns(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """The patterns each word matches: the word itself, then its beginning of each length, null where it is no longer."""
    yield vocabulary
    for length in BEGINNINGS:
        begin = pc.binary_join_element_wise(pc.utf8_slice_codeunits(vocabulary, 0, length), "-", "")
        yield pc.if_else(pc.greater_equal(pc.utf8_length(vocabulary), length), begin, None)


def count_patterns(sample: DataFrame) -> DataFrame:
    """Per pattern of the labelled ``sample`` the number of toxic and of clean texts that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words = plain_words(pc.fill_null(block.column("text"), ""))
                toxic = block.column("label").to_numpy() > 0
                text = np.repeat(np.arange(len(toxic)), np.diff(words.starts))
                for found in patterns(words.vocabulary):
                    encoded = found.dictionary_encode()
                    codes = pc.fill_null(encoded.indices, -1).to_numpy(zero_copy_only=False)[words.codes]
                    size = len(encoded.dictionary)
                    seen = np.unique(text[codes >= 0] * size + codes[codes >= 0])
                    hits = [np.bincount(seen[toxic[seen // size] == kind] % size, minlength=size) for kind in (True, False)] if size else [[], []]
                    yield pa.RecordBatch.from_arrays([encoded.dictionary, *(pa.array(h, pa.int64()) for h in hits)], names=["pattern", "toxic", "clean"])

    counts = sample.mapInArrow(run, "pattern string, toxic bigint, clean bigint")
    return counts.groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def choose_voters(sample: DataFrame) -> list[str]:
    """The fixed lexicon and the patterns that speak far more often in the sample's toxic texts.

    Equal texts count once, so that the words of a copied text do not pass for a pattern.
    """
    sample = sample.dropDuplicates(["text"])
    totals = sample.agg(F.count_if(F.col("label") > 0).alias("toxic"), F.count_if(F.col("label") <= 0).alias("clean")).first()
    if not totals["toxic"] or not totals["clean"]:
        return LEXICON
    rates = (F.col("toxic") + 0.1) / totals["toxic"], (F.col("clean") + 0.5) / totals["clean"]
    enough = max(3, totals["toxic"] * SUPPORT)
    counted = count_patterns(sample).where((F.col("toxic") >= enough) & (rates[0] > 30 * rates[1]))
    best = counted.orderBy((F.col("toxic") * F.log(rates[0] / rates[1])).desc(), "pattern").limit(MAX_VOTERS)
    return list(dict.fromkeys([*LEXICON, *(row["pattern"] for row in best.collect())]))


def pattern_hits(texts: pa.Array, voters: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, voter) positions, each once, for the voters found in each text."""
    words = plain_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(words.starts))
    pairs = [np.zeros(0, np.int64)]
    for found in patterns(words.vocabulary):
        voter = pc.fill_null(pc.index_in(found, value_set=voters, skip_nulls=True), -1).to_numpy(zero_copy_only=False)[words.codes]
        hit = np.flatnonzero(voter >= 0)
        pairs.append(text[hit] * len(voters) + voter[hit])
    return np.divmod(np.unique(np.concatenate(pairs)), len(voters))


def vote_matrix(sample: DataFrame, voters: list[str]) -> np.ndarray:
    """One row per sampled text and one column per voter: 1 where it speaks. Bounded by both numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value_set = pa.array(voters)
        for batch in batches:
            for block in blocks(batch, "text"):
                text, voter = pattern_hits(pc.fill_null(block.column("text"), ""), value_set)
                ends = np.searchsorted(text, np.arange(block.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(voter, pa.int32()))], names=["voters"])

    rows = sample.select("text").mapInArrow(run, "voters array<int>").toArrow().column("voters").combine_chunks()
    votes = np.zeros((len(rows), len(voters)), np.float32)
    if len(rows):
        votes[np.repeat(np.arange(len(rows)), pc.list_value_length(rows)), rows.flatten()] = 1
    return votes


def label_model(votes: np.ndarray, share: float, steps: int = 25) -> np.ndarray:
    """Probability that each row is toxic, from the votes alone and the expected ``share`` of toxic rows.

    Expectation maximisation over a hidden class. A silent voter says nothing,
    since each speaks about its own language or kind of insult; only the
    silence of all is evidence, and counts as one more voter. Votes count less
    the more their voter agrees with others inside a class, since such voters
    repeat one piece of evidence.
    """
    silent = ~votes.any(axis=1)
    toxic = np.where(silent, 0.01, 0.95)
    for _ in range(steps):
        sides = toxic, 1 - toxic
        speaks = [(side @ votes + 0.01) / (side.sum() + 1) for side in sides]
        left = votes - np.outer(toxic, speaks[0]) - np.outer(1 - toxic, speaks[1])
        scale = np.sqrt((left**2).sum(axis=0)) + 1e-6
        alike = (left.T @ left) / np.outer(scale, scale)
        said = np.maximum(np.log(speaks[0] / speaks[1]), 0) / np.maximum(1, np.where(alike > REPEATS, alike, 0).sum(axis=1))
        quiet = [(side @ silent + 0.01) / (side.sum() + 1) for side in sides]
        odds = np.log(share / (1 - share)) + votes @ said + silent * np.log(quiet[0] / quiet[1])
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def fit_linear(features: np.ndarray, target: np.ndarray, steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities as targets, by Adam over all rows."""
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    w, mean, spread = np.zeros(x.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        slope = (1 / (1 + np.exp(-(x @ w))) - target) @ x / len(x)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    return w[:-1], float(w[-1])


@dataclass
class ToxicityModel:
    """Weight of each pattern, and the score's offset."""

    voters: list[str]
    weights: np.ndarray
    offset: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled documents outside the held-out fifth.

    Without labelled documents of both kinds the fixed lexicon decides alone.
    """
    sample = labelled_sample(docs, labels, label, max_rows)
    voters = choose_voters(sample)
    counts = sample.agg(F.avg(F.col("label").cast("double")).alias("share")).first()
    share = counts["share"]
    if share is None or not 0 < share < 1:
        return ToxicityModel(voters, np.full(len(voters), 6.0), -3.0)
    votes = vote_matrix(sample, voters)
    return ToxicityModel(voters, *fit_linear(votes, label_model(votes, share)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score", keep_text: bool = True) -> DataFrame:
    """``docs`` with the probability that each whole text is toxic; null and empty texts get the lowest score."""

    def compute() -> Callable[[pa.Array], list[pa.Array]]:
        voters = pa.array(model.voters)

        def apply(texts: pa.Array) -> list[pa.Array]:
            text_at, voter = pattern_hits(texts, voters)
            odds = model.offset + np.bincount(text_at, model.weights[voter], len(texts))
            return [pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))]

        return apply

    return map_texts(docs, text, [T.StructField(score, T.DoubleType())], compute, keep_text)
