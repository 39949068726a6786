"""The language of every text, by a string kernel.

Two texts are alike to the degree that they hold the same runs of one to three
letters. Ridge regression on this kernel, one language against all others,
would compare every text with every training text; the Nyström method puts a
few landmark texts in their place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.llm.texts import Words, drop_words, map_texts, split_words

#: Letters in the longest runs. Three characters fit into one 64-bit number.
LONGEST = 3
#: Training texts per language, and how many of them are landmarks.
MAX_TEXTS = 400
MAX_LANDMARKS = 60
#: Different runs that are compared, at most: those found in most landmarks.
MAX_RUNS = 16_384
RIDGE = 0.1
#: Texts whose runs are held as one matrix.
ROWS = 256
UNKNOWN = "und"


def letter_words(texts: pa.Array) -> Words:
    """Words in lower case, without anything but letters; words without letters are left out."""
    words = split_words(texts)
    letters = pc.utf8_lower(pc.replace_substring_regex(words.vocabulary, r"\P{L}+", ""))
    return drop_words(Words(words.codes, words.starts, letters), pc.equal(letters, ""))


def word_runs(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The runs of letters in each word as numbers, blanks before and after it included, and the word each is in."""
    text = " " + " ".join(vocabulary.to_pylist()) + " "
    letters = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    blank = letters == 0x20
    word = np.cumsum(blank) - 1  # the blank before a word counts as its own
    runs, owners, run = [], [], np.zeros(len(letters), np.int64)
    for size in range(1, LONGEST + 1):
        run = run[: len(letters) - size + 1] << 21 | letters[size - 1 :]
        inside = np.ones(len(run), bool)
        for step in range(1, size - 1):  # a blank may only stand at the ends
            inside &= ~blank[step : len(run) + step]
        if size < 3:
            inside &= ~(blank[: len(run)] & blank[size - 1 :])
        runs.append(run[inside])
        owners.append(word[: len(run)][inside])
    return np.concatenate(runs), np.concatenate(owners)


def presence(words: Words, known: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(first text, matrix)`` for each :data:`ROWS` texts: 1 where a text holds a run of the sorted array ``known``."""
    runs, owners = word_runs(words.vocabulary)
    at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
    found = known[at] == runs
    order = np.argsort(owners[found], kind="stable")
    column = at[found][order]
    ends = np.searchsorted(owners[found][order], np.arange(len(words.vocabulary) + 1))
    texts = len(words.starts) - 1
    text = np.repeat(np.arange(texts), np.diff(words.starts))
    pairs = np.unique(text * max(1, len(words.vocabulary)) + words.codes)  # each word of a text once
    text, word = np.divmod(pairs, max(1, len(words.vocabulary)))
    for first in range(0, texts, ROWS):
        low, high = np.searchsorted(text, (first, first + ROWS))
        begin, count = ends[word[low:high]], ends[word[low:high] + 1] - ends[word[low:high]]
        each = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
        matrix = np.zeros((min(ROWS, texts - first), len(known)), np.float32)
        matrix[np.repeat(text[low:high] - first, count), column[each]] = 1
        yield first, matrix


@dataclass
class LanguageModel:
    """Languages, the runs compared, and what each run adds to each language."""

    languages: list[str]
    runs: np.ndarray
    weights: np.ndarray

    def decide(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Position of each text's language, -1 where it has no letters, and a score from 0 to 1."""
        words = letter_words(texts)
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        if not self.languages:
            return best, score
        for first, matrix in presence(words, self.runs):
            length = np.sqrt(np.maximum(matrix.sum(axis=1), 1))
            values = matrix @ self.weights / length[:, None]
            rows = slice(first, first + len(matrix))
            best[rows], score[rows] = values.argmax(axis=1), np.clip((1 + values.max(axis=1)) / 2, 0, 1)
        silent = np.diff(words.starts) == 0
        best[silent], score[silent] = -1, 0
        return best, score


def training_texts(docs: DataFrame, lang: str, doc_id: str, text: str, max_texts: int) -> DataFrame:
    """``lang, nth, text`` of at most ``max_texts`` documents per language, picked by a hash of their ids.

    Ids are picked first, so that texts are only read for those; the picked
    ones are broadcast, at most ``max_texts`` per language.
    """
    ids = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text"))
    ids = ids.where("id is not null and lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id", F.lit(7)), "id")
    picked = ids.select("id", "lang").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= max_texts)
    picked = picked.groupBy("id", "lang").agg(F.min("nth").alias("nth"))
    return ids.join(F.broadcast(picked), ["id", "lang"]).select("lang", "nth", "text")


def fit_languages(docs: DataFrame, lang: str = "lang", doc_id: str = "doc_id", text: str = "text", max_texts: int = MAX_TEXTS) -> LanguageModel:
    """Learn the languages of column ``lang`` from at most ``max_texts`` texts each.

    Null languages and texts take no part. Without any labelled text the model
    knows no language and calls every text unknown.
    """
    sample = training_texts(docs, lang, doc_id, text, max_texts).toPandas().sort_values(["lang", "nth", "text"], ignore_index=True)
    words = letter_words(pa.array(sample["text"], pa.string()))
    spoken = np.flatnonzero(np.diff(words.starts))
    languages = sorted(sample["lang"][spoken].unique())
    if not languages:
        return LanguageModel([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32))
    sample = sample.iloc[spoken].reset_index(drop=True)
    landmark = sample.groupby("lang").cumcount() < MAX_LANDMARKS

    shown = letter_words(pa.array(sample["text"][landmark], pa.string()))
    known = np.unique(word_runs(shown.vocabulary)[0])
    held = sum(matrix.sum(axis=0) for _, matrix in presence(shown, known))
    known = np.sort(known[np.argsort(-held, kind="stable")[:MAX_RUNS]])

    texts = letter_words(pa.array(sample["text"], pa.string()))
    unit = lambda matrix: matrix / np.sqrt(np.maximum(matrix.sum(axis=1, keepdims=True), 1))
    marks = np.vstack([unit(m) for _, m in presence(shown, known)])
    alike = np.vstack([unit(m) @ marks.T for _, m in presence(texts, known)]).astype(np.float64)

    # Nyström: coordinates in which products of texts are their kernel values, as far as the landmarks tell
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    to_coordinates = vectors[:, kept] / np.sqrt(values[kept])
    coordinates = alike @ to_coordinates
    wanted = np.where(sample["lang"].to_numpy()[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    ridge = np.linalg.solve(coordinates.T @ coordinates + RIDGE * np.eye(kept.sum()), coordinates.T @ wanted)
    # A text's kernel values are its runs times those of the landmarks, so both products are carried out once, here
    return LanguageModel(languages, known, (marks.T @ (to_coordinates @ ridge)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang_pred", score: str = "score", keep_text: bool = True) -> DataFrame:
    """``docs`` with the ``language`` of each whole text and a ``score`` from 0 to 1.

    Null texts and texts without a letter are called :data:`UNKNOWN`, with
    score 0. Columns that have the results' names are replaced.
    """

    def compute() -> Callable[[pa.Array], list[pa.Array]]:
        names = pa.array([*model.languages, UNKNOWN], pa.string())

        def apply(texts: pa.Array) -> list[pa.Array]:
            best, scores = model.decide(texts)
            return [names.take(pa.array(np.where(best < 0, len(names) - 1, best))), pa.array(scores, pa.float64())]

        return apply

    return map_texts(docs, text, [T.StructField(language, T.StringType()), T.StructField(score, T.DoubleType())], compute, keep_text)
