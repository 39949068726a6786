"""Language identification: held-out accuracy, the kernel it stands for, and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lakekit.llm.language_id import fit_languages, identify_languages, letter_words, presence, word_runs
from lakekit.llm.queries import document_languages


def runs_of(text: str) -> set[str]:
    padded = [f" {w} " for w in "".join(c.lower() if c.isalpha() or c.isspace() else "" for c in text).split()]
    return {w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)} - {" "}


def code(run: str) -> int:
    number = 0
    for letter in run:
        number = number << 21 | ord(letter)
    return number


def test_runs_equal_those_of_plain_python():
    texts = ["", "A cat, a Cat!", "l'été 12 日本語 x", "a"]
    words = letter_words(pa.array(texts))
    known = np.array(sorted({code(r) for t in texts for r in runs_of(t)}))
    assert set(word_runs(words.vocabulary)[0].tolist()) == set(known.tolist())
    matrix = np.vstack([m for _, m in presence(words, known)])
    for text, row in zip(texts, matrix):
        assert set(known[row > 0].tolist()) == {code(r) for r in runs_of(text)}


def test_held_out_documents_are_recognised(spark, sf):
    found = document_languages(spark, sf).join(spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in found if r["held_out"] and r["lang"]]
    assert len(held) > 200 and sum(r["lang"] == r["lang_pred"] for r in held) >= 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_odd_rows(spark):
    """Nulls, texts without letters, a very long text, a missing id, and columns named like the results. Sentences are made up."""
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "the house and the tree", None), (None, "the", "fr"), (4, None, "en"), (5, "12 -- 7", "de"), (6, "", None), (7, "und der die das " * 50_000, None)]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id bigint, text string, lang string, score string")
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, fit_languages(docs)).collect()}
    assert found == {1: "en", 2: "de", 3: "en", None: "en", 4: "und", 5: "und", 6: "und", 7: "de"}
    unlabelled = fit_languages(docs.where("lang is null"))
    assert {r["lang_pred"] for r in identify_languages(docs, unlabelled).collect()} == {"und"}
    assert identify_languages(docs.limit(0), unlabelled).count() == 0
