"""The similarity join against all pairs, and what it looks at when every set shares a word."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lakekit.operators import similarity
from lakekit.operators.similarity import first_words, lookups, rarest_first, similar_sets, word_bits, words_of
from lakekit.plans.matching import similar_products_of

SETS = "id bigint, words array<string>"


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.7, 1.0])
def test_pairs_equal_those_of_a_full_comparison(spark, threshold):
    draw = random.Random(5)
    sides = [[(i, draw.sample("abcdefghijkl", draw.randint(0, 10))) for i in range(120)] + [(200, None)] for _ in range(2)]
    found = {(r[0], r[1]): r[2] for r in similar_sets(*(spark.createDataFrame(s, SETS) for s in sides), threshold).collect()}
    expected = {}
    for i, x in sides[0]:
        for j, y in sides[1]:
            if x and y and len({*x} & {*y}) / len({*x} | {*y}) >= threshold:
                expected[i, j] = len({*x} & {*y}) / len({*x} | {*y})
    assert found == expected


@pytest.mark.parametrize("few", [0.01, 2, 20])
@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_every_similar_pair_has_one_choice_of_words_in_common(monkeypatch, threshold, few):
    """However many words are looked up together, and however many sets have each."""
    monkeypatch.setattr(similarity, "FEW_SETS", few)
    draw = random.Random(3)
    sets = [sorted(draw.sample(range(14), draw.randint(1, 10)), reverse=True) for _ in range(150)]
    counts = {w: sum(w in s for s in sets) for w in range(14)}
    sets = [sorted(s, key=lambda w: (counts[w], w)) for s in sets]
    choices = [{(tuple(s[i] for i in places), other) for places, other in lookups([counts[w] for w in s], len(sets), threshold)} for s in sets]
    for x, of_x in zip(sets, choices):
        for y, of_y in zip(sets, choices):
            shared = [w for w in x if w in y]
            if len(shared) / len({*x, *y}) >= threshold:
                met = [(words, other) for words, other in of_x if (words, len(x) if other else 0) in of_y and other in (0, len(y))]
                assert len([w for w, other in met if list(w) == (shared if other else shared[: len(w)])]) == 1


def test_common_words_are_looked_up_together():
    """A word that many sets have is never looked up alone, a rare one always is."""
    common = list(lookups([100_000] * 10, 1_000_000, 0.5))
    assert all(len(places) > 1 for places, _ in common)
    assert {places for places, _ in lookups([5] * 10, 1_000_000, 0.5)} == {(i,) for i in range(6)}


def test_a_word_in_every_set_is_not_joined_on(spark):
    sets = [(i, ["the", f"a{i}", f"b{i}", f"c{i}"]) for i in range(300)]
    ordered = rarest_first(spark.createDataFrame(sets, SETS).withColumn("side", F.lit("left")))
    assert first_words(ordered, 0.5).where("word = 'the'").count() == 0


def test_bits_tell_most_sets_apart_and_never_similar_ones(spark):
    """Sets of 11 words that share two common ones are ruled out without comparing words."""
    draw = random.Random(4)
    sets = [["red", "lamp", *(f"w{draw.randrange(4000)}" for _ in range(9))] for _ in range(60)]
    sets += [[*s[:9], "new", "large"] for s in sets]
    sets = [sorted({*s}) for s in sets]
    rows = spark.createDataFrame(list(enumerate(sets)), SETS).select("words", *word_bits("words")).collect()
    apart, ruled_out = 0, 0
    for i, x in enumerate(rows):
        for y in rows[:i]:
            differing = sum(((x[c] ^ y[c]) & (2**64 - 1)).bit_count() for c in ("low", "high"))
            assert differing <= len({*x.words} ^ {*y.words})
            if len({*x.words} & {*y.words}) <= 4:
                apart += 1
                ruled_out += differing > (len(x.words) + len(y.words)) / 3
    assert ruled_out > 0.95 * apart > 0


def test_titles_are_compared_by_their_words_alone(spark):
    """Letter case, order, extra white space and repeated ids change nothing; products without a price or words have no partner."""
    columns = "id bigint, title string, price double, words string"
    left = spark.createDataFrame([(1, "Red  Lamp\tLARGE", 5.0, "x"), (2, " \n ", 5.0, "x"), (3, "red lamp large", None, "x")], columns)
    right = spark.createDataFrame([(7, "large red lamp", 4.0, "x"), (7, "large red lamp", 4.0, "x"), (8, "red lamp", 4.0, "x"), (9, "", 1.0, "x")], columns)
    assert [tuple(r) for r in similar_products_of(left, right).collect()] == [(1, 7, 1.0)]
    assert spark.range(1).select(words_of(F.lit(None).cast("string"))).first()[0] is None
