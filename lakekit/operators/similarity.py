"""Exact similarity join of sets of words.

Two sets are similar when the words they share are a given part of all their
words. Comparing all pairs is avoided by an order from the rarest word to the
most common one: similar sets must share one of their first few words, so only
those are joined. Where such a word is common, sets must share the next word
too, and so on until few sets can have them all. So the sets compared grow
with the sets that there are, not with their square. Of those, most are told
apart by a few bits for each set, without a look at their words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.session import reuse

#: Parts that the rows of each word are spread over while word counts are attached.
SALTS = 32
#: Sets that words looked up together are expected to share, at most; else another word is looked up with them.
FEW_SETS = 300
#: Words looked up together, at most: bounds the choices of words in long sets of common words.
MOST_WORDS = 6
#: Choices of words that leave Python in one row, at most.
CHOICES_PER_ROW = 10_000
#: Keeps products such as 0.7 * 10 from being rounded up to the next whole number.
ROUNDING = 1e-9


def words_of(text: Column | str) -> Column:
    """Lower-cased words between blanks, tabs and line breaks, each once; null for a null text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_distinct(F.array_remove(F.split(F.lower(text), "[ \t\n\r]+"), ""))


def rarest_first(sets: DataFrame) -> DataFrame:
    """``side, id, words, counts`` with each set's words from the rarest over all sets to the most common, and how many sets have each.

    Counts are attached by a join on the word and one of :data:`SALTS` parts,
    so that a word found in every set does not land in one task.
    """
    rows = sets.select("side", "id", F.explode("words").alias("word"))
    counts = rows.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("side", "id"), F.lit(SALTS)))
    counts = counts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)).cast("array<bigint>")))
    ordered = F.array_sort(F.collect_list(F.struct("n", "word")))
    return salted.join(counts, ["word", "salt"]).groupBy("side", "id").agg(ordered.alias("ordered")).select(
        "side", "id", F.col("ordered.word").alias("words"), F.col("ordered.n").alias("counts")
    )


def least_shared(size: int, other: int, threshold: float) -> int:
    """Words that sets of these two sizes share at least when they are similar."""
    return math.ceil(threshold / (1 + threshold) * (size + other) - ROUNDING)


def lookups(counts: list[int], total: int, threshold: float) -> Iterator[tuple[tuple[int, ...], int]]:
    """Places of words to look up together, and the size of the other set if it must share no further word (else 0).

    Of any similar set, exactly one of these choices holds the first words
    that both share. ``counts`` tells how many of the ``total`` sets have each
    word, from the rarest to the most common.
    """
    size = len(counts)
    least = math.ceil(threshold * size - ROUNDING)  # shared with the smallest similar set
    others = [(m, least_shared(size, m, threshold)) for m in range(least, math.floor(size / threshold + ROUNDING) + 1)]
    open_choices: list[tuple[tuple[int, ...], float]] = [((), float(total))]
    while open_choices:
        chosen, expected = open_choices.pop()
        for place in range(chosen[-1] + 1 if chosen else 0, min(size, size - least + len(chosen) + 1)):
            longer, fewer = (*chosen, place), expected * counts[place] / total
            if fewer <= FEW_SETS or len(longer) == MOST_WORDS:
                yield longer, 0
                continue
            open_choices.append((longer, fewer))
            for other, shared in others:
                if shared <= len(longer):
                    yield longer, other


def first_words(sets: DataFrame, threshold: float, total: int | None = None) -> DataFrame:
    """One row per choice of ``first`` words that the join has to look up, with the last ``word`` and its ``place`` in the set, from 1.

    ``total`` is the number of sets that words were counted in, by default those given.
    """
    total = sets.count() if total is None else total

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = []
                for key, words, counts in batch.iloc[start : start + 500].itertuples(index=False):
                    choices = ([other, *places] for places, other in lookups(list(counts), total, threshold))
                    rows += [(key, words, list(some)) for some in batched(choices, CHOICES_PER_ROW)]
                yield pd.DataFrame(rows, columns=["id", "words", "choices"])

    kind = sets.schema["id"].dataType.simpleString()
    found = sets.select("id", "words", "counts").mapInPandas(run, f"id {kind}, words array<string>, choices array<array<int>>")
    choices = found.select("id", "words", *word_bits("words"), F.explode("choices").alias("choice"))
    places = F.slice("choice", F.lit(2), F.size("choice") - 1)
    chosen = choices.withColumn("first", F.transform(places, lambda place: F.get("words", place)))
    return chosen.select(
        "id", "words", "low", "high", "first", (F.element_at("choice", -1) + 1).alias("place"), F.get("choice", F.lit(0)).alias("other"),
        F.size("words").alias("size"), F.element_at("first", -1).alias("word"),
    )


def word_bits(words: str) -> list[Column]:
    """``low`` and ``high``, 128 bits for a set: each word turns one of them over.

    Two sets differ in at least as many words as their bits do.
    """
    def fold(half: int) -> Column:
        def turn(bits: Column, word: Column) -> Column:
            bit = F.pmod(F.xxhash64(word), F.lit(128)).cast("int")
            own = F.when(F.floor(bit / 64) == half, 1).otherwise(0).cast("bigint")
            return bits.bitwiseXOR(F.call_function("shiftleft", own, bit % 64))

        return F.aggregate(words, F.lit(0).cast("bigint"), turn)

    return [fold(0).alias("low"), fold(1).alias("high")]


def similar_sets(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """``left_id, right_id, similarity`` of every pair with a similarity of ``threshold`` or more.

    Both sides have a unique ``id`` and an array ``words`` without repeated
    words. Similarity is the number of shared words divided by the number of
    different words of both. Null and empty sets are similar to none.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie above 0 and not above 1, not {threshold}")
    tagged = [df.select(F.lit(side).alias("side"), "id", "words") for side, df in (("left", left), ("right", right))]
    sets = reuse(rarest_first(tagged[0].unionByName(tagged[1])))
    total = sets.count()
    l, r = (first_words(sets.where(F.col("side") == side), threshold, total) for side in ("left", "right"))
    # Where no further word need be shared, each set must have the size that the other one looks for.
    wanted = F.when(F.col("other") > 0, F.col("size")).otherwise(0)
    key = F.xxhash64("first", "left_size", "right_size")
    l = l.withColumn("left_size", wanted).withColumn("right_size", F.col("other")).withColumn("key", key).alias("left")
    r = r.withColumn("left_size", F.col("other")).withColumn("right_size", wanted).withColumn("key", key).alias("right")

    # A pair may meet at several choices of words; it counts where they are the first that both share. What comes after them limits what they can share.
    shared = F.array_intersect("left.words", "right.words")
    both = F.col("left.size") + F.col("right.size")
    looked_up = F.size("left.first")
    most = looked_up + F.least(F.col("left.size") - F.col("left.place"), F.col("right.size") - F.col("right.place"))
    can_reach = most >= threshold / (1 + threshold) * both - ROUNDING
    differing = sum(F.bit_count(F.col(f"left.{c}").bitwiseXOR(F.col(f"right.{c}"))) for c in ("low", "high"))
    can_match = differing <= (1 - threshold) / (1 + threshold) * both + ROUNDING
    first = (F.slice(shared, F.lit(1), looked_up) == F.col("left.first")) & ((F.col("left.other") == 0) | (F.size(shared) == looked_up))
    similarity = F.size(shared) / (both - F.size(shared))
    # The hash goes first, as numbers sort faster than lists of words. Words are compared last, only where sizes and bits allow a match.
    same = [F.col(f"left.{c}") == F.col(f"right.{c}") for c in ("key", "first", "left_size", "right_size")]
    met = l.join(r, [*same, can_reach & can_match & first & (similarity >= threshold)])
    return met.select(F.col("left.id").alias("left_id"), F.col("right.id").alias("right_id"), similarity.alias("similarity"))
