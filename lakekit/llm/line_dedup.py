"""Removal of line passages that the corpus already holds, with DataFrame functions alone.

Texts are cut into chunks at places that only the next line chooses: each line
that is not blank begins one. A passage inserted elsewhere is so cut in the
same way, whatever stands around it. Every two neighbouring chunks are then
looked up in the whole corpus by a 128-bit digest. Where the same two occurred
before, in an earlier document or earlier in the same one, both are removed, so
repeated passages of any length go from their first line to their last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.llm.kept import free_name, keep


def line_chunks(text: Column) -> Column:
    """The text's lines in order, each with the blank lines below it; joined by line feeds they are the text again."""
    return F.split(text, r"\n(?=[^\S\n]*+\S)", -1)


def with_value(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def pair_digests(text: Column) -> Column:
    """A digest of every two neighbouring chunks, without the blank lines below the second; null where the first is blank."""
    both = lambda first, second: F.concat_ws("\n", first, F.substring_index(second, "\n", 1))
    digest = lambda first, second: F.when(first.rlike(r"\S"), F.unhex(F.substring(F.sha2(both(first, second), 256), 1, 32)))
    return with_value(line_chunks(text), lambda chunks: F.transform(F.slice(chunks, F.lit(2), F.size(chunks)), lambda second, i: digest(F.get(chunks, i), second)))


def without_pairs(text: Column, pairs: Column) -> Column:
    """The text without the two chunks that begin at each of the ascending places ``pairs``."""
    last = lambda i: F.coalesce(F.get(pairs, i - 1), F.lit(-2))
    between = lambda chunks: F.transform(F.concat(pairs, F.array(F.size(chunks))), lambda at, i: F.slice(chunks, last(i) + 3, F.greatest(at - last(i) - 2, F.lit(0))))
    return F.array_join(with_value(line_chunks(text), lambda chunks: F.flatten(between(chunks))), "\n")


def drop_repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every repeated passage of two or more lines taken out of ``text``.

    A line goes when it and a neighbour, blank lines aside, stand together at
    an earlier place too. The first occurrence, by document id and place,
    stays. All rows stay too, some with an empty text; null texts stay null.
    Rows without an id, and repeated single lines, are left as they are. Rows
    that repeat an id are one document per distinct text.
    """
    key = F.struct(F.col(f"`{doc_id}`").alias("doc"), F.xxhash64(F.col(f"`{text}`")).alias("text"))
    place = F.struct("id", "at")
    texts = docs.where(F.col(f"`{doc_id}`").isNotNull() & F.col(f"`{text}`").contains("\n")).select(key.alias("id"), F.col(f"`{text}`").alias("body"))
    pairs = texts.select("id", F.posexplode(pair_digests(F.col("body"))).alias("at", "digest")).where("digest IS NOT NULL")
    # Stored, so that the join below can split the rows of a very common pair.
    first = keep(pairs.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("digest", "first"))
    overlaps = (F.col("id") == F.col("first.id")) & (F.col("at") == F.col("first.at") + 1)
    repeated = pairs.join(first, "digest").where((place > F.col("first")) & ~overlaps)
    name, places = free_name(docs, "id"), free_name(docs, "places")
    removed = repeated.groupBy(F.col("id").alias(name)).agg(F.array_sort(F.collect_set("at")).alias(places))
    cleaned = F.when(F.col(places).isNull(), F.col(f"`{text}`")).otherwise(without_pairs(F.col(f"`{text}`"), F.col(places)))
    return docs.join(removed, key == F.col(name), "left").select(*[cleaned.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])
