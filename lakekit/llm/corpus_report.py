"""What each cleaning stage takes away from a corpus, per source and language."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.kept import keep
from lakekit.sources.tables import read_table

Stage = tuple[str, Callable[[DataFrame], DataFrame]]
WORD = r"[^ \t\n\r]+"
GROUP = ["source", "lang"]


def n_words(text: str = "text"):
    """Parts of the text between blanks, tabs, newlines and carriage returns; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def drop_empty(docs: DataFrame) -> DataFrame:
    """Documents with at least one word."""
    return docs.where(F.coalesce(F.col("text").rlike(WORD), F.lit(False)))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The document with the lowest id of those whose texts are equal; rows that repeat its id and text stay, as do rows without an id."""
    digest = F.coalesce(F.sha2("text", 256), F.lit("")).alias("digest")
    first = docs.groupBy(digest).agg(F.min("doc_id").alias("first"))
    lasting = first.select(F.struct("first", "digest").alias("kept"))
    return docs.where("doc_id is not null").join(lasting, F.struct(F.col("doc_id").alias("first"), digest) == F.col("kept"), "left_semi").union(
        docs.where("doc_id is null")
    )


def drop_lines_repeated_within(docs: DataFrame) -> DataFrame:
    """All documents, each line of a text kept where it first stands."""
    return docs.withColumn("text", F.array_join(F.array_distinct(F.split("text", "\n")), "\n"))


BASIC_STAGES: list[Stage] = [("empty", drop_empty), ("copies", drop_copies), ("repeated_lines", drop_lines_repeated_within)]


def report_stages(docs: DataFrame, stages: Sequence[Stage] = BASIC_STAGES) -> DataFrame:
    """Documents and words that each stage removed and left, per source and language of ``docs``.

    Stages are named functions from documents to documents, each applied to
    what its predecessor left, which is stored before it is counted, so no
    stage runs twice. Null sources and languages are values of their own.
    Every group has a row for every stage, also when it lost nothing or all.
    """
    counts = None
    for number in range(len(stages) + 1):
        if number:
            docs = keep(stages[number - 1][1](docs))
        here = docs.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("documents"), F.sum(n_words()).alias("words")).withColumn("number", F.lit(number))
        counts = here if counts is None else counts.unionByName(here)
    after = F.map_from_entries(F.collect_list(F.struct("number", F.struct("documents", "words"))))
    grouped = counts.groupBy(*GROUP).agg(after.alias("after"))
    names = F.array(*[F.struct(F.lit(name).alias("stage"), F.lit(i).alias("stage_number")) for i, (name, _) in enumerate(stages, start=1)])
    at = lambda number, what: F.coalesce(F.try_element_at("after", number)[what], F.lit(0).cast("bigint"))
    number, one = F.col("stage_number"), F.lit(1)
    removed = [(at(number - one, what) - at(number, what)).alias(f"{what}_removed") for what in ("documents", "words")]
    left = [at(number, what).alias(f"{what}_left") for what in ("documents", "words")]
    return grouped.select(*GROUP, "after", F.inline(names)).select(*GROUP, "stage", "stage_number", *removed, *left)


def corpus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What dropping empty documents, exact copies and lines repeated within a text removes from the stored corpus."""
    return report_stages(read_table(spark, data_dir, "documents").select("doc_id", *GROUP, "text"))


CORPUS_REPORT_SQL = r"""
WITH docs AS (
  SELECT *, len(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r]+')) AS n,
         list_sum(list_transform(list_distinct(string_split(coalesce(text, ''), chr(10))), lambda line: len(regexp_extract_all(line, '[^ \t\n\r]+')))) AS once
  FROM documents
), marked AS (SELECT *, n > 0 AS filled, n > 0 AND doc_id = min(doc_id) OVER (PARTITION BY text) AS first FROM docs),
sizes AS (
  SELECT source, lang, count(*) AS d0, sum(n) AS w0, count(*) FILTER (filled) AS d1, coalesce(sum(n) FILTER (filled), 0) AS w1,
         count(*) FILTER (first) AS d2, coalesce(sum(n) FILTER (first), 0) AS w2, coalesce(sum(once) FILTER (first), 0) AS w3
  FROM marked GROUP BY ALL
)
SELECT source, lang, 'empty', 1, d0 - d1, w0 - w1, d1, w1 FROM sizes
UNION ALL SELECT source, lang, 'copies', 2, d1 - d2, w1 - w2, d2, w2 FROM sizes
UNION ALL SELECT source, lang, 'repeated_lines', 3, 0, w2 - w3, d2, w3 FROM sizes
"""
