"""Turn the stored documents into clean, tokenised training data.

STAGES lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns the documents it keeps, with their columns; the last adds token ids.
:func:`run` writes every stage's result before the next one reads it, so a
lost executor never sets the work back by more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.byte_bpe import decode_documents, encode_documents, read_tokenizer
from lakekit.llm.corpus_report import report_stages
from lakekit.llm.decontamination import drop_leaks
from lakekit.llm.kept import free_name
from lakekit.llm.line_dedup import drop_repeated_chunks
from lakekit.llm.near_duplicates import keep_one_of_each
from lakekit.llm.queries import tokenizer_file
from lakekit.llm.toxicity import fit_toxicity, score_toxicity
from lakekit.session import checkpoint_root, warehouse_root
from lakekit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic. Null and empty texts are clean; equal rows share their fate."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, model, score=score).where(F.col(score) < 0.5).select(*[f"`{c}`" for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages of lines that earlier ones hold. Null and empty texts stay as they are."""
    return drop_repeated_chunks(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Null texts count as empty ones; rows without an id stay."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, as null and empty texts never do."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, token_ids, n_tokens`` and whether decoding the ids restores the text. Null and empty texts have no tokens."""
    tokenizer = read_tokenizer(tokenizer_file())
    encoded = encode_documents(docs.select("doc_id", "text"), tokenizer)
    # Spread anew, so that Python workers that encode and those that decode never take memory at the same time.
    decoded = decode_documents(encoded.hint("rebalance"), tokenizer)
    return decoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, keeping each result in the cluster's shared folder."""
    folder = f"{checkpoint_root(spark) or warehouse_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and words that each cleaning stage removes from the stored documents, per source and language."""
    cleaning = [(name, lambda docs, stage=stage: stage(spark, docs, data_dir)) for name, stage in STAGES[:-1]]
    return report_stages(read_table(spark, data_dir, "documents"), cleaning)
