"""The text operators applied to the stored corpus: thin jobs of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm import byte_bpe, token_files
from lakekit.llm.decontamination import find_leaks
from lakekit.llm.importance_resampling import resample
from lakekit.llm.inner_product_search import largest_inner_products
from lakekit.llm.labelled import held_out
from lakekit.llm.language_id import fit_languages, identify_languages
from lakekit.llm.licenses import find_licenses
from lakekit.llm.line_dedup import drop_repeated_chunks
from lakekit.llm.merkle_manifest import prove_rows
from lakekit.llm.near_duplicates import near_duplicate_classes
from lakekit.llm.quality import fit_quality, score_quality
from lakekit.llm.repeated_phrases import repeated_passages
from lakekit.llm.toxicity import fit_toxicity, score_toxicity
from lakekit.session import checkpoint_root, warehouse_root
from lakekit.sources.tables import read_table

#: The id that closes each document in token files.
END_ID = 2


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def decided(scored: DataFrame, threshold: float) -> DataFrame:
    """Scores with the decision they lead to and whether the document was held out from training."""
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality for every document, and whether it reaches 0.3."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decided(score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")), keep_text=False), 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of toxicity for every document, and whether it reaches 0.5."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decided(score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")), keep_text=False), 0.5)


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and report each document's place, length and checksum as read back."""
    docs = read_table(spark, data_dir, "documents")
    folder = checkpoint_root(spark) or warehouse_root(spark)
    return token_files.token_file_checksums(docs, byte_bpe.read_tokenizer(tokenizer_file()), END_ID, folder)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    return byte_bpe.round_trip_digests(read_table(spark, data_dir, "documents"), byte_bpe.read_tokenizer(tokenizer_file()))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products over all embeddings for every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return largest_inner_products(vectors.where("vec_id % 100 = 0"), vectors)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the corpus."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and how much of each is there."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in every document after removing passages that an earlier one holds."""
    return repeated_passages(read_table(spark, data_dir, "documents")).drop("kept")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the passages of lines that the corpus already holds."""
    return drop_repeated_chunks(read_table(spark, data_dir, "documents"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a copy of the corpus against the Merkle root of the stored one.

    Half of the copy's documents, chosen by the checksum of their id, have lost their line breaks.
    """
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copy = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proven = prove_rows(read_table(spark, data_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], presented={"text": copy})
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents, likelier the more their words resemble the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds of them that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model, keep_text=False).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
