"""Labelled documents: a bounded, reproducible training sample and the held-out fifth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.llm.kept import keep

#: Labelled documents a classifier is fitted on, at most.
MAX_LABELLED = 20_000


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_LABELLED) -> DataFrame:
    """``text, label`` of at most ``max_rows`` labelled documents outside the held-out fifth, picked by hash.

    The picked labels are broadcast: there are ``max_rows`` of them at most.
    Labels that are null, and documents without an id, take no part.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out()).select("doc_id", F.col(label).cast("int").alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id").limit(max_rows)
    return keep(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label"))
