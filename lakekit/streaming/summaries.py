"""Summaries of an event stream that are added to, never computed again.

A summary here is any aggregate whose parts merge: maxima, sums, sketches of
distinct values. Each drop of event files adds the summary of its own events
under its load id. Reading merges the parts, so late events count, a replayed
drop replaces its own part, and a drop costs the same however long the
history is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakekit.plans.commerce import cart_states, merged_carts, open_carts_of, visitor_sketches, visitors_of
from lakekit.streaming.clickstream import EventIngest


class SummaryStream(EventIngest):
    """Append each drop's ``summarise(events)`` to table ``name``; ``answer(parts)`` reads what is asked from all parts."""

    def __init__(self, spark: SparkSession, root: str, name: str, summarise: Callable[[DataFrame], DataFrame], answer: Callable[[DataFrame], DataFrame]):
        super().__init__(spark, root)
        self.name, self.summarise, self.answer = name, summarise, answer

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        stored = self.ingest(batch, batch_id)
        if stored is not None:
            self.summarise(stored).write.mode("overwrite").parquet(self.path(f"{self.name}/load_id={batch_id}"))

    def current(self) -> DataFrame:
        """The answer over everything received so far."""
        return self.answer(self.spark.read.parquet(self.path(self.name)).drop("load_id"))


def cart_stream(spark: SparkSession, root: str) -> SummaryStream:
    """Products left in the cart, kept current from the stream."""
    return SummaryStream(spark, root, "cart_states", cart_states, lambda parts: open_carts_of(merged_carts(parts)))


def visitor_stream(spark: SparkSession, root: str) -> SummaryStream:
    """True visitors per day, week and month, kept current from the stream."""
    return SummaryStream(spark, root, "visitor_sketches", visitor_sketches, visitors_of)
