"""Refresh all dashboard tables from each drop of events, visible together or not at all.

Readers of several tables must not see some from before a refresh and some
from after it. So a refresh writes every table apart from the visible ones,
and one entry in the tables' history switches all of them at once. A refresh
that fails before that entry changes nothing; running it again replaces what
it had written aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.functions import ratio
from lakekit.plans.commerce import clean_events, funnel_of_activity, session_activity
from lakekit.sources.files import SchemaMismatch
from lakekit.sources.history import TableHistory
from lakekit.streaming.clickstream import EventIngest

CLEAN, ACTIVITY = "ecommerce_clean", "session_activity"
SESSIONS, BRANDS, FUNNEL = "purchase_sessions", "metrics_orders", "ecommerce_metrics_base"


def merged_activity(parts: DataFrame) -> DataFrame:
    """One row per hour, session and brand from the activity of several loads."""
    return parts.groupBy("event_hour", "user_session", "brand").agg(*[F.sum(c).alias(c) for c in ("views", "purchases", "revenue", "rows")])


def purchase_sessions_of_activity(activity: DataFrame) -> DataFrame:
    """Purchases per session and hour."""
    bought = activity.where("purchases > 0")
    return bought.groupBy(F.col("user_session").alias("purchase_session"), "event_hour").agg(F.sum("purchases").alias("session_count"))


def brand_metrics_of_activity(activity: DataFrame) -> DataFrame:
    """Products per buying session and revenue of each brand."""
    return activity.where("purchases > 0").groupBy("brand").agg(
        ratio(F.sum("purchases"), F.count_distinct("user_session")).alias("products_per_user_session"),
        F.round(F.sum("revenue"), 2).cast("double").alias("revenue"),
    )


class PublishedRefresh(EventIngest):
    """Keep the cleaned events, purchase sessions, brand metrics and hourly funnel of ``history`` current.

    Cleaned events and what each session did per hour and brand are appended,
    so a drop's events are read once. The three result tables are computed
    from that compact activity and replaced.
    """

    def __init__(self, history: TableHistory):
        super().__init__(history.spark, history.root)
        self.history = history

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Refresh from one drop of the stream; a drop with other columns than declared stops it."""
        reason = self.check_drop(batch)
        if reason is not None:
            raise SchemaMismatch(reason)
        self.refresh(batch, f"drop-{batch_id}")

    def refresh(self, events: DataFrame, drop: str) -> int:
        """Publish all tables with the events of ``drop`` added; returns the history's sequence number.

        A drop that is published already is not added again.
        """
        done = self.history.published_load(CLEAN, drop)
        if done is not None:
            return done
        stage = self.history.stage
        loads = [stage(CLEAN, clean_events(events), "APPEND", drop)]
        loads.append(stage(ACTIVITY, session_activity(self.history.staged(CLEAN, drop)), "APPEND", drop))
        earlier = self.history.read(ACTIVITY, with_seq=False)
        activity = merged_activity(earlier.unionByName(self.history.staged(ACTIVITY, drop)))
        for table, compute in ((SESSIONS, purchase_sessions_of_activity), (BRANDS, brand_metrics_of_activity), (FUNNEL, funnel_of_activity)):
            loads.append(stage(table, compute(activity), "REPLACE", drop))
        return self.history.publish_together(loads, job_id="refresh", message=f"refresh with {drop}")

    def visible(self, table: str) -> DataFrame:
        """The rows of ``table`` that readers see."""
        return self.history.read(table, with_seq=False)
