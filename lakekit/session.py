"""Session settings the jobs rely on and the storage locations they derive.

Jobs never invent machine-local folders: stored tables live under the
session's warehouse directory (``spark.sql.warehouse.dir``) unless a caller
passes another root, and lineage is cut only in the cluster's shared
checkpoint directory (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

UTC = timezone.utc


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Hour and date truncation, day-first date parsing and ``timestamp`` literals
    all follow the session zone; every job in this package works in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for stored tables: the session's warehouse directory."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used where a job reads and then rewrites the same stored data, or where a
    long lineage would otherwise be recomputed after a lost executor.
    """
    if checkpoint_root(df.sparkSession) is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def reuse(df: DataFrame) -> DataFrame:
    """Keep ``df`` in the shared checkpoint folder when one is configured.

    For intermediates read by several passes (statistics, then a fit, then an
    evaluation): each later pass reads the kept rows instead of recomputing
    the whole lineage. Without a checkpoint folder ``df`` is returned as is.
    """
    return cut_lineage(df) if checkpoint_root(df.sparkSession) is not None else df


def run_scope(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder under the warehouse for one run of a stateful scenario."""
    base = (root or warehouse_root(spark)).rstrip("/")
    return f"{base}/{name}/run-{uuid.uuid4().hex[:12]}"


def as_instant(value: str | datetime) -> datetime:
    """Parse an ISO-8601 instant; a value without an offset is taken as UTC."""
    if isinstance(value, datetime):
        parsed = value
    else:
        text = value.strip().replace("Z", "+00:00")
        parsed = datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=UTC)
    return parsed.astimezone(UTC)
