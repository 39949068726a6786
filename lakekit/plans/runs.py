"""Run-stamped pipelines published through table history.

A two-step pipeline writes a parent table holding the run parameter and a
clock reading, then a child table derived from it with its own reading. The
child step guards the run parameter; when the guard fails after the parent
has been written, nothing of the run becomes visible, because both outputs
are staged first and published in one commit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.operators.quality import Check, QualityGateError, condition, quality_gate, run_checks
from lakekit.sources.history import TableHistory

PARENT, CHILD = "run_parent", "run_child"
# Largest run id the child step accepts.
MAX_RUN_ID = 4


def stamped_run_rows(source: DataFrame, run_id: int, now_ns: int) -> DataFrame:
    """Exactly one row ``(run_id, time_ns)``; ``source`` is read only to order the step after it."""
    return source.agg(F.count(F.lit(1)).alias("rows_seen")).select(
        F.lit(run_id).cast("bigint").alias("run_id"), F.lit(now_ns).cast("bigint").alias("time_ns")
    )


def child_rows(parent: DataFrame, now_ns: int, max_run_id: int = MAX_RUN_ID) -> DataFrame:
    """The child table: the parent's run id with a new clock reading, behind a ``run_id`` guard."""
    quality_gate(run_checks(parent, [condition(f"run_id <= {max_run_id}")]), "stop")
    return parent.select("run_id", F.lit(now_ns).cast("bigint").alias("time_ns"))


def run_zone_pipeline(
    history: TableHistory,
    source: DataFrame,
    run_id: int,
    clock: Callable[[], int],
    author: str | None = None,
    job_id: str | None = None,
    message: str | None = None,
) -> int | None:
    """Stage the parent, derive and stage the child, then publish both at once.

    Returns the commit's sequence number, or None when a step failed; a failed
    run's staged parent stays readable by its load id.
    """
    parent_load = history.stage(PARENT, stamped_run_rows(source, run_id, clock()), "REPLACE", f"run-{run_id}-{clock()}")
    try:
        child = child_rows(history.staged(PARENT, parent_load.load_id), clock())
        child_load = history.stage(CHILD, child, "REPLACE", f"run-{run_id}-{clock()}")
    except QualityGateError:
        return None
    return history.publish_together([parent_load, child_load], author, job_id, message or f"run {run_id}")


def audited_import(
    history: TableHistory,
    table: str,
    rows: DataFrame,
    checks: Sequence[Check],
    mode: str = "APPEND",
    load_id: str | None = None,
    author: str | None = None,
    job_id: str | None = None,
) -> DataFrame:
    """Write, audit, publish: import ``rows`` as one staged load and return the published table.

    The same ``load_id`` never publishes twice; a failed audit leaves the
    published table as it was and the load readable for inspection.
    """
    history.write_audit_publish(table, rows, checks, mode, load_id, author, job_id, f"import {load_id}")
    return history.read(table, with_seq=False)
