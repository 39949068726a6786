"""Audited publishing and table history: the publish, label, fail, restore scenario and its edges."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from lakekit.operators.quality import condition, no_nulls
from lakekit.plans import runs
from lakekit.sources.files import SchemaMismatch
from lakekit.sources.history import HistoryError, TableHistory


def _clock():
    ticks = itertools.count(1_000, 1)
    return lambda: next(ticks)


def _run_id(history, table):
    row = history.read(table, with_seq=False).select("run_id").first()
    return None if row is None else row["run_id"]


def test_publish_label_fail_restore(spark, sf, scratch_dir):
    history = TableHistory(spark, scratch_dir)
    zones = spark.read.parquet(f"{sf}/taxi_zones.parquet")
    clock = _clock()
    assert runs.run_zone_pipeline(history, zones, 1, clock, author="a", job_id="j1") is not None
    assert _run_id(history, runs.PARENT) == 1
    history.label(runs.PARENT, "compliance")
    runs.run_zone_pipeline(history, zones, 2, clock, author="a", job_id="j2")
    assert (_run_id(history, runs.PARENT), _run_id(history, runs.CHILD)) == (2, 2)
    # Run 5 fails in the child step after the parent was staged: nothing of it is visible.
    assert runs.run_zone_pipeline(history, zones, 5, clock, author="a", job_id="j5") is None
    assert (_run_id(history, runs.PARENT), _run_id(history, runs.CHILD)) == (2, 2)
    assert history.audit_history(runs.PARENT).count() == 2
    seq = history._label_seq(runs.PARENT, "compliance")
    history.restore(runs.PARENT, seq, "back to compliance", author="a")
    assert _run_id(history, runs.PARENT) == 1
    assert history.read_labelled(runs.PARENT, "compliance").select("run_id").first()["run_id"] == 1
    entries = history.audit_history(runs.PARENT).collect()
    assert [e["mode"] for e in entries] == ["RESTORE", "REPLACE", "REPLACE"]
    with pytest.raises(HistoryError):
        history.label(runs.PARENT, "compliance")
    with pytest.raises(HistoryError):
        history.read_labelled(runs.PARENT, "Compliance")


def test_failed_audit_stays_staged_and_replay_publishes_once(spark, scratch_dir):
    history = TableHistory(spark, scratch_dir)
    good = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    bad = spark.createDataFrame([(None, "y")], "k int, v string")
    seq, _ = history.write_audit_publish("t", good, [no_nulls("k")], load_id="L1", author="a")
    assert seq == 1
    again, _ = history.write_audit_publish("t", good, [no_nulls("k")], load_id="L1", author="a")
    assert again == 1 and history.read("t").count() == 2
    failed, report = history.write_audit_publish("t", bad, [no_nulls("k")], load_id="L2", author="b")
    assert failed is None and report.first()["passed"] is False
    assert history.read("t").count() == 2
    assert history.staged("t", "L2").count() == 1
    statuses = [(e["seq"], e["status"]) for e in history.audit_history("t").collect()]
    assert statuses == [(2, "failed"), (1, "published")]


def test_as_of_reads_and_replace_semantics(spark, scratch_dir):
    history = TableHistory(spark, scratch_dir)
    history.write_audit_publish("t", spark.createDataFrame([(1,)], "k int"), load_id="a")
    history.write_audit_publish("t", spark.createDataFrame([(2,)], "k int"), load_id="b")
    history.write_audit_publish("t", spark.createDataFrame([(3,)], "k int"), mode="REPLACE", load_id="c")
    history.write_audit_publish("t", spark.createDataFrame([(4,)], "k int"), load_id="d")
    def state(n):
        return sorted((r["k"], r["load_seq"]) for r in history.read("t", n).collect())

    assert state(0) == []
    assert state(2) == [(1, 1), (2, 2)]
    assert state(3) == [(3, 3)]
    assert state(None) == [(3, 3), (4, 4)]
    history.restore("t", 2, "undo the replace")
    assert state(None) == [(1, 5), (2, 5)]
    assert state(4) == [(3, 3), (4, 4)]


def test_condition_guard_fails_the_child_step(spark):
    parent = spark.createDataFrame([(7, 1)], "run_id bigint, time_ns bigint")
    with pytest.raises(Exception):
        runs.child_rows(parent, 2)
    assert runs.child_rows(parent.withColumn("run_id", F.lit(3)), 2).first()["time_ns"] == 2
    assert condition("run_id <= 4").rule == "run_id <= 4"


def test_unknown_table_fails_clearly(spark, scratch_dir):
    with pytest.raises(HistoryError):
        TableHistory(spark, scratch_dir).read("missing")


def test_append_is_compared_with_the_replacing_load(spark, scratch_dir):
    history = TableHistory(spark, f"{scratch_dir}/replaced")
    old, new = spark.range(3), spark.range(2).withColumn("name", F.lit("n"))
    history.write_audit_publish("t", old, mode="APPEND")
    history.write_audit_publish("t", new, mode="REPLACE")
    history.write_audit_publish("t", new, mode="APPEND")
    assert history.read("t").count() == 4
    with pytest.raises(SchemaMismatch):
        history.write_audit_publish("t", old, mode="APPEND")
