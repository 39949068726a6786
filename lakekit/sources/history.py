"""Audited publishing and table history on plain Parquet folders.

Layout under one root (one writer at a time)::

    <root>/tables/<table>/load_id=<id>/part-*.parquet   staged and published data
    <root>/_log/seq=<n>/part-*.json                     one commit per folder
    <root>/_labels/<table>/label=<name>/part-*.json     named states

Data is written once per load into its own ``load_id`` partition and never
rewritten. A commit is a single small JSON write listing every table change
it makes; it appears all at once when the write job commits, so publishing
several tables together is atomic for readers. A table's state at sequence
number ``N`` is its last published ``REPLACE`` (or ``RESTORE``) up to ``N``
plus the published ``APPEND`` loads after it. A failed audit is committed
with status ``failed`` (its data stays readable by load id for inspection);
a step that crashes commits nothing. Reading a state resolves the short log
on the driver, then lists and scans only the folders of the visible loads.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.operators.quality import Check, run_checks
from lakekit.operators.relational import bag_difference
from lakekit.sources.files import check_schema

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("source_seq", T.LongType()),
        T.StructField("ts", T.StringType()),
    ]
)

MODES = ("APPEND", "REPLACE", "RESTORE")


class HistoryError(RuntimeError):
    """Raised for unknown labels, duplicate labels and other history misuse."""


@dataclass(frozen=True)
class StagedLoad:
    """Rows written for one table change, not yet visible to readers."""

    table: str
    load_id: str
    mode: str
    row_count: int
    source_seq: int | None = None


class TableHistory:
    """Versioned tables under ``root`` with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._entries: list[dict] | None = None

    # -- locations -------------------------------------------------------
    def data_path(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def _load_path(self, table: str, load_id: str) -> str:
        return f"{self.data_path(table)}/load_id={load_id}"

    # -- log ---------------------------------------------------------------
    def log(self) -> list[dict]:
        """Every recorded change, oldest first (the log is small: one row per change).

        The log is read once per object and then kept current by this
        object's own commits, which is exact under the single-writer rule.
        """
        if self._entries is None:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/_log").collect()
            except AnalysisException:
                rows = []
            self._entries = sorted((r.asDict() for r in rows), key=lambda r: (r["seq"], r["table_name"]))
        return list(self._entries)

    def last_seq(self) -> int:
        entries = self.log()
        return max((e["seq"] for e in entries), default=0)

    def commit(
        self,
        loads: Sequence[StagedLoad],
        status: str,
        author: str | None = None,
        job_id: str | None = None,
        message: str | None = None,
    ) -> int:
        """Record ``loads`` as one change set with one sequence number; returns it."""
        seq = self.last_seq() + 1
        ts = datetime.now(timezone.utc).isoformat()
        rows = [
            (seq, l.table, l.load_id, l.mode, status, job_id, author, message, l.row_count, l.source_seq, ts)
            for l in loads
        ]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("error").json(f"{self.root}/_log/seq={seq:012d}")
        self._entries = self.log() + [dict(zip(LOG_SCHEMA.fieldNames(), r)) for r in rows]
        return seq

    # -- writing -------------------------------------------------------------
    def table_schema(self, table: str) -> T.StructType | None:
        """Columns of the table's visible loads; before the first publication, those of any staged load."""
        visible = self.visible_loads(table)
        try:
            schema = self.spark.read.parquet(self._load_path(table, visible[-1][0]) if visible else self.data_path(table)).schema
        except AnalysisException:
            return None
        return T.StructType([f for f in schema.fields if f.name != "load_id"])

    def stage(self, table: str, df: DataFrame, mode: str = "APPEND", load_id: str | None = None) -> StagedLoad:
        """Write ``df`` into its own load partition after a schema check; invisible until committed."""
        if mode not in ("APPEND", "REPLACE"):
            raise ValueError(f"mode must be APPEND or REPLACE, not {mode}")
        current = self.table_schema(table)
        if current is not None and mode == "APPEND":
            check_schema(current, df.schema, f"load for {table}")
        load_id = load_id or uuid.uuid4().hex
        path = self._load_path(table, load_id)
        df.write.mode("overwrite").parquet(path)
        rows = self.spark.read.parquet(path).count()
        return StagedLoad(table, load_id, mode, rows)

    def staged(self, table: str, load_id: str) -> DataFrame:
        """The rows of one load, published or not, for inspection."""
        return self.spark.read.parquet(self._load_path(table, load_id))

    def published_load(self, table: str, load_id: str) -> int | None:
        """Sequence number of the published commit holding ``load_id``, if any."""
        for e in self.log():
            if e["table_name"] == table and e["load_id"] == load_id and e["status"] == "published":
                return e["seq"]
        return None

    def write_audit_publish(
        self,
        table: str,
        df: DataFrame,
        checks: Sequence[Check] = (),
        mode: str = "APPEND",
        load_id: str | None = None,
        author: str | None = None,
        job_id: str | None = None,
        message: str | None = None,
    ) -> tuple[int | None, DataFrame]:
        """Stage ``df``, run ``checks`` on the staged rows only, publish on an explicit pass.

        Returns ``(seq, report)``; ``seq`` is None when the audit failed. A
        load id that is already published is not published again.
        """
        if load_id is not None:
            done = self.published_load(table, load_id)
            if done is not None:
                return done, self.spark.createDataFrame([], "rule string, column string, observed string, passed boolean")
        load = self.stage(table, df, mode, load_id)
        report = run_checks(self.staged(table, load.load_id), list(checks)).collect() if checks else []
        passed = all(r["passed"] for r in report)
        seq = self.commit([load], "published" if passed else "failed", author, job_id, message)
        local = self.spark.createDataFrame(report, "rule string, column string, observed string, passed boolean")
        return (seq if passed else None), local

    def publish_together(
        self, loads: Sequence[StagedLoad], author: str | None = None, job_id: str | None = None, message: str | None = None
    ) -> int:
        """Make every staged load visible in one commit."""
        return self.commit(loads, "published", author, job_id, message)

    # -- reading ---------------------------------------------------------------
    def visible_loads(self, table: str, seq: int | None = None) -> list[tuple[str, int]]:
        """``(load_id, load_seq)`` pairs that make up ``table`` at ``seq`` (None: latest)."""
        entries = self.log()
        return self._resolve(entries, table, seq)

    def _resolve(self, entries: list[dict], table: str, seq: int | None) -> list[tuple[str, int]]:
        visible: list[tuple[str, int]] = []
        for e in entries:
            if e["table_name"] != table or e["status"] != "published":
                continue
            if seq is not None and e["seq"] > seq:
                break
            if e["mode"] == "REPLACE":
                visible = [(e["load_id"], e["seq"])]
            elif e["mode"] == "APPEND":
                visible.append((e["load_id"], e["seq"]))
            elif e["mode"] == "RESTORE":
                earlier = self._resolve(entries, table, e["source_seq"])
                visible = [(load_id, e["seq"]) for load_id, _ in earlier]
        return visible

    def read(self, table: str, seq: int | None = None, with_seq: bool = True) -> DataFrame:
        """The table as of ``seq``: its visible loads, with ``load_seq`` telling which commit made each row."""
        if seq is not None and seq < 1:
            visible = []
        else:
            visible = self.visible_loads(table, seq)
        if not visible:
            schema = self.table_schema(table)
            if schema is None:
                raise HistoryError(f"table {table!r} has never been written under {self.root}")
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn("load_seq", F.lit(None).cast("bigint")) if with_seq else empty
        # Only the visible load folders are listed and scanned; the load id of
        # each row is read from its file path, never inferred as a typed column.
        rows = self.spark.read.parquet(*[self._load_path(table, load_id) for load_id, _ in visible])
        if with_seq:
            mapping = F.create_map(*[x for load_id, s in visible for x in (F.lit(load_id), F.lit(s))])
            # Paths come percent-encoded, but for the plus sign, which decoding would take for a blank.
            path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
            load_id = F.regexp_extract(path, r"load_id=([^/]+)/[^/]*$", 1)
            rows = rows.withColumn("load_seq", mapping[load_id].cast("bigint"))
        return rows

    # -- labels, restore, audit trail ------------------------------------------------
    def _label_path(self, table: str, name: str) -> str:
        return f"{self.root}/_labels/{table}/label={name}"

    def label(self, table: str, name: str, seq: int | None = None) -> int:
        """Name the state ``seq`` (default: latest) of ``table``; an existing name fails."""
        if self._label_seq(table, name) is not None:
            raise HistoryError(f"label {name!r} already exists on {table}")
        seq = self.last_seq() if seq is None else seq
        self.spark.createDataFrame([(name, seq)], "name string, seq bigint").coalesce(1).write.mode("error").json(
            self._label_path(table, name)
        )
        return seq

    def _label_seq(self, table: str, name: str) -> int | None:
        try:
            rows = self.spark.read.schema("name string, seq bigint").json(self._label_path(table, name)).collect()
        except AnalysisException:
            return None
        matching = [r["seq"] for r in rows if r["name"] == name]
        return matching[0] if matching else None

    def read_labelled(self, table: str, name: str) -> DataFrame:
        """The state a label names, unchanged by later loads, failures or restores."""
        seq = self._label_seq(table, name)
        if seq is None:
            raise HistoryError(f"unknown label {name!r} on {table}")
        return self.read(table, seq)

    def changes_since(self, table: str, name: str) -> DataFrame:
        """What the current rows hold more or fewer times than the state that label ``name`` keeps."""
        return bag_difference(self.read_labelled(table, name).drop("load_seq"), self.read(table, with_seq=False))

    def restore(self, table: str, seq: int, message: str | None = None, author: str | None = None, job_id: str | None = None) -> int:
        """Make the state at ``seq`` current again, recorded as its own change; no data is copied."""
        rows = sum(self.spark.read.parquet(self._load_path(table, l)).count() for l, _ in self.visible_loads(table, seq))
        load = StagedLoad(table, f"restore-of-{seq}", "RESTORE", rows, source_seq=seq)
        return self.commit([load], "published", author, job_id, message)

    def audit_history(
        self,
        table: str | None = None,
        author: str | None = None,
        job_id: str | None = None,
        limit: int | None = None,
    ) -> DataFrame:
        """Recorded changes newest first, optionally of one table, author or job (exact match)."""
        entries = [
            e
            for e in self.log()
            if (table is None or e["table_name"] == table)
            and (author is None or e["author"] == author)
            and (job_id is None or e["job_id"] == job_id)
        ]
        entries.sort(key=lambda e: e["seq"], reverse=True)
        if limit is not None:
            entries = entries[:limit]
        rows = [
            (e["seq"], e["table_name"], e["mode"], e["status"], e["job_id"], e["author"], e["message"], e["row_count"])
            for e in entries
        ]
        return self.spark.createDataFrame(
            rows,
            "seq bigint, table_name string, mode string, status string, job_id string, author string, message string, row_count bigint",
        )
