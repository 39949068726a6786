"""Data-quality checks, data contracts and quality gates.

Every check reports ``(rule, column, observed, passed)``: ``observed`` is the
measured value as text (a decimal count, or a ``yyyy-MM-dd`` day), and
``passed`` is true only on an explicit pass. All count-style checks over one
table are evaluated together in a single aggregate, so a report costs one
pass over the data however many rules it holds.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions import day_first_date
from lakekit.session import as_instant

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("observed", T.StringType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


class QualityGateError(RuntimeError):
    """Raised when a check with severity ``stop`` fails."""


class ContractError(ValueError):
    """Raised for a contract rule this package does not know how to evaluate."""


@dataclass(frozen=True)
class Check:
    """A count-style check: ``observed`` counts violations; 0 passes."""

    rule: str
    column: str | None
    violations: Callable[[DataFrame], Column]


def no_nulls(column: str) -> Check:
    """Rows where ``column`` is null (NaN is a value, not a null)."""
    return Check("no_nulls", column, lambda df: F.count_if(F.col(column).isNull()))


def unique(column: str) -> Check:
    """Non-null values minus distinct non-null values; nulls are left to ``no_nulls``."""
    return Check(
        "duplicate_count",
        column,
        lambda df: F.count(F.col(column)) - F.count_distinct(F.col(column)),
    )


def _floating_columns_in(df: DataFrame, text: str) -> list[str]:
    names = set(re.findall(r"[A-Za-z_][A-Za-z0-9_]*", text))
    return [
        f.name
        for f in df.schema.fields
        if f.name in names and isinstance(f.dataType, (T.DoubleType, T.FloatType))
    ]


def condition(text: str, rule: str | None = None) -> Check:
    """Rows for which the SQL condition ``text`` is not true.

    False and null both break the condition, and so does NaN in any floating
    column the condition names (Spark would otherwise order NaN above every
    number and let ``x > 0`` pass).
    """

    def violations(df: DataFrame) -> Column:
        holds = F.coalesce(F.expr(text), F.lit(False))
        for name in _floating_columns_in(df, text):
            holds = holds & ~F.isnan(F.col(name))
        return F.count_if(~holds)

    return Check(rule or text, None, violations)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` over ``df`` in one aggregate; one report row per check."""
    if not checks:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    measured = df.agg(*[c.violations(df).cast("bigint").alias(f"c{i}") for i, c in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c.rule).alias("rule"),
                F.lit(c.column).cast("string").alias("column"),
                F.col(f"c{i}").cast("string").alias("observed"),
                (F.col(f"c{i}") == 0).alias("passed"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return measured.select(F.inline(rows))


def expect_no_nulls(df: DataFrame, column: str) -> DataFrame:
    """One report row: nulls in ``column``."""
    return run_checks(df, [no_nulls(column)])


def expect_unique(df: DataFrame, column: str) -> DataFrame:
    """One report row: values of ``column`` held more than once (text compares exactly)."""
    return run_checks(df, [unique(column)])


def expect_condition(df: DataFrame, text: str) -> DataFrame:
    """One report row: rows that break the SQL condition ``text``."""
    return run_checks(df, [condition(text)]).drop("column")


def freshness_passes(day: Column, days: int, now: datetime) -> Column:
    """``now - days < day at 00:00 UTC <= now``; null or missing days fail."""
    instant = F.to_timestamp(day)
    now_lit = F.lit(as_instant(now))
    window_start = F.lit(as_instant(now)) - F.make_dt_interval(F.lit(days))
    return F.coalesce((instant > window_start) & (instant <= now_lit), F.lit(False))


def expect_fresh(
    spark: SparkSession,
    days: int,
    now: datetime | str,
    df: DataFrame | None = None,
    column: str | None = None,
    literal: str | None = None,
) -> DataFrame:
    """Freshness of a day: a literal ``dd/MM/yyyy`` text, or the latest parseable day of a column.

    A day exactly ``days`` old fails, a day equal to ``now`` passes, a future
    day fails, and no day at all fails.
    """
    now = as_instant(now)
    if literal is not None:
        source = spark.range(1).select(day_first_date(F.lit(literal)).alias("day"))
        column_name = None
    else:
        source = df.agg(F.max(day_first_date(column)).alias("day"))
        column_name = column
    return source.select(
        F.lit("freshness").alias("rule"),
        F.lit(column_name).cast("string").alias("column"),
        F.date_format("day", "yyyy-MM-dd").alias("observed"),
        freshness_passes(F.col("day"), days, now).alias("passed"),
    )


_NUMBER_TYPES = (T.IntegralType, T.FractionalType)


def expect_schema(df: DataFrame, declared: Sequence[tuple[str, str]]) -> DataFrame:
    """Compare the table's columns with declared ``(name, kind)`` pairs.

    ``kind`` is ``string`` or ``number``. Names compare case-sensitively;
    undeclared columns are reported with ``declared`` null and fail. Only the
    schema is read, never the data.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for name, kind in declared:
        dtype = actual.get(name)
        if dtype is None:
            ok = False
        elif kind == "string":
            ok = isinstance(dtype, T.StringType)
        elif kind == "number":
            ok = isinstance(dtype, _NUMBER_TYPES)
        else:
            ok = False
        rows.append((name, kind, dtype.simpleString() if dtype else None, ok))
    declared_names = {n for n, _ in declared}
    for f in df.schema.fields:
        if f.name not in declared_names:
            rows.append((f.name, None, f.dataType.simpleString(), False))
    schema = "column string, declared string, actual string, passed boolean"
    return df.sparkSession.createDataFrame(rows, schema)


# Rule names of a data contract's quality section, and the check each maps to.
CONTRACT_RULES = ("freshness", "duplicateCount", "null")


def contract_rules(contract: dict) -> list[dict]:
    """Flatten a contract table into ordered rule entries (table rules, then per column).

    ``contract`` has the shape of a data-product schema table:
    ``{"quality": [...], "properties": {col: {"type": ..., "quality": [...]}}}``.
    Every rule is returned, not only the first; an unknown rule kind raises
    before anything is evaluated.
    """
    entries = [dict(rule, column=None) for rule in contract.get("quality", [])]
    for column, spec in contract.get("properties", {}).items():
        entries += [dict(rule, column=column) for rule in spec.get("quality", [])]
    for entry in entries:
        if entry.get("rule") not in CONTRACT_RULES:
            raise ContractError(f"unsupported contract rule: {entry.get('rule')!r}")
    return entries


def audit_contract(df: DataFrame, contract: dict, now: datetime | str, run_date: str) -> DataFrame:
    """Evaluate every rule of a data contract on ``df``.

    ``freshness`` tests the run's day (``run_date``, ``dd/MM/yyyy``) against
    ``now`` and the rule's day limit; ``duplicateCount`` and ``null`` must be
    0 on their column. Count rules share one aggregate. Rows come in contract
    order with their 1-based ``position``.
    """
    spark = df.sparkSession
    entries = contract_rules(contract)
    count_checks = []
    for entry in entries:
        if entry["rule"] == "duplicateCount":
            count_checks.append(unique(entry["column"]))
        elif entry["rule"] == "null":
            count_checks.append(no_nulls(entry["column"]))
    counts = run_checks(df, count_checks).collect() if count_checks else []
    rows, k = [], 0
    for position, entry in enumerate(entries, start=1):
        if entry["rule"] == "freshness":
            days = int(entry.get("mustBeLessThan", 1))
            fresh = expect_fresh(spark, days, now, literal=run_date).first()
            rows.append((position, "freshness", entry["column"], fresh["observed"], fresh["passed"]))
        else:
            r = counts[k]
            k += 1
            rows.append((position, entry["rule"], entry["column"], r["observed"], r["passed"]))
    schema = "position int, rule string, column string, observed string, passed boolean"
    return spark.createDataFrame(rows, schema)


def quality_gate(report: DataFrame, severity: str = "stop", record: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Act on a check report: record it, then stop on a failure or only log it.

    ``severity`` is ``stop`` (raise :class:`QualityGateError`) or ``report``.
    The report is small (one row per check), so it is collected once and
    returned as a local DataFrame with the same rows under both severities.
    """
    if severity not in ("stop", "report"):
        raise ValueError("severity must be 'stop' or 'report'")
    rows = report.collect()
    local = report.sparkSession.createDataFrame(rows, report.schema)
    if record is not None:
        record(local)
    failed = [r for r in rows if not r["passed"]]
    for r in failed:
        log.warning("check failed: %s", r.asDict())
    if failed and severity == "stop":
        raise QualityGateError(f"{len(failed)} check(s) failed: {[r.asDict() for r in failed]}")
    return local
