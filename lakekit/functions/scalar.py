"""Scalar column helpers.

Each helper returns a ``Column`` made of built-in expressions, so it stays in
whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: ColumnOrName) -> Column:
    """The value, or null when it is NaN (Spark orders NaN above every number)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def log10_positive(c: ColumnOrName) -> Column:
    """Base-10 logarithm; null for null, NaN, zero and negative inputs."""
    c = _col(c)
    return F.when((c > 0) & ~F.isnan(c), F.log10(c))


def price_range(c: ColumnOrName) -> Column:
    """Price rounded up to a power of ten, as text.

    ``10 ** ceil(log10(price))``: integers without decimals from 1 up
    (100 stays ``100``, 100.01 gives ``1000``), plain decimals below 1
    (0.05 gives ``0.1``). The digits are built as text, so no floating-point
    power is ever printed. Null for null, NaN or non-positive prices.
    """
    c = _col(c)
    exponent = F.ceil(F.log10(c)).cast("int")
    whole = F.concat(F.lit("1"), F.repeat(F.lit("0"), exponent))
    fraction = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), F.lit("1"))
    valid = c.isNotNull() & ~F.isnan(c) & (c > 0)
    return F.when(valid, F.when(exponent >= 0, whole).otherwise(fraction))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    Both instants are truncated to the minute first, so 10:00:59 to 10:01:01
    is 1 and the reverse is -1; null when either end is null. Computed on
    epoch microseconds, so the session time zone plays no part.
    """
    minute = F.lit(60_000_000)
    return (
        F.floor(F.unix_micros(_col(end)) / minute) - F.floor(F.unix_micros(_col(start)) / minute)
    ).cast("bigint")


def parse_event_time(c: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss UTC`` text to an instant; null when it does not parse.

    Empty texts and impossible calendar values (``2023-11-31 25:61:00 UTC``)
    give null rather than an error.
    """
    return F.try_to_timestamp(_col(c), F.lit("yyyy-MM-dd HH:mm:ss 'UTC'"))


def hour_of(c: ColumnOrName) -> Column:
    """The instant truncated to the hour (in UTC)."""
    return F.date_trunc("hour", _col(c))


def day_first_date(c: ColumnOrName) -> Column:
    """Parse ``dd/MM/yyyy`` text strictly; other shapes and impossible days give null."""
    return F.try_to_date(_col(c), "dd/MM/yyyy")


def round_half_up(c: ColumnOrName, digits: int = 2) -> Column:
    """Round half away from zero."""
    return F.round(_col(c), digits)


def ratio(num: ColumnOrName, den: ColumnOrName, scale: float = 1.0, digits: int | None = None) -> Column:
    """``num / den * scale``, optionally rounded; null when ``den`` is 0 or null."""
    value = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    if scale != 1.0:
        value = value * F.lit(scale)
    return F.round(value, digits) if digits is not None else value


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """``(current - previous) / previous * 100``; null when previous is 0 or null."""
    cur, prev = _col(current).cast("double"), _col(previous).cast("double")
    return F.when(prev != 0, (cur - prev) / prev * F.lit(100.0))


def text_before(c: ColumnOrName, marker: str) -> Column:
    """Text before the first occurrence of ``marker`` (case-sensitive), or all of it."""
    return F.substring_index(_col(c), marker, 1)


def strip_whitespace(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space, newlines and tabs included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def clip_chars(c: ColumnOrName, n: int) -> Column:
    """The first ``n`` characters (Unicode code points)."""
    return F.substring(_col(c), 1, n)


def parse_yes_no(reply: ColumnOrName) -> Column:
    """True when a model reply means yes.

    The reply is stripped and lower-cased, commas, periods and semicolons are
    removed, and only the text before the first blank counts: ``Yes, they
    are.`` is true; ``NO.``, ``maybe`` and the empty reply are false.
    Null replies stay null.
    """
    cleaned = F.translate(F.lower(strip_whitespace(reply)), ",.;", "")
    return F.substring_index(cleaned, " ", 1) == F.lit("yes")
