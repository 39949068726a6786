"""Column expressions shared by the jobs; all are built-in Spark SQL functions."""

from lakekit.functions.scalar import (
    clip_chars,
    day_first_date,
    finite,
    hour_of,
    log10_positive,
    minutes_between,
    parse_event_time,
    parse_yes_no,
    percent_change,
    price_range,
    ratio,
    round_half_up,
    strip_whitespace,
    text_before,
)

__all__ = [
    "clip_chars",
    "day_first_date",
    "finite",
    "hour_of",
    "log10_positive",
    "minutes_between",
    "parse_event_time",
    "parse_yes_no",
    "percent_change",
    "price_range",
    "ratio",
    "round_half_up",
    "strip_whitespace",
    "text_before",
]
