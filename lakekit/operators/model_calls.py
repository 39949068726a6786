"""Slow per-row or per-batch calls (model inference, converters) run inside Spark tasks.

A call is any Python callable supplied by the user: a language model, an
embedding service, a document converter. Spark partitions the rows; each
task walks its Arrow batches in chunks of ``batch_size`` and runs the chunk's
calls on a bounded thread pool, so total concurrency is ``running tasks x
workers``. Rate-limited calls are retried with waits of ``base_wait x
2**attempt`` seconds, up to ``max_attempts`` attempts; any other failure, or
running out of attempts, leaves the result null and the message in
``error``. Results are matched to rows by position, never by completion
order, so every reply stays with its own row.

Catalyst cannot push filters or limits through the Python step, so callers
apply them first; and because a task may be re-run, callers store the
output before reusing it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class RateLimited(Exception):
    """Raised by a call to ask for a retry after a wait."""


def _retrying(fn: Callable[[Any], Any], max_attempts: int, base_wait: float, sleep=time.sleep):
    def run(value):
        for attempt in range(max_attempts):
            try:
                return fn(value), None
            except RateLimited as e:
                if attempt == max_attempts - 1:
                    return None, f"rate limited after {max_attempts} attempts: {e}"
                sleep(base_wait * (2**attempt))
            except Exception as e:  # the failure is kept with its row
                return None, f"{type(e).__name__}: {e}"
        return None, "no attempt made"

    return run


def map_calls(
    df: DataFrame,
    fn: Callable[[Any], Any],
    input_col: str | Sequence[str],
    output_col: str,
    output_type: T.DataType,
    batch_size: int = 96,
    workers: int = 4,
    max_attempts: int = 5,
    base_wait: float = 5.0,
    batched: bool = False,
    error_col: str = "error",
) -> DataFrame:
    """Add ``output_col`` = ``fn(input)`` and ``error`` to every row of ``df``.

    ``input_col`` names one column (``fn`` gets its value) or several (``fn``
    gets a dict). With ``batched=True`` ``fn`` receives a list of up to
    ``batch_size`` inputs and must return a list of the same length; a
    wrong-length reply fails the whole batch into ``error``. Otherwise ``fn``
    is called per row, up to ``workers`` rows at a time.
    """
    names = [input_col] if isinstance(input_col, str) else list(input_col)
    single = isinstance(input_col, str)
    out_schema = T.StructType(
        [f for f in df.schema.fields if f.name not in (output_col, error_col)]
        + [T.StructField(output_col, output_type), T.StructField(error_col, T.StringType())]
    )
    keep = [f.name for f in out_schema.fields[:-2]]

    def inputs(pdf: pd.DataFrame) -> list:
        if single:
            return [None if _missing(v) else v for v in pdf[names[0]].tolist()]
        return [{n: (None if _missing(v) else v) for n, v in zip(names, row)} for row in pdf[names].itertuples(index=False)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        call = _retrying(fn, max_attempts, base_wait)
        with ThreadPoolExecutor(max_workers=workers) as pool:
            for pdf in batches:
                for start in range(0, len(pdf), batch_size):
                    chunk = pdf.iloc[start : start + batch_size]
                    values = inputs(chunk)
                    if batched:
                        reply, err = call(values)
                        if err is None and (reply is None or len(reply) != len(values)):
                            err = f"batch reply has {0 if reply is None else len(reply)} items for {len(values)} rows"
                        results = list(reply) if err is None else [None] * len(values)
                        errors = [err] * len(values)
                    else:
                        pairs = list(pool.map(call, values))
                        results = [r for r, _ in pairs]
                        errors = [e for _, e in pairs]
                    out = chunk[keep].copy()
                    out[output_col] = pd.Series(results, index=chunk.index, dtype=object)
                    out[error_col] = pd.Series(errors, index=chunk.index, dtype=object)
                    yield out

    return df.mapInPandas(run, out_schema)


def _missing(v) -> bool:
    try:
        return v is None or (isinstance(v, float) and v != v)
    except Exception:
        return False
