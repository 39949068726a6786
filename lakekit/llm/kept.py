"""Intermediate tables that several passes read, and names for intermediate columns."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from lakekit.session import checkpoint_root, warehouse_root


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and return the stored rows.

    The folder lies under ``spark.checkpoint.dir``, or under the warehouse
    where that is unset. A lost executor costs a second read, not a second
    computation, and the plan starts anew from the files.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark) or warehouse_root(spark)}/kept-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to be none of the columns of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
