"""Stored tables: Parquet folders under a root, each replaced as a whole."""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.session import warehouse_root


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder of stored table ``name`` under ``root`` (default: the warehouse)."""
    return f"{(root or warehouse_root(spark)).rstrip('/')}/{name}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def put_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file at once: it appears whole or not at all, and no Spark job runs for it."""
    jvm = spark.sparkContext._jvm
    folder, name = path.rsplit("/", 1)
    target, hidden = (jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}") for n in (name, f"_{name}"))
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = files.create(hidden, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not files.rename(hidden, target):
        raise OSError(f"cannot create {path}")


def materialize(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Store ``df`` as the current rows of table ``name`` and return the stored rows.

    Every call writes a folder of its own and then publishes it with one small
    entry, so jobs that run at the same time neither disturb each other nor
    see half a table. The returned DataFrame reads this call's rows, whatever
    is published later.
    """
    spark = df.sparkSession
    table, run = table_path(spark, name, root), uuid.uuid4().hex
    df.write.parquet(f"{table}/rows/{run}")
    put_text(spark, f"{table}/published/{run}.json", json.dumps({"run": run, "written": time.time_ns()}))
    return spark.read.schema(df.schema).parquet(f"{table}/rows/{run}")


def read_stored(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The rows of table ``name`` that were published last."""
    table = table_path(spark, name, root)
    entries = spark.read.schema("run string, written bigint").json(f"{table}/published")
    latest = entries.orderBy(F.desc("written"), "run").first()
    return spark.read.parquet(f"{table}/rows/{latest['run']}")
