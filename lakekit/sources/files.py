"""Tables created from data files, and schema-checked appends of new files."""

from __future__ import annotations

import re
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakekit.sources.store import table_exists


class SchemaMismatch(ValueError):
    """Raised when files do not carry the target table's column names and types."""


class TableExists(RuntimeError):
    """Raised when creating a table that exists without ``replace``."""


def schema_rows(schema: T.StructType) -> list[tuple[int, str, str]]:
    """``(position, name, spark type)`` for every column, positions from 1."""
    return [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields, start=1)]


def create_table_from_files(spark: SparkSession, table: str, files: str, replace: bool = False) -> DataFrame:
    """Create (or with ``replace`` recreate) an empty table at ``table`` with the files' schema.

    Only the files' footers are read; no row is copied. Without ``replace``
    an existing table makes the call fail and stays unchanged. Returns the
    new table's columns as ``position, name, type`` rows.
    """
    schema = spark.read.parquet(files).schema
    if table_exists(spark, table) and not replace:
        raise TableExists(f"table already exists: {table}")
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(table)
    return spark.createDataFrame(schema_rows(spark.read.parquet(table).schema), "position int, name string, type string")


def check_schema(expected: T.StructType, actual: T.StructType, what: str = "files") -> None:
    """Raise :class:`SchemaMismatch` unless names, order and types agree (nullability aside)."""
    want = [(f.name, f.dataType) for f in expected.fields]
    got = [(f.name, f.dataType) for f in actual.fields]
    if want != got:
        raise SchemaMismatch(f"{what} schema {got} does not match table schema {want}")


def import_files(spark: SparkSession, table: str, files: str | list[str]) -> DataFrame:
    """Append every file matching ``files`` to ``table`` in one write, or none of them.

    Each matched file's own schema is compared with the table's before
    anything is written; the append itself is a single job, so readers see
    either all new files or none. Returns the table after the import.
    """
    paths = [files] if isinstance(files, str) else list(files)
    target = spark.read.parquet(table).schema
    incoming = spark.read.parquet(*paths)
    for path in incoming.inputFiles():
        check_schema(target, spark.read.parquet(path).schema, f"file {path}")
    spark.read.schema(target).parquet(*paths).write.mode("append").parquet(table)
    return spark.read.parquet(table)


def binary_files(spark: SparkSession, folder: str, pattern: str = "*", content: bool = True) -> DataFrame:
    """List the files under ``folder`` matching ``pattern``: ``path, modificationTime, length[, content]``.

    Uses Spark's ``binaryFile`` source, searching sub-folders; without
    ``content`` only the listing is read, so manifests never load the bytes.
    The result has the same columns as a stored table of uploaded files.
    Empty files have empty content.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    columns = ["path", "modificationTime", "length"] + (["content"] if content else [])
    return files.unionByName(_empty_files(files)).select(*columns)


def _empty_files(files: DataFrame) -> DataFrame:
    """The zero-length files that a binary file scan lists but skips when it reads."""
    spark = files.sparkSession
    # Listed paths are percent-encoded and write an absent host as ``//``; those of rows are and do neither.
    paths = [(re.sub(r"^(\w+):///", r"\1:/", unquote(path)),) for path in files.inputFiles()]
    skipped = spark.createDataFrame(paths, "path string").join(files.select("path"), "path", "left_anti").collect()
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    rows = []
    for path in (hadoop.Path(r["path"]) for r in skipped):
        changed = path.getFileSystem(conf).getFileStatus(path).getModificationTime()
        rows.append((path.toString(), datetime.fromtimestamp(changed / 1000, timezone.utc), 0, bytearray()))
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")
