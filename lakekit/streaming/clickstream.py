"""Near-real-time storefront job on Structured Streaming.

New drops of event files are read as a file stream. Each micro-batch is one
load: its files are schema-checked, its rows appended to the raw table under
the batch id as ``load_id``, and the derived tables refreshed for the keys
the batch touched:

* ``ecommerce_clean`` and the quarantine get the batch's cleaned and
  unparseable rows;
* ``purchase_sessions`` and ``ecommerce_metrics_base`` (the hourly brand
  funnel) are recomputed for the hours the batch touched, late hours
  included, from those hours of the clean table, and merged into their day
  partitions;
* ``metrics_orders`` (per brand over all time) is recomputed for the brand
  buckets the batch touched from a compact state table of per (brand,
  session, load) partial sums, so distinct sessions stay exact across drops
  without rescanning raw events.

Every write replaces exactly the partitions it owns (keyed by load id, day
or brand bucket), so a replayed batch or a restart after a failure leaves
the same tables as a single clean run: the stream's checkpoint gives
at-least-once delivery and idempotent writes make the effect exactly once.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakekit.plans.commerce import (
    MONEY,
    approx_hourly_brand_sessions_of,
    brand_daily_funnel_of,
    clean_events,
    daily_kpis_of,
    funnel_metrics,
    hourly_kpis_of,
    purchase_sessions_of,
    quarantined_events,
)
from lakekit.functions import ratio
from lakekit.session import cut_lineage, reuse
from lakekit.sources.files import SchemaMismatch, check_schema

log = logging.getLogger(__name__)

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

# Brand state and metrics are spread over this many buckets; a batch rewrites only the buckets it touches.
BRAND_BUCKETS = 64
# Target rows per file when writing one day of a batch's cleaned events.
ROWS_PER_FILE = 1_000_000
# Files of a drop whose schemas are read at the same time.
SCHEMA_READERS = 16


def _hour_key(c) -> F.Column:
    return F.date_format(c, "yyyyMMddHH")


def _day_key(c) -> F.Column:
    return F.date_format(c, "yyyyMMdd")


def _with(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(fields))


CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("event_hour", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)
DAY_KEY = T.StructField("day_key", T.StringType())
LOAD_ID = T.StructField("load_id", T.LongType())
BUCKET = T.StructField("brand_bucket", T.IntegerType())

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("purchase_session", T.StringType()),
        T.StructField("event_hour", T.TimestampType()),
        T.StructField("session_count", T.LongType()),
    ]
)
FUNNEL_SCHEMA = T.StructType(
    [
        T.StructField("event_hour", T.TimestampType()),
        T.StructField("brand", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("unique_sessions", T.LongType()),
        T.StructField("total_sessions", T.LongType()),
        T.StructField("orders", T.LongType()),
        T.StructField("purchased_products", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)
STATE_SCHEMA = T.StructType(
    [
        T.StructField("brand", T.StringType()),
        T.StructField("user_session", T.StringType()),
        T.StructField("products", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 9)),
    ]
)
METRICS_SCHEMA = T.StructType(
    [
        T.StructField("brand", T.StringType()),
        T.StructField("products_per_user_session", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)
LOADS_SCHEMA = "load_id bigint, status string, row_count bigint, files int, reason string"


def _bucket(c) -> F.Column:
    return F.pmod(F.xxhash64(c), F.lit(BRAND_BUCKETS)).cast("int")


class EventIngest:
    """Append each drop of event files to ``<root>/shop_events_raw`` exactly once.

    The stream carries the paths of new files, not their rows: a file's own
    schema must be compared before it is read with the declared one.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = EVENT_SCHEMA):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _overwrite(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Replace exactly the partitions ``df`` holds; each partition is written by one task."""
        (
            df.repartition(*partition_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )

    def _record(self, load_id: int, status: str, rows: int, files: int, reason: str | None) -> None:
        entry = self.spark.createDataFrame([(load_id, status, rows, files, reason)], LOADS_SCHEMA)
        entry.coalesce(1).write.mode("overwrite").json(self.path(f"_loads/load={load_id}"))

    def check_drop(self, batch: DataFrame) -> str | None:
        """Why the batch's files do not match the declared schema, or None when they all do."""

        def mismatch(path: str) -> str | None:
            try:
                check_schema(self.schema, self.spark.read.parquet(path).schema, f"file {path}")
            except SchemaMismatch as e:  # other errors stop the stream, which then tries the drop again
                return str(e)
            return None

        with ThreadPoolExecutor(SCHEMA_READERS) as readers:
            return next(filter(None, readers.map(mismatch, batch.inputFiles())), None)

    def ingest(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Write the drop under ``load_id = batch_id`` (replacing a partial earlier attempt)."""
        reason = self.check_drop(batch)
        files = len(batch.inputFiles())
        if reason is not None:
            log.warning("drop %s rejected: %s", batch_id, reason)
            self._record(batch_id, "rejected", 0, files, reason)
            return None
        target = self.path(f"shop_events_raw/load_id={batch_id}")
        batch.write.mode("overwrite").parquet(target)
        stored = self.spark.read.schema(self.schema).parquet(target)
        self._record(batch_id, "appended", stored.count(), files, None)
        return stored

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.ingest(batch, batch_id)

    def process_files(self, files: DataFrame, batch_id: int) -> None:
        """Process the drop made of the listed ``files`` (column ``path``)."""
        paths = [r["path"] for r in files.select("path").collect()]
        if paths:
            self.process_batch(self.spark.read.schema(self.schema).parquet(*paths), batch_id)

    def start(
        self, source: str, checkpoint: str, available_now: bool = True, interval: str = "300 seconds"
    ) -> StreamingQuery:
        """Stream the drops under ``source`` (a folder or glob) into the tables."""
        files = self.spark.readStream.format("binaryFile").schema(FILE_SCHEMA).load(source).select("path")
        writer = files.writeStream.foreachBatch(self.process_files).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()

    def events(self) -> DataFrame:
        """All ingested rows with their ``load_id``."""
        return self.spark.read.schema(_with(self.schema, LOAD_ID)).parquet(self.path("shop_events_raw"))

    def loads(self) -> DataFrame:
        """The load history: one row per processed drop."""
        return self.spark.read.schema(LOADS_SCHEMA).json(self.path("_loads"))


class ClickstreamRefresh(EventIngest):
    """Ingest drops and keep the cleaned events, purchase sessions, brand metrics and funnel current.

    Hourly results are stored in day partitions: a batch recomputes only the
    hours it touched and merges them with the untouched hours of the same
    days, so it rewrites a few day partitions rather than one file per hour.
    The merge reads the partitions it replaces, so it is cut from its
    lineage in the session's checkpoint folder first.
    """

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        stored = self.ingest(batch, batch_id)
        if stored is None:
            return
        load = F.lit(batch_id).cast("bigint")
        clean = clean_events(stored)
        counts = {r["k"]: r["n"] for r in clean.groupBy(_hour_key("event_hour").alias("k")).agg(F.count(F.lit(1)).alias("n")).collect()}
        hours = list(counts)
        if hours:
            clean = self._store_clean(clean, batch_id, counts)
        self._overwrite(quarantined_events(stored).withColumn("load_id", load), "ecommerce_quarantine", ["load_id"])
        if hours:
            touched = self._clean_hours(hours)
            self._merge_hours(purchase_sessions_of(touched), "purchase_sessions", PURCHASE_SCHEMA, hours)
            self._merge_hours(funnel_metrics(touched), "ecommerce_metrics_base", FUNNEL_SCHEMA, hours)
        purchases = clean.where(F.col("event_type") == F.lit("purchase"))
        partials = reuse(
            purchases.groupBy("brand", "user_session").agg(
                F.count("product_id").alias("products"),
                F.sum(F.col("price").cast(MONEY)).cast("decimal(38,9)").alias("revenue"),
            )
        )
        self._overwrite(
            partials.withColumn("brand_bucket", _bucket("brand")).withColumn("load_id", load),
            "brand_session_state",
            ["brand_bucket", "load_id"],
        )
        buckets = [r["b"] for r in partials.select(_bucket("brand").alias("b")).distinct().collect()]
        if buckets:
            state = self.spark.read.schema(_with(STATE_SCHEMA, BUCKET, LOAD_ID)).parquet(self.path("brand_session_state"))
            metrics = state.where(F.col("brand_bucket").isin(buckets)).groupBy("brand_bucket", "brand").agg(
                ratio(F.sum("products"), F.count_distinct("user_session")).alias("products_per_user_session"),
                F.round(F.sum("revenue"), 2).cast("double").alias("revenue"),
            )
            self._overwrite(metrics, "metrics_orders", ["brand_bucket"])

    def _store_clean(self, clean: DataFrame, batch_id: int, counts: dict[str, int]) -> DataFrame:
        """Write the batch's cleaned events, ``counts`` of them per hour, into a folder per day; returns the stored rows.

        A quiet day gets one file, a busy one as many as its rows need. Rows
        are in order of time, so that readers of some hours can skip the rest.
        """
        days: Counter[str] = Counter()
        for hour, n in counts.items():
            days[hour[:8]] += n
        busy = {day: math.ceil(n / ROWS_PER_FILE) for day, n in days.items() if n > ROWS_PER_FILE}
        files = F.lit(1)
        if busy:
            files = F.coalesce(F.create_map(*[F.lit(x) for entry in busy.items() for x in entry])[F.col("day_key")], files)
        spread = F.pmod(F.xxhash64("user_session", "product_id", "user_id"), files)
        target = self.path(f"ecommerce_clean/load_id={batch_id}")
        (
            clean.withColumn("day_key", _day_key("event_hour"))
            .repartition("day_key", spread)
            .sortWithinPartitions("day_key", "event_hour")
            .write.mode("overwrite")
            .partitionBy("day_key")
            .parquet(target)
        )
        return self.spark.read.schema(_with(CLEAN_SCHEMA, DAY_KEY)).parquet(target)

    def _clean_hours(self, hours: list[str]) -> DataFrame:
        """Cleaned events of all loads in the given hours."""
        starts = [F.to_timestamp(F.lit(h), "yyyyMMddHH") for h in hours]
        return self.clean().where(F.col("day_key").isin(sorted({h[:8] for h in hours})) & F.col("event_hour").isin(starts))

    def _merge_hours(self, recomputed: DataFrame, name: str, schema: T.StructType, hours: list[str]) -> None:
        """Replace the touched hours of ``name`` by ``recomputed``, keeping the other hours of those days."""
        days = sorted({h[:8] for h in hours})
        fresh = recomputed.select(*schema.fieldNames()).withColumn("day_key", _day_key("event_hour"))
        try:
            old = self.spark.read.schema(_with(schema, DAY_KEY)).parquet(self.path(name)).where(F.col("day_key").isin(days))
            kept = old.where(~_hour_key("event_hour").isin(hours))
            merged = cut_lineage(kept.unionByName(fresh))
        except AnalysisException:
            merged = fresh
        self._overwrite(merged, name, ["day_key"])

    def clean(self) -> DataFrame:
        return self.spark.read.schema(_with(CLEAN_SCHEMA, LOAD_ID, DAY_KEY)).parquet(self.path("ecommerce_clean"))

    def purchase_sessions(self) -> DataFrame:
        return self.spark.read.schema(_with(PURCHASE_SCHEMA, DAY_KEY)).parquet(self.path("purchase_sessions")).drop("day_key")

    def funnel(self) -> DataFrame:
        return self.spark.read.schema(_with(FUNNEL_SCHEMA, DAY_KEY)).parquet(self.path("ecommerce_metrics_base")).drop("day_key")

    def brand_metrics(self) -> DataFrame:
        return self.spark.read.schema(_with(METRICS_SCHEMA, BUCKET)).parquet(self.path("metrics_orders")).drop("brand_bucket")

    def hourly_kpis(self) -> DataFrame:
        """Hourly dashboard totals over everything received so far."""
        return hourly_kpis_of(self.funnel())

    def daily_kpis(self) -> DataFrame:
        """Daily revenue, orders, visitors and conversion over everything received so far."""
        return daily_kpis_of(self.funnel())

    def brand_daily_funnel(self) -> DataFrame:
        """Per day and brand funnel over everything received so far."""
        return brand_daily_funnel_of(self.funnel())


APPROX_SCHEMA = T.StructType(
    [
        T.StructField("event_hour", T.TimestampType()),
        T.StructField("brand", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("sessions_approx", T.LongType()),
    ]
)


def start_approx_hourly_sessions(
    spark: SparkSession, source: str, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Approximate distinct sessions per hour and brand over an unbounded event stream.

    A native streaming aggregation keeps one fixed-size HyperLogLog++ sketch
    and one counter per (hour, brand) in the state store; late rows still
    update their old hour. Each micro-batch's updated groups replace their
    old rows in ``<root>/approx_hourly_sessions``, stored in day partitions
    so a batch rewrites only the days it touched.
    """
    path = f"{root.rstrip('/')}/approx_hourly_sessions"
    table_schema = _with(APPROX_SCHEMA, DAY_KEY)
    stream = spark.readStream.schema(EVENT_SCHEMA).parquet(source)
    sketches = approx_hourly_brand_sessions_of(clean_events(stream))

    def merge(updated: DataFrame, batch_id: int) -> None:
        # Kept once: every further read would take the drop's events through the sketches again.
        keyed = reuse(updated.withColumn("day_key", _day_key("event_hour")))
        days = [r["day_key"] for r in keyed.select("day_key").distinct().collect()]
        if not days:
            return
        try:
            old = spark.read.schema(table_schema).parquet(path).where(F.col("day_key").isin(days))
            keys = keyed.select(F.col("event_hour").alias("k_hour"), F.col("brand").alias("k_brand"))
            # Null brands are a group of their own, so the keys must match null-safely.
            same = (F.col("event_hour") == F.col("k_hour")) & F.col("brand").eqNullSafe(F.col("k_brand"))
            kept = old.join(keys, same, "left_anti")
            # The merge reads the partitions it replaces, so it is materialised first.
            merged = cut_lineage(kept.unionByName(keyed.select(*table_schema.fieldNames())))
        except AnalysisException:
            merged = keyed.select(*table_schema.fieldNames())
        merged.repartition("day_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "day_key"
        ).parquet(path)

    writer = sketches.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="300 seconds")
    return writer.start()


def read_approx_hourly_sessions(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/approx_hourly_sessions"
    return spark.read.schema(_with(APPROX_SCHEMA, DAY_KEY)).parquet(path).drop("day_key")
