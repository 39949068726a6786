"""The daily trip-amount data product kept current from a stream of trip files.

Each micro-batch of new trip files is one load: its rows are stored under
the batch id, its per-day partial sums and counts are stored beside them,
and the full product (means per pickup-day text over every load) is rebuilt
from the partials, which hold one row per day and load instead of one per
trip. The rebuilt table is staged, audited against the contract and
published only on a full pass; a failed refresh leaves the previous
published table readable and its stage kept for inspection.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakekit.functions import day_first_date
from lakekit.plans.data_product import AMOUNT_STATS_CONTRACT, publish_if_passed

log = logging.getLogger(__name__)

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("tpep_pickup_datetime", T.StringType()),
        T.StructField("Tip_amount", T.DoubleType()),
        T.StructField("Tolls_amount", T.DoubleType()),
        T.StructField("Total_amount", T.DoubleType()),
    ]
)
AMOUNTS = {"avgTotal": "Total_amount", "avgTolls": "Tolls_amount", "avgTip": "Tip_amount"}
EXACT = "decimal(38,9)"


class AmountStatsRefresh:
    """Refresh, audit and publish ``amountStatsTable`` under ``root`` after every trip drop.

    Each drop is fresh or stale by its latest pickup day at the time it is
    processed, unless ``run_date`` and ``now`` fix them, as in a replay of old drops.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_date: str | None = None,
        now: datetime | str | None = None,
        contract: dict = AMOUNT_STATS_CONTRACT,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_date = run_date
        self.now = now
        self.contract = contract

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        raw = self.path(f"trips_raw/load_id={batch_id}")
        batch.write.mode("overwrite").parquet(raw)
        trips = self.spark.read.schema(TRIP_SCHEMA).parquet(raw)
        aggs = []
        for name, col in AMOUNTS.items():
            aggs += [F.sum(F.col(col).cast(EXACT)).alias(f"s_{name}"), F.count(col).alias(f"n_{name}")]
        partials = trips.where(F.col("tpep_pickup_datetime").isNotNull()).groupBy(
            F.col("tpep_pickup_datetime").alias("tripDate")
        ).agg(*aggs)
        partials.write.mode("overwrite").parquet(self.path(f"day_partials/load_id={batch_id}"))
        staged_path = self.path(f"amountStatsTable_staged/batch={batch_id}")
        self.product().write.mode("overwrite").parquet(staged_path)
        latest = F.date_format(F.max(day_first_date("tpep_pickup_datetime")), "dd/MM/yyyy")
        passed, _ = publish_if_passed(
            self.spark.read.parquet(staged_path),
            self.path("amountStatsTable"),
            self.contract,
            self.now or datetime.now(timezone.utc),
            self.run_date or trips.agg(latest).first()[0] or "",
        )
        log.info("refresh %s %s", batch_id, "published" if passed else "kept staged (audit failed)")

    def product(self) -> DataFrame:
        """Means per pickup-day text over all loads, from the stored partial sums."""
        partials = self.spark.read.parquet(self.path("day_partials"))
        aggs = []
        for name in AMOUNTS:
            aggs.append(
                F.try_divide(F.sum(f"s_{name}"), F.sum(f"n_{name}")).cast("double").alias(name)
            )
        return partials.groupBy("tripDate").agg(*aggs).select("tripDate", "avgTotal", "avgTolls", "avgTip")

    def published(self) -> DataFrame:
        return self.spark.read.parquet(self.path("amountStatsTable"))

    def start(self, source: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        stream = self.spark.readStream.schema(TRIP_SCHEMA).parquet(source)
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1800 seconds")
        return writer.start()
