"""Predict tips for new trips as their files arrive, with a model trained and stored beforehand.

Scoring needs no state, so the file sink's own log of batches makes each trip
appear exactly once, whatever is restarted or replayed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakekit.plans.tips import score_tips
from lakekit.session import as_instant
from lakekit.sources.store import read_stored

TRIPS = "pickup_datetime timestamp, PULocationID bigint, trip_miles double, base_passenger_fare double, trip_time bigint"


def start_tip_scoring(
    spark: SparkSession,
    source: str,
    predictions: str,
    checkpoint: str,
    start: str | datetime,
    end: str | datetime,
    root: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append trips under ``source`` picked up from ``start`` to before ``end`` to ``predictions``, with their expected tip.

    The stored ``tip_scorer`` is loaded once, so later training changes
    predictions only from the next start on.
    """
    picked_up = F.col("pickup_datetime")
    trips = spark.readStream.schema(TRIPS).parquet(source)
    new = trips.where((picked_up >= F.lit(as_instant(start))) & (picked_up < F.lit(as_instant(end))))
    scored = score_tips(new, read_stored(spark, "tip_scorer", root))
    writer = scored.writeStream.format("parquet").option("path", predictions).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="300 seconds")
    return writer.start()
