"""Tips predicted on a stream, with a stored model, against the least-squares fit computed apart from it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lakekit.plans.tips import clean_training_trips, train_tip_scorer
from lakekit.streaming.tip_scoring import TRIPS, start_tip_scoring

TRAINING = ("2023-01-01T05:00:00Z", "2023-03-01T05:00:00Z")


def test_streamed_predictions_equal_a_fit_on_the_training_trips(spark, sf, scratch_dir):
    train_tip_scorer(spark, sf, *TRAINING, root=scratch_dir)
    trips = spark.read.parquet(f"{sf}/fhv_trips.parquet")
    odd = [(None, None, 5.0, float("nan"), 60), (None, None, float("nan"), 9.0, 60), (None, None, 1.0, 9.0, 60)]
    odd = spark.createDataFrame(odd, TRIPS).withColumn("pickup_datetime", F.lit("2023-03-05").cast("timestamp"))
    trips.where("pickup_datetime < '2023-03-10'").write.parquet(f"{scratch_dir}/drops/first")
    start = lambda: start_tip_scoring(
        spark, f"{scratch_dir}/drops/*", f"{scratch_dir}/predictions", f"{scratch_dir}/checkpoint", TRAINING[1], "2023-03-31T05:00:00Z", scratch_dir
    ).awaitTermination()
    start()
    trips.where("pickup_datetime >= '2023-03-10'").write.parquet(f"{scratch_dir}/drops/second")
    odd.write.parquet(f"{scratch_dir}/drops/third")
    start()
    start()
    found = spark.read.parquet(f"{scratch_dir}/predictions").toPandas()

    columns = lambda df: np.column_stack([np.ones(len(df)), np.log10(df["trip_miles"]), df["base_passenger_fare"], df["trip_time"]])
    known = clean_training_trips(spark, sf, *TRAINING).toPandas()
    fit = np.linalg.lstsq(columns(known), known["tips"], rcond=None)[0]
    new = trips.where("pickup_datetime >= '2023-03-01 05:00:00' and pickup_datetime < '2023-03-31 05:00:00' and trip_miles > 1 and base_passenger_fare > 1")
    new = new.where("not isnan(trip_miles) and not isnan(base_passenger_fare)")
    assert len(found) == new.count() > 0
    assert np.allclose(found["predicted_tip"], columns(found) @ fit)


def test_no_training_trips_give_no_predictions(spark, sf, scratch_dir):
    scorer = train_tip_scorer(spark, sf, "1990-01-01", "1990-01-02", root=scratch_dir)
    assert [r["coefficient"] for r in scorer.collect()] == [None] * 4
