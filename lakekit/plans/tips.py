"""Tip regression: clean trips, scale features, split, fit, evaluate and predict.

The model predicts ``tips`` from three population z-scored features
(``log_trip_miles``, ``base_passenger_fare``, ``trip_time``). The exact
least-squares fit comes from one aggregate of centred second moments; the
stored, reloadable model used for predictions is an MLlib pipeline, and an
iterative L-BFGS fit serves training sets too large for a one-pass solve.
The scaler is fitted on all cleaned rows before
the split; least-squares predictions are unaffected by that choice.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.operators.regression import (
    assign_split,
    histogram_with_density,
    least_squares,
    predict,
    r_squared_by,
    scaling,
    standardize,
    z_score,
)
from lakekit.plans.trips import TRIP_COLUMNS, windowed_trips
from lakekit.session import reuse
from lakekit.sources.store import materialize, table_path

log = logging.getLogger(__name__)

Instant = str | datetime
FEATURES = ["log_trip_miles", "base_passenger_fare", "trip_time"]
LABEL = "tips"
WINDOW = ("2023-01-01T05:00:00+00:00", "2023-03-31T05:00:00+00:00")


def clean_training_trips_of(trips: DataFrame) -> DataFrame:
    """Trips with tips > 0, fare > 1 and miles > 1 and no null or NaN in the model columns."""
    complete = F.lit(True)
    for c in TRIP_COLUMNS:
        complete = complete & F.col(c).isNotNull()
        if c in ("trip_miles", "base_passenger_fare", "tolls", "sales_tax", "tips"):
            complete = complete & ~F.isnan(c)
    return trips.where(
        (F.col("trip_miles") > 1) & (F.col("tips") > 0) & (F.col("base_passenger_fare") > 1) & complete
    ).withColumn("log_trip_miles", F.log10("trip_miles"))


def clean_training_trips(spark: SparkSession, data_dir: str, start: Instant = WINDOW[0], end: Instant = WINDOW[1]) -> DataFrame:
    """Windowed trips fit for tip modelling, with log miles."""
    return clean_training_trips_of(windowed_trips(spark, data_dir, start, end, TRIP_COLUMNS))


def standardized_features(spark: SparkSession, data_dir: str, start: Instant = WINDOW[0], end: Instant = WINDOW[1]) -> DataFrame:
    """The model's training table: three population z-scores, the tip and the pickup time."""
    clean = clean_training_trips(spark, data_dir, start, end).select(*FEATURES, LABEL, "pickup_datetime")
    return standardize(clean, FEATURES).select(*[F.col(f).cast("double").alias(f) for f in FEATURES], LABEL, "pickup_datetime")


def train_validation_test_split(
    spark: SparkSession, data_dir: str, seed: int = 42, weights=(0.8, 0.1, 0.1)
) -> DataFrame:
    """Every standardized row with its ``split``: train, validation or test."""
    columns = [*FEATURES, LABEL, "pickup_datetime"]
    # The stored values decide: the last digits of scaled ones depend on the order of summation.
    split = reuse(assign_split(clean_training_trips(spark, data_dir, *WINDOW).select(*columns), weights, seed=seed))
    return standardize(split, FEATURES).select(*[F.col(f).cast("double").alias(f) for f in FEATURES], LABEL, "pickup_datetime", "split")


def _coefficient_rows(spark: SparkSession, coefficients: dict | None) -> DataFrame:
    terms = ["intercept", *FEATURES]
    rows = [(t, None if coefficients is None else coefficients[t]) for t in terms]
    return spark.createDataFrame(rows, "term string, coefficient double")


def linear_tip_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact least-squares coefficients over all standardized rows; null when collinear."""
    return _coefficient_rows(spark, least_squares(standardized_features(spark, data_dir), FEATURES, LABEL))


def train_tip_scorer(spark: SparkSession, data_dir: str, start: Instant, end: Instant, root: str | None = None) -> DataFrame:
    """Fit tips on the trips of a window and store coefficients and scaling together; replaces ``tip_scorer``."""
    clean = clean_training_trips(spark, data_dir, start, end).select(*FEATURES, LABEL)
    scales = scaling(clean, FEATURES)
    fit = least_squares(clean.withColumns({f: z_score(f, *scales[f]) for f in FEATURES}), FEATURES, LABEL)
    rows = [(t, fit and fit[t], *scales.get(t, (None, None))) for t in ("intercept", *FEATURES)]
    stored = spark.createDataFrame(rows, "term string, coefficient double, mean double, deviation double")
    return materialize(stored, "tip_scorer", root=root)


def predicted_tip(scorer: DataFrame) -> Column:
    """The tip that a stored scorer expects of a trip with the model's features; null if its fit had no solution."""
    terms = {r["term"]: r for r in scorer.collect()}
    value = F.lit(terms["intercept"]["coefficient"]).cast("double")
    for f in FEATURES:
        value = value + F.lit(terms[f]["coefficient"]) * z_score(f, terms[f]["mean"], terms[f]["deviation"])
    return value


def score_tips(trips: DataFrame, scorer: DataFrame) -> DataFrame:
    """``trips`` of more than one mile and one dollar, each with its ``predicted_tip``; works on streams too."""
    miles, fare = F.col("trip_miles"), F.col("base_passenger_fare")
    priced = trips.where((miles > 1) & (fare > 1) & ~F.isnan(miles) & ~F.isnan(fare))
    return priced.withColumn("log_trip_miles", F.log10("trip_miles")).withColumn("predicted_tip", predicted_tip(scorer)).drop("log_trip_miles")


def iterative_tip_coefficients(spark: SparkSession, data_dir: str, max_iter: int = 100) -> DataFrame:
    """Least-squares coefficients reached by MLlib's L-BFGS solver, with the passes used."""
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(standardized_features(spark, data_dir))
    model = LinearRegression(
        featuresCol="features", labelCol=LABEL, solver="l-bfgs", regParam=0.0, maxIter=max_iter, tol=1e-12
    ).fit(data)
    iterations = int(model.summary.totalIterations)
    rows = [("intercept", float(model.intercept), iterations)] + [
        (f, float(b), iterations) for f, b in zip(FEATURES, model.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, coefficient double, iterations int")


def tip_model_r2(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """R-squared on the validation and test sets of a least-squares fit on train."""
    split = reuse(train_validation_test_split(spark, data_dir, seed))
    coefficients = least_squares(split.where(F.col("split") == "train"), FEATURES, LABEL)
    scored = predict(split.where(F.col("split") != "train"), coefficients, "prediction")
    return r_squared_by(scored, LABEL, "prediction", "split")


def fit_tip_pipeline(train: DataFrame) -> PipelineModel:
    """MLlib pipeline: assemble the scaled features, fit least squares with an intercept."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="predictions", solver="normal", regParam=0.0)
    return Pipeline(stages=[assembler, lr]).fit(train)


def tip_predictions(spark: SparkSession, data_dir: str, seed: int = 42, root: str | None = None) -> DataFrame:
    """Fit on train, store and reload the model, predict the test set; replaces ``tip_predictions``.

    R-squared on validation and test is logged as the run's report.
    """
    split = reuse(train_validation_test_split(spark, data_dir, seed))
    model_path = table_path(spark, "tip_model", root)
    fit_tip_pipeline(split.where(F.col("split") == "train")).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    held_out = model.transform(split.where(F.col("split") != "train"))
    for r in r_squared_by(held_out, LABEL, "predictions", "split").collect():
        log.info("R-squared on %s: %s (%d rows)", r["split"], r["r2"], r["rows"])
    test = held_out.where(F.col("split") == "test").select(*FEATURES, LABEL, "predictions")
    return materialize(test, "tip_predictions", root=root)


def residual_distribution(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Histogram and kernel density of tip residuals (actual minus predicted)."""
    features = reuse(standardized_features(spark, data_dir))
    coefficients = least_squares(features, FEATURES, LABEL)
    residuals = reuse(predict(features, coefficients, "prediction").select((F.col(LABEL) - F.col("prediction")).alias("r")))
    return histogram_with_density(residuals, "r", bins)


_CLEAN_TRAINING_SQL = """
SELECT pickup_datetime::TIMESTAMP AS pickup_datetime, dropoff_datetime::TIMESTAMP AS dropoff_datetime,
       PULocationID, DOLocationID, trip_miles, trip_time, base_passenger_fare, tolls, sales_tax, tips,
       log10(trip_miles) AS log_trip_miles
FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMPTZ '2023-01-01 05:00:00+00' AND pickup_datetime < TIMESTAMPTZ '2023-03-31 05:00:00+00'
  AND trip_miles > 1 AND tips > 0 AND base_passenger_fare > 1
  AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND PULocationID IS NOT NULL
  AND DOLocationID IS NOT NULL AND trip_miles IS NOT NULL AND trip_time IS NOT NULL
  AND base_passenger_fare IS NOT NULL AND tolls IS NOT NULL AND sales_tax IS NOT NULL AND tips IS NOT NULL
  AND NOT isnan(trip_miles) AND NOT isnan(base_passenger_fare) AND NOT isnan(tolls)
  AND NOT isnan(sales_tax) AND NOT isnan(tips)
"""

CLEAN_TRAINING_TRIPS_SQL = _CLEAN_TRAINING_SQL


def _z(expr: str, name: str) -> str:
    return (
        f"CASE WHEN stddev_pop({expr}) OVER () > 0 "
        f"THEN ({expr} - avg({expr}) OVER ()) / stddev_pop({expr}) OVER () ELSE 0 END AS {name}"
    )


STANDARDIZED_FEATURES_SQL = f"""
SELECT {_z('log_trip_miles', 'log_trip_miles')},
       {_z('base_passenger_fare::DOUBLE', 'base_passenger_fare')},
       {_z('trip_time::DOUBLE', 'trip_time')},
       tips, pickup_datetime
FROM ({_CLEAN_TRAINING_SQL})
"""
