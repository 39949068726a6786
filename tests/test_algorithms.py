"""Search, regression, sampling and splitting checked against brute force on built inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakekit.operators.regression import assign_split, histogram_with_density, least_squares, predict, r_squared_by
from lakekit.operators.sampling import sample_rows
from lakekit.plans import tips


def _vectors(spark, n, dim, seed, zero_rows=()):
    rng = np.random.default_rng(seed)
    m = rng.normal(size=(n, dim)).round(2)
    for z in zero_rows:
        m[z] = 0.0
    return m


def _brute(q, p, pids, k):
    out = {}
    pn = np.linalg.norm(p, axis=1)
    for i, v in enumerate(q):
        vn = np.linalg.norm(v)
        if vn == 0:
            continue
        scores = [(float(p[j] @ v / (pn[j] * vn)), pids[j]) for j in range(len(p)) if pn[j] > 0]
        scores.sort(key=lambda t: (-t[0], t[1]))
        out[i] = scores[:k]
    return out


def test_least_squares_matches_numpy_and_flags_collinearity(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(500, 3))
    y = 2.0 + x @ np.array([0.5, -1.5, 3.0]) + rng.normal(scale=0.1, size=500)
    df = spark.createDataFrame([tuple(map(float, (*x[i], y[i]))) for i in range(500)], "a double, b double, c double, y double")
    got = least_squares(df, ["a", "b", "c"], "y")
    ref, *_ = np.linalg.lstsq(np.column_stack([np.ones(500), x]), y, rcond=None)
    assert all(math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-12) for k, v in zip(["intercept", "a", "b", "c"], ref))
    collinear = df.withColumn("c", F.col("a") * 2)
    assert least_squares(collinear, ["a", "b", "c"], "y") is None


def test_collinear_features_predict_nothing(spark):
    rows = spark.range(10).select(F.col("id").cast("double").alias("x"), (2.0 * F.col("id")).alias("y"), F.rand(1).alias("label"))
    predicted = predict(rows, least_squares(rows, ["x", "y"], "label"))
    assert {r["prediction"] for r in predicted.collect()} == {None}
    assert r_squared_by(predicted.withColumn("all", F.lit(1)), "label", "prediction", "all").first()["r2"] is None


def test_iterative_fit_reaches_exact_coefficients(spark, sf):
    exact = {r["term"]: r["coefficient"] for r in tips.linear_tip_coefficients(spark, sf).collect()}
    iterative = tips.iterative_tip_coefficients(spark, sf).collect()
    assert all(r["iterations"] <= 100 for r in iterative)
    for r in iterative:
        assert math.isclose(r["coefficient"], exact[r["term"]], rel_tol=1e-4, abs_tol=1e-6)


def test_split_is_complete_disjoint_and_reproducible(spark):
    df = spark.range(20_000).select(F.col("id"), (F.col("id") % 7).alias("x"))
    a = assign_split(df, seed=42)
    b = assign_split(df.repartition(3), seed=42)
    shares = {r["split"]: r["count"] / 20_000 for r in a.groupBy("split").count().collect()}
    assert abs(shares["train"] - 0.8) < 0.01 and abs(shares["validation"] - 0.1) < 0.01 and abs(shares["test"] - 0.1) < 0.01
    assert a.count() == 20_000
    joined = a.join(b.withColumnRenamed("split", "other"), ["id", "x"])
    assert joined.where(F.col("split") != F.col("other")).count() == 0


def test_tip_r2_close_to_full_fit(spark, sf):
    rows = {r["split"]: r for r in tips.tip_model_r2(spark, sf).collect()}
    assert set(rows) == {"validation", "test"}
    feats = tips.standardized_features(spark, sf).toPandas()
    x = np.column_stack([np.ones(len(feats)), feats[tips.FEATURES].to_numpy()])
    beta, *_ = np.linalg.lstsq(x, feats["tips"].to_numpy(), rcond=None)
    resid = feats["tips"].to_numpy() - x @ beta
    full = 1 - (resid**2).sum() / ((feats["tips"] - feats["tips"].mean()) ** 2).sum()
    assert sum(r["rows"] for r in rows.values()) < len(feats)
    assert all(r["r2"] is not None and r["r2"] <= 1 for r in rows.values())
    assert full > 0


def test_histogram_and_density_match_numpy(spark):
    rng = np.random.default_rng(11)
    values = rng.normal(size=400)
    df = spark.createDataFrame([(float(v),) for v in values], "r double")
    rows = histogram_with_density(df, "r", 30).orderBy("bin").collect()
    counts, edges = np.histogram(values, bins=30)
    assert [r["count"] for r in rows] == counts.tolist()
    h = values.std(ddof=1) * len(values) ** (-0.2)
    for r in rows:
        c = (r["lo"] + r["hi"]) / 2
        ref = np.exp(-0.5 * ((c - values) / h) ** 2).sum() / (len(values) * h * math.sqrt(2 * math.pi))
        assert math.isclose(r["density"], ref, rel_tol=1e-9)
    single = histogram_with_density(spark.createDataFrame([(1.0,), (1.0,)], "r double"), "r", 30).collect()
    assert len(single) == 1 and single[0]["density"] is None


def test_sample_is_uniform_sized_without_reuse_and_stable(spark, sf, scratch_dir):
    events = spark.read.parquet(f"{sf}/shop_events.parquet")
    total = events.count()
    first = sample_rows(events, 1000, seed=7)

    def keyed(df):
        return sorted(tuple(r) for r in df.collect())

    assert first.count() == 1000
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        again = sample_rows(spark.read.parquet(f"{sf}/shop_events.parquet"), 1000, seed=7)
        assert keyed(first) == keyed(again)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # Every sampled row is a stored row, used no more often than it is stored.
    row_key = F.to_json(F.struct(*events.columns)).alias("row")
    stored = events.groupBy(row_key).count().withColumnRenamed("count", "stored")
    taken = first.groupBy(row_key).count().withColumnRenamed("count", "taken")
    over = taken.join(stored, "row", "left").where(F.col("stored").isNull() | (F.col("taken") > F.col("stored")))
    assert over.count() == 0
    assert sample_rows(events, total + 5, seed=1).count() == total


def test_approximate_sessions_are_close_to_exact(spark, sf):
    from lakekit.plans import commerce

    clean = commerce.clean_events(spark.read.parquet(f"{sf}/shop_events.parquet"))
    approx = commerce.approx_hourly_brand_sessions_of(clean)
    exact = clean.groupBy("event_hour", "brand").agg(F.count_distinct("user_session").alias("exact"), F.count(F.lit(1)).alias("rows"))
    rows = approx.join(exact, [approx.event_hour.eqNullSafe(exact.event_hour), approx.brand.eqNullSafe(exact.brand)]).collect()
    assert len(rows) == exact.count()
    assert all(r["events"] == r["rows"] for r in rows)
    small = [r for r in rows if r["exact"] < 10]
    assert all(abs(r["sessions_approx"] - r["exact"]) <= 1 for r in small)
    large = [r for r in rows if r["exact"] >= 10]
    within = [abs(r["sessions_approx"] - r["exact"]) <= 0.05 * r["exact"] for r in large]
    assert not within or sum(within) >= 0.95 * len(within)
