"""For-hire trip analytics: windowed scans, zone enrichment, rankings, waits and medians.

Inputs are the ``fhv_trips`` fact table (one row per trip, UTC instants) and
the small ``taxi_zones`` dimension. Every job filters the trip window first so
the predicate reaches the Parquet scan, reads only the columns it uses, and
aggregates before joining wherever the join key allows it. Busy zones (one
airport zone carries a large share of pickups) only ever meet partial
aggregation, never a per-key task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions import log10_positive, minutes_between
from lakekit.operators.quality import Check, condition, no_nulls, quality_gate, run_checks
from lakekit.operators.relational import enrich_with_zones, top_k
from lakekit.operators.statistics import correlation_matrix, value_range
from lakekit.sources.store import materialize
from lakekit.sources.tables import in_window, log_profile, read_table, scan, table_profile
from lakekit.session import as_instant

Instant = str | datetime

TRIP_COLUMNS = [
    "pickup_datetime",
    "dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_miles",
    "trip_time",
    "base_passenger_fare",
    "tolls",
    "sales_tax",
    "tips",
]

# Trips before this instant carry bogus years and are dropped by the cleaning step.
MIN_VALID_PICKUP = "2022-01-01T00:00:00+00:00"
# Distances must lie strictly between these bounds (miles).
MILES_BOUNDS = (0.0, 200.0)


def clean_trips(df: DataFrame, min_pickup: Instant = MIN_VALID_PICKUP, miles=MILES_BOUNDS) -> DataFrame:
    """Keep trips with a plausible pickup date and ``lo < trip_miles < hi``; NaN and null miles fail."""
    lo, hi = miles
    m = F.col("trip_miles")
    return df.where(
        (F.col("pickup_datetime") >= F.lit(as_instant(min_pickup)))
        & (m > lo)
        & (m < hi)
        & ~F.isnan(m)
    )


def windowed_trips(spark: SparkSession, data_dir: str, start: Instant, end: Instant, columns=None) -> DataFrame:
    """``fhv_trips`` rows with ``start <= pickup_datetime < end``, optionally projected."""
    return scan(read_table(spark, data_dir, "fhv_trips"), columns, in_window("pickup_datetime", start, end))


def normalized_trips(
    spark: SparkSession,
    data_dir: str,
    start: Instant = "2022-12-15T05:00:00+00:00",
    end: Instant = "2023-01-01T05:00:00+00:00",
) -> DataFrame:
    """Windowed trips with their pickup zone, cleaned, plus ``log_trip_miles``.

    Trips without a zone row keep null ``Borough``, ``Zone`` and
    ``service_zone``. The row count and size of the window are logged first.
    """
    trips = windowed_trips(spark, data_dir, start, end, TRIP_COLUMNS)
    log_profile(trips, "windowed fhv_trips")
    zones = read_table(spark, data_dir, "taxi_zones")
    cleaned = clean_trips(trips)
    return enrich_with_zones(cleaned, zones).withColumn("log_trip_miles", F.log10("trip_miles"))


def top_pickup_locations(
    spark: SparkSession,
    data_dir: str,
    start: Instant = "2023-01-01T05:00:00+00:00",
    end: Instant = "2023-02-02T05:00:00+00:00",
    root: str | None = None,
    store: bool = True,
) -> DataFrame:
    """Trips per pickup zone in the window, busiest first; replaces table ``top_pickup_locations``.

    Trips are counted per ``PULocationID`` before meeting the zone table, so
    the join sees one row per zone; zones whose borough or zone name is null,
    and trips without a zone, are left out.
    """
    trips = windowed_trips(spark, data_dir, start, end, ["PULocationID", "pickup_datetime"])
    per_zone = trips.groupBy("PULocationID").agg(F.count("pickup_datetime").alias("number_of_trips"))
    zones = read_table(spark, data_dir, "taxi_zones").where(
        F.col("Borough").isNotNull() & F.col("Zone").isNotNull()
    )
    result = per_zone.join(
        zones.select(F.col("LocationID").alias("PULocationID"), "Borough", "Zone"), "PULocationID", "inner"
    ).select("PULocationID", "Borough", "Zone", "number_of_trips")
    if store:
        result = materialize(result, "top_pickup_locations", root=root)
    return result.orderBy(F.desc("number_of_trips"), "PULocationID")


def top_pickup_zones_chart(
    spark: SparkSession,
    data_dir: str,
    start: Instant = "2023-01-01T05:00:00+00:00",
    end: Instant = "2023-02-02T05:00:00+00:00",
    k: int = 50,
) -> DataFrame:
    """The ``k`` busiest pickup zones with a 1-based rank; ties go to the smaller id."""
    ranked = top_pickup_locations(spark, data_dir, start, end, store=False)
    return top_k(ranked, k, [F.desc("number_of_trips"), F.asc("PULocationID")])


def trip_window_scan(
    spark: SparkSession,
    data_dir: str,
    start: Instant = "2023-01-01T00:00:00-05:00",
    end: Instant = "2023-02-01T00:00:00-05:00",
    predicate: str = "trip_miles > 0 AND tips > 0",
    columns: tuple[str, ...] = ("pickup_datetime", "PULocationID", "base_passenger_fare", "tips"),
) -> DataFrame:
    """Chosen columns of windowed trips under an extra predicate that may use other columns."""
    trips = read_table(spark, data_dir, "fhv_trips")
    return scan(trips, list(columns), in_window("pickup_datetime", start, end) & F.expr(predicate))


def trip_table_profile(
    spark: SparkSession,
    data_dir: str,
    start: Instant = "2022-12-15T05:00:00+00:00",
    end: Instant = "2023-01-01T05:00:00+00:00",
) -> DataFrame:
    """Row count and stored GiB (from file lengths) of the windowed trip scan."""
    return table_profile(windowed_trips(spark, data_dir, start, end, TRIP_COLUMNS))


def trip_value_range(spark: SparkSession, data_dir: str, column: str = "tips") -> DataFrame:
    """Smallest and largest value of a trip column, NaN ignored."""
    return value_range(read_table(spark, data_dir, "fhv_trips").select(column), column)


def zone_waiting_times(
    spark: SparkSession,
    data_dir: str,
    start: Instant = "2022-12-01T05:00:00+00:00",
    end: Instant = "2023-01-01T05:00:00+00:00",
    severity: str = "report",
    root: str | None = None,
) -> DataFrame:
    """Average minutes from request to car on scene per borough and zone.

    A no-null check on ``on_scene_datetime`` runs over the windowed trips
    first: with severity ``stop`` a failure ends the job before anything is
    stored; with ``report`` it is recorded and the job goes on. Per-trip
    waits replace table ``taxi_trip_waiting_times``; the averages replace
    ``zone_avg_waiting_times``.
    """
    trips = windowed_trips(
        spark, data_dir, start, end, ["pickup_datetime", "request_datetime", "on_scene_datetime", "PULocationID"]
    )
    quality_gate(
        run_checks(trips, [no_nulls("on_scene_datetime")]),
        severity,
        record=lambda report: materialize(report, "waiting_times_checks", root=root),
    )
    zones = read_table(spark, data_dir, "taxi_zones")
    waits = enrich_with_zones(trips, zones, zone_columns=("Borough", "Zone")).withColumn(
        "waiting_time_minutes", minutes_between("request_datetime", "on_scene_datetime")
    )
    waits = materialize(waits, "taxi_trip_waiting_times", root=root)
    averages = waits.groupBy("Borough", "Zone").agg(F.avg("waiting_time_minutes").alias("avg_waiting_time"))
    averages = materialize(averages, "zone_avg_waiting_times", root=root)
    return averages.orderBy(F.desc_nulls_last("avg_waiting_time"), "Borough", "Zone")


def _zone_log_miles(spark: SparkSession, data_dir: str, start: Instant, end: Instant) -> DataFrame:
    trips = windowed_trips(spark, data_dir, start, end, ["pickup_datetime", "PULocationID", "trip_miles"])
    zones = read_table(spark, data_dir, "taxi_zones").select("LocationID", "Zone")
    # A full join keeps zones without trips, but the cleaning filter rejects
    # their null pickup times; Catalyst therefore plans it as a left join from
    # trips, which can broadcast the zone table instead of shuffling trips.
    joined = trips.join(zones, trips["PULocationID"] == zones["LocationID"], "full")
    return clean_trips(joined).select("Zone", F.log10("trip_miles").alias("log_trip_miles"))


def zone_median_log_distance(
    spark: SparkSession,
    data_dir: str,
    start: Instant = "2022-01-01T05:00:00+00:00",
    end: Instant = "2023-01-01T05:00:00+00:00",
) -> DataFrame:
    """Exact interpolated median of ``log10(trip_miles)`` per zone name.

    Trips without a zone form the null group; ids sharing a zone name merge.
    The exact median keeps one count per distinct value of a group, which
    stays small because trip distances have bounded precision.
    """
    rows = _zone_log_miles(spark, data_dir, start, end)
    return rows.groupBy("Zone").agg(F.median("log_trip_miles").alias("log_trip_miles"))


def approx_zone_median_log_distance(
    spark: SparkSession,
    data_dir: str,
    start: Instant = "2022-01-01T05:00:00+00:00",
    end: Instant = "2023-01-01T05:00:00+00:00",
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate median per zone with bounded memory per group (rank error about 1/accuracy)."""
    rows = _zone_log_miles(spark, data_dir, start, end)
    return rows.groupBy("Zone").agg(
        F.percentile_approx("log_trip_miles", 0.5, accuracy).alias("log_trip_miles"),
        F.count(F.lit(1)).alias("trips"),
    )


def zone_trip_summary(
    spark: SparkSession,
    data_dir: str,
    start: Instant = "2022-10-01T00:00:00+00:00",
    end: Instant = "2023-04-01T00:00:00+00:00",
) -> DataFrame:
    """Per zone (all zones, idle ones included): trips, mean waiting minutes, median log miles.

    Trips are aggregated per pickup id in one pass (with partial aggregation
    on the busy ids), and only the per-zone result meets the zone table.
    """
    trips = windowed_trips(
        spark,
        data_dir,
        start,
        end,
        ["pickup_datetime", "request_datetime", "on_scene_datetime", "PULocationID", "trip_miles"],
    )
    m = F.col("trip_miles")
    clean = (
        (F.col("pickup_datetime") >= F.lit(as_instant(MIN_VALID_PICKUP))) & (m > 0) & (m < 200) & ~F.isnan(m)
    )
    per_zone = trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(minutes_between("request_datetime", "on_scene_datetime")).alias("avg_wait_minutes"),
        F.median(F.when(clean, log10_positive(m))).alias("median_log_miles"),
    )
    zones = read_table(spark, data_dir, "taxi_zones").select("LocationID", "Borough", "Zone")
    joined = zones.join(per_zone, zones["LocationID"] == per_zone["PULocationID"], "left")
    return joined.select(
        "LocationID",
        "Borough",
        "Zone",
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        "avg_wait_minutes",
        "median_log_miles",
    )


# Row conditions of the raw trip report, as SQL text; NaN in a compared column breaks them.
TRIP_REPORT_CONDITIONS = (
    "dropoff_datetime >= pickup_datetime",
    "on_scene_datetime >= request_datetime",
    "trip_miles > 0",
    "trip_miles < 200",
    "base_passenger_fare >= 0",
)
TRIP_REPORT_NOT_NULL = ("pickup_datetime", "on_scene_datetime", "PULocationID", "tips")


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard checks over the raw trip table, one report row per check.

    Null, condition and unknown-zone checks share one aggregate over the
    trips (the zone table joins as a broadcast dimension);
    duplicate rows need a distinct count over all columns, which Spark
    de-duplicates map-side before shuffling.
    """
    trips = read_table(spark, data_dir, "fhv_trips")
    zones = read_table(spark, data_dir, "taxi_zones").select(
        F.col("LocationID").alias("__zone"), F.lit(True).alias("__known")
    )
    marked = trips.join(zones, trips["PULocationID"] == zones["__zone"], "left")
    checks = [no_nulls(c) for c in TRIP_REPORT_NOT_NULL] + [condition(t) for t in TRIP_REPORT_CONDITIONS]
    checks.append(Check("unknown_zone", "PULocationID", lambda df: F.count_if(F.col("__known").isNull())))
    main = run_checks(marked, checks)
    duplicates = spark.sql(
        "SELECT (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n",
        t=trips,
    ).select(
        F.lit("duplicate_rows").alias("rule"),
        F.lit(None).cast("string").alias("column"),
        F.col("n").cast("string").alias("observed"),
        (F.col("n") == 0).alias("passed"),
    )
    return main.unionByName(duplicates)


CORRELATION_COLUMNS = [
    "PULocationID",
    "DOLocationID",
    "trip_miles",
    "trip_time",
    "base_passenger_fare",
    "tolls",
    "sales_tax",
    "tips",
]


def trip_correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    start: Instant = "2022-10-01T05:00:00+00:00",
    end: Instant = "2022-11-01T05:00:00+00:00",
) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric trip columns in the window."""
    trips = windowed_trips(spark, data_dir, start, end, CORRELATION_COLUMNS)
    return correlation_matrix(trips, CORRELATION_COLUMNS)


def tip_target_correlations(
    spark: SparkSession,
    data_dir: str,
    start: Instant = "2022-10-01T05:00:00+00:00",
    end: Instant = "2022-11-01T05:00:00+00:00",
    target: str = "tips",
) -> DataFrame:
    """Correlation of each other numeric column with the tip, strongest positive first."""
    matrix = trip_correlation_matrix(spark, data_dir, start, end)
    return (
        matrix.where((F.col("col_b") == target) & (F.col("col_a") != target))
        .select(F.col("col_a").alias("column"), "corr")
        .orderBy(F.desc_nulls_last("corr"), "column")
    )


def expect_no_nulls_on_trips(spark: SparkSession, data_dir: str, column: str = "on_scene_datetime") -> DataFrame:
    """The no-null check on one trip column."""
    return run_checks(read_table(spark, data_dir, "fhv_trips").select(column), [no_nulls(column)])


def expect_trip_condition(
    spark: SparkSession, data_dir: str, text: str = "dropoff_datetime >= pickup_datetime"
) -> DataFrame:
    """Rows of the trip table that break a row-level condition."""
    return run_checks(read_table(spark, data_dir, "fhv_trips"), [condition(text)]).drop("column")


def trip_quality_gate(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...] = ("on_scene_datetime", "pickup_datetime"),
    severity: str = "report",
    root: str | None = None,
) -> DataFrame:
    """No-null checks on trip columns behind a gate that stops or only reports."""
    trips = read_table(spark, data_dir, "fhv_trips").select(*columns)
    return quality_gate(
        run_checks(trips, [no_nulls(c) for c in columns]),
        severity,
        record=lambda report: materialize(report, "trip_gate_report", root=root),
    )


_TS = "TIMESTAMPTZ"

NORMALIZED_TRIPS_SQL = f"""
SELECT t.pickup_datetime::TIMESTAMP AS pickup_datetime, t.dropoff_datetime::TIMESTAMP AS dropoff_datetime,
       t.PULocationID, t.DOLocationID, t.trip_miles, t.trip_time, t.base_passenger_fare, t.tolls,
       t.sales_tax, t.tips, z.Borough, z.Zone, z.service_zone, log10(t.trip_miles) AS log_trip_miles
FROM fhv_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.pickup_datetime >= {_TS} '2022-12-15 05:00:00+00' AND t.pickup_datetime < {_TS} '2023-01-01 05:00:00+00'
  AND t.pickup_datetime >= {_TS} '2022-01-01 00:00:00+00'
  AND t.trip_miles > 0 AND t.trip_miles < 200 AND NOT isnan(t.trip_miles)
"""

TOP_PICKUP_LOCATIONS_SQL = f"""
SELECT t.PULocationID, z.Borough, z.Zone, count(t.pickup_datetime) AS number_of_trips
FROM fhv_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.pickup_datetime >= {_TS} '2023-01-01 05:00:00+00' AND t.pickup_datetime < {_TS} '2023-02-02 05:00:00+00'
  AND z.Borough IS NOT NULL AND z.Zone IS NOT NULL
GROUP BY ALL
ORDER BY number_of_trips DESC, PULocationID
"""

TOP_PICKUP_ZONES_CHART_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY number_of_trips DESC, PULocationID) AS INTEGER) AS rank, *
FROM ({TOP_PICKUP_LOCATIONS_SQL}) ORDER BY number_of_trips DESC, PULocationID LIMIT 50
"""

TRIP_WINDOW_SCAN_SQL = f"""
SELECT pickup_datetime::TIMESTAMP AS pickup_datetime, PULocationID, base_passenger_fare, tips
FROM fhv_trips
WHERE pickup_datetime >= {_TS} '2023-01-01 05:00:00+00' AND pickup_datetime < {_TS} '2023-02-01 05:00:00+00'
  AND trip_miles > 0 AND tips > 0
"""

TRIP_VALUE_RANGE_SQL = """
SELECT min(tips) FILTER (WHERE NOT isnan(tips)) AS min_value, max(tips) FILTER (WHERE NOT isnan(tips)) AS max_value
FROM fhv_trips
"""

ZONE_WAITING_TIMES_SQL = f"""
SELECT z.Borough, z.Zone,
       avg(date_diff('minute', t.request_datetime, t.on_scene_datetime)) AS avg_waiting_time
FROM fhv_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.pickup_datetime >= {_TS} '2022-12-01 05:00:00+00' AND t.pickup_datetime < {_TS} '2023-01-01 05:00:00+00'
GROUP BY ALL
ORDER BY avg_waiting_time DESC NULLS LAST, Borough, Zone
"""

ZONE_MEDIAN_LOG_DISTANCE_SQL = f"""
SELECT z.Zone, median(log10(t.trip_miles)) AS log_trip_miles
FROM fhv_trips t FULL JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.pickup_datetime >= {_TS} '2022-01-01 05:00:00+00' AND t.pickup_datetime < {_TS} '2023-01-01 05:00:00+00'
  AND t.pickup_datetime >= {_TS} '2022-01-01 00:00:00+00'
  AND t.trip_miles > 0 AND t.trip_miles < 200 AND NOT isnan(t.trip_miles)
GROUP BY z.Zone
"""

ZONE_TRIP_SUMMARY_SQL = f"""
WITH w AS (
  SELECT * FROM fhv_trips
  WHERE pickup_datetime >= {_TS} '2022-10-01 00:00:00+00' AND pickup_datetime < {_TS} '2023-04-01 00:00:00+00'
), agg AS (
  SELECT PULocationID, count(*) AS trips,
         avg(date_diff('minute', request_datetime, on_scene_datetime)) AS avg_wait_minutes,
         median(log10(trip_miles)) FILTER (
           WHERE trip_miles > 0 AND trip_miles < 200 AND NOT isnan(trip_miles)
             AND pickup_datetime >= {_TS} '2022-01-01 00:00:00+00') AS median_log_miles
  FROM w GROUP BY PULocationID
)
SELECT z.LocationID, z.Borough, z.Zone, coalesce(a.trips, 0)::BIGINT AS trips, a.avg_wait_minutes, a.median_log_miles
FROM taxi_zones z LEFT JOIN agg a ON z.LocationID = a.PULocationID
"""

TRIP_TABLE_PROFILE_ROWS_SQL = f"""
SELECT count(*) AS row_count FROM fhv_trips
WHERE pickup_datetime >= {_TS} '2022-12-15 05:00:00+00' AND pickup_datetime < {_TS} '2023-01-01 05:00:00+00'
"""


def _violation(cond: str, floats: tuple[str, ...]) -> str:
    nan = "".join(f" AND NOT isnan({c})" for c in floats)
    return f"count(*) FILTER (WHERE NOT coalesce(({cond}){nan}, false))"


TRIP_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'no_nulls' AS rule, '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {c} IS NULL) AS VARCHAR) AS observed, "
        f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM fhv_trips"
        for c in TRIP_REPORT_NOT_NULL
    ]
    + [
        f"SELECT '{cond}', NULL, CAST({_violation(cond, fl)} AS VARCHAR), {_violation(cond, fl)} = 0 FROM fhv_trips"
        for cond, fl in [
            ("dropoff_datetime >= pickup_datetime", ()),
            ("on_scene_datetime >= request_datetime", ()),
            ("trip_miles > 0", ("trip_miles",)),
            ("trip_miles < 200", ("trip_miles",)),
            ("base_passenger_fare >= 0", ("base_passenger_fare",)),
        ]
    ]
    + [
        "SELECT 'unknown_zone', 'PULocationID', CAST(count(*) AS VARCHAR), count(*) = 0 FROM fhv_trips t "
        "WHERE NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.LocationID = t.PULocationID)",
        "SELECT 'duplicate_rows', NULL, CAST(n - d AS VARCHAR), n = d FROM "
        "(SELECT count(*) AS n FROM fhv_trips), (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM fhv_trips))",
    ]
)


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL AND NOT isnan({a}::DOUBLE) AND NOT isnan({b}::DOUBLE)"
    sa = f"stddev_samp({a}::DOUBLE) FILTER (WHERE {both})"
    sb = f"stddev_samp({b}::DOUBLE) FILTER (WHERE {both})"
    cov = f"covar_samp({a}::DOUBLE, {b}::DOUBLE) FILTER (WHERE {both})"
    return f"CASE WHEN {sa} > 0 AND {sb} > 0 THEN {cov} / ({sa} * {sb}) END"


_CORR_WINDOW = (
    f"pickup_datetime >= {_TS} '2022-10-01 05:00:00+00' AND pickup_datetime < {_TS} '2022-11-01 05:00:00+00'"
)

TRIP_CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr_sql(a, b)} AS corr FROM fhv_trips WHERE {_CORR_WINDOW}"
    for a in CORRELATION_COLUMNS
    for b in CORRELATION_COLUMNS
)

TIP_TARGET_CORRELATIONS_SQL = f"""
SELECT col_a AS "column", corr FROM ({TRIP_CORRELATION_MATRIX_SQL})
WHERE col_b = 'tips' AND col_a <> 'tips' ORDER BY corr DESC NULLS LAST, "column"
"""

EXPECT_NO_NULLS_ON_SCENE_SQL = """
SELECT 'no_nulls' AS rule, 'on_scene_datetime' AS "column",
       CAST(count(*) FILTER (WHERE on_scene_datetime IS NULL) AS VARCHAR) AS observed,
       count(*) FILTER (WHERE on_scene_datetime IS NULL) = 0 AS passed
FROM fhv_trips
"""

EXPECT_DROPOFF_AFTER_PICKUP_SQL = """
SELECT 'dropoff_datetime >= pickup_datetime' AS rule,
       CAST(count(*) FILTER (WHERE NOT coalesce(dropoff_datetime >= pickup_datetime, false)) AS VARCHAR) AS observed,
       count(*) FILTER (WHERE NOT coalesce(dropoff_datetime >= pickup_datetime, false)) = 0 AS passed
FROM fhv_trips
"""

TRIP_QUALITY_GATE_SQL = """
SELECT 'no_nulls' AS rule, c AS "column", CAST(n AS VARCHAR) AS observed, n = 0 AS passed FROM (
  SELECT 'on_scene_datetime' AS c, count(*) FILTER (WHERE on_scene_datetime IS NULL) AS n FROM fhv_trips
  UNION ALL
  SELECT 'pickup_datetime', count(*) FILTER (WHERE pickup_datetime IS NULL) FROM fhv_trips
)
"""
