"""Storefront clickstream: cleaned events, purchase sessions, brand metrics and funnels.

``shop_events`` holds one row per storefront event with its time as
``yyyy-MM-dd HH:mm:ss UTC`` text. Every metric reads the cleaned events: the
time parsed and cut to the hour, rows whose time does not parse set aside in a
quarantine table. The hourly-by-brand funnel is the base table of the
dashboards; daily and hourly KPIs and period-over-period deltas are computed
from it in Spark rather than in the dashboard.

Scale notes: one product (and its brand) may carry a large share of all
rows, so brand-level results only ever see partially aggregated input, and
the exact distinct counts are computed per ``(hour, session)``, a key that
no single brand can skew.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakekit.functions import hour_of, parse_event_time, percent_change, ratio
from lakekit.operators.relational import with_scalar
from lakekit.operators.sampling import sample_rows
from lakekit.session import as_instant
from lakekit.sources.store import materialize
from lakekit.sources.tables import read_table

CLEAN_COLUMNS = ["event_hour", "event_type", "product_id", "brand", "price", "user_id", "user_session"]
# Money is summed as an exact decimal so totals do not depend on summation order.
MONEY = "decimal(28,9)"
# Sketches have 2 ** 14 registers: estimates are off by 0.8 % as a rule.
SKETCH_BITS = 14


def parsed_events(raw: DataFrame) -> DataFrame:
    """Raw events with ``event_ts``, the parsed instant (null when the text does not parse)."""
    return raw.withColumn("event_ts", parse_event_time("event_time"))


def clean_events(raw: DataFrame) -> DataFrame:
    """Events whose time parses, with ``event_hour`` and without the raw time and category."""
    parsed = parsed_events(raw)
    return parsed.where(F.col("event_ts").isNotNull()).withColumn("event_hour", hour_of("event_ts")).select(
        *CLEAN_COLUMNS
    )


def quarantined_events(raw: DataFrame) -> DataFrame:
    """Raw events whose time is empty or impossible."""
    return parsed_events(raw).where(F.col("event_ts").isNull()).drop("event_ts")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(read_table(spark, data_dir, "shop_events"))


def ecommerce_clean(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace table ``ecommerce_clean`` and quarantine rows whose time does not parse."""
    raw = read_table(spark, data_dir, "shop_events")
    materialize(quarantined_events(raw), "ecommerce_quarantine", root=root)
    return materialize(clean_events(raw), "ecommerce_clean", root=root)


def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def purchase_sessions_of(clean: DataFrame) -> DataFrame:
    """Purchase rows per (session, hour); a null session is its own group."""
    return (
        clean.where(_is("purchase"))
        .groupBy(F.col("user_session").alias("purchase_session"), "event_hour")
        .agg(F.count(F.lit(1)).alias("session_count"))
    )


def purchase_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Purchase events per session and hour; replaces table ``purchase_sessions``."""
    result = materialize(purchase_sessions_of(_clean(spark, data_dir)), "purchase_sessions", root=root)
    return result.orderBy("event_hour", "purchase_session")


def brand_order_metrics_of(clean: DataFrame) -> DataFrame:
    """Per brand over purchases: products per buying session and revenue rounded to cents."""
    purchases = clean.where(_is("purchase"))
    return purchases.groupBy("brand").agg(
        ratio(F.count("product_id"), F.count_distinct("user_session")).alias("products_per_user_session"),
        F.round(F.sum(F.col("price").cast(MONEY)), 2).cast("double").alias("revenue"),
    )


def brand_order_metrics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Brand purchase metrics over all time; replaces table ``metrics_orders``."""
    result = materialize(brand_order_metrics_of(_clean(spark, data_dir)), "metrics_orders", root=root)
    return result.orderBy(F.desc_nulls_last("revenue"), "brand")


def session_activity(clean: DataFrame) -> DataFrame:
    """What each session did per hour and brand. Sums over several loads of events can be added up again."""
    return clean.groupBy("event_hour", "user_session", "brand").agg(
        F.count_if(_is("view")).alias("views"),
        F.count_if(_is("purchase")).alias("purchases"),
        F.sum(F.when(_is("purchase"), F.col("price").cast(MONEY))).alias("revenue"),
        F.count(F.lit(1)).alias("rows"),
    )


def funnel_metrics(clean: DataFrame) -> DataFrame:
    """Hourly funnel per brand: views, sessions, ordering sessions, products bought, revenue.

    ``orders`` counts the group's sessions that bought any brand in the same
    hour. Events are first reduced to one row per (hour, session, brand)
    with map-side partial aggregation, so a hot session, the null session or
    a hot brand collapses before anything is shuffled; the window that
    spreads a session's purchase flag to all its brands and the final
    per-brand aggregate only move those compact rows.
    """
    return funnel_of_activity(session_activity(clean))


def funnel_of_activity(per_session: DataFrame) -> DataFrame:
    """The hourly funnel from one row per hour, session and brand."""
    bought = F.max(F.col("purchases") > 0).over(Window.partitionBy("event_hour", "user_session"))
    flagged = per_session.withColumn("session_bought", bought)
    has_session = F.col("user_session").isNotNull()
    return flagged.groupBy("event_hour", "brand").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.count("user_session").alias("unique_sessions"),
        F.sum(F.when(has_session, F.col("rows")).otherwise(0)).cast("bigint").alias("total_sessions"),
        F.count(F.when(F.col("session_bought"), F.col("user_session"))).alias("orders"),
        F.sum("purchases").cast("bigint").alias("purchased_products"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
    )


def hourly_brand_funnel(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The dashboards' base table; replaces table ``ecommerce_metrics_base``."""
    return materialize(funnel_metrics(_clean(spark, data_dir)), "ecommerce_metrics_base", root=root)


def daily_kpis_of(funnel: DataFrame) -> DataFrame:
    """Per UTC date: revenue, orders, visitors (per-brand distinct counts added) and conversion."""
    return (
        funnel.groupBy(F.to_date("event_hour").alias("date"))
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.sum("orders").cast("bigint").alias("total_orders"),
            F.sum("unique_sessions").cast("bigint").alias("unique_visitors"),
        )
        .withColumn("conversion_rate", ratio("total_orders", "unique_visitors", 100.0, 2))
    )


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue, orders, visitors and conversion rate, newest day first."""
    return daily_kpis_of(funnel_metrics(_clean(spark, data_dir))).orderBy(F.desc("date"))


_KPI_SUMS = ["views", "purchased_products", "revenue", "unique_sessions", "total_sessions", "orders"]


def hourly_kpis_of(funnel: DataFrame) -> DataFrame:
    """Per hour: sums of the funnel measures over brands and orders per unique session."""
    sums = [
        (F.sum(c) if c == "revenue" else F.sum(c).cast("bigint")).alias(c) for c in _KPI_SUMS
    ]
    return (
        funnel.groupBy("event_hour")
        .agg(*sums)
        .withColumn("click_through_rate", ratio("orders", "unique_sessions"))
    )


def hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly dashboard totals, newest hour first."""
    return hourly_kpis_of(funnel_metrics(_clean(spark, data_dir))).orderBy(F.desc("event_hour"))


def kpi_deltas_of(hourly: DataFrame) -> DataFrame:
    """Percent change of each hour's KPIs from the previous hour present.

    The hourly table has one row per hour, so the ordered window over it is
    small whatever the size of the event table.
    """
    w = Window.orderBy("event_hour")
    h = hourly.withColumn("ctr", F.col("click_through_rate") * F.lit(100.0))
    out = h.select(
        "event_hour",
        *[
            percent_change(F.col(c), F.lag(c).over(w)).alias(name)
            for c, name in [
                ("revenue", "revenue_delta"),
                ("total_sessions", "sessions_delta"),
                ("orders", "orders_delta"),
                ("ctr", "ctr_delta"),
            ]
        ],
    )
    return out


def hourly_kpi_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-over-hour percent changes, latest change first."""
    hourly = hourly_kpis_of(funnel_metrics(_clean(spark, data_dir)))
    return kpi_deltas_of(hourly).orderBy(F.desc("event_hour"))


def brand_daily_funnel_of(funnel: DataFrame) -> DataFrame:
    """Per UTC date and brand: views, buying sessions, sessions, revenue and conversion."""
    return (
        funnel.groupBy(F.to_date("event_hour").alias("date"), "brand")
        .agg(
            F.sum("views").cast("bigint").alias("views"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("unique_sessions").cast("bigint").alias("unique_sessions"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("conversion_rate", ratio("orders", "unique_sessions", 100.0, 2))
    )


def brand_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily funnel per brand, by date then revenue."""
    return brand_daily_funnel_of(funnel_metrics(_clean(spark, data_dir))).orderBy(
        "date", F.desc("revenue"), "brand"
    )


def events_between_hours(
    spark: SparkSession,
    data_dir: str,
    lo: str | datetime = "2023-11-10T00:00:00+00:00",
    hi: str | datetime = "2023-11-12T00:00:00+00:00",
) -> DataFrame:
    """Cleaned events with ``lo <= event_hour <= hi``, each carrying the table's latest hour."""
    clean = _clean(spark, data_dir)
    latest = clean.agg(F.max("event_hour").alias("max_hour"))
    inside = clean.where(F.col("event_hour").between(F.lit(as_instant(lo)), F.lit(as_instant(hi))))
    return with_scalar(inside.drop("event_hour"), latest, "max_hour")


def sample_events(spark: SparkSession, data_dir: str, n: int = 2_000_000, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of ``n`` raw events without replacement."""
    return sample_rows(read_table(spark, data_dir, "shop_events"), n, seed)


def approx_hourly_brand_sessions_of(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct sessions per hour and brand (HyperLogLog++ sketches)."""
    return clean.groupBy("event_hour", "brand").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_session", rsd).cast("bigint").alias("sessions_approx"),
    )


def approx_hourly_brand_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sessions per hour and brand with fixed-size state per group."""
    return approx_hourly_brand_sessions_of(_clean(spark, data_dir))


def session_item_sequences_of(raw: DataFrame) -> DataFrame:
    """Viewed products per session, ordered by event time then product id."""
    views = parsed_events(raw).where(
        F.col("event_ts").isNotNull() & F.col("user_session").isNotNull() & _is("view")
    )
    seq = views.groupBy("user_session").agg(
        F.sort_array(F.collect_list(F.struct("event_ts", "product_id"))).alias("steps")
    )
    return seq.select(
        "user_session",
        F.transform("steps", lambda s: s["product_id"]).alias("items"),
        F.size("steps").cast("bigint").alias("length"),
    )


def session_item_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playlist-like item sequences, one per session with at least one view."""
    return session_item_sequences_of(read_table(spark, data_dir, "shop_events"))


CART_KEYS = ["user_id", "user_session", "product_id"]


def cart_states(raw: DataFrame) -> DataFrame:
    """Per user, session and product the latest cart event with its price, and when the cart was last emptied or bought.

    Both are maxima, so states of several loads of events merge into those of all of them (:func:`merged_carts`).
    """
    events = parsed_events(raw).where(F.col("event_ts").isNotNull() & F.col("user_session").isNotNull())
    carted = F.when(_is("cart"), F.struct("event_ts", "price"))
    ended = F.when(F.col("event_type").isin("remove_from_cart", "purchase"), F.col("event_ts"))
    events = events.where(F.col("event_type").isin("cart", "remove_from_cart", "purchase"))
    return events.groupBy(*CART_KEYS).agg(F.max(carted).alias("carted"), F.max(ended).alias("ended"))


def merged_carts(states: DataFrame) -> DataFrame:
    """One cart state per user, session and product from those of several loads."""
    return states.groupBy(*CART_KEYS).agg(F.max("carted").alias("carted"), F.max("ended").alias("ended"))


def open_carts_of(states: DataFrame) -> DataFrame:
    """Products put in the cart after they were last removed or bought. Equal seconds are not later."""
    left = F.col("carted").isNotNull() & (F.col("ended").isNull() | (F.col("carted.event_ts") > F.col("ended")))
    return states.where(left).select(*CART_KEYS, F.col("carted.event_ts").alias("carted_at"), F.col("carted.price").alias("price"))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in the cart, with the time and price of the latest cart event, for reminders."""
    return open_carts_of(cart_states(read_table(spark, data_dir, "shop_events")))


def visitor_sketches(raw: DataFrame) -> DataFrame:
    """Per UTC day a sketch of its distinct sessions, some kilobytes however many there are."""
    events = parsed_events(raw).where(F.col("event_ts").isNotNull() & F.col("user_session").isNotNull())
    return events.groupBy(F.to_date("event_ts").alias("day")).agg(F.hll_sketch_agg("user_session", F.lit(SKETCH_BITS)).alias("sessions"))


def visitors_of(sketches: DataFrame) -> DataFrame:
    """Distinct sessions per day, week from Monday and month, from daily sketches of one or several loads."""
    periods = [F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "day")).alias("start")) for p in ("day", "week", "month")]
    spread = sketches.select(F.inline(F.array(*periods)), "sessions")
    return spread.groupBy("period", "start").agg(F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("visitors"))


def period_visitors(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """True visitors per day, week and month over all brands; replaces table ``visitor_sketches``.

    Adding up hourly counts per brand counts a session again in every hour and
    for every brand. Sketches merge without that, so any period is answered
    from the stored table without reading events.
    """
    return visitors_of(materialize(visitor_sketches(read_table(spark, data_dir, "shop_events")), "visitor_sketches", root=root))


def weekly_retention_of(raw: DataFrame) -> DataFrame:
    """Per week of first purchase and each week since: customers who bought again, up to the last week with a purchase.

    Purchases become one row per customer first, so a customer or week with
    many purchases is no more work later. Rows without a user are left out.
    """
    bought = parsed_events(raw).where(F.col("event_ts").isNotNull() & F.col("user_id").isNotNull() & _is("purchase"))
    weeks = bought.groupBy("user_id").agg(F.collect_set(F.to_date(F.date_trunc("week", "event_ts"))).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    buyers = active.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("buyers"))
    # From here on there is one row per cohort.
    cohorts = buyers.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "buyers"))).alias("buyers"), F.max("week").alias("last")
    )
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy(F.lit(0))))
    every_week = F.sequence("cohort_week", "last", F.expr("INTERVAL 7 DAYS"))
    rows = cohorts.select("cohort_week", F.explode(every_week).alias("week"), F.try_element_at("buyers", F.col("cohort_week")).alias("cohort_size"), "buyers")
    again = F.coalesce(F.try_element_at("buyers", F.col("week")), F.lit(0).cast("bigint"))
    return rows.select("cohort_week", "week", "cohort_size", again.alias("buyers"), (again / F.col("cohort_size")).alias("retention"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the customers who first bought in a week buy again in each later week."""
    return weekly_retention_of(read_table(spark, data_dir, "shop_events"))


_CLEAN_SQL = """
WITH clean AS (
  SELECT date_trunc('hour', try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC')) AS event_hour,
         event_type, product_id, brand, price, user_id, user_session
  FROM shop_events WHERE try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') IS NOT NULL
)"""

ECOMMERCE_CLEAN_SQL = _CLEAN_SQL + " SELECT * FROM clean"

PURCHASE_SESSIONS_SQL = (
    _CLEAN_SQL
    + """
SELECT user_session AS purchase_session, event_hour, count(*) AS session_count
FROM clean WHERE event_type = 'purchase' GROUP BY ALL ORDER BY event_hour, purchase_session"""
)

BRAND_ORDER_METRICS_SQL = (
    _CLEAN_SQL
    + """
SELECT brand,
       CASE WHEN count(DISTINCT user_session) > 0 THEN count(product_id) / count(DISTINCT user_session) END
         AS products_per_user_session,
       round(sum(price::DECIMAL(28,9)), 2)::DOUBLE AS revenue
FROM clean WHERE event_type = 'purchase' GROUP BY brand ORDER BY revenue DESC NULLS LAST, brand"""
)

_FUNNEL_SQL = (
    _CLEAN_SQL
    + """,
bought AS (SELECT DISTINCT event_hour, user_session FROM clean WHERE event_type = 'purchase' AND user_session IS NOT NULL),
funnel AS (
  SELECT c.event_hour, c.brand,
         count(*) FILTER (WHERE c.event_type = 'view') AS views,
         count(DISTINCT c.user_session) AS unique_sessions,
         count(c.user_session) AS total_sessions,
         count(DISTINCT b.user_session) AS orders,
         count(*) FILTER (WHERE c.event_type = 'purchase') AS purchased_products,
         coalesce(sum(c.price::DECIMAL(28,9)) FILTER (WHERE c.event_type = 'purchase'), 0)::DOUBLE AS revenue
  FROM clean c LEFT JOIN bought b ON c.event_hour = b.event_hour AND c.user_session = b.user_session
  GROUP BY c.event_hour, c.brand
)"""
)

HOURLY_BRAND_FUNNEL_SQL = _FUNNEL_SQL + " SELECT * FROM funnel ORDER BY event_hour, brand"

DAILY_KPIS_SQL = (
    _FUNNEL_SQL
    + """
SELECT event_hour::DATE AS date, sum(revenue) AS total_revenue, sum(orders)::BIGINT AS total_orders,
       sum(unique_sessions)::BIGINT AS unique_visitors,
       CASE WHEN sum(unique_sessions) > 0 THEN round(sum(orders) / sum(unique_sessions) * 100, 2) END AS conversion_rate
FROM funnel GROUP BY 1 ORDER BY date DESC"""
)

_HOURLY_SQL = (
    _FUNNEL_SQL
    + """,
hourly AS (
  SELECT event_hour, sum(views)::BIGINT AS views, sum(purchased_products)::BIGINT AS purchased_products,
         sum(revenue) AS revenue, sum(unique_sessions)::BIGINT AS unique_sessions,
         sum(total_sessions)::BIGINT AS total_sessions, sum(orders)::BIGINT AS orders,
         CASE WHEN sum(unique_sessions) > 0 THEN sum(orders) / sum(unique_sessions) END AS click_through_rate
  FROM funnel GROUP BY event_hour
)"""
)

HOURLY_KPIS_SQL = _HOURLY_SQL + " SELECT * FROM hourly ORDER BY event_hour DESC"

HOURLY_KPI_DELTAS_SQL = (
    _HOURLY_SQL
    + """,
lagged AS (
  SELECT event_hour, revenue, total_sessions, orders, click_through_rate * 100 AS ctr,
         lag(revenue) OVER w AS p_revenue, lag(total_sessions) OVER w AS p_sessions,
         lag(orders) OVER w AS p_orders, lag(click_through_rate * 100) OVER w AS p_ctr
  FROM hourly WINDOW w AS (ORDER BY event_hour)
)
SELECT event_hour,
       CASE WHEN p_revenue <> 0 THEN (revenue - p_revenue) / p_revenue * 100 END AS revenue_delta,
       CASE WHEN p_sessions <> 0 THEN (total_sessions - p_sessions) / p_sessions * 100 END AS sessions_delta,
       CASE WHEN p_orders <> 0 THEN (orders - p_orders) / p_orders * 100 END AS orders_delta,
       CASE WHEN p_ctr <> 0 THEN (ctr - p_ctr) / p_ctr * 100 END AS ctr_delta
FROM lagged ORDER BY event_hour DESC"""
)

BRAND_DAILY_FUNNEL_SQL = (
    _FUNNEL_SQL
    + """
SELECT event_hour::DATE AS date, brand, sum(views)::BIGINT AS views, sum(orders)::BIGINT AS orders,
       sum(unique_sessions)::BIGINT AS unique_sessions, sum(revenue) AS revenue,
       CASE WHEN sum(unique_sessions) > 0 THEN round(sum(orders) / sum(unique_sessions) * 100, 2) END AS conversion_rate
FROM funnel GROUP BY 1, 2 ORDER BY date, revenue DESC, brand"""
)

EVENTS_BETWEEN_HOURS_SQL = (
    _CLEAN_SQL
    + """
SELECT event_type, product_id, brand, price, user_id, user_session,
       (SELECT max(event_hour) FROM clean) AS max_hour
FROM clean
WHERE event_hour BETWEEN TIMESTAMP '2023-11-10 00:00:00' AND TIMESTAMP '2023-11-12 00:00:00'"""
)

SAMPLE_ALL_EVENTS_SQL = "SELECT * FROM shop_events"

SESSION_ITEM_SEQUENCES_SQL = """
SELECT user_session,
       list(product_id ORDER BY try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'), product_id) AS items,
       count(*)::BIGINT AS length
FROM shop_events
WHERE try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') IS NOT NULL AND user_session IS NOT NULL
  AND event_type = 'view'
GROUP BY user_session
"""

_CART_EVENTS = """SELECT user_id, user_session, product_id, event_type, price, try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts
FROM shop_events WHERE user_session IS NOT NULL"""

ABANDONED_CARTS_SQL = f"""
WITH e AS ({_CART_EVENTS}),
last AS (SELECT user_id, user_session, product_id, max(ts) FILTER (event_type = 'cart') AS carted_at,
                max(ts) FILTER (event_type IN ('remove_from_cart', 'purchase')) AS ended
         FROM e WHERE ts IS NOT NULL GROUP BY ALL)
SELECT user_id, user_session, product_id, carted_at, max(price) AS price
FROM last JOIN e USING (user_id, user_session, product_id)
WHERE e.ts = carted_at AND event_type = 'cart' AND (ended IS NULL OR carted_at > ended) GROUP BY ALL
"""

# Exact numbers, which the sketches' estimates come close to.
PERIOD_VISITORS_SQL = f"""
SELECT period, date_trunc(period, ts)::DATE AS start, count(DISTINCT user_session) AS visitors
FROM ({_CART_EVENTS}) CROSS JOIN (VALUES ('day'), ('week'), ('month')) AS p(period) WHERE ts IS NOT NULL GROUP BY ALL
"""

WEEKLY_RETENTION_SQL = """
WITH bought AS (SELECT DISTINCT user_id, date_trunc('week', try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'))::DATE AS week
                FROM shop_events WHERE event_type = 'purchase' AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') IS NOT NULL),
customers AS (SELECT user_id, min(week) AS cohort_week FROM bought GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM customers GROUP BY cohort_week),
grid AS (SELECT *, unnest(generate_series(cohort_week, (SELECT max(week) FROM bought), INTERVAL 7 DAY))::DATE AS week FROM sizes),
active AS (SELECT cohort_week, week, count(*) AS buyers FROM bought JOIN customers USING (user_id) GROUP BY ALL)
SELECT cohort_week, week, cohort_size, coalesce(buyers, 0) AS buyers, coalesce(buyers, 0) / cohort_size AS retention
FROM grid LEFT JOIN active USING (cohort_week, week)
"""
