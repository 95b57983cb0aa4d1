"""Daily dashboard reports over hits: site summary, funnel, channels, lateness, local days, cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.functions.text import fit, null_if_placeholder, strip, utc_date
from hitlens.operators.hits import VISITS_SQL, assign_visits, dedupe_hits
from hitlens.sources.tables import read_hits

IRAN_ZONE = "Asia/Tehran"
_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000
_SALES_COLUMNS = ("hit_type", "product_action", "transaction_id", "revenue")


def _visits(*extra):
    return F.count_distinct("user_id", "view_id", "session_index", *extra)


def _visit_transactions(visits: DataFrame, *fields: Column) -> DataFrame:
    """Hits summed to one row per visit and transaction.

    Reports with several distinct counts copy each input row once per count,
    so they read these few rows instead of the hits.
    """
    purchase = F.col("product_action") == "purchase"
    return visits.groupBy("view_id", "date", "user_id", "session_index", "transaction_id", *fields).agg(
        F.count_if(F.col("hit_type") == "pageview").alias("pageviews"),
        F.sum(F.when(purchase, F.col("revenue"))).alias("revenue"),
        F.coalesce(F.max(purchase), F.lit(False)).alias("bought"),
    )


def daily_site_summary(hits: DataFrame) -> DataFrame:
    """One row per view and day: users, visits, pageviews, transactions, revenue, conversion rate."""
    v = _visit_transactions(assign_visits(hits, visit_fields=(), columns=_SALES_COLUMNS))
    g = v.groupBy("view_id", "date").agg(
        F.count_distinct("user_id").alias("users"),
        _visits().alias("sessions"),
        F.sum("pageviews").alias("pageviews"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum("revenue").alias("_revenue"),
        F.count_distinct(F.when(F.col("bought"), F.struct("user_id", "view_id", "session_index"))).alias("_buying"),
    )
    return g.select(
        "view_id", "date", "users", "sessions", "pageviews", "transactions",
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        (F.col("_buying") / F.col("sessions")).alias("conversion_rate"),
    )


def product_funnel(hits: DataFrame) -> DataFrame:
    """Daily visits with product-list clicks, adds to cart and purchases, and the step rates."""
    steps = ("click", "add", "purchase")
    v = assign_visits(hits, visit_fields=(), columns=("product_action",))
    per_visit = v.groupBy("view_id", "date", "user_id", "session_index").agg(
        *[F.max(F.col("product_action") == step).alias(step) for step in steps]
    )
    g = per_visit.groupBy("view_id", "date").agg(*[F.count_if(step).alias(f"{step}_sessions") for step in steps])
    return g.withColumn("add_rate", F.try_divide(F.col("add_sessions").cast("double"), F.col("click_sessions"))).withColumn(
        "purchase_rate", F.try_divide(F.col("purchase_sessions").cast("double"), F.col("add_sessions"))
    ).withColumn(
        "add_rate", F.when(F.col("click_sessions") > 0, F.col("add_rate"))
    ).withColumn("purchase_rate", F.when(F.col("add_sessions") > 0, F.col("purchase_rate")))


def channel_revenue(hits: DataFrame) -> DataFrame:
    """Revenue, transactions and visits per day and acquisition channel (the visit's source and medium)."""
    v = _visit_transactions(
        assign_visits(hits, visit_fields=("source", "medium"), columns=_SALES_COLUMNS),
        strip(F.col("visit.source")).alias("source"), strip(F.col("visit.medium")).alias("medium"),
    )
    g = v.groupBy("view_id", "date", "source", "medium").agg(
        _visits().alias("sessions"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum("revenue").alias("_revenue"),
    )
    return g.select(
        "view_id", "date", "source", "medium", "sessions", "transactions",
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )


def late_hit_profile(hits: DataFrame) -> DataFrame:
    """Per view and day: hits, hits later than 1, 2 and 4 days, and the largest delay in hours."""
    h = dedupe_hits(hits, "view_id", "ts", "loaded_at")
    delay = F.unix_micros("loaded_at") - F.unix_micros("ts")
    return h.groupBy("view_id", utc_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(delay > _DAY_US).alias("late_hits"),
        F.count_if(delay > 2 * _DAY_US).alias("late_2d"),
        F.count_if(delay > 4 * _DAY_US).alias("late_4d"),
        F.floor(F.max(delay) / F.lit(_HOUR_US)).cast("long").alias("max_delay_hours"),
    )


def local_day(ts_col: str = "ts", zone: str = IRAN_ZONE):
    """Local calendar date of a UTC timestamp, with the zone's offset taken at 01:00 UTC of its UTC day."""
    d = utc_date(ts_col)
    probe = F.timestamp_micros(F.unix_date(d).cast("long") * _DAY_US + _HOUR_US)
    offset = F.unix_micros(F.from_utc_timestamp(probe, zone)) - F.unix_micros(probe)
    return F.date_from_unix_date(F.floor((F.unix_micros(ts_col) + offset) / F.lit(_DAY_US)).cast("int"))


def local_day_counts(hits: DataFrame, zone: str = IRAN_ZONE) -> DataFrame:
    """Hits and distinct users per view and local (Iranian) day."""
    h = dedupe_hits(hits, "view_id", "ts", "user_id")
    return h.groupBy("view_id", local_day("ts", zone).alias("local_date")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("user_id").alias("users")
    )


CLEAN_WIDTHS = {
    "source": 90, "medium": 90, "campaign": 490, "keyword": 490, "ad_content": 490,
    "promo_name": 490, "promo_position": 490, "list_name": 490, "event_label": 490,
}


def clean_text(c, width: int):
    """Strip white space, cut to width, and turn placeholders and '' into NULL.

    A cut may end in white space, which goes too, or leave a placeholder, so
    cleaning twice changes nothing.
    """
    return null_if_placeholder(strip(fit(null_if_placeholder(strip(c)), width)))


def clean_hits(hits: DataFrame) -> DataFrame:
    """One row per hit with its text fields normalised for loading."""
    h = dedupe_hits(hits, *CLEAN_WIDTHS)
    return h.select("hit_id", *[clean_text(c, w).alias(c) for c, w in CLEAN_WIDTHS.items()])


def daily_site_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_site_summary(read_hits(spark, base))


def product_funnel_job(spark: SparkSession, base: str) -> DataFrame:
    return product_funnel(read_hits(spark, base))


def channel_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return channel_revenue(read_hits(spark, base))


def late_hit_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return late_hit_profile(read_hits(spark, base))


def local_day_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return local_day_counts(read_hits(spark, base))


def clean_hits_job(spark: SparkSession, base: str) -> DataFrame:
    return clean_hits(read_hits(spark, base))


# Reference SQL (DuckDB) for the reports above.
DAILY_SITE_SUMMARY_SQL = VISITS_SQL + """
SELECT view_id, date, count(DISTINCT user_id) AS users,
  count(DISTINCT (user_id, view_id, session_index)) AS sessions,
  count(*) FILTER (WHERE hit_type = 'pageview') AS pageviews,
  count(DISTINCT transaction_id) AS transactions,
  CAST(coalesce(sum(revenue) FILTER (WHERE product_action = 'purchase'), 0) AS DECIMAL(18,2)) AS revenue,
  count(DISTINCT (user_id, view_id, session_index)) FILTER (WHERE product_action = 'purchase')
    / count(DISTINCT (user_id, view_id, session_index)) AS conversion_rate
FROM visits GROUP BY ALL
"""

PRODUCT_FUNNEL_SQL = VISITS_SQL + """
SELECT view_id, date, c AS click_sessions, a AS add_sessions, p AS purchase_sessions,
  CASE WHEN c > 0 THEN a / c END AS add_rate, CASE WHEN a > 0 THEN p / a END AS purchase_rate
FROM (
  SELECT view_id, date,
    count(DISTINCT (user_id, view_id, session_index)) FILTER (WHERE product_action = 'click') AS c,
    count(DISTINCT (user_id, view_id, session_index)) FILTER (WHERE product_action = 'add') AS a,
    count(DISTINCT (user_id, view_id, session_index)) FILTER (WHERE product_action = 'purchase') AS p
  FROM visits GROUP BY ALL)
"""

CHANNEL_REVENUE_SQL = VISITS_SQL + """
SELECT view_id, date, regexp_replace(v_source, '^\\s+|\\s+$', '', 'g') AS source,
  regexp_replace(v_medium, '^\\s+|\\s+$', '', 'g') AS medium,
  count(DISTINCT (user_id, view_id, session_index)) AS sessions,
  count(DISTINCT transaction_id) AS transactions,
  CAST(coalesce(sum(revenue) FILTER (WHERE product_action = 'purchase'), 0) AS DECIMAL(18,2)) AS revenue
FROM visits GROUP BY ALL
"""

LATE_HIT_PROFILE_SQL = """
WITH h AS (SELECT DISTINCT ON (hit_id) *, epoch_us(loaded_at) - epoch_us(ts) AS d FROM hits)
SELECT view_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS hits,
  count(*) FILTER (WHERE d > 86400000000) AS late_hits,
  count(*) FILTER (WHERE d > 2 * 86400000000) AS late_2d,
  count(*) FILTER (WHERE d > 4 * 86400000000) AS late_4d,
  CAST(floor(max(d) / 3600000000) AS BIGINT) AS max_delay_hours
FROM h GROUP BY ALL
"""

LOCAL_DAY_COUNTS_SQL = """
WITH h AS (SELECT DISTINCT ON (hit_id) * FROM hits)
SELECT view_id, CAST((ts + INTERVAL '3 hours 30 minutes') AT TIME ZONE 'UTC' AS DATE) AS local_date,
  count(*) AS hits, count(DISTINCT user_id) AS users
FROM h GROUP BY ALL
"""
