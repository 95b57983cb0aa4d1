"""Visit-level reports: bounce rates by landing page type, and visit length and depth.

Hits are first reduced to one row per visit with map-side partial
aggregation; the reports group visits, never hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.functions.urls import LANDING_RULES, is_login_path, page_matches
from hitlens.operators.hits import VISITS_SQL, assign_visits
from hitlens.sources.tables import read_hits

OTHER = "other"


def visit_rows(hits: DataFrame) -> DataFrame:
    """One row per visit: view, date, landing path, hits, first and last hit time."""
    v = assign_visits(hits, visit_fields=("page_path",))
    return v.groupBy("user_id", "view_id", "session_index").agg(
        F.first("date").alias("date"),
        F.first(F.col("visit.page_path")).alias("landing_path"),
        F.count(F.lit(1)).alias("hits"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def bounce_rates(hits: DataFrame) -> DataFrame:
    """Per view, day and landing page type: visits, single-hit visits and the bounce rate.

    A landing path counts under every landing rule it matches; paths matching
    none, and login pages, count as 'other'.
    """
    v = visit_rows(hits)
    types = F.filter(
        F.transform(page_matches("landing_path", LANDING_RULES), lambda m: m["page_type"]), lambda t: t.isNotNull()
    )
    types = F.when(is_login_path("landing_path") | (F.size(types) == 0), F.array(F.lit(OTHER))).otherwise(
        F.array_distinct(types)
    )
    t = v.select("view_id", "date", "hits", F.explode(types).alias("landing_type"))
    g = t.groupBy("view_id", "date", "landing_type").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("hits") == 1).alias("bounces")
    )
    return g.withColumn("bounce_rate", F.col("bounces") / F.col("visits"))


def visit_engagement(hits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per view and day: visits, mean and median hits per visit, mean visit length in seconds.

    The median is an approximate percentile, so a day with millions of visits
    needs a bounded sketch, not all its visits in one task.
    """
    v = visit_rows(hits).withColumn(
        "seconds", (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000.0)
    )
    return v.groupBy("view_id", "date").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("hits").alias("mean_hits"),
        F.percentile_approx("hits", 0.5, accuracy).cast("long").alias("median_hits"),
        F.avg("seconds").alias("mean_seconds"),
    )


def bounce_rates_job(spark: SparkSession, base: str) -> DataFrame:
    return bounce_rates(read_hits(spark, base))


def visit_engagement_job(spark: SparkSession, base: str) -> DataFrame:
    return visit_engagement(read_hits(spark, base))


# Reference SQL (DuckDB): bounce rates by landing page type.
BOUNCE_RATES_SQL = VISITS_SQL + """
, pv AS (
  SELECT user_id, view_id, session_index, any_value(date) AS date, any_value(v_page_path) AS lp, count(*) AS hits
  FROM visits GROUP BY user_id, view_id, session_index
), typed AS (
  SELECT *, list_distinct(list_filter([
    CASE WHEN contains(lp, '/search/') THEN 'search' END,
    CASE WHEN contains(lp, '/promotion-page/') THEN
      CASE WHEN contains(lp, 'fresh=1') THEN 'fresh-promotion' ELSE 'promotion' END END,
    CASE WHEN contains(lp, '/product-list/') THEN
      CASE WHEN contains(lp, 'fresh=1') THEN 'fresh-product-list' ELSE 'product-list' END END,
    CASE WHEN contains(lp, '/dkp-') THEN 'product' END,
    CASE WHEN contains(lp, '/main/') THEN 'main' END,
    CASE WHEN contains(lp, '/brand/') THEN 'brand' END,
    CASE WHEN contains(lp, '/landing-page/') THEN 'landing-page' END,
    CASE WHEN contains(lp, '/landings/') THEN 'landings' END,
    CASE WHEN contains(lp, '/cart/') THEN 'cart' END,
    CASE WHEN lp = '/' OR lp = '/?ref=nav_logo' THEN 'home-page' END
  ], lambda x: x IS NOT NULL)) AS ts_
  FROM pv
), e AS (
  SELECT view_id, date, hits,
    unnest(CASE WHEN contains(replace(lp, '?', '/'), '/users/login/') OR contains(replace(lp, '?', '/'), '/users/register/')
                  OR len(ts_) = 0 THEN ['other'] ELSE ts_ END) AS landing_type
  FROM typed
)
SELECT view_id, date, landing_type, count(*) AS visits, count(*) FILTER (WHERE hits = 1) AS bounces,
  count(*) FILTER (WHERE hits = 1) / count(*) AS bounce_rate
FROM e GROUP BY ALL
"""
