"""Approximate distinct counts for fast dashboards, from mergeable HLL sketches.

Each group keeps one small sketch instead of its distinct values, so the
shuffle carries sketches, not users. Trailing windows merge the daily
sketches of the window's days, so a 30-day count costs 30 sketch merges per
day, not a pass over 30 days of users. Small groups are counted exactly
(the sketch is in its exact list mode below a few hundred values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlens.functions.text import utc_date
from hitlens.operators.audience import view_day_spine
from hitlens.operators.hits import assign_visits
from hitlens.session import shared
from hitlens.sources.tables import read_hits

# log2 of the sketch's bucket count: about 0.8% standard error, so 5% is six of them.
SKETCH_LG_K = 14


def approx_daily_users(hits: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct users per view, day and device (sketches ignore repeated hits)."""
    return hits.groupBy("view_id", utc_date("ts").alias("date"), F.col("device_category").alias("category")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("approx_users")
    )


def approx_rolling_users(hits: DataFrame, days: int = 30, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct users in [day - days + 1, day] for every calendar day of each view."""
    h = hits.withColumn("date", utc_date("ts"))
    daily = shared(h.groupBy("view_id", "date").agg(F.hll_sketch_agg("user_id", lg_k).alias("sk")))
    spine = view_day_spine(daily.select("view_id", "date"))
    filled = spine.join(daily, ["view_id", "date"], "left")
    w = Window.partitionBy("view_id").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return filled.select(
        "view_id", "date",
        F.hll_sketch_estimate(F.hll_union_agg("sk", True).over(w)).alias("approx_users"),
    )


def approx_page_uniques(hits: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact pageviews and approximate distinct visits per view, day and raw page path."""
    v = assign_visits(hits, visit_fields=(), columns=("hit_type", "page_path")).where(F.col("hit_type") == "pageview")
    visit = F.concat_ws("|", F.col("user_id").cast("string"), F.col("view_id"), F.col("session_index").cast("string"))
    return v.groupBy("view_id", "date", "page_path").agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.hll_sketch_estimate(F.hll_sketch_agg(visit, lg_k)).alias("approx_unique_pageviews"),
    )


def approx_daily_users_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_daily_users(read_hits(spark, base))


def approx_rolling_users_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_rolling_users(read_hits(spark, base))


def approx_page_uniques_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_page_uniques(read_hits(spark, base))
