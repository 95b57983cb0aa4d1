"""Traffic acquisition: users, visits and goal completions by the visit's source fields.

Hits are first reduced to one row per visit (with map-side partial
aggregation, so long visits cost one partial row per task), and the report
groups visits, not hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.functions.text import fit, strip
from hitlens.operators.hits import VISITS_SQL, assign_visits
from hitlens.sources.tables import read_hits

VISIT_FIELDS = ("source", "medium", "campaign", "keyword", "ad_content", "device_category", "os")
BRAND_VIEW = "ga:4410003"
NOT_SET = "(not set)"
# Output column, visit field, width, and whether '(not set)' becomes ''.
ACQUISITION_COLUMNS = (
    ("deviceCategory", "device_category", 90, False),
    ("OS", "os", 90, False),
    ("source", "source", 90, False),
    ("medium", "medium", 90, False),
    ("campaign", "campaign", 490, True),
    ("keyword", "keyword", 490, True),
    ("adContent", "ad_content", 490, True),
)


def _clean(field: str, width: int, blank_not_set: bool):
    v = fit(strip(F.col(f"visit.{field}")), width)
    if blank_not_set:
        v = F.when(v == NOT_SET, F.lit("")).otherwise(v)
    return F.coalesce(v, F.lit(""))


def visit_table(hits: DataFrame) -> DataFrame:
    """One row per visit: view, date, user, cleaned source fields and whether it completed goal 12."""
    v = assign_visits(hits, visit_fields=VISIT_FIELDS, columns=("goal_id",))
    # date and visit are the same on all hits of a visit; as keys they need no sorted aggregate
    per_visit = v.groupBy("user_id", "view_id", "session_index", "date", "visit").agg(
        F.max((F.col("goal_id") == 12).cast("int")).alias("goal12"),
    )
    return per_visit.select(
        "user_id", "view_id", "session_index", "date", "goal12",
        *[_clean(f, w, b).alias(name) for name, f, w, b in ACQUISITION_COLUMNS],
    )


def traffic_acquisition(hits: DataFrame) -> DataFrame:
    """Daily users, visits and goal-12 completions by view and the visit's source fields."""
    dims = [name for name, *_ in ACQUISITION_COLUMNS]
    g = visit_table(hits).groupBy("date", F.col("view_id").alias("view"), *dims).agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("goal12"), F.lit(0)).cast("long").alias("goal12Completions"),
    )
    return g.select("date", "view", *dims, "users", "sessions", "goal12Completions")


def traffic_acquisition_brand(hits: DataFrame, view: str = BRAND_VIEW) -> DataFrame:
    """The acquisition report of the second shop's view, without OS or view columns."""
    dims = [name for name, *_ in ACQUISITION_COLUMNS if name != "OS"]
    g = visit_table(hits.where(F.col("view_id") == view)).groupBy("date", *dims).agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("goal12"), F.lit(0)).cast("long").alias("goal12Completions"),
    )
    return g.select("date", *dims, "users", "sessions", "goal12Completions")


def _in_sample(key: list[str], rate: float, salt: int):
    return F.pmod(F.xxhash64(F.lit(salt), *[F.col(c) for c in key]), F.lit(1_000_000)) < F.lit(int(rate * 1_000_000))


def sampled_acquisition_report(hits: DataFrame, rate: float = 0.1, seed: int = 17) -> DataFrame:
    """Acquisition users and visits estimated from a sample, scaled by the sampling rate.

    Whole visits are sampled by a hash of the visit key for the visit count.
    Users are estimated from the visits of a hash sample of users, since
    sampling visits would count a user with several visits more often than
    once in expectation.
    """
    dims = [name for name, *_ in ACQUISITION_COLUMNS]
    v = visit_table(hits).withColumn("_visit_in", _in_sample(["user_id", "view_id", "session_index"], rate, seed))
    v = v.withColumn("_user_in", _in_sample(["user_id"], rate, seed + 1))
    g = v.where(F.col("_visit_in") | F.col("_user_in")).groupBy("date", F.col("view_id").alias("view"), *dims).agg(
        F.count_distinct(F.when(F.col("_user_in"), F.col("user_id"))).alias("_users"),
        F.count_if("_visit_in").alias("_sessions"),
    )
    return g.select(
        "date", "view", *dims,
        F.round(F.col("_users") / F.lit(rate)).cast("long").alias("users"),
        F.round(F.col("_sessions") / F.lit(rate)).cast("long").alias("sessions"),
    )


def traffic_acquisition_job(spark: SparkSession, base: str) -> DataFrame:
    return traffic_acquisition(read_hits(spark, base))


def traffic_acquisition_brand_job(spark: SparkSession, base: str) -> DataFrame:
    return traffic_acquisition_brand(read_hits(spark, base))


def sampled_acquisition_report_job(spark: SparkSession, base: str) -> DataFrame:
    return sampled_acquisition_report(read_hits(spark, base))


# Reference SQL (DuckDB): the acquisition report over visits.
_ACQUISITION_SQL = VISITS_SQL + """
, pv AS (
  SELECT user_id, view_id, session_index, any_value(date) AS date, max(CASE WHEN goal_id = 12 THEN 1 ELSE 0 END) AS g,
    any_value(v_device_category) AS dc, any_value(v_os) AS os, any_value(v_source) AS src, any_value(v_medium) AS med,
    any_value(v_campaign) AS cmp, any_value(v_keyword) AS kw, any_value(v_ad_content) AS ad
  FROM visits {where} GROUP BY user_id, view_id, session_index
), c AS (
  SELECT user_id, view_id, session_index, date, g,
    coalesce(left(regexp_replace(dc, '^\\s+|\\s+$', '', 'g'), 90), '') AS deviceCategory,
    coalesce(left(regexp_replace(os, '^\\s+|\\s+$', '', 'g'), 90), '') AS OS,
    coalesce(left(regexp_replace(src, '^\\s+|\\s+$', '', 'g'), 90), '') AS source,
    coalesce(left(regexp_replace(med, '^\\s+|\\s+$', '', 'g'), 90), '') AS medium,
    coalesce(nullif(left(regexp_replace(cmp, '^\\s+|\\s+$', '', 'g'), 490), '(not set)'), '') AS campaign,
    coalesce(nullif(left(regexp_replace(kw, '^\\s+|\\s+$', '', 'g'), 490), '(not set)'), '') AS keyword,
    coalesce(nullif(left(regexp_replace(ad, '^\\s+|\\s+$', '', 'g'), 490), '(not set)'), '') AS adContent
  FROM pv
)
SELECT date, {cols}, count(DISTINCT user_id) AS users, count(*) AS sessions,
  CAST(sum(g) AS BIGINT) AS goal12Completions
FROM c GROUP BY ALL
"""

TRAFFIC_ACQUISITION_SQL = _ACQUISITION_SQL.format(
    where="", cols="view_id AS view, deviceCategory, OS, source, medium, campaign, keyword, adContent"
)
TRAFFIC_ACQUISITION_BRAND_SQL = _ACQUISITION_SQL.format(
    where="WHERE view_id = 'ga:4410003'", cols="deviceCategory, source, medium, campaign, keyword, adContent"
)
