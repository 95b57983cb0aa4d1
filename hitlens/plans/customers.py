"""Customers over time: weekly retention, profiles across site and shop, segments and what became of carts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlens.functions.text import strip, utc_date
from hitlens.operators.hits import VISITS_SQL, assign_visits, dedupe_hits
from hitlens.session import shared
from hitlens.sources.tables import read_hits, read_table

CANCELLED = ("canceled", "canceled_system")
SCORES = 5
RANGES = 64


def _revenue() -> Column:
    """Purchase revenue of a group of hits; a missing amount counts as nothing."""
    return F.coalesce(F.sum(F.when(F.col("product_action") == "purchase", F.col("revenue"))), F.lit(0)).cast("decimal(18,2)")


def retention_cohorts(hits: DataFrame) -> DataFrame:
    """Of the users who first came to a view in a week, how many return in each later week and what they spend.

    Weeks are named by their Monday. Every cohort has a row for each week up to
    the view's last one, also for weeks in which nobody returned. All counts
    come from one row per user and week.
    """
    h = dedupe_hits(hits, "view_id", "user_id", "ts", "product_action", "revenue")
    weeks = shared(h.groupBy("view_id", "user_id", F.trunc(utc_date("ts"), "week").alias("week")).agg(_revenue().alias("revenue")))
    joined = weeks.groupBy("view_id", "user_id").agg(F.min("week").alias("cohort_week"))
    number = F.floor(F.datediff("week", "cohort_week") / 7).cast("int")
    active = shared(weeks.join(joined, ["view_id", "user_id"]).groupBy("view_id", "cohort_week", number.alias("week_number")).agg(
        F.count("*").alias("active_users"), F.sum("revenue").alias("revenue")))
    last = weeks.groupBy("view_id").agg(F.max("week").alias("last"))
    cohorts = active.where("week_number = 0").select("view_id", "cohort_week", F.col("active_users").alias("cohort_users")).join(last, "view_id")
    grid = cohorts.select("view_id", "cohort_week", "cohort_users", F.explode(
        F.sequence(F.lit(0), F.floor(F.datediff("last", "cohort_week") / 7).cast("int"))).alias("week_number"))
    found = F.coalesce("active_users", F.lit(0))
    return grid.join(active, ["view_id", "cohort_week", "week_number"], "left").select(
        "view_id", "cohort_week", "week_number", "cohort_users", found.alias("active_users"), (found / F.col("cohort_users")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"))


def customer_profiles(hits: DataFrame, orders: DataFrame, carts: DataFrame) -> DataFrame:
    """One row per user of the site or the shop: first channel, visits, revenue, orders, carts and last activity.

    Hits are first reduced to a row per user and view. Those rows, the orders
    and the carts are stacked and summed once, so that users whom only one
    table knows need no outer join.
    """
    v = assign_visits(hits, visit_fields=(), columns=("source", "medium", "product_action", "revenue"))
    site = v.groupBy("user_id", "view_id").agg(
        F.min(F.struct("ts", "hit_id", "source", "medium")).alias("first"), F.max("session_index").cast("long").alias("visits"),
        _revenue().alias("web_revenue"), F.max("ts").alias("active")).drop("view_id")
    one = F.lit(1).cast("long")
    placed = F.when(~F.col("status").isin(*CANCELLED), F.col("created_at"))
    shop = orders.select("user_id", placed.alias("ordered"), F.col("created_at").alias("active"))
    rows = site.unionByName(shop, allowMissingColumns=True).unionByName(
        carts.select("user_id", one.alias("cart"), F.col("created_at").alias("active")), allowMissingColumns=True)
    found = rows.groupBy("user_id").agg(
        F.min("first").alias("first"), F.sum("visits").alias("visits"), F.sum("web_revenue").alias("web_revenue"), F.count("ordered").alias("orders"),
        F.max("ordered").alias("last_order"), F.count("cart").alias("carts"), F.max("active").alias("last_activity"))
    return found.select(
        "user_id", utc_date("first.ts").alias("first_seen"), strip("first.source").alias("first_source"), strip("first.medium").alias("first_medium"),
        F.coalesce("visits", F.lit(0)).alias("visits"), F.coalesce("web_revenue", F.lit(0)).cast("decimal(18,2)").alias("web_revenue"),
        "orders", "last_order", "carts", "last_activity")


def _scored(customers: DataFrame, value: str, score: str, total: int) -> DataFrame:
    """Score a value from 1 to 5 by the share of customers below it.

    Customers are counted per distinct value. Each range of values is added up
    by its own task, and then only the ranges' sums, RANGES at most, are put in order.
    """
    counts = shared(customers.groupBy(value).agg(F.count("*").alias("n")).repartitionByRange(RANGES, value).withColumn("range", F.spark_partition_id()))
    ranges = counts.groupBy("range").agg(F.sum("n").alias("all")).withColumn("lower", F.coalesce(F.sum("all").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = F.sum("n").over(Window.partitionBy("range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1))
    below = F.col("lower") + F.coalesce(within, F.lit(0))
    scores = counts.join(F.broadcast(ranges), "range").select(value, F.floor(1 + SCORES * below / F.lit(total)).cast("int").alias(score))
    return customers.join(scores, value)


def customer_segments(hits: DataFrame, orders: DataFrame) -> DataFrame:
    """Score every customer with an order by recency, frequency and web revenue, each from 1 to 5."""
    bought = orders.where(~F.col("status").isin(*CANCELLED)).groupBy("user_id").agg(
        utc_date(F.max("created_at")).alias("last_order"), F.count("*").alias("orders"))
    spent = dedupe_hits(hits, "user_id", "product_action", "revenue").where(F.col("product_action") == "purchase").groupBy("user_id").agg(_revenue().alias("web_revenue"))
    found = shared(bought.join(spent, "user_id", "left").withColumn("web_revenue", F.coalesce("web_revenue", F.lit(0)).cast("decimal(18,2)")))
    total = found.count()
    for value, score in (("last_order", "recency_score"), ("orders", "frequency_score"), ("web_revenue", "revenue_score")):
        found = _scored(found, value, score, total)
    scores = ["recency_score", "frequency_score", "revenue_score"]
    return found.select("user_id", "last_order", "orders", "web_revenue", *scores, F.concat(*(F.col(s).cast("string") for s in scores)).alias("segment"))


def cart_outcomes(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """What became of every cart: ordered, empty, replaced by a later cart, or abandoned.

    An order belongs to its user's latest cart at or before it: the last one
    earlier that day, or else the last one of earlier days. So only one day of a
    user is ever put in order at once.
    """
    line = carts.select("user_id", F.col("created_at").alias("at"), F.lit(0).alias("kind"), "id").unionByName(
        orders.where(~F.col("status").isin(*CANCELLED)).select("user_id", F.col("created_at").alias("at"), F.lit(1).alias("kind"), "id")).withColumn("day", utc_date("at"))
    cart = F.when(F.col("kind") == 0, F.col("id"))
    today = Window.partitionBy("user_id", "day").orderBy("at", "kind", "id").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = line.groupBy("user_id", "day").agg(F.max(F.when(F.col("kind") == 0, F.struct("at", "id"))).alias("latest")).select(
        "user_id", "day", F.last("latest.id", ignorenulls=True).over(earlier).alias("before"))
    seen = line.withColumn("today", F.last(cart, ignorenulls=True).over(today)).join(days, ["user_id", "day"]).withColumn("cart_id", F.coalesce("today", "before"))
    placed = seen.where("kind = 1 and cart_id is not null").groupBy("cart_id").agg(F.count("*").alias("orders"), F.min(F.struct("at", "id")).alias("first"))
    latest = carts.groupBy("user_id").agg(F.max(F.struct("created_at", "id")).alias("latest"))
    items = F.size(F.filter("variant_ids", lambda x: x.isNotNull())).cast("long")
    found = F.coalesce("orders", F.lit(0))
    outcome = F.when(found > 0, "ordered").when(items == 0, "empty").when(F.col("latest.id") != F.col("id"), "replaced").otherwise("abandoned")
    return carts.join(latest, "user_id").join(placed, F.col("id") == F.col("cart_id"), "left").select(
        F.col("id").alias("cart_id"), "user_id", "source", "status", "created_at", items.alias("items"), found.alias("orders"),
        F.col("first.id").alias("first_order_id"), F.col("first.at").alias("first_order_at"), outcome.alias("outcome"))


def retention_cohorts_job(spark: SparkSession, base: str) -> DataFrame:
    return retention_cohorts(read_hits(spark, base))


def customer_profiles_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_profiles(read_hits(spark, base), read_table(spark, base, "shop_orders"), read_table(spark, base, "shop_carts"))


def customer_segments_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_segments(read_hits(spark, base), read_table(spark, base, "shop_orders"))


def cart_outcomes_job(spark: SparkSession, base: str) -> DataFrame:
    return cart_outcomes(read_table(spark, base, "shop_carts"), read_table(spark, base, "shop_orders"))


# Reference SQL (DuckDB).
RETENTION_COHORTS_SQL = """
WITH h AS (SELECT DISTINCT ON (hit_id) *, CAST(date_trunc('week', ts AT TIME ZONE 'UTC') AS DATE) AS week FROM hits),
c AS (SELECT view_id, user_id, min(week) AS cohort_week FROM h GROUP BY ALL),
k AS (SELECT view_id, cohort_week, count(*) AS cohort_users FROM c GROUP BY ALL),
g AS (
  SELECT k.*, unnest(range(0, (m.week - cohort_week) // 7 + 1)) AS n FROM k JOIN (SELECT view_id, max(week) AS week FROM h GROUP BY ALL) m USING (view_id)
), a AS (
  SELECT view_id, cohort_week, (week - cohort_week) // 7 AS n, count(DISTINCT user_id) AS active_users,
    sum(revenue) FILTER (product_action = 'purchase') AS revenue
  FROM h JOIN c USING (view_id, user_id) GROUP BY ALL
)
SELECT view_id, cohort_week, CAST(n AS INTEGER) AS week_number, cohort_users, coalesce(active_users, 0) AS active_users,
  coalesce(active_users, 0) / cohort_users AS retention, coalesce(revenue, 0) AS revenue
FROM g LEFT JOIN a USING (view_id, cohort_week, n)
"""

CUSTOMER_PROFILES_SQL = VISITS_SQL + """
, w AS (
  SELECT user_id, min(ts) AS ts, arg_min(source, (ts, hit_id)) AS source, arg_min(medium, (ts, hit_id)) AS medium,
    count(DISTINCT (view_id, session_index)) AS visits, sum(revenue) FILTER (product_action = 'purchase') AS revenue, max(ts) AS last FROM visits GROUP BY ALL
), o AS (
  SELECT user_id, count(*) FILTER (status NOT IN ('canceled', 'canceled_system')) AS n,
    max(created_at) FILTER (status NOT IN ('canceled', 'canceled_system')) AS last_order, max(created_at) AS last FROM shop_orders GROUP BY ALL
), c AS (SELECT user_id, count(*) AS n, max(created_at) AS last FROM shop_carts GROUP BY ALL)
SELECT user_id, CAST(w.ts AT TIME ZONE 'UTC' AS DATE) AS first_seen, regexp_replace(w.source, '^\\s+|\\s+$', '', 'g') AS first_source,
  regexp_replace(w.medium, '^\\s+|\\s+$', '', 'g') AS first_medium, coalesce(w.visits, 0) AS visits, coalesce(w.revenue, 0) AS web_revenue,
  coalesce(o.n, 0) AS orders, o.last_order, coalesce(c.n, 0) AS carts, greatest(w.last, o.last, c.last) AS last_activity
FROM w FULL JOIN o USING (user_id) FULL JOIN c USING (user_id)
"""

CUSTOMER_SEGMENTS_SQL = """
WITH o AS (
  SELECT user_id, CAST(max(created_at) AT TIME ZONE 'UTC' AS DATE) AS last_order, count(*) AS orders
  FROM shop_orders WHERE status NOT IN ('canceled', 'canceled_system') GROUP BY ALL
), r AS (
  SELECT user_id, sum(revenue) AS revenue FROM (SELECT DISTINCT ON (hit_id) * FROM hits) WHERE product_action = 'purchase' GROUP BY ALL
), c AS (
  SELECT user_id, last_order, orders, coalesce(revenue, 0) AS web_revenue, count(*) OVER () AS n FROM o LEFT JOIN r USING (user_id)
), s AS (
  SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // n AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY web_revenue) - 1) // n AS INTEGER) AS revenue_score FROM c
)
SELECT user_id, last_order, orders, web_revenue, recency_score, frequency_score, revenue_score,
  concat(recency_score, frequency_score, revenue_score) AS segment FROM s
"""

CART_OUTCOMES_SQL = """
WITH o AS (
  SELECT id, created_at, (SELECT arg_max(c.id, (c.created_at, c.id)) FROM shop_carts c WHERE c.user_id = s.user_id AND c.created_at <= s.created_at) AS cart_id
  FROM shop_orders s WHERE status NOT IN ('canceled', 'canceled_system')
), p AS (
  SELECT cart_id, count(*) AS n, arg_min(id, (created_at, id)) AS first_id, min(created_at) AS first_at FROM o WHERE cart_id IS NOT NULL GROUP BY ALL
), c AS (
  SELECT *, len(list_filter(variant_ids, lambda x: x IS NOT NULL)) AS items, lead(id) OVER (PARTITION BY user_id ORDER BY created_at, id) AS later FROM shop_carts
)
SELECT id AS cart_id, user_id, source, status, created_at, items, coalesce(n, 0) AS orders, first_id AS first_order_id, first_at AS first_order_at,
  CASE WHEN n > 0 THEN 'ordered' WHEN items = 0 THEN 'empty' WHEN later IS NOT NULL THEN 'replaced' ELSE 'abandoned' END AS outcome
FROM c LEFT JOIN p ON p.cart_id = c.id
"""
