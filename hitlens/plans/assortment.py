"""How the catalogue performs: views, clicks, adds and sales of each category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.functions.urls import PRODUCT, is_login_path, page_matches
from hitlens.operators.hits import dedupe_hits
from hitlens.session import shared
from hitlens.sources.tables import read_hits, read_table


def covered_categories(categories: DataFrame, category_tree: DataFrame) -> DataFrame:
    """Which categories each category covers: itself and all from which main tree rows lead up to it.

    Known steps are joined with one another, so the steps covered double each
    round and a loop ends when it adds nothing new. Returns category_id, below.
    """
    up = category_tree.where("main = 1 and parent_id is not null").select(F.col("category_id").alias("below"), F.col("parent_id").alias("category_id"))
    own = categories.select(F.col("id").alias("below"), F.col("id").alias("category_id"))
    known = shared(up.unionByName(own).distinct())
    size = known.count()
    while True:
        further = known.join(known.select(F.col("below").alias("category_id"), F.col("category_id").alias("above")), "category_id")
        known = shared(known.unionByName(further.select("below", F.col("above").alias("category_id"))).distinct())
        before, size = size, known.count()
        if size == before:
            return known.select("category_id", "below")


def category_performance(hits: DataFrame, products: DataFrame, categories: DataFrame, category_tree: DataFrame) -> DataFrame:
    """Products, page views, list clicks, adds, orders, buyers and revenue per category, subcategories included.

    Hits are reduced to sums per category of the product, and to distinct
    orders and buyers there, before they are handed up to the categories above.
    """
    covers = covered_categories(categories, category_tree)
    place = products.select(F.col("id").alias("product_id"), F.col("category_id").alias("below"))
    h = dedupe_hits(hits, "hit_type", "page_path", "product_id", "product_action", "transaction_id", "user_id", "revenue")
    paths = h.where(F.col("hit_type") == "pageview").groupBy("page_path").agg(F.count("*").alias("views")).where(~is_login_path("page_path"))
    viewed = paths.select("views", F.explode(page_matches("page_path", (PRODUCT,))).alias("m")).select("views", F.col("m.page_key").try_cast("long").alias("product_id"))
    action = F.col("product_action")
    dealt = h.where(action.isin("click", "add", "purchase")).groupBy("product_id", "transaction_id", "user_id").agg(
        F.count_if(action == "click").alias("clicks"), F.count_if(action == "add").alias("adds"), F.count_if(action == "purchase").alias("purchases"),
        F.sum(F.when(action == "purchase", F.col("revenue"))).alias("revenue"))
    dealt = shared(dealt.join(place, "product_id").groupBy("below", "transaction_id", "user_id").agg(*(F.sum(c).alias(c) for c in ("clicks", "adds", "purchases", "revenue"))))
    sums = place.groupBy("below").agg(F.count("*").alias("products")).unionByName(
        viewed.join(place, "product_id").groupBy("below").agg(F.sum("views").alias("views")), allowMissingColumns=True).unionByName(
        dealt.groupBy("below").agg(*(F.sum(c).alias(c) for c in ("clicks", "adds", "revenue"))), allowMissingColumns=True)
    numbers = ["products", "views", "clicks", "adds", "revenue"]
    found = covers.join(sums, "below").groupBy("category_id").agg(*(F.sum(c).alias(c) for c in numbers))
    bought = dealt.where("purchases > 0")
    for name, key in (("orders", "transaction_id"), ("buyers", "user_id")):
        distinct = covers.join(bought.select("below", key).where(F.col(key).isNotNull()).distinct(), "below").select("category_id", key).distinct()
        found = found.join(distinct.groupBy("category_id").agg(F.count("*").alias(name)), "category_id", "left")
    zero = F.lit(0).cast("long")
    return categories.select(F.col("id").alias("category_id"), "code").join(found, "category_id", "left").select(
        "category_id", "code", *(F.coalesce(c, zero).alias(c) for c in ("products", "views", "clicks", "adds", "orders", "buyers")),
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"))


def category_performance_job(spark: SparkSession, base: str) -> DataFrame:
    return category_performance(read_hits(spark, base), *(read_table(spark, base, t) for t in ("products", "categories", "category_tree")))


# Reference SQL (DuckDB).
CATEGORY_PERFORMANCE_SQL = """
WITH RECURSIVE up AS (SELECT category_id AS below, parent_id FROM category_tree WHERE main = 1 AND parent_id IS NOT NULL),
r AS (SELECT id AS below, id AS category_id FROM categories UNION SELECT r.below, up.parent_id FROM r JOIN up ON up.below = r.category_id),
h AS (SELECT DISTINCT ON (hit_id) * FROM hits),
p AS (SELECT products.id AS product_id, r.category_id FROM products JOIN r ON r.below = products.category_id),
v AS (
  SELECT TRY_CAST(regexp_extract(page_path, 'dkp-([0-9]*)', 1) AS BIGINT) AS product_id FROM h
  WHERE hit_type = 'pageview' AND contains(page_path, '/dkp-') AND NOT starts_with(page_path, '/compare/dkp-')
    AND NOT contains(replace(page_path, '?', '/'), '/users/login/') AND NOT contains(replace(page_path, '?', '/'), '/users/register/')
), a AS (
  SELECT category_id, count(*) FILTER (product_action = 'click') AS clicks, count(*) FILTER (product_action = 'add') AS adds,
    count(DISTINCT transaction_id) FILTER (product_action = 'purchase') AS orders, count(DISTINCT user_id) FILTER (product_action = 'purchase') AS buyers,
    sum(revenue) FILTER (product_action = 'purchase') AS revenue
  FROM h JOIN p USING (product_id) GROUP BY ALL
)
SELECT c.id AS category_id, code, coalesce(n, 0) AS products, coalesce(views, 0) AS views, coalesce(clicks, 0) AS clicks, coalesce(adds, 0) AS adds,
  coalesce(orders, 0) AS orders, coalesce(buyers, 0) AS buyers, coalesce(revenue, 0) AS revenue
FROM categories c LEFT JOIN (SELECT category_id, count(*) AS n FROM p GROUP BY ALL) k ON k.category_id = c.id
LEFT JOIN (SELECT category_id, count(*) AS views FROM v JOIN p USING (product_id) GROUP BY ALL) w ON w.category_id = c.id
LEFT JOIN a ON a.category_id = c.id
"""
