"""Commerce catalogue, order and cart queries.

Dimension tables (categories, category tree, supply categories) are joined
with plain equi-joins; Spark broadcasts them when their measured size is
under the broadcast threshold and falls back to shuffled joins when a
catalogue outgrows it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.functions.text import day_start, on_utc_day, utc_date
from hitlens.operators.hits import dedupe_hits
from hitlens.operators.paging import ordered_page
from hitlens.session import checkpoint_root
from hitlens.sources.tables import read_hits, read_table

# Supply-category root titles of the fresh (grocery) supply groups.
FRESH_ROOTS = ("HC", "BC", "PC", "DF", "FF")
CANCELLED = ("canceled", "canceled_system")
DEFAULT_DAY = "2024-03-01"
DEFAULT_WAREHOUSES = (11, 12, 17, 23, 31)
DEFAULT_CITIES = (101, 102, 103)


def fresh_supply_titles(categories: DataFrame, supply: DataFrame, roots=FRESH_ROOTS) -> DataFrame:
    """(category id, root supply title) for categories whose supply root is fresh."""
    s = supply.select(F.col("id").alias("supply_id"), F.col("root_id").alias("supply_root"))
    r = supply.select(F.col("id").alias("supply_root"), F.col("title_en").alias("supply_title")).where(
        F.col("supply_title").isin(list(roots))
    )
    return (
        categories.select(F.col("id").alias("category_id"), F.col("supply_category_id").alias("supply_id"))
        .join(s, "supply_id")
        .join(r, "supply_root")
        .select("category_id", "supply_title")
    )


def fresh_catalog(products, categories, category_tree, supply, roots=FRESH_ROOTS) -> DataFrame:
    """Products of fresh supply groups with category code, category, parent and root ids and supply title."""
    tree = category_tree.where(F.col("main") == 1).select("category_id", "parent_id", "root_id")
    cats = categories.select(F.col("id").alias("category_id"), "code")
    return (
        products.select(F.col("id").alias("product_id"), "category_id")
        .join(cats, "category_id")
        .join(tree, "category_id")
        .join(fresh_supply_titles(categories, supply, roots), "category_id")
        .select(
            "product_id", "code", F.col("category_id").alias("cat_id"), "parent_id", "root_id",
            F.coalesce("supply_title", F.lit("")).alias("supply_cat"),
        )
        .distinct()
    )


def main_categories(categories: DataFrame, category_tree: DataFrame) -> DataFrame:
    """Top-level main categories (main row without a parent) with their code."""
    roots = category_tree.where((F.col("main") == 1) & F.col("parent_id").isNull()).select("category_id")
    return (
        categories.join(roots, categories["id"] == roots["category_id"])
        .select("code", F.col("id").alias("cat_id"))
        .distinct()
    )


def category_ancestry(categories: DataFrame, category_tree: DataFrame) -> DataFrame:
    """Depth, root and root-to-category code path of every category with a main tree row.

    The walk climbs one level per round as a join of the open walks with the
    tree, so rounds equal the tree's depth; each round's open walks are
    checkpointed to cut the lineage. A walk that meets a missing category or
    one it already passed ends with NULL depth, root and path.
    """
    checkpoint_root(categories.sparkSession)
    nodes = (
        category_tree.where(F.col("main") == 1)
        .select("category_id", "parent_id", "root_id")
        .join(categories.select(F.col("id").alias("category_id"), "code"), "category_id", "left")
    )
    step = nodes.select(
        F.col("category_id").alias("_up"), F.col("parent_id").alias("_next_up"), F.col("code").alias("_up_code")
    )
    walks = nodes.select(
        "category_id",
        F.col("root_id").alias("stored_root_id"),
        F.col("category_id").alias("_at"),
        F.col("parent_id").alias("_up"),
        F.array("category_id").alias("_seen"),
        F.array("code").alias("_codes"),
        F.lit(0).alias("depth"),
        F.col("code").isNull().alias("_broken"),
    )
    finished = []
    while True:
        finished.append(walks.where(F.col("_up").isNull() | F.col("_broken")))
        open_ = walks.where(F.col("_up").isNotNull() & ~F.col("_broken")).checkpoint(eager=True)
        if open_.isEmpty():
            break
        walks = open_.join(step, "_up", "left").select(
            "category_id",
            "stored_root_id",
            F.col("_up").alias("_at"),
            F.col("_next_up").alias("_up"),
            F.concat("_seen", F.array("_up")).alias("_seen"),
            F.concat(F.array("_up_code"), "_codes").alias("_codes"),
            (F.col("depth") + 1).alias("depth"),
            (F.array_contains("_seen", F.col("_up")) | F.col("_up_code").isNull()).alias("_broken"),
        )
    done = finished[0]
    for f in finished[1:]:
        done = done.unionByName(f)
    ok = ~F.col("_broken")
    return done.select(
        "category_id",
        F.when(ok, F.col("depth")).cast("int").alias("depth"),
        F.when(ok, F.col("_at")).alias("found_root_id"),
        "stored_root_id",
        F.when(ok, F.array_join("_codes", "/")).alias("path"),
    )


def _as_date(day) -> F.Column:
    return F.lit(day if isinstance(day, (dt.date, str)) else str(day)).cast("date")


def _iso(day) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def returning_customers(orders: DataFrame, before=DEFAULT_DAY) -> DataFrame:
    """Non-cancelled orders per user placed strictly before a date (status compared exactly)."""
    return (
        orders.where((F.col("created_at") < day_start(_iso(before))) & ~F.col("status").isin(list(CANCELLED)))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def daily_orders(orders: DataFrame, day=DEFAULT_DAY, warehouses=DEFAULT_WAREHOUSES) -> DataFrame:
    """Distinct user, order, payment status, platform and warehouse for a day's payments."""
    p = orders.where(F.col("warehouse_id").isin(list(warehouses))).select(
        "user_id", F.col("id").alias("order_id"), "source", "warehouse_id", F.explode("payments").alias("p")
    )
    return (
        p.where(utc_date(F.col("p.created_at")) == _as_date(day))
        .select("user_id", "order_id", F.col("p.status").alias("payment_status"), "source", "warehouse_id")
        .distinct()
    )


def orders_by_ids(orders: DataFrame, ids: DataFrame) -> DataFrame:
    """Orders whose id is in `ids` (a one-column table of ids), each once."""
    wanted = ids.select(F.col(ids.columns[0]).cast("long").alias("id"))
    return orders.join(wanted, "id", "left_semi").select("id", "user_id", "status", "source", "created_at")


def cart_shipments(carts: DataFrame, day=DEFAULT_DAY, warehouses=DEFAULT_WAREHOUSES) -> DataFrame:
    """Carts created on a day with their same-day shipments to given warehouses, inactive ones included."""
    d = _as_date(day)
    s = carts.where(on_utc_day("created_at", _iso(day))).select(
        F.col("id").alias("cart_id"), "user_id", "status", "source", F.explode("shipments").alias("s")
    )
    return s.where((utc_date(F.col("s.created_at")) == d) & F.col("s.warehouse_id").isin(list(warehouses))).select(
        "cart_id", "user_id", "status", "source",
        F.col("s.warehouse_id").alias("warehouse_id"), F.col("s.active").alias("active"),
        F.col("s.created_at").alias("shipment_created_at"),
    )


def variant_products(products: DataFrame) -> DataFrame:
    """(variant_id, product_id) for every variant a product lists."""
    return products.select(F.col("id").alias("product_id"), F.explode("variant_ids").alias("variant_id"))


def fresh_carts(carts, products, categories, category_tree, supply, day=DEFAULT_DAY, cities=DEFAULT_CITIES,
                roots=FRESH_ROOTS) -> DataFrame:
    """Distinct carts of a day holding fresh-supply items, with user, status, platform, city and supply title."""
    c = carts.where(on_utc_day("created_at", _iso(day)))
    items = c.select(F.col("id").alias("cart_id"), F.explode("variant_ids").alias("variant_id"))
    in_tree = category_tree.select("category_id").distinct()
    fresh_products = (
        products.select(F.col("id").alias("product_id"), "category_id")
        .join(in_tree, "category_id")
        .join(fresh_supply_titles(categories, supply, roots), "category_id")
        .select("product_id", "supply_title")
    )
    titles = (
        items.join(variant_products(products), "variant_id")
        .join(fresh_products, "product_id")
        .select("cart_id", "supply_title")
        .distinct()
    )
    cities_of = c.select(
        F.col("id").alias("cart_id"), "user_id", "status", "source", F.explode("user_city_ids").alias("city_id")
    ).where(F.col("city_id").isin(list(cities)))
    return cities_of.join(titles, "cart_id").select(
        "cart_id", "user_id", "status", "source", "city_id", "supply_title"
    ).distinct()


def visitors_with_orders(hits: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day: site users, those who also created an order that day, their orders and cancellations."""
    visitors = dedupe_hits(hits).select(utc_date("ts").alias("date"), "user_id").distinct()
    per_user = orders.groupBy(utc_date("created_at").alias("date"), "user_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.count_if(F.col("status").isin(list(CANCELLED))).alias("_cancelled"),
    )
    j = visitors.join(per_user, ["date", "user_id"], "left")
    return j.groupBy("date").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count("_orders").alias("ordering_visitors"),
        F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("_cancelled"), F.lit(0)).alias("cancelled_orders"),
    )


def payment_outcomes(orders: DataFrame) -> DataFrame:
    """Payment attempts and distinct orders per attempt day, platform and payment status."""
    p = orders.select(F.col("id").alias("order_id"), "source", F.explode("payments").alias("p"))
    return p.groupBy(
        utc_date(F.col("p.created_at")).alias("date"), "source", F.col("p.status").alias("status")
    ).agg(F.count(F.lit(1)).alias("attempts"), F.count_distinct("order_id").alias("orders"))


def cart_contents_daily(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Per day and platform: carts, carts with items, items and distinct products in carts."""
    c = carts.withColumn("date", utc_date("created_at"))
    base = c.groupBy("date", "source").agg(
        F.count(F.lit(1)).alias("carts"),
        F.count_if(F.size("variant_ids") > 0).alias("carts_with_items"),
        F.sum(F.size("variant_ids")).cast("long").alias("items"),
    )
    items = c.select("date", "source", F.explode("variant_ids").alias("variant_id")).distinct()
    prods = (
        items.join(variant_products(products), "variant_id")
        .groupBy("date", "source")
        .agg(F.count_distinct("product_id").alias("distinct_products"))
    )
    keys = [base["date"].eqNullSafe(prods["date"]), base["source"].eqNullSafe(prods["source"])]
    return base.join(prods, keys, "left").select(
        base["date"], base["source"], "carts", "carts_with_items", "items",
        F.coalesce(prods["distinct_products"], F.lit(0)).alias("distinct_products"),
    )


def _catalog(spark: SparkSession, base: str):
    return [read_table(spark, base, t) for t in ("products", "categories", "category_tree", "supply_categories")]


def fresh_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    return fresh_catalog(*_catalog(spark, base))


def main_categories_job(spark: SparkSession, base: str) -> DataFrame:
    return main_categories(read_table(spark, base, "categories"), read_table(spark, base, "category_tree"))


def category_ancestry_job(spark: SparkSession, base: str) -> DataFrame:
    return category_ancestry(read_table(spark, base, "categories"), read_table(spark, base, "category_tree"))


def returning_customers_job(spark: SparkSession, base: str) -> DataFrame:
    return returning_customers(read_table(spark, base, "shop_orders"))


def ordered_page_job(spark: SparkSession, base: str, limit: int = 1000, offset: int = 0) -> DataFrame:
    return ordered_page(returning_customers(read_table(spark, base, "shop_orders")), ["user_id"], limit, offset)


def daily_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_orders(read_table(spark, base, "shop_orders"))


def orders_by_ids_job(spark: SparkSession, base: str, ids=None) -> DataFrame:
    """Orders for an id list; without one, the ids of the day's payments, repeated, plus unknown ids."""
    orders = read_table(spark, base, "shop_orders")
    if ids is None:
        paid = daily_orders(orders).select(F.col("order_id").alias("id"))
        ids = paid.unionByName(paid).unionByName(spark.createDataFrame([(-1,), (-2,)], "id long"))
    elif not isinstance(ids, DataFrame):
        ids = spark.createDataFrame([(int(i),) for i in ids], "id long")
    return orders_by_ids(orders, ids)


def cart_shipments_job(spark: SparkSession, base: str) -> DataFrame:
    return cart_shipments(read_table(spark, base, "shop_carts"))


def fresh_carts_job(spark: SparkSession, base: str) -> DataFrame:
    return fresh_carts(read_table(spark, base, "shop_carts"), *_catalog(spark, base))


def visitors_with_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return visitors_with_orders(read_hits(spark, base), read_table(spark, base, "shop_orders"))


def payment_outcomes_job(spark: SparkSession, base: str) -> DataFrame:
    return payment_outcomes(read_table(spark, base, "shop_orders"))


def cart_contents_daily_job(spark: SparkSession, base: str) -> DataFrame:
    return cart_contents_daily(read_table(spark, base, "shop_carts"), read_table(spark, base, "products"))


# Reference SQL (DuckDB) for the commerce queries with default parameters.
FRESH_CATALOG_SQL = """
SELECT DISTINCT p.id AS product_id, c.code, c.id AS cat_id, t.parent_id, t.root_id,
  coalesce(r.title_en, '') AS supply_cat
FROM products p JOIN categories c ON p.category_id = c.id
JOIN category_tree t ON t.category_id = c.id AND t.main = 1
JOIN supply_categories s ON s.id = c.supply_category_id
JOIN supply_categories r ON r.id = s.root_id
WHERE r.title_en IN ('HC', 'BC', 'PC', 'DF', 'FF')
"""

MAIN_CATEGORIES_SQL = """
SELECT DISTINCT c.code, c.id AS cat_id FROM categories c
JOIN category_tree t ON t.category_id = c.id AND t.main = 1 AND t.parent_id IS NULL
"""

RETURNING_CUSTOMERS_SQL = """
SELECT user_id, count(*) AS cnt FROM shop_orders
WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) < DATE '2024-03-01'
  AND status NOT IN ('canceled', 'canceled_system')
GROUP BY user_id
"""

ORDERED_PAGE_SQL = RETURNING_CUSTOMERS_SQL + " ORDER BY user_id LIMIT 1000 OFFSET 0"

DAILY_ORDERS_SQL = """
SELECT DISTINCT user_id, id AS order_id, p.status AS payment_status, source, warehouse_id
FROM (SELECT *, unnest(payments) AS p FROM shop_orders)
WHERE CAST(p.created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-03-01'
  AND warehouse_id IN (11, 12, 17, 23, 31)
"""

CART_SHIPMENTS_SQL = """
SELECT id AS cart_id, user_id, status, source, s.warehouse_id, s.active, s.created_at AS shipment_created_at
FROM (SELECT *, unnest(shipments) AS s FROM shop_carts
      WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-03-01')
WHERE CAST(s.created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-03-01'
  AND s.warehouse_id IN (11, 12, 17, 23, 31)
"""

FRESH_CARTS_SQL = """
WITH c AS (SELECT * FROM shop_carts WHERE CAST(created_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-03-01'),
items AS (SELECT id AS cart_id, unnest(variant_ids) AS variant_id FROM c),
vp AS (SELECT id AS product_id, category_id, unnest(variant_ids) AS variant_id FROM products),
titles AS (
  SELECT DISTINCT i.cart_id, r.title_en AS supply_title FROM items i
  JOIN vp ON vp.variant_id = i.variant_id
  JOIN categories cat ON cat.id = vp.category_id
  JOIN category_tree t ON t.category_id = cat.id
  JOIN supply_categories s ON s.id = cat.supply_category_id
  JOIN supply_categories r ON r.id = s.root_id
  WHERE r.title_en IN ('HC', 'BC', 'PC', 'DF', 'FF')
),
cities AS (SELECT id AS cart_id, user_id, status, source, unnest(user_city_ids) AS city_id FROM c)
SELECT DISTINCT ci.cart_id, ci.user_id, ci.status, ci.source, ci.city_id, t.supply_title
FROM cities ci JOIN titles t USING (cart_id) WHERE ci.city_id IN (101, 102, 103)
"""

VISITORS_WITH_ORDERS_SQL = """
WITH v AS (SELECT DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, user_id FROM hits),
o AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, user_id, count(*) AS n,
        count(*) FILTER (WHERE status IN ('canceled', 'canceled_system')) AS c
      FROM shop_orders GROUP BY ALL)
SELECT v.date, count(*) AS visitors, count(o.n) AS ordering_visitors,
  CAST(coalesce(sum(o.n), 0) AS BIGINT) AS orders, CAST(coalesce(sum(o.c), 0) AS BIGINT) AS cancelled_orders
FROM v LEFT JOIN o USING (date, user_id) GROUP BY v.date
"""

PAYMENT_OUTCOMES_SQL = """
SELECT CAST(p.created_at AT TIME ZONE 'UTC' AS DATE) AS date, source, p.status AS status,
  count(*) AS attempts, count(DISTINCT id) AS orders
FROM (SELECT id, source, unnest(payments) AS p FROM shop_orders) GROUP BY ALL
"""

CART_CONTENTS_DAILY_SQL = """
WITH c AS (SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date FROM shop_carts),
b AS (SELECT date, source, count(*) AS carts, count(*) FILTER (WHERE len(variant_ids) > 0) AS carts_with_items,
        CAST(sum(len(variant_ids)) AS BIGINT) AS items FROM c GROUP BY ALL),
vp AS (SELECT id AS product_id, unnest(variant_ids) AS variant_id FROM products),
d AS (SELECT date, source, count(DISTINCT vp.product_id) AS dp
      FROM (SELECT date, source, unnest(variant_ids) AS variant_id FROM c) i JOIN vp USING (variant_id)
      GROUP BY ALL)
SELECT b.date, b.source, b.carts, b.carts_with_items, b.items, coalesce(d.dp, 0) AS distinct_products
FROM b LEFT JOIN d ON b.date = d.date AND b.source IS NOT DISTINCT FROM d.source
"""

CATEGORY_ANCESTRY_SQL = """
WITH RECURSIVE n AS (
  SELECT t.category_id, t.parent_id, t.root_id, c.code FROM category_tree t
  LEFT JOIN categories c ON c.id = t.category_id WHERE t.main = 1
), w AS (
  SELECT category_id, root_id AS stored_root_id, category_id AS at_id, parent_id AS up,
    [category_id] AS seen, [code] AS codes, 0 AS depth, code IS NULL AS broken
  FROM n
  UNION ALL
  SELECT w.category_id, w.stored_root_id, w.up, n.parent_id, list_append(w.seen, w.up),
    list_prepend(n.code, w.codes), w.depth + 1,
    list_contains(w.seen, w.up) OR n.code IS NULL
  FROM w LEFT JOIN n ON n.category_id = w.up
  WHERE w.up IS NOT NULL AND NOT w.broken
)
SELECT category_id, CASE WHEN NOT broken THEN depth END :: INTEGER AS depth,
  CASE WHEN NOT broken THEN at_id END AS found_root_id, stored_root_id,
  CASE WHEN NOT broken THEN array_to_string(codes, '/') END AS path
FROM w WHERE up IS NULL OR broken
"""

ORDERS_BY_IDS_SQL = """
SELECT id, user_id, status, source, created_at FROM shop_orders
WHERE id IN (SELECT order_id FROM (""" + DAILY_ORDERS_SQL + """))
"""
