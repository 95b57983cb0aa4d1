"""On-site engagement reports: FAQ, supply categories, site search, promotions and product lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlens.functions.text import fit, null_if_placeholder, strip, utc_date
from hitlens.operators.hits import (
    DEDUPE_HITS_SQL,
    SESSIONIZE_SQL,
    VISITS_SQL,
    assign_visits,
    dedupe_hits,
    search_outcomes,
    sessionize,
)
from hitlens.session import shared
from hitlens.sources.tables import read_hits

NOT_SET = "(not set)"
# Product-list name prefixes of the site's carousels.
CAROUSEL_PREFIXES = (
    "BRAND", "CMP", "HOME", "LANDING", "PDP", "PLP", "PROFILE", "SEARCH", "INCREDIBLE", "THANKYOU",
)

PURCHASE_COLUMNS = ("product_action", "transaction_id", "product_id", "revenue")
SLOT_SECONDS = 900


def _visit_distinct(*extra: str):
    return F.count_distinct("user_id", "view_id", "session_index", *extra)


def faq_events(hits: DataFrame, category: str = "FAQ") -> DataFrame:
    """Daily total and unique events of one event category by action and label."""
    v = assign_visits(hits, visit_fields=(), columns=("hit_type", "event_category", "event_action", "event_label"))
    ev = v.where((F.col("hit_type") == "event") & (F.col("event_category") == category))
    ev = ev.withColumn("eventAction", F.coalesce("event_action", F.lit(NOT_SET))).withColumn(
        "eventLabel", F.coalesce("event_label", F.lit(NOT_SET))
    )
    return ev.groupBy("view_id", "date", "eventAction", "eventLabel").agg(
        F.count(F.lit(1)).alias("totalEvents"),
        _visit_distinct().alias("uniqueEvents"),
    )


def faq_pageviews(hits: DataFrame, marker: str = "/faq/") -> DataFrame:
    """Daily pageviews of help pages per raw path, the path then cut to 300 characters."""
    h = dedupe_hits(hits, "view_id", "ts", "hit_type", "page_path")
    pv = h.where((F.col("hit_type") == "pageview") & F.col("page_path").contains(marker))
    return (
        pv.groupBy("view_id", utc_date("ts").alias("date"), "page_path")
        .agg(F.count(F.lit(1)).alias("pageViews"))
        .select("view_id", "date", fit("page_path", 300).alias("pagePath"), "pageViews")
    )


def supply_category_views(hits: DataFrame) -> DataFrame:
    """Daily pageviews and unique pageviews per supply category (content group)."""
    v = assign_visits(hits, visit_fields=(), columns=("hit_type", "content_group", "page_path"))
    pv = v.where(F.col("hit_type") == "pageview").withColumn(
        "supplyCategory", fit(null_if_placeholder("content_group", (NOT_SET,), empty=False), 295)
    )
    return pv.groupBy("view_id", "supplyCategory", "date").agg(
        F.count(F.lit(1)).alias("pageView"),
        _visit_distinct("page_path").alias("uniquePageView"),
    )


def _search_visits(hits: DataFrame) -> DataFrame:
    """Search pageviews with their visit fields, computed once for the two passes over them."""
    v = assign_visits(hits, visit_fields=(), columns=("hit_type", "search_term", "is_visit_last"))
    return shared(
        v.where((F.col("hit_type") == "pageview") & F.col("search_term").isNotNull()).select(
            "user_id", "view_id", "time_bucket", "session_index", "date", "ts", "hit_id", "hit_type",
            "search_term", "is_visit_last",
        )
    )


def search_hit_outcomes(hits: DataFrame) -> DataFrame:
    """One row per site-search hit with its exit and refinement flags."""
    return search_outcomes(_search_visits(hits)).select(
        "hit_id", "search_term", "is_exit", "is_refinement"
    )


def site_search_daily(hits: DataFrame) -> DataFrame:
    """Daily site-search result views, unique searches, exits and refinements."""
    s = search_outcomes(_search_visits(hits))
    return s.groupBy("view_id", F.col("date").alias("search_date")).agg(
        F.count_if("is_exit").alias("search_exits"),
        _visit_distinct("search_term").alias("search_uniques"),
        F.count_if("is_refinement").alias("search_refinements"),
        F.count(F.lit(1)).alias("search_result_views"),
    )


def sums_after_clicks(events: DataFrame, visit: list[str], sums: dict[str, str]) -> DataFrame:
    """Add to each click what follows it in its visit: the sum of each column of `sums`, under its new name.

    `events` has the visit's columns, `at` (a struct that begins with ts) and
    is_click; an event of the same `at` does not follow. Events are summed within
    quarter hours, and the totals of later quarter hours are carried into each,
    so that a long visit's events are not put in order by one task.
    """
    slots = events.withColumn("_slot", F.floor(F.unix_seconds("at.ts") / SLOT_SECONDS))
    later = Window.partitionBy(*visit).orderBy(F.desc("_slot")).rowsBetween(Window.unboundedPreceding, -1)
    totals = slots.groupBy(*visit, "_slot").agg(*(F.sum(c).alias(c) for c in sums))
    carried = totals.select(*visit, "_slot", *(F.sum(c).over(later).alias(c) for c in sums))
    slot = Window.partitionBy(*visit, "_slot")
    before = slot.orderBy(F.col("at").asc_nulls_last(), "is_click").rowsBetween(Window.unboundedPreceding, -1)
    return slots.unionByName(carried, allowMissingColumns=True).withColumns({
        name: F.coalesce(F.sum(c).over(slot), F.lit(0)) - F.coalesce(F.sum(c).over(before), F.lit(0)) for c, name in sums.items()
    }).where("is_click").drop("_slot")


def banner_performance(hits: DataFrame) -> DataFrame:
    """Daily internal-promotion impressions, clicks, click rate, orders, revenue and new customers.

    A visit's purchase hits are credited to every promotion clicked earlier
    in that visit. Instead of pairing clicks with purchases, each visit's
    first click per promotion, purchase hits and transaction ends are put in
    one time order; a click's credit is the sum of what comes after it (revenue, purchases, and transactions whose last purchase comes
    later). The few transactions with purchases in several visits of a day are
    joined to the clicks instead, so that each counts as one order.
    """
    read = (
        "promo_id", "promo_creative", "promo_name", "promo_position", "promo_action", "product_action",
        "transaction_id", "revenue", "goal_id",
    )
    v = shared(
        assign_visits(hits, visit_fields=(), columns=read)
        .where(F.col("promo_id").isNotNull() | (F.col("product_action") == "purchase") | (F.col("goal_id") == 18))
        .select("user_id", "view_id", "session_index", "date", "ts", "hit_id", *read)
    )
    visit = ["user_id", "view_id", "session_index"]
    promo = (
        v.where(F.col("promo_id").isNotNull())
        .withColumn("promotionID", null_if_placeholder("promo_id", (NOT_SET,), empty=False))
        .withColumn("promotionCreative", null_if_placeholder("promo_creative", (NOT_SET,), empty=False))
        .withColumn("promotionName", fit(strip(null_if_placeholder("promo_name", (NOT_SET,), empty=False)), 190))
        .where(~F.coalesce(F.col("promo_position").contains('"'), F.lit(False)))
        .withColumn("promotionPosition", fit(strip("promo_position"), 190))
    )
    group = ["view_id", "date", "promotionID", "promotionCreative", "promotionName", "promotionPosition"]
    labels = group[2:]
    counts = promo.groupBy(*group).agg(
        F.count_if(F.col("promo_action") == "view").alias("impression"),
        F.count_if(F.col("promo_action") == "click").alias("clicks"),
    )
    nulls = [F.lit(None).cast("string").alias(c) for c in labels]
    zero = F.lit(0).cast("long")
    clicks = (
        promo.where(F.col("promo_action") == "click")
        .groupBy(*visit, "date", *labels)
        .agg(F.min(F.struct("ts", "hit_id")).alias("at"))
        .select(*visit, "date", *labels, "at", F.lit(True).alias("is_click"),
                F.lit(0).cast("decimal(18,2)").alias("revenue"), zero.alias("purchase"), zero.alias("txn_end"))
    )
    purchases = v.where(F.col("product_action") == "purchase")
    buys = purchases.select(
        *visit, "date", *nulls, F.struct("ts", "hit_id").alias("at"), F.lit(False).alias("is_click"),
        F.col("revenue"), F.lit(1).cast("long").alias("purchase"), zero.alias("txn_end"),
    )
    checkouts = (
        purchases.where(F.col("transaction_id").isNotNull())
        .groupBy(*visit, "date", "transaction_id")
        .agg(F.max(F.struct("ts", "hit_id")).alias("at"))
    )
    transaction = ["view_id", "date", "transaction_id"]
    split = checkouts.groupBy(*transaction).agg(F.count("*").alias("_visits")).where("_visits > 1")
    ends = (
        checkouts.join(split, transaction, "left_anti")
        .select(*visit, "date", *nulls, "at", F.lit(False).alias("is_click"),
                F.lit(0).cast("decimal(18,2)").alias("revenue"), zero.alias("purchase"), F.lit(1).cast("long").alias("txn_end"))
    )
    events = clicks.unionByName(buys).unionByName(ends)
    credited = sums_after_clicks(events, visit, {"revenue": "_revenue", "purchase": "_purchases", "txn_end": "_orders"})
    goal_visits = v.where(F.col("goal_id") == 18).select(*visit).distinct().withColumn("_goal18", F.lit(True))
    credited = credited.join(goal_visits, visit, "left")
    split_orders = (
        clicks.select(*visit, "date", *labels, F.col("at").alias("_clicked"))
        .join(checkouts.join(split, transaction, "left_semi"), [*visit, "date"])
        .where(F.col("at") > F.col("_clicked"))
        .select(*group, "transaction_id").distinct()
        .select(*group, F.lit(1).cast("long").alias("_orders"))
    )
    sales = credited.unionByName(split_orders, allowMissingColumns=True).groupBy(*group).agg(
        F.sum("_orders").alias("orders"),
        F.sum("_revenue").alias("gmv"),
        F.count_if((F.col("_purchases") > 0) & F.coalesce(F.col("_goal18"), F.lit(False))).alias("newCustomers"),
    )
    out = counts.join(sales, [counts[c].eqNullSafe(sales[c]) for c in group], "left").select(
        *[counts[c] for c in group],
        F.coalesce(sales["newCustomers"], F.lit(0)).alias("newCustomers"),
        "impression",
        "clicks",
        F.coalesce(sales["orders"], F.lit(0)).cast("long").alias("orders"),
        F.when(F.col("impression") == 0, F.lit(0.0))
        .otherwise(F.bround(F.col("clicks").cast("double") * 100 / F.col("impression"), 10))
        .alias("ctr"),
        F.bround(F.coalesce(sales["gmv"], F.lit(0)).cast("decimal(38,10)"), 10).cast("double").alias("GMV"),
    )
    return out


def carousel_performance(hits: DataFrame, prefixes=CAROUSEL_PREFIXES) -> DataFrame:
    """Daily carousel clicks, adds, unique purchases and revenue per purchase per list and page."""
    h = dedupe_hits(hits, "view_id", "ts", "list_name", "page_path", *PURCHASE_COLUMNS)
    starts = F.lit(False)
    for p in prefixes:
        starts = starts | F.col("list_name").startswith(p)
    h = h.where(F.col("list_name").isNotNull() & starts)
    purchase = F.col("product_action") == "purchase"
    g = h.groupBy("view_id", utc_date("ts").alias("date"), "list_name", "page_path").agg(
        F.count_if(F.col("product_action") == "click").alias("carousel_clicks"),
        F.count_if(F.col("product_action") == "add").alias("product_addtocarts"),
        F.count_distinct(F.when(purchase, F.struct("transaction_id", "product_id"))).alias("product_uniquepurchases"),
        F.sum(F.when(purchase, F.col("revenue"))).alias("_revenue"),
    )
    return g.select(
        "date",
        F.col("view_id").alias("source"),
        fit("list_name", 190).alias("carousel_name"),
        "carousel_clicks",
        "product_addtocarts",
        "product_uniquepurchases",
        F.when(
            F.col("product_uniquepurchases") > 0,
            F.col("_revenue").cast("double") / F.col("product_uniquepurchases"),
        ).alias("carousel_revenue"),
    )


def carousel_pageviews(hits: DataFrame, prefix: str = "HOME") -> DataFrame:
    """Daily pageviews of pages by the product lists used on them, for lists with a name prefix.

    Pageviews carry no list name, so a visit's views of a page count for every
    list that the visit used on that page.
    """
    v = assign_visits(hits, visit_fields=(), columns=("hit_type", "list_name", "page_path"))
    pages = v.groupBy("view_id", "date", "user_id", "session_index", "page_path").agg(
        F.count_if(F.col("hit_type") == "pageview").alias("views"),
        F.collect_set(F.when(F.col("list_name").startswith(prefix), F.col("list_name"))).alias("lists"),
    )
    return (
        pages.select("view_id", "date", F.explode("lists").alias("productListName"), F.col("page_path").alias("pagepath"), "views")
        .groupBy("view_id", "date", "productListName", "pagepath")
        .agg(F.sum("views").alias("pageviews"))
    )


def trend_lists(hits: DataFrame, prefix: str = "trend") -> DataFrame:
    """Daily unique purchases and revenue per purchase for lists whose name begins with a prefix."""
    h = dedupe_hits(hits, "view_id", "ts", "list_name", *PURCHASE_COLUMNS).where(
        (F.col("product_action") == "purchase") & F.col("list_name").startswith(prefix)
    )
    g = h.groupBy(
        utc_date("ts").alias("date"), F.col("view_id").alias("source"),
        fit("list_name", 190).alias("productListName"),
    ).agg(
        F.sum("revenue").alias("_revenue"),
        F.count_distinct(F.struct("transaction_id", "product_id")).alias("unique_purchase"),
    )
    return g.select(
        "date", "source", "productListName",
        (F.col("_revenue").cast("double") / F.col("unique_purchase")).alias("productRevenuePerPurchase"),
        "unique_purchase",
    )


def dedupe_hits_job(spark: SparkSession, base: str) -> DataFrame:
    return dedupe_hits(read_hits(spark, base))


def sessionize_job(spark: SparkSession, base: str) -> DataFrame:
    return sessionize(read_hits(spark, base))


def search_outcomes_job(spark: SparkSession, base: str) -> DataFrame:
    return search_hit_outcomes(read_hits(spark, base))


def faq_events_job(spark: SparkSession, base: str) -> DataFrame:
    return faq_events(read_hits(spark, base))


def faq_pageviews_job(spark: SparkSession, base: str) -> DataFrame:
    return faq_pageviews(read_hits(spark, base))


def supply_category_views_job(spark: SparkSession, base: str) -> DataFrame:
    return supply_category_views(read_hits(spark, base))


def site_search_daily_job(spark: SparkSession, base: str) -> DataFrame:
    return site_search_daily(read_hits(spark, base))


def banner_performance_job(spark: SparkSession, base: str) -> DataFrame:
    return banner_performance(read_hits(spark, base))


def carousel_performance_job(spark: SparkSession, base: str) -> DataFrame:
    return carousel_performance(read_hits(spark, base))


def carousel_pageviews_job(spark: SparkSession, base: str) -> DataFrame:
    return carousel_pageviews(read_hits(spark, base))


def trend_lists_job(spark: SparkSession, base: str) -> DataFrame:
    return trend_lists(read_hits(spark, base))


# Reference SQL (DuckDB) for the reports above.
SEARCH_OUTCOMES_SQL = VISITS_SQL + """
, s AS (
  SELECT *, LEAD(search_term) OVER (PARTITION BY user_id, view_id, session_index ORDER BY ts, hit_id) AS nt
  FROM visits WHERE hit_type = 'pageview' AND search_term IS NOT NULL
)
SELECT hit_id, search_term, is_visit_last AS is_exit, coalesce(nt <> search_term, false) AS is_refinement FROM s
"""

SITE_SEARCH_DAILY_SQL = VISITS_SQL + """
, s AS (
  SELECT *, LEAD(search_term) OVER (PARTITION BY user_id, view_id, session_index ORDER BY ts, hit_id) AS nt
  FROM visits WHERE hit_type = 'pageview' AND search_term IS NOT NULL
)
SELECT view_id, date AS search_date,
  count(*) FILTER (WHERE is_visit_last) AS search_exits,
  count(DISTINCT (user_id, view_id, session_index, search_term)) AS search_uniques,
  count(*) FILTER (WHERE coalesce(nt <> search_term, false)) AS search_refinements,
  count(*) AS search_result_views
FROM s GROUP BY ALL
"""

FAQ_EVENTS_SQL = VISITS_SQL + """
SELECT view_id, date, coalesce(event_action, '(not set)') AS eventAction,
  coalesce(event_label, '(not set)') AS eventLabel, count(*) AS totalEvents,
  count(DISTINCT (user_id, view_id, session_index)) AS uniqueEvents
FROM visits WHERE hit_type = 'event' AND event_category = 'FAQ' GROUP BY ALL
"""

FAQ_PAGEVIEWS_SQL = """
SELECT view_id, date, left(page_path, 300) AS pagePath, pageViews FROM (
  SELECT view_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, page_path, count(*) AS pageViews
  FROM (SELECT DISTINCT ON (hit_id) * FROM hits)
  WHERE hit_type = 'pageview' AND contains(page_path, '/faq/') GROUP BY ALL)
"""

SUPPLY_CATEGORY_VIEWS_SQL = VISITS_SQL + """
SELECT view_id, left(CASE WHEN content_group = '(not set)' THEN NULL ELSE content_group END, 295) AS supplyCategory,
  date, count(*) AS pageView, count(DISTINCT (user_id, view_id, session_index, page_path)) AS uniquePageView
FROM visits WHERE hit_type = 'pageview' GROUP BY ALL
"""

BANNER_PERFORMANCE_SQL = VISITS_SQL + """
, p AS (
  SELECT *, nullif(promo_id, '(not set)') AS pid, nullif(promo_creative, '(not set)') AS pcr,
    left(regexp_replace(nullif(promo_name, '(not set)'), '^\\s+|\\s+$', '', 'g'), 190) AS pname,
    left(regexp_replace(promo_position, '^\\s+|\\s+$', '', 'g'), 190) AS ppos
  FROM visits WHERE promo_id IS NOT NULL AND NOT coalesce(contains(promo_position, '"'), false)
), counts AS (
  SELECT view_id, date, pid, pcr, pname, ppos,
    count(*) FILTER (WHERE promo_action = 'view') AS impression,
    count(*) FILTER (WHERE promo_action = 'click') AS clicks
  FROM p GROUP BY ALL
), clicks AS (
  SELECT user_id, view_id, session_index, date, pid, pcr, pname, ppos, min((ts, hit_id)) AS c
  FROM p WHERE promo_action = 'click' GROUP BY ALL
), buys AS (
  SELECT user_id, view_id, session_index, hit_id, ts, transaction_id, revenue FROM visits
  WHERE product_action = 'purchase'
), goals AS (
  SELECT DISTINCT user_id, view_id, session_index FROM visits WHERE goal_id = 18
), credited AS (
  SELECT c.*, b.transaction_id, b.revenue, g.user_id IS NOT NULL AS newc
  FROM clicks c JOIN buys b USING (user_id, view_id, session_index)
  LEFT JOIN goals g USING (user_id, view_id, session_index)
  WHERE (b.ts, b.hit_id) > c.c
), sales AS (
  SELECT view_id, date, pid, pcr, pname, ppos, count(DISTINCT transaction_id) AS orders,
    sum(revenue) AS gmv,
    count(DISTINCT (user_id, view_id, session_index)) FILTER (WHERE newc) AS newc
  FROM credited GROUP BY ALL
)
SELECT c.view_id, c.date, c.pid AS promotionID, c.pcr AS promotionCreative, c.pname AS promotionName,
  c.ppos AS promotionPosition, coalesce(s.newc, 0) AS newCustomers, c.impression, c.clicks,
  coalesce(s.orders, 0) AS orders,
  CASE WHEN c.impression = 0 THEN 0.0 ELSE round_even(c.clicks * 100.0 / c.impression, 10) END AS ctr,
  CAST(coalesce(s.gmv, 0) AS DOUBLE) AS GMV
FROM counts c LEFT JOIN sales s
  ON c.view_id = s.view_id AND c.date = s.date AND c.pid IS NOT DISTINCT FROM s.pid
  AND c.pcr IS NOT DISTINCT FROM s.pcr AND c.pname IS NOT DISTINCT FROM s.pname
  AND c.ppos IS NOT DISTINCT FROM s.ppos
"""

CAROUSEL_PERFORMANCE_SQL = """
WITH h AS (SELECT DISTINCT ON (hit_id) * FROM hits), g AS (
  SELECT view_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, list_name, page_path,
    count(*) FILTER (WHERE product_action = 'click') AS carousel_clicks,
    count(*) FILTER (WHERE product_action = 'add') AS product_addtocarts,
    count(DISTINCT (transaction_id, product_id)) FILTER (WHERE product_action = 'purchase') AS up,
    sum(revenue) FILTER (WHERE product_action = 'purchase') AS rev
  FROM h WHERE list_name IS NOT NULL AND (starts_with(list_name, 'BRAND') OR starts_with(list_name, 'CMP')
    OR starts_with(list_name, 'HOME') OR starts_with(list_name, 'LANDING') OR starts_with(list_name, 'PDP')
    OR starts_with(list_name, 'PLP') OR starts_with(list_name, 'PROFILE') OR starts_with(list_name, 'SEARCH')
    OR starts_with(list_name, 'INCREDIBLE') OR starts_with(list_name, 'THANKYOU'))
  GROUP BY ALL
)
SELECT date, view_id AS source, left(list_name, 190) AS carousel_name, carousel_clicks, product_addtocarts,
  up AS product_uniquepurchases, CASE WHEN up > 0 THEN CAST(rev AS DOUBLE) / up END AS carousel_revenue
FROM g
"""

CAROUSEL_PAGEVIEWS_SQL = VISITS_SQL + """
, used AS (
  SELECT DISTINCT user_id, view_id, session_index, date, list_name, page_path
  FROM visits WHERE starts_with(list_name, 'HOME')
)
SELECT u.view_id, u.date, u.list_name AS productListName, u.page_path AS pagepath, count(v.hit_id) AS pageviews
FROM used u LEFT JOIN visits v ON v.user_id = u.user_id AND v.view_id = u.view_id
  AND v.session_index = u.session_index AND v.page_path IS NOT DISTINCT FROM u.page_path AND v.hit_type = 'pageview'
GROUP BY ALL
"""

TREND_LISTS_SQL = """
WITH h AS (SELECT DISTINCT ON (hit_id) * FROM hits)
SELECT date, source, productListName, CAST(rev AS DOUBLE) / up AS productRevenuePerPurchase,
  up AS unique_purchase FROM (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, view_id AS source, left(list_name, 190) AS productListName,
    sum(revenue) AS rev, count(DISTINCT (transaction_id, product_id)) AS up
  FROM h WHERE product_action = 'purchase' AND starts_with(list_name, 'trend') GROUP BY ALL)
"""

__all__ = ["DEDUPE_HITS_SQL", "SESSIONIZE_SQL"]
