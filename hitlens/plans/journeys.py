"""How visitors reach a purchase, move between pages and search: channel credit, page flow and search terms."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlens.functions.text import strip, utc_date
from hitlens.operators.hits import VISITS_SQL, assign_visits, search_outcomes
from hitlens.session import shared
from hitlens.sources.tables import read_hits

LOOKBACK_DAYS = 30
DAY_US = 86_400_000_000
VISIT = ["user_id", "view_id", "session_index"]


def channel_attribution(hits: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Credit purchases and their revenue to the channels of the buyer's visits, by three models.

    A transaction's touches are the buyer's visits in the same view that began
    within `days` before it. They are consecutive visits, so each transaction
    only needs the numbers of the first and the last one. Both come from
    windows over visits, of which a user has at most 48 a day, however many
    hits or purchases there are. Transactions with the same touches are summed
    before the credit is spread over those visits.
    """
    v = shared(assign_visits(hits, visit_fields=("source", "medium"), columns=("product_action", "transaction_id", "revenue")).select(
        *VISIT, "ts", "hit_id", "session_start", strip("visit.source").alias("source"), strip("visit.medium").alias("medium"),
        F.when(F.col("product_action") == "purchase", F.col("transaction_id")).alias("transaction_id"), "revenue"))
    back = days * DAY_US
    start = F.unix_micros("session_start")
    order = Window.partitionBy("user_id", "view_id").orderBy("start")
    direct = F.coalesce((F.col("source") == "(direct)") & (F.col("medium") == "(none)"), F.lit(False))
    visits = shared(v.select(*VISIT, start.alias("start"), "source", "medium").distinct().select(
        "*", F.count("*").over(order.rangeBetween(-back, 0)).alias("touches"),
        # a visit ends on its day: only visits that began up to a day later can fall out of the span during it
        F.collect_list("start").over(order.rangeBetween(-back, DAY_US - back)).alias("leaving"),
        F.last(F.when(~direct, F.col("session_index")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("paid")))

    bought = v.where(F.col("transaction_id").isNotNull()).groupBy("view_id", "transaction_id").agg(
        F.min(F.struct("ts", "hit_id", "user_id", "session_index")).alias("at"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    bought = bought.select("view_id", "at.user_id", "at.session_index", utc_date("at.ts").alias("date"), (F.unix_micros("at.ts") - back).alias("since"), "revenue")
    gone = F.size(F.filter("leaving", lambda s: s < F.col("since")))
    spans = bought.join(visits.drop("source", "medium", "start"), VISIT).select(
        "view_id", "user_id", "date", "revenue", "paid", F.col("session_index").alias("last"), (F.col("session_index") - F.col("touches") + 1 + gone).cast("int").alias("first"))
    spans = spans.groupBy("view_id", "user_id", "date", "first", "last", F.when(F.col("paid") >= F.col("first"), F.col("paid")).otherwise(F.col("last")).alias("paid")).agg(
        F.count("*").alias("conversions"), F.sum("revenue").alias("revenue"))
    touched = spans.withColumn("session_index", F.explode(F.sequence("first", "last"))).join(visits.select(*VISIT, "source", "medium"), VISIT)
    share = F.col("last") - F.col("first") + 1

    def credit(visit: str, value: str) -> Column:
        return F.sum(F.when(F.col("session_index") == F.col(visit), F.col(value)).otherwise(0))

    return touched.groupBy("view_id", "date", "source", "medium").agg(
        credit("first", "conversions").alias("first_conversions"), credit("first", "revenue").cast("decimal(18,2)").alias("first_revenue"),
        credit("paid", "conversions").alias("last_conversions"), credit("paid", "revenue").cast("decimal(18,2)").alias("last_revenue"),
        F.sum(F.col("conversions") / share).alias("linear_conversions"), F.sum(F.col("revenue").cast("double") / share).alias("linear_revenue"))


def page_flow(hits: DataFrame) -> DataFrame:
    """Transitions between consecutive pages of a visit; NULL stands before the first and after the last page.

    Neighbours are found within the visit's time buckets and between the last
    pageviews of buckets, so one very long visit is spread over many tasks.
    """
    v = assign_visits(hits, visit_fields=(), columns=("hit_type", "page_path"))
    views = v.where(F.col("hit_type") == "pageview").select(*VISIT, "time_bucket", "ts", "hit_id", F.substring_index("page_path", "?", 1).alias("page"))
    bucket = ["user_id", "view_id", "time_bucket"]
    inside = Window.partitionBy(*bucket).orderBy("ts", "hit_id")
    between = Window.partitionBy("user_id", "view_id").orderBy("time_bucket")
    views = shared(views)
    ends = views.groupBy(*bucket, "session_index").agg(F.max(F.struct("ts", "hit_id", "page")).alias("end")).select(
        *bucket, "end.hit_id", F.lag(F.struct("session_index", "end.page")).over(between).alias("before"),
        F.coalesce(F.lead("session_index").over(between) != F.col("session_index"), F.lit(True)).alias("leaves"))
    linked = views.select(*VISIT, "time_bucket", "hit_id", "page", F.lag("page").over(inside).alias("previous")).join(
        ends.withColumnRenamed("hit_id", "end_id"), bucket)
    came = F.coalesce("previous", F.when(F.col("before.session_index") == F.col("session_index"), F.col("before.page")))
    steps = F.array(F.struct(came.alias("from_page"), F.col("page").alias("to_page")), F.when(
        F.col("leaves") & (F.col("hit_id") == F.col("end_id")), F.struct(F.col("page").alias("from_page"), F.lit(None).cast("string").alias("to_page"))))
    flow = linked.select(*VISIT, F.explode(steps).alias("step")).where("step is not null").groupBy(*VISIT, "step.from_page", "step.to_page").agg(F.count("*").alias("n"))
    flow = shared(flow.groupBy("view_id", "from_page", "to_page").agg(F.sum("n").alias("transitions"), F.count("*").alias("visits")))
    total = flow.groupBy(F.col("view_id").alias("view"), F.col("from_page").alias("page")).agg(F.sum("transitions").alias("all"))
    return flow.join(total, (F.col("view_id") == F.col("view")) & F.col("from_page").eqNullSafe(F.col("page"))).select(
        "view_id", "from_page", "to_page", "transitions", "visits", (F.col("transitions") / F.col("all")).alias("share"))


def plain_term(text: str) -> str:
    """One spelling for a term: lower case, composed characters, single spaces."""
    return " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).lower()).split())


def with_plain_terms(searches: DataFrame, column: str = "search_term") -> DataFrame:
    """Replace terms by their one spelling; rows without a term left are dropped.

    Only the distinct terms go through Python; Spark has no function that composes characters.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(plain_term, batch.column(0).to_pylist()), pa.string())], names=["typed", "term"])

    terms = searches.where(F.col(column).isNotNull()).select(F.col(column).alias("typed")).distinct().mapInArrow(run, "typed string, term string")
    return searches.join(terms.where("term != ''"), F.col(column) == F.col("typed")).drop(column, "typed").withColumnRenamed("term", column)


def search_term_performance(hits: DataFrame) -> DataFrame:
    """Searches, visits, users, exits, refinements and buying visits per search term, spellings taken together.

    Whether a visit bought after its first search for a term follows from the
    visit's last purchase, so no visit is sorted.
    """
    v = shared(assign_visits(hits, visit_fields=(), columns=("hit_type", "search_term", "product_action", "is_visit_last")).where(
        (F.col("product_action") == "purchase") | (F.col("hit_type") == "pageview") & F.col("search_term").isNotNull()))
    searches = with_plain_terms(v.where((F.col("hit_type") == "pageview") & F.col("search_term").isNotNull()))
    found = search_outcomes(shared(searches)).groupBy(*VISIT, "search_term").agg(
        F.count("*").alias("searches"), F.count_if("is_exit").alias("exits"), F.count_if("is_refinement").alias("refinements"), F.min(F.struct("ts", "hit_id")).alias("first"))
    bought = v.where(F.col("product_action") == "purchase").groupBy(*VISIT).agg(F.max(F.struct("ts", "hit_id")).alias("bought"))
    return found.join(bought, VISIT, "left").groupBy("view_id", F.col("search_term").alias("term")).agg(
        F.sum("searches").alias("searches"), F.count("*").alias("visits"), F.count_distinct("user_id").alias("users"), F.sum("exits").alias("exits"),
        F.sum("refinements").alias("refinements"), F.count_if(F.col("bought") > F.col("first")).alias("buying_visits"))


def channel_attribution_job(spark: SparkSession, base: str) -> DataFrame:
    return channel_attribution(read_hits(spark, base))


def page_flow_job(spark: SparkSession, base: str) -> DataFrame:
    return page_flow(read_hits(spark, base))


def search_term_performance_job(spark: SparkSession, base: str) -> DataFrame:
    return search_term_performance(read_hits(spark, base))


# Reference SQL (DuckDB), which pairs purchases with visits and sorts whole visits.
CHANNEL_ATTRIBUTION_SQL = VISITS_SQL + """
, s AS (
  SELECT DISTINCT user_id, view_id, session_index, session_start, regexp_replace(v_source, '^\\s+|\\s+$', '', 'g') AS source,
    regexp_replace(v_medium, '^\\s+|\\s+$', '', 'g') AS medium FROM visits
), c AS (
  SELECT view_id, transaction_id, arg_min(user_id, (ts, hit_id)) AS user_id, min(ts) AS ts, coalesce(sum(revenue), 0) AS revenue
  FROM visits WHERE product_action = 'purchase' AND transaction_id IS NOT NULL GROUP BY ALL
), t AS (
  SELECT c.view_id, CAST(c.ts AT TIME ZONE 'UTC' AS DATE) AS date, c.revenue, source, medium, count(*) OVER w AS n,
    row_number() OVER (w ORDER BY session_start) AS k,
    row_number() OVER (w ORDER BY (source = '(direct)' AND medium = '(none)'), session_start DESC) AS r
  FROM c JOIN s ON s.user_id = c.user_id AND s.view_id = c.view_id AND session_start <= c.ts AND epoch_us(session_start) >= epoch_us(c.ts) - 2592000000000
  WINDOW w AS (PARTITION BY c.view_id, transaction_id)
)
SELECT view_id, date, source, medium, count(*) FILTER (k = 1) AS first_conversions, coalesce(sum(revenue) FILTER (k = 1), 0) AS first_revenue,
  count(*) FILTER (r = 1) AS last_conversions, coalesce(sum(revenue) FILTER (r = 1), 0) AS last_revenue,
  sum(1.0::DOUBLE / n) AS linear_conversions, sum(revenue::DOUBLE / n) AS linear_revenue
FROM t GROUP BY ALL
"""

PAGE_FLOW_SQL = VISITS_SQL + """
, p AS (
  SELECT *, split_part(page_path, '?', 1) AS page FROM visits WHERE hit_type = 'pageview'
), q AS (
  SELECT view_id, user_id, session_index, page, lag(page) OVER w AS previous, lead(hit_id) OVER w IS NULL AS leaves
  FROM p WINDOW w AS (PARTITION BY user_id, view_id, session_index ORDER BY ts, hit_id)
), t AS (
  SELECT view_id, user_id, session_index, previous AS from_page, page AS to_page FROM q
  UNION ALL SELECT view_id, user_id, session_index, page, NULL FROM q WHERE leaves
)
, g AS (
  SELECT view_id, from_page, to_page, count(*) AS transitions, count(DISTINCT (user_id, session_index)) AS visits FROM t GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY view_id, from_page) AS share FROM g
"""

SEARCH_TERM_PERFORMANCE_SQL = VISITS_SQL + """
, s AS (
  SELECT *, trim(regexp_replace(nfc_normalize(lower(nfc_normalize(search_term))), '[\\s\\p{Z}]+', ' ', 'g')) AS term
  FROM visits WHERE hit_type = 'pageview' AND search_term IS NOT NULL
), n AS (
  SELECT *, lead(term) OVER (PARTITION BY user_id, view_id, session_index ORDER BY ts, hit_id) AS next_term FROM s WHERE term <> ''
), b AS (
  SELECT user_id, view_id, session_index, max((ts, hit_id)) AS bought FROM visits WHERE product_action = 'purchase' GROUP BY ALL
), f AS (
  SELECT user_id, view_id, session_index, term, min((ts, hit_id)) AS first FROM n GROUP BY ALL
)
SELECT view_id, term, count(*) AS searches, count(DISTINCT (user_id, session_index)) AS visits, count(DISTINCT user_id) AS users,
  count(*) FILTER (is_visit_last) AS exits, count(*) FILTER (next_term <> term) AS refinements,
  count(DISTINCT CASE WHEN bought > first THEN (user_id, session_index) END) AS buying_visits
FROM n JOIN f USING (user_id, view_id, session_index, term) LEFT JOIN b USING (user_id, view_id, session_index) GROUP BY ALL
"""
