"""Hit-level operators: deduplication, visits, first hits and search outcomes.

Visits are computed without ever holding one user's history in one task.
A visit never crosses a UTC day and only breaks where more than the gap
passes between consecutive hits. Hits are cut into fixed time buckets no
longer than the gap and dividing the day, so two hits of one bucket are
always closer than the gap: a bucket never holds a visit break and belongs
to exactly one visit. Visits therefore follow from one row per (user_id,
view_id, bucket) - its first and last hit, combined map-side before the
shuffle - and a window over those bucket rows that marks which buckets
start a visit and numbers them. The bucket rows are joined back to the
hits. A monitoring account holding a large share of all hits adds one row
per bucket to the window, not its hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlens.functions.text import utc_date

VISIT_GAP_MINUTES = 30
BUCKET_MINUTES = 15
DEFAULT_VISIT_FIELDS = ("page_path", "source", "medium")


def dedupe_hits(hits: DataFrame, *columns: str) -> DataFrame:
    """One row per hit_id. Repeated hits are exact copies, so any copy will do.

    Whole hits are shuffled before copies are dropped: combining them earlier
    would sort, and hold, all the hits that a task scans. With `columns`, the
    result has hit_id and these only; copies are then dropped by hashing instead
    of sorting, before the shuffle too, and filters on the columns reach the scan.
    Hits that `assign_visits` returned have no copies left.
    """
    if "session_index" in hits.columns:
        return hits
    if columns:
        return hits.select(*dict.fromkeys(["hit_id", *columns])).distinct()
    return hits.repartition("hit_id").dropDuplicates(["hit_id"])


def _micros(c: str | Column) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def assign_visits(
    hits: DataFrame,
    gap_minutes: int = VISIT_GAP_MINUTES,
    visit_fields: tuple[str, ...] = DEFAULT_VISIT_FIELDS,
    bucket_minutes: int | None = None,
    columns: tuple[str, ...] | None = None,
    daily: bool = False,
) -> DataFrame:
    """Deduplicate hits and assign each to a visit.

    Per (user_id, view_id), hits ordered by (ts, hit_id) start a new visit
    when they are the first, when more than `gap_minutes` passed since the
    previous hit, or when the UTC date changes. Adds:

    - date: UTC date of ts
    - session_index: 1-based visit number within (user_id, view_id), or within their day with `daily`
    - session_start: ts of the visit's first hit
    - visit: struct of the visit's first hit (ts, hit_id and `visit_fields`)
    - is_visit_last: no later hit in the same visit
    - time_bucket: the hit's time bucket

    `columns` names what the caller reads besides hit_id, ts, user_id, view_id
    and the columns added; then is_visit_last is added only if named, `visit`
    only with `visit_fields`, and plans without them need no sorted aggregate.

    Hits that have their visits already come back as they are: several reports
    can share one assignment.
    """
    if "session_index" in hits.columns:
        return hits
    mark_last = columns is None or "is_visit_last" in columns
    mark_first = columns is None or bool(visit_fields)
    if bucket_minutes is None:
        bucket_minutes = max(b for b in range(1, BUCKET_MINUTES + 1) if (24 * 60) % b == 0 and b <= gap_minutes)
    if (24 * 60) % bucket_minutes or bucket_minutes > gap_minutes:
        raise ValueError("bucket_minutes must divide a day and be at most gap_minutes")
    gap_us = gap_minutes * 60 * 1_000_000
    bucket_us = bucket_minutes * 60 * 1_000_000
    keys = ["user_id", "view_id", "time_bucket"]

    stamped = hits.withColumn("time_bucket", F.floor(_micros("ts") / F.lit(bucket_us)).cast("long"))
    ends = [F.min("ts").alias("_from"), F.max("ts").alias("_to")]
    if mark_first:
        ends.append(F.min(F.struct("ts", "hit_id", *visit_fields)).alias("_first"))
    if mark_last:
        ends.append(F.max(F.struct("ts", "hit_id")).alias("_last"))
    buckets = stamped.groupBy(*keys).agg(*ends)
    numbered = ["user_id", "view_id", *([utc_date("_from")] if daily else [])]
    w = Window.partitionBy(*numbered).orderBy("time_bucket")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.lag("_to").over(w)
    starts = before.isNull() | (utc_date(before) != utc_date("_from")) | ((_micros("_from") - _micros(before)) > gap_us)

    def of_visit(c: str) -> Column:
        return F.last(F.when(F.col("_starts"), F.col(c)), ignorenulls=True).over(upto)

    found = [F.sum(F.col("_starts").cast("int")).over(upto).cast("int").alias("session_index"), of_visit("_from").alias("session_start")]
    if mark_first:
        found.append(of_visit("_first").alias("visit"))
    if mark_last:
        found += [F.col("_last"), F.coalesce(F.lead("_starts").over(w), F.lit(True)).alias("_next_starts")]
    buckets = buckets.withColumn("_starts", starts).select(*keys, *found)

    wanted = () if columns is None else (*keys, "ts", *(c for c in columns if c != "is_visit_last"))
    out = dedupe_hits(stamped, *wanted).withColumn("date", utc_date("ts")).join(buckets, keys)
    if mark_last:
        is_last = (F.struct("ts", "hit_id") == F.col("_last")) & F.col("_next_starts")
        out = out.withColumn("is_visit_last", is_last).drop("_last", "_next_starts")
    return out


def visit_key() -> list[Column]:
    """Columns that identify one visit."""
    return [F.col("user_id"), F.col("view_id"), F.col("session_index")]


def sessionize(hits: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES, daily: bool = False) -> DataFrame:
    """One row per hit with its visit number (within the day with `daily`), start, landing page and source / medium."""
    v = assign_visits(hits, gap_minutes, daily=daily)
    return v.select(
        "hit_id",
        "user_id",
        "view_id",
        "ts",
        "date",
        "session_index",
        "session_start",
        F.col("visit.page_path").alias("landing_path"),
        F.concat(F.col("visit.source"), F.lit(" / "), F.col("visit.medium")).alias("source_medium"),
    )


def first_hits(hits: DataFrame, fields: tuple[str, ...] = ("view_id",)) -> DataFrame:
    """Each user's first hit ever by (ts, hit_id), over all views and days.

    One row per user_id with ts, hit_id, date and `fields` of that hit. The
    minimum is taken with partial aggregation, so a very active user costs one
    row per task before the shuffle.
    """
    first = F.min(F.struct("ts", "hit_id", *fields)).alias("first")
    return (
        hits.groupBy("user_id")
        .agg(first)
        .select("user_id", "first.*")
        .withColumn("date", utc_date("ts"))
    )


def search_outcomes(visits: DataFrame) -> DataFrame:
    """Flag search hits (pageviews with a search term) as exits and refinements.

    `visits` is the output of assign_visits. A search hit is an exit when it
    is the last hit of its visit; a refinement when the next search hit of the
    same visit has a different term. The next search hit is found inside the
    hit's time bucket, else as the first search of the next bucket holding one.
    """
    keys = ["user_id", "view_id", "time_bucket"]
    s = visits.where((F.col("hit_type") == "pageview") & F.col("search_term").isNotNull())
    w1 = Window.partitionBy(*keys).orderBy("ts", "hit_id")
    s = s.withColumn(
        "_next", F.lead(F.struct("session_index", "search_term")).over(w1)
    )
    firsts = s.groupBy(*keys).agg(
        F.min(F.struct("ts", "hit_id", "session_index", "search_term")).alias("_first")
    )
    w2 = Window.partitionBy("user_id", "view_id").orderBy("time_bucket")
    firsts = firsts.select(
        *keys,
        F.lead(F.struct(F.col("_first.session_index"), F.col("_first.search_term"))).over(w2).alias("_next_bucket"),
    )
    s = s.join(firsts, keys)
    nxt = F.coalesce(F.col("_next"), F.col("_next_bucket"))
    refinement = (
        nxt.isNotNull()
        & (nxt["session_index"] == F.col("session_index"))
        & (nxt["search_term"] != F.col("search_term"))
    )
    return s.withColumn("is_exit", F.col("is_visit_last")).withColumn(
        "is_refinement", F.coalesce(refinement, F.lit(False))
    ).drop("_next", "_next_bucket")


# Reference SQL (DuckDB) for deduplicated hits with their visits, written as a
# plain window over each user's whole history. Query reference SQL starts
# with it and reads the `visits` relation: one row per hit_id with date,
# session_index, the visit's first hit fields (v_*) and is_visit_last.
VISITS_SQL = """
WITH h AS (
  SELECT DISTINCT ON (hit_id) * FROM hits
), s0 AS (
  SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
         LAG(ts) OVER w AS prev_ts, LEAD(ts) OVER w AS next_ts,
         LAG(CAST(ts AT TIME ZONE 'UTC' AS DATE)) OVER w AS prev_date,
         LEAD(CAST(ts AT TIME ZONE 'UTC' AS DATE)) OVER w AS next_date
  FROM h WINDOW w AS (PARTITION BY user_id, view_id ORDER BY ts, hit_id)
), s1 AS (
  SELECT *,
    CASE WHEN prev_ts IS NULL OR prev_date <> date
              OR epoch_us(ts) - epoch_us(prev_ts) > 1800000000 THEN 1 ELSE 0 END AS new_visit,
    (next_ts IS NULL OR next_date <> date
              OR epoch_us(next_ts) - epoch_us(ts) > 1800000000) AS is_visit_last
  FROM s0
), s2 AS (
  SELECT *, CAST(SUM(new_visit) OVER (PARTITION BY user_id, view_id ORDER BY ts, hit_id
                 ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session_index
  FROM s1
), visits AS (
  SELECT *,
    FIRST_VALUE(ts) OVER v AS session_start,
    FIRST_VALUE(page_path) OVER v AS v_page_path,
    FIRST_VALUE(source) OVER v AS v_source,
    FIRST_VALUE(medium) OVER v AS v_medium,
    FIRST_VALUE(campaign) OVER v AS v_campaign,
    FIRST_VALUE(keyword) OVER v AS v_keyword,
    FIRST_VALUE(ad_content) OVER v AS v_ad_content,
    FIRST_VALUE(device_category) OVER v AS v_device_category,
    FIRST_VALUE(os) OVER v AS v_os
  FROM s2 WINDOW v AS (PARTITION BY user_id, view_id, session_index ORDER BY ts, hit_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
"""

SESSIONIZE_SQL = VISITS_SQL + """
SELECT hit_id, user_id, view_id, ts, date, session_index, session_start,
       v_page_path AS landing_path, v_source || ' / ' || v_medium AS source_medium
FROM visits
"""

DEDUPE_HITS_SQL = "SELECT DISTINCT * FROM hits"
