"""Report jobs over specs and landed reports: ad-hoc reports, landed page traffic and its check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.operators.hits import assign_visits
from hitlens.operators.report import ReportSpec, run_report
from hitlens.session import scratch_path, shared
from hitlens.sources.reports import landed_page_traffic
from hitlens.sources.sinks import replace_days
from hitlens.sources.tables import read_hits, read_table

# A standing web report: daily audience and commerce by device over every page.
WEB_DAILY_SPEC = ReportSpec(
    view="ga:4410001",
    dimensions=("date", "device_category"),
    metrics=(
        "users", "sessions", "newUsers", "pageviews", "uniquePageviews", "goal12Completions",
        "transactions", "transactionRevenue",
    ),
    filter=("page_path", "BEGINS_WITH", "/"),
)


def run_report_job(spark: SparkSession, base: str, spec: ReportSpec = WEB_DAILY_SPEC) -> DataFrame:
    return run_report(read_hits(spark, base), spec)


def load_landed_page_traffic(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Write landed page-path report rows to a date-partitioned table, replacing the loaded dates.

    Rows whose date text is invalid cannot be placed in a day and are
    returned instead of written.
    """
    rows = shared(landed_page_traffic(pages))
    days = [r[0] for r in rows.where(F.col("date").isNotNull()).select("date").distinct().collect()]
    replace_days(spark, rows.where(F.col("date").isNotNull()), path, days)
    return rows.where(F.col("date").isNull())


def landed_report_load_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Load the landed pages into the table at `path`, or a new one under the checkpoint folder; returns what was read."""
    path = path or scratch_path(spark, "landed-page-traffic")
    pages = read_table(spark, base, "report_pages")
    undated = load_landed_page_traffic(spark, pages, path)
    return spark.read.schema(undated.schema).parquet(path).select(*undated.columns).unionByName(undated)


def landed_vs_computed_pages(pages: DataFrame, hits: DataFrame) -> DataFrame:
    """Landed page-path counts next to counts computed from hits for the same view, day and path.

    Only view-days present in the landed reports are compared. Differences
    are landed minus computed; a path missing on one side counts as zero there.
    """
    landed = (
        landed_page_traffic(pages)
        .where(F.col("date").isNotNull())
        .groupBy("view_id", "date", F.col("pagePath").alias("page_path"))
        .agg(F.sum("pageviews").alias("landed_pageviews"), F.sum("uniquePageviews").alias("landed_unique_pageviews"))
    )
    # broadcast, since a shuffle by view or day would put most hits into a few tasks
    scope = F.broadcast(landed.select("view_id", "date").distinct())
    v = assign_visits(hits.join(F.broadcast(scope.select("view_id").distinct()), "view_id", "left_semi"), visit_fields=())
    computed = (
        v.where(F.col("hit_type") == "pageview")
        .join(scope, ["view_id", "date"], "left_semi")
        .groupBy("view_id", "date", "page_path")
        .agg(
            F.count(F.lit(1)).alias("computed_pageviews"),
            F.count_distinct("user_id", "view_id", "session_index").alias("computed_unique_pageviews"),
        )
    )
    j = landed.join(computed, ["view_id", "date", "page_path"], "full")
    zero = F.lit(0)
    return j.select(
        "view_id", "date", F.col("page_path").alias("pagePath"),
        "landed_pageviews", "computed_pageviews", "landed_unique_pageviews", "computed_unique_pageviews",
        (F.coalesce("landed_pageviews", zero) - F.coalesce("computed_pageviews", zero)).alias("pageview_gap"),
        (F.coalesce("landed_unique_pageviews", zero) - F.coalesce("computed_unique_pageviews", zero)).alias(
            "unique_pageview_gap"
        ),
    )


def landed_vs_computed_pages_job(spark: SparkSession, base: str) -> DataFrame:
    return landed_vs_computed_pages(read_table(spark, base, "report_pages"), read_hits(spark, base))


# Reference SQL (DuckDB): landed page-path rows, values matched to headers by name.
LANDED_REPORT_LOAD_SQL = """
WITH RECURSIVE latest AS (
  SELECT * FROM report_pages WHERE report = 'pagepath' QUALIFY row_number() OVER (
    PARTITION BY view_id, report, report_date, start_index ORDER BY fetched_at DESC, page_id DESC) = 1
), parsed AS (
  SELECT *,
    CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.reports[0].data.rows') AS JSON[]) END AS rws,
    CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.reports[0].columnHeader.dimensions') AS VARCHAR[]) END AS hd,
    CASE WHEN json_valid(body) THEN list_transform(
      CAST(json_extract(body, '$.reports[0].columnHeader.metricHeader.metricHeaderEntries') AS JSON[]),
      lambda e: json_extract_string(e, '$.name')) END AS hm
  FROM latest
), walk AS (
  SELECT view_id, report, report_date, start_index, page_size, rws, hd, hm FROM parsed WHERE start_index = 1
  UNION ALL
  SELECT p.view_id, p.report, p.report_date, p.start_index, p.page_size, p.rws, p.hd, p.hm
  FROM walk w JOIN parsed p ON p.view_id = w.view_id AND p.report = w.report AND p.report_date = w.report_date
    AND p.start_index = w.start_index + w.page_size
  WHERE coalesce(len(w.rws), 0) >= w.page_size
), r AS (
  SELECT view_id, hd, hm, CAST(json_extract(rws[i], '$.dimensions') AS VARCHAR[]) AS dims,
    CAST(json_extract(rws[i], '$.metrics[0].values') AS VARCHAR[]) AS vals
  FROM (SELECT *, unnest(range(1, coalesce(len(rws), 0) + 1)) AS i FROM walk)
), v AS (
  SELECT view_id, dims[list_position(hd, 'ga:date')] AS d, dims[list_position(hd, 'ga:pagePath')] AS pagePath,
    trim(vals[list_position(hm, 'ga:pageviews')]) AS pv, trim(vals[list_position(hm, 'ga:uniquePageviews')]) AS upv
  FROM r
)
SELECT view_id, CAST(try_strptime(d, '%Y%m%d') AS DATE) AS date, pagePath,
  CASE WHEN regexp_full_match(pv, '[+-]?[0-9]+') THEN TRY_CAST(pv AS BIGINT) END AS pageviews,
  CASE WHEN regexp_full_match(upv, '[+-]?[0-9]+') THEN TRY_CAST(upv AS BIGINT) END AS uniquePageviews
FROM v
"""
