"""Landed report pages: JSON report responses fetched page by page, read as typed rows.

A report for (view, report, day) was fetched in pages of `page_size` rows
starting at 1, 1 + page_size, ...; some pages were fetched twice and a few
bodies were cut off. Reading follows the pages like the fetching did: the
latest fetch of each page counts, and reading stops after the first page
that is absent, broken or short. The page chain is a window over each
report's pages, so every report is followed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlens.functions.text import whole_number
from hitlens.session import shared
from hitlens.sources.tables import read_table

REPORT_BODY_SCHEMA = (
    "reports array<struct<"
    "columnHeader: struct<dimensions: array<string>, "
    "metricHeader: struct<metricHeaderEntries: array<struct<name: string>>>>, "
    "data: struct<rows: array<struct<dimensions: array<string>, metrics: array<struct<values: array<string>>>>>>"
    ">>"
)
REPORT_KEY = ["view_id", "report", "report_date"]


def parse_first_report(pages: DataFrame) -> DataFrame:
    """Adds `rep`, the first report of the body, NULL when the body is not valid JSON."""
    parsed = F.when(F.try_parse_json("body").isNotNull(), F.from_json("body", REPORT_BODY_SCHEMA))
    return pages.withColumn("rep", F.get(parsed["reports"], 0))


def _headers(rep):
    dims = rep["columnHeader"]["dimensions"]
    metrics = F.transform(rep["columnHeader"]["metricHeader"]["metricHeaderEntries"], lambda e: e["name"])
    return dims, metrics


def flatten_report(pages: DataFrame) -> DataFrame:
    """One row per report row and header: (page, row_number, kind, name, value), values as text."""
    p = parse_first_report(pages)
    dims, metrics = _headers(F.col("rep"))
    rows = p.select(
        "page_id", "view_id", "report", "report_date",
        dims.alias("_dh"), metrics.alias("_mh"),
        F.posexplode(F.col("rep.data.rows")).alias("_pos", "_row"),
    )
    dim_pairs = F.transform(
        F.arrays_zip(F.col("_dh"), F.col("_row.dimensions")),
        lambda x: F.struct(F.lit("dimension").alias("kind"), x["_dh"].alias("name"), x["dimensions"].alias("value")),
    )
    metric_pairs = F.transform(
        F.arrays_zip(F.col("_mh"), F.get(F.col("_row.metrics"), 0)["values"]),
        lambda x: F.struct(F.lit("metric").alias("kind"), x["_mh"].alias("name"), x["values"].alias("value")),
    )
    cells = rows.select(
        "page_id", "view_id", "report", "report_date",
        (F.col("_pos") + 1).cast("int").alias("row_number"),
        F.explode(F.concat(F.coalesce(dim_pairs, F.array()), F.coalesce(metric_pairs, F.array()))).alias("c"),
    )
    return cells.where(F.col("c.value").isNotNull() & F.col("c.name").isNotNull()).select(
        "page_id", "view_id", "report", "report_date", "row_number",
        F.col("c.kind").alias("kind"), F.col("c.name").alias("name"), F.col("c.value").alias("value"),
    )


def pages_read(pages: DataFrame) -> DataFrame:
    """The pages a paged read consumes, with their parsed first report.

    The windows see each page's numbers only; the bodies, parsed once, are
    joined to the pages that were read.
    """
    parsed = shared(
        parse_first_report(pages).drop("body")
        .withColumn("_n", F.coalesce(F.size("rep.data.rows"), F.lit(0)))
        .withColumn("_page", F.monotonically_increasing_id())
    )
    latest = Window.partitionBy(*REPORT_KEY, "start_index").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    chain = Window.partitionBy(*REPORT_KEY).orderBy("start_index")
    before = chain.rowsBetween(Window.unboundedPreceding, -1)
    read = (
        parsed.select(*REPORT_KEY, "start_index", "page_size", "fetched_at", "page_id", "_n", "_page")
        .withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .where(F.col("page_size") > 0)
        .where(F.pmod(F.col("start_index") - 1, F.col("page_size")) == 0)
        .withColumn("_k", ((F.col("start_index") - 1) / F.col("page_size")).cast("long"))
        .withColumn("_consecutive", F.col("_k") == F.row_number().over(chain) - 1)
        .withColumn("_stopped", F.coalesce(F.sum((F.col("_n") < F.col("page_size")).cast("int")).over(before), F.lit(0)) > 0)
        .where(F.col("_consecutive") & ~F.col("_stopped") & (F.col("start_index") >= 1))
    )
    return parsed.join(read.select("_page"), "_page", "left_semi").drop("_page", "_n")


def report_rows(pages: DataFrame) -> DataFrame:
    """Every row of every report read page by page, with the page's header names."""
    p = pages_read(pages)
    dims, metrics = _headers(F.col("rep"))
    return p.select(
        *REPORT_KEY, "start_index", dims.alias("dimension_names"), metrics.alias("metric_names"),
        F.posexplode(F.col("rep.data.rows")).alias("_pos", "_row"),
    ).select(
        *REPORT_KEY,
        (F.col("start_index") + F.col("_pos")).cast("long").alias("row_index"),
        "dimension_names", "metric_names",
        F.col("_row.dimensions").alias("dimensions"),
        F.get(F.col("_row.metrics"), 0)["values"].alias("metric_values"),
    )


def paged_report_scan(pages: DataFrame) -> DataFrame:
    """Rows of each landed report as text lists, following its pages until a short page."""
    return report_rows(pages).select(*REPORT_KEY, "row_index", "dimensions", "metric_values")


def _by_name(names: str, values: str, name: str):
    return F.get(F.col(values), F.array_position(F.col(names), name).cast("int") - 1)


def landed_page_traffic(pages: DataFrame, report: str = "pagepath") -> DataFrame:
    """Typed daily page traffic from landed page-path report pages; values matched to headers by name."""
    r = report_rows(pages.where(F.col("report") == report))
    date_text = _by_name("dimension_names", "dimensions", "ga:date")
    return r.select(
        "view_id",
        F.to_date(F.try_to_timestamp(date_text, F.lit("yyyyMMdd"))).alias("date"),
        _by_name("dimension_names", "dimensions", "ga:pagePath").alias("pagePath"),
        whole_number(_by_name("metric_names", "metric_values", "ga:pageviews")).alias("pageviews"),
        whole_number(_by_name("metric_names", "metric_values", "ga:uniquePageviews")).alias("uniquePageviews"),
    )


def flatten_report_job(spark: SparkSession, base: str) -> DataFrame:
    return flatten_report(read_table(spark, base, "report_pages"))


def paged_report_scan_job(spark: SparkSession, base: str) -> DataFrame:
    return paged_report_scan(read_table(spark, base, "report_pages"))


# Reference SQL (DuckDB): pages followed with a recursive walk from start_index 1.
PAGED_REPORT_SCAN_SQL = """
WITH RECURSIVE latest AS (
  SELECT * FROM report_pages QUALIFY row_number() OVER (
    PARTITION BY view_id, report, report_date, start_index ORDER BY fetched_at DESC, page_id DESC) = 1
), parsed AS (
  SELECT *, CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.reports[0].data.rows') AS JSON[]) END AS rws
  FROM latest
), walk AS (
  SELECT view_id, report, report_date, start_index, page_size, rws FROM parsed WHERE start_index = 1
  UNION ALL
  SELECT p.view_id, p.report, p.report_date, p.start_index, p.page_size, p.rws
  FROM walk w JOIN parsed p ON p.view_id = w.view_id AND p.report = w.report AND p.report_date = w.report_date
    AND p.start_index = w.start_index + w.page_size
  WHERE coalesce(len(w.rws), 0) >= w.page_size
)
SELECT view_id, report, report_date, CAST(start_index + i - 1 AS BIGINT) AS row_index,
  CAST(json_extract(rws[i], '$.dimensions') AS VARCHAR[]) AS dimensions,
  CAST(json_extract(rws[i], '$.metrics[0].values') AS VARCHAR[]) AS metric_values
FROM (SELECT *, unnest(range(1, coalesce(len(rws), 0) + 1)) AS i FROM walk)
"""

# Reference SQL (DuckDB): header and value pairs of the first report of every valid body.
FLATTEN_REPORT_SQL = """
WITH r AS (
  SELECT page_id, view_id, report, report_date, json_extract(body, '$.reports[0]') AS rep
  FROM report_pages WHERE json_valid(body)
), rows AS (
  SELECT page_id, view_id, report, report_date,
    CAST(json_extract(rep, '$.columnHeader.dimensions') AS VARCHAR[]) AS dh,
    list_transform(CAST(json_extract(rep, '$.columnHeader.metricHeader.metricHeaderEntries') AS JSON[]),
                   lambda e: json_extract_string(e, '$.name')) AS mh,
    CAST(json_extract(rep, '$.data.rows') AS JSON[]) AS rws
  FROM r
), x AS (
  SELECT *, unnest(range(1, coalesce(len(rws), 0) + 1)) AS rn FROM rows
), cells AS (
  SELECT page_id, view_id, report, report_date, rn, 'dimension' AS kind, dh[i] AS name,
    CAST(json_extract(rws[rn], '$.dimensions') AS VARCHAR[])[i] AS value
  FROM (SELECT *, unnest(range(1, coalesce(len(dh), 0) + 1)) AS i FROM x)
  UNION ALL
  SELECT page_id, view_id, report, report_date, rn, 'metric', mh[i],
    CAST(json_extract(rws[rn], '$.metrics[0].values') AS VARCHAR[])[i]
  FROM (SELECT *, unnest(range(1, coalesce(len(mh), 0) + 1)) AS i FROM x)
)
SELECT page_id, view_id, report, report_date, CAST(rn AS INTEGER) AS row_number, kind, name, value
FROM cells WHERE value IS NOT NULL AND name IS NOT NULL
"""
