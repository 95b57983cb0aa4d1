"""App attribution and e-mail campaign reports, with their keyed refresh and repair steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.functions.jalali import jalali_parts
from hitlens.functions.text import fit, strip, utc_date, whole_number
from hitlens.operators.keyed import missing_keys, update_by_key
from hitlens.plans.dashboards import DAILY_SITE_SUMMARY_SQL, daily_site_summary
from hitlens.session import shared
from hitlens.sources.tables import read_table

# Attribution key columns and the widths they are cut to for loading.
ATTRIBUTION_KEY_WIDTHS = {
    "tracker_token": 20, "network": 100, "campaign": 300, "adgroup": 500,
    "creative": 500, "region": 20, "os_name": 20,
}
ATTRIBUTION_KEY = ["app_token", "environment", "date", *ATTRIBUTION_KEY_WIDTHS]
DELIVERABLE_COUNTERS = ["clicks", "installs", "sessions"]
EVENT_COUNTERS = ["revenue_events", "revenue"]
SENT_STATUS = 3
CAMPAIGN_COLUMNS = [
    "ID", "Name", "Subject", "Date", "Sent", "Opened", "Clicks", "Unsubscribe", "OpenRate", "ClickRate", "CTR",
]
CAMPAIGN_COUNTERS = ["Sent", "Opened", "Clicks", "Unsubscribe", "OpenRate", "ClickRate", "CTR"]


def attribution_scan(
    deliverables: DataFrame, events: DataFrame, apps=None, environment: str = "live", start=None, end=None,
) -> DataFrame:
    """Both attribution extracts for given apps, environment and days as one typed row set."""
    def pick(df: DataFrame) -> DataFrame:
        cond = F.col("environment") == environment
        if apps is not None:
            cond = cond & F.col("app_token").isin(list(apps))
        if start is not None:
            cond = cond & (F.col("date") >= F.lit(start).cast("date"))
        if end is not None:
            cond = cond & (F.col("date") <= F.lit(end).cast("date"))
        return df.where(cond)

    d = pick(deliverables).withColumn("extract", F.lit("deliverables"))
    e = pick(events).withColumn("extract", F.lit("events"))
    cols = ["extract", *ATTRIBUTION_KEY, *DELIVERABLE_COUNTERS, *EVENT_COUNTERS]
    return d.unionByName(e, allowMissingColumns=True).select(*cols)


def app_attribution(deliverables: DataFrame, events: DataFrame) -> DataFrame:
    """Clicks, installs, sessions, revenue events and revenue per cleaned attribution key.

    The two extracts are stacked and summed per key, which is a full outer
    merge in which missing keys match each other, done as one aggregation
    with map-side partial sums (an app holding half of all rows costs one
    partial row per task and key).
    """
    def clean(df: DataFrame, counters: list[str]) -> DataFrame:
        keyed = df.distinct().select(
            "app_token", "environment", "date",
            *[fit(strip(c), w).alias(c) for c, w in ATTRIBUTION_KEY_WIDTHS.items()],
            *counters,
        )
        return keyed

    stacked = clean(deliverables, DELIVERABLE_COUNTERS).unionByName(
        clean(events, EVENT_COUNTERS), allowMissingColumns=True
    )
    sums = stacked.groupBy(*ATTRIBUTION_KEY).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in DELIVERABLE_COUNTERS + ["revenue_events"]],
        F.coalesce(F.sum(F.col("revenue").cast("decimal(28,10)")), F.lit(0)).alias("revenue"),
    )
    return sums.withColumn("revenue", F.col("revenue").cast("long"))


def latest_summaries(summaries: DataFrame) -> DataFrame:
    """Each campaign's response summary with the latest fetched_at."""
    latest = F.max(F.struct("fetched_at", "sent", "opened", "unique_clicks", "unsubscribe")).alias("s")
    return summaries.groupBy("campaign_id").agg(latest).select("campaign_id", "s.*")


def _ratio(num: str, den: str):
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den))


def email_campaigns(campaigns: DataFrame, summaries: DataFrame, with_load_time: bool = True) -> DataFrame:
    """Per sent campaign: counters of its latest summary and open, click and click-through rates."""
    s = latest_summaries(summaries)
    j = campaigns.where(F.col("status") == SENT_STATUS).join(s, campaigns["id"] == s["campaign_id"])
    out = j.select(
        F.col("id").alias("ID"),
        F.col("name").alias("Name"),
        F.col("subject").alias("Subject"),
        utc_date("created").alias("Date"),
        whole_number("sent").alias("Sent"),
        whole_number("opened").alias("Opened"),
        whole_number("unique_clicks").alias("Clicks"),
        whole_number("unsubscribe").alias("Unsubscribe"),
    )
    out = (
        out.withColumn("OpenRate", _ratio("Opened", "Sent"))
        .withColumn("ClickRate", _ratio("Clicks", "Sent"))
        .withColumn("CTR", _ratio("Clicks", "Opened"))
    )
    if with_load_time:
        out = out.withColumn("LastModified", F.current_timestamp())
    return out


def campaign_scan(campaigns: DataFrame, summaries: DataFrame, start=None, end=None, status: int = SENT_STATUS) -> DataFrame:
    """Campaigns created in a date range with a status, each with its latest summary as stored text."""
    cond = F.col("status") == status
    if start is not None:
        cond = cond & (utc_date("created") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (utc_date("created") <= F.lit(end).cast("date"))
    s = latest_summaries(summaries)
    c = campaigns.where(cond)
    return c.join(s, c["id"] == s["campaign_id"], "left").select(
        "id", "name", "subject", "created", "status", "fetched_at", "sent", "opened", "unique_clicks", "unsubscribe"
    )


def campaigns_without_summary(campaigns: DataFrame, summaries: DataFrame) -> DataFrame:
    """Sent campaigns for which no response summary exists."""
    c = campaigns.where(F.col("status") == SENT_STATUS)
    return c.join(summaries, c["id"] == summaries["campaign_id"], "left_anti").select("id", "name", "created")


def campaigns_by_jalali_month(report: DataFrame) -> DataFrame:
    """E-mail sends and rates per Jalali month of the campaign date."""
    p = jalali_parts("Date")
    g = report.groupBy(p["year"].alias("jalali_year"), p["month"].alias("jalali_month")).agg(
        F.count(F.lit(1)).alias("campaigns"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c.lower()) for c in ["Sent", "Opened", "Clicks", "Unsubscribe"]],
    )
    return g.withColumn("open_rate", _ratio("opened", "sent")).withColumn("click_rate", _ratio("clicks", "sent"))


def insert_late_rows(source: DataFrame, target: DataFrame, key: str = "ID", day_col: str = "Date") -> DataFrame:
    """Rows of the target's last day that the source has and the target lacks.

    Nothing is returned when both hold the same number of rows for that day.
    """
    last = target.agg(F.max(day_col)).first()[0]
    if last is None:
        return source.limit(0)
    src = source.where(F.col(day_col) == F.lit(last))
    tgt = target.where(F.col(day_col) == F.lit(last))
    if src.count() == tgt.count():
        return src.limit(0)
    return missing_keys(src, tgt, key)


def refresh_maturing(target: DataFrame, source: DataFrame, as_of, days: int = 45, lag: int = 2) -> DataFrame:
    """Refresh counters and rates of target campaigns dated as_of - days through as_of - lag."""
    d = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    scope = F.col("Date").between(F.lit(d - dt.timedelta(days=days)), F.lit(d - dt.timedelta(days=lag)))
    return update_by_key(target, source, "ID", CAMPAIGN_COUNTERS, scope)


def marketing_daily(site: DataFrame, apps: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Web, app and e-mail figures side by side for every day from the first to the last that any of them knows.

    `site` is the daily site summary, `apps` the app attribution (live rows
    count) and `campaigns` the e-mail campaign report. Each is summed to days,
    and the days are stacked, so a source without data on a day gives 0 there.
    """
    def total(column: str, name: str):
        return F.coalesce(F.sum(column), F.lit(0)).alias(name)

    parts = (
        site.groupBy("date").agg(total("sessions", "web_visits"), total("transactions", "web_orders"), total("revenue", "web_revenue")),
        apps.where(F.col("environment") == "live").groupBy("date").agg(total("installs", "app_installs"), total("sessions", "app_sessions"), total("revenue", "app_revenue")),
        campaigns.groupBy(F.col("Date").alias("date")).agg(
            F.count("*").alias("campaigns"), total("Sent", "emails_sent"), total("Opened", "emails_opened"), total("Clicks", "emails_clicked")),
    )
    known = shared(parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True))
    days = known.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("date"))
    numbers = [c for c in known.columns if c != "date"]
    return days.unionByName(known, allowMissingColumns=True).groupBy("date").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)" if c == "web_revenue" else "long").alias(c) for c in numbers))


def app_attribution_job(spark: SparkSession, base: str) -> DataFrame:
    return app_attribution(read_table(spark, base, "app_deliverables"), read_table(spark, base, "app_revenue_events"))


def marketing_daily_job(spark: SparkSession, base: str) -> DataFrame:
    campaigns = email_campaigns(read_table(spark, base, "campaigns"), read_table(spark, base, "campaign_summaries"), with_load_time=False)
    return marketing_daily(daily_site_summary(read_table(spark, base, "hits")), app_attribution_job(spark, base), campaigns)


def attribution_scan_job(spark: SparkSession, base: str) -> DataFrame:
    return attribution_scan(read_table(spark, base, "app_deliverables"), read_table(spark, base, "app_revenue_events"))


def email_campaigns_job(spark: SparkSession, base: str) -> DataFrame:
    return email_campaigns(read_table(spark, base, "campaigns"), read_table(spark, base, "campaign_summaries"))


def campaign_scan_job(spark: SparkSession, base: str) -> DataFrame:
    return campaign_scan(read_table(spark, base, "campaigns"), read_table(spark, base, "campaign_summaries"))


def campaigns_without_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return campaigns_without_summary(read_table(spark, base, "campaigns"), read_table(spark, base, "campaign_summaries"))


def campaigns_by_jalali_month_job(spark: SparkSession, base: str) -> DataFrame:
    report = email_campaigns(
        read_table(spark, base, "campaigns"), read_table(spark, base, "campaign_summaries"), with_load_time=False
    )
    return campaigns_by_jalali_month(report)


# Reference SQL (DuckDB).
_LATEST = """
latest AS (
  SELECT campaign_id, arg_max(sent, (fetched_at, sent, opened, unique_clicks, unsubscribe)) AS sent,
    arg_max(opened, (fetched_at, sent, opened, unique_clicks, unsubscribe)) AS opened,
    arg_max(unique_clicks, (fetched_at, sent, opened, unique_clicks, unsubscribe)) AS unique_clicks,
    arg_max(unsubscribe, (fetched_at, sent, opened, unique_clicks, unsubscribe)) AS unsubscribe,
    max(fetched_at) AS fetched_at
  FROM campaign_summaries GROUP BY campaign_id
)"""

EMAIL_CAMPAIGN_ROWS_SQL = "WITH " + _LATEST + """,
r AS (
  SELECT c.id AS ID, c.name AS Name, c.subject AS Subject, CAST(c.created AT TIME ZONE 'UTC' AS DATE) AS Date,
    CASE WHEN regexp_full_match(trim(l.sent, ' \t\n\r'), '[0-9]+') THEN TRY_CAST(trim(l.sent, ' \t\n\r') AS BIGINT) END AS Sent,
    CASE WHEN regexp_full_match(trim(l.opened, ' \t\n\r'), '[0-9]+') THEN TRY_CAST(trim(l.opened, ' \t\n\r') AS BIGINT) END AS Opened,
    CASE WHEN regexp_full_match(trim(l.unique_clicks, ' \t\n\r'), '[0-9]+') THEN TRY_CAST(trim(l.unique_clicks, ' \t\n\r') AS BIGINT) END AS Clicks,
    CASE WHEN regexp_full_match(trim(l.unsubscribe, ' \t\n\r'), '[0-9]+') THEN TRY_CAST(trim(l.unsubscribe, ' \t\n\r') AS BIGINT) END AS Unsubscribe
  FROM campaigns c JOIN latest l ON l.campaign_id = c.id WHERE c.status = 3
)
SELECT *, CASE WHEN Sent <> 0 THEN Opened / Sent END AS OpenRate,
  CASE WHEN Sent <> 0 THEN Clicks / Sent END AS ClickRate,
  CASE WHEN Opened <> 0 THEN Clicks / Opened END AS CTR
FROM r
"""

CAMPAIGN_SCAN_SQL = "WITH " + _LATEST + """
SELECT c.id, c.name, c.subject, c.created, c.status, l.fetched_at, l.sent, l.opened, l.unique_clicks, l.unsubscribe
FROM campaigns c LEFT JOIN latest l ON l.campaign_id = c.id WHERE c.status = 3
"""

CAMPAIGNS_WITHOUT_SUMMARY_SQL = """
SELECT id, name, created FROM campaigns c
WHERE status = 3 AND NOT EXISTS (SELECT 1 FROM campaign_summaries s WHERE s.campaign_id = c.id)
"""

APP_ATTRIBUTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM app_deliverables), e AS (SELECT DISTINCT * FROM app_revenue_events),
s AS (
  SELECT app_token, environment, date,
    left(regexp_replace(tracker_token, '^\\s+|\\s+$', '', 'g'), 20) AS tracker_token,
    left(regexp_replace(network, '^\\s+|\\s+$', '', 'g'), 100) AS network,
    left(regexp_replace(campaign, '^\\s+|\\s+$', '', 'g'), 300) AS campaign,
    left(regexp_replace(adgroup, '^\\s+|\\s+$', '', 'g'), 500) AS adgroup,
    left(regexp_replace(creative, '^\\s+|\\s+$', '', 'g'), 500) AS creative,
    left(regexp_replace(region, '^\\s+|\\s+$', '', 'g'), 20) AS region,
    left(regexp_replace(os_name, '^\\s+|\\s+$', '', 'g'), 20) AS os_name,
    clicks, installs, sessions, NULL::BIGINT AS revenue_events, NULL::DOUBLE AS revenue FROM d
  UNION ALL
  SELECT app_token, environment, date,
    left(regexp_replace(tracker_token, '^\\s+|\\s+$', '', 'g'), 20),
    left(regexp_replace(network, '^\\s+|\\s+$', '', 'g'), 100),
    left(regexp_replace(campaign, '^\\s+|\\s+$', '', 'g'), 300),
    left(regexp_replace(adgroup, '^\\s+|\\s+$', '', 'g'), 500),
    left(regexp_replace(creative, '^\\s+|\\s+$', '', 'g'), 500),
    left(regexp_replace(region, '^\\s+|\\s+$', '', 'g'), 20),
    left(regexp_replace(os_name, '^\\s+|\\s+$', '', 'g'), 20),
    NULL, NULL, NULL, revenue_events, revenue FROM e
)
SELECT app_token, environment, date, tracker_token, network, campaign, adgroup, creative, region, os_name,
  CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks, CAST(coalesce(sum(installs), 0) AS BIGINT) AS installs,
  CAST(coalesce(sum(sessions), 0) AS BIGINT) AS sessions,
  CAST(coalesce(sum(revenue_events), 0) AS BIGINT) AS revenue_events,
  CAST(trunc(coalesce(sum(CAST(revenue AS DECIMAL(28,10))), 0)) AS BIGINT) AS revenue
FROM s GROUP BY ALL
"""

ATTRIBUTION_SCAN_SQL = """
SELECT 'deliverables' AS extract, *, NULL::BIGINT AS revenue_events, NULL::DOUBLE AS revenue
FROM app_deliverables WHERE environment = 'live'
UNION ALL
SELECT 'events', app_token, environment, date, tracker_token, network, campaign, adgroup, creative, region,
  os_name, NULL, NULL, NULL, revenue_events, revenue
FROM app_revenue_events WHERE environment = 'live'
"""

MARKETING_DAILY_SQL = f"""
WITH w AS (SELECT date, sum(sessions) AS v, sum(transactions) AS o, sum(revenue) AS r FROM ({DAILY_SITE_SUMMARY_SQL}) GROUP BY ALL),
a AS (SELECT date, sum(installs) AS i, sum(sessions) AS s, sum(revenue) AS r FROM ({APP_ATTRIBUTION_SQL}) WHERE environment = 'live' GROUP BY ALL),
e AS (SELECT Date AS date, count(*) AS n, sum(Sent) AS s, sum(Opened) AS o, sum(Clicks) AS c FROM ({EMAIL_CAMPAIGN_ROWS_SQL}) GROUP BY ALL),
d AS (SELECT date FROM w UNION SELECT date FROM a UNION SELECT date FROM e),
k AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d)
SELECT date, coalesce(w.v, 0)::BIGINT AS web_visits, coalesce(w.o, 0)::BIGINT AS web_orders, coalesce(w.r, 0) AS web_revenue,
  coalesce(a.i, 0)::BIGINT AS app_installs, coalesce(a.s, 0)::BIGINT AS app_sessions, coalesce(a.r, 0)::BIGINT AS app_revenue,
  coalesce(e.n, 0) AS campaigns, coalesce(e.s, 0)::BIGINT AS emails_sent, coalesce(e.o, 0)::BIGINT AS emails_opened, coalesce(e.c, 0)::BIGINT AS emails_clicked
FROM k LEFT JOIN w USING (date) LEFT JOIN a USING (date) LEFT JOIN e USING (date)
"""
