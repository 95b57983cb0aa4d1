"""How each report table is kept up to date.

Counts that stand once a day is over are appended: the last loaded day is
checked against a fresh count, then the days after it are added. Counts that
late hits still change are replaced for a window of recent days. Both read
only the hits of the days they write and of the days those look back on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.functions.text import day_start
from hitlens.operators.hits import first_hits
from hitlens.plans import acquisition, engagement, grocery, traffic, users
from hitlens.plans.daily import (
    LoadShortfall,
    append_daily,
    append_report,
    days_to_read,
    hits_of_days,
    restate_daily,
    restate_daily_for,
    write_audit,
)
from hitlens.plans.loads import ATTRIBUTION_TOLERANCE, GA_TOLERANCE
from hitlens.plans.marketing import app_attribution
from hitlens.session import shared
from hitlens.sources.sinks import replace_days


@dataclass(frozen=True)
class Append:
    """Add the days after the last loaded one, through as_of minus `lag`."""

    report: Callable[[DataFrame], DataFrame]
    lag: int = 2
    history_days: int = 0
    tolerance: float | None = GA_TOLERANCE
    """Share of the last loaded day's rows that the table may lack; None leaves that day unchecked."""
    date_col: str = "date"


@dataclass(frozen=True)
class Replace:
    """Replace the days as_of minus `last_lag` through as_of minus `first_lag`, for each value of `key` on its own."""

    report: Callable[[DataFrame], DataFrame]
    last_lag: int
    first_lag: int = 0
    date_col: str = "date"
    key: str | None = None


# Month-to-date counts look back up to 30 days, since the longest months have 31.
REPORT_LOADS: dict[str, Append | Replace] = {
    "active_users_web": Append(users.active_users_web, history_days=30),
    "active_users_total": Append(users.active_users_total, history_days=30),
    "traffic_acquisition": Replace(acquisition.traffic_acquisition, 4, key="view"),
    "traffic_acquisition_brand": Append(acquisition.traffic_acquisition_brand),
    "page_type_traffic": Replace(traffic.page_type_traffic, 3),
    "landing_traffic": Append(traffic.landing_traffic, tolerance=None),
    "url_filter_usage": Replace(traffic.url_filter_usage, 3, 1),
    "banner_performance": Replace(engagement.banner_performance, 3),
    "carousel_performance": Replace(engagement.carousel_performance, 8, 3),
    "trend_lists": Replace(engagement.trend_lists, 4),
    "faq_events": Append(engagement.faq_events),
    "faq_pageviews": Append(engagement.faq_pageviews),
    "supply_category_views": Append(engagement.supply_category_views),
    "site_search_daily": Replace(engagement.site_search_daily, 7, date_col="search_date"),
}


def load_report(spark: SparkSession, name: str, hits: DataFrame, path: str, audit_path: str, as_of, default_start) -> list[dt.date]:
    """Bring the table of one report up to date; returns the days written.

    Every day written has an audit record, and so has a load that fails. Of a
    report replaced by view, only the views in `hits` are touched.
    """
    load = REPORT_LOADS[name]
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    try:
        if isinstance(load, Append):
            tolerance = 1.0 if load.tolerance is None else load.tolerance
            return append_report(spark, hits, load.report, path, audit_path, as_of, default_start, name, load.lag, load.history_days, tolerance)
        scoped = hits_of_days(hits, day - dt.timedelta(days=load.last_lag), day - dt.timedelta(days=load.first_lag))
        rows = shared(load.report(scoped))
        if load.key:
            views = [r[0] for r in hits.select("view_id").distinct().collect()]
            days = sorted({d for d, _ in restate_daily_for(spark, rows, path, as_of, load.first_lag, load.last_lag, load.key, views, load.date_col)})
        else:
            days = restate_daily(spark, rows, path, as_of, load.first_lag, load.last_lag, load.date_col)
        found = {r[0]: r[1] for r in rows.groupBy(load.date_col).count().collect()}
        write_audit(spark, audit_path, [(name, "Ack", "replace", d, "", found.get(d, 0), found.get(d, 0), None) for d in days])
        return days
    except LoadShortfall:
        raise
    except Exception as error:
        write_audit(spark, audit_path, [(name, "Nack", "failed", day, str(error)[:500], None, None, None)])
        raise


def keep_first_hits(spark: SparkSession, hits: DataFrame, path: str, as_of, lag: int = 2) -> DataFrame:
    """Bring the table of each user's first hit ever up to date and return it.

    The first run reads all history. Later runs read the hits from the last
    stored day on and add users whom no earlier day knows.
    """
    first, end = days_to_read(spark, path, as_of, None, lag)
    until = hits.where(F.col("ts") < day_start(end + dt.timedelta(days=1)))
    if first is None:
        first_hits(until, grocery.FIRST_HIT_FIELDS).write.partitionBy("date").parquet(path)
    elif first <= end:
        known = spark.read.parquet(path).where(F.col("date") < F.lit(first))
        new = first_hits(until.where(F.col("ts") >= day_start(first)), grocery.FIRST_HIT_FIELDS).join(known, "user_id", "left_anti")
        replace_days(spark, new, path, [first + dt.timedelta(days=k) for k in range((end - first).days + 1)])
    return spark.read.parquet(path)


def load_fresh_users(
    spark: SparkSession, hits: DataFrame, catalog: Sequence[DataFrame], page_path: str, source_path: str, first_hits_path: str,
    audit_path: str, as_of, default_start, lag: int = 2,
) -> None:
    """Append the new days of both grocery audience reports.

    `catalog` holds products, categories, category tree and supply categories.
    New users are looked up in the stored first hits, not in all history.
    """
    firsts = keep_first_hits(spark, hits, first_hits_path, as_of, lag)
    for name, report, path in (("fresh_users_by_page", grocery.fresh_users_by_page, page_path),
                               ("fresh_users_by_source", grocery.fresh_users_by_source, source_path)):
        new = firsts.where(F.col("date").between(*map(F.lit, days_to_read(spark, path, as_of, default_start, lag))))
        append_report(spark, hits, lambda h: report(h, *catalog, firsts=new), path, audit_path, as_of, default_start, name, lag)


def load_app_attribution(
    spark: SparkSession, deliverables: DataFrame, events: DataFrame, path: str, audit_path: str, as_of, default_start,
    environment: str = "live", lag: int = 3,
) -> list[dt.date]:
    """Append the new days of one environment's extracts, with an audit record for each day and app."""
    first, end = days_to_read(spark, path, as_of, default_start, lag)
    if end < first:
        return []
    wanted = (F.col("environment") == environment) & F.col("date").between(F.lit(first), F.lit(end))
    rows = shared(app_attribution(deliverables.where(wanted), events.where(wanted)))
    return append_daily(spark, rows, path, audit_path, as_of, default_start, "app_attribution", lag, ATTRIBUTION_TOLERANCE, app_col="app_token")
