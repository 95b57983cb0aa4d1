"""Daily load steps shared by the report tables.

- `append_daily`: recount the table's last loaded day against a fresh
  computation of the same report, stop with a Nack audit record if it lost
  more than the tolerated share of rows, else append the days after it
  through as_of minus the job's lag and write an Ack record per day.
- `restate_daily`: replace a window of recent days so late data is counted.
- `load_email_campaigns`: insert late campaigns of the last loaded day,
  append new days, then refresh the counters of maturing campaigns.
- `refresh_period_users`: update the four counts of existing period rows.

- `append_report`: the append step for reports over hits; it reads only the
  hits of the days it loads.

The other steps take reports as DataFrames. Pass one over `hits_of_days`: a
date filter on a finished report does not reach the scan of its hits.
"""

from __future__ import annotations

import datetime as dt
import socket
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hitlens.functions.text import day_start
from hitlens.operators.keyed import missing_keys
from hitlens.plans.loads import GA_TOLERANCE, pending_days
from hitlens.session import shared
from hitlens.sources.sinks import append_days, replace_days, replace_slices, update_by_key_in_place

AUDIT_SCHEMA = (
    "job string, status string, mode string, batch_date date, host string, text string, "
    "server_len long, db_len long, timestamp timestamp, app_token string"
)


class LoadShortfall(RuntimeError):
    """The last loaded day holds fewer rows than the source by more than the tolerance."""


def _date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None when there is none yet or no load has found a row."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_audit(spark: SparkSession, audit_path: str, records: list[tuple]) -> None:
    """Append audit records (job, status, mode, batch_date, text, server_len, db_len, app_token)."""
    if not records:
        return
    host = socket.gethostname()
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(job, status, mode, day, host, text, s, d, now, app) for job, status, mode, day, text, s, d, app in records]
    spark.createDataFrame(rows, AUDIT_SCHEMA).write.mode("append").parquet(audit_path)


def append_daily(
    spark: SparkSession, report: DataFrame, path: str, audit_path: str, as_of, default_start,
    job: str, lag: int = 2, tolerance: float = GA_TOLERANCE, date_col: str = "date", app_col: str | None = None,
) -> list[dt.date]:
    """Check the last loaded day, then append the pending days; returns the days appended.

    With `app_col`, each day has one audit record for each of its apps.
    """
    target = _read(spark, path)
    records = []
    if target is not None:
        last = target.agg(F.max(date_col)).first()[0]
        if last is not None:
            source_n = report.where(F.col(date_col) == F.lit(last)).count()
            loaded_n = target.where(F.col(date_col) == F.lit(last)).count()
            if source_n - loaded_n > tolerance * source_n:
                text = f"last loaded day holds {loaded_n} of {source_n} rows"
                write_audit(spark, audit_path, [(job, "Nack", "validation", last, text, source_n, loaded_n, None)])
                raise LoadShortfall(f"{job}: {text} on {last}")
    days_df = target.select(date_col) if target is not None else spark.createDataFrame([], f"{date_col} date")
    days = [r["day"] for r in pending_days(days_df, as_of, default_start, {job: lag}, date_col).collect()]
    if not days:
        return []
    fresh = report.where(F.col(date_col).isin(days))
    append_days(spark, fresh, path, date_col)
    batch = [F.col(date_col), (F.coalesce(app_col, F.lit("")) if app_col else F.lit("")).alias("app")]
    loaded = spark.read.schema(fresh.schema).parquet(path).where(F.col(date_col).isin(days)).groupBy(*batch).count()
    counts = fresh.groupBy(*batch).count().withColumnRenamed("count", "source")
    for r in counts.join(loaded, [date_col, "app"], "full").collect():
        s, d = r["source"] or 0, r["count"] or 0
        ok = s - d <= tolerance * s
        records.append((job, "Ack" if ok else "Nack", "daily", r[date_col], "" if ok else "rows missing", s, d, r["app"] or None))
    write_audit(spark, audit_path, records)
    return days


def hits_of_days(hits: DataFrame, first: dt.date, last: dt.date, history_days: int = 0) -> DataFrame:
    """The hits of some days and of the days before them that a report looks back on.

    The bounds are on `ts` itself, so the scan skips all other files and row groups.
    """
    return hits.where((F.col("ts") >= day_start(first - dt.timedelta(days=history_days))) & (F.col("ts") < day_start(last + dt.timedelta(days=1))))


def days_to_read(spark: SparkSession, path: str, as_of, default_start, lag: int = 2, date_col: str = "date") -> tuple[dt.date | None, dt.date]:
    """The table's last loaded day, which an append checks, and the last day it loads."""
    target = _read(spark, path)
    last = target.agg(F.max(date_col)).first()[0] if target is not None else None
    return last or (default_start and _date(default_start)), _date(as_of) - dt.timedelta(days=lag)


def append_report(
    spark: SparkSession, hits: DataFrame, report: Callable[[DataFrame], DataFrame], path: str, audit_path: str, as_of, default_start,
    job: str, lag: int = 2, history_days: int = 0, tolerance: float = GA_TOLERANCE, date_col: str = "date",
) -> list[dt.date]:
    """Like append_daily, but compute the report once, from the hits of the last loaded and the pending days alone.

    `report` turns hits into the report's rows; `history_days` says how far
    back a day's row looks (30 for trailing windows, 0 for plain daily counts).
    """
    first, end = days_to_read(spark, path, as_of, default_start, lag, date_col)
    if end < first:
        return []
    rows = shared(report(hits_of_days(hits, first, end, history_days)).where(F.col(date_col).between(F.lit(first), F.lit(end))))
    return append_daily(spark, rows, path, audit_path, as_of, default_start, job, lag, tolerance, date_col)


def restate_daily(spark: SparkSession, report: DataFrame, path: str, as_of, first_lag: int, last_lag: int,
                  date_col: str = "date") -> list[dt.date]:
    """Replace days as_of - last_lag .. as_of - first_lag of the table with the report's rows."""
    a = _date(as_of)
    days = [a - dt.timedelta(days=k) for k in range(last_lag, first_lag - 1, -1)]
    replace_days(spark, report.where(F.col(date_col).isin(days)), path, days, date_col)
    return days


def restate_daily_for(spark: SparkSession, report: DataFrame, path: str, as_of, first_lag: int, last_lag: int,
                      key: str, values, date_col: str = "date") -> list[tuple]:
    """Replace days as_of - last_lag .. as_of - first_lag for the given values of `key` only.

    The table is partitioned by (date_col, key); slices of other key values
    stay as they are, and a (day, value) slice without fresh rows ends empty.
    """
    a = _date(as_of)
    days = [a - dt.timedelta(days=k) for k in range(last_lag, first_lag - 1, -1)]
    slices = [(d, v) for d in days for v in values]
    replace_slices(spark, report, path, slices, [date_col, key])
    return slices


def load_email_campaigns(
    spark: SparkSession, report: DataFrame, path: str, audit_path: str, as_of, default_start,
    lag: int = 2, mature_days: int = 45,
) -> dict[str, int]:
    """Late-row repair, append of new days and refresh of maturing campaigns for the e-mail table.

    `report` is the e-mail campaign report as of now (one row per campaign id).
    """
    counts = {"late": 0, "appended_days": 0, "refreshed": 0}
    target = _read(spark, path)
    if target is not None:
        last = target.agg(F.max("Date")).first()[0]
        if last is not None:
            src = report.where(F.col("Date") == F.lit(last))
            tgt = target.where(F.col("Date") == F.lit(last))
            if src.count() != tgt.count():
                late = missing_keys(src, tgt, "ID")
                counts["late"] = late.count()
                append_days(spark, late, path, "Date")
    days = append_daily(spark, report, path, audit_path, as_of, default_start, "email", lag, 1.0, "Date")
    counts["appended_days"] = len(days)
    a = _date(as_of)
    window = report.where(F.col("Date").between(F.lit(a - dt.timedelta(days=mature_days)), F.lit(a - dt.timedelta(days=lag))))
    counters = ["Sent", "Opened", "Clicks", "Unsubscribe", "OpenRate", "ClickRate", "CTR", "LastModified"]
    update_by_key_in_place(spark, path, window.select("ID", *counters), "ID", counters, "Date")
    counts["refreshed"] = window.count()
    return counts


def refresh_period_users(spark: SparkSession, report: DataFrame, path: str, as_of, first_lag: int = 2,
                         last_lag: int = 6) -> None:
    """Update the four user counts of stored period rows for days as_of - last_lag .. as_of - first_lag.

    Rows are keyed by (view_id, CurrentDate); no row is inserted.
    """
    a = _date(as_of)
    counts = ["CM_Users", "LM_Users", "LY_Users", "CD_Users"]
    scope = report.where(
        F.col("CurrentDate").between(F.lit(a - dt.timedelta(days=last_lag)), F.lit(a - dt.timedelta(days=first_lag)))
    )
    update_by_key_in_place(
        spark, path, scope.select("view_id", "CurrentDate", *counts), ["view_id", "CurrentDate"], counts, "CurrentDate"
    )
