"""Incremental loads: pending days, count checks, audit records, restatement and replay.

A daily job loads the days after the target's last day through as_of minus
its lag, checks the last loaded day's row count against the source, writes
an audit record per batch, and restates its last few days so late hits are
counted. Everything takes `as_of` as a parameter; nothing reads the clock
except the audit timestamp.
"""

from __future__ import annotations

import datetime as dt
import socket

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.functions.text import day_start, utc_date
from hitlens.plans.traffic import PAGE_TYPE_TRAFFIC_SQL, page_type_traffic
from hitlens.sources.sinks import replace_days
from hitlens.sources.tables import read_hits

JOB_LAGS = {"ga": 2, "attribution": 3}
GA_TOLERANCE = 0.001
ATTRIBUTION_TOLERANCE = 0.1
PAGE_TRAFFIC_RESTATE_DAYS = 3


def _date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def pending_days(target_days: DataFrame, as_of, default_start, lags=None, date_col: str = "date") -> DataFrame:
    """(job, day) for the days each job still has to load.

    From the day after the target's last day (or from `default_start` for an
    empty target) through as_of minus the job's lag; none when that is empty.
    """
    lags = lags or JOB_LAGS
    as_of = _date(as_of)
    first = F.coalesce(F.date_add(F.max(date_col), 1), F.lit(_date(default_start)))
    m = target_days.agg(first.alias("_from"))
    parts = []
    for job, lag in lags.items():
        to = F.lit(as_of - dt.timedelta(days=lag))
        parts.append(
            m.select(
                F.lit(job).alias("job"),
                F.explode(F.when(F.col("_from") <= to, F.sequence("_from", to, F.expr("INTERVAL 1 DAY")))).alias("day"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_counts(source: DataFrame, loaded: DataFrame, keys: list[str], tolerance: float = GA_TOLERANCE) -> DataFrame:
    """Per key: source and loaded row counts and whether the shortfall is within tolerance.

    A surplus passes.
    """
    s = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("source_rows"))
    t = loaded.groupBy(*keys).agg(F.count(F.lit(1)).alias("loaded_rows"))
    j = s.join(t, keys, "left").withColumn("loaded_rows", F.coalesce("loaded_rows", F.lit(0)))
    return j.withColumn(
        "passed", (F.col("source_rows") - F.col("loaded_rows")) <= F.lit(tolerance) * F.col("source_rows")
    )


def load_audit(
    source: DataFrame, loaded: DataFrame, keys: list[str], day_col: str = "date",
    tolerance: float = GA_TOLERANCE, mode: str = "daily", host: str | None = None,
) -> DataFrame:
    """One audit record per loaded batch: Ack when the loaded rows fall short by at most the tolerance."""
    r = reconcile_counts(source, loaded, [*keys, day_col], tolerance)
    short = F.col("source_rows") - F.col("loaded_rows")
    return r.select(
        *keys,
        F.when(F.col("passed"), F.lit("Ack")).otherwise(F.lit("Nack")).alias("status"),
        F.lit(mode).alias("mode"),
        F.col(day_col).alias("batch_date"),
        F.lit(host or socket.gethostname()).alias("host"),
        F.when(F.col("passed"), F.lit("")).otherwise(
            F.concat(F.lit("loaded "), F.col("loaded_rows").cast("string"), F.lit(" of "),
                     F.col("source_rows").cast("string"), F.lit(" rows; "), short.cast("string"), F.lit(" missing"))
        ).alias("text"),
        F.col("source_rows").alias("server_len"),
        F.col("loaded_rows").alias("db_len"),
        F.current_timestamp().alias("timestamp"),
    )


def visible_hits(hits: DataFrame, as_of) -> DataFrame:
    """Hits that had arrived before 00:00 UTC of `as_of`."""
    return hits.where(F.col("loaded_at") < day_start(_date(as_of)))


def restated_days(as_of, days_back: int = PAGE_TRAFFIC_RESTATE_DAYS) -> list[dt.date]:
    a = _date(as_of)
    return [a - dt.timedelta(days=i) for i in range(days_back, -1, -1)]


def page_traffic_for_days(hits: DataFrame, days: list[dt.date]) -> DataFrame:
    """Page-type traffic of some days, reading only those days' hits (visits never cross a day)."""
    lo, hi = min(days), max(days) + dt.timedelta(days=1)
    scoped = hits.where((F.col("ts") >= day_start(lo)) & (F.col("ts") < day_start(hi)))
    return page_type_traffic(scoped).where(F.col("date").isin(days))


def restate_page_traffic(spark: SparkSession, hits: DataFrame, path: str, as_of,
                         days_back: int = PAGE_TRAFFIC_RESTATE_DAYS) -> None:
    """One scheduled run: recompute days as_of - days_back .. as_of from arrived hits and replace them."""
    days = restated_days(as_of, days_back)
    fresh = page_traffic_for_days(visible_hits(hits, as_of), days)
    replace_days(spark, fresh, path, days)


def _run_log(path: str) -> str:
    return path.rstrip("/") + "_runs"


def replay_page_traffic(spark: SparkSession, hits: DataFrame, path: str, first_run, last_run,
                        max_runs: int | None = None) -> int:
    """Run the daily page-type traffic job once per day, resuming after the last logged run.

    Each run is logged only after its days are replaced, so a stop at any
    point restarts with the first run not yet logged. Returns the runs made.
    """
    log = _run_log(path)
    try:
        done = spark.read.parquet(log).agg(F.max("as_of")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        done = None
    run = _date(first_run) if done is None else done + dt.timedelta(days=1)
    made = 0
    while run <= _date(last_run) and (max_runs is None or made < max_runs):
        restate_page_traffic(spark, hits, path, run)
        spark.createDataFrame([(run,)], "as_of date").withColumn("finished_at", F.current_timestamp()).write.mode(
            "append"
        ).parquet(log)
        run += dt.timedelta(days=1)
        made += 1
    return made


def backfilled_page_traffic(hits: DataFrame, first_run, last_run,
                            days_back: int = PAGE_TRAFFIC_RESTATE_DAYS) -> DataFrame:
    """The table a daily replay from first_run to last_run leaves, computed in one job.

    Day D is last restated by run min(D + days_back, last_run), which sees the
    hits that arrived before it; days never restated stay absent. This equals
    replaying the runs one by one.
    """
    first, last = _date(first_run), _date(last_run)
    d = utc_date("ts")
    last_run_for_day = F.least(F.date_add(d, days_back), F.lit(last))
    cutoff_us = F.unix_date(last_run_for_day).cast("long") * F.lit(86_400_000_000)
    seen = hits.where(
        (F.col("ts") >= day_start(first - dt.timedelta(days=days_back)))
        & (F.col("ts") < day_start(last + dt.timedelta(days=1)))
        & (F.unix_micros("loaded_at") < cutoff_us)
    )
    return page_type_traffic(seen)


BACKFILL_FIRST_RUN = "2024-02-11"
BACKFILL_LAST_RUN = "2024-04-16"


def daily_backfill_job(spark: SparkSession, base: str, first_run=BACKFILL_FIRST_RUN,
                       last_run=BACKFILL_LAST_RUN) -> DataFrame:
    """Page-type traffic as left by daily runs from first_run through last_run over the arrived hits."""
    return backfilled_page_traffic(read_hits(spark, base), first_run, last_run)


# Reference SQL (DuckDB): each day counted from the hits that arrived before its last restatement.
_ARRIVED_BY_LAST_RESTATEMENT = """WITH h AS (
  SELECT DISTINCT ON (hit_id) * FROM hits
  WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-02-08' AND DATE '2024-04-16'
    AND loaded_at < CAST(least(CAST(ts AT TIME ZONE 'UTC' AS DATE) + 3, DATE '2024-04-16') AS TIMESTAMP) AT TIME ZONE 'UTC'
)"""
DAILY_BACKFILL_SQL = PAGE_TYPE_TRAFFIC_SQL.replace(
    "WITH h AS (\n  SELECT DISTINCT ON (hit_id) * FROM hits\n)", _ARRIVED_BY_LAST_RESTATEMENT, 1
)
