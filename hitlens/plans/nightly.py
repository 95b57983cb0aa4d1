"""The nightly run: seventeen daily report tables brought up to date from what has arrived.

Visits are assigned once, for the days that some report needs, and shared by
all reports over them. Reports load side by side. Each one's rows are computed
before its table is touched, so a report that fails leaves its table as it was
and the others go on; the audit table tells what every load did. Rows are
gathered by the table's slices before they are written, so that a slice gets
few files, however many tasks computed it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, partial
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.operators.hits import assign_visits, first_hits
from hitlens.plans import grocery
from hitlens.plans.acquisition import VISIT_FIELDS
from hitlens.plans.daily import hits_of_days, write_audit
from hitlens.plans.loads import ATTRIBUTION_TOLERANCE, visible_hits
from hitlens.plans.marketing import app_attribution
from hitlens.plans.report_loads import REPORT_LOADS, Append, Replace
from hitlens.session import scratch_path, shared
from hitlens.sources.sinks import replace_slices
from hitlens.sources.tables import read_hits, read_table

AT_ONCE = 6
REPORT_COLUMNS = (
    "hit_type", "device_category", "page_path", "content_group", "event_category", "event_action", "event_label", "search_term", "goal_id",
    "promo_id", "promo_name", "promo_creative", "promo_position", "promo_action", "list_name", "product_id", "product_action",
    "transaction_id", "revenue", "is_visit_last",
)
CATALOG = ("products", "categories", "category_tree", "supply_categories")
FRESH_REPORTS = {"fresh_users_by_page": grocery.fresh_users_by_page, "fresh_users_by_source": grocery.fresh_users_by_source}
LOADS: dict[str, Append | Replace] = {
    **REPORT_LOADS,
    **{name: Append(report, tolerance=None) for name, report in FRESH_REPORTS.items()},
    "app_attribution": Append(app_attribution, lag=3, tolerance=ATTRIBUTION_TOLERANCE),
}
OUTCOME = "report string, status string, written_rows long, table_rows long, last_day date"
_clearing = Lock()


@dataclass(frozen=True)
class Stored:
    """What a report table holds: rows for each slice, a day or a day of one key."""

    exists: bool
    slices: dict[tuple, int]

    @cached_property
    def last(self) -> dt.date | None:
        return max((s[0] for s in self.slices), default=None)

    def rows_of(self, day: dt.date) -> int:
        return sum(n for s, n in self.slices.items() if s[0] == day)


def _parts(load: Append | Replace) -> list[str]:
    return [load.date_col, *filter(None, [getattr(load, "key", None)])]


def stored(spark: SparkSession, path: str, parts: list[str]) -> Stored:
    """Count a table's rows; a table that no run has written yet does not exist, even if it would be empty."""
    try:
        found = spark.read.parquet(path).groupBy(*parts).count().collect()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return Stored(error.getCondition() != "PATH_NOT_FOUND", {})
    return Stored(True, {tuple(r)[:-1]: r[-1] for r in found})


def first_hits_as_of(spark: SparkSession, hits: DataFrame, path: str, as_of: dt.date) -> DataFrame:
    """Each user's first hit among those that had arrived before `as_of`.

    The table keeps one edition for each run. A new one is made from the latest
    earlier edition and the hits that have arrived since, so late hits count
    and old ones are not read again.
    """
    try:
        editions = spark.read.parquet(path)
        known = [r[0] for r in editions.select("as_of").distinct().collect() if r[0] <= as_of]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = []
    columns = ["user_id", "ts", "hit_id", *grocery.FIRST_HIT_FIELDS]
    if as_of not in known:
        arrived = visible_hits(hits, as_of).select(*columns, "loaded_at")
        if known:
            since = F.lit(dt.datetime.combine(max(known), dt.time(), dt.timezone.utc))
            arrived = arrived.where(F.col("loaded_at") >= since).select(*columns).unionByName(editions.where(F.col("as_of") == max(known)).select(*columns))
        found = first_hits(arrived, grocery.FIRST_HIT_FIELDS).withColumn("as_of", F.lit(as_of))
        found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(path)
    return spark.read.parquet(path).where(F.col("as_of") == as_of).drop("as_of")


class Sources:
    """What a run reads. Each part is prepared when a report first asks for it, so its failure is that of the reports that need it."""

    def __init__(self, spark: SparkSession, read: Callable[[str], DataFrame], as_of: dt.date, first_hits_path: str):
        self.spark, self.read, self.as_of, self.first_hits_path = spark, read, as_of, first_hits_path
        self.since: dt.date | None = None
        self._lock = Lock()

    @cached_property
    def hits(self) -> DataFrame:
        return visible_hits(self.read("hits"), self.as_of)

    @cached_property
    def _visits(self) -> DataFrame:
        hits = hits_of_days(self.hits, self.since, self.as_of) if self.since else self.hits
        path = scratch_path(self.spark, "visits")
        fields = ("page_path", *VISIT_FIELDS)
        assign_visits(hits, visit_fields=fields, columns=REPORT_COLUMNS).write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def _firsts(self) -> DataFrame:
        return first_hits_as_of(self.spark, self.read("hits"), self.first_hits_path, self.as_of)

    def rows(self, name: str, load: Append | Replace, first: dt.date | None, last: dt.date) -> DataFrame:
        """The report's rows of the days from `first` (None: the earliest) through `last`."""
        def days(table: DataFrame, column: str = "date") -> DataFrame:
            return table.where((F.col(column) <= last) & (F.col(column) >= first if first else F.lit(True)))

        if name == "app_attribution":
            return load.report(days(self.read("app_deliverables")), days(self.read("app_revenue_events")))
        if getattr(load, "history_days", 0) and (first or self.since):
            hits = hits_of_days(self.hits, first, last, load.history_days) if first else self.hits
            return days(load.report(hits))
        with self._lock:
            visits, firsts = self._visits, self._firsts if name in FRESH_REPORTS else None
        if firsts is not None:
            return days(load.report(days(visits), *map(self.read, CATALOG), firsts=days(firsts)))
        return days(load.report(days(visits)), load.date_col)


def _days(load: Append | Replace, table: Stored, as_of: dt.date) -> tuple[dt.date | None, dt.date]:
    """The first day to compute (None: the earliest there is) and the last one."""
    if isinstance(load, Replace):
        return as_of - dt.timedelta(days=load.last_lag) if table.exists else None, as_of - dt.timedelta(days=load.first_lag)
    again = 0 if load.tolerance is not None else 1
    return table.last and table.last + dt.timedelta(days=again), as_of - dt.timedelta(days=load.lag)


def _load(sources: Sources, name: str, load: Append | Replace, table: Stored, path: str) -> list[tuple]:
    """Bring one table up to date; returns the audit records of its batches."""
    spark, parts = sources.spark, _parts(load)
    first, last = _days(load, table, sources.as_of)
    if first and first > last:
        return []
    rows = shared(sources.rows(name, load, first, last).hint("rebalance", *parts))
    batch = [*parts, *(["app_token"] if name == "app_attribution" else [])]
    counts = [(tuple(r)[: len(parts)], r[-2] if len(batch) > len(parts) else None, r[-1]) for r in rows.groupBy(*batch).count().collect()]
    if isinstance(load, Append):
        if table.last and load.tolerance is not None:
            due, there = sum(n for s, _, n in counts if s[0] == table.last), table.rows_of(table.last)
            if due - there > load.tolerance * due:
                return [(name, "Nack", "validation", table.last, f"last loaded day holds {there} of {due} rows", due, there, None)]
        new = rows if table.last is None else rows.where(F.col(load.date_col) > table.last)
        counts = [c for c in counts if table.last is None or c[0][0] > table.last]
        new.write.mode("append").partitionBy(*parts).parquet(path)
    else:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
        fresh = {s for s, _, _ in counts}
        left = [s for s in table.slices if s not in fresh and first and first <= s[0] <= last]
        if left:
            with _clearing:
                replace_slices(spark, rows.limit(0), path, left, parts)
            counts += [(s, None, 0) for s in left]
    mode = "append" if isinstance(load, Append) else "replace"
    return [(name, "Ack", mode, s[0], "", n, n, app) for s, app, n in counts]


def run_nightly(spark: SparkSession, read: Callable[[str], DataFrame], root: str, as_of) -> DataFrame:
    """Bring all report tables under `root` up to date as of 00:00 UTC of a day.

    `read` gives an input table by its name. Only hits that had arrived by then
    count. A report whose table does not exist yet is loaded from the earliest
    day on. Appended reports first count the table's last day again; if it lacks
    more rows than tolerated, nothing is added and the status is Nack. It is
    Nack, too, if a report fails for any reason. Running a day again changes no
    report table. Returns one row per report: status, the rows written, and the
    table's rows and last day afterwards. Every batch has an audit record in
    `root`/audit.
    """
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    sources = Sources(spark, read, day, f"{root}/first_hits")

    def step(work: Callable[[str], list[tuple]], name: str) -> list[tuple]:
        try:
            return work(name)
        except Exception as error:
            return [(name, "Nack", "failed", day, str(error)[:500], None, None, None)]

    def load(name: str) -> list[tuple]:
        return _load(sources, name, LOADS[name], tables[name], f"{root}/{name}")

    def look(name: str) -> Stored:
        return stored(spark, f"{root}/{name}", _parts(LOADS[name]))

    with ThreadPoolExecutor(AT_ONCE) as pool:
        tables = dict(zip(LOADS, pool.map(look, LOADS)))
        needed = [_days(x, tables[n], day) for n, x in LOADS.items() if n != "app_attribution" and not getattr(x, "history_days", 0)]
        sources.since = None if any(first is None for first, _ in needed) else min(first for first, _ in needed)
        records = dict(zip(LOADS, pool.map(partial(step, load), LOADS)))
        write_audit(spark, f"{root}/audit", [r for own in records.values() for r in own])
        after = dict(zip(LOADS, pool.map(look, LOADS)))
    rows = [(n, "Nack" if any(r[1] == "Nack" for r in records[n]) else "Ack", sum(r[6] or 0 for r in records[n] if r[1] == "Ack"),
             sum(after[n].slices.values()), after[n].last) for n in LOADS]
    return spark.createDataFrame(rows, OUTCOME)


def nightly_loads_job(spark: SparkSession, base: str, root: str | None = None, runs=("2024-04-06", "2024-04-07")) -> DataFrame:
    """Load all reports on the first day of `runs`, then bring them up to date on each later one; tells what the last run did.

    The tables go to `root`, or to a new folder under the checkpoint folder.
    """
    root = root or scratch_path(spark, "reports")
    for as_of in runs:
        found = run_nightly(spark, lambda name: read_hits(spark, base) if name == "hits" else read_table(spark, base, name), root, as_of)
    return found
