"""Incremental loads: slice replacement, pending days, count checks and the resumable daily replay."""

from __future__ import annotations

import datetime as dt

from hitlens.plans import loads
from hitlens.sources.tables import read_hits
from tests.compare import differences

D = dt.date


def table(spark, rows):
    return spark.createDataFrame(rows, "k string, n long, date date")


def test_pending_days(spark):
    target = spark.createDataFrame([(D(2024, 1, 9),), (D(2024, 1, 10),)], "date date")
    got = sorted(tuple(r) for r in loads.pending_days(target, "2024-01-14", "2024-01-01").collect())
    assert got == [("attribution", D(2024, 1, 11)), ("ga", D(2024, 1, 11)), ("ga", D(2024, 1, 12))]
    empty = spark.createDataFrame([], "date date")
    assert loads.pending_days(empty, "2024-01-04", "2024-01-01").count() == 3


def test_reconcile_counts_tolerance(spark):
    def rows(n, key):
        return [(key,)] * n

    source = spark.createDataFrame(rows(1000, "a") + rows(1000, "b") + rows(1000, "c"), "k string")
    loaded = spark.createDataFrame(rows(999, "a") + rows(998, "b") + rows(1200, "c"), "k string")
    got = {r.k: r.passed for r in loads.reconcile_counts(source, loaded, ["k"]).collect()}
    assert got == {"a": True, "b": False, "c": True}


def test_replay_with_stop_and_resume_equals_one_job(spark, medium, scratch):
    hits = read_hits(spark, medium)
    path = f"{scratch}/pages"
    first, last = "2024-03-01", "2024-03-08"
    assert loads.replay_page_traffic(spark, hits, path, first, last, max_runs=3) == 3
    assert loads.replay_page_traffic(spark, hits, path, first, last) == 5
    assert loads.replay_page_traffic(spark, hits, path, first, last) == 0
    replayed = spark.read.parquet(path).select("date", "pageType", "pagePath", "pageView", "uniquePageView")
    one_job = loads.backfilled_page_traffic(hits, first, last)
    assert differences(replayed, one_job.toPandas()) == ""
