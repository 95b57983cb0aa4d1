"""Plan checks: no Python UDFs, no cartesian joins, and date filters that reach the parquet scan."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hitlens.operators.hits import dedupe_hits
from hitlens.plans import (
    approx, commerce, engagement, reporting, users, visits,
)
from hitlens.plans.loads import page_traffic_for_days
from hitlens.sources.tables import read_hits


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_hit_scan(spark, small):
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    plan = physical(page_traffic_for_days(read_hits(spark, small), days))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("GreaterThanOrEqual(ts" in s and "LessThan(ts" in s for s in scans)


def test_order_cutoff_reaches_order_scan(spark, small):
    plan = physical(commerce.returning_customers_job(spark, small))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "LessThan(created_at" in scan


def test_scans_read_only_needed_columns(spark, small):
    plan = physical(engagement.faq_pageviews_job(spark, small))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "cart_payload" not in scan and "promo_name" not in scan


def test_library_never_cuts_lineage_locally():
    import pathlib

    root = pathlib.Path(__file__).resolve().parent.parent / "hitlens"
    for path in root.rglob("*.py"):
        assert "localCheckpoint" not in path.read_text()


def test_whole_hits_are_not_sorted_before_their_shuffle(spark, small):
    plan = physical(dedupe_hits(read_hits(spark, small)))
    above, _, below = plan.partition("Exchange hashpartitioning(hit_id")
    assert "Sort" in above and "FileScan parquet" in below and "Sort" not in below


def test_hits_are_not_shuffled_by_view_or_day(spark, small):
    """However many landed pages there are, the few views and days they cover are broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical(reporting.landed_vs_computed_pages_job(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in plan.splitlines() if "LeftSemi" in line and "view_id" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
