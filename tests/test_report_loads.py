"""Report tables loaded in daily steps equal the same days of one full computation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hitlens.plans import grocery, report_loads
from hitlens.plans.marketing import app_attribution
from hitlens.sources.tables import read_hits, read_table
from tests.compare import differences

START, RUNS = "2024-02-27", ("2024-03-01", "2024-03-03")


def stored_equals(spark, path, report, days, date_col="date"):
    wanted = report.where(F.col(date_col).isin(days))
    return differences(spark.read.schema(report.schema).parquet(path).select(*report.columns), wanted.toPandas())


@pytest.mark.parametrize("name", report_loads.REPORT_LOADS)
def test_daily_loads_equal_one_computation(spark, small, scratch, name):
    hits = read_hits(spark, small)
    days = {d for run in RUNS for d in report_loads.load_report(spark, name, hits, f"{scratch}/t", f"{scratch}/audit", run, START)}
    load = report_loads.REPORT_LOADS[name]
    assert stored_equals(spark, f"{scratch}/t", load.report(hits), days, getattr(load, "date_col", "date")) == ""


def test_new_users_come_from_stored_first_hits(spark, small, scratch):
    hits = read_hits(spark, small)
    catalog = [read_table(spark, small, t) for t in ("products", "categories", "category_tree", "supply_categories")]
    paths = [f"{scratch}/{t}" for t in ("page", "source", "firsts", "audit")]
    for run in (*RUNS, RUNS[-1]):
        report_loads.load_fresh_users(spark, hits, catalog, *paths, run, START)
    days = [dt.date(2024, 2, 27) + dt.timedelta(days=k) for k in range(4)]
    assert spark.read.parquet(paths[2]).groupBy("user_id").count().where("count > 1").count() == 0
    assert stored_equals(spark, paths[0], grocery.fresh_users_by_page(hits, *catalog), days) == ""
    assert stored_equals(spark, paths[1], grocery.fresh_users_by_source(hits, *catalog), days) == ""


def test_attribution_is_audited_by_app(spark, small, scratch):
    tables = [read_table(spark, small, t) for t in ("app_deliverables", "app_revenue_events")]
    days = {d for run in RUNS for d in report_loads.load_app_attribution(spark, *tables, f"{scratch}/t", f"{scratch}/audit", run, START)}
    live = app_attribution(*tables).where("environment = 'live'")
    assert stored_equals(spark, f"{scratch}/t", live, days) == ""
    batches = spark.read.parquet(f"{scratch}/audit").select(F.col("batch_date").alias("date"), "app_token")
    assert differences(batches, live.where(F.col("date").isin(days)).select("date", "app_token").distinct().toPandas()) == ""


def test_a_failed_read_leaves_the_table_as_it_was(spark, small, scratch):
    hits = read_hits(spark, small)
    report_loads.load_report(spark, "carousel_performance", hits, f"{scratch}/t", f"{scratch}/audit", RUNS[0], START)
    before = spark.read.parquet(f"{scratch}/t").toPandas()
    broken = hits.withColumn("list_name", F.when(F.col("list_name").isNotNull(), F.raise_error(F.lit("unreadable"))))
    with pytest.raises(Exception, match="unreadable"):
        report_loads.load_report(spark, "carousel_performance", broken, f"{scratch}/t", f"{scratch}/audit", RUNS[1], START)
    assert differences(spark.read.parquet(f"{scratch}/t"), before) == ""
