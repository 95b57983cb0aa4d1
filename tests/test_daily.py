"""Daily load steps: append with count check and audit, restatement, e-mail load, period refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hitlens.plans import daily
from hitlens.plans.engagement import faq_pageviews
from hitlens.plans.marketing import email_campaigns
from hitlens.plans.users import users_by_period
from hitlens.sources.tables import read_hits, read_table
from tests.compare import differences

D = dt.date


def test_append_then_rerun_then_shortfall(spark, small, scratch):
    report = faq_pageviews(read_hits(spark, small))
    path, audit = f"{scratch}/faq", f"{scratch}/audit"
    days = daily.append_daily(spark, report, path, audit, "2024-03-01", "2024-02-10", "faq")
    assert days[0] == D(2024, 2, 10) and days[-1] == D(2024, 2, 28)
    assert daily.append_daily(spark, report, path, audit, "2024-03-01", "2024-02-10", "faq") == []
    expected = report.where(F.col("date") <= F.lit(D(2024, 2, 28))).toPandas()
    assert differences(spark.read.parquet(path).select(*report.columns), expected) == ""
    statuses = {r.status for r in spark.read.parquet(audit).collect()}
    assert statuses == {"Ack"}

    short = f"{scratch}/faq_short"
    rows = report.where(F.col("date") <= F.lit(D(2024, 2, 28)))
    last_day = rows.where(F.col("date") == F.lit(D(2024, 2, 28)))
    if last_day.count() >= 2:
        kept = rows.where(F.col("date") < F.lit(D(2024, 2, 28))).unionByName(last_day.limit(1))
        kept.write.partitionBy("date").parquet(short)
        with pytest.raises(daily.LoadShortfall):
            daily.append_daily(spark, report, short, audit, "2024-03-05", "2024-02-10", "faq")
        assert spark.read.parquet(audit).where(F.col("status") == "Nack").count() == 1


def test_restate_window(spark, small, scratch):
    hits = read_hits(spark, small)
    path = f"{scratch}/faq_restate"
    old = faq_pageviews(hits.where(F.col("loaded_at") < F.lit(dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc))))
    old.write.partitionBy("date").parquet(path)
    fresh = faq_pageviews(hits)
    days = daily.restate_daily(spark, fresh, path, "2024-03-03", 0, 3)
    assert days == [D(2024, 2, 29), D(2024, 3, 1), D(2024, 3, 2), D(2024, 3, 3)]
    got = spark.read.parquet(path).where(F.col("date").isin(days)).select(*fresh.columns)
    assert differences(got, fresh.where(F.col("date").isin(days)).toPandas()) == ""


def test_email_load_repairs_appends_and_refreshes(spark, medium, scratch):
    campaigns = read_table(spark, medium, "campaigns")
    summaries = read_table(spark, medium, "campaign_summaries")
    cutoff = F.lit(dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc))
    early = email_campaigns(campaigns, summaries.where(F.col("fetched_at") < cutoff))
    path, audit = f"{scratch}/email", f"{scratch}/email_audit"
    early.where(F.col("Date") <= F.lit(D(2024, 3, 5))).write.partitionBy("Date").parquet(path)
    now = email_campaigns(campaigns, summaries)
    daily.load_email_campaigns(spark, now, path, audit, "2024-03-20", "2024-01-01")
    got = spark.read.parquet(path).drop("LastModified")
    window = now.where(F.col("Date").between(F.lit(D(2024, 2, 4)), F.lit(D(2024, 3, 18)))).drop("LastModified")
    ids_in_window = {r.ID for r in window.collect()}
    refreshed = got.where(F.col("ID").isin(list(ids_in_window)) if ids_in_window else F.lit(False))
    assert differences(refreshed.select(*window.columns), window.join(got.select("ID"), "ID", "left_semi").toPandas()) == ""
    assert got.groupBy("ID").count().where(F.col("count") > 1).count() == 0


def test_period_refresh_updates_only(spark, small, scratch):
    report = users_by_period(read_hits(spark, small))
    path = f"{scratch}/periods"
    zeroed = report.withColumn("CM_Users", F.lit(0).cast("long")).withColumn("CD_Users", F.lit(0).cast("long"))
    zeroed.write.partitionBy("CurrentDate").parquet(path)
    daily.refresh_period_users(spark, report, path, "2024-03-10")
    got = spark.read.parquet(path).select(*report.columns)
    assert got.count() == report.count()
    inside = F.col("CurrentDate").between(F.lit(D(2024, 3, 4)), F.lit(D(2024, 3, 8)))
    assert differences(got.where(inside), report.where(inside).toPandas()) == ""
    assert got.where(~inside & (F.col("CM_Users") != 0)).count() == 0


def test_restate_one_view_leaves_other_views(spark, scratch):
    path = f"{scratch}/by_view"
    rows = [(D(2024, 3, 1), "a", 1), (D(2024, 3, 1), "b", 2), (D(2024, 3, 2), "a", 3), (D(2024, 3, 2), "b", 4)]
    spark.createDataFrame(rows, "date date, view string, n long").write.partitionBy("date", "view").parquet(path)
    fresh = spark.createDataFrame([(D(2024, 3, 2), "a", 30), (D(2024, 3, 2), "b", 40)], "date date, view string, n long")
    for _ in range(2):
        daily.restate_daily_for(spark, fresh, path, "2024-03-02", 0, 1, "view", ["a"])
        got = sorted((r.date, r.view, r.n) for r in spark.read.parquet(path).collect())
        assert got == [(D(2024, 3, 1), "b", 2), (D(2024, 3, 2), "a", 30), (D(2024, 3, 2), "b", 4)]
