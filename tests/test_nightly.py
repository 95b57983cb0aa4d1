"""The nightly run against full computations of each report from what had arrived."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hitlens.plans import nightly
from hitlens.plans.loads import visible_hits
from hitlens.sources.tables import read_table
from tests.compare import differences

RUNS = (dt.date(2024, 4, 6), dt.date(2024, 4, 7))


def whole_report(spark, base, name, as_of):
    load = nightly.LOADS[name]
    if name == "app_attribution":
        return load.report(*(read_table(spark, base, t) for t in ("app_deliverables", "app_revenue_events")))
    hits = visible_hits(read_table(spark, base, "hits"), as_of)
    return load.report(hits, *(read_table(spark, base, t) for t in nightly.CATALOG)) if name in nightly.FRESH_REPORTS else load.report(hits)


@pytest.fixture(scope="module")
def loaded(spark, small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("reports"))
    return root, {r.report: r for r in nightly.nightly_loads_job(spark, small, root).collect()}


@pytest.mark.parametrize("name", nightly.LOADS)
def test_tables_equal_full_computations(spark, small, loaded, name):
    """Days of the first run come from what had arrived then, those of the second from what had arrived later."""
    root, found = loaded
    load, column = nightly.LOADS[name], nightly.LOADS[name].date_col
    first, second = (whole_report(spark, small, name, as_of) for as_of in RUNS)
    if isinstance(load, nightly.Replace):
        low, high = (RUNS[1] - dt.timedelta(days=k) for k in (load.last_lag, load.first_lag))
        end = RUNS[0] - dt.timedelta(days=load.first_lag)
        old = first.where((F.col(column) <= end) & ~F.col(column).between(low, high))
        new, status = second.where(F.col(column).between(low, high)), "Ack"
    else:
        ends = [as_of - dt.timedelta(days=load.lag) for as_of in RUNS]
        old = first.where(F.col(column) <= ends[0])
        last = old.agg(F.max(column)).first()[0]
        due, there = (x.where(F.col(column) == last).count() for x in (second, old))
        status = "Nack" if load.tolerance is not None and due - there > load.tolerance * due else "Ack"
        new = second.where((F.col(column) > last if last else F.lit(True)) & (F.col(column) <= ends[1]) & F.lit(status == "Ack"))
    expected = old.unionByName(new).toPandas()
    days = list(expected[column])
    assert (found[name].status, found[name].written_rows, found[name].table_rows, found[name].last_day) == (status, new.count(), len(days), max(days, default=None))
    if days:
        assert differences(spark.read.parquet(f"{root}/{name}").select(*first.columns), expected) == ""


def test_every_batch_is_audited(spark, loaded):
    root, found = loaded
    audit = spark.read.parquet(f"{root}/audit")
    assert {r.job for r in audit.select("job").distinct().collect()} == {n for n, r in found.items() if r.table_rows or r.status == "Nack"}
    assert audit.where("job = 'app_attribution' and mode = 'append' and app_token is null").count() == 0


def test_running_again_and_failing_change_nothing(spark, small, loaded):
    root, found = loaded

    def read(name):
        table = read_table(spark, small, name)
        return table.withColumn("list_name", F.raise_error(F.lit("unreadable")).cast("string")) if name == "hits" else table

    again = {r.report: r for r in nightly.run_nightly(spark, lambda name: read_table(spark, small, name), root, RUNS[1]).collect()}
    assert {n: (r.table_rows, r.last_day) for n, r in again.items()} == {n: (r.table_rows, r.last_day) for n, r in found.items()}
    broken = {r.report: r for r in nightly.run_nightly(spark, read, root, RUNS[1] + dt.timedelta(days=1)).collect()}
    assert broken["trend_lists"].status == "Nack" and broken["active_users_web"].status == again["active_users_web"].status
    assert broken["carousel_performance"].table_rows == found["carousel_performance"].table_rows
    assert broken["app_attribution"].last_day == RUNS[1] - dt.timedelta(days=2)
    text = [r.text for r in spark.read.parquet(f"{root}/audit").where("job = 'trend_lists' and status = 'Nack'").collect()]
    assert len(text) == 1 and "unreadable" in text[0]


def test_user_counts_of_a_first_load_share_its_visits(spark, small, tmp_path):
    def read(name):
        scans.append(name)
        return read_table(spark, small, name)

    scans = []
    sources = nightly.Sources(spark, read, RUNS[0], f"{tmp_path}/first_hits")
    for name in ("active_users_web", "active_users_total"):
        load = nightly.LOADS[name]
        got = sources.rows(name, load, None, RUNS[0])
        assert differences(got, load.report(visible_hits(read_table(spark, small, "hits"), RUNS[0])).toPandas()) == ""
    assert scans == ["hits"] and "_visits" in vars(sources)
