"""Jalali calendar columns: known dates, round trips and invalid text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hitlens.functions.jalali import jalali_month_start, jalali_parts, parse_jalali, to_gregorian


def test_known_dates(spark):
    df = spark.createDataFrame(
        [(dt.date(2014, 3, 31),), (dt.date(2019, 3, 21),), (dt.date(2021, 3, 20),), (dt.date(2024, 3, 20),)], "d date"
    )
    rows = df.select(jalali_parts("d").alias("j"), jalali_month_start("d").alias("s")).collect()
    assert [tuple(r.j) for r in rows] == [(1393, 1, 11), (1398, 1, 1), (1399, 12, 30), (1403, 1, 1)]
    assert rows[3].s == dt.date(2024, 3, 20)


def test_round_trip_1950_to_2099(spark):
    days = spark.sql("SELECT explode(sequence(DATE'1950-01-01', DATE'2099-12-31')) AS d")
    p = jalali_parts("d")
    back = days.select("d", to_gregorian(p["year"].cast("long"), p["month"].cast("long"), p["day"].cast("long")).alias("b"))
    assert back.where(F.col("d") != F.col("b")).count() == 0
    assert days.count() == 54787


def test_parse_text(spark):
    df = spark.createDataFrame([("1393/1/11",), ("1398-12-30",), ("1398-7-31",), ("1399.12.30",), ("13/99",), ("0-1-1",)], "t string")
    got = [r[0] for r in df.select(parse_jalali("t")).collect()]
    assert got == [dt.date(2014, 3, 31), None, None, dt.date(2021, 3, 20), None, None]


def test_month_start_matches_feb_20(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 19),)], "d date")
    assert df.select(jalali_month_start("d")).first()[0] == dt.date(2024, 2, 20)
