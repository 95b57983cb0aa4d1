"""Cleaning and shaping operators on hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from hitlens.operators import cleaning as c


def test_conform_and_fit(spark):
    df = spark.createDataFrame([("  abcdef ", 1, "x")], "a string, b long, z string")
    out = c.fit_text(c.conform(df, {"b": "count", "a": "name"}, {"view": "web"}), {"name": 3})
    assert out.columns == ["count", "name", "view"]
    assert tuple(out.first()) == (1, "abc", "web")


def test_missing_rules(spark):
    df = spark.createDataFrame(
        [("(not set)", "(not set)", "0", float("nan")), ("x", "(not provided)", "null", 1.5)],
        "a string, b string, i string, f double",
    )
    rows = c.normalize_missing(df, {"a": "blank", "b": "null", "i": "id", "f": "nan"}).collect()
    assert tuple(rows[0]) == ("", None, None, None)
    assert tuple(rows[1]) == ("x", None, None, 1.5)


def test_coerce_numeric(spark):
    df = spark.createDataFrame([(" 12.9 ",), ("-3.7",), ("n/a",), ("",)], "v string")
    assert [r.v for r in c.coerce_numeric(df, {"v": "long"}).collect()] == [12, -3, None, None]
    assert [r.v for r in c.coerce_numeric(df, {"v": "long"}, "zero").collect()] == [12, -3, 0, 0]
    assert c.coerce_numeric(df, {"v": "long"}, "drop").count() == 2
    large = spark.createDataFrame([("9007199254740993",), ("1e30",), ("NaN",), ("1e3",)], "v string")
    assert [r.v for r in c.coerce_numeric(large, {"v": "long"}).collect()] == [9007199254740993, None, None, 1000]


def test_match_split_and_dates(spark):
    df = spark.createDataFrame([("/users/login/",), ('top "1"',), (None,), ("a;b;;c",)], "p string")
    assert c.match_rows(df, "p", ["/users/(login|register)/"], keep=False).count() == 3
    assert c.match_rows(df, "p", ['"'], keep=False, regex=False).count() == 3
    tokens = [r.p for r in c.split_to_rows(df.where("p like 'a;%'"), "p", ";").collect()]
    assert tokens == ["a", "b", "", "c"]
    d = spark.createDataFrame([("20240229",), ("20241301",)], "d string")
    assert [r.d for r in c.parse_dates(d, {"d": "yyyyMMdd"}).collect()] == [dt.date(2024, 2, 29), None]


def test_round_union_regroup(spark):
    df = spark.createDataFrame([(0.125, "k", 1), (0.135, None, 2), (0.5, "k", 3)], "x double, k string, n long")
    assert [r.x for r in c.round_metrics(df, ["x"], 2).collect()] == [0.12, 0.14, 0.5]
    u = c.union_reports([df.select("k", "n"), df.select("n")])
    assert u.count() == 6 and u.columns == ["k", "n"]
    assert [tuple(r) for r in c.regroup_sum(df, ["k"], ["n"]).collect()] == [("k", 4)]


def test_date_range_with_relative_bounds(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, d), "v1") for d in range(1, 11)], "date date, view_id string")
    got = c.date_range_filter(df, "7daysAgo", "yesterday", "v1", as_of="2024-03-10")
    assert [r.date.day for r in got.orderBy("date").collect()] == [3, 4, 5, 6, 7, 8, 9]
    assert c.resolve_day("today", "2024-03-10") == dt.date(2024, 3, 10)
