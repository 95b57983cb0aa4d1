"""Hand-made rows for cart payload forms, referrer hosts, sums, and daily loads that read only their days."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from hitlens.functions.jalali import parse_jalali
from hitlens.operators.report import ReportSpec, run_report
from hitlens.plans import carts, daily
from hitlens.plans.dashboards import clean_text
from hitlens.plans.engagement import banner_performance, faq_pageviews, trend_lists
from hitlens.plans.marketing import app_attribution
from hitlens.sources.tables import SCHEMAS, read_hits
from tests.compare import differences
from tests.test_marketing import KEY

PAGE = "https://www.shop.example/product/dkp-12/"


def hits(spark, rows):
    base = {"ts": dt.datetime(2024, 3, 1, 12), "user_id": 1, "view_id": "web", "hit_type": "event"}
    names = [f.name for f in spark.createDataFrame([], SCHEMAS["hits"]).schema]
    full = [{"hit_id": i, **base, **r} for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], SCHEMAS["hits"])


def test_referrers_of_both_payload_forms(spark):
    referrers = ["https://www.google.com/", "https://news.example.net/", "https://news.example.net/main/food", "https://m.shop.example/",
                 "https://www.shop.example/main/food-beverage/"]
    rows = [{"cart_payload": json.dumps({"page-path": PAGE, "referrer-path": r, "user-id": 5, "variant-id": 7})} for r in referrers]
    rows += [{"cart_payload": f"{PAGE};{r};5;7"} for r in referrers] + [{"cart_payload": "{broken"}, {"cart_payload": "a;b"}]
    found = [(r["referrer_type"], r["referrer_key"]) for r in carts.classify_referrers(hits(spark, rows)).orderBy("hit_id").collect()]
    assert found[:4] == [("outsource", "google"), ("other", None), ("other", None), ("mobile-homepage", "/")]
    assert found[4][0] not in ("other", None) and found[5:] == found[:5]
    paths = carts.add_to_cart_paths(hits(spark, rows)).collect()
    assert len(paths) == 10 and {(r["userID"], r["variantID"], r["cartID"]) for r in paths} == {(5, 7, None)}


def test_ten_small_revenues_are_one(spark):
    key = ("app", "live", dt.date(2024, 1, 1), "t", None, "c", "g", "cr", "r")
    events = spark.createDataFrame([(*key, "ios", k, 0.1) for k in range(10)], KEY + ", revenue_events long, revenue double")
    none = spark.createDataFrame([], KEY + ", clicks long, installs long, sessions long")
    assert [r["revenue"] for r in app_attribution(none, events).collect()] == [1]


def test_purchases_without_ids_count(spark):
    rows = [{"product_action": "purchase", "list_name": "trend_a"}, {"product_action": "purchase", "list_name": "trend_a", "product_id": 3}]
    assert [r["unique_purchase"] for r in trend_lists(hits(spark, rows)).collect()] == [2]
    assert [r["unique_purchase"] for r in trend_lists(hits(spark, rows[:1])).collect()] == [1]


def test_an_order_paid_in_two_visits_is_one_order(spark):
    rows = []
    for hour in (9, 15):
        rows.append({"ts": dt.datetime(2024, 3, 1, hour), "promo_id": "p", "promo_action": "click"})
        rows.append({"ts": dt.datetime(2024, 3, 1, hour, 5), "product_action": "purchase", "transaction_id": 1, "revenue": Decimal(5)})
    rows.append({"ts": dt.datetime(2024, 3, 1, 15, 6), "product_action": "purchase", "transaction_id": 2, "revenue": Decimal(1)})
    assert [(r["clicks"], r["orders"], r["GMV"]) for r in banner_performance(hits(spark, rows)).collect()] == [(2, 2, 11.0)]


def test_report_metrics_of_searches_and_purchases(spark):
    rows = [{"ts": dt.datetime(2024, 3, 1, 12, k), "hit_type": "pageview", "search_term": term} for k, term in enumerate(["tea", "green tea", "green tea"])]
    rows += [{"ts": dt.datetime(2024, 3, 1, 9, k), "product_action": "purchase", "transaction_id": 1, "product_id": k, "revenue": Decimal(3)} for k in (1, 2)]
    rows.append({"ts": dt.datetime(2024, 3, 2), "hit_type": "pageview", "search_term": "next day"})
    metrics = ("searchExits", "searchRefinements", "searchResultViews", "productRevenuePerPurchase")
    found = run_report(hits(spark, rows), ReportSpec("web", ("date",), metrics, "2024-03-01", "2024-03-01")).collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 3, 1), 1, 1, 3, 3.0)]


def test_cleaning_twice_changes_nothing(spark):
    df = spark.createDataFrame([(" abc def ",), ("abcd  efg",), ("(not set)",)], "t string").select(clean_text("t", 5).alias("t"))
    assert [r["t"] for r in df.collect()] == [r["t"] for r in df.select(clean_text("t", 5).alias("t")).collect()] == ["abc d", "abcd", None]


def test_years_as_far_as_dates_reach(spark):
    # a Jalali year is a little shorter than a Gregorian one, by 151 days after two million years
    df = spark.createDataFrame([("2000000/1/1",), ("9000000/1/1",), ("99999999999/1/1",), ("1403/1/1",)], "t string")
    found = df.select(F.year(parse_jalali("t")).alias("y")).collect()
    assert [r["y"] for r in found] == [2000620, None, None, 2024]


def test_report_load_reads_only_its_days(spark, small, scratch):
    source = read_hits(spark, small)
    seen = []

    def report(days_hits):
        seen.append(days_hits.agg(F.min("ts"), F.max("ts")).first())
        return faq_pageviews(days_hits)

    path, audit = f"{scratch}/faq", f"{scratch}/audit"
    daily.append_report(spark, source, report, path, audit, "2024-02-20", "2024-02-10", "faq")
    daily.append_report(spark, source, report, path, audit, "2024-03-01", "2024-02-10", "faq")
    last = spark.read.parquet(path).where(F.col("date") <= "2024-02-18").agg(F.max("date")).first()[0]
    assert seen[1][0].date() >= last and seen[1][1].date() <= dt.date(2024, 2, 28)
    expected = faq_pageviews(source).where(F.col("date") <= "2024-02-28").toPandas()
    assert differences(spark.read.parquet(path).select("date", *[c for c in expected.columns if c != "date"]).select(*expected.columns), expected) == ""
    plan = daily.hits_of_days(source, dt.date(2024, 2, 1), dt.date(2024, 2, 2))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts" in plan and "LessThan(ts" in plan
