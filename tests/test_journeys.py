"""Channel credit, page flow and search terms on made-up visits with expected rows, and the sums that must hold."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from hitlens.operators.hits import assign_visits
from hitlens.plans import journeys
from hitlens.sources.tables import read_hits
from tests.rows import hits

BUY = {"hit_type": "event", "product_action": "purchase"}


def test_channels_share_a_purchase(spark):
    made = hits(
        spark,
        {"ts": "02-01 11:20", "source": "too old"},
        {"ts": "02-01 12:01", "source": " ads ", "medium": "cpc"},
        {"ts": "02-20 09:00", "source": "news", "medium": "email"},
        {"ts": "03-02 11:50", "source": "(direct)", "medium": "(none)"},
        {"ts": "03-02 12:00", **BUY, "transaction_id": 7, "revenue": Decimal("60.00")},
        {"ts": "03-02 12:00", **BUY, "transaction_id": 7, "revenue": Decimal("30.00")},
        {"ts": "03-02 12:01", **BUY, "transaction_id": None, "revenue": Decimal("5.00")},
        {"ts": "03-03 12:00", "source": "later"},
        {"ts": "03-02 12:00", "user_id": 2, "source": "other user"},
    )
    found = {r.source: tuple(r)[4:] for r in journeys.channel_attribution(made).collect()}
    third = 1 / 3
    assert {k: tuple(round(float(x), 6) for x in v) for k, v in found.items()} == {
        "ads": (1, 90, 0, 0, round(third, 6), 30), "news": (0, 0, 1, 90, round(third, 6), 30), "(direct)": (0, 0, 0, 0, round(third, 6), 30)}


def test_only_direct_visits_take_the_credit_themselves(spark):
    direct = {"source": "(direct)", "medium": "(none)"}
    made = hits(spark, {"ts": "03-01 10:00", **direct}, {"ts": "03-02 10:00", **direct}, {"ts": "03-02 10:01", **BUY, "transaction_id": 1, "revenue": None})
    assert [tuple(r)[4:] for r in journeys.channel_attribution(made).collect()] == [(1, 0, 1, 0, 1.0, 0.0)]


def test_every_model_credits_all_purchases(spark, medium):
    h = read_hits(spark, medium)
    found = journeys.channel_attribution(h).groupBy().sum().first()
    bought = h.dropDuplicates(["hit_id"]).where("product_action = 'purchase' and transaction_id is not null")
    n, revenue = bought.select("view_id", "transaction_id").distinct().count(), float(bought.agg(F.sum("revenue")).first()[0])
    assert [round(float(x), 4) for x in found] == [n, round(revenue, 4)] * 2 + [n, round(revenue, 4)]


def test_pages_follow_one_another(spark):
    made = hits(
        spark,
        {"ts": "03-01 10:00", "page_path": "/a?x=1"}, {"ts": "03-01 10:00", "page_path": "/a"},
        {"ts": "03-01 10:20", "page_path": "/b", "hit_type": "event"}, {"ts": "03-01 10:44", "page_path": "/b"},
        {"ts": "03-01 12:00", "page_path": "/a"},
        {"ts": "03-01 14:00", "page_path": "/c", "hit_type": "event"},
    )
    found = {(r.from_page, r.to_page): (r.transitions, r.visits, r.share) for r in journeys.page_flow(made).collect()}
    assert found == {(None, "/a"): (2, 2, 1.0), ("/a", "/a"): (1, 1, 1 / 3), ("/a", "/b"): (1, 1, 1 / 3), ("/a", None): (1, 1, 1 / 3), ("/b", None): (1, 1, 1.0)}


def test_transitions_into_and_out_of_a_page_equal_its_views(spark, medium):
    flow = journeys.page_flow(read_hits(spark, medium)).cache()
    views = assign_visits(read_hits(spark, medium)).where("hit_type = 'pageview'").groupBy("view_id", F.substring_index("page_path", "?", 1).alias("page")).count()
    counted = {(r.view_id, r.page): r["count"] for r in views.collect()}
    for side in ("from_page", "to_page"):
        assert {(r[0], r[1]): r[2] for r in flow.where(F.col(side).isNotNull()).groupBy("view_id", side).agg(F.sum("transitions")).collect()} == counted


def test_spellings_of_a_term_meet(spark):
    made = hits(
        spark,
        {"ts": "03-01 10:00", "search_term": " Café  Noir"},
        {"ts": "03-01 10:01", "search_term": "café noir"},
        {"ts": "03-01 10:02", "search_term": " 　 "},
        {"ts": "03-01 10:03", "search_term": "tea"},
        {"ts": "03-01 10:04", **BUY},
        {"ts": "03-01 10:05", "search_term": "milk"},
        {"ts": "03-01 10:00", "user_id": 2, "search_term": "CAFÉ NOIR"},
    )
    found = {r.term: tuple(r)[2:] for r in journeys.search_term_performance(made).collect()}
    assert found == {"café noir": (3, 2, 2, 1, 1, 1), "tea": (1, 1, 1, 0, 1, 1), "milk": (1, 1, 1, 1, 0, 0)}


def test_white_space_around_terms_changes_nothing(spark, small):
    h = read_hits(spark, small)
    wide = h.withColumn("search_term", F.concat(F.lit("\t "), F.regexp_replace("search_term", " ", "   "), F.lit("\n")))
    assert sorted(journeys.search_term_performance(h).collect()) == sorted(journeys.search_term_performance(wide).collect())
