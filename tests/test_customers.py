"""Retention, profiles, segments, carts, categories and the marketing overview on made-up rows, and the sums that must hold."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from hitlens.plans import assortment, customers, marketing
from hitlens.plans.dashboards import daily_site_summary
from hitlens.sources.tables import read_hits, read_table
from tests.rows import at, hits, table

BUY = {"hit_type": "event", "product_action": "purchase"}


def test_weeks_without_returning_users_have_rows(spark):
    made = hits(
        spark,
        {"ts": "03-04 10:00"}, {"ts": "03-10 23:59", **BUY, "revenue": Decimal("2.50")},
        {"ts": "03-18 10:00", **BUY, "revenue": Decimal("1.00")}, {"ts": "03-05 10:00", "user_id": 2}, {"ts": "03-12 10:00", "user_id": 3},
    )
    found = [tuple(r)[1:] for r in customers.retention_cohorts(made).orderBy("cohort_week", "week_number").collect()]
    first, second = dt.date(2024, 3, 4), dt.date(2024, 3, 11)
    assert found == [
        (first, 0, 2, 2, 1.0, Decimal("2.50")), (first, 1, 2, 0, 0.0, 0), (first, 2, 2, 1, 0.5, Decimal("1.00")),
        (second, 0, 1, 1, 1.0, 0), (second, 1, 1, 0, 0.0, 0)]


def test_cohorts_hold_every_user_and_all_revenue(spark, medium):
    h = read_hits(spark, medium)
    found = customers.retention_cohorts(h).cache()
    assert found.where("week_number = 0 and active_users != cohort_users").count() == 0
    assert found.where("week_number = 0").agg(F.sum("cohort_users")).first()[0] == h.select("view_id", "user_id").distinct().count()
    assert found.agg(F.sum("revenue")).first()[0] == h.dropDuplicates(["hit_id"]).where("product_action = 'purchase'").agg(F.sum("revenue")).first()[0]


def order(k, user, time, status="paid"):
    return {"id": k, "user_id": user, "status": status, "created_at": at(time), "payments": []}


def cart(k, user, time, *variants):
    return {"id": k, "user_id": user, "status": "open", "created_at": at(time), "variant_ids": list(variants), "shipments": [], "user_city_ids": []}


def test_customers_known_to_one_table_only(spark):
    site = hits(spark, {"ts": "03-01 10:00", "source": " ads "}, {"ts": "03-01 12:00", **BUY, "revenue": None}, {"ts": "03-01 12:00", "view_id": "w"})
    orders = table(spark, "shop_orders", [order(1, 2, "03-05 10:00", "canceled"), order(2, 2, "03-04 10:00", "Canceled")])
    carts = table(spark, "shop_carts", [cart(1, 3, "03-06 10:00")])
    found = {r.user_id: tuple(r)[1:] for r in customers.customer_profiles(site, orders, carts).withColumn(
        "last_order", F.unix_seconds("last_order")).withColumn("last_activity", F.unix_seconds("last_activity")).collect()}
    time = {k: int(at(k).timestamp()) for k in ("03-01 12:00", "03-04 10:00", "03-05 10:00", "03-06 10:00")}
    assert found == {
        1: (dt.date(2024, 3, 1), "ads", "m", 3, 0, 0, None, 0, time["03-01 12:00"]),
        2: (None, None, None, 0, 0, 1, time["03-04 10:00"], 0, time["03-05 10:00"]),
        3: (None, None, None, 0, 0, 0, None, 1, time["03-06 10:00"])}


def test_equal_customers_score_equally(spark):
    orders = table(spark, "shop_orders", [order(k, user, f"03-0{day} 10:00") for k, (user, day) in enumerate([(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (5, 5), (6, 5)])])
    site = hits(spark, {"ts": "03-01 10:00", **BUY, "revenue": Decimal("9.00"), "user_id": 1}, {"ts": "03-01 10:00", "user_id": 2})
    found = {r.user_id: r.segment for r in customers.customer_segments(site, orders).collect()}
    assert found == {1: "115", 2: "111", 3: "211", 4: "311", 5: "451", 6: "411"}


def test_orders_go_to_the_latest_cart(spark):
    carts = table(spark, "shop_carts", [
        cart(1, 1, "03-01 10:00", 5, 5, None), cart(2, 1, "03-01 10:00", 5), cart(3, 1, "03-03 10:00"), cart(4, 1, "03-05 10:00", 6), cart(5, 2, "03-05 10:00", 6), cart(6, 2, "03-06 10:00", 6)])
    orders = table(spark, "shop_orders", [
        order(1, 1, "02-01 10:00"), order(2, 1, "03-01 10:00"), order(3, 1, "03-02 10:00"), order(4, 1, "03-04 10:00", "canceled"), order(5, 3, "03-04 10:00")])
    found = {r.cart_id: (r.items, r.orders, r.first_order_id, r.outcome) for r in customers.cart_outcomes(carts, orders).collect()}
    assert found == {
        1: (2, 0, None, "replaced"), 2: (1, 2, 2, "ordered"), 3: (0, 0, None, "empty"), 4: (1, 0, None, "abandoned"), 5: (1, 0, None, "replaced"), 6: (1, 0, None, "abandoned")}


def test_categories_include_those_below_them(spark):
    """Made-up tree: 3 is below 2, 2 below 1; 4 and 5 form a loop, and 6 has a parent that is missing."""
    categories = table(spark, "categories", [{"id": k, "code": f"c{k}"} for k in range(1, 7)])
    tree = table(spark, "category_tree", [{"category_id": a, "parent_id": b, "root_id": 1, "main": 1} for a, b in [(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 99)]]
                 + [{"category_id": 3, "parent_id": 6, "root_id": 6, "main": 0}])
    products = table(spark, "products", [{"id": 10 + k, "category_id": k, "title": "", "variant_ids": []} for k in range(1, 7)])
    made = hits(
        spark,
        {"ts": "03-01 10:00", "page_path": "/product/dkp-013/x/"}, {"ts": "03-01 10:01", "page_path": "/product/dkp-12/"}, {"ts": "03-01 10:01", "page_path": "/compare/dkp-12/"},
        {"ts": "03-01 10:02", **BUY, "product_id": 13, "transaction_id": 1, "revenue": Decimal("4.00")},
        {"ts": "03-01 10:02", **BUY, "product_id": 12, "transaction_id": 1, "revenue": Decimal("2.00")},
        {"ts": "03-01 10:03", "hit_type": "event", "product_action": "click", "product_id": 14}, {"ts": "03-01 10:03", "hit_type": "event", "product_action": "add", "product_id": 77},
    )
    found = {r.category_id: tuple(r)[2:] for r in assortment.category_performance(made, products, categories, tree).collect()}
    assert found == {
        1: (3, 2, 0, 0, 1, 1, 6), 2: (2, 2, 0, 0, 1, 1, 6), 3: (1, 1, 0, 0, 1, 1, 4), 4: (2, 0, 1, 0, 0, 0, 0), 5: (2, 0, 1, 0, 0, 0, 0), 6: (1, 0, 0, 0, 0, 0, 0)}


def test_no_category_exceeds_its_parent(spark, medium):
    found = {r.category_id: tuple(r)[2:] for r in assortment.category_performance_job(spark, medium).collect()}
    tree = read_table(spark, medium, "category_tree").where("main = 1 and parent_id is not null").collect()
    assert tree and all(a <= b for r in tree if r.parent_id in found for a, b in zip(found[r.category_id], found[r.parent_id]))


def test_marketing_columns_add_up_to_their_sources(spark, medium):
    found = marketing.marketing_daily_job(spark, medium).cache()
    site, apps = daily_site_summary(read_hits(spark, medium)), marketing.app_attribution_job(spark, medium).where("environment = 'live'")
    total = found.groupBy().sum().first()
    assert (total["sum(web_visits)"], total["sum(web_revenue)"]) == tuple(site.agg(F.sum("sessions"), F.sum("revenue")).first())
    assert (total["sum(app_installs)"], total["sum(app_revenue)"]) == tuple(apps.agg(F.sum("installs"), F.sum("revenue")).first())
    days = [r.date for r in found.select("date").orderBy("date").collect()]
    assert len(days) == (days[-1] - days[0]).days + 1
