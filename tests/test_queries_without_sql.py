"""Queries without reference SQL, checked against brute force, laws, or hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hitlens.functions.jalali import jalali_parts
from hitlens.operators.hits import first_hits, sessionize
from hitlens.operators.paging import ordered_page
from hitlens.plans import approx, carts, commerce, dashboards, engagement, marketing, users
from hitlens.plans.acquisition import sampled_acquisition_report, traffic_acquisition
from hitlens.sources.tables import SCHEMAS, read_hits, read_table
from tests.rows import hits


def test_approximate_counts_within_bounds(spark, medium):
    hits = read_hits(spark, medium)
    exact = users.active_users_web(hits).select("view_id", "date", "category", "dailyUsers")
    j = approx.approx_daily_users(hits).join(exact, ["view_id", "date", "category"], "full").toPandas()
    assert j.approx_users.notna().all() and j.dailyUsers.notna().all()
    assert (j[j.dailyUsers <= 100].approx_users == j[j.dailyUsers <= 100].dailyUsers).all()
    assert ((j.approx_users - j.dailyUsers).abs() <= 0.05 * j.dailyUsers).all()
    r = approx.approx_rolling_users(hits).join(users.rolling_users(hits), ["view_id", "date"], "full").toPandas()
    assert r.approx_users.notna().all() and r.users.notna().all()
    assert ((r.approx_users - r.users).abs() <= 0.05 * r.users).all()
    assert (r[r.users <= 100].approx_users == r[r.users <= 100].users).all()


def test_sampled_report_keys_and_scale(spark, medium):
    hits = read_hits(spark, medium)
    keys = ["date", "view", "deviceCategory", "OS", "source", "medium", "campaign", "keyword", "adContent"]
    sampled = sampled_acquisition_report(hits)
    exact = traffic_acquisition(hits)
    assert sampled.join(exact, keys, "left_anti").count() == 0
    s = sampled.agg(F.sum("sessions")).first()[0]
    e = exact.agg(F.sum("sessions")).first()[0]
    assert abs(s - e) <= 0.15 * e
    assert sampled.where(F.col("sessions") % 10 != 0).count() == 0


def test_new_vs_returning_brute_force(spark, odd):
    hits = read_hits(spark, odd)
    s = sessionize(hits).toPandas()
    first = first_hits(hits).toPandas().set_index("user_id")["date"]
    s["user_type"] = ["new" if first[u] == d else "returning" for u, d in zip(s.user_id, s.date)]
    exp = s.groupby(["view_id", "date", "user_type"]).agg(
        users=("user_id", "nunique"), sessions=("session_index", lambda x: len(set(zip(s.loc[x.index, "user_id"], x)))))
    got = users.new_vs_returning(hits).toPandas().set_index(["view_id", "date", "user_type"]).sort_index()
    assert len(got) == len(exp)
    for key, row in exp.iterrows():
        assert tuple(got.loc[key, ["users", "sessions"]]) == (row.users, row.sessions)


def test_campaigns_by_jalali_month_brute_force(spark, odd):
    report = marketing.email_campaigns(
        read_table(spark, odd, "campaigns"), read_table(spark, odd, "campaign_summaries"), with_load_time=False
    )
    rows = report.withColumn("j", jalali_parts("Date")).select("j.year", "j.month", "Sent", "Opened").toPandas()
    got = marketing.campaigns_by_jalali_month(report).toPandas().set_index(["jalali_year", "jalali_month"])
    for (y, m), g in rows.groupby(["year", "month"]):
        row = got.loc[(y, m)]
        assert row.campaigns == len(g)
        assert row.sent == int(g.Sent.fillna(0).sum()) and row.opened == int(g.Opened.fillna(0).sum())
        if row.sent:
            assert abs(row.open_rate - row.opened / row.sent) < 1e-12
    assert len(got) == rows.groupby(["year", "month"]).ngroups


def test_cleaning_twice_changes_nothing(spark, odd):
    once = dashboards.clean_hits(read_hits(spark, odd))
    twice = once.select("hit_id", *[dashboards.clean_text(c, w).alias(c) for c, w in dashboards.CLEAN_WIDTHS.items()])
    assert once.exceptAll(twice).count() == 0 and once.count() == twice.count()
    assert once.where(F.col("source").isin("(not set)", "(not provided)", "")).count() == 0


def test_cart_payloads_on_made_up_rows(spark):
    # made-up add-to-cart payloads covering JSON, the older delimited form and broken text
    payloads = [
        (1, '{"page-path": "https://www.shop.example/product/dkp-77/x/", '
            '"referrer-path": "https://www.google.com/search?q=tea", "user-id": 5, "cart-id": "", "variant-id": 0}'),
        (2, '{bad'),
        (3, "https://www.shop.example/product/dkp-9/a/;https://www.shop.example/main/food/;null;44;55"),
        (4, '{"page-path": "https://m.shop.example/?ref=nav_logo", "referrer-path": "https://other.example/click/12/x", '
            '"user-id": "7", "cart-id": 8, "variant-id": "9"}'),
    ]
    ts = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(i, ts, 1, "v", "event") + (None,) * 24 + (p, ts) for i, p in payloads]
    hits = spark.createDataFrame(rows, SCHEMAS["hits"])
    e = {r.hit_id: r for r in carts.expand_cart_payload(hits).collect()}
    assert set(e) == {1, 4}
    assert (e[1].user_id, e[1].cart_id, e[1].variant_id) == (5, None, None)
    assert (e[4].user_id, e[4].cart_id, e[4].variant_id) == (7, 8, 9)
    ref = {r.hit_id: (r.referrer_type, r.referrer_key) for r in carts.classify_referrers(hits).collect()}
    assert ref == {1: ("outsource", "google"), 3: ("main", "food"), 4: ("ad network", "12")}
    d = carts.parse_delimited_cart_events(hits).collect()
    assert [(r.pagepath, r.referrer, r.userID, r.variantID, r.cartID) for r in d] == [("dkp-9", "food", None, "44", "55")]
    paths = {(r.pageType, r.pagePath) for r in carts.add_to_cart_paths(hits).collect()}
    assert paths == {("product", "77"), ("product", "9"), ("mobile-homepage", "/")}


def test_pages_cover_every_row_once(spark, medium):
    rc = commerce.returning_customers(read_table(spark, medium, "shop_orders"))
    whole = [tuple(r) for r in rc.orderBy("user_id").collect()]
    pages = []
    for offset in range(0, len(whole) + 40, 40):
        pages += [tuple(r) for r in ordered_page(rc, ["user_id"], 40, offset).collect()]
    assert pages == whole


def test_pages_ordered_by_text_and_date(spark):
    day = dt.date(2024, 3, 1)
    rows = [("b", day, 1), ("a", day, 2), (None, day, 3), ("a", None, 4), ("a", day + dt.timedelta(1), 5)]
    df = spark.createDataFrame(rows, "name string, day date, id long")
    pages = [[r.id for r in ordered_page(df, ["name", "day"], 2, offset).collect()] for offset in (0, 2, 4, 6)]
    assert pages == [[3, 4], [2, 5], [1], []]


def test_list_pageviews_count_views_of_the_visit(spark):
    # made-up hits: one visit views page /a twice and uses a list there; another visit only views it
    ts = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    names = spark.createDataFrame([], SCHEMAS["hits"]).columns
    made = [(1, 1, "pageview", None), (2, 1, "pageview", None), (3, 1, "event", "HOME_top"), (4, 1, "event", "HOME_top"), (5, 2, "pageview", None)]
    rows = [
        tuple({"hit_id": i, "ts": ts, "user_id": u, "view_id": "v", "hit_type": kind, "list_name": name, "page_path": "/a"}.get(c) for c in names)
        for i, u, kind, name in made
    ]
    got = engagement.carousel_pageviews(spark.createDataFrame(rows, SCHEMAS["hits"])).collect()
    assert [(r.productListName, r.pagepath, r.pageviews) for r in got] == [("HOME_top", "/a", 2)]


def test_orders_by_ids_with_repeats_and_unknown_ids(spark, medium):
    orders = read_table(spark, medium, "shop_orders")
    some = [r.id for r in orders.limit(3).collect()]
    ids = spark.createDataFrame([(i,) for i in some + some + [-5]], "id long")
    got = commerce.orders_by_ids(orders, ids)
    assert sorted(r.id for r in got.collect()) == sorted(some)


def test_cleaning_hits_twice_changes_nothing(spark):
    """A made-up placeholder far before other text becomes a placeholder only by the cut."""
    made = hits(spark, {"ts": "03-01 10:00", "source": "(not set)" + " " * 85 + "x", "medium": "\u3000cpc "})
    assert [(r.source, r.medium) for r in dashboards.clean_hits(made).collect()] == [(None, "cpc")]
