"""URL rules on hand-written paths and URLs."""

from __future__ import annotations

from pyspark.sql import functions as F

from hitlens.functions.urls import PAGE_RULES, is_login_path, page_matches, query_params, referrer_section, url_section


def classify(spark, path):
    df = spark.createDataFrame([(path,)], "p string")
    rows = (
        df.where(~is_login_path("p"))
        .select(F.explode(page_matches("p", PAGE_RULES)).alias("m"))
        .select("m.page_type", "m.page_key")
        .collect()
    )
    return sorted((r[0], r[1]) for r in rows)


def test_page_rules(spark):
    assert classify(spark, "/search/category-milk/?page=2") == [("search", "category-milk")]
    assert classify(spark, "/search/?q=tea") == [("search", "search")]
    assert classify(spark, "/search?q=tea") == []
    assert classify(spark, "/product/dkp-123/tea") == [("product", "123")]
    assert classify(spark, "/compare/dkp-1/dkp-2") == [("product", "compare")]
    assert classify(spark, "/product/dkp-x") == [("product", "")]
    assert classify(spark, "/product-list/plp_7/?fresh=1") == [("fresh-product-list", "plp_7")]
    assert classify(spark, "/brand/acme?sort=4") == [("brand", "acme")]
    assert classify(spark, "/brand/acme/search/") == [("brand", "acme"), ("search", "search")]
    assert classify(spark, "/users/login/?back=/cart/") == []
    assert classify(spark, "/") == [("home-page", "/")]
    assert classify(spark, "/?ref=nav_logo") == [("home-page", "dk-logo")]
    assert classify(spark, "/checkout/done") == [("thankyou page", "thankyou page")]


def test_query_params_keep_repeats_and_bare_tokens(spark):
    df = spark.createDataFrame([("/search/?q=tea&b=1&b=2&x=&flag&r=a=b",)], "p string")
    rows = df.select(F.explode(query_params("p")).alias("t")).select("t.filter", "t.value").collect()
    kept = [(r[0], r[1]) for r in rows if r[0] != "q" and (r[1] is None or r[1] != "")]
    assert kept == [("b", "1"), ("b", "2"), ("flag", None), ("r", "a=b")]


def test_sections(spark):
    df = spark.createDataFrame(
        [
            ("https://shop.example.com/main/food/",),
            ("https://shop.example.com/?ref=x",),
            ("https://shop.example.com/search/?q=a%20b+c",),
            ("https://shop.example.com/cart/",),
            ("https://shop.example.com/brand/x%zz/",),
        ],
        "u string",
    )
    rows = df.select(referrer_section("u"), url_section("u")).collect()
    assert rows[0][0] == "food"
    assert rows[1][0] == "homepage"
    assert rows[2][1] == "search"
    assert rows[3][1] == "cart"
    assert rows[4][1] == "x%zz"
