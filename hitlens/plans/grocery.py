"""Grocery (fresh) audience reports: new users and pageviews joined to the fresh catalogue.

Product pages join the fresh catalogue by product id, category-search pages
join its categories by code, the food main page takes its main category,
and fresh promotion and product-list pages are kept without ids. New users
come from each user's first hit ever, reduced to one row per user with
partial aggregation before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.functions.text import fit
from hitlens.functions.urls import GROCERY_RULES, is_login_path, page_matches
from hitlens.operators.hits import assign_visits, first_hits
from hitlens.plans.commerce import fresh_catalog, main_categories
from hitlens.session import shared
from hitlens.sources.tables import read_hits, read_table

FOOD_MAIN_PAGE = "food-beverage"
IDS = ["cat_id", "parent_id", "root_id"]
FIRST_HIT_FIELDS = ("hit_type", "page_path", "source", "medium")


def attach_catalog_ids(rows: DataFrame, catalog: DataFrame, mains: DataFrame, food_main: str = FOOD_MAIN_PAGE) -> DataFrame:
    """Give classified grocery rows (page_type, code) their catalogue ids; other rows drop."""
    products = catalog.select(F.col("product_id").alias("_product_id"), *IDS).distinct()
    categories = catalog.select(F.concat(F.lit("category-"), F.col("code")).alias("code"), *IDS).distinct()
    food = mains.where(F.col("code") == food_main).select(
        "code", "cat_id",
        F.lit(None).cast("long").alias("parent_id"), F.lit(None).cast("long").alias("root_id"),
    )
    product_rows = (
        rows.where((F.col("page_type") == "product") & F.col("code").rlike("^[0-9]+$"))
        .join(products, F.col("code").try_cast("long") == F.col("_product_id"))
        .drop("_product_id")
    )
    search_rows = rows.where(F.col("page_type") == "search").join(categories, "code")
    main_rows = rows.where(F.col("page_type") == "main").join(food, "code")
    fresh_rows = rows.where(F.col("page_type").isin("fresh-promotion", "fresh-product-list")).select(
        "*", *[F.lit(None).cast("long").alias(c) for c in IDS]
    )
    return product_rows.unionByName(search_rows).unionByName(main_rows).unionByName(fresh_rows)


def _classified(df: DataFrame, path_col: str) -> DataFrame:
    return df.where(~is_login_path(path_col)).withColumn("m", F.explode(page_matches(path_col, GROCERY_RULES))).select(
        "*", F.col("m.page_type").alias("page_type"), F.col("m.page_key").alias("code")
    ).drop("m")


def fresh_users_by_page(hits, products, categories, category_tree, supply, firsts: DataFrame | None = None) -> DataFrame:
    """Daily new users, pageviews and unique pageviews on grocery pages with catalogue ids.

    `firsts` has each new user's first hit ever; without it, `hits` must hold all history.
    """
    v = assign_visits(hits, visit_fields=(), columns=("hit_type", "page_path"))
    pv = v.where(F.col("hit_type") == "pageview")
    counts = pv.groupBy("date", "page_path").agg(
        F.count(F.lit(1)).alias("page_view"),
        F.count_distinct("user_id", "view_id", "session_index").alias("unique_page_view"),
    )
    firsts = first_hits(hits, FIRST_HIT_FIELDS) if firsts is None else firsts
    firsts = (
        firsts.where(F.col("hit_type") == "pageview")
        .groupBy("date", "page_path")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    paths = counts.join(firsts, ["date", "page_path"], "left").withColumn(
        "new_users", F.coalesce("new_users", F.lit(0))
    )
    rows = shared(_classified(paths, "page_path"))
    catalog = shared(fresh_catalog(products, categories, category_tree, supply))
    joined = attach_catalog_ids(rows, catalog, main_categories(categories, category_tree))
    return joined.groupBy("date", "page_type", "code", *IDS).agg(
        F.sum("page_view").alias("page_view"),
        F.sum("unique_page_view").alias("unique_page_view"),
        F.sum("new_users").alias("new_users"),
    ).select("date", "page_type", "code", "page_view", "unique_page_view", "new_users", *IDS)


def fresh_users_by_source(hits, products, categories, category_tree, supply, firsts: DataFrame | None = None) -> DataFrame:
    """Daily new users by grocery landing page, source and medium, with catalogue ids.

    A user's first hit ever starts a visit, so it is that visit's landing hit.
    `firsts` has each new user's first hit ever; without it, `hits` must hold all history.
    """
    firsts = first_hits(hits, FIRST_HIT_FIELDS) if firsts is None else firsts
    rows = shared(_classified(firsts, "page_path"))
    catalog = shared(fresh_catalog(products, categories, category_tree, supply))
    joined = attach_catalog_ids(rows, catalog, main_categories(categories, category_tree))
    return joined.groupBy(
        "date", "page_type", fit("code", 195).alias("code"), fit("source", 195).alias("source"),
        fit("medium", 45).alias("medium"), *IDS,
    ).agg(F.count_distinct("user_id").alias("new_users")).select(
        "date", "page_type", "code", "source", "medium", "new_users", *IDS
    )


def _catalog(spark: SparkSession, base: str):
    return [read_table(spark, base, t) for t in ("products", "categories", "category_tree", "supply_categories")]


def fresh_users_by_page_job(spark: SparkSession, base: str) -> DataFrame:
    return fresh_users_by_page(read_hits(spark, base), *_catalog(spark, base))


def fresh_users_by_source_job(spark: SparkSession, base: str) -> DataFrame:
    return fresh_users_by_source(read_hits(spark, base), *_catalog(spark, base))
