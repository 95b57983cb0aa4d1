"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema means no inference pass over the files and a
clear error if a landed file drifts from the schema its table declares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "hits": (
        "hit_id long, ts timestamp, user_id long, view_id string, hit_type string, "
        "device_category string, os string, source string, medium string, campaign string, "
        "keyword string, ad_content string, goal_id int, page_path string, content_group string, "
        "event_category string, event_action string, event_label string, promo_id string, "
        "promo_name string, promo_creative string, promo_position string, promo_action string, "
        "list_name string, product_id long, product_action string, transaction_id long, "
        "revenue decimal(18,2), search_term string, cart_payload string, loaded_at timestamp"
    ),
    "report_pages": (
        "page_id long, view_id string, report string, report_date string, start_index int, "
        "page_size int, fetched_at timestamp, body string"
    ),
    "app_deliverables": (
        "app_token string, environment string, date date, tracker_token string, network string, "
        "campaign string, adgroup string, creative string, region string, os_name string, "
        "clicks long, installs long, sessions long"
    ),
    "app_revenue_events": (
        "app_token string, environment string, date date, tracker_token string, network string, "
        "campaign string, adgroup string, creative string, region string, os_name string, "
        "revenue_events long, revenue double"
    ),
    "campaigns": "id long, name string, subject string, created timestamp, status int",
    "campaign_summaries": (
        "campaign_id long, fetched_at timestamp, sent string, opened string, "
        "unique_clicks string, unsubscribe string"
    ),
    "products": "id long, category_id long, title string, variant_ids array<long>",
    "categories": "id long, code string, supply_category_id long",
    "category_tree": "category_id long, parent_id long, root_id long, main int",
    "supply_categories": "id long, title_en string, parent_id long, root_id long",
    "shop_orders": (
        "id long, user_id long, status string, source string, created_at timestamp, "
        "warehouse_id long, payments array<struct<status: string, created_at: timestamp>>"
    ),
    "shop_carts": (
        "id long, user_id long, status string, source string, created_at timestamp, "
        "variant_ids array<long>, "
        "shipments array<struct<warehouse_id: long, active: int, created_at: timestamp>>, "
        "user_city_ids array<long>"
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from `base` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_hits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "hits")
