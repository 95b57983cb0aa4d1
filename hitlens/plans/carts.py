"""Add-to-cart payloads: JSON and older ';'-delimited forms, page sections and referrer classes.

Payload fields are parsed with built-in JSON and string functions, and URL
classification uses the same rule tables as page traffic, applied to full
URLs. The site's host is not a constant: a home page is any URL with nothing
(or only the logo-link query) after its host, and an ad-network click is a
'/click/<id>' URL on another host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.functions.text import fit, strip, utc_date
from hitlens.functions.urls import (
    BRAND, CART, LANDING_PAGE, LANDINGS, MAIN, PRODUCT, PRODUCT_LIST, PROMOTION, SEARCH,
    PageRule, is_login_path, page_matches, referrer_section, url_section,
)
from hitlens.operators.hits import dedupe_hits
from hitlens.sources.tables import read_hits

PAYLOAD_SCHEMA = (
    "`page-path` string, `referrer-path` string, `user-id` string, `cart-id` string, `variant-id` string"
)
# Page rules for full page URLs of add-to-cart payloads; profile pages keep their next segment.
CART_PAGE_RULES = (
    SEARCH, PROMOTION, PRODUCT_LIST, CART, BRAND, PRODUCT, LANDING_PAGE, LANDINGS, MAIN,
    PageRule("/profile/", "profile"),
)
# Search engines whose referrers count as outside traffic, by URL prefix.
SEARCH_ENGINES = (("https://www.google.", "google"), ("https://www.bing.", "bing"))
AD_NETWORK_TYPE = "ad network"
URL_WIDTH = 145


def payloads(hits: DataFrame) -> DataFrame:
    """Deduplicated hits that carry an add-to-cart payload, with their UTC date."""
    return (
        dedupe_hits(hits)
        .where(F.col("cart_payload").isNotNull())
        .select("hit_id", utc_date("ts").alias("date"), F.col("cart_payload").alias("payload"))
    )


def is_json_object(c: Column) -> Column:
    return F.try_parse_json(c).isNotNull() & strip(c).startswith("{")


def json_payload(c: Column) -> Column:
    return F.when(is_json_object(c), F.from_json(c, PAYLOAD_SCHEMA))


def delimited_fields(c: Column) -> Column:
    """Fields of the older payload form; NULL for payloads beginning with '{'."""
    return F.when(~c.startswith("{"), F.split(c, ";"))


def cart_event(c: Column) -> Column:
    """A payload of either form as the struct of PAYLOAD_SCHEMA; NULL if it is neither."""
    d = delimited_fields(c)
    names = {"page-path": 0, "referrer-path": 1, "user-id": 2, "cart-id": 4, "variant-id": 3}
    older = F.struct(*(F.get(d, k).alias(name) for name, k in names.items()))
    return F.coalesce(json_payload(c), F.when(d.isNotNull() & (F.size(d) >= 4), older))


def payload_id(c: Column) -> Column:
    """A whole number other than 0, else NULL."""
    t = strip(c)
    n = F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("long"))
    return F.when(n != 0, n)


def expand_cart_payload(hits: DataFrame) -> DataFrame:
    """JSON payloads as page, referrer, user, cart and variant columns; other payloads drop."""
    p = payloads(hits).withColumn("j", json_payload(F.col("payload"))).where(F.col("j").isNotNull())
    return p.select(
        "hit_id", "date",
        F.col("j.page-path").alias("page_path"),
        F.col("j.referrer-path").alias("referrer_path"),
        payload_id(F.col("j.user-id")).alias("user_id"),
        payload_id(F.col("j.cart-id")).alias("cart_id"),
        payload_id(F.col("j.variant-id")).alias("variant_id"),
    )


def _payload_urls(hits: DataFrame) -> DataFrame:
    p = payloads(hits).select(
        "hit_id", json_payload(F.col("payload")).alias("j"), delimited_fields(F.col("payload")).alias("d")
    )
    return p.select(
        "hit_id",
        F.coalesce(F.col("j.page-path"), F.get("d", 0)).alias("url"),
        F.coalesce(F.col("j.referrer-path"), F.get("d", 1)).alias("referrer"),
    )


def summarize_urls(hits: DataFrame) -> DataFrame:
    """Section key of each payload's page URL."""
    u = _payload_urls(hits).where(F.col("url").isNotNull())
    return u.select("hit_id", "url", url_section("url").alias("section"))


def referrer_sections(hits: DataFrame) -> DataFrame:
    """Section, category or 'homepage' of each payload's referrer URL."""
    u = _payload_urls(hits).where(F.col("referrer").isNotNull())
    return u.select("hit_id", "referrer", referrer_section("referrer").alias("section"))


def parse_delimited_cart_events(hits: DataFrame, pattern: str = "/dkp-", page_type: str = "product") -> DataFrame:
    """Older ';'-delimited payloads whose page contains `pattern`, as sections and ids, counted per day."""
    p = payloads(hits).withColumn("f", delimited_fields(F.col("payload")))
    p = p.where(F.col("f").isNotNull() & (F.size("f") >= 4) & F.get("f", 0).contains(pattern))
    g = p.groupBy("date", "payload").agg(F.count(F.lit(1)).alias("hits"))
    f = F.split("payload", ";")
    user = F.get(f, 2)
    return g.select(
        "date", "hits",
        url_section(F.get(f, 0)).alias("pagepath"),
        referrer_section(F.get(f, 1)).alias("referrer"),
        F.when(user != "null", user).alias("userID"),
        F.get(f, 3).alias("variantID"),
        F.get(f, 4).alias("cartID"),
        F.lit(page_type).alias("pageview_type"),
    )


def _after_host(url: Column) -> Column:
    return F.coalesce(F.get(F.split(url, "/", 4), 3), F.lit(""))


def _host(url: Column) -> Column:
    return F.coalesce(F.get(F.split(url, "/", 4), 2), F.lit(""))


def _site(host: Column) -> Column:
    """A host without the labels of its www and mobile editions."""
    return F.regexp_replace(host, r"^(www|m|mobile)\.", "")


def home_kind(url: Column) -> Column:
    """'homepage' or 'mobile-homepage' for a site root URL (optionally with the logo query), else NULL."""
    rest = _after_host(url)
    is_root = url.startswith("http") & ((rest == "") | (rest == "?ref=nav_logo"))
    mobile = _host(url).startswith("m.") | _host(url).startswith("mobile.")
    return F.when(is_root, F.when(mobile, F.lit("mobile-homepage")).otherwise(F.lit("homepage")))


def ad_click_id(url: Column, site_host: Column) -> Column:
    """Id after 'click/' on a host other than the site's, else NULL."""
    rest = _after_host(url)
    return F.when(
        (_host(url) != site_host) & rest.startswith("click/"), F.regexp_extract(rest, r"^click/([^/?]*)", 1)
    )


def classify_referrer(ref: Column, site_host: Column) -> tuple[Column, Column]:
    """(referrer type, referrer key): first matching site page rule, ad click, home page, search engine, other.

    Page rules and the home page hold on the site's own host only.
    """
    own = _site(_host(ref)) == _site(site_host)
    site = F.get(page_matches(ref, CART_PAGE_RULES), 0)
    site_ok = own & site.isNotNull() & ~is_login_path(ref)
    click = ad_click_id(ref, site_host)
    home = F.when(own, home_kind(ref))
    engine_type = F.lit(None).cast("string")
    engine_key = F.lit(None).cast("string")
    for prefix, name in reversed(SEARCH_ENGINES):
        engine_key = F.when(ref.startswith(prefix), F.lit(name)).otherwise(engine_key)
    engine_type = F.when(engine_key.isNotNull(), F.lit("outsource"))
    rtype = (
        F.when(site_ok, site["page_type"])
        .when(click.isNotNull(), F.lit(AD_NETWORK_TYPE))
        .when(home.isNotNull(), home)
        .when(engine_type.isNotNull(), engine_type)
        .otherwise(F.lit("other"))
    )
    rkey = (
        F.when(site_ok, site["page_key"])
        .when(click.isNotNull(), click)
        .when(home.isNotNull(), F.lit("/"))
        .when(engine_key.isNotNull(), engine_key)
    )
    return rtype, rkey


def classify_referrers(hits: DataFrame) -> DataFrame:
    """Referrer class and key of each add-to-cart payload, of either form."""
    e = payloads(hits).withColumn("j", cart_event(F.col("payload"))).where(F.col("j.referrer-path").isNotNull())
    rtype, rkey = classify_referrer(F.col("j.referrer-path"), _host(F.col("j.page-path")))
    return e.select(
        "hit_id", "date", F.col("j.referrer-path").alias("referrer"),
        rtype.alias("referrer_type"), rkey.alias("referrer_key"),
    )


def add_to_cart_paths(hits: DataFrame) -> DataFrame:
    """Hits per add-to-cart payload (of either form) and day, with page and referrer type and key and the ids.

    A page URL gives one row per page rule it matches (home pages by their
    URL shape); login and register pages keep their row with NULL page and type.
    The payload is parsed once per distinct (day, payload), after counting.
    """
    counted = payloads(hits).groupBy("date", "payload").agg(F.count(F.lit(1)).alias("hits"))
    parsed = counted.withColumn("j", cart_event(F.col("payload"))).where(F.col("j").isNotNull())
    page = F.col("j.page-path")
    home = home_kind(page)
    matches = F.concat(
        page_matches(page, CART_PAGE_RULES),
        F.when(home.isNotNull(), F.array(F.struct(home.alias("page_type"), F.lit("/").alias("page_key")))).otherwise(
            F.array().cast("array<struct<page_type:string,page_key:string>>")
        ),
    )
    rtype, rkey = classify_referrer(F.col("j.referrer-path"), _host(page))
    rows = parsed.select(
        "date", "hits",
        is_login_path(page).alias("_login"),
        rtype.alias("referrerType"),
        fit(rkey, URL_WIDTH).alias("referrer"),
        payload_id(F.col("j.user-id")).alias("userID"),
        payload_id(F.col("j.cart-id")).alias("cartID"),
        payload_id(F.col("j.variant-id")).alias("variantID"),
        F.explode(matches).alias("m"),
    )
    return rows.select(
        "date", "hits",
        F.when(~F.col("_login"), F.col("m.page_type")).alias("pageType"),
        F.when(~F.col("_login"), fit(F.col("m.page_key"), URL_WIDTH)).alias("pagePath"),
        "referrerType", "referrer", "userID", "cartID", "variantID",
    )


def expand_cart_payload_job(spark: SparkSession, base: str) -> DataFrame:
    return expand_cart_payload(read_hits(spark, base))


def summarize_urls_job(spark: SparkSession, base: str) -> DataFrame:
    return summarize_urls(read_hits(spark, base))


def referrer_sections_job(spark: SparkSession, base: str) -> DataFrame:
    return referrer_sections(read_hits(spark, base))


def parse_delimited_cart_events_job(spark: SparkSession, base: str) -> DataFrame:
    return parse_delimited_cart_events(read_hits(spark, base))


def classify_referrers_job(spark: SparkSession, base: str) -> DataFrame:
    return classify_referrers(read_hits(spark, base))


def add_to_cart_paths_job(spark: SparkSession, base: str) -> DataFrame:
    return add_to_cart_paths(read_hits(spark, base))


# Reference SQL (DuckDB): JSON payloads expanded to columns.
EXPAND_CART_PAYLOAD_SQL = """
WITH p AS (
  SELECT DISTINCT ON (hit_id) hit_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, cart_payload AS c
  FROM hits WHERE cart_payload IS NOT NULL
), j AS (
  SELECT hit_id, date, json_extract_string(c, '$."page-path"') AS page_path,
    json_extract_string(c, '$."referrer-path"') AS referrer_path,
    trim(json_extract_string(c, '$."user-id"')) AS u, trim(json_extract_string(c, '$."cart-id"')) AS k,
    trim(json_extract_string(c, '$."variant-id"')) AS v
  FROM p WHERE json_valid(c) AND starts_with(trim(c), '{')
)
SELECT hit_id, date, page_path, referrer_path,
  CASE WHEN regexp_full_match(u, '-?[0-9]+') AND TRY_CAST(u AS BIGINT) <> 0 THEN TRY_CAST(u AS BIGINT) END AS user_id,
  CASE WHEN regexp_full_match(k, '-?[0-9]+') AND TRY_CAST(k AS BIGINT) <> 0 THEN TRY_CAST(k AS BIGINT) END AS cart_id,
  CASE WHEN regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) <> 0 THEN TRY_CAST(v AS BIGINT) END AS variant_id
FROM j
"""
