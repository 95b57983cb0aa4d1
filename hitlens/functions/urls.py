"""URL rules as data, applied as column expressions.

A page rule matches a path by substring (or exact text) and gives a page
type and a page key. Rules are applied all at once: every path becomes an
array of the (type, key) pairs of the rules it matches, which is exploded,
so one scan and one pass classify every rule. A path matching several rules
counts once under each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitlens.functions.text import col_of, percent_decode

# Key kinds:
#   next     the text after the pattern's first occurrence, up to '/' or '?'
#   search   next segment if it begins 'category-', else 'search'
#   product  'compare' for '/compare/dkp-' paths, else digits after the first 'dkp-'
#   type     the page type itself
#   literal  a fixed key given in `value`
#   click    the segment after 'click/' following the pattern, else NULL
#   none     NULL


@dataclass(frozen=True)
class PageRule:
    pattern: str
    page_type: str
    key: str = "next"
    exact: bool = False
    fresh: bool = False
    value: str | None = None


SEARCH = PageRule("/search/", "search", "search")
PROMOTION = PageRule("/promotion-page/", "promotion", fresh=True)
PRODUCT_LIST = PageRule("/product-list/", "product-list", fresh=True)
PRODUCT = PageRule("/dkp-", "product", "product")
MAIN = PageRule("/main/", "main")
BRAND = PageRule("/brand/", "brand")
LANDINGS = PageRule("/landings/", "landings")
LANDING_PAGE = PageRule("/landing-page/", "landing-page", "type")
CART = PageRule("/cart/", "cart", "type")
PROFILE = PageRule("/profile/", "profile", "type")
INCREDIBLE = PageRule("/incredible-offers", "incredible offer", "type")
CHECKOUT = PageRule("/checkout", "thankyou page", "type")
CASH_ON_DELIVERY = PageRule("/cash-on-delivery", "thankyou page", "type")
HOME = PageRule("/", "home-page", "literal", exact=True, value="/")
HOME_LOGO = PageRule("/?ref=nav_logo", "home-page", "literal", exact=True, value="dk-logo")
SELLER = PageRule("/seller/", "seller", "none")

# The fourteen page-traffic rules (home page and its logo link count as one rule).
PAGE_RULES = (
    SEARCH, PROMOTION, PRODUCT_LIST, PRODUCT, MAIN, BRAND, LANDINGS, LANDING_PAGE,
    CART, PROFILE, INCREDIBLE, CHECKOUT, CASH_ON_DELIVERY, HOME, HOME_LOGO,
)
# The ten rules of landing-page traffic and of the desktop page-traffic variant.
LANDING_RULES = (
    SEARCH, PROMOTION, PRODUCT_LIST, PRODUCT, MAIN, BRAND, LANDING_PAGE, LANDINGS, CART,
    HOME, HOME_LOGO,
)
# Listing pages whose query strings hold filters; type only, no 'fresh-' prefix.
FILTER_PAGE_RULES = (
    PageRule("/search/", "search", "none"),
    PageRule("/promotion-page/", "promotion", "none"),
    PageRule("/product-list/", "product-list", "none"),
    PageRule("/brand/", "brand", "none"),
    PageRule("/landing-page/", "landing-page", "none"),
    PageRule("/incredible-offers", "incredible offer", "none"),
    SELLER,
)
# Grocery pages whose traffic is joined to the fresh catalogue.
GROCERY_RULES = (SEARCH, PROMOTION, PRODUCT_LIST, PRODUCT, MAIN)

LOGIN_PATHS = ("/users/login/", "/users/register/")


def next_segment(path: Column, pattern: str) -> Column:
    """Text after the first occurrence of `pattern`, up to the next '/' or '?'."""
    rest = F.substr(path, F.instr(path, pattern) + F.lit(len(pattern)))
    return F.regexp_extract(rest, r"^[^/?]*", 0)


def product_key(path: Column) -> Column:
    return F.when(path.startswith("/compare/dkp-"), F.lit("compare")).otherwise(
        F.regexp_extract(path, r"dkp-([0-9]*)", 1)
    )


def rule_key(rule: PageRule, path: Column) -> Column:
    if rule.key == "next":
        return next_segment(path, rule.pattern)
    if rule.key == "search":
        seg = next_segment(path, rule.pattern)
        return F.when(seg.startswith("category-"), seg).otherwise(F.lit("search"))
    if rule.key == "product":
        return product_key(path)
    if rule.key == "type":
        return F.lit(rule.page_type)
    if rule.key == "literal":
        return F.lit(rule.value)
    if rule.key == "click":
        rest = F.substr(path, F.instr(path, rule.pattern) + F.lit(len(rule.pattern)))
        return F.when(rest.startswith("click/"), F.regexp_extract(rest, r"^click/([^/?]*)", 1))
    return F.lit(None).cast("string")


def rule_matches(rule: PageRule, path: Column) -> Column:
    return path == rule.pattern if rule.exact else path.contains(rule.pattern)


def rule_type(rule: PageRule, path: Column, fresh: bool = True) -> Column:
    if rule.fresh and fresh:
        return F.when(path.contains("fresh=1"), F.lit("fresh-" + rule.page_type)).otherwise(
            F.lit(rule.page_type)
        )
    return F.lit(rule.page_type)


def page_matches(path: Column | str, rules, fresh: bool = True) -> Column:
    """Array of struct(page_type, page_key) for every rule the path matches."""
    p = col_of(path)
    entries = [
        F.when(
            rule_matches(r, p),
            F.struct(rule_type(r, p, fresh).alias("page_type"), rule_key(r, p).alias("page_key")),
        )
        for r in rules
    ]
    return F.filter(F.array(*entries), lambda x: x.isNotNull())


def is_login_path(path: Column | str) -> Column:
    """Login and register pages, checked after every '?' is read as '/'."""
    p = F.replace(col_of(path), F.lit("?"), F.lit("/"))
    cond = F.lit(False)
    for marker in LOGIN_PATHS:
        cond = cond | p.contains(marker)
    return cond


def query_params(path: Column | str) -> Column:
    """Array of struct(filter, value) for the query between the first and second '?'.

    Tokens split on '&' and at their first '='; a token without '=' gives a
    NULL value. Repeated tokens stay.
    """
    p = col_of(path)
    query = F.get(F.split(p, r"\?"), 1)
    tokens = F.split(query, "&")
    return F.transform(
        tokens,
        lambda t: F.struct(
            F.get(F.split(t, "=", 2), 0).alias("filter"),
            F.get(F.split(t, "=", 2), 1).alias("value"),
        ),
    )


def after_host(url: Column) -> Column:
    """Text after the third '/', or the last '/'-piece when there are fewer."""
    parts = F.split(url, "/", 4)
    return F.element_at(parts, -1)


def url_section(url: Column | str) -> Column:
    """Section key of a page URL: 'search', 'cart', 'landing-page' or the second segment."""
    rest = after_host(percent_decode(url))
    second = F.get(F.split(rest, "/", 3), 1)
    return (
        F.when(rest.startswith("search/?"), F.lit("search"))
        .when(rest.startswith("cart/"), F.lit("cart"))
        .when(rest.startswith("landing-page/"), F.lit("landing-page"))
        .otherwise(second)
    )


def referrer_section(url: Column | str) -> Column:
    """Section of a referrer URL: a category for category and main pages, else its first segment.

    An empty section or one beginning with '?' is the home page.
    """
    decoded = percent_decode(url)
    rest = after_host(decoded)
    deep = decoded.contains("search/category") | decoded.contains("/main/")
    section = F.when(deep, F.get(F.split(rest, "/", 3), 1)).otherwise(F.get(F.split(rest, "/", 2), 0))
    return F.when(section.startswith("?") | (section == ""), F.lit("homepage")).otherwise(section)
