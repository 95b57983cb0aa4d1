"""Declarative reports: any dimensions by any listed metrics for a view, a date range and one filter.

A report spec is data. Running it is one filtered, pruned scan (the filter
and date range reach the parquet reader) and one aggregation whose metrics
are built-in conditional and distinct aggregates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.functions.text import day_start
from hitlens.operators.hits import assign_visits, first_hits, search_outcomes

FILTER_OPS = ("EXACT", "PARTIAL", "BEGINS_WITH", "REGEXP")


@dataclass(frozen=True)
class ReportSpec:
    view: str
    dimensions: tuple[str, ...]
    metrics: tuple[str, ...]
    start: str | dt.date | None = None
    end: str | dt.date | None = None
    filter: tuple[str, str, str] | None = None
    case_sensitive: bool = True
    order: tuple[str, ...] = field(default=())


def _visit() -> Column:
    return F.struct("user_id", "view_id", "session_index")


def _is(col: str, value: str) -> Column:
    return F.col(col) == value


def _search() -> Column:
    return _is("hit_type", "pageview") & F.col("search_term").isNotNull()


def metric(name: str) -> Column:
    """The aggregate expression of a report metric, over hits with visits assigned."""
    pv, ev = _is("hit_type", "pageview"), _is("hit_type", "event")
    purchase = _is("product_action", "purchase")
    views = F.count_if(_is("promo_action", "view"))
    clicks = F.count_if(_is("promo_action", "click"))
    table = {
        "hits": F.count(F.lit(1)),
        "users": F.count_distinct("user_id"),
        "sessions": F.count_distinct("user_id", "view_id", "session_index"),
        "newUsers": F.count_if("is_first_hit"),
        "pageviews": F.count_if(pv),
        "uniquePageviews": F.count_distinct(F.when(pv, F.struct(_visit(), F.col("page_path")))),
        "totalEvents": F.count_if(ev),
        "uniqueEvents": F.count_distinct(
            F.when(ev, F.struct(_visit(), F.col("event_category"), F.col("event_action"), F.col("event_label")))
        ),
        "goal12Completions": F.count_distinct(F.when(F.col("goal_id") == 12, _visit())),
        "goal18Completions": F.count_distinct(F.when(F.col("goal_id") == 18, _visit())),
        "internalPromotionViews": views,
        "internalPromotionClicks": clicks,
        "internalPromotionCTR": F.when(views == 0, F.lit(0.0)).otherwise(clicks * 100.0 / views),
        "transactions": F.count_distinct("transaction_id"),
        "transactionRevenue": F.coalesce(F.sum(F.when(purchase, F.col("revenue"))), F.lit(0)),
        "productListClicks": F.count_if(_is("product_action", "click")),
        "productAddsToCart": F.count_if(_is("product_action", "add")),
        "uniquePurchases": F.count_distinct(F.when(purchase, F.struct("transaction_id", "product_id"))),
        "searchResultViews": F.count_if(_search()),
        "searchUniques": F.count_distinct(F.when(_search(), F.struct(_visit(), F.col("search_term")))),
        "productRevenuePerPurchase": F.try_divide(
            F.sum(F.when(purchase, F.col("revenue"))).cast("double"), F.count_distinct(F.when(purchase, F.struct("transaction_id", "product_id")))
        ),
        "searchExits": F.count_if(_search() & F.col("is_visit_last")),
        "searchRefinements": F.count_if("is_refinement"),
        "searchSessions": F.count_distinct(F.when(_search(), _visit())),
    }
    if name not in table:
        raise ValueError(f"unknown metric {name}; known: {sorted(table)}")
    return table[name].alias(name)


def dimension_filter(col: str, op: str, value: str, case_sensitive: bool = True) -> Column:
    c = F.col(col)
    v = value
    if not case_sensitive:
        c, v = F.lower(c), value.lower()
    if op == "EXACT":
        return c == v
    if op == "PARTIAL":
        return c.contains(v)
    if op == "BEGINS_WITH":
        return c.startswith(v)
    if op == "REGEXP":
        return c.rlike(("(?i)" if not case_sensitive else "") + value)
    raise ValueError(f"filter operator must be one of {FILTER_OPS}")


def run_report(hits: DataFrame, spec: ReportSpec) -> DataFrame:
    """The spec's dimensions by its metrics over hits of one view, date range and filter.

    Visits never cross a day, so the date range is applied before them.
    """
    chosen = hits.where(F.col("view_id") == spec.view)
    if spec.start is not None:
        chosen = chosen.where(F.col("ts") >= day_start(spec.start))
    if spec.end is not None:
        end = dt.date.fromisoformat(spec.end) if isinstance(spec.end, str) else spec.end
        chosen = chosen.where(F.col("ts") < day_start(end + dt.timedelta(days=1)))
    v = assign_visits(chosen, visit_fields=())
    if "searchRefinements" in spec.metrics:
        refined = search_outcomes(v).where("is_refinement").select("hit_id", "is_refinement")
        v = v.join(refined, "hit_id", "left")
    if spec.filter is not None:
        v = v.where(dimension_filter(*spec.filter, case_sensitive=spec.case_sensitive))
    if "newUsers" in spec.metrics:
        firsts = first_hits(hits.dropDuplicates(["hit_id"])).select("user_id", "hit_id", F.lit(True).alias("is_first_hit"))
        v = v.join(firsts, ["user_id", "hit_id"], "left").withColumn(
            "is_first_hit", F.coalesce("is_first_hit", F.lit(False))
        )
    out = v.groupBy(*spec.dimensions).agg(*[metric(m) for m in spec.metrics])
    return out.orderBy(*spec.order) if spec.order else out
