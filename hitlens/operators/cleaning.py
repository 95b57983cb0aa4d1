"""Table-level cleaning and shaping operators used by the report jobs.

Each is a thin, declarative composition of built-in column functions, so
it stays inside whole-stage code generation and lets the optimizer prune
and push down around it.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.functions.text import PLACEHOLDERS, fit, strip


def conform(df: DataFrame, mapping: dict[str, str], constants: dict[str, object] | None = None) -> DataFrame:
    """Rename and reorder to `mapping` (source -> target), drop the rest, add constant columns."""
    cols = [F.col(src).alias(dst) for src, dst in mapping.items()]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)


def fit_text(df: DataFrame, widths: dict[str, int], strip_space: bool = True) -> DataFrame:
    """Strip white space (if asked) and cut text columns to their widths in characters."""
    out = df
    for c, w in widths.items():
        v = strip(c) if strip_space else F.col(c)
        out = out.withColumn(c, fit(v, w))
    return out


def normalize_missing(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Per column, turn missing markers into NULL or '' by rule.

    Rules: 'null' ((not set), (not provided) -> NULL), 'blank' ((not set) ->
    ''), 'id' (0, '', 'null' -> NULL for id text), 'nan' (NaN -> NULL).
    """
    out = df
    for c, rule in rules.items():
        col = F.col(c)
        if rule == "null":
            v = F.when(col.isin(list(PLACEHOLDERS)), F.lit(None)).otherwise(col)
        elif rule == "blank":
            v = F.when(col == "(not set)", F.lit("")).otherwise(col)
        elif rule == "id":
            v = F.when(col.cast("string").isin("0", "", "null"), F.lit(None)).otherwise(col)
        elif rule == "nan":
            v = F.when(F.isnan(col), F.lit(None)).otherwise(col)
        else:
            raise ValueError(f"unknown missing-value rule {rule}")
        out = out.withColumn(c, v)
    return out


def coerce_numeric(df: DataFrame, cols: dict[str, str], on_bad: str = "null") -> DataFrame:
    """Cast text to numbers ('long' truncates toward zero); bad values become NULL, 0, or drop the row.

    Longs are read as decimals, so large ones stay exact; text such as NaN or
    a number that the type cannot hold is a bad value.
    """
    out = df
    for c, t in cols.items():
        v = strip(c).try_cast("decimal(38,10)").try_cast(t) if t == "long" else strip(c).try_cast(t)
        if on_bad == "zero":
            v = F.coalesce(v, F.lit(0).cast(t))
        out = out.withColumn(c, v)
    if on_bad == "drop":
        out = out.dropna(subset=list(cols))
    elif on_bad not in ("null", "zero"):
        raise ValueError("on_bad must be 'null', 'zero' or 'drop'")
    return out


def match_rows(df: DataFrame, col: str, patterns: list[str], keep: bool = True, regex: bool = True) -> DataFrame:
    """Keep (or drop) rows whose column matches any pattern; NULLs never match."""
    c = F.col(col)
    hit = reduce(lambda a, b: a | b, [c.rlike(p) if regex else c.contains(p) for p in patterns])
    hit = F.coalesce(hit, F.lit(False))
    return df.where(hit if keep else ~hit)


def split_to_rows(df: DataFrame, col: str, sep: str, out: str | None = None) -> DataFrame:
    """One row per token of `col` split on the literal `sep`; rows with a NULL value vanish."""
    return df.withColumn(out or col, F.explode(F.split(F.col(col), re.escape(sep))))


def parse_dates(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Parse text columns with a datetime pattern ('yyyyMMdd', 'yyyy-MM-dd', ...) to dates; bad text -> NULL."""
    out = df
    for c, fmt in cols.items():
        out = out.withColumn(c, F.to_date(F.try_to_timestamp(F.col(c), F.lit(fmt))))
    return out


def round_metrics(df: DataFrame, cols: list[str], scale: int = 10) -> DataFrame:
    """Round half to even to `scale` decimals."""
    out = df
    for c in cols:
        out = out.withColumn(c, F.bround(F.col(c), scale))
    return out


def union_reports(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns missing from a frame are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def regroup_sum(df: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    """Sum metrics again after keys were classified or cut; rows with a NULL key drop."""
    return df.dropna(subset=keys).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in metrics])


def resolve_day(day, as_of=None) -> dt.date:
    """A date from a date, 'yyyy-MM-dd', or 'today' / 'yesterday' / 'NdaysAgo' relative to `as_of`."""
    if isinstance(day, dt.date):
        return day
    text = str(day).strip()
    m = re.fullmatch(r"([0-9]+)daysAgo", text)
    if text in ("today", "yesterday") or m:
        if as_of is None:
            raise ValueError(f"{text!r} needs an as_of date")
        base = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
        back = 0 if text == "today" else 1 if text == "yesterday" else int(m.group(1))
        return base - dt.timedelta(days=back)
    return dt.date.fromisoformat(text)


def date_range_filter(df: DataFrame, start, end, view: str | None = None, date_col: str = "date",
                      as_of=None) -> DataFrame:
    """Inclusive date range (and view); relative bounds are resolved against `as_of`, never the clock."""
    lo, hi = resolve_day(start, as_of), resolve_day(end, as_of)
    cond: Column = F.col(date_col).between(F.lit(lo), F.lit(hi))
    if view is not None:
        cond = cond & (F.col("view_id") == view)
    return df.where(cond)
