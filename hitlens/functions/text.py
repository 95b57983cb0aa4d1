"""Column expressions for cleaning report text and numbers.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders the analytics exports use for a missing value.
PLACEHOLDERS = ("(not set)", "(not provided)")

# Leading or trailing white space, any Unicode space included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def fit(c: Column | str, width: int) -> Column:
    """Cut text to at most `width` characters."""
    return F.substring(col_of(c), 1, width)


def null_if_placeholder(c: Column | str, placeholders=PLACEHOLDERS, empty: bool = True) -> Column:
    """Turn placeholder text (and the empty string if asked) into NULL."""
    c = col_of(c)
    values = list(placeholders) + ([""] if empty else [])
    return F.when(c.isin(values), F.lit(None).cast("string")).otherwise(c)


def whole_number(c: Column | str) -> Column:
    """Trimmed text holding a plain decimal integer to a long; anything else NULL."""
    s = strip(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def percent_decode(c: Column | str) -> Column:
    """Percent-decode UTF-8 text; '+' stays '+', a malformed escape leaves the text as it was."""
    c = col_of(c)
    protected = F.replace(c, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(protected), c)


def day_start(day) -> Column:
    """Timestamp literal of 00:00 UTC on `day` (a date or 'yyyy-MM-dd'); foldable, so scans can use it."""
    d = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    return F.lit(_dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc))


def on_utc_day(ts: Column | str, day) -> Column:
    """ts falls on the UTC calendar day `day`; written as a range so parquet scans can skip row groups."""
    d = _dt.date.fromisoformat(day) if isinstance(day, str) else day
    t = col_of(ts)
    return (t >= day_start(d)) & (t < day_start(d + _dt.timedelta(days=1)))
