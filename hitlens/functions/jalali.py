"""Solar Hijri (Jalali) calendar as integer column arithmetic.

The arithmetic 33-year cycle: with integer division throughout, the days
before Jalali year y, counted from the proleptic Gregorian date 0622-03-21
(1 Farvardin of year 1), are B(y) = 365(y-1) + (8y+21) div 33. Months 1 to 6
have 31 days, months 7 to 11 have 30, and month 12 has 29, or 30 when
B(y+1) - B(y) = 366.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.functions.text import col_of

# Days from 1970-01-01 to 0622-03-21, the first day of Jalali year 1.
# No date type reaches this year; day numbers up to it cannot overflow.
LAST_YEAR = 10_000_000
EPOCH_UNIX_DAY = (_dt.date(622, 3, 21) - _dt.date(1970, 1, 1)).days


def _idiv(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("long")


def days_before_year(y: Column) -> Column:
    """B(y): days from the epoch to 1 Farvardin of year y."""
    return F.lit(365) * (y - 1) + _idiv(y * 8 + 21, 33)


def days_before_month(m: Column) -> Column:
    return F.when(m <= 7, (m - 1) * 31).otherwise((m - 1) * 30 + 6)


def jalali_parts(date: Column | str) -> Column:
    """struct(year, month, day) of a Gregorian date."""
    n = F.unix_date(col_of(date)).cast("long") - F.lit(EPOCH_UNIX_DAY)
    y = _idiv(n * 33 + 3, 12053) + 1
    k = n - days_before_year(y)
    month = F.when(k < 186, _idiv(k, 31) + 1).otherwise(_idiv(k - 6, 30) + 1)
    day = F.when(k < 186, F.pmod(k, F.lit(31)) + 1).otherwise(F.pmod(k - 6, F.lit(30)) + 1)
    return F.struct(y.cast("int").alias("year"), month.cast("int").alias("month"), day.cast("int").alias("day"))


def to_gregorian(y: Column, m: Column, d: Column) -> Column:
    """Gregorian date of Jalali (y, m, d), NULL beyond the dates that Spark holds; no other validation."""
    n = days_before_year(y) + days_before_month(m) + d - 1
    return F.date_from_unix_date((n + F.lit(EPOCH_UNIX_DAY)).try_cast("int"))


def month_length(y: Column, m: Column) -> Column:
    leap = (days_before_year(y + 1) - days_before_year(y)) == 366
    return F.when(m <= 6, 31).when(m <= 11, 30).when(leap, 30).otherwise(29)


def jalali_month_start(date: Column | str) -> Column:
    """Gregorian date of the first day of the Jalali month holding `date`."""
    p = jalali_parts(date)
    return to_gregorian(p["year"].cast("long"), p["month"].cast("long"), F.lit(1))


def with_jalali(df: DataFrame, date_col: str = "date", prefix: str = "jalali_") -> DataFrame:
    """Add Jalali year, month, day, unpadded 'y-m-d' text and the month's first day."""
    p = jalali_parts(date_col)
    return (
        df.withColumn(f"{prefix}year", p["year"])
        .withColumn(f"{prefix}month", p["month"])
        .withColumn(f"{prefix}day", p["day"])
        .withColumn(
            f"{prefix}text",
            F.concat_ws("-", F.col(f"{prefix}year"), F.col(f"{prefix}month"), F.col(f"{prefix}day")),
        )
        .withColumn(f"{prefix}month_start", jalali_month_start(date_col))
    )


_JALALI_TEXT = r"^([0-9]+)[^0-9]+([0-9]+)[^0-9]+([0-9]+)$"


def parse_jalali(text: Column | str) -> Column:
    """Jalali date text with any non-digit separators to a Gregorian date.

    Invalid text (not three digit runs, year below 1, month outside 1..12,
    or a day the month does not have) gives NULL.
    """
    t = col_of(text)
    ok = t.rlike(_JALALI_TEXT)
    y = F.regexp_extract(t, _JALALI_TEXT, 1).try_cast("long")
    m = F.regexp_extract(t, _JALALI_TEXT, 2).try_cast("long")
    d = F.regexp_extract(t, _JALALI_TEXT, 3).try_cast("long")
    valid = (
        ok
        & (y >= 1)
        & (y <= LAST_YEAR)
        & m.between(1, 12)
        & (d >= 1)
        & (d <= month_length(y, m))
    )
    return F.when(valid, to_gregorian(y, m, d))
