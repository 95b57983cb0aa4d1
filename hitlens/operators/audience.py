"""Distinct-user counts over days, months, Jalali months, trailing windows and ranges.

Distinct counts do not add up across days, and Spark has no distinct count
over a window, so every operator here starts from distinct user-days
(one row per view, group, user and day) and derives:

- month-to-date users: each user's first day in the month, counted on that
  day, then a running sum over the month's days;
- trailing-window users: a user-day covers [day, min(day + N, next active
  day)); +1 at the start and -1 at the end, then a running sum over days.

The windows run over per-day tables (one row per group and day), never over
hits, so a very active user adds no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.functions.jalali import jalali_month_start


def user_days(visits: DataFrame, by=()) -> DataFrame:
    """Distinct (view_id, *by, user_id, date)."""
    return visits.select("view_id", *by, "user_id", "date").distinct()


def daily_active(visits: DataFrame, by=()) -> DataFrame:
    """Visits and distinct users per view, day and `by`."""
    return visits.groupBy("view_id", "date", *by).agg(
        F.count_distinct("user_id", "view_id", "session_index").alias("sessions"),
        F.count_distinct("user_id").alias("dailyUsers"),
    )


def to_date_users(days: DataFrame, ud: DataFrame, period_start, by=(), name="users") -> DataFrame:
    """Distinct users from the start of each day's period through the day.

    `days` holds the (view_id, date, *by) rows to report; `ud` the distinct
    user-days; `period_start` maps a date column to its period's first day.
    """
    group = ["view_id", *by]
    firsts = (
        ud.withColumn("_period", period_start(F.col("date")))
        .groupBy(*group, "user_id", "_period")
        .agg(F.min("date").alias("date"))
        .groupBy(*group, "date")
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    w = Window.partitionBy(*group, "_period").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.select(*group, "date")
        .join(firsts, [*group, "date"], "left")
        .withColumn("_period", period_start(F.col("date")))
        .withColumn(name, F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(w))
        .drop("_new", "_period")
    )


def month_to_date_users(days: DataFrame, ud: DataFrame, by=(), name="monthlyUsers") -> DataFrame:
    return to_date_users(days, ud, lambda d: F.trunc(d, "month"), by, name)


def jalali_month_to_date_users(days: DataFrame, ud: DataFrame, by=(), name="monthlyUsersJalali") -> DataFrame:
    return to_date_users(days, ud, jalali_month_start, by, name)


def window_deltas(ud: DataFrame, window_days: int, by=()) -> DataFrame:
    """+1 / -1 events of user coverage: (view_id, *by, date, delta), summed per day."""
    group = ["view_id", *by]
    nxt = F.lead("date").over(Window.partitionBy(*group, "user_id").orderBy("date"))
    covered = ud.withColumn("_next", nxt).withColumn(
        "_end",
        F.when(
            F.col("_next").isNull() | (F.col("_next") > F.date_add("date", window_days)),
            F.date_add("date", window_days),
        ).otherwise(F.col("_next")),
    )
    starts = covered.select(*group, "date", F.lit(1).alias("delta"))
    ends = covered.select(*group, F.col("_end").alias("date"), F.lit(-1).alias("delta"))
    return starts.unionByName(ends).groupBy(*group, "date").agg(F.sum("delta").alias("delta"))


def trailing_users(days: DataFrame, ud: DataFrame, window_days: int = 30, by=(), name="users") -> DataFrame:
    """Distinct users in [day - window_days + 1, day] for each row of `days`."""
    group = ["view_id", *by]
    deltas = window_deltas(ud, window_days, by)
    spine = days.select(*group, "date", F.lit(0).alias("delta"))
    w = Window.partitionBy(*group).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    running = (
        spine.unionByName(deltas)
        .groupBy(*group, "date")
        .agg(F.sum("delta").alias("delta"))
        .withColumn(name, F.sum("delta").over(w))
        .drop("delta")
    )
    return days.join(running, [*group, "date"], "left")


def view_day_spine(ud: DataFrame) -> DataFrame:
    """Every calendar day from each view's first to last active day."""
    bounds = ud.groupBy("view_id").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    return bounds.select(
        "view_id",
        F.explode(
            F.when(F.col("_lo") <= F.col("_hi"), F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY")))
        ).alias("date"),
    )


def rolling_users(visits: DataFrame, window_days: int = 30) -> DataFrame:
    """Distinct users in a trailing window for every calendar day of each view, quiet days included."""
    ud = visits.select("view_id", "user_id", "date").distinct()
    spine = view_day_spine(ud)
    return trailing_users(spine, ud, window_days, name="users").select("view_id", "date", "users")


def range_users(hits_in_range: DataFrame, start) -> DataFrame:
    """Distinct users per view in total (period = start), by calendar month and by year."""
    x = hits_in_range.select(
        "view_id", "user_id",
        F.trunc("date", "month").alias("month"),
        F.trunc("date", "year").alias("year"),
    )
    g = x.groupingSets([["view_id"], ["view_id", "month"], ["view_id", "year"]], "view_id", "month", "year").agg(
        F.count_distinct("user_id").alias("users"),
        F.grouping_id().alias("_gid"),
    )
    return g.select(
        "view_id",
        F.when(F.col("_gid") == 3, F.lit("total")).when(F.col("_gid") == 1, F.lit("month")).otherwise(F.lit("year")).alias("grain"),
        F.when(F.col("_gid") == 3, F.lit(start).cast("date"))
        .when(F.col("_gid") == 1, F.col("month"))
        .otherwise(F.col("year"))
        .alias("period"),
        "users",
    )


def period_users(ud: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct users of each period row: current month to date, last month, last year, the day.

    `periods` has view_id and CurrentDate..LastYearEnd. The bounds are
    calendar aligned (month start to the day, whole months, whole years), so
    each count comes from a per-month or per-year distinct count, or from the
    month-to-date running sum, instead of a range join of user-days to periods.
    """
    daily = ud.groupBy("view_id", "date").agg(F.count(F.lit(1)).alias("CD_Users"))
    monthly = (
        ud.groupBy("view_id", F.trunc("date", "month").alias("LastMonthStart"))
        .agg(F.count_distinct("user_id").alias("LM_Users"))
    )
    yearly = (
        ud.groupBy("view_id", F.trunc("date", "year").alias("LastYearStart"))
        .agg(F.count_distinct("user_id").alias("LY_Users"))
    )
    days = periods.select("view_id", F.col("CurrentDate").alias("date"))
    mtd = month_to_date_users(days, ud, name="CM_Users").withColumnRenamed("date", "CurrentDate")
    out = (
        periods.join(mtd, ["view_id", "CurrentDate"], "left")
        .join(monthly, ["view_id", "LastMonthStart"], "left")
        .join(yearly, ["view_id", "LastYearStart"], "left")
        .join(daily.withColumnRenamed("date", "CurrentDate"), ["view_id", "CurrentDate"], "left")
    )
    cols = ["CM_Users", "LM_Users", "LY_Users", "CD_Users"]
    return out.select(
        *periods.columns, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def calendar_periods(spine: DataFrame) -> DataFrame:
    """Period bounds per (view_id, date): month to date, last month, last year and the day."""
    d = F.col("date")
    month = F.trunc(d, "month")
    year = F.trunc(d, "year")
    return spine.select(
        "view_id",
        d.alias("CurrentDate"),
        month.alias("CurrentMonthStart"),
        d.alias("CurrentMonthEnd"),
        F.add_months(month, -1).alias("LastMonthStart"),
        F.date_sub(month, 1).alias("LastMonthEnd"),
        F.add_months(year, -12).alias("LastYearStart"),
        F.date_sub(year, 1).alias("LastYearEnd"),
    )
