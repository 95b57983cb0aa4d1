"""Active-user reports: daily, month-to-date (Gregorian and Jalali), 30-day, periods and ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.operators import audience
from hitlens.operators.hits import VISITS_SQL, assign_visits, first_hits
from hitlens.functions.text import utc_date
from hitlens.session import shared
from hitlens.sources.tables import read_hits


def active_users(hits: DataFrame, by=("device_category",), window_days: int = 30) -> DataFrame:
    """Per view, day and `by`: visits, daily, month-to-date, Jalali month-to-date and trailing users.

    Everything derives from one user-day table (with each user-day's visit
    count), computed once; a visit with hits in a group counts once there.
    """
    v = assign_visits(hits, visit_fields=(), columns=tuple(by))
    ud = shared(
        v.groupBy("view_id", *by, "user_id", "date").agg(F.count_distinct("session_index").alias("_visits"))
    )
    daily = ud.groupBy("view_id", "date", *by).agg(
        F.sum("_visits").alias("sessions"), F.count(F.lit(1)).alias("dailyUsers")
    )
    ud = ud.drop("_visits")
    days = daily.select("view_id", *by, "date")
    keys = ["view_id", *by, "date"]
    out = (
        daily.join(audience.month_to_date_users(days, ud, by), keys)
        .join(audience.jalali_month_to_date_users(days, ud, by), keys)
        .join(audience.trailing_users(days, ud, window_days, by, name="30DaysWindow"), keys)
    )
    return out


def active_users_web(hits: DataFrame) -> DataFrame:
    out = active_users(hits, ("device_category",))
    return out.select(
        "view_id", "date", F.col("device_category").alias("category"), "sessions", "dailyUsers",
        "monthlyUsers", "monthlyUsersJalali", "30DaysWindow",
    )


def active_users_total(hits: DataFrame) -> DataFrame:
    out = active_users(hits, ())
    return out.select(
        "view_id", "date", "sessions", "dailyUsers", "monthlyUsers", "monthlyUsersJalali", "30DaysWindow"
    )


def users_by_period(hits: DataFrame) -> DataFrame:
    """Distinct users of the current month to date, last month, last year and the day, per view and day.

    Only distinct user-days matter, so repeated hits need no separate pass.
    """
    h = hits.withColumn("date", utc_date("ts"))
    ud = shared(h.select("view_id", "user_id", "date").distinct())
    periods = audience.calendar_periods(audience.view_day_spine(ud))
    return audience.period_users(ud, periods)


def rolling_users(hits: DataFrame, days: int = 30) -> DataFrame:
    """Distinct users in a trailing window for every calendar day of each view, from distinct user-days."""
    h = hits.withColumn("date", utc_date("ts"))
    return audience.rolling_users(shared(h.select("view_id", "user_id", "date").distinct()), days)


def range_users(hits: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct users over [start, end] per view: total, by month and by year.

    Without bounds the range is the table's first through last day. Distinct
    counts need no separate pass over repeated hits.
    """
    h = hits.withColumn("date", utc_date("ts"))
    if start is None or end is None:
        lo, hi = h.agg(F.min("date"), F.max("date")).first()
        start = start or lo
        end = end or hi
    h = h.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return audience.range_users(h, start)


def mark_new_users(hits: DataFrame) -> DataFrame:
    """Per view and day: distinct users and the users whose first hit ever falls there."""
    h = hits.withColumn("date", utc_date("ts"))
    daily = h.groupBy("view_id", "date").agg(F.count_distinct("user_id").alias("users"))
    new = first_hits(h).groupBy("view_id", "date").agg(F.count(F.lit(1)).alias("new_users"))
    return daily.join(new, ["view_id", "date"], "left").select(
        "view_id", "date", "users", F.coalesce("new_users", F.lit(0)).alias("new_users")
    )


def new_vs_returning(hits: DataFrame) -> DataFrame:
    """Daily users and visits split into new (first hit ever that day) and returning users."""
    v = assign_visits(hits, visit_fields=(), columns=())
    per_user = v.groupBy("view_id", "date", "user_id").agg(
        F.count_distinct("session_index").alias("_visits")
    )
    first = first_hits(hits).select("user_id", F.col("date").alias("_first_date"))
    typed = per_user.join(first, "user_id").withColumn(
        "user_type", F.when(F.col("_first_date") == F.col("date"), "new").otherwise("returning")
    )
    return typed.groupBy("view_id", "date", "user_type").agg(
        F.count(F.lit(1)).alias("users"), F.sum("_visits").alias("sessions")
    )


def active_users_web_job(spark: SparkSession, base: str) -> DataFrame:
    return active_users_web(read_hits(spark, base))


def active_users_total_job(spark: SparkSession, base: str) -> DataFrame:
    return active_users_total(read_hits(spark, base))


def users_by_period_job(spark: SparkSession, base: str) -> DataFrame:
    return users_by_period(read_hits(spark, base))


def rolling_users_job(spark: SparkSession, base: str) -> DataFrame:
    return rolling_users(read_hits(spark, base))


def range_users_job(spark: SparkSession, base: str) -> DataFrame:
    return range_users(read_hits(spark, base))


def mark_new_users_job(spark: SparkSession, base: str) -> DataFrame:
    return mark_new_users(read_hits(spark, base))


def new_vs_returning_job(spark: SparkSession, base: str) -> DataFrame:
    return new_vs_returning(read_hits(spark, base))


# Reference SQL (DuckDB): distinct users by plain range joins of user-days to days.
_USER_DAYS = """
WITH ud AS (
  SELECT DISTINCT view_id, user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date
  FROM (SELECT DISTINCT ON (hit_id) * FROM hits)
)
"""

ROLLING_USERS_SQL = _USER_DAYS + """
, spine AS (
  SELECT view_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM ud GROUP BY view_id
)
SELECT s.view_id, s.date, count(DISTINCT u.user_id) AS users
FROM spine s LEFT JOIN ud u ON u.view_id = s.view_id AND u.date BETWEEN s.date - 29 AND s.date
GROUP BY ALL
"""

RANGE_USERS_SQL = _USER_DAYS + """
, r AS (SELECT min(date) AS lo FROM ud)
SELECT view_id, 'total' AS grain, (SELECT lo FROM r) AS period, count(DISTINCT user_id) AS users FROM ud GROUP BY ALL
UNION ALL
SELECT view_id, 'month', CAST(date_trunc('month', date) AS DATE), count(DISTINCT user_id) FROM ud GROUP BY ALL
UNION ALL
SELECT view_id, 'year', CAST(date_trunc('year', date) AS DATE), count(DISTINCT user_id) FROM ud GROUP BY ALL
"""

MARK_NEW_USERS_SQL = """
WITH h AS (SELECT DISTINCT ON (hit_id) *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date FROM hits),
f AS (SELECT user_id, arg_min(view_id, (ts, hit_id)) AS view_id, arg_min(date, (ts, hit_id)) AS date
      FROM h GROUP BY user_id),
d AS (SELECT view_id, date, count(DISTINCT user_id) AS users FROM h GROUP BY ALL),
n AS (SELECT view_id, date, count(*) AS new_users FROM f GROUP BY ALL)
SELECT d.view_id, d.date, d.users, coalesce(n.new_users, 0) AS new_users
FROM d LEFT JOIN n USING (view_id, date)
"""

USERS_BY_PERIOD_SQL = _USER_DAYS + """
, spine AS (
  SELECT view_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS d
  FROM ud GROUP BY view_id
), p AS (
  SELECT view_id, d AS CurrentDate, CAST(date_trunc('month', d) AS DATE) AS CurrentMonthStart,
    d AS CurrentMonthEnd,
    CAST(date_trunc('month', d) - INTERVAL 1 MONTH AS DATE) AS LastMonthStart,
    CAST(date_trunc('month', d) - INTERVAL 1 DAY AS DATE) AS LastMonthEnd,
    CAST(date_trunc('year', d) - INTERVAL 1 YEAR AS DATE) AS LastYearStart,
    CAST(date_trunc('year', d) - INTERVAL 1 DAY AS DATE) AS LastYearEnd
  FROM spine
)
SELECT p.*,
  (SELECT count(DISTINCT user_id) FROM ud WHERE ud.view_id = p.view_id
     AND ud.date BETWEEN p.CurrentMonthStart AND p.CurrentMonthEnd) AS CM_Users,
  (SELECT count(DISTINCT user_id) FROM ud WHERE ud.view_id = p.view_id
     AND ud.date BETWEEN p.LastMonthStart AND p.LastMonthEnd) AS LM_Users,
  (SELECT count(DISTINCT user_id) FROM ud WHERE ud.view_id = p.view_id
     AND ud.date BETWEEN p.LastYearStart AND p.LastYearEnd) AS LY_Users,
  (SELECT count(DISTINCT user_id) FROM ud WHERE ud.view_id = p.view_id AND ud.date = p.CurrentDate) AS CD_Users
FROM p
"""

_ACTIVE_USERS_SQL = VISITS_SQL + """
, ud AS (SELECT DISTINCT view_id, {by} user_id, date FROM visits),
daily AS (
  SELECT view_id, date, {by} count(DISTINCT (user_id, view_id, session_index)) AS sessions,
    count(DISTINCT user_id) AS dailyUsers
  FROM visits GROUP BY ALL
)
SELECT d.view_id, d.date, {dby} d.sessions, d.dailyUsers,
  (SELECT count(DISTINCT user_id) FROM ud u WHERE u.view_id = d.view_id {match}
     AND u.date BETWEEN date_trunc('month', d.date) AND d.date) AS monthlyUsers,
  (SELECT count(DISTINCT user_id) FROM ud u WHERE u.view_id = d.view_id {match}
     AND u.date BETWEEN d.date - CAST(j.jday - 1 AS INTEGER) AND d.date) AS monthlyUsersJalali,
  (SELECT count(DISTINCT user_id) FROM ud u WHERE u.view_id = d.view_id {match}
     AND u.date BETWEEN d.date - 29 AND d.date) AS "30DaysWindow"
FROM daily d, (
  SELECT d2.date AS date,
    CASE WHEN k < 186 THEN k % 31 + 1 ELSE (k - 6) % 30 + 1 END AS jday
  FROM (
    SELECT date, n - (365 * (y - 1) + (8 * y + 21) // 33) AS k FROM (
      SELECT date, n, 1 + (33 * n + 3) // 12053 AS y FROM (
        SELECT DISTINCT date, CAST(date - DATE '0622-03-21' AS BIGINT) AS n FROM visits))) d2
) j
WHERE j.date = d.date
"""

ACTIVE_USERS_WEB_SQL = _ACTIVE_USERS_SQL.format(
    by="device_category,", dby="d.device_category AS category,",
    match="AND u.device_category = d.device_category",
)
ACTIVE_USERS_TOTAL_SQL = _ACTIVE_USERS_SQL.format(by="", dby="", match="")

NEW_VS_RETURNING_SQL = VISITS_SQL + """
, f AS (SELECT user_id, min(date) AS first_date FROM visits GROUP BY user_id)
SELECT v.view_id, v.date, CASE WHEN f.first_date = v.date THEN 'new' ELSE 'returning' END AS user_type,
  count(DISTINCT v.user_id) AS users, count(DISTINCT (v.user_id, v.view_id, v.session_index)) AS sessions
FROM visits v JOIN f USING (user_id) GROUP BY ALL
"""
