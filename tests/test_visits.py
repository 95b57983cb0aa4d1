"""Visit assignment checked against a plain window over each user's whole history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hitlens.functions.text import utc_date
from hitlens.operators.hits import assign_visits, search_outcomes, sessionize
from hitlens.sources.tables import SCHEMAS, read_hits

UTC = dt.timezone.utc


def brute_force(hits):
    h = hits.dropDuplicates(["hit_id"]).withColumn("date", utc_date("ts"))
    w = Window.partitionBy("user_id", "view_id").orderBy("ts", "hit_id")
    prev = F.lag("ts").over(w)
    new = prev.isNull() | (F.lag("date").over(w) != F.col("date")) | (
        (F.unix_micros("ts") - F.unix_micros(prev)) > 30 * 60 * 1_000_000
    )
    h = h.withColumn("new", new).withColumn(
        "session_index", F.sum(F.col("new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    v = Window.partitionBy("user_id", "view_id", "session_index").orderBy("ts", "hit_id")
    return h.select(
        "hit_id", "user_id", "view_id", "ts", "date", "session_index",
        F.first("ts").over(v).alias("session_start"),
        F.first("page_path").over(v).alias("landing_path"),
        F.first(F.concat("source", F.lit(" / "), "medium")).over(v).alias("source_medium"),
    )


def made_up_hits(spark):
    """Hand-made hits: gaps of exactly 30 minutes, equal times, midnight, repeats, a long visit."""
    base = dt.datetime(2024, 3, 1, 23, 0, tzinfo=UTC)
    rows = []

    def hit(i, user, t, path="/", view="v1", source="s", medium="m"):
        rows.append((i, t, user, view, "pageview", "mobile", "iOS", source, medium, "c", "k", "a", None, path,
                     None, None, None, None, None, None, None, None, None, None, None, None, None, None, None,
                     None, t))

    hit(1, 1, base)
    hit(2, 1, base + dt.timedelta(minutes=30))
    hit(3, 1, base + dt.timedelta(minutes=60, microseconds=1))
    hit(4, 1, base + dt.timedelta(minutes=60, microseconds=1), path="/same-time")
    hit(5, 1, base + dt.timedelta(minutes=61))
    hit(5, 1, base + dt.timedelta(minutes=61))
    hit(6, 2, base, view="v1")
    hit(7, 2, base + dt.timedelta(minutes=5), view="v2")
    for k in range(200):
        hit(100 + k, 3, base - dt.timedelta(hours=20) + dt.timedelta(minutes=7 * k), path=f"/p{k % 3}")
    return spark.createDataFrame(rows, SCHEMAS["hits"])


@pytest.mark.parametrize("bucket", [1, 5, 15, 30])
def test_buckets_agree_with_whole_history(spark, bucket):
    hits = made_up_hits(spark)
    got = assign_visits(hits, visit_fields=("page_path", "source", "medium"), bucket_minutes=bucket).select(
        "hit_id", "user_id", "view_id", "ts", "date", "session_index", "session_start",
        F.col("visit.page_path").alias("landing_path"),
        F.concat(F.col("visit.source"), F.lit(" / "), F.col("visit.medium")).alias("source_medium"),
    )
    a = sorted(map(tuple, got.collect()))
    b = sorted(map(tuple, brute_force(hits).collect()))
    assert a == b


def test_bucket_longer_than_gap_is_refused(spark):
    with pytest.raises(ValueError):
        assign_visits(made_up_hits(spark), bucket_minutes=60)


def test_gap_rules(spark):
    s = {r.hit_id: r.session_index for r in sessionize(made_up_hits(spark)).collect()}
    assert s[1] == s[2] == 1
    assert s[3] == s[4] == s[5] == 2
    assert s[6] == 1 and s[7] == 1


def test_tables_match_whole_history(spark, odd, medium):
    for base in (odd, medium):
        hits = read_hits(spark, base)
        assert sorted(map(tuple, sessionize(hits).collect())) == sorted(map(tuple, brute_force(hits).collect()))


def test_search_outcomes_match_whole_visit_window(spark, odd):
    hits = read_hits(spark, odd)
    got = search_outcomes(assign_visits(hits, visit_fields=())).select("hit_id", "is_exit", "is_refinement")
    b = brute_force(hits).join(hits.dropDuplicates(["hit_id"]).select("hit_id", "hit_type", "search_term"), "hit_id")
    w = Window.partitionBy("user_id", "view_id", "session_index").orderBy("ts", "hit_id")
    b = b.withColumn("is_exit", F.lead("ts").over(w).isNull())
    s = b.where((F.col("hit_type") == "pageview") & F.col("search_term").isNotNull())
    s = s.withColumn("is_refinement", F.coalesce(F.lead("search_term").over(w) != F.col("search_term"), F.lit(False)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, s.select("hit_id", "is_exit", "is_refinement").collect()))


def test_hot_copy_group_and_hot_user(spark):
    """One hit repeated 500 times and one user holding most hits give the same visits as a plain window."""
    base = made_up_hits(spark)
    repeated = base.where("hit_id = 1").withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(512)))).drop("_k")
    hits = base.unionByName(repeated)
    assert hits.where("hit_id = 1").count() == 513
    a = sorted(map(tuple, sessionize(hits).collect()))
    b = sorted(map(tuple, brute_force(hits).collect()))
    assert a == b and len(a) == base.dropDuplicates(["hit_id"]).count()
