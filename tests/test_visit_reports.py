"""Visit engagement against a brute-force computation over sessionized hits."""

from __future__ import annotations

import numpy as np

from hitlens.operators.hits import sessionize
from hitlens.plans.visits import visit_engagement
from hitlens.sources.tables import read_hits


def test_visit_engagement_matches_brute_force(spark, odd):
    hits = read_hits(spark, odd)
    s = sessionize(hits).toPandas()
    per_visit = s.groupby(["user_id", "view_id", "session_index"]).agg(
        date=("date", "first"), hits=("hit_id", "count"), first=("ts", "min"), last=("ts", "max")
    ).reset_index()
    per_visit["seconds"] = (per_visit["last"] - per_visit["first"]).dt.total_seconds()
    got = visit_engagement(hits).toPandas().set_index(["view_id", "date"])
    for (view, date), g in per_visit.groupby(["view_id", "date"]):
        row = got.loc[(view, date)]
        assert row.visits == len(g)
        assert abs(row.mean_hits - g.hits.mean()) < 1e-9
        assert abs(row.mean_seconds - g.seconds.mean()) < 1e-6
        assert row.median_hits == int(np.percentile(g.hits, 50, method="inverted_cdf"))
    assert len(got) == per_visit.groupby(["view_id", "date"]).ngroups
