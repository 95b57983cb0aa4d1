"""Attribution merge and e-mail rates on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from hitlens.operators.keyed import update_by_key
from hitlens.plans.marketing import app_attribution, email_campaigns

D = dt.date
KEY = "app_token string, environment string, date date, tracker_token string, network string, campaign string, adgroup string, creative string, region string, os_name string"


def test_attribution_key_only_in_events(spark):
    deliverables = spark.createDataFrame(
        [("app", "live", D(2024, 1, 1), " t1 ", None, "c", "g", "cr", "r", "ios", 5, 2, 7),
         ("app", "live", D(2024, 1, 1), " t1 ", None, "c", "g", "cr", "r", "ios", 5, 2, 7)],
        KEY + ", clicks long, installs long, sessions long",
    )
    events = spark.createDataFrame(
        [("app", "live", D(2024, 1, 1), "t2", None, "c", "g", "cr", "r", "ios", 3, 12.9),
         ("app", "live", D(2024, 1, 1), "t1", None, "c", "g", "cr", "r", "ios", None, -3.7)],
        KEY + ", revenue_events long, revenue double",
    )
    got = {r.tracker_token: r for r in app_attribution(deliverables, events).collect()}
    assert (got["t2"].clicks, got["t2"].installs, got["t2"].sessions, got["t2"].revenue) == (0, 0, 0, 12)
    assert (got["t1"].clicks, got["t1"].sessions, got["t1"].revenue_events, got["t1"].revenue) == (5, 7, 0, -3)


def test_rates_and_counters(spark):
    campaigns = spark.createDataFrame(
        [(1, "n", None, dt.datetime(2024, 1, 1, 22, tzinfo=dt.timezone.utc), 3)],
        "id long, name string, subject string, created timestamp, status int",
    )
    summaries = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), " 100 ", "0", "0", "n/a"),
         (1, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "5", "5", "5", "5")],
        "campaign_id long, fetched_at timestamp, sent string, opened string, unique_clicks string, unsubscribe string",
    )
    r = email_campaigns(campaigns, summaries, with_load_time=False).first()
    assert (r.Sent, r.Opened, r.Clicks, r.Unsubscribe) == (100, 0, 0, None)
    assert (r.OpenRate, r.ClickRate, r.CTR) == (0.0, 0.0, None)
    assert r.Date == D(2024, 1, 1)


def test_update_by_key_rejects_repeated_keys(spark):
    target = spark.createDataFrame([(1, 1)], "ID long, Sent long")
    changes = spark.createDataFrame([(1, 2), (1, 3)], "ID long, Sent long")
    with pytest.raises(ValueError):
        update_by_key(target, changes, "ID", ["Sent"])
