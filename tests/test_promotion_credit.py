import datetime as dt
import random

from hitlens.plans.engagement import sums_after_clicks

SCHEMA = "user_id long, visit int, at struct<ts: timestamp, hit_id: long>, is_click boolean, revenue long, label string"


def test_sums_after_clicks_equal_a_plain_sum(spark):
    draw = random.Random(4)
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    events = []
    for hit in range(600):
        click = draw.random() < 0.3
        at = (start + dt.timedelta(seconds=draw.randrange(0, 80_000, 450)), hit // 2)
        events.append((draw.choice([None, 1, 1, 1, 2]), draw.choice([0, 1]), at, click, None if click else draw.randrange(100), f"e{hit}"))
    rows = spark.createDataFrame(events, SCHEMA)
    found = sums_after_clicks(rows, ["user_id", "visit"], {"revenue": "later"}).collect()
    expected = {e[5]: sum(o[4] or 0 for o in events if o[:2] == e[:2] and o[2] > e[2]) for e in events if e[3]}
    assert {r["label"]: r["later"] for r in found} == expected
