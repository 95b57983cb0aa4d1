"""Made-up rows for tests: only the columns that matter are named."""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import _parse_datatype_string

from hitlens.sources.tables import SCHEMAS


def at(text: str) -> dt.datetime:
    """A UTC time from `03-01 12:00`, in 2024."""
    return dt.datetime.strptime(f"2024-{text}", "%Y-%m-%d %H:%M").replace(tzinfo=dt.timezone.utc)


def table(spark: SparkSession, name: str, rows: list[dict], **defaults) -> DataFrame:
    schema = _parse_datatype_string(SCHEMAS[name])
    return spark.createDataFrame([tuple((defaults | r).get(f.name) for f in schema) for r in rows], schema)


def hits(spark: SparkSession, *rows: dict) -> DataFrame:
    """Pageviews of user 1 in view `v`, numbered in order, unless a row says otherwise."""
    number = count(1)
    made = [{"hit_id": next(number), **r, "ts": at(r["ts"]), "loaded_at": at(r["ts"])} for r in rows]
    return table(spark, "hits", made, user_id=1, view_id="v", hit_type="pageview", page_path="/", source="s", medium="m", campaign="", os="", device_category="", ad_content="")
