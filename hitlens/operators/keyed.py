"""Keyed table operators: rows a target lacks, and updates that never insert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Source rows whose key the target lacks."""
    return source.join(target.select(key).distinct(), key, "left_anti")


def update_by_key(target: DataFrame, changes: DataFrame, key, cols: list[str], scope=None) -> DataFrame:
    """Overwrite `cols` of target rows whose key (a column or list of columns) is in `changes`.

    Never inserts. `scope` optionally limits which target rows may change.
    Changes holding a key twice are rejected.
    """
    keys = [key] if isinstance(key, str) else list(key)
    repeated = changes.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError(f"changes hold repeated values of {keys}")
    new = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn("_matched", F.lit(True))
    j = target.join(new, keys, "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    if scope is not None:
        hit = hit & scope
    return j.select(
        *[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c) for c in target.columns]
    )
