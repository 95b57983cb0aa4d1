"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hitlens.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a result once and read it back, so that nothing before it runs again.

    The table lies under spark.checkpoint.dir, outlives lost executors and may
    be removed once the session ends.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
