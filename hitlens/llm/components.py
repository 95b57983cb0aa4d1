"""Connected components of graphs that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.llm.staging import staged


def _toward_least(edges: DataFrame, both: bool) -> DataFrame:
    """Link each node's neighbours to the least node around it: the larger ones, or with `both` false the smaller ones."""
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both else edges
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    met = around.join(least, "a")
    moved = met.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if both else \
        met.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e")).select("e.*")
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: node, component (its least node).

    `edges` has columns a and b of one type. Rounds of star contraction, each
    written to the shared folder, end when nothing changes; their number grows
    with the logarithm of the graph. Minima are combined before they are
    shuffled, so a node may have any number of neighbours. Null ends are ignored.
    """
    stars = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        stars = staged(stars, "stars")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        stars = _toward_least(_toward_least(stars, both=True), both=False)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
