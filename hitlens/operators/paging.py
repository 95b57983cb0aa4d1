"""Pages of a totally ordered table, without funnelling the table through one task.

The table is cut into ranges of the ordering columns and each range is sorted
by its own task. Row counts per range give each range's first position, so a
row's position follows from its range and its place within it.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.session import shared

# monotonically_increasing_id holds the partition above these bits and the row within it below.
_ROW_BITS = 33


def ordered_page(df: DataFrame, order: list[str], limit: int, offset: int = 0, ranges: int = 64) -> DataFrame:
    """Rows at positions offset+1 .. offset+limit of `df` ordered by `order` ascending, NULLs first."""
    if limit <= 0:
        return df.limit(0)
    placed = shared(
        df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    part = F.shiftright("_place", _ROW_BITS)
    counts = placed.groupBy(part.alias("part")).count().orderBy("part").collect()
    before = accumulate((r["count"] for r in counts), initial=0)
    wanted = {r["part"]: n for r, n in zip(counts, before) if n < offset + limit and n + r["count"] > offset}
    if not wanted:
        return df.limit(0)
    starts = F.create_map(*[F.lit(x) for pair in wanted.items() for x in pair])
    position = starts[part] + F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1
    return (
        placed.where(part.isin(list(wanted)))
        .withColumn("_place", position)
        .where(F.col("_place").between(offset + 1, offset + limit))
        .orderBy("_place")
        .drop("_place")
    )
