"""Merkle fixity audit of WARC archives and their replicas.

Records are hashed, the hashes of each range of offsets are hashed together,
and so on up to one root for each archive. Replicas with equal roots are
equal. Where roots differ, only branches that differ are followed down, so an
audit reads little besides the roots once the trees are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.llm.staging import staged

RANGE_BYTES = 1 << 20
FANOUT = 16
RECORDS_PER_ARCHIVE = 1000
NODE = ["archive", "level", "node"]


def warc_records(pages: DataFrame, fetched: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Lay web pages out as WARC 1.1 resource records: archive, offset, url, record.

    Archives hold about a thousand records each; an offset is the sum of the
    sizes before it. A null html is an empty body, a null url an empty one.
    """
    archives = F.lit(pages.count() // RECORDS_PER_ARCHIVE + 1)
    body, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    key = F.md5(F.concat_ws("\n", F.col("page_id").cast("string"), url))
    uuid = F.regexp_replace(key, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid, F.lit(">\r\nWARC-Date: " + fetched + "\r\nWARC-Target-URI: "), url,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    laid = pages.select(F.format_string("%08d.warc", F.pmod(F.xxhash64("page_id", "url", "html"), archives)).alias("archive"), "page_id", "url", record.cast("binary").alias("record"))
    before = Window.partitionBy("archive").orderBy("page_id", "url", "record").rowsBetween(Window.unboundedPreceding, -1)
    return laid.select("archive", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "url", "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """The SHA-256 of every record by archive and offset; repeated rows count once."""
    return records.select("archive", F.col("offset").cast("long").alias("offset"), F.sha2("record", 256).alias("hash")).distinct()


def fixity_tree(hashes: DataFrame, levels: int) -> DataFrame:
    """All nodes above the records: archive, level, node, hash.

    A node of level 0 covers RANGE_BYTES of offsets, one of each next level
    FANOUT nodes, so a group holds the records that fit into a range, or
    FANOUT hashes.
    """
    part, size = hashes.select("archive", F.col("offset").alias("place"), "hash"), RANGE_BYTES
    tree = None
    for level in range(levels):
        joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "hash"))), lambda x: F.concat_ws(":", x["place"], x["hash"])), "\n")
        part = part.groupBy("archive", F.floor(F.col("place") / size).cast("long").alias("node")).agg(F.sha2(joined, 256).alias("hash"))
        rows = part.select("archive", F.lit(level).alias("level"), "node", "hash")
        tree = rows if tree is None else tree.unionByName(rows)
        part, size = part.withColumnRenamed("node", "place"), FANOUT
    return tree


def _levels(hashes: DataFrame) -> int:
    """Levels needed until one node covers the largest archive."""
    most, levels = hashes.agg(F.max("offset")).first()[0] or 0, 1
    while most >= RANGE_BYTES * FANOUT ** (levels - 1):
        levels += 1
    return levels


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Locate what differs between two copies of archives: archive, offset, status, hash, replica_hash.

    Both have archive, offset and record. Status is `damaged` if the record at
    an offset differs, `missing` if the replica has none there and `added` if
    only the replica has one. Equal copies give no rows. A null record is a
    record with a null hash. Of several records at one offset, those that both
    copies hold are right, and the others are paired in the order of their hashes.
    """
    hashes = [staged(record_hashes(r), "records") for r in (original, replica)]
    levels = max(map(_levels, hashes))
    trees = [staged(fixity_tree(h, levels), "nodes") for h in hashes]
    differing = None
    for level in range(levels - 1, -1, -1):
        a, b = (t.where(F.col("level") == level).select("archive", "node", F.col("hash").alias(name)) for t, name in zip(trees, ("hash_a", "hash_b")))
        if differing is not None:
            above = differing.select("archive", F.col("node").alias("parent"))
            a, b = (x.withColumn("parent", F.floor(F.col("node") / FANOUT).cast("long")).join(above, ["archive", "parent"], "left_semi").drop("parent") for x in (a, b))
        differing = a.join(b, ["archive", "node"], "full").where("not hash_a <=> hash_b").select("archive", "node")
    original_side, replica_side = (
        h.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES).cast("long")).join(differing, ["archive", "node"], "left_semi").withColumn("side", F.lit(side))
        for h, side in zip(hashes, (1, -1)))
    single = original_side.unionByName(replica_side).groupBy("archive", "offset", "hash").agg(F.sum("side").alias("side")).where("side != 0")
    nth = F.row_number().over(Window.partitionBy("archive", "offset", "side").orderBy("hash"))
    first, second = F.col("side") == 1, F.col("side") == -1
    status = F.when(~F.bool_or(second), "missing").when(~F.bool_or(first), "added").otherwise("damaged")
    return single.withColumn("nth", nth).groupBy("archive", "offset", "nth").agg(
        status.alias("status"), F.max(F.when(first, F.col("hash"))).alias("hash"), F.max(F.when(second, F.col("hash"))).alias("replica_hash")).drop("nth")
