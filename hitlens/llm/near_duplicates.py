"""N-gram Jaccard join: which documents share nearly all runs of five words.

MinHash banding proposes candidates: texts meet when all minimum hashes of one
of their bands (called trees below) are equal. Where that links many texts, such
as pages of one template, texts that met are first compared by all their minimum
hashes, and only those that may be similar enough stay together. Candidates are
then compared exactly, many at once, so that pairs are counted but never written
out. Equal texts are joined first and stand for one another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm import words
from hitlens.llm.columns import annotate
from hitlens.llm.components import components
from hitlens.llm.staging import staged
from hitlens.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 32
LONGEST_PREFIX = 12
RECALL = 0.999
TILE_TEXTS, TILE_BYTES = 512, 4 << 20
"""Texts compared at once: so many, or so many bytes."""
DENSE_CELLS = 4 << 20
TILE_SKETCHES = 1 << 15
"""Minimum hashes of so many texts are compared at once."""
SPREADS = 5
"""Texts part when they share fewer minimum hashes than similar ones do, by so many standard deviations."""


def prefix_length(similarity: float = SIMILARITY, trees: int = TREES, recall: float = RECALL) -> int:
    """Shorten the matched prefix until a pair just similar enough meets in some tree with the wanted probability."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of five words of each text, and the text of each; a shorter text is one run."""
    hashes, _, bounds = words.word_hashes(*words.text_bytes(texts), words.SPACED)
    size = np.diff(bounds)
    runs, places = words.windows(hashes, bounds, SHINGLE_WORDS)
    found, rows = [runs], [words.row_of(places, bounds)]
    for n in range(1, SHINGLE_WORDS):
        if (size == n).any():
            runs, places = words.windows(hashes, bounds, n)
            row = words.row_of(places, bounds)
            found.append(runs[size[row] == n])
            rows.append(row[size[row] == n])
    found, rows = np.concatenate(found), np.concatenate(rows)
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
    return found[first], rows[first]


def prefixes(length: int, trees: int = TREES, sketch: bool = False) -> Callable[[], Callable[[pa.Array], list[pa.Array]]]:
    """A key for each tree: the hash of the first `length` minimum hashes of its signature; none without words.

    `sketch` adds the last byte of each of these minimum hashes.
    """
    rng = np.random.default_rng(8)
    factors = rng.integers(1, 1 << 31, (trees, length), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = rng.integers(0, 1 << 32, (trees, length), dtype=np.uint32)

    def compute(texts: pa.Array) -> list[pa.Array]:
        found, rows = shingles(texts)
        filled, starts = np.unique(rows, return_index=True)
        keys = np.zeros((len(filled), trees), np.uint64)
        low = np.zeros((len(texts), trees, length), np.uint8)
        if len(filled):
            runs = (found >> np.uint64(32)).astype(np.uint32)
            work = np.empty_like(runs)
            for tree in range(trees):
                keys[:, tree] = tree + 1
                for k in range(length):
                    np.bitwise_xor(runs, masks[tree, k], out=work)
                    np.multiply(work, factors[tree, k], out=work)
                    least = np.minimum.reduceat(work, starts)
                    keys[:, tree] = words.mix(keys[:, tree] * np.uint64(31) + least)
                    low[filled, tree, k] = least & 0xFF
        ends = np.searchsorted(filled, np.arange(len(texts) + 1)) * trees
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel().view(np.int64)))
        return [lists, pa.array([x.tobytes() for x in low], pa.binary())] if sketch else [lists]

    return lambda: compute


def _shared_runs(found: np.ndarray, rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each left text shares with each right one."""
    _, column, times = np.unique(found, return_inverse=True, return_counts=True)
    several = times[column] > 1
    column = (np.cumsum(times > 1) - 1)[column[several]]
    rows = rows[several]
    order = np.argsort(column, kind="stable")
    column, rows = column[order], rows[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    total = max(len(left), len(right), int(rows.max(initial=0)) + 1, int(max(left.max(initial=0), right.max(initial=0))) + 1)
    width = max(1, DENSE_CELLS // total)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        cells = np.zeros((total, min(width, int(column[b - 1]) + 1 - start)), np.float32)
        cells[rows[a:b], column[a:b] - start] = 1
        shared += cells[left] @ cells[right].T
    return shared


def compare(texts: pa.Array, ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray,
            similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare each left text with each right one; both may be the same texts.

    Returns for every text the documents it links to and the least id that
    links lead to.
    """
    found, rows = shingles(texts)
    size = np.bincount(rows, minlength=len(ids))
    shared = _shared_runs(found, rows, left, right)
    linked = shared >= similarity * (size[left][:, None] + size[right][None, :] - shared) - 1e-4
    linked &= (ids[left][:, None] != ids[right][None, :]) & (shared > 0)
    links = np.zeros(len(ids), np.int64)
    links[left] = linked @ copies[right]
    links[right] = linked.T @ copies[left]
    a, b = np.nonzero(linked)
    a, b = left[a], right[b]
    least = ids.copy()
    while True:
        low = np.minimum(least[a], least[b])
        after = least.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        if (after == least).all():
            return links, least
        least = after


def close_groups(sketches: np.ndarray, ids: np.ndarray, share: float) -> np.ndarray:
    """The least id that each text reaches through texts that share so many of their minimum hashes.

    A text that is reached is not compared again with those found before, so a group of near copies costs few comparisons.
    """
    need, least = share * sketches.shape[1], ids.copy()
    rest, places = sketches, np.arange(len(ids))
    while len(rest):
        group, waiting = [places[:1]], [rest[:1]]
        rest, places = rest[1:], places[1:]
        while waiting and len(rest):
            one = waiting.pop()
            if len(one) > 1:
                waiting.append(one[1:])
            near = np.count_nonzero(rest == one[0], axis=1) >= need
            if near.any():
                group.append(places[near])
                waiting.append(rest[near])
                rest, places = rest[~near], places[~near]
        members = np.concatenate(group)
        least[members] = ids[members].min()
    return least


def _sift(similarity: float) -> Callable[[pa.Table], pa.RecordBatch]:
    """Link the texts of one tile or two that may be similar enough."""

    def judged(rows: pa.Table) -> pa.RecordBatch:
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(rows.num_rows, -1)
        ids = rows["id"].to_numpy()
        least = close_groups(sketches, ids, similarity - SPREADS * (similarity * (1 - similarity) / sketches.shape[1]) ** 0.5)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(least)], names=["a", "b"]).filter(pa.array(ids != least))

    return judged


def _verify(similarity: float) -> Callable[[pa.Table], pa.RecordBatch]:
    """Compare the texts of one tile with each other, or those of two tiles."""

    def judged(rows: pa.Table) -> pa.RecordBatch:
        side = rows["tile"].to_numpy() == rows["low"].to_numpy()
        everything = np.arange(rows.num_rows)
        one = rows["low"][0] == rows["high"][0]
        left, right = (everything, everything) if one else (everything[side], everything[~side])
        ids = rows["id"].to_numpy()
        links, least = compare(rows["text"].combine_chunks(), ids, rows["copies"].to_numpy(), left, right, similarity)
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(least)], names=["id", "links", "least"])

    return judged


def _each_pair_of_tiles(rows: DataFrame, judged: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Bring every two tiles of a component together, and each tile on its own.

    `rows` has component, the number of its tiles, the row's own tile and what `judged` needs.
    """
    names = ["component", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            keys = np.stack([batch.column(n).to_numpy() for n in names], 1)
            ends = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            if waiting and any(waiting[0].column(n)[0] != batch.column(n)[0] for n in names):
                yield judged(pa.Table.from_batches(waiting))
                waiting = []
            for start, end in zip([0, *ends], [*ends, batch.num_rows]):
                waiting.append(batch.slice(start, end - start))
                if end < batch.num_rows:
                    yield judged(pa.Table.from_batches(waiting))
                    waiting = []
        if waiting:
            yield judged(pa.Table.from_batches(waiting))

    pairs = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), *(c for c in rows.columns if c != "tiles"))
    return pairs.repartition(*names).sortWithinPartitions(*names).mapInArrow(run, schema)


def _dealt(rows: DataFrame, tiles: Column) -> DataFrame:
    """Deal the rows of each component to its tiles; `tiles` is how many it needs."""
    counts = rows.groupBy("component").agg(F.greatest(F.ceil(tiles), F.lit(1)).cast("int").alias("tiles"))
    return rows.join(counts, "component").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))


def _parted(crowded: DataFrame, similarity: float) -> DataFrame:
    """Components of the texts that may be similar enough to another that they met: node, component."""
    signed = staged(annotate(crowded, prefixes(prefix_length(similarity), sketch=True), "keys array<long>, sketch binary", ["id"]), "sketches")
    met = signed.select("document.id", "sketch", F.explode("keys").alias("component"))
    links = _each_pair_of_tiles(_dealt(met, F.count("*") / TILE_SKETCHES), _sift(similarity), "a long, b long")
    return components(links)


def link_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, keep: list[str] | None = None) -> DataFrame:
    """Group documents whose sets of five-word runs have a Jaccard similarity of at least `similarity`.

    Returns the kept columns in `document`, with class_id (the least doc_id
    that links lead to), n_links (other documents that are equal or similar
    enough) and first (true for one document of each class, the one with the
    least doc_id). Words are runs without white space. Equal texts are always
    linked, empty ones too. A document with null text is a class of its own,
    and a class without any doc_id has a null class_id.
    """
    own_key = "_text_key"
    while own_key in documents.columns:
        own_key += "_"
    rows = documents.withColumn(own_key, F.unhex(F.md5("text")))
    kept = keep or documents.columns
    signed = staged(annotate(rows, prefixes(prefix_length(similarity)), "keys array<long>", [*kept, own_key]).select(
        F.struct(*(F.col(f"document.`{c}`") for c in kept)).alias("document"), F.col(f"document.{own_key}").alias("text_key"),
        "keys", F.monotonically_increasing_id().alias("row")), "signatures")
    texts = staged(signed.where("text_key is not null").groupBy("text_key").agg(
        F.min("row").alias("id"), F.min("document.doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("keys").alias("keys")), "texts")

    met = texts.select("id", F.explode("keys").alias("key"))
    runs = met.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = components(met.join(runs, "key").select(F.col("id").alias("a"), "b"))

    sizes = texts.join(groups, texts["id"] == groups["node"]).select("text_key", "id", "copies", "component")
    chosen = documents.select("text").withColumn("text_key", F.unhex(F.md5("text"))).join(sizes, "text_key")
    candidates = staged(chosen.groupBy("id", "text_key", "copies", "component").agg(F.first("text").alias("text")), "candidates")
    needed = F.greatest(F.count("*") / TILE_TEXTS, F.sum("bytes") / TILE_BYTES)
    dealt = staged(_dealt(candidates.select("id", "component", F.octet_length("text").alias("bytes")), needed), "dealt")
    crowded = dealt.where("tiles > 1").select("id")
    parted = _parted(candidates.select("id", "text").join(crowded, "id"), similarity)
    moved = dealt.where("tiles > 1").select("id", "bytes").join(parted, F.col("id") == F.col("node")).select("id", "component", "bytes")
    places = dealt.where("tiles = 1").unionByName(_dealt(moved, needed)).drop("bytes")
    judged = staged(_each_pair_of_tiles(
        candidates.select("id", "copies", "text").join(places, "id"), _verify(similarity), "id long, links long, least long"), "links")

    classes = components(judged.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = judged.groupBy("id").agg(F.sum("links").alias("links"))
    known = texts.join(links, "id", "left").join(classes, texts["id"] == classes["node"], "left").select(
        "text_key", "copies", "doc_id", "links", F.coalesce("component", "id").alias("component"), "id")
    heads = known.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.min_by("id", F.struct(F.col("doc_id").isNull(), "doc_id", "id")).alias("head"))
    named = known.join(heads, "component").select(
        "text_key", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), (F.col("id") == F.col("head")).alias("head"))
    chosen_rows = signed.where("text_key is not null").groupBy("text_key").agg(
        F.min_by("row", F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "row")).alias("first_row"))
    found = signed.drop("keys").join(named.join(chosen_rows, "text_key"), "text_key", "left")
    return found.select(
        "document", F.when(F.col("text_key").isNull(), F.col("document.doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("text_key").isNull(), True).otherwise(F.col("head") & (F.col("row") == F.col("first_row"))).alias("first"))


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Group the near copies among the documents: doc_id, class_id, n_links."""
    found = link_near_duplicates(read_table(spark, base, "documents"), keep=["doc_id"])
    return found.select("document.doc_id", "class_id", "n_links")
