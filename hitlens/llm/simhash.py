"""SimHash near-duplicates: which texts have fingerprints that differ in few bits.

Two fingerprints that differ in at most two bits differ in at most one bit of
their lower or of their upper half. In each half, the words of a Hamming code
serve as anchors: every half lies within one bit of an anchor. A fingerprint is
therefore sent to all anchors within two bits, where it meets every other one
that differs from it in at most one bit of that half. Only fingerprints at one
anchor are compared.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm import words
from hitlens.llm.columns import annotate
from hitlens.llm.components import components
from hitlens.llm.staging import staged
from hitlens.sources.tables import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_DIFFERENT_BITS = 2
CODE_BITS = 31
"""Bits of a half that the code covers; the highest bit of a half counts only in the comparison."""
RADIUS = 1
COMPARED_AT_ONCE = 256
"""Fingerprints compared with one another at an anchor; those of fuller anchors are linked by their neighbours."""
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _shingles(text: bytes) -> Iterator[list[bytes]]:
    """The runs of three words of a text, repeats included, a part of the text at a time; a shorter text is one run."""
    before: list[bytes] = []
    at, any_run = 0, False
    while at < len(text):
        cut = _SPACE.search(text, at + words.BLOCK_BYTES)
        end = cut.start() if cut else len(text)
        found = before + text[at:end].lower().split()
        if len(found) >= SHINGLE_WORDS:
            any_run = True
            yield list(map(b" ".join, zip(*(found[k:] for k in range(SHINGLE_WORDS)))))
        before, at = found[1 - SHINGLE_WORDS :], end
    if before and not any_run:
        yield [b" ".join(before)]


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The 64-bit fingerprint of every text: a bit is set if it is in over half of the shingles' hashes."""
    data, bounds = words.text_bytes(texts)
    hashes: list[int] = []
    starts, rows = [], []
    ones, total = np.zeros((len(texts), 64), np.int64), np.zeros(len(texts), np.int64)

    def count() -> None:
        if hashes:
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
            np.add.at(ones, rows, np.add.reduceat(bits, starts, axis=0, dtype=np.int32))
            np.add.at(total, rows, np.diff([*starts, len(hashes)]))
        for part in (hashes, starts, rows):
            part.clear()

    for row in range(len(texts)):
        for runs in _shingles(data[bounds[row] : bounds[row + 1]].tobytes()):
            starts.append(len(hashes))
            rows.append(row)
            hashes.extend(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)))
            if len(hashes) > words.BLOCK_BYTES // 8:
                count()
    count()
    return np.packbits(2 * ones > total[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _fingerprint_column() -> Callable[[pa.Array], list[pa.Array]]:
    return lambda texts: [pa.array(fingerprints(texts).view(np.int64))]


def anchor_masks() -> list[list[int]]:
    """For each syndrome of the Hamming code, the bits to flip for every code word within two bits.

    The syndrome of a word is the exclusive or of the places (from 1) of its
    set bits; flipping places whose exclusive or is the syndrome gives a code word.
    """
    bit = [1 << place - 1 for place in range(1, CODE_BITS + 1)]
    found: list[list[int]] = []
    for syndrome in range(CODE_BITS + 1):
        one = [bit[syndrome - 1]] if syndrome else [0]
        two = [bit[i - 1] | bit[(i ^ syndrome) - 1] for i in range(1, CODE_BITS + 1) if i < i ^ syndrome]
        found.append(one + two if syndrome else one)
    return found


def anchors(half: Column) -> Column:
    """The code words within two bits of a half (its lower 31 bits)."""
    syndrome = F.lit(0)
    for k in range(CODE_BITS.bit_length()):
        places = sum(1 << place - 1 for place in range(1, CODE_BITS + 1) if place >> k & 1)
        syndrome += F.bit_count(half.bitwiseAND(F.lit(places))) % 2 * (1 << k)
    masks = F.array(*(F.array(*map(F.lit, m)).cast("array<long>") for m in anchor_masks()))
    return F.transform(masks[syndrome.cast("int")], lambda mask: half.bitwiseXOR(mask))


def _linked_at_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each anchor; rows come sorted by anchor.

    Yields a tree of links over the fingerprints that hang together, not every pair.
    """
    kept = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([kept, np.stack([batch.column(n).to_numpy() for n in ("anchor", "fingerprint")])], axis=1)
        # the last anchor may go on in the next batch
        whole = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
        yield _tree(rows[:, :whole])
        kept = rows[:, whole:]
    yield _tree(kept)


def _tree(rows: np.ndarray) -> pa.RecordBatch:
    anchor, fingerprint = rows
    pairs = [np.zeros((2, 0), np.int64)]
    for step in range(1, COMPARED_AT_ONCE):
        one = np.flatnonzero(anchor[step:] == anchor[:-step])
        if not len(one):
            break
        near = one[np.bitwise_count((fingerprint[one] ^ fingerprint[one + step]).view(np.uint64)) <= MOST_DIFFERENT_BITS]
        pairs.append(np.stack([near, near + step]))
    a, b = np.concatenate(pairs, axis=1)
    least = np.arange(len(anchor))
    while (least[a] != least[b]).any():
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
    moved = np.flatnonzero(least != np.arange(len(least)))
    return pa.RecordBatch.from_arrays([pa.array(fingerprint[moved]), pa.array(fingerprint[least[moved]])], names=["a", "b"])


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links between distinct fingerprints that join all that differ in at most two bits: a, b.

    Links that follow from others may be missing. An anchor with many
    fingerprints isn't compared: its fingerprints are sent to all words that
    differ from them in at most one bit. Whatever meets there differs in at
    most two bits, and at most 65 fingerprints can meet.
    """
    halves = F.array(*(F.struct(F.lit(k).cast("long").alias("half"), F.shiftrightunsigned("fingerprint", 32 * k).bitwiseAND(F.lit((1 << CODE_BITS) - 1)).alias("word")) for k in (0, 1)))
    sent = distinct.select("fingerprint", F.explode(halves).alias("h")).select(
        "fingerprint", F.col("h.half"), F.explode(anchors(F.col("h.word"))).alias("word")).select(
        F.shiftleft("half", CODE_BITS + 1).bitwiseOR(F.col("word")).alias("anchor"), "fingerprint")
    sizes = sent.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    # the size of `sent` is estimated without its 31 or more rows for each fingerprint, so it would be broadcast however long it is
    met = staged(sent.join(sizes.hint("merge"), "anchor"), "anchors")
    few = met.where(F.col("n") <= COMPARED_AT_ONCE).select("anchor", "fingerprint")
    compared = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_linked_at_anchors, "a long, b long")

    around = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), k) for k in range(64)))
    many = met.where(F.col("n") > COMPARED_AT_ONCE).select("fingerprint").distinct()
    neighbours = many.select("fingerprint", F.explode(F.transform(around, lambda bit: F.col("fingerprint").bitwiseXOR(bit))).alias("word"))
    meeting = neighbours.groupBy("word").agg(F.collect_list("fingerprint").alias("all")).where("size(all) > 1")
    joined = meeting.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).where("a != b")
    return compared.unionByName(joined).distinct()


def link_fingerprints(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Group documents whose texts have close fingerprints, directly or through others.

    Returns the kept columns in `document`, with fingerprint (long) and
    component_id, the least doc_id that links lead to. Null and empty texts
    have fingerprint 0 and are linked like any other; a group without any
    doc_id has a null component_id.
    """
    own = staged(annotate(documents, lambda: _fingerprint_column(), "fingerprint long", keep), "fingerprints")
    distinct = staged(own.groupBy("fingerprint").agg(F.min("document.doc_id").alias("doc_id")), "distinct")
    groups = components(close_fingerprints(distinct.select("fingerprint")))
    member = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component"))
    least = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return own.join(member.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "document", "fingerprint", "component_id")


def link_fingerprints_job(spark: SparkSession, base: str) -> DataFrame:
    """Group the documents by close fingerprints: doc_id, fingerprint in hexadecimal, component_id."""
    found = link_fingerprints(read_table(spark, base, "documents"), keep=["doc_id"])
    return found.select("document.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
