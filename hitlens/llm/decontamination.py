"""Finding benchmark passages in documents with Wu-Manber search over words."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm import words
from hitlens.llm.columns import annotate
from hitlens.llm.staging import staged
from hitlens.sources.tables import read_table

WINDOW = 10
SEARCHED_CHARACTERS = 32_000_000
"""Benchmark text searched for in one pass; a larger benchmark takes several passes."""
SHIFT_BITS = 20
SEGMENT_WORDS = 1024
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _blocks(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` words that end at each place."""
    if size == 1 or not len(hashes):
        return hashes
    return words.mix(hashes + _STEP * np.concatenate([hashes[:1], hashes[:-1]]))


@dataclass
class Patterns:
    """Test strings of one length in words, with their shift table and suffix buckets."""

    strings: np.ndarray
    shifts: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def of(cls, strings: np.ndarray) -> Patterns:
        count, length = strings.shape
        block = min(2, length)
        shifts = np.full(1 << SHIFT_BITS, length - block + 1, np.int16)
        for last in range(block - 1, length):
            ends = strings[:, last] if block == 1 else words.mix(strings[:, last] + _STEP * strings[:, last - 1])
            np.minimum.at(shifts, (ends >> np.uint64(64 - SHIFT_BITS)).astype(np.int64), length - 1 - last)
        suffix = cls._suffix(strings, np.full(count, length - 1), np.arange(count) * 0, flat=False)
        order = np.argsort(suffix, kind="stable")
        return cls(strings[order], shifts, suffix[order])

    @staticmethod
    def _suffix(hashes: np.ndarray, last: np.ndarray, first: np.ndarray, flat: bool = True) -> np.ndarray:
        """Buckets are told apart by a string's last two words and its first."""
        ends = [hashes[last], hashes[np.maximum(last - 1, first)], hashes[first]] if flat else \
            [hashes[:, -1], hashes[:, max(-2, -hashes.shape[1])], hashes[:, 0]]
        return words.mix(ends[0] + _STEP * words.mix(ends[1] + _STEP * ends[2]))

    def search(self, hashes: np.ndarray, word_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last words of all occurrences within a row, and the string found at each.

        Long rows are searched in segments that overlap, all at the same time:
        every segment moves on by what the shift table allows at its place.
        """
        length = self.strings.shape[1]
        size = np.diff(word_bounds)
        parts = np.where(size >= length, -(-(size - length + 1) // SEGMENT_WORDS), 0)
        row = np.repeat(np.arange(len(size)), parts)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        at = word_bounds[row] + nth * SEGMENT_WORDS + length - 1
        end = np.minimum(at + SEGMENT_WORDS, word_bounds[row + 1])
        keys = (_blocks(hashes, min(2, length)) >> np.uint64(64 - SHIFT_BITS)).astype(np.int32)
        stops = []
        while len(at):
            shift = self.shifts[keys[at]]
            stops.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            inside = at < end
            at, end = at[inside], end[inside]
        last = np.sort(np.concatenate(stops)) if stops else np.zeros(0, np.int64)
        suffix = self._suffix(hashes, last, last - length + 1)
        low, high = (np.searchsorted(self.suffixes, suffix, side) for side in ("left", "right"))
        tests = high - low
        last = np.repeat(last, tests)
        string = np.arange(len(last)) - np.repeat(np.cumsum(tests) - tests, tests) + np.repeat(low, tests)
        for k in range(length):
            same = hashes[last - length + 1 + k] == self.strings[string, k]
            last, string = last[same], string[same]
        return last, string


@dataclass
class Benchmark:
    """The test strings of some benchmark items, by length, and the items that hold each."""

    patterns: list[Patterns]
    holders: list[tuple[np.ndarray, np.ndarray]]
    items: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> Benchmark:
        hashes, _, bounds = words.word_hashes(*words.text_bytes(items["text"]), words.LETTERS_DIGITS)
        size = np.diff(bounds)
        patterns, holders = [], []
        for length in range(1, WINDOW + 1):
            rows = np.flatnonzero(size >= WINDOW if length == WINDOW else size == length)
            if not len(rows):
                continue
            n = size[rows] - length + 1
            item = np.repeat(rows, n)
            first = np.repeat(bounds[rows] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            strings, back = np.unique(hashes[first[:, None] + np.arange(length)], axis=0, return_inverse=True)
            found = Patterns.of(strings)
            place = np.unique(found.strings, axis=0, return_index=True)[1][back.ravel()]
            pairs = np.unique(np.stack([place, item], 1), axis=0)
            patterns.append(found)
            holders.append((np.searchsorted(pairs[:, 0], np.arange(len(strings) + 1)), pairs[:, 1]))
        return cls(patterns, holders, np.array(items["item_id"].cast(pa.string()).to_pylist(), object))

    def finder(self) -> Callable[[pa.Array], list[pa.Array]]:
        return self._find

    def _find(self, texts: pa.Array) -> list[pa.Array]:
        hashes, _, bounds = words.word_hashes(*words.text_bytes(texts), words.LETTERS_DIGITS)
        rows = len(texts)
        covered = np.zeros(len(hashes) + 1, np.int64)
        found = []
        for patterns, (starts, items) in zip(self.patterns, self.holders):
            last, string = patterns.search(hashes, bounds)
            np.add.at(covered, last - patterns.strings.shape[1] + 1, 1)
            np.add.at(covered, last + 1, -1)
            pairs = np.unique(np.stack([words.row_of(last, bounds), string], 1), axis=0)
            n = starts[pairs[:, 1] + 1] - starts[pairs[:, 1]]
            at = np.repeat(starts[pairs[:, 1]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            found.append(np.stack([np.repeat(pairs[:, 0], n), items[at]], 1))
        hit = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
        return [
            pa.array(np.diff(bounds)),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(hit, bounds), pa.int32()), pa.array(hit - bounds[words.row_of(hit, bounds)], pa.int32())),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[:, 0], np.arange(rows + 1)), pa.int32()), pa.array(self.items[pairs[:, 1]], pa.string())),
        ]


def find_benchmark(documents: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Find which words of every document lie in passages that benchmark items share.

    A passage is any ten words in a row of an item, or a whole item of fewer.
    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count
    as a-z. Words are compared by 64-bit hashes. Returns the kept columns in
    `document`, with n_words, hit_words (places of the words, ascending) and
    items (their item_ids as text, ascending). Null texts hold no words, an
    item without item_id marks words but is not listed, and repeated rows are
    judged one by one.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = size // SEARCHED_CHARACTERS + 1
    group = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    kept = keep or documents.columns
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("document"), "text")
    hits, items = F.array().cast("array<int>"), F.array().cast("array<string>")
    rows = rows.withColumns({"hit_words": hits, "items": items})
    for k in range(passes):
        part = Benchmark.of(benchmark.where(group == k).select("item_id", "text").toArrow())
        carried = ["document", "hit_words", "items"] + ["text"] * (k < passes - 1)
        found = annotate(rows, part.finder, "n_words long, hits array<int>, found array<string>", carried)
        rows = found.select(
            "document.*", "n_words", "hits", "found",
        ).withColumns({
            "hit_words": F.array_sort(F.array_union("hit_words", "hits")),
            "items": F.array_sort(F.array_compact(F.array_union("items", "found"))),
        }).drop("hits", "found")
        if k < passes - 1:
            rows = staged(rows.drop("n_words"), "searched")
    return rows.select("document", "n_words", "hit_words", "items")


def find_benchmark_job(spark: SparkSession, base: str) -> DataFrame:
    """Find the benchmark's passages in every document."""
    found = find_benchmark(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), keep=["doc_id"])
    return found.select(
        "document.doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"),
    )
