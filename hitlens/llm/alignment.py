"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Texts are cut into groups where a token of both ends at the same byte. All
texts of a block are merged at once: numpy holds one pair of pointers for each
text and moves them all in every step. How often two token ids are linked is
counted over the whole corpus, which shows the usual partner of an id.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from hitlens.llm import words
from hitlens.llm.columns import annotate
from hitlens.llm.staging import staged
from hitlens.sources.tables import read_table

REMEMBERED_UNITS = 200_000
REMEMBERED_TOKENS = 2_000_000
LANE_UNITS = 64
"""A longer text is merged as several lanes, so that all lanes of a block end at about the same step."""
LINKS_AT_ONCE = 500_000
BLOCK_RUNS = 16
"""Runs of texts, of a megabyte each, that count their links together."""
ID_BITS = 20
"""Room for a token id in a pair of ids."""
SPACE_PIECE = "▁"
_UNIT = re.compile(r"\s*\S+(?:[^\S \n]\s*\S+)*(?:\s++\Z)?")
"""Both tokenizers end a token before a space or line break that follows something else, so units are encoded apart."""


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as characters from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}


class Alignment(NamedTuple):
    """The tokens A and B of some texts; bounds are the n + 1 ends of the texts' tokens and groups."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens A and B each group has."""
        return np.diff(self.a_ends, prepend=0), np.diff(self.b_ends, prepend=0)


def merge(a_at: np.ndarray, b_at: np.ndarray, a: np.ndarray, b: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark the tokens that end groups, given the byte at which each token ends.

    `a` and `b` hold each lane's first tokens and `stop` the end of its tokens
    A. In a step, every lane passes the token that ends first, or both and a
    group; lanes that are done are removed.
    """
    a_cut, b_cut = np.zeros(len(a_at), bool), np.zeros(len(b_at), bool)
    live = a < stop
    a, b, stop = a[live], b[live], stop[live]
    while len(a):
        left, right = a_at[a], b_at[b]
        both = left == right
        a_cut[a[both]] = True
        b_cut[b[both]] = True
        a = a + (left <= right)
        b = b + (right <= left)
        live = a < stop
        if not live.all():
            a, b, stop = a[live], b[live], stop[live]
    return a_cut, b_cut


class Aligner:
    """Encodes texts with a byte-level BPE vocabulary (A, with a space before the text) and a piece model (B)."""

    def __init__(self, byte_bpe: str, piece_model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(byte_bpe)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=piece_model)
        of = _byte_of_character()
        self._a_bytes = [b""] * self._a.get_vocab_size()
        for token, k in self._a.get_vocab().items():
            self._a_bytes[k] = bytes(of[c] for c in token) if all(c in of for c in token) else token.encode()
        pieces = [self._b.id_to_piece(k) for k in range(self._b.get_piece_size())]
        if any(SPACE_PIECE in p.lstrip(SPACE_PIECE) or "\n" in p for p in pieces):
            raise ValueError(f"{piece_model}: some pieces reach across white space")
        self._b_bytes = [bytes([int(p[3:-1], 16)]) if self._b.is_byte(k) else p.replace(SPACE_PIECE, " ").encode() for k, p in enumerate(pieces)]
        self._space = self._b.piece_to_id(SPACE_PIECE)
        self._sizes = [np.array(list(map(len, x))) for x in (self._a_bytes, self._b_bytes)]
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._same = np.zeros(0, bool)
        self._count, self._at, self._ids = ([np.zeros(0, np.int64) for _ in range(2)] for _ in range(3))

    def _learn(self, units: list[str]) -> None:
        a = [e.ids for e in self._a.encode_batch_fast(units, add_special_tokens=False)]
        # the piece model puts a space before every text; a unit that has none loses that token again
        spaced = [u[0] == " " for u in units]
        b = [ids if s else ids[1:] if ids[0] == self._space else [0] for s, ids in zip(
            spaced, self._b.encode([u[1:] if s else u for s, u in zip(spaced, units)], num_threads=1))]
        same = [b"".join(map(self._a_bytes.__getitem__, x)) == u.encode() == b"".join(map(self._b_bytes.__getitem__, y)) for u, x, y in zip(units, a, b)]
        self._same = np.append(self._same, np.array(same, bool))
        for k, found in enumerate((a, b)):
            count = np.fromiter(map(len, found), np.int64, len(found))
            self._at[k] = np.append(self._at[k], len(self._ids[k]) + np.cumsum(count) - count)
            self._count[k] = np.append(self._count[k], count)
            self._ids[k] = np.append(self._ids[k], np.fromiter((i for x in found for i in x), np.int64, int(count.sum())))
        self._known.update(zip(units, range(len(self._known), len(self._known) + len(units))))

    def _units(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The units of all texts, as places in memory, and the texts' bounds in them; texts that a tokenizer changes have none."""
        found = [_UNIT.findall(" " + t) or [" " + t] if t else [] for t in texts]
        new = {u for own in found for u in own}
        if len(self._known) + len(new) > REMEMBERED_UNITS or len(self._ids[0]) > REMEMBERED_TOKENS:
            self._forget()
        new = list(new - self._known.keys())
        if new:
            self._learn(new)
        places = [np.fromiter(map(self._known.__getitem__, own), np.int64, len(own)) for own in found]
        places = [p if self._same[p].all() else p[:0] for p in places]
        return np.concatenate([*places, np.zeros(0, np.int64)]), np.concatenate([[0], np.cumsum(list(map(len, places)), dtype=np.int64)])

    def __call__(self, texts: pa.Array) -> Alignment:
        units, bounds = self._units(texts.to_pylist())
        ids, at, firsts = [], [], []
        for k in range(2):
            count = self._count[k][units]
            first = np.concatenate([[0], np.cumsum(count)])
            ids.append(self._ids[k][np.repeat(self._at[k][units] - first[:-1], count) + np.arange(first[-1])])
            at.append(np.cumsum(self._sizes[k][ids[k]]))
            firsts.append(first)
        within = np.arange(len(units)) - np.repeat(bounds[:-1], np.diff(bounds))
        lanes = np.flatnonzero(within % LANE_UNITS == 0)
        a_cut, b_cut = merge(*at, firsts[0][lanes], firsts[1][lanes], firsts[0][np.append(lanes[1:], len(units))])
        a_bounds, b_bounds = firsts[0][bounds], firsts[1][bounds]
        a_ends = np.flatnonzero(a_cut) + 1
        return Alignment(*ids, a_bounds, b_bounds, a_ends, np.flatnonzero(b_cut) + 1, np.searchsorted(a_ends, a_bounds, "right"))


@lru_cache(maxsize=1)
def aligner(byte_bpe: str, piece_model: str) -> Aligner:
    """The worker's aligner for two tokenizer files; it keeps what it learned between tasks."""
    return Aligner(byte_bpe, piece_model)


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def align(documents: DataFrame, byte_bpe: str, piece_model: str, keep: list[str] | None = None) -> DataFrame:
    """Token ids of both tokenizers and the groups in which they cover the same bytes.

    Returns the kept columns in `document`, with a_ids and b_ids, and for each
    group the number of tokens up to its end: a_ends, b_ends. The tokens are
    those of a space followed by the text. Null and empty texts have none, nor
    have texts that a tokenizer cannot give back byte by byte.
    """

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        def compute(texts: pa.Array) -> list[pa.Array]:
            x = aligner(byte_bpe, piece_model)(texts)
            size = np.diff(x.bounds)
            return [_lists(x.a_ids, x.a_bounds, pa.int32()), _lists(x.b_ids, x.b_bounds, pa.int32()),
                    _lists(x.a_ends - np.repeat(x.a_bounds[:-1], size), x.bounds, pa.int32()),
                    _lists(x.b_ends - np.repeat(x.b_bounds[:-1], size), x.bounds, pa.int32())]

        return compute

    return annotate(documents, make, "a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>", keep)


def linked_pairs(x: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of ids that each text links, how often it does, and the texts' bounds; every A of a group is linked to every B."""
    m, n = x.sizes()
    total = np.cumsum(m * n)
    row = np.repeat(np.arange(len(x.bounds) - 1), np.diff(x.bounds))
    keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, int(total[-1]) if len(total) else 0, LINKS_AT_ONCE):
        link = np.arange(start, min(start + LINKS_AT_ONCE, total[-1]))
        group = np.searchsorted(total, link, "right")
        link -= total[group] - (m * n)[group]
        a = x.a_ids[x.a_ends[group] - m[group] + link // n[group]]
        b = x.b_ids[x.b_ends[group] - n[group] + link % n[group]]
        found = np.unique(row[group] << 2 * ID_BITS | a << ID_BITS | b, return_counts=True)
        keys.append(found[0])
        times.append(found[1])
    distinct, back = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(back, np.concatenate(times), len(distinct)).astype(np.int64)
    return distinct & (1 << 2 * ID_BITS) - 1, counts, np.searchsorted(distinct >> 2 * ID_BITS, np.arange(len(x.bounds)))


def score_links(documents: DataFrame, byte_bpe: str, piece_model: str, keep: list[str] | None = None,
                describe: Callable[[Alignment], list[pa.Array]] | None = None, fields: str = "") -> DataFrame:
    """How usual the links of each text are in the whole corpus.

    Returns the kept columns in `document`, with the numbers of tokens, groups
    and links; n_best, the links to the partner that most texts give the A id
    (ties included); and count_sum, over all links, how many texts hold them.
    `describe` may add more columns, `fields`, from the alignment itself.
    Texts without tokens, as in `align`, have zeros.

    Pairs are counted within blocks of texts before they are shuffled, so that
    a pair in every text costs one row for each block.
    """
    numbers = "n_a long, n_b long, n_groups long, n_links long"

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        done = 0

        def compute(texts: pa.Array) -> list[pa.Array]:
            nonlocal done
            x = aligner(byte_bpe, piece_model)(texts)
            pairs, times, bounds = linked_pairs(x)
            links = np.add.reduceat(np.append(times, 0), bounds[:-1]) * (np.diff(bounds) > 0)
            block = TaskContext.get().partitionId() << 32 | done // BLOCK_RUNS
            done += 1
            return [*(pa.array(v, pa.int64()) for v in (np.diff(x.a_bounds), np.diff(x.b_bounds), np.diff(x.bounds), links)),
                    *(describe(x) if describe else []), pa.array(np.full(len(texts), block)),
                    _lists(pairs, bounds, pa.int64()), _lists(times, bounds, pa.int32())]

        return compute

    own = ", ".join(filter(None, [numbers, fields]))
    found = staged(annotate(documents, make, f"{own}, block long, pairs array<long>, times array<int>", keep), "links")
    held = staged(found.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n")), "pairs")
    counts = held.groupBy("pair").agg(F.sum("n").alias("texts")).withColumn("a", F.shiftright("pair", ID_BITS))
    most = counts.groupBy("a").agg(F.max("texts").alias("most"))
    known = counts.join(most, "a").select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))
    kept = ["document", *(f.name for f in _parse_datatype_string(own))]

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["pair"].to_numpy())
        pair, count, best = (known[c].to_numpy()[order] for c in ("pair", "texts", "best"))
        lists = texts["pairs"].combine_chunks()
        times = texts["times"].combine_chunks().flatten().to_numpy()
        size = lists.value_lengths().to_numpy()
        at = np.searchsorted(pair, lists.flatten().to_numpy())
        row = np.repeat(np.arange(len(size)), size)
        out = texts.select(kept)
        for name, value in (("n_best", times * best[at]), ("count_sum", times * count[at])):
            total = np.zeros(len(size), np.int64)
            np.add.at(total, row, value)
            out = out.append_column(name, pa.array(total))
        pa.default_memory_pool().release_unused()
        return out

    schema = StructType([*found.select(*kept).schema, *_parse_datatype_string("n_best long, count_sum long")])
    full = found.where("size(pairs) > 0")
    scored = full.groupBy("block").cogroup(held.join(known, "pair").select("block", "pair", "texts", "best").groupBy("block")).applyInArrow(score, schema)
    none = found.where("size(pairs) = 0").select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    return scored.unionByName(none)


class GroupDigests:
    """SHA-256 of each text's groups, written as `a1,a2|b1;a3|b2,b3`; empty for texts without tokens."""

    def __init__(self) -> None:
        self._table = pa.array([], pa.large_binary())
        self._size = 0

    def _grow(self, size: int) -> None:
        """Every id with each character that may follow it."""
        if size > self._size:
            self._size = size
            self._table = pa.array([f"{k}{mark}".encode() for mark in ",|;" for k in range(size)], pa.large_binary())

    def __call__(self, x: Alignment) -> list[pa.Array]:
        self._grow(int(max(x.a_ids.max(initial=0), x.b_ids.max(initial=0))) + 1)
        m, n = x.sizes()
        a, b = x.a_ids.copy(), x.b_ids.copy()
        a[x.a_ends - 1] += self._size
        b[x.b_ends - 1] += 2 * self._size
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(x.b_ends - n, m)] = a
        order[np.arange(len(b)) + np.repeat(x.a_ends, n)] = b
        written = self._table.take(pa.array(order))
        offsets = np.frombuffer(written.buffers()[1], np.int64)[: len(order) + 1] if len(order) else np.zeros(1, np.int64)
        data = memoryview(written.buffers()[2] or b"")
        ends = offsets[x.a_bounds + x.b_bounds]
        return [pa.array([hashlib.sha256(data[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(ends, ends[1:])], pa.string())]


def score_links_job(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Align both tokenizers on every document and score the links: one row per doc_id.

    `tokenizers` is the folder with byte_bpe_50k.json and piece_bpe_32k.model; by default TOKENIZER_DIR names it.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = score_links(read_table(spark, base, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"),
                        ["doc_id"], GroupDigests(), "groups_sha256 string")
    return found.select("document.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
