"""Kneser-Ney character language models, one per language, in sorted hash arrays.

Spark counts every run of four characters of the whole corpus and estimates
the models with groupings and windows. The finished models keep every run, in
arrays sorted by hash and looked up with binary search. Most characters are
predicted within words, so each distinct word of a task is scored once. A model
may also see across words: then the first two characters of a word are predicted
from the last two of the word before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlens.llm import words
from hitlens.llm.staging import staged

ORDER = 4
UNSEEN = 2.0**-16
"""Probability of a character that no text held, before smoothing."""
SPACE = 32
COUNTED_AT_ONCE = 2_000_000
REMEMBERED_WORDS = 500_000


def every_character() -> np.ndarray:
    """Code points folded to 16 bits, nothing left out: for models of how text is written."""
    c = np.arange(0x110000, dtype=np.uint32)
    return ((c ^ (c >> 16) * 40503) & 0xFFFF).astype(np.uint16)


def letters_only() -> np.ndarray:
    """Lower-case letters; every other character separates words."""
    table = every_character()
    for c in range(0x110000):
        text = chr(c)
        table[c] = table[ord(text.lower()[0])] if text.isalpha() else SPACE
    return table


def _codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of some words, each closed by a space, and the word each belongs to."""
    size = ends - starts + 1
    last = np.cumsum(size)
    at = np.repeat(starts - (last - size), size) + np.arange(last[-1] if len(last) else 0)
    text = data[np.minimum(at, len(data) - 1)]
    text[last - 1] = SPACE
    points = np.frombuffer(text.tobytes().decode().encode("utf-32-le"), np.uint32)
    word = np.cumsum(points == SPACE) - (points == SPACE)
    return fold[points], word


def _runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each predicted character behind the three before it in its word; spaces stand before a word."""
    c = codes.astype(np.uint64)
    space = np.uint64(SPACE)
    before = [np.concatenate([np.full(k, space), c[:-k]])[: len(c)] for k in (1, 2, 3)]
    before[1] = np.where(before[0] == space, space, before[1])
    before[2] = np.where(before[1] == space, space, before[2])
    runs = before[2] << np.uint64(48) | before[1] << np.uint64(32) | before[0] << np.uint64(16) | c
    return runs, (codes != SPACE) | (before[0] != space)


def _seams(codes: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first two and the last two characters of each word, 32 bits each, and which characters come third or later.

    The space that closes a word of one character is its second; a space stands before its only one.
    """
    first = np.flatnonzero(np.diff(word, prepend=-1))
    last = np.append(first[1:], len(codes)) - 2
    c = codes.astype(np.uint64)
    head = c[first] << np.uint64(16) | c[first + 1]
    tail = np.where(last > first, c[last - 1], np.uint64(SPACE)) << np.uint64(16) | c[last]
    later = np.ones(len(codes), bool)
    later[first] = later[first + 1] = False
    return head << np.uint64(32) | tail, later


def _joints(seams: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The last two characters before each word and its first two; `opens` marks words that begin a text."""
    before = np.concatenate([seams[:1], seams[:-1]]) & np.uint64(0xFFFFFFFF)
    before[opens] = SPACE << 16 | SPACE
    return before << np.uint64(32) | seams >> np.uint64(32)


def _joint_runs(joints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs that predict the first and the second character of a word from the word before it."""
    space, low = np.uint64(SPACE), np.uint64(0xFFFF)
    before, head = joints >> np.uint64(32), joints & np.uint64(0xFFFFFFFF)
    first = head >> np.uint64(16)
    return before << np.uint64(32) | space << np.uint64(16) | first, (before & low) << np.uint64(48) | space << np.uint64(32) | head


def _opens(word_bounds: np.ndarray) -> np.ndarray:
    """Marks the first word of every row."""
    marks = np.zeros(word_bounds[-1], bool)
    marks[word_bounds[:-1][np.diff(word_bounds) > 0]] = True
    return marks


def _ends(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    stops = np.append(np.flatnonzero(words.SPACED[data] == 0), len(data))
    return np.minimum(stops[np.searchsorted(stops, starts)], bounds[words.row_of(starts, bounds) + 1])


def _summed(runs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, back = np.unique(np.concatenate(runs), return_inverse=True)
    return distinct, np.bincount(back, np.concatenate(counts)).astype(np.int64)


def count_runs(documents: DataFrame, fold: Callable[[], np.ndarray], across: bool = False) -> DataFrame:
    """How often each run of four characters occurs in each language: lang, run, n.

    `documents` has text and lang. Null text has no runs. `across` lets runs begin in the word before.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, found = fold(), {}

        def out(lang: str) -> pa.RecordBatch:
            runs, counts = _summed(*found.pop(lang))
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(runs), pa.string()), pa.array(runs.view(np.int64)), pa.array(counts)], names=["lang", "run", "n"])

        for batch in words.blocks(batches):
            data, bounds = words.text_bytes(batch.column("text"))
            hashes, starts, word_bounds = words.word_hashes(data, bounds, words.SPACED)
            lang = batch.column("lang").dictionary_encode()
            opens = _opens(word_bounds)
            of_word = np.repeat(lang.indices.to_numpy(zero_copy_only=False), np.diff(word_bounds))
            for k, name in enumerate(lang.dictionary.to_pylist()):
                own = np.flatnonzero(of_word == k)
                if not len(own):
                    continue
                _, first, back, times = np.unique(hashes[own], return_index=True, return_inverse=True, return_counts=True)
                at = starts[own[first]]
                codes, word = _codes(data, at, _ends(data, bounds, at), table)
                runs, scored = _runs(codes)
                joint_runs, joint_times = (), ()
                if across:
                    seams, later = _seams(codes, word)
                    scored &= later
                    joints, n = np.unique(_joints(seams[back], opens[own]), return_counts=True)
                    joint_runs, joint_times = _joint_runs(joints), (n, n)
                kept = found.setdefault(name, ([], []))
                runs, counts = _summed([runs[scored], *joint_runs], [times[word[scored]], *joint_times])
                kept[0].append(runs)
                kept[1].append(counts)
                if sum(map(len, kept[0])) > COUNTED_AT_ONCE:
                    merged = _summed(*kept)
                    found[name] = ([merged[0]], [merged[1]])
                    if len(merged[0]) > COUNTED_AT_ONCE // 2:
                        yield out(name)
        for name in list(found):
            yield out(name)

    parts = documents.select("text", "lang").mapInArrow(count, "lang string, run long, n long")
    return parts.groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _estimates(level: DataFrame, order: int, modified: bool) -> DataFrame:
    """Discounted probabilities of the runs of one length, and the weight left to shorter ones behind each context."""
    seen = [F.sum(F.when(F.col("n") == k, 1).otherwise(0)).cast("double").alias(f"n{k}") for k in (1, 2, 3, 4)]
    y = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))

    def within(value: Column, low: float, high: float) -> Column:
        """The estimate, kept between bounds; the middle of its range where counts are too few for one."""
        return F.when(value.isNull(), F.lit(high - 0.4)).otherwise(F.least(F.greatest(value, F.lit(low)), F.lit(high)))

    steps = [within(k - (k + 1) * y * F.try_divide(F.col(f"n{k + 1}"), F.col(f"n{k}")), 0.1, k - 0.1) for k in (1, 2, 3)]
    one = within(y, 0.1, 0.9)
    discounts = level.groupBy("lang").agg(*seen).select(
        "lang", *[(steps[k - 1] if modified else one).alias(f"d{k}") for k in (1, 2, 3)])
    behind = Window.partitionBy("lang", "context")
    off = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    rows = (
        level.join(F.broadcast(discounts), "lang").withColumn("context", F.shiftrightunsigned("run", 16)).withColumn("off", off)
        .withColumn("total", F.sum("n").over(behind)).withColumn("left", F.sum("off").over(behind))
        .withColumn("nth", F.row_number().over(behind.orderBy("run")))
    )
    runs = rows.select("lang", F.lit(order).alias("length"), "run", "n", ((F.col("n") - F.col("off")) / F.col("total")).alias("alpha"), F.lit(None).cast("double").alias("gamma"))
    contexts = rows.where("nth = 1").select("lang", F.lit(order - 1).alias("length"), F.col("context").alias("run"), F.col("total").alias("n"), F.lit(None).cast("double").alias("alpha"), (F.col("left") / F.col("total")).alias("gamma"))
    return runs.unionByName(contexts)


class CharModel:
    """Scores text under every language's model at once.

    `hashes` are those of all distinct runs in order. The entries of run k, one
    for each language that has it, are those from first[k] to first[k + 1].
    """

    def __init__(self, langs: list[str], hashes: np.ndarray, first: np.ndarray, lang: np.ndarray, alpha: np.ndarray, gamma: np.ndarray, across: bool = False):
        self.langs, self.hashes, self.first, self.lang, self.alpha, self.gamma, self.across = langs, hashes, first, lang, alpha, gamma, across

    @staticmethod
    def hash_runs(length: int, runs: np.ndarray) -> np.ndarray:
        return words.mix(runs ^ np.uint64(length * 0x9E3779B97F4A7C15 & (1 << 64) - 1))

    def _values(self, values: np.ndarray, absent: float, length: int, runs: np.ndarray) -> np.ndarray:
        """The value of each run in each language, or `absent`."""
        table = np.full((len(runs), len(self.langs)), absent, np.float32)
        hashes = self.hash_runs(length, runs)
        place = np.searchsorted(self.hashes, hashes)
        row = np.flatnonzero(place < len(self.hashes))
        row = row[self.hashes[place[row]] == hashes[row]]
        start, size = self.first[place[row]], np.diff(self.first)[place[row]]
        entry = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        table[np.repeat(row, size), self.lang[entry]] = values[entry]
        return table

    def run_bits(self, runs: np.ndarray) -> np.ndarray:
        """Bits that the last character of each run costs behind the others, in each language."""
        p = np.full((len(runs), len(self.langs)), UNSEEN, np.float32)
        for length in range(1, ORDER + 1):
            run = runs & np.uint64((1 << 16 * length) - 1)
            p = self._values(self.alpha, 0, length, run) + self._values(self.gamma, 1, length - 1, run >> np.uint64(16)) * p
        return -np.log2(np.maximum(p, 1e-12))


def train(documents: DataFrame, fold: Callable[[], np.ndarray], modified: bool, across: bool = False) -> CharModel:
    """Estimate one interpolated Kneser-Ney model per language from every text of `documents`.

    `modified` uses three discounts, for runs seen once, twice and more often,
    instead of one. Shorter runs count by how many different characters stand
    before them. `across` predicts the beginnings of words from the words before
    them. Every run is kept, so a model grows with the distinct runs of its
    texts. No text at all gives a model without languages.
    """
    level = staged(count_runs(documents, fold, across), "runs")
    parts = None
    for order in range(ORDER, 0, -1):
        found = _estimates(level, order, modified)
        parts = found if parts is None else parts.unionByName(found)
        keep = (1 << 16 * (order - 1)) - 1
        level = level.groupBy("lang", F.col("run").bitwiseAND(F.lit(keep)).alias("run")).agg(F.count("*").alias("n"))
    found = parts.groupBy("lang", "length", "run").agg(
        F.coalesce(F.max("alpha"), F.lit(0)).cast("float").alias("alpha"), F.coalesce(F.max("gamma"), F.lit(1)).cast("float").alias("gamma")).toArrow()
    langs = sorted(found["lang"].unique().to_pylist())
    lang = pc.index_in(found["lang"], pa.array(langs, pa.string())).to_numpy()
    runs, lengths = found["run"].to_numpy().view(np.uint64), found["length"].to_numpy()
    hashes = np.zeros(len(runs), np.uint64)
    for length in range(ORDER + 1):
        hashes[lengths == length] = CharModel.hash_runs(length, runs[lengths == length])
    order = np.argsort(hashes)
    distinct, first = np.unique(hashes[order], return_index=True)
    alpha, gamma = (found[name].to_numpy()[order] for name in ("alpha", "gamma"))
    return CharModel(langs, distinct, np.append(first, len(runs)), lang[order].astype(np.int32), alpha, gamma, across)


class _Remembered:
    """Rows of numbers under sorted keys, forgotten when there are too many."""

    def __init__(self, width: int, most: int, kind: type = np.float32):
        self._width, self._most, self._kind = width, most, kind
        self.forget()

    def forget(self) -> None:
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros((0, self._width), self._kind)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Marks the keys that are not there yet; `keys` are distinct."""
        if len(self.keys) + len(keys) > self._most:
            self.forget()
        return ~np.isin(keys, self.keys, assume_unique=True)

    def add(self, keys: np.ndarray, rows: np.ndarray) -> None:
        places = np.searchsorted(self.keys, keys)
        self.keys, self.rows = np.insert(self.keys, places, keys), np.insert(self.rows, places, rows, axis=0)


class TextScores:
    """Scores whole texts; the scores of words and of runs of characters are kept for later texts."""

    def __init__(self, model: CharModel, fold: np.ndarray):
        self._model, self._fold = model, fold
        self._words = _Remembered(len(model.langs) + 1, REMEMBERED_WORDS)
        self._seams = _Remembered(1, REMEMBERED_WORDS, np.uint64)
        self._runs = _Remembered(len(model.langs), REMEMBERED_WORDS)

    def _run_bits(self, runs: np.ndarray) -> np.ndarray:
        places = np.searchsorted(self._runs.keys, runs)
        known = places < len(self._runs.keys)
        known[known] = self._runs.keys[places[known]] == runs[known]
        if not known.all():
            new = np.unique(runs[~known])
            if len(self._runs.keys) + len(new) > REMEMBERED_WORDS:
                self._runs.forget()
                new = np.unique(runs)
            self._runs.add(new, self._model.run_bits(new))
            places = np.searchsorted(self._runs.keys, runs)
        return self._runs.rows[places]

    def _learn_words(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        codes, word = _codes(data, starts, ends, self._fold)
        runs, scored = _runs(codes)
        size = np.bincount(word[scored], minlength=len(starts))
        if self._model.across:
            seams, later = _seams(codes, word)
            self._seams.add(keys, seams[:, None])
            scored &= later
        word, bits = word[scored], self._run_bits(runs[scored])
        columns = [np.bincount(word, bits[:, k], len(starts)) for k in range(bits.shape[1])]
        self._words.add(keys, np.stack([*columns, size], 1))

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bits per language of each row, and the characters predicted in it."""
        hashes, starts, word_bounds = words.word_hashes(data, bounds, words.SPACED)
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._words.keys) + len(distinct) > REMEMBERED_WORDS:
            self._seams.forget()
        new = self._words.missing(distinct)
        if new.any():
            at = starts[first[new]]
            self._learn_words(distinct[new], data, at, _ends(data, bounds, at))
        places = np.searchsorted(self._words.keys, distinct)
        scores = self._words.rows[places][back]
        if self._model.across and len(hashes):
            joints, back = np.unique(_joints(self._seams.rows[places, 0][back], _opens(word_bounds)), return_inverse=True)
            scores[:, :-1] += sum(map(self._run_bits, _joint_runs(joints)))[back]
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(word_bounds))
        sums = np.stack([np.bincount(rows, scores[:, k], len(bounds) - 1) for k in range(scores.shape[1])], 1)
        return sums[:, :-1], sums[:, -1]
