"""Toxicity scores from confirmed toxic examples and unlabelled text.

Few texts have labels, and a text without one may be toxic too. A linear
classifier over the words of a text is therefore trained by non-negative
positive-unlabelled learning: the risk on clean text is estimated as that on all
text minus the toxic share of it, and is never let below zero. All texts that may
be learned from count, whatever their labels; Spark reduces them to the distinct
sets of telling words that they hold, over which each step adds up its risk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm import words
from hitlens.llm.columns import annotate
from hitlens.llm.language import held_out
from hitlens.llm.staging import staged
from hitlens.sources.tables import read_table

PARTS, HELD_OUT = 3, 1
LABELLED_SAMPLE = 12_000
"""Labelled texts of each kind that are used; more than that are sampled by hash."""
JUDGED = 4
"""One labelled text in so many does not train the classifier but tells how its scores become probabilities."""
FEWEST_TEXTS = 3
"""A word has a weight only if so many toxic texts hold it."""
TELLING = 6.0
"""And if chance would give it to so many toxic texts less often than once in e**6 words."""
COUNTED_TOGETHER = 1024
STEPS = 40
SHRINK = 1e-3
LEAST_RISK = 0.01
"""The estimated risk on clean text can't go below this: its size counts, smoothed by so much."""
TOXIC_FROM = 0.7
TEACHES, JUDGED_TOXIC, JUDGED_CLEAN = 1, 2, 3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the distinct words of each row, and the row of each."""
    hashes, _, bounds = words.word_hashes(*words.text_bytes(texts), words.LETTERS_DIGITS)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], row[new]


def _among(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where hashes stand among sorted known ones, and which of them are there."""
    place = np.searchsorted(known, hashes)
    there = place < len(known)
    there[there] = known[place[there]] == hashes[there]
    return place[there], there


def _word_lists(known: np.ndarray | None) -> Callable[[], Callable[[pa.Array], list[pa.Array]]]:
    """Each text's distinct words: their hashes, or with `known` the places of those that are known."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        found, row = _distinct_words(texts)
        if known is None:
            found = found.view(np.int64)
        else:
            found, there = _among(known, found)
            row = row[there]
        return [pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()), pa.array(found, pa.int64()))]

    return lambda: compute


def texts_with(documents: DataFrame, known: np.ndarray) -> tuple[np.ndarray, int]:
    """How many of all texts hold each known word, and how many texts there are.

    Tasks hand on their counts in runs of COUNTED_TOGETHER words, which are added up apart.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 1, np.int64)
        for batch in words.blocks(batches):
            total[:-1] += np.bincount(_among(known, _distinct_words(batch.column("text"))[0])[0], minlength=len(known))
            total[-1] += batch.num_rows
        starts = range(0, len(total), COUNTED_TOGETHER)
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int64()), pa.array([total[k : k + COUNTED_TOGETHER] for k in starts])], names=["start", "n"])

    def add(parts: pa.Table) -> pa.Table:
        sums = np.sum([np.array(n) for n in parts["n"].to_pylist()], axis=0)
        return pa.table({"start": parts["start"][:1], "n": pa.array([sums], pa.list_(pa.int64()))})

    schema = "start long, n array<long>"
    found = documents.select("text").mapInArrow(count, schema).groupBy("start").applyInArrow(add, schema).toArrow().sort_by("start")
    total = np.concatenate([np.array(n) for n in found["n"].to_pylist()])
    return total[:-1], int(total[-1])


class Risk(NamedTuple):
    """The estimated risk of some weights and its slope."""

    risk: float
    slope: np.ndarray


def risk_of(sets: DataFrame, weights: np.ndarray, toxic_share: np.ndarray, prior: float, n_toxic: int, n_texts: int) -> Risk:
    """The non-negative positive-unlabelled logistic risk over all texts, added up in the tasks.

    `weights` ends with the bias and `toxic_share` (how many of the toxic texts
    hold each word) with 1. `sets` has distinct features, the number n of texts
    with them, and how many toxic ones teach.
    """
    size = len(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slopes, losses = np.zeros((2, size)), np.zeros(2)
        for batch in batches:
            lists = batch.column("features")
            word = lists.flatten().to_numpy()
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            score = np.bincount(row, weights[word], len(lists)) + weights[-1]
            for k, name in enumerate(("n", "teaches")):
                n = batch.column(name).to_numpy()
                pull = n * _sigmoid(score)
                slopes[k] += np.append(np.bincount(word, pull[row], size - 1), pull.sum())
                losses[k] += n @ np.logaddexp(0, score)
        yield pa.RecordBatch.from_arrays([pa.array([np.append(slopes.ravel(), losses)])], names=["total"])

    parts = sets.select("features", "n", "teaches").mapInArrow(add, "total array<double>").toArrow()["total"]
    total = np.sum([np.array(p) for p in parts.to_pylist()], axis=0)
    (over_all, over_toxic), (all_clean, toxic_clean) = total[:-2].reshape(2, size), total[-2:] / (n_texts, n_toxic)
    clean = all_clean - prior * toxic_clean
    floored = np.hypot(clean, LEAST_RISK)
    shrunk = np.append(weights[:-1], 0)
    return Risk(prior * (toxic_clean - weights @ toxic_share) + floored + SHRINK / 2 * shrunk @ shrunk,
                prior * (over_toxic / n_toxic - toxic_share) + clean / floored * (over_all / n_texts - prior * over_toxic / n_toxic) + SHRINK * shrunk)


def descend(evaluate: Callable[[np.ndarray], Risk], weights: np.ndarray) -> np.ndarray:
    """Lower the risk by quasi-Newton steps, shortened until they do."""
    now, past = evaluate(weights), []
    for _ in range(STEPS):
        step, used = now.slope.copy(), []
        for moved, turned in reversed(past):
            used.append(moved @ step / (moved @ turned))
            step -= used[-1] * turned
        step *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / max(1e-9, np.abs(step).max())
        for (moved, turned), share in zip(past, reversed(used)):
            step += moved * (share - turned @ step / (moved @ turned))
        size = 1.0
        after = evaluate(weights - step)
        while after.risk > now.risk - 1e-4 * size * (now.slope @ step):
            size /= 2
            if size < 0.01:
                return weights
            after = evaluate(weights - size * step)
        moved, turned = -size * step, after.slope - now.slope
        if moved @ turned > 1e-12:
            past = [*past[-9:], (moved, turned)]
        weights = weights + moved
        if now.risk - after.risk < 1e-5 * abs(now.risk):
            return weights
        now = after
    return weights


def calibrate(score: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities, from texts that the classifier had not seen.

    Toxic texts weigh as much as the prior says. No text is taken for quite
    certain, so that scores which part the labels have an answer too.
    """
    n = toxic.sum(), (~toxic).sum()
    aim = np.where(toxic, (n[0] + 1) / (n[0] + 2), 1 / (n[1] + 2))
    weight = np.where(toxic, prior / n[0], (1 - prior) / n[1])
    x, best = np.stack([score, np.ones(len(score))]), np.array([1.0, 0.0])

    def loss(line: np.ndarray) -> float:
        return float((weight * (np.logaddexp(0, line @ x) - aim * (line @ x))).sum())

    for _ in range(100):
        p = _sigmoid(best @ x)
        step = np.linalg.solve((x * weight * p * (1 - p)) @ x.T + 1e-6 * np.eye(2), x @ (weight * (p - aim)))
        while loss(best - step) > loss(best) and np.abs(step).max() > 1e-6:
            step /= 2
        if np.abs(step).max() < 1e-6:
            break
        best = best - step
    return max(float(best[0]), 0.0), float(best[1])


def _sampled(kind: int, n: int) -> Column:
    return (F.col("toxic") == kind) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int(min(1, LABELLED_SAMPLE / max(1, n)) * (1 << 20))))


def learn(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the telling words, and their weights with the bias at the end.

    Only labels of documents that are not held out are read. The toxic share
    of all of them is the class prior. Without a toxic text every score is 0.
    """
    nothing = np.zeros(0, np.uint64), np.array([-30.0])
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(PARTS, HELD_OUT)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    n = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not n.get(1):
        return nothing
    prior = min(max(n[1] / sum(n.values()), 0.001), 0.9)
    judged = (F.pmod(F.xxhash64("doc_id", F.lit("judged")), F.lit(JUDGED)) == 0) & F.lit(n[1] >= JUDGED * FEWEST_TEXTS)
    role = F.when(F.col("toxic") == 0, JUDGED_CLEAN).when(judged, JUDGED_TOXIC).otherwise(TEACHES)
    # at most LABELLED_SAMPLE rows of each kind
    chosen = known.where(_sampled(1, n[1]) | _sampled(0, n.get(0, 0)) & judged).select("doc_id", role.alias("role"))
    texts = documents.where(~held_out(PARTS, HELD_OUT)).select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")

    toxic = staged(annotate(texts.where(F.col("role") == TEACHES), _word_lists(None), "held array<long>", ["doc_id"]), "toxic")
    n_toxic = toxic.count()
    held = toxic.select(F.explode("held").alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= FEWEST_TEXTS).toArrow()
    if not n_toxic:
        return nothing
    word = held["word"].to_numpy().view(np.uint64)
    order = np.argsort(word)
    word, share = word[order], held["n"].to_numpy()[order] / n_toxic
    everywhere, n_texts = texts_with(texts, word)
    found, expected = share * n_toxic, everywhere / n_texts * n_toxic
    telling = (found > expected) & (found * np.log(found / np.maximum(expected, 1e-9)) - found + expected > TELLING)
    word, share = word[telling], share[telling]

    sets = staged(annotate(texts, _word_lists(word), "features array<long>", ["role"]).groupBy("features").agg(
        F.count("*").alias("n"), *(F.count_if(F.col("document.role") == k).alias(name) for k, name in (
            (TEACHES, "teaches"), (JUDGED_TOXIC, "judged_toxic"), (JUDGED_CLEAN, "judged_clean")))), "word_sets")
    start = np.append(np.zeros(len(word)), np.log(prior / (1 - prior)))
    weights = descend(lambda w: risk_of(sets, w, np.append(share, 1), prior, n_toxic, n_texts), start)

    seen = sets.where("judged_toxic + judged_clean > 0").toArrow()
    score = np.array([weights[np.array(f, np.int64)].sum() + weights[-1] for f in seen["features"].to_pylist()])
    counts = [seen[c].to_numpy() for c in ("judged_toxic", "judged_clean")]
    labels_seen = np.concatenate([np.repeat(score, c) for c in counts]), np.repeat([True, False], [int(c.sum()) for c in counts])
    if counts[0].sum() and counts[1].sum():
        slope, offset = calibrate(*labels_seen, prior)
        weights = slope * weights
        weights[-1] += offset
    return word, weights


def score_toxicity(documents: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Score every text from 0 to 1, higher if a toxic label is likelier.

    Returns the kept columns in `document`, with score and toxic (score of
    0.7 or more). The score depends on the text's distinct words alone; a null
    or empty text gets that of a text without known words.
    """
    word, weights = learn(documents, labels)

    def score(texts: pa.Array) -> list[pa.Array]:
        hashes, _, bounds = words.word_hashes(*words.text_bytes(texts), words.LETTERS_DIGITS)
        place, there = _among(word, hashes)
        pairs = np.unique(words.row_of(np.flatnonzero(there), bounds) * len(weights) + place)
        return [pa.array(_sigmoid(np.bincount(pairs // len(weights), weights[pairs % len(weights)], len(texts)) + weights[-1]))]

    return annotate(documents, lambda: score, "score double", keep).withColumn("toxic", F.col("score") >= TOXIC_FROM)


def score_toxicity_job(spark: SparkSession, base: str) -> DataFrame:
    """Score every document for toxicity."""
    found = score_toxicity(read_table(spark, base, "documents"), read_table(spark, base, "labels"), keep=["doc_id"])
    return found.select("document.doc_id", held_out(PARTS, HELD_OUT, "document.doc_id").alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"))
