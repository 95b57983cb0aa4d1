"""Quality rules: repetition and length of texts, then the perplexity of what passes them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm import charmodel, words
from hitlens.llm.staging import staged
from hitlens.sources.tables import read_table

FEWEST_WORDS = 10
REPEATED_PERCENT = 20
REPEATED_RUN = 5
WORDS_A_SYMBOL = 10
"""Fluent texts, from which the models and the bands come, have so many words for each symbol at least."""
BAND_QUARTILES = 12
"""How far a text may lie from its language's median, in distances from the median of fluent texts to their quartile on that side."""
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Distinct keys that occur twice or more."""
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.unique(again)


def text_counts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated runs of each row."""
    rows = len(bounds) - 1
    hashes, starts, word_bounds = words.word_hashes(data, bounds, words.SPACED)
    row = np.repeat(np.arange(rows), np.diff(word_bounds))
    salt = words.mix(np.arange(1, rows + 1, dtype=np.uint64))

    lines, line_starts, _ = words.word_hashes(data, bounds, words.LINES)
    line_row = words.row_of(line_starts, bounds)
    first_word = np.searchsorted(starts, line_starts)
    next_word = np.searchsorted(starts, np.append(line_starts[1:], len(data)))
    full = next_word > first_word
    distinct = np.unique(lines[full] ^ salt[line_row[full]], return_index=True)[1]
    repeated_lines = np.bincount(line_row[full], minlength=rows) - np.bincount(line_row[full][distinct], minlength=rows)

    runs, places = words.windows(hashes, word_bounds, REPEATED_RUN)
    runs ^= salt[row[places]]
    again = _repeats(runs)
    hit = places[np.isin(runs, again)] if len(again) else places[:0]
    covered = np.zeros(len(hashes) + REPEATED_RUN, np.int64)
    covered[hit] += 1
    covered[hit + REPEATED_RUN] -= 1
    covered = np.cumsum(covered)[: len(hashes)] > 0

    inside = words.SPACED[data] != 0
    return {
        "n_words": np.diff(word_bounds),
        "word_chars": words.per_row(inside & (data & 0xC0 != 0x80), bounds),
        "n_symbols": words.per_row(_SYMBOL[data], bounds),
        "n_dup_lines": repeated_lines,
        "n_repeat_words": np.bincount(row[covered], minlength=rows),
    }


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def base_rules(n_words: Any, n_repeat_words: Any) -> Any:
    """Whether texts are too short or repeat themselves; takes columns and arrays alike."""
    return (n_words < FEWEST_WORDS) | (100 * n_repeat_words > REPEATED_PERCENT * n_words)


def few_symbols(n_words: Any, n_symbols: Any) -> Any:
    return WORDS_A_SYMBOL * n_symbols <= n_words


def fluent_texts(texts: DataFrame) -> DataFrame:
    """The text and lang of all texts that pass the base rules and have few symbols."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.blocks(batches):
            n = text_counts(*words.text_bytes(batch.column("text")))
            yield batch.filter(pa.array(~base_rules(n["n_words"], n["n_repeat_words"]) & few_symbols(n["n_words"], n["n_symbols"])))

    return texts.select("text", "lang").mapInArrow(choose, "text string, lang string")


def score_quality(documents: DataFrame) -> DataFrame:
    """Judge every document: base rules first, then a perplexity band of its language.

    Returns doc_id, the counts, base_failed, kept and bits_per_char (log2 of
    the perplexity). The model of a language is trained on its fluent texts,
    and the band lies around their median, as wide as they spread on each
    side. Texts of a language without fluent ones are judged by the base rules
    alone. Null languages form one of their own. A null or empty text has no
    words and fails the base rules.
    """
    texts = documents.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    model = charmodel.train(fluent_texts(texts), charmodel.every_character, modified=True, across=True)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = charmodel.TextScores(model, charmodel.every_character())
        column = {name: k for k, name in enumerate(model.langs)}
        for batch in words.blocks(batches):
            data, bounds = words.text_bytes(batch.column("text"))
            counts = text_counts(data, bounds)
            bits, size = scores(data, bounds)
            own = np.array([column.get(x, 0) for x in batch.column("lang").to_pylist()])
            own = bits[np.arange(len(own)), own] if model.langs else np.zeros(len(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), *(pa.array(counts[c], pa.int64()) for c in COUNTS),
                 pa.array(own / np.maximum(size, 1)), pa.array(size, pa.int64())],
                names=["doc_id", "lang", *COUNTS, "bits_per_char", "n_predicted"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = staged(texts.mapInArrow(
        score, f"doc_id {kind}, lang string, {', '.join(f'{c} long' for c in COUNTS)}, bits_per_char double, n_predicted long",
    ).withColumn("base_failed", base_rules(F.col("n_words"), F.col("n_repeat_words"))), "quality")
    fluent = scored.where(~F.col("base_failed") & few_symbols(F.col("n_words"), F.col("n_symbols")))
    medians = fluent.groupBy("lang").agg(F.percentile_approx("bits_per_char", 0.5, 10_000).alias("median"))
    # the shorter a text, the further chance takes it from the median
    away = (F.col("bits_per_char") - F.col("median")) * F.sqrt("n_predicted")
    bands = fluent.join(F.broadcast(medians), "lang").groupBy("lang").agg(
        F.first("median").alias("median"), F.percentile_approx(away, [0.25, 0.75], 10_000).alias("quartiles"))
    # medians and bands have one row for each language
    fits = away.between(BAND_QUARTILES * F.col("quartiles")[0], BAND_QUARTILES * F.col("quartiles")[1])
    return scored.join(F.broadcast(bands), "lang", "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(fits, F.lit(True))).alias("kept"), "bits_per_char")


def quality_rules_job(spark: SparkSession, base: str) -> DataFrame:
    """Judge the documents table by the quality rules."""
    return score_quality(read_table(spark, base, "documents"))
