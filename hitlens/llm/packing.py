"""Packing documents into training sequences of a fixed number of tokens.

Documents are never compared with one another: a histogram of piece lengths,
at most one row per length, decides how many sequences of each make-up there
are, and every piece then takes a planned slot by its rank among the pieces
of its length.
"""

from __future__ import annotations

import bisect
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlens.llm import words
from hitlens.llm.staging import staged
from hitlens.llm.tokens import encoder
from hitlens.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PLAN_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, used long"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Token ids of every document, cut only where one sequence cannot hold them.

    Returns doc_id, piece, start (the document's ids before the piece), length
    and ids (little-endian unsigned 32-bit numbers). A null or empty text is
    its end id alone. Rows are taken as they are: repeated rows and null ids
    give pieces of their own.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.blocks(batches):
            ids, bounds = encoder(tokenizer).ids(*words.text_bytes(batch.column("text")), end_id)
            length = np.diff(bounds)
            pieces = -(-length // capacity)
            row = np.repeat(np.arange(len(length)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            size = np.minimum(length[row] - start, capacity)
            offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32) * 4
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(size, pa.int64()),
                pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
            ], names=["doc_id", "piece", "start", "length", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Plan sequences from the number of pieces of each length, longest first.

    Each piece goes where the least room is left over. Sequences with equal
    contents are handled as one run, so the work depends on the number of
    lengths, not of pieces. A plan row says: pieces of `length` ranked from
    `first_rank` up to `end_rank` fill the sequences from `first_sequence` on,
    `per_sequence` in each, behind the `used` tokens that are there already.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    plan, sequences = [], 0

    def free(left: int, first: int, n: int) -> None:
        if left not in room:
            room[left] = []
            bisect.insort(sizes, left)
        room[left].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, remaining = 0, counts[length]
        while remaining:
            k = bisect.bisect_left(sizes, length)
            if k == len(sizes):
                new = -(-remaining // (capacity // length))
                free(capacity, sequences, new)
                sequences += new
                continue
            left = sizes[k]
            first, n = room[left].pop()
            if not room[left]:
                del room[left]
                sizes.pop(k)
            each = left // length
            if remaining < each:
                each = remaining
            full = min(n, remaining // each)
            plan.append((length, rank, rank + full * each, first, each, capacity - left))
            rank += full * each
            remaining -= full * each
            if left > each * length:
                free(left - each * length, first, full)
            if full < n:
                free(left, first + full, n - full)
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a sequence_id and its offset there; other columns stay.

    `length` must lie between 1 and `capacity`. Sequences have no gaps. The
    result depends only on the staged copy of the rows, so a repeated task
    deals the same slots again.
    """
    spark = pieces.sparkSession
    kept = staged(pieces, "pieces")
    ranked = kept.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    per_file = ranked.groupBy("length", "_file").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in per_file.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.createDataFrame(best_fit(counts, capacity), PLAN_SCHEMA)
    before = Window.partitionBy("length").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_file.select("length", "_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_file").orderBy("_row")
    rank = F.col("_before") + F.row_number().over(within) - 1
    placed = (
        ranked.join(starts, ["length", "_file"]).withColumn("_rank", rank)
        .join(F.broadcast(plan.withColumnRenamed("length", "_length")),
              (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("first_rank"), F.col("end_rank") - 1))
    )
    nth = F.col("_rank") - F.col("first_rank")
    return placed.select(
        *[F.col(c) for c in pieces.columns],
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("used") + nth % F.col("per_sequence") * F.col("length")).alias("offset"),
    )


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, ids and the documents' bounds; one row holds at most one sequence."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"),
        F.transform("parts", lambda x: F.struct(x["doc_id"], x["piece"], x["offset"], x["length"])).alias("documents"),
    )


def word_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where every document goes, with a checksum of its ids instead of the ids."""
    pieces = token_pieces(documents, tokenizer or word_tokenizer())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def pack_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Pack the documents table into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, base, "documents"))
