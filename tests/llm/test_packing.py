import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hitlens.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length string, ids int"
ODD_TEXTS = [None, "", "a", "The  cat's\n\tsat, on 12 mats!", "naïve ÜBER é <|endoftext|>", "x " * 9000, "wort" * 3000, "a", " a b"]


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(packing.word_tokenizer())
    t.encode_special_tokens = True
    return t


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i if i != 2 else None, t, None, "s", 0, "clash", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[3:5], SCHEMA)


def check_layout(rows, capacity):
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(places)


def expected_pieces(rows, tokenizer, capacity=4096):
    out = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = np.array(ids[start : start + capacity], "<u4")
            out.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    return sorted(out, key=str)


def test_odd_texts_keep_every_token(odd_documents, tokenizer):
    rows = packing.pack_documents(odd_documents).collect()
    check_layout(rows, 4096)
    got = sorted(((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows), key=str)
    assert got == expected_pieces([(r["doc_id"], r["text"]) for r in odd_documents.collect()], tokenizer)


def test_documents_table(spark, small, tokenizer):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    rows = packing.pack_documents_job(spark, small).collect()
    sequences = check_layout(rows, 4096)
    got = sorted(((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows), key=str)
    assert got == expected_pieces([(r["doc_id"], r["text"]) for r in documents.collect()], tokenizer)
    assert sequences <= sum(r["length"] for r in rows) / 4096 * 1.02 + 1


def test_sequences_hold_the_documents_ids(odd_documents, tokenizer):
    packed = packing.pack(packing.token_pieces(odd_documents, packing.word_tokenizer(), 512), 512)
    for row in packing.packed_sequences(packed).collect():
        ids = np.frombuffer(row["ids"], "<u4")
        assert len(ids) == sum(d["length"] for d in row["documents"]) <= 512
    total = packed.agg(F.sum("length")).first()[0]
    assert total == sum(len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in odd_documents.collect())


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(empty).count() == 0


def test_best_fit_equals_packing_one_by_one():
    rng = np.random.default_rng(5)
    for _ in range(30):
        lengths = rng.integers(1, 65, rng.integers(1, 300))
        counts = {int(k): int(n) for k, n in zip(*np.unique(lengths, return_counts=True))}
        room = []
        for length in sorted(map(int, lengths), reverse=True):
            fits = [r for r in room if r >= length]
            left = min(fits) if fits else 64
            if fits:
                room.remove(left)
            room.append(left - length)
        plan = packing.best_fit(counts, 64)
        used = {first + i for _, a, b, first, each, _ in plan for i in range(-(-(b - a) // each))}
        assert len(used) == len(room)
        assert {k: sum(b - a for n, a, b, *_ in plan if n == k) for k in counts} == counts


