"""Token alignment against plain loops over whole encoded texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from hitlens.llm import alignment

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def ends(tokens: list[bytes]) -> list[int]:
    found, at = [], 0
    for t in tokens:
        at += len(t)
        found.append(at)
    return found


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Encode the whole text and cut it wherever tokens of both end."""
    x = alignment.aligner(A, B)
    if not text:
        return []
    a = x._a.encode(" " + text, add_special_tokens=False).ids
    b = x._b.encode(text)
    a_bytes, b_bytes = [x._a_bytes[k] for k in a], [x._b_bytes[k] for k in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    cuts = sorted(set(ends(a_bytes)) & set(ends(b_bytes)))
    found = [([], []) for _ in cuts]
    for side, ids, at in ((0, a, ends(a_bytes)), (1, b, ends(b_bytes))):
        for k, end in zip(ids, at):
            found[next(i for i, c in enumerate(cuts) if c >= end)][side].append(k)
    return found


def made_up_texts() -> list[str | None]:
    """Invented texts with odd white space, control strings and characters that tokenizers split differently."""
    rng = random.Random(5)
    parts = ["tea", "  ", "\n", "\t", "été", "don't", "<|endoftext|>", "</s>", "<0x0A>", " ", "　", "=====", "12345", "日本語", "🙂🙂", "\r\n", "{\r", ";\r", "(x);", " a", "Unbelievable", "\x1c", "́", "\x00"]
    return [None, "", " ", "\n", "  \n ", "a", " a ", "▁a b", "x" * 500, "\n\nfoo  bar\n", "word \r\n next",
            *("".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(1, 120))) for _ in range(150))]


def test_groups_equal_encoding_whole_texts(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in alignment.align(rows, A, B, ["doc_id"]).collect():
        found, a0, b0 = [], 0, 0
        for a1, b1 in zip(r.a_ends, r.b_ends):
            found.append((r.a_ids[a0:a1], r.b_ids[b0:b1]))
            a0, b0 = a1, b1
        assert found == plain_groups(texts[r.document.doc_id]), texts[r.document.doc_id]


@pytest.mark.parametrize("at_once", [alignment.LINKS_AT_ONCE, 7])
def test_scores_equal_plain_counts(spark, monkeypatch, at_once):
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", at_once)
    texts = made_up_texts() * 2
    groups = [plain_groups(t) for t in texts]
    links = [[(a, b) for left, right in own for a in left for b in right] for own in groups]
    counts = Counter(pair for own in links for pair in set(own))
    most: dict[int, int] = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    rows = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, pairs int").repartition(3)
    found = alignment.score_links(rows, A, B, ["doc_id", "pairs"], alignment.GroupDigests(), "groups string").collect()
    assert len(found) == len(texts)
    for r in found:
        own, pairs = groups[r.document.doc_id], links[r.document.doc_id]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(pairs))
        assert (r.n_best, r.count_sum) == (sum(counts[p] == most[p[0]] for p in pairs), sum(counts[p] for p in pairs))
        assert r.groups == (hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.score_links(none, A, B).count() == 0
