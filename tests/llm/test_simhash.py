"""Fingerprints and their groups against plain loops."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from hitlens.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    runs = [" ".join(found[k : k + 3]) for k in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if bin(a ^ b).count("1") <= 2 and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def made_up_texts() -> list[str | None]:
    """Invented words with copies, near copies and odd rows."""
    rng = random.Random(11)
    made = [" ".join(rng.choice("Tea milk ÉTÉ bread\tsalt oil\nrice".split(" ")) + str(rng.randrange(40)) for _ in range(rng.randrange(1, 400))) for _ in range(60)]
    near = [t + " more" for t in made if len(t) > 600]
    return [*made, *made[:5], *near, None, "", "  \n", "one", "One Two", "a b c", "x" * 3000, "İ Ünder A"]


def test_fingerprints_equal_plain_ones():
    texts = made_up_texts()
    assert simhash.fingerprints(pa.array(texts)).tolist() == [plain_fingerprint(t) for t in texts]


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(f"Word{k % 97}" for k in range(3000))
    whole = plain_fingerprint(text)
    monkeypatch.setattr(simhash.words, "BLOCK_BYTES", 100)
    assert simhash.fingerprints(pa.array([text, "a b", None])).tolist() == [whole, plain_fingerprint("a b"), 0]


def test_every_half_is_near_an_anchor():
    masks = simhash.anchor_masks()
    assert all(min(bin(m).count("1") for m in own) <= simhash.RADIUS for own in masks)
    assert all(bin(m).count("1") <= 2 for own in masks for m in own) and {len(own) for own in masks} == {1, 16}


@pytest.mark.parametrize("compared", [256, 4])
def test_groups_equal_comparing_all(spark, monkeypatch, compared):
    """Both at anchors with few fingerprints and, where those are full, through neighbours."""
    monkeypatch.setattr(simhash, "COMPARED_AT_ONCE", compared)
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 40).tolist()
    for k in range(260):
        prints.append(prints[int(rng.integers(len(prints)))] ^ sum({1 << int(b) for b in rng.integers(0, 64, rng.integers(1, 5))}))
    own = dict(enumerate(dict.fromkeys(p - (1 << 64) if p >> 63 else p for p in prints)))
    rows = spark.createDataFrame([(p,) for p in own.values()], "fingerprint long")
    links = {(r.a, r.b) for r in simhash.close_fingerprints(rows).collect()}
    found = {r.node: r.component for r in simhash.components(spark.createDataFrame(list(links), "a long, b long")).collect()}
    unsigned = {i: p & (1 << 64) - 1 for i, p in own.items()}
    expected = plain_groups(unsigned)
    groups = {}
    for i, p in own.items():
        groups.setdefault(expected[i], set()).add(found.get(p, p))
    assert all(len(g) == 1 for g in groups.values()) and len({min(g) for g in groups.values()}) == len(groups)


def test_meeting_fingerprints_are_not_broadcast(spark, monkeypatch, capsys):
    """Every fingerprint is sent to many anchors, so even a short list would be a large broadcast."""
    staged = simhash.staged
    monkeypatch.setattr(simhash, "staged", lambda df, name: df.explain() or staged(df, name))
    simhash.close_fingerprints(spark.range(100).select(F.col("id").alias("fingerprint")))
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_documents(spark):
    texts = made_up_texts()
    rows = [(k if k % 20 else None, t, "x") for k, t in enumerate(texts, 1)]
    found = simhash.link_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).select(
        "document.*", F.col("fingerprint").alias("own"), "component_id").collect()
    assert len(found) == len(texts)
    prints = {k: plain_fingerprint(t) for k, t in enumerate(texts, 1)}
    groups = plain_groups(prints)
    ids = {}
    for k, g in groups.items():
        if k % 20:
            ids[g] = min(k, ids.get(g, k))
    assert {r.doc_id: (r.own & (1 << 64) - 1, r.component_id) for r in found if r.doc_id} == {
        k: (prints[k], ids[groups[k]]) for k in prints if k % 20}


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.link_fingerprints(none).count() == 0
