import random
from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from hitlens.llm import near_duplicates as nd
from hitlens.llm.components import components


def find(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def classes(nodes, links):
    parent = {n: n for n in nodes}
    for a, b in links:
        a, b = find(parent, a), find(parent, b)
        parent[max(a, b)] = min(a, b)
    return {n: find(parent, n) for n in nodes}


def runs(text):
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_links(texts):
    held = defaultdict(set)
    sets = {i: runs(t) for i, t in texts.items() if t is not None}
    for i, s in sets.items():
        for run in s:
            held[run].add(i)
    pairs = {p for ids in held.values() for p in combinations(sorted(ids), 2)}
    near = {(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    return near | {(a, b) for a, b in combinations(sorted(i for i in sets if not sets[i]), 2) if texts[a] == texts[b]}


def check(documents):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    links = all_links(texts)
    expected = classes(texts, links)
    rows = nd.link_near_duplicates(documents).select("document.doc_id", "class_id", "n_links", "first").collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == expected
    assert {r["doc_id"]: r["n_links"] for r in rows} == {i: sum(i in p for p in links) for i in texts}
    assert sorted(r["doc_id"] for r in rows if r["first"]) == sorted(set(expected.values()))


def test_documents_table(spark, medium):
    check(spark.read.parquet(f"{medium}/documents.parquet"))


def test_odd_rows_and_a_large_group(spark):
    base = [f"w{i}" for i in range(60)]
    near = [" ".join(base[:i] + [f"new{i}"] + base[i + 1 :]) for i in range(60)] * 12
    texts = [None, None, "", "", "a b", "a  b", "a b c", " ", "x " * 30_000, "x " * 30_000 + "y", *near]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("class_id", F.lit("clash")))


def test_repeated_rows_and_null_ids(spark):
    rows = [(1, "one two three"), (1, "one two three"), (None, "one two three"), (None, "four"), (None, None)]
    found = nd.link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["document"]["text"] or "", r["class_id"] or 0, r["n_links"]) for r in found)) == [
        ("", 0, 0), ("four", 0, 0), ("one two three", 1, 2), ("one two three", 1, 2), ("one two three", 1, 2)]
    assert sum(r["first"] for r in found) == 3
    assert nd.link_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(200, 200), (None, 3)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(5, 40), 5)}


def test_prefixes_are_as_long_as_the_recall_allows():
    length = nd.prefix_length()
    assert 1 - (1 - 0.8**length) ** nd.TREES >= nd.RECALL > 1 - (1 - 0.8 ** (length + 1)) ** nd.TREES


def test_a_column_named_like_the_key_of_texts(spark):
    documents = spark.createDataFrame([(1, "one two", "a"), (2, "one two", "b")], "doc_id long, text string, _text_key string")
    found = nd.link_near_duplicates(documents).select("document.*", "class_id").collect()
    assert sorted(tuple(r) for r in found) == [(1, "one two", "a", 1), (2, "one two", "b", 1)]


def test_pages_of_one_template_are_not_all_compared(spark, monkeypatch):
    """Pages that share half their runs of words meet now and then, but only near copies are compared exactly."""
    draw = random.Random(5)
    shared = " ".join(f"menu{i}" for i in range(64))
    pages = [shared + " " + " ".join(f"own{draw.randrange(10**6)}" for _ in range(30)) for _ in range(1500)]
    pages += [p + " more" for p in pages[:20]]
    compared = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(nd, "TILE_TEXTS", 64)
    original = nd._verify

    def verify(similarity):
        judged = original(similarity)

        def count(rows):
            compared.add(rows.num_rows ** 2)
            return judged(rows)

        return count

    monkeypatch.setattr(nd, "_verify", verify)
    found = nd.link_near_duplicates(spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")).select("document.doc_id", "class_id").collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - 1500 if i >= 1500 else i for i in range(1520)}
    assert 0 < compared.value < 10_000


def test_close_groups_equal_all_comparisons():
    draw = np.random.default_rng(2)
    heads = draw.integers(0, 256, (12, 40), np.uint8)
    sketches = heads[draw.integers(0, 12, 300)]
    changed = draw.random(sketches.shape) < 0.15
    sketches = np.where(changed, draw.integers(0, 256, sketches.shape, np.uint8), sketches)
    ids = draw.permutation(300)
    links = [(ids[a], ids[b]) for a, b in combinations(range(300), 2) if (sketches[a] == sketches[b]).sum() >= 0.75 * 40]
    expected = classes(ids, links)
    assert [expected[i] for i in ids] == list(nd.close_groups(sketches, ids, 0.75))
