import math
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hitlens.llm import decontamination, toxicity

SCHEMA = "doc_id long, text string, n_words string"
WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()))


def expected(documents, benchmark):
    strings = defaultdict(set)
    for item, text in benchmark:
        own = words(text)
        n = min(10, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            strings[tuple(own[i : i + n])].add(item)
    out = []
    for doc_id, text in documents:
        own, hit, items = words(text), set(), set()
        for n in {len(s) for s in strings}:
            for i in range(len(own) - n + 1):
                if found := strings.get(tuple(own[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        out.append((doc_id, len(own), sorted(hit), sorted(str(i) for i in items if i is not None)))
    return sorted(out, key=str)


def found(documents, benchmark):
    rows = decontamination.find_benchmark(documents, benchmark).select("document.doc_id", "n_words", "hit_words", "items").collect()
    return sorted((tuple(r) for r in rows), key=str)


@pytest.mark.parametrize("characters", [decontamination.SEARCHED_CHARACTERS, 3000])
def test_documents_table(spark, small, monkeypatch, characters):
    monkeypatch.setattr(decontamination, "SEARCHED_CHARACTERS", characters)
    documents, benchmark = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "benchmark"))
    assert found(documents, benchmark) == expected(documents.select("doc_id", "text").collect(), benchmark.collect())


def test_odd_rows(spark):
    items = [(1, "one two three"), (2, "One-two THREE"), (3, None), (4, "..."), (None, "zwölf"), (5, " ".join("abcdefghijklmn")), (6, "b c d e f g h i j k")]
    texts = [None, "", "one, two\nthree two three one two three", "zwölf Boxkämpfer", " ".join("xabcdefghijklmnop"), "a b c d e f g h i", "q " * 5000 + "one two three"]
    rows = [*enumerate(texts), (None, "one two three"), (2, texts[2])]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert found(documents, benchmark) == expected(rows, items)
    assert found(documents, benchmark.limit(0)) == expected(rows, [])
    assert found(documents.limit(0), benchmark) == []


def test_toxicity_of_held_out_documents(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    rows = toxicity.score_toxicity_job(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("held_out").toPandas()
    caught = rows[rows["predicted"] == 1]
    assert (caught["toxic"] == 1).mean() > 0.9
    assert len(caught) > 0.6 * (rows["toxic"] == 1).sum()


def made_up_texts(n, toxic):
    """Invented texts; one word stands for toxic language in a hundredth of the toxic texts."""
    draw = random.Random(2)
    words = [f"word{k}" for k in range(300)]
    return [" ".join(draw.choices(words, k=30)) + (" rare" if toxic and k % 100 == 0 else " vile" if toxic else "") for k in range(n)]


def test_toxicity_when_every_document_has_a_label(spark):
    texts = [(t, 1) for t in made_up_texts(3000, True)] + [(t, 0) for t in made_up_texts(24000, False)]
    documents = spark.createDataFrame([(k, t, "") for k, (t, _) in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(k, y) for k, (_, y) in enumerate(texts)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(documents, labels).select("document.doc_id", "toxic").toPandas()
    assert (found["toxic"] == found["doc_id"].map(lambda k: texts[k][1] == 1)).mean() > 0.995
    word, weights = toxicity.learn(documents, labels)
    rare = toxicity._distinct_words(pa.array(["rare"]))[0]
    assert weights[:-1][np.searchsorted(word, rare[0])] > 0 and rare[0] in word


def test_risk_equals_a_plain_sum(spark):
    """All texts count as unlabelled; the toxic ones also as examples."""
    features, toxic = [[0], [0, 2], [], [1], [1], [0, 1, 2]], [1, 1, 0, 0, 0, 0]
    sets = spark.createDataFrame([(f, 1, t) for f, t in zip(features, toxic)], "features array<long>, n long, teaches long").repartition(3)
    share, prior = np.array([1, 0, 0.5, 1]), 0.3

    def plain(w):
        scores = [sum(w[k] for k in f) + w[-1] for f in features]
        as_clean = [math.log1p(math.exp(s)) for s in scores]
        clean = sum(as_clean) / 6 - prior * sum(x * t for x, t in zip(as_clean, toxic)) / 2
        return prior * sum(math.log1p(math.exp(-s)) * t for s, t in zip(scores, toxic)) / 2 + math.hypot(clean, toxicity.LEAST_RISK) + toxicity.SHRINK / 2 * sum(x * x for x in w[:-1])

    w = np.array([0.7, -0.4, 1.1, -0.2])
    found = toxicity.risk_of(sets, w, share, prior, 2, 6)
    assert found.risk == pytest.approx(plain(w))
    assert found.slope == pytest.approx([(plain(w + d) - plain(w - d)) / 2e-5 for d in 1e-5 * np.eye(4)], abs=1e-6)


def test_toxicity_of_odd_rows(spark):
    documents = spark.createDataFrame([(1, None, "c"), (2, "", "c"), (3, "fine", "c"), (3, "fine", "c"), (None, "x " * 9000, "c")], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    scores = [r["score"] for r in toxicity.score_toxicity(documents, labels).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert toxicity.score_toxicity(documents, labels.limit(0)).where("toxic").count() == 0
    assert toxicity.score_toxicity(documents.limit(0), labels).count() == 0
