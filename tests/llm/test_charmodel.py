import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hitlens.llm import charmodel, language, quality

SCHEMA = "doc_id long, text string, lang string, score string"


def brute_model(texts, modified):
    """The same model with dictionaries: probability of a character behind three others."""
    levels = {4: Counter()}
    for word in (w for t in texts for w in t.split()):
        padded = "   " + word + " "
        levels[4].update(padded[i - 3 : i + 1] for i in range(3, len(padded)))
    for k in (3, 2, 1):
        levels[k] = Counter(run[1:] for run in levels[k + 1])
    discounts = {}
    for k, level in levels.items():
        n = [sum(1 for c in level.values() if c == j) for j in range(5)]
        y = n[1] / (n[1] + 2 * n[2]) if n[1] + n[2] else None
        each = [0.5 if y is None else min(max(y, 0.1), 0.9)] * 3
        if modified:
            each = [j - 0.5 if y is None or not n[j] else min(max(j - (j + 1) * y * n[j + 1] / n[j], 0.1), j - 0.1) for j in (1, 2, 3)]
        discounts[k] = each
    behind = {k: defaultdict(list) for k in levels}
    for k, level in levels.items():
        for run, c in level.items():
            behind[k][run[:-1]].append((c, discounts[k][min(c, 3) - 1]))

    def probability(run):
        p = charmodel.UNSEEN
        for k in (1, 2, 3, 4):
            own, context = run[-k:], run[-k:-1]
            c = levels[k].get(own, 0)
            seen = behind[k].get(context)
            total = sum(x for x, _ in seen) if seen else 1
            p = ((c - discounts[k][min(c, 3) - 1]) / total if c else 0) + (sum(d for _, d in seen) / total if seen else 1) * p
        return p

    return probability


@pytest.mark.parametrize("modified", [False, True])
def test_model_equals_dictionaries(spark, modified):
    texts = ["the cat sat on the mat", "a cat and a hat, the the end", "that other thing", "x"]
    documents = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA)
    model = charmodel.train(documents, charmodel.every_character, modified)
    probability = brute_model(texts, modified)
    for run in ["   t", "  th", " the", "the ", "   q", " cat", "hat,", "zzzz", "and "]:
        code = sum(ord(c) << 16 * (3 - i) for i, c in enumerate(run))
        bits = model.run_bits(np.array([code], np.uint64))[0, 0]
        assert bits == pytest.approx(-math.log2(probability(run)), abs=1e-4)


def test_languages_of_held_out_documents(spark, medium):
    found = language.identify_languages_job(spark, medium)
    known = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    judged = found.where("held_out").join(known, "doc_id").toPandas()
    assert (judged["lang"] == judged["lang_pred"]).mean() > 0.99
    assert found.where("rejected").count() == 0


@pytest.mark.parametrize("named", [None, "en"])
def test_texts_in_an_unknown_language_are_rejected(spark, medium, named):
    """A tenth of the texts is in a language that no text teaches; some may even bear another's name."""
    documents = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text", "lang")
    unknown = F.col("lang") == "es"
    lang = F.when(~unknown, F.col("lang")).when(language.held_out(), F.lit(named))
    found = language.identify_languages(documents.withColumn("unknown", unknown).withColumn("lang", lang), ["unknown"]).select("document.unknown", "rejected").toPandas()
    assert found[found["unknown"]]["rejected"].mean() > 0.9
    assert found[~found["unknown"]]["rejected"].mean() < 0.005


def test_languages_of_held_out_documents_teach_nothing(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang")
    other = documents.withColumn("lang", F.when(language.held_out(), F.lit("xx")).otherwise(F.col("lang")))
    before, after = (sorted(language.identify_languages(d, ["doc_id"]).collect()) for d in (documents, other))
    assert before == after


def test_languages_of_odd_rows(spark):
    rows = [(1, "the cat sat on the mat and the dog", "en", "x"), (2, "der hund und die katze sitzen", "de", None), (None, None, None, None),
            (4, "", "en", None), (5, "12 34 !!", "de", None), (7, "the dog", None, None), (7, "the dog", None, None), (8, "die katze " * 5000, None, None)]
    found = language.identify_languages(spark.createDataFrame(rows, SCHEMA)).select("document.*", "lang_pred", "rejected").toPandas()
    assert sorted(map(str, found["lang_pred"])) == sorted(["en", "de", "und", "und", "und", "en", "en", "de"])
    assert (found["rejected"] == (found["lang_pred"] == "und")).all()


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "some text", None, None)], SCHEMA)
    assert [r["lang_pred"] for r in language.identify_languages(rows).collect()] == ["und"]
    assert language.identify_languages(rows.limit(0)).count() == 0
    assert quality.score_quality(rows.limit(0)).count() == 0


def test_quality_counts_equal_a_plain_count(spark, small):
    odd = [(-1, None, None, ""), (-2, "", "en", ""), (-3, "a\n\n a\na\n a\n\x0b", None, ""), (-4, "x y z u v " * 50 + "é|<>", "en", "")]
    documents = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang").withColumn("score", F.lit("clash"))
    documents = documents.unionByName(spark.createDataFrame(odd, SCHEMA))
    found = {r["doc_id"]: r for r in quality.score_quality(documents).collect()}
    for row in documents.collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]
        got = found[row["doc_id"]]
        assert [got[c] for c in quality.COUNTS] == expected
        assert got["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (got["base_failed"] and got["kept"])


def test_text_unlike_its_language_is_not_kept(spark, medium):
    documents = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text", "lang", "source")
    draw = random.Random(1)
    noise = " ".join("".join(chr(draw.randint(33, 122)) for _ in range(6)) for _ in range(500))  # made up for this test
    found = quality.score_quality(documents.unionByName(spark.createDataFrame([(-1, noise, "en", "")], documents.schema)))
    kept = {r["doc_id"]: r["kept"] for r in found.where("not base_failed").collect()}
    assert not kept.pop(-1)
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{medium}/labels.parquet").collect()}
    good, poor = ([kept[d] for d in kept if labels.get(d) == quality] for quality in (1, 0))
    assert sum(good) > 0.97 * len(good)
    assert len(poor) > 20 and sum(poor) < 0.1 * len(poor)


def padded(words):
    """Each word's characters behind the three before them; the first two follow the last two of the word before."""
    before = "  "
    for word in words:
        text = before + " " + word + " "
        yield from (text[i - 3 : i + 1] for i in range(3, 5))
        inner = "   " + word + " "
        yield from (inner[i - 3 : i + 1] for i in range(5, len(inner)))
        before = (" " + word)[-2:]


def test_runs_across_words_equal_a_plain_count(spark):
    texts = [("en", "the cat sat on a mat the cat sat"), ("en", "a"), ("de", "the é 😀x"), ("en", None), ("en", "  \n the cat ")]
    found = charmodel.count_runs(spark.createDataFrame(texts, "lang string, text string"), charmodel.every_character, across=True).collect()
    code = charmodel.every_character()
    expected = Counter((lang, sum(int(code[ord(c)]) << 16 * (3 - i) for i, c in enumerate(run))) for lang, text in texts for run in padded((text or "").split()))
    assert {(r["lang"], r["run"] % 2**64): r["n"] for r in found} == expected


def test_text_scores_add_up_the_runs(spark):
    texts = ["the cat sat on a mat", "a cat and a hat", "x"]
    documents = spark.createDataFrame([(t, lang) for t in texts for lang in ("en", "de")][:5], "text string, lang string")
    model = charmodel.train(documents, charmodel.every_character, modified=True, across=True)
    scores = charmodel.TextScores(model, charmodel.every_character())
    for _ in range(2):
        bits, size = scores(*charmodel.words.text_bytes(pa.array(["mat the cat", None, "x", "new words"])))
        for k, text in enumerate(["mat the cat", "", "x", "new words"]):
            runs = np.array([sum(ord(c) << 16 * (3 - i) for i, c in enumerate(run)) for run in padded(text.split())], np.uint64)
            assert bits[k] == pytest.approx(model.run_bits(runs).sum(0), abs=1e-3) and size[k] == len(runs)


def test_shuffled_prose_scores_worse(spark):
    english = "the old man and the sea were as one in the eyes of a boy who had come to see him off at the end of the day"
    documents = spark.createDataFrame([(english, "en")] * 5, "text string, lang string")
    model = charmodel.train(documents, charmodel.every_character, modified=True, across=True)
    mixed = english.split()
    random.Random(3).shuffle(mixed)
    bits, _ = charmodel.TextScores(model, charmodel.every_character())(*charmodel.words.text_bytes(pa.array([english, " ".join(mixed)])))
    assert bits[1, 0] > 1.1 * bits[0, 0]


def test_a_model_keeps_every_run(spark):
    texts = spark.range(60_000).select(F.lit("xx").alias("lang"), F.concat_ws(" ", *(F.substring(F.md5(F.concat("id", F.lit(k)).cast("string")), 1, 16) for k in range(2))).alias("text"))
    runs = charmodel.count_runs(texts, charmodel.every_character)
    model = charmodel.train(texts, charmodel.every_character, modified=True)
    found = runs.select("run").toArrow()["run"].to_numpy().view(np.uint64)
    assert np.isin(charmodel.CharModel.hash_runs(4, found), model.hashes).all()
