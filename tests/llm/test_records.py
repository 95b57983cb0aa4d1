import hashlib

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hitlens.llm import chat, fixity, packing, token_counts, url_filters

TURNS = "conv_id long, turn long, role string, text string"


def test_conversations_are_read_back(spark, small, monkeypatch):
    monkeypatch.setattr(chat.words, "BLOCK_BYTES", 1)
    marks = ["<|end|>\n", "<\\|end|>", "<\\\\|", "<", "|>", "<|turn|>user<|text|>", "", None, "ü\n"]  # made up to imitate marks
    odd = [(-1, i, role, text) for i, text in enumerate(marks) for role in ("user", "assistant", None, "<|text|>")]
    odd += [(-2, 0, "assistant", "same"), (-2, 0, "assistant", "same"), (None, None, None, None), (-3, 1, "assistant", "x" * 3_000_000)]
    turns = spark.read.parquet(f"{small}/conversations.parquet").select("conv_id", "turn", "role", "text").unionByName(spark.createDataFrame(odd, TURNS))
    expected = {}
    for r in sorted(turns.collect(), key=lambda r: [(v is not None, v) for v in r]):
        expected.setdefault(r["conv_id"], []).append((r["role"] or "", r["text"] or ""))
    found = chat.digest_conversations(chat.format_conversations(turns)).collect()
    assert len(found) == len(expected)
    for r in found:
        own = expected[r["conv_id"]]
        learned = "".join(t for role, t in own if role == "assistant")
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r["n_turns"], r["loss_chars"], r["loss_sha256"]) == (len(own), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.digest_conversations(chat.format_conversations(turns.limit(0))).count() == 0


def test_edited_counts_equal_encoding_anew(spark):
    tokenizer = Tokenizer.from_file(packing.word_tokenizer())
    texts = [None, "", "one", "It's  the\n\tend, isn't it? " * 400, "a" * 5000, " lead and trail "]
    edits = [(0, 0, "new words "), (3, 2, ""), (2000, 5000, "x y"), (10**6, 5, " tail"), (7, 1, "\n"), (0, 3, None)]
    rows = [(i, t, e, "clash") for i, t in enumerate(texts) for e in (edits, edits[::-1], edits[2:3], [], None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<at: int, remove: int, insert: string>>, n_tokens string")
    counted = token_counts.count_tokens(documents, packing.word_tokenizer())

    def size(text):
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    for r in counted.collect():
        assert r["tokens_tree"][1] == size(r["document"]["text"] or "") and r["chars_tree"][1] == len(r["document"]["text"] or "")
    for r in token_counts.apply_edits(counted, packing.word_tokenizer()).collect():
        text = r["document"]["text"] or ""
        for e in r["document"]["edits"] or []:
            text = text[: e["at"]] + (e["insert"] or "") + text[e["at"] + e["remove"] :]
        assert r["edited"] == text and r["n_tokens"] == size(text) and r["chars_tree"][1] == len(text)
        half = len(r["tokens_tree"]) // 2
        assert sum(r["tokens_tree"][half:]) == r["n_tokens"]


def test_audit_finds_exactly_what_was_damaged(spark, medium, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 1 << 14)
    records = fixity.warc_records(spark.read.parquet(f"{medium}/pages.parquet")).drop("url")
    rows = sorted(tuple(r) for r in records.collect())
    ends = [offset + len(record) for _, offset, record in rows]
    assert [r[1] for r in rows] == [0, *ends[:-1]]
    replica = [(a, o, r[:-1] + b"x" if i == 3 else r) for i, (a, o, r) in enumerate(rows) if i != 90] + [("new.warc", 7, b"z")]
    found = fixity.audit(records, spark.createDataFrame(replica, records.schema)).collect()
    assert {(r["archive"], r["offset"], r["status"]) for r in found} == {
        (*rows[3][:2], "damaged"), (*rows[90][:2], "missing"), ("new.warc", 7, "added")}
    assert fixity.audit(records, records.unionAll(records)).count() == 0
    assert fixity.audit(records.limit(0), records.limit(0)).count() == 0


def test_url_rules_and_aliases(spark):
    urls = [None, "", "no scheme", "http://A.Example.NET/en/x?q", "http://x.net#en/", "http://badnet/", "https://example.com/de/1", "https://example.com/de",
            "http://q.org/fr/2/", "http://free.com/1", "http://free.com/2", "http://free.com/3", "http://free.com/3", "a://b://c/d"]
    canonical = '<html><link href="http://x.net/blocked" REL="canonical"></html>'
    pages = spark.createDataFrame([(i, u, canonical if i == 9 else None, "clash") for i, u in enumerate(urls)], "page_id long, url string, html string, verdict string")
    redirects = spark.createDataFrame([("http://free.com/2", "http://x.net/b"), ("http://x.net/b", "http://example.net/en/ok"), (None, "http://x.net/c")], "a string, b string")
    found = url_filters.filter_urls(pages, url_filters.rule_table(spark, url_filters.DEFAULT_RULES), redirects).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.net", "/en/x", "example.net/en/", "allow"),
        ("x.net", "", None, "allow"), ("badnet", "/", None, "allow"), ("example.com", "/de/1", "example.com/de/", "block"), ("example.com", "/de", None, "allow"),
        ("q.org", "/fr/2/", "org/fr/", "allow"), ("free.com", "/1", None, "block"), ("free.com", "/2", None, "allow"), ("free.com", "/3", None, "allow"),
        ("free.com", "/3", None, "allow"), ("b:", "//c/d", None, "allow")]
    assert url_filters.filter_urls(pages.limit(0), url_filters.rule_table(spark, url_filters.DEFAULT_RULES)).select(F.count("*")).first()[0] == 0


def test_audit_of_null_records_and_shared_offsets(spark):
    schema = "archive string, offset long, record string"
    original = [("a", 0, None), ("a", 9, "x"), ("a", 9, "y"), ("a", 20, "same"), ("a", 30, None), ("b", 0, "p"), ("b", 0, "q")]
    replica = [("a", 0, "new"), ("a", 9, "y"), ("a", 9, "x"), ("a", 20, "same"), ("b", 0, "p"), ("b", 0, "z"), ("b", 5, None)]
    found = fixity.audit(*(spark.createDataFrame(rows, schema) for rows in (original, replica))).collect()

    def digest(text):
        return text and hashlib.sha256(text.encode()).hexdigest()

    assert {tuple(r) for r in found} == {
        ("a", 0, "damaged", None, digest("new")), ("a", 30, "missing", None, None),
        ("b", 0, "damaged", digest("q"), digest("z")), ("b", 5, "added", None, None)}
