"""From raw documents to packed training sequences.

Each stage works on what the one before kept. Its result is written to the
shared folder and read back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlens.llm.decontamination import find_benchmark
from hitlens.llm.language import identify_languages
from hitlens.llm.near_duplicates import link_near_duplicates
from hitlens.llm.packing import pack_documents
from hitlens.llm.staging import staged
from hitlens.llm.toxicity import score_toxicity
from hitlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every known language."""
    return identify_languages(docs).where("not rejected").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifiers, trained on the labels table, reject."""
    return score_toxicity(docs, read_table(spark, sf_dir, "labels")).where("not toxic").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies: the one with the least doc_id."""
    return link_near_duplicates(docs).where("first").select("document.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark table."""
    return find_benchmark(docs, read_table(spark, sf_dir, "benchmark")).where("size(hit_words) = 0").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the places of the packed documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
