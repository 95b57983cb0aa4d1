"""Language identification with character language models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm import charmodel, words
from hitlens.llm.columns import annotate
from hitlens.llm.staging import staged
from hitlens.sources.tables import read_table

UNKNOWN = "und"
PARTS, HELD_OUT = 4, 2
JUDGED = 8
"""One learnable document in so many trains no model but shows what texts of its language cost."""
FEWEST_JUDGED = 100
"""Languages with fewer learnable documents spare none of them."""
SURE_CHARACTERS = 50
"""A text's evidence counts as that of so many characters at most: characters of one text are not independent."""
REJECT_QUARTILES = 5
REJECT_SLACK_BITS = 1.2
"""A text is rejected when it costs so many bits more than the median of the texts known to be in its
language, and so many distances from that median to the upper quartile besides. Neither moves much when
some of those texts are named wrongly."""
REJECT_SHORT_BITS = 12.0
"""Shorter texts may cost more: these bits over the root of their characters."""


def held_out(parts: int = PARTS, part: int = HELD_OUT, doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: by the checksum of its id as text; a null id is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def judged(doc_id: str = "doc_id") -> Column:
    """Whether a document that may be learned from is kept for setting the limits; one without id is not."""
    return F.col(doc_id).isNotNull() & (F.pmod(F.xxhash64(F.col(doc_id).cast("string")), F.lit(JUDGED)) == 0)


def language_chooser(model: charmodel.CharModel) -> Callable[[], Callable[[pa.Array], list[pa.Array]]]:
    """Chooses for each text the language whose model needs the fewest bits a character."""

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        scores = charmodel.TextScores(model, charmodel.letters_only())
        names = np.array([*model.langs, UNKNOWN], object)

        def choose(texts: pa.Array) -> list[pa.Array]:
            bits, size = scores(*words.text_bytes(texts))
            best, least, share = np.full(len(size), len(model.langs)), np.zeros(len(size)), np.zeros(len(size))
            some = size > 0
            if model.langs and some.any():
                each = bits[some] / size[some, None]
                best[some] = each.argmin(1)
                least[some] = each.min(1)
                share[some] = 1 / np.exp2((least[some, None] - each) * np.minimum(size[some], SURE_CHARACTERS)[:, None]).sum(1)
            return [pa.array(names[best], pa.string()), pa.array(share), pa.array(least), pa.array(size.astype(np.int64))]

        return choose

    return make


def identify_languages(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Learn the languages that `lang` names and predict that of every text.

    Documents held out and those without lang teach nothing. Returns the kept
    columns in `document`, with lang_pred, score (the language's share of the
    evidence, 0 to 1), bits_per_char and rejected. A null text, or one without
    a letter, gets `und`, score 0 and is rejected, and so is one that costs far
    more than texts whose `lang` is the predicted one. Those texts are learnable
    ones, in larger languages those that trained no model. However many
    texts are in unknown languages, they do not move that limit. Ties go to the first language by name; if nothing can
    be learned, every text gets `und`.
    """
    learned = documents.where(F.col("lang").isNotNull() & ~held_out())
    # one row for each language
    large = learned.groupBy("lang").agg(F.count("*").alias("n")).where(F.col("n") >= FEWEST_JUDGED).select("lang", F.lit(True).alias("large"))
    teaching = learned.select("doc_id", "text", "lang").join(F.broadcast(large), "lang", "left").where(F.col("large").isNull() | ~judged())
    model = charmodel.train(teaching, charmodel.letters_only, modified=False)
    found = staged(annotate(
        documents, language_chooser(model), "lang_pred string, score double, bits_per_char double, n_letters long",
        keep and list(dict.fromkeys([*keep, "doc_id", "lang"])),
    ), "languages")
    # one limit for each language that a model knows: a table of bounded size
    cost = F.col("bits_per_char") - REJECT_SHORT_BITS / F.sqrt("n_letters")
    apart = judged("document.doc_id")
    quartiles = F.coalesce(*(F.percentile_approx(c, [0.5, 0.75], 10_000) for c in (F.when(apart, F.col("bits_per_char")), F.col("bits_per_char"))))
    limits = found.where((F.col("document.lang") == F.col("lang_pred")) & ~held_out(doc_id="document.doc_id")).groupBy("lang_pred").agg(quartiles.alias("q")).select(
        "lang_pred", (F.col("q")[0] + REJECT_QUARTILES * (F.col("q")[1] - F.col("q")[0]) + REJECT_SLACK_BITS).alias("limit"))
    rejected = F.when(F.col("lang_pred") == UNKNOWN, True).otherwise(F.coalesce(cost > F.col("limit"), F.lit(False)))
    document = F.struct(*(F.col(f"document.`{c}`") for c in keep)).alias("document") if keep else F.col("document")
    return found.join(F.broadcast(limits), "lang_pred", "left").select(document, "lang_pred", "score", "bits_per_char", rejected.alias("rejected"))


def identify_languages_job(spark: SparkSession, base: str) -> DataFrame:
    """Predict the language of every document."""
    found = identify_languages(read_table(spark, base, "documents"), keep=["doc_id"])
    return found.select("document.doc_id", held_out(doc_id="document.doc_id").alias("held_out"), "lang_pred", "score", "rejected")
