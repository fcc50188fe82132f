"""Language identification with one Kneser-Ney character model per language.

The language whose model gives a text the lowest cross-entropy a character
wins. A prediction is rejected when its cross-entropy lies above that of
nearly all labelled texts of the language.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.llm.char_models import CharModel, WordScorer, count_keys, fit_models
from peerscope.session import run_dir

UNKNOWN = "und"
CERTAIN_AFTER = 50


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, CharModel]:
    """Models from all rows of ``labelled`` that have a language."""
    return fit_models(count_keys(labelled.where(labelled[lang].isNotNull()), text, lang), modified=False)


def predict(docs: DataFrame, models: dict[str, CharModel], text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score and cross_entropy.

    Texts that are null or have no letter are ``und`` with score 0 and no
    cross-entropy, as is every text if there are no models. ``score`` is the
    language's share of the probability, for up to ``CERTAIN_AFTER``
    characters as if they were independent. Ties go to the first by name.
    """
    names = sorted(models)
    sent = docs.sparkSession.sparkContext.broadcast([models[n] for n in names])
    scorers: list[WordScorer] = []

    @F.udf("lang_pred string, score double, cross_entropy double", useArrow=True)
    def identify(value):
        if not names or not value or not any(map(str.isalpha, value)):
            return UNKNOWN, 0.0, None
        if not scorers:
            scorers.append(WordScorer(sent.value))
        words = value.split()
        entropy = scorers[0].cross_entropy(scorers[0].numbers(words))
        best = int(entropy.argmin())
        share = 1 / np.exp((entropy[best] - entropy) * min(CERTAIN_AFTER, len(value))).sum()
        return names[best], float(share), float(entropy[best])

    found = docs.withColumn("__found", identify(docs[text]))
    return found.withColumns({c: F.col(f"__found.{c}") for c in ("lang_pred", "score", "cross_entropy")}).drop("__found")


def identify_languages(docs: DataFrame, learns: F.Column, accepted: float = 0.995) -> DataFrame:
    """Learn from the rows of ``docs`` where ``learns`` is true, predict all of them.

    Takes doc_id, text and lang; returns doc_id, held_out, lang_pred, score,
    cross_entropy and ``rejected``: whether the cross-entropy is above that of
    the share ``accepted`` of the labelled texts rightly given this language.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "languages")
    rows = docs.select("doc_id", "text", F.when(learns, F.col("lang")).alias("lang"), (~learns).alias("held_out"))
    predict(rows, train(rows)).drop("text").write.parquet(f"{folder}/predictions")
    found = spark.read.parquet(f"{folder}/predictions")
    limits = found.where("lang = lang_pred").groupBy("lang").agg(F.percentile_approx("cross_entropy", F.lit(accepted), F.lit(10_000)).alias("limit"))
    limits = limits.withColumnRenamed("lang", "lang_pred")
    rejected = F.coalesce(F.col("cross_entropy") > F.col("limit"), F.lit(True))
    # One row for each learned language, of which the far larger models were broadcast before: no text moves for its limit.
    return found.join(F.broadcast(limits), "lang_pred", "left").select("doc_id", "held_out", "lang_pred", "score", "cross_entropy", rejected.alias("rejected"))
