"""Quality rules: plain text statistics, and perplexity under a model of the whole corpus.

A modified Kneser-Ney character model is counted with Spark over every
distinct text, one for each language. A document's perplexity is compared with
those of its language: the band runs from the median a number of spreads down
and up, where the spread is that of the middle half of its distinct texts. So the band follows each
language's own texts and rejects what stands apart, not a fixed share: below
it texts that repeat a few words, above it noise and texts of another kind.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.llm.char_models import WordScorer, count_keys, fit_models
from peerscope.session import run_dir

SPACES = " \t\n\v\f\r"
SIGNS = "#*$%&|<>"
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double"


def repeated_words(numbers: np.ndarray) -> int:
    """Words that lie in a window of three words found at least twice in the text; equal words have equal numbers."""
    if len(numbers) < 4:
        return 0
    _, pairs = np.unique(numbers[:-1] * (int(numbers.max()) + 1) + numbers[1:], return_inverse=True)
    _, window, count = np.unique(pairs[:-1] * (int(pairs.max()) + 1) + pairs[1:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    covered = np.zeros(len(numbers), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def duplicate_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def with_statistics(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``docs`` with a struct column ``quality``: the text's statistics, perplexity under models of all distinct texts of ``docs`` included.

    A null language has a model of its own. A text without words has zeros and
    no perplexity; so has a null one.
    """
    # Copies would make their own text look ordinary and all others strange.
    texts = docs.select(docs[text].alias("text"), docs[language].cast("string").alias("lang")).distinct()
    models = fit_models(count_keys(texts), modified=True)
    number = {lang: k for k, lang in enumerate(models)}
    sent = docs.sparkSession.sparkContext.broadcast(list(models.values()))
    scorers: dict[int, WordScorer] = {}

    @F.udf(STATISTICS, useArrow=True)
    def measure(value, lang):
        # bytes.split() parts words at ASCII white space only.
        words = [w.decode() for w in (value or "").encode().split()]
        if not words:
            return 0, 0, 0, 0, 0, None
        k = number.get(lang)
        if k is None:  # all its texts hold only white space that isn't ASCII
            return len(words), len(value) - sum(map(value.count, SPACES)), 0, duplicate_lines(value), repeated_words(np.unique(words, return_inverse=True)[1]), None
        if k not in scorers:
            scorers[k] = WordScorer([sent.value[k]])
        numbers = scorers[k].numbers(words)
        return (
            len(words), len(value) - sum(map(value.count, SPACES)), sum(map(value.count, SIGNS)),
            duplicate_lines(value), repeated_words(numbers), float(scorers[k].cross_entropy(numbers)[0]),
        )

    return docs.withColumn("quality", measure(docs[text], docs[language].cast("string")))


BASE_FAILED = "quality.n_words < 50 or 100 * quality.n_repeat_words > 50 * quality.n_words"


def perplexity_bands(measured: DataFrame, spreads: float = 5.0) -> DataFrame:
    """Per language of ``measured`` (language, text_hash, quality): the lowest and highest log perplexity that is kept.

    Copies count once, however many there are. Where the middle half of the
    texts has a single value, there is no scale to judge by and no limit.
    """
    texts = measured.groupBy("language", "text_hash").agg(F.min("quality.log_perplexity").alias("log_perplexity"))
    quarters = F.percentile_approx("log_perplexity", F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75)]), F.lit(10_000))
    bands = texts.groupBy("language").agg(quarters.alias("q"))
    spread = F.col("q")[2] - F.col("q")[0]
    reach = F.when(spread > 0, spread * float(spreads)).otherwise(float("inf"))
    return bands.select(F.col("language").alias("__language"), (F.col("q")[1] - reach).alias("__lowest"), (F.col("q")[1] + reach).alias("__highest"))


def _judged(scored: DataFrame, spreads: float) -> tuple[DataFrame, F.Column]:
    """``scored`` (text, lang, quality and more) without its texts beside its language's band, and the verdict. Written once, so that each text is scored once."""
    path = f"{run_dir(scored.sparkSession, 'quality')}/statistics"
    scored = scored.withColumns({"language": F.col("lang").cast("string"), "text_hash": F.xxhash64("text")}).drop("text", "lang")
    scored.write.parquet(path)
    measured = scored.sparkSession.read.schema(scored.schema).parquet(path)
    bands = perplexity_bands(measured, spreads)
    within = F.coalesce(F.col("quality.log_perplexity").between(F.col("__lowest"), F.col("__highest")), F.lit(False))
    return measured.join(bands, measured["language"].eqNullSafe(bands["__language"])), ~F.expr(BASE_FAILED) & within


def quality_report(docs: DataFrame, spreads: float = 5.0) -> DataFrame:
    """Statistics and verdict of every document (doc_id, text, lang); ``kept`` is false if the base rules or the band reject it."""
    rows, kept = _judged(with_statistics(docs.select("doc_id", "text", "lang")), spreads)
    return rows.select("doc_id", "quality.*", F.expr(BASE_FAILED).alias("base_failed"), kept.alias("kept"))


def keep_good(docs: DataFrame, spreads: float = 5.0) -> DataFrame:
    """The rows of ``docs`` that ``quality_report`` keeps, with their columns as they are, whatever their names."""
    rows, kept = _judged(with_statistics(docs.select(F.struct("*").alias("row"), "text", "lang")), spreads)
    return rows.where(kept).select("row.*")
