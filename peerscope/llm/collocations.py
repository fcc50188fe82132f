"""Phrases whose words stand together far more often than apart, by best-first growth from their beginnings.

Words and pairs of words are counted over the whole corpus. A pair's count
also bounds what can grow from it: a phrase of three words is at most as
frequent as its first two, so its score is at most the pair's count divided by
that of the first word. Pairs are taken by this bound, the best first, and
only for those taken are the phrases of three words around them counted. Once
a language has enough surviving phrases above the bound of every pair not
taken yet, nothing better can follow and it is settled. Otherwise the next,
four times as many pairs are taken.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerscope.session import run_dir

BREAKS, BREAK = r"[.,;:!?\n-\r]+", "."  # where phrases end, and the sign put there; no word can be that
COUNTED_BYTES = 4 << 20
FIRST_PAIRS, MOST_PAIRS = 1 << 14, 1 << 22  # of a language in the first round, of all in any round
UNKNOWN = "und"
WORDS = ["w1", "w2", "w3"]


class Words:
    """The words of some texts in lower case (A-Z only): numbers into ``names`` and ``hashes``, and which of them are words and not breaks."""

    def __init__(self, texts: pa.Array):
        marked = pc.replace_substring_regex(pc.binary_join_element_wise(pc.ascii_lower(texts), BREAK, " "), BREAKS, f" {BREAK} ")
        coded = pc.ascii_split_whitespace(marked).flatten().dictionary_encode()
        self.names, self.words = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.names.to_pylist()), np.uint64, len(self.names)).view(np.int64)
        self.is_name = ~pc.is_in(self.names, pa.array(["", BREAK])).to_numpy(zero_copy_only=False)
        is_word = self.is_name[self.words]
        self.pairs, self.in_pair = self.words[:-1] * len(self.names) + self.words[1:], is_word[:-1] & is_word[1:]

    def pairs_of(self, hashes: np.ndarray) -> np.ndarray:
        """Two rows of word hashes as pairs of numbers, as far as both words occur."""
        order = np.argsort(self.hashes)
        at = order[np.minimum(np.searchsorted(self.hashes, hashes, sorter=order), len(order) - 1)]
        first, second = at[:, (self.hashes[at] == hashes).all(axis=0)]
        return first * len(self.names) + second

    def phrases(self, *words: np.ndarray) -> list:
        """Names and word hashes of phrases, given the numbers of their words; 0 for a third word that isn't there."""
        names = pc.binary_join_element_wise(*(self.names.take(pa.array(w)) for w in words), " ")
        return [names, *(self.hashes[w] for w in words), *[np.zeros(len(names), np.int64)] * (3 - len(words))]


def _counted(docs: DataFrame, columns: str, count: Callable[[str, Words], Iterator[list]]) -> DataFrame:
    """Sums ``n`` of the rows that ``count`` finds in the texts of a language, taken about ``COUNTED_BYTES`` at a time."""
    keys = ["lang", *(c.split()[0] for c in columns.split(", "))]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
            cuts = np.unique([0, *np.searchsorted(size, range(COUNTED_BYTES, int(size[-1]) if len(size) else 0, COUNTED_BYTES)), len(size)])
            for part in map(batch.slice, cuts[:-1], np.diff(cuts)):
                for lang in part.column("lang").unique():
                    texts = Words(part.filter(pc.equal(part.column("lang"), lang)).column("text"))
                    for *found, n in count(lang.as_py(), texts):
                        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), *map(pa.array, found), pa.array(n, pa.int64())], [*keys, "n"])

    return docs.mapInArrow(counted, f"lang string, {columns}, n long").groupBy(*keys).agg(F.sum("n").alias("n"))


def count_words_and_pairs(docs: DataFrame) -> DataFrame:
    """Counts of all words (w1) and pairs of neighbouring words (w1, w2) by hash, 0 where there is none; 0, 0 counts all words of a language."""

    def count(lang: str, texts: Words) -> Iterator[list]:
        single = np.bincount(texts.words, minlength=len(texts.names))[texts.is_name]
        yield [np.append(texts.hashes[texts.is_name], 0), np.zeros(len(single) + 1, np.int64), np.append(single, single.sum())]
        pairs, n = np.unique(texts.pairs[texts.in_pair], return_counts=True)
        yield [texts.hashes[pairs // len(texts.names)], texts.hashes[pairs % len(texts.names)], n]

    return _counted(docs, "w1 long, w2 long", count)


def count_phrases(docs: DataFrame, taken: dict[str, np.ndarray]) -> DataFrame:
    """Names and counts of the pairs (w1, w2) ``taken`` of each language, and of all phrases of three words that begin or end with one; w3 is 0 for pairs."""
    sent = docs.sparkSession.sparkContext.broadcast(taken)

    def count(lang: str, texts: Words) -> Iterator[list]:
        size = len(texts.names)
        hits = np.isin(texts.pairs, texts.pairs_of(sent.value[lang])) & texts.in_pair
        pairs, n = np.unique(texts.pairs[hits], return_counts=True)
        yield [*texts.phrases(pairs // size, pairs % size), n]
        begins = np.flatnonzero((hits[:-1] | hits[1:]) & texts.in_pair[:-1] & texts.in_pair[1:])
        pairs, at = np.unique(texts.pairs[begins], return_inverse=True)
        triples, n = np.unique(at * size + texts.words[begins + 2], return_counts=True)
        pairs = pairs[triples // size]
        yield [*texts.phrases(pairs // size, pairs % size, triples % size), n]

    return _counted(docs.where(F.col("lang").isin(*taken)), "phrase string, w1 long, w2 long, w3 long", count)


def _score(left: str, right: str) -> F.Column:
    """Exact a * a / (left * right) in millionths."""
    a, left, right = (f"cast({c} as decimal(16, 0))" for c in ("a", left, right))
    return F.expr(f"1000000 * {a} * {a} div ({left} * {right})")


def _with_count(rows: DataFrame, counts: DataFrame, name: str, first: str, second: str | None = None) -> DataFrame:
    """``rows`` with the count ``name`` of the word in the column ``first`` or, with ``second``, of both as a pair."""
    if second:
        return rows.join(counts.select("lang", F.col("w1").alias(first), F.col("w2").alias(second), F.col("n").alias(name)), ["lang", first, second])
    return rows.join(counts.where("w2 = 0").select("lang", F.col("w1").alias(first), F.col("n").alias(name)), ["lang", first])


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Phrases cut where they score least: with the counts l and r of both parts and the score."""
    rows = phrases.withColumnRenamed("n", "a")
    pairs = _with_count(_with_count(rows.where("w3 = 0"), counts, "l", "w1"), counts, "r", "w2").withColumn("score", _score("l", "r"))
    triples = rows.where("w3 != 0")
    for name, words in (("l1", ["w1"]), ("r1", ["w2", "w3"]), ("l2", ["w1", "w2"]), ("r2", ["w3"])):
        triples = _with_count(triples, counts, name, *words)
    cuts = [F.struct(_score(f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    columns = ["lang", "phrase", *WORDS, "a"]
    triples = triples.select(*columns, F.least(*cuts).alias("cut")).select(*columns, "cut.l", "cut.r", "cut.score")
    return pairs.select(triples.columns).union(triples)


def surviving(phrases: DataFrame, inside_percent: int) -> DataFrame:
    """The phrases without the pairs that mostly stand in one of three words."""
    inner = F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"))))
    around = phrases.where("w3 != 0").select("lang", F.col("a").alias("around"), inner.alias("pair"))
    around = around.groupBy("lang", "pair.w1", "pair.w2").agg(F.max("around").alias("around")).withColumn("w3", F.lit(0).cast("long"))
    mostly = F.coalesce(100 * F.col("around") >= inside_percent * F.col("a"), F.lit(False))
    return phrases.join(around, ["lang", *WORDS], "left").where(~mostly).select(phrases.columns)


def mine_collocations(docs: DataFrame, top: int = 2000, min_count: int = 10, inside_percent: int = 50, text: str = "text", lang: str = "lang", first_pairs: int = FIRST_PAIRS) -> DataFrame:
    """Each language's ``top`` phrases of two or three words: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its cut, ``n`` all
    words of the language. The score is a * a / (l * r) in millionths, at the
    cut where it is least. Phrases rarer than ``min_count`` don't count; nor does
    a pair if a longer phrase around it has ``inside_percent`` of its count.
    Phrases don't reach over punctuation or line ends. Order: score, count, phrase.
    Words are told apart by 64-bit hashes.

    A null text has no words, a null language is ``und``; repeated rows count
    each time. No words give no rows. ``first_pairs`` is how many pairs a
    language takes in the first round; it changes the work, not the result.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "collocations")
    docs = docs.select(F.coalesce(docs[text], F.lit("")).alias("text"), F.coalesce(docs[lang].cast("string"), F.lit(UNKNOWN)).alias("lang"))

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    counts = written(count_words_and_pairs(docs).where((F.col("w1") == 0) | (F.col("n") >= min_count)), "counts")
    pairs = _with_count(counts.where("w2 != 0").withColumnRenamed("n", "a"), counts, "l", "w1")
    pairs = written(pairs.select("lang", "w1", "w2", "a", F.expr("1000000 * cast(a as decimal(20, 0)) div l").alias("bound")), "pairs")
    phrases, done = None, 0
    results = [spark.createDataFrame([], "lang string, rank int, phrase string, a long, l long, r long, score long")]
    nearest_first = Window.partitionBy("lang").orderBy(F.col("bound").desc(), F.col("a").desc(), "w1", "w2")
    best_first = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    for step in itertools.count():
        languages = pairs.agg(F.count_distinct("lang")).first()[0]
        if not languages:
            break
        upto = done + max(1, min(first_pairs * 4**step, MOST_PAIRS // languages))
        ranked = pairs.withColumn("place", F.row_number().over(nearest_first)).where(F.col("place") <= upto + 1)
        nearest = written(ranked.where(F.col("place") > done), f"nearest{step}")
        taken = nearest.where(F.col("place") <= upto).select("lang", "w1", "w2").toPandas()
        new = count_phrases(docs, {name: rows[["w1", "w2"]].to_numpy().T for name, rows in taken.groupby("lang")})
        new = scored(new.where(F.col("n") >= min_count), counts)
        phrases = written(new if phrases is None else phrases.union(new).dropDuplicates(["lang", *WORDS]), f"phrases{step}")
        # Whatever is better than the best pair that still waits is known by now.
        waits = nearest.where(F.col("place") == upto + 1).select("lang", F.col("bound").alias("next_bound"), F.col("a").alias("next_a"))
        known = surviving(phrases, inside_percent).join(waits, "lang", "left")
        known = known.where(F.col("next_a").isNull() | (F.struct("score", "a") > F.struct("next_bound", "next_a")))
        best = written(known.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top), f"best{step}")
        waiting = [r.lang for r in waits.join(best.where(F.col("rank") == top), "lang", "left_anti").select("lang").collect()]
        results.append(best.where(~F.col("lang").isin(waiting)).select(results[0].columns))
        pairs, phrases, done = pairs.where(F.col("lang").isin(waiting)), phrases.where(F.col("lang").isin(waiting)), upto
    totals = counts.where("w1 = 0 and w2 = 0").select("lang", "n")
    return reduce(DataFrame.union, results).join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
