"""Kneser-Ney character models by language, counted with Spark and held in sorted hash arrays.

A text is a row of words, each spelled from its own beginning, so that a word
scores alike wherever it stands. Characters are hashed to 64 symbols and four
symbols to a 24-bit key. So a model has at most 2**24 keys whatever the corpus
holds, which bounds what is sent to the executors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER, SYMBOL_BITS = 4, 6
SYMBOLS = 1 << SYMBOL_BITS
EDGE = " " * (ORDER - 1)
COUNTED_WORDS = 250_000
KNOWN_WORDS = 200_000
ASCII_SYMBOLS = np.array([28 + c % 4 for c in range(128)], np.int64)
ASCII_SYMBOLS[32], ASCII_SYMBOLS[48:58], ASCII_SYMBOLS[97:123] = 0, 27, np.arange(1, 27)


def symbols(text: str) -> np.ndarray:
    """Symbols of a text: 0 for a space, 1-26 for letters, 27 for digits, 28-31 for other ASCII, 32-63 beyond."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, ASCII_SYMBOLS[np.minimum(points, 127)], 32 + (points & 31))


def word_keys(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all characters of the words and their ends, and where each word's keys begin."""
    row = symbols(EDGE + EDGE.join(words) + " ")
    keys = row.copy()
    for back in range(1, ORDER):
        keys[back:] |= row[:-back] << (SYMBOL_BITS * back)
    ends = (row == 0) & (np.concatenate(([0], row[:-1])) != 0)
    counted = (row != 0) | ends
    return keys[counted], np.concatenate(([0], np.cumsum(ends[counted])[:-1])).astype(np.int64)


def count_keys(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Counts (language, key, n) of four-symbol keys over all rows; a null language is one of its own, a null text has none."""

    def rows(words: dict[str | None, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counter in words.items():
            keys, word = word_keys(list(counter))
            found, at = np.unique(keys, return_inverse=True)
            n = np.bincount(at, np.fromiter(counter.values(), np.float64, len(counter))[word]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n)], ["language", "key", "n"])
        words.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str | None, Counter] = {}
        for batch in batches:
            for value, lang in zip(batch.column("text"), batch.column("language").to_pylist()):
                if found := (value.as_py() or "").split():
                    words.setdefault(lang, Counter()).update(found)
                if sum(map(len, words.values())) > COUNTED_WORDS:
                    yield from rows(words)
        yield from rows(words)

    counted = docs.select(docs[text].alias("text"), docs[language].cast("string").alias("language")).mapInArrow(count, "language string, key long, n long")
    return counted.groupBy("language", "key").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Level:
    """One order of a model: sorted keys with log probabilities, sorted contexts with the log weight of the next lower order."""

    keys: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_rest: np.ndarray


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


class CharModel:
    """Interpolated Kneser-Ney over keys; ``modified`` takes a discount each for counts of 1, 2 and more."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, modified: bool):
        tables = [(keys, counts)]
        for order in range(ORDER - 1, 0, -1):  # lower orders count the different symbols before
            tables.append(np.unique(tables[-1][0] & ((1 << SYMBOL_BITS * order) - 1), return_counts=True))
        self.levels: list[Level] = []
        for keys, counts in reversed(tables):
            discount = _discounts(counts, modified)[np.minimum(counts, 3)]
            contexts, at = np.unique(keys >> SYMBOL_BITS, return_inverse=True)
            total, rest = np.bincount(at, counts), np.bincount(at, discount)
            lower = self._probability(keys) if self.levels else np.full(len(keys), 1 / SYMBOLS)
            p = (counts - discount) / total[at] + (rest / total)[at] * lower
            self.levels.append(Level(keys, np.log(p), contexts, np.log(rest / total)))

    def _probability(self, keys: np.ndarray) -> np.ndarray:
        return np.exp(self.log_p(keys & ((1 << SYMBOL_BITS * len(self.levels)) - 1)))

    def log_p(self, keys: np.ndarray) -> np.ndarray:
        """Log probability of each key's last symbol after the ones before it."""
        out, open_ = np.zeros(len(keys)), np.arange(len(keys))
        for order in range(len(self.levels), 0, -1):
            level, key = self.levels[order - 1], keys[open_] & ((1 << SYMBOL_BITS * order) - 1)
            at, known = _find(level.keys, key)
            out[open_[known]] += level.log_p[at[known]]
            open_, key = open_[~known], key[~known]
            at, known = _find(level.contexts, key >> SYMBOL_BITS)
            out[open_[known]] += level.log_rest[at[known]]
        out[open_] -= np.log(SYMBOLS)
        return out


def _discounts(counts: np.ndarray, modified: bool) -> np.ndarray:
    """Discounts by count 0, 1, 2, 3 and more, from how many keys have counts 1 to 4; plain halves where a corpus has too few."""
    n1, n2, n3, n4 = (max(1, int((counts == k).sum())) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    found = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3] if modified else [0, y, y, y]
    return np.array([0.0] + [d if 0 < d < k else k / 2 for k, d in zip((1, 2, 3), found[1:])])


def fit_models(counts: DataFrame, modified: bool) -> dict[str | None, CharModel]:
    """A model for each language of ``count_keys``; at most 2**24 rows a language reach the driver."""
    table = counts.toPandas().sort_values("key")
    return {None if lang != lang else lang: CharModel(t.key.to_numpy(), t.n.to_numpy(), modified) for lang, t in table.groupby("language", dropna=False)}


class WordScorer:
    """Log probability of words under every model, each word looked up once.

    Keeps the first ``KNOWN_WORDS`` words, which hold the frequent ones, and
    the words of one text; so memory doesn't grow with the vocabulary.
    """

    def __init__(self, models: list[CharModel]):
        self.models = models
        self.known: dict[str, int] = {}
        self.passing: list[str] = []
        self.table = np.empty((0, len(self.models) + 1))
        self.used = 0

    def numbers(self, words: list[str]) -> np.ndarray:
        """A number for each word, the same for equal words and valid until the next call."""
        for word in self.passing:
            del self.known[word]
        self.used -= len(self.passing)
        new = list(set(words).difference(self.known))
        self.passing = new if len(self.known) + len(new) > KNOWN_WORDS else []
        if new:
            keys, word = word_keys(new)
            columns = [np.bincount(word, m.log_p(keys), len(new)) for m in self.models]
            self._grow(np.column_stack([*columns, np.bincount(word, minlength=len(new))]))
            self.known.update(zip(new, range(self.used - len(new), self.used)))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _grow(self, rows: np.ndarray) -> None:
        if self.used + len(rows) > len(self.table):
            larger = np.empty((2 * (self.used + len(rows)), self.table.shape[1]))
            larger[: self.used] = self.table[: self.used]
            self.table = larger
        self.table[self.used : self.used + len(rows)] = rows
        self.used += len(rows)

    def cross_entropy(self, numbers: np.ndarray) -> np.ndarray:
        """Mean negative log probability a symbol under each model."""
        total = self.table[numbers].sum(axis=0)
        return -total[:-1] / max(1.0, total[-1])
