"""Runs of repeated words, such as a menu or an error message pasted over and over, found with a suffix array.

A run is a longest stretch in which words ``period`` apart are equal. Every
run ends in exactly one square, two equal halves of ``period`` words, that can't
move one word to the right. Its halves begin suffixes that share exactly
``period`` words. Such suffixes lie on both sides of one boundary of the
suffix array, inside the interval of suffixes that share as many words. So
for each boundary the suffixes of the smaller side look ``period`` words ahead
and back, and the inverse suffix array tells whether they meet the other side.
The squares found are then moved to the left as far as they go, which gives the runs.
Intervals are taken from the common-prefix array by a stack; no suffix tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUFFIXES_AT_ONCE = 1 << 20
RUN = "struct<start: long, length: long, period: long>"
Run = tuple[int, int, int]


def prefix_ranks(words: np.ndarray, needed: int) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, up to the step at which all differ.

    None if that step comes before ``needed`` common words. Each array ends with a rank for the empty suffix.
    """
    levels, width = [np.append(words, -1)], 1
    while levels[-1].max() < len(words) - 1:
        rank = levels[-1]
        after = np.full(len(words), -1, np.int64)
        after[: max(0, len(words) - width)] = rank[width:-1]
        keys = rank[:-1] * (len(words) + 1) + after + 1
        levels.append(np.append(np.unique(keys, return_inverse=True)[1], -1))
        width *= 2
    return levels if width > needed else []


def common_words(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words the suffixes that begin at ``left`` and at ``right`` share."""
    shared = np.zeros(len(left), np.int64)
    for k in reversed(range(len(levels))):
        shared += (levels[k][left + shared] == levels[k][right + shared]).astype(np.int64) << k
    return shared


def intervals(common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the suffixes around each boundary that share as many words as its two neighbours do.

    Of equal boundaries in an interval, the first one sees the suffixes of all.
    """
    values = common.tolist()
    begin, end, open_ = [0] * len(values), [len(values)] * len(values), []
    for at, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            end[open_.pop()] = at
        begin[at] = open_[-1] if open_ else 0
        open_.append(at)
    return np.array(begin), np.array(end)


def last_squares(levels: list[np.ndarray], longest_period: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and period of the squares that can't move to the right, in parts."""
    place = levels[-1][:-1]
    suffixes = np.argsort(place)
    common = np.append(-1, common_words(levels, suffixes[:-1], suffixes[1:]))
    begin, end = intervals(common)
    at = np.flatnonzero((common > 0) & (common <= longest_period))
    begin, end, depth = begin[at], end[at], common[at]
    first = at - begin <= end - at
    own, size = np.where(first, begin, at), np.where(first, at - begin, end - at)
    other, other_end = np.where(first, at, begin), np.where(first, end, at)
    upto = np.cumsum(size)
    cuts = np.searchsorted(upto, np.arange(SUFFIXES_AT_ONCE, upto[-1] if len(upto) else 0, SUFFIXES_AT_ONCE))
    for part in np.split(np.arange(len(at)), cuts):
        which = np.repeat(part, size[part])
        inside = np.arange(len(which)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        suffix = suffixes[own[which] + inside]
        for ahead in (depth[which], -depth[which]):
            meets = suffix + ahead
            valid = np.flatnonzero((meets >= 0) & (meets < len(place)))
            found = place[meets[valid]]
            valid = valid[(other[which[valid]] <= found) & (found < other_end[which[valid]])]
            yield np.minimum(suffix[valid], meets[valid]), depth[which[valid]]


def find_runs(words: list, min_length: int = 6, min_periods: int = 4) -> list[Run]:
    """All runs (start, length, period) of at least so many words and periods, by start and period.

    ``period`` is the smallest of the stretch. Runs may overlap.
    """
    needed = min(max(min_length - q, (min_periods - 1) * q) for q in range(1, min_length + 1))
    if len(words) <= needed:
        return []
    number = dict(zip(dict.fromkeys(words), range(len(words))))
    numbers = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    levels = prefix_ranks(numbers, needed)
    if not levels:
        return []
    squares = []
    for start, period in last_squares(levels, len(words) // min_periods):
        # Keep those that can move far enough to the left.
        moves = np.maximum(min_length, min_periods * period) - 2 * period
        valid = start >= moves
        start, period, moves = start[valid], period[valid], moves[valid]
        valid = common_words(levels, start - moves, start - moves + period) >= moves + period
        squares += zip((start + 2 * period)[valid].tolist(), period[valid].tolist(), (start - moves)[valid].tolist())
    runs, longest = [], {}
    for end, period, start in sorted(squares):
        if longest.get(end, 0) >= 2 * period:  # several periods of a run that is known
            continue
        while start and words[start - 1] == words[start - 1 + period]:
            start -= 1
        longest[end] = end - start
        runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that only repeat the first period of a run."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    repeats = np.cumsum(change)
    return [word for word, n in zip(words, repeats.tolist()) if not n]


def collapse_runs(docs: DataFrame, min_length: int = 6, min_periods: int = 4, text: str = "text") -> DataFrame:
    """``docs`` with the column ``runs`` (start, length and period in words) and ``text`` cut to one period of each run.

    Words are what ASCII white space separates; those kept are joined by
    single spaces. A null or empty text has no runs and becomes empty. Other
    columns and repeated rows stay; an existing column ``runs`` is replaced.
    """

    @F.udf(f"runs array<{RUN}>, text string", useArrow=True)
    def collapse(value):
        words = (value or "").encode().split()
        runs = find_runs(words, min_length, min_periods)
        return runs, b" ".join(collapsed(words, runs) if runs else words).decode()

    found = docs.withColumn("__found", collapse(docs[text]))
    return found.withColumns({"runs": F.col("__found.runs"), text: F.col("__found.text")}).drop("__found")


def run_report(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Per row of ``collapse_runs``: number of runs, the run with most periods, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is length by period in thousandths. Of equal runs the
    first counts, then the one of shorter period; without runs it is null.
    """
    longer = lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    best = F.aggregate("runs", F.lit(None).cast(RUN), longer)
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    found = docs.select(F.col(doc_id).alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    exponent = F.expr("best.length * 1000 div best.period").alias("exponent_milli")
    return found.select("doc_id", "n_runs", "best.start", "best.length", "best.period", exponent, "runs_sha256", "collapsed_sha256")
