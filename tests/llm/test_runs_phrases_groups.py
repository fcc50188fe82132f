"""Runs, collocations and shingle groups against brute force; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from peerscope.llm.collocations import mine_collocations
from peerscope.llm.periodic_runs import collapse_runs, find_runs, run_report
from peerscope.llm.shingle_join import shingle_groups


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def plain_runs(words: list, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Every period tried at every place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // min_periods + 1):
        equal = [a == b for a, b in zip(words, words[period:])]
        for m in re.finditer("1+", "".join("01"[e] for e in equal)):
            run = m.start(), m.end() - m.start() + period
            if run[1] >= max(min_length, min_periods * period):
                found.setdefault(run, period)
    return sorted(((*run, period) for run, period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    pick = random.Random(1)
    for _ in range(4000):
        words = pick.choices(range(pick.randint(1, 3)), k=pick.randint(0, 60))
        if len(words) > 8 and pick.random() < 0.6:
            start, period = pick.randrange(len(words)), pick.randint(1, 8)
            words[start:] = [words[start + (i % period) % (len(words) - start)] for i in range(len(words) - start)]
        for limits in ((6, 4), (2, 2), (10, 3)):
            assert find_runs(words, *limits) == plain_runs(words, *limits)


def test_collapsed_text_and_report(spark):
    rows = [(1, "x a b a b a b a b y", "r"), (2, None, None), (3, "", "r"), (4, "no no no no no no", "r"), (4, "no no no no no no", "r"), (None, "one two", "r"), (5, "a " * 50_000, "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    texts = {r.doc_id: r.text for r in collapse_runs(docs).collect()}
    assert texts == {1: "x a b y", 2: "", 3: "", 4: "no", None: "one two", 5: "a"}
    report = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_report(collapse_runs(docs)).collect()}
    assert report[1] == (1, 1, 8, 2, 4000) and report[2] == (0, None, None, None, None) and report[5] == (1, 0, 50_000, 1, 50_000_000)
    assert run_report(collapse_runs(docs.limit(0))).count() == 0


def plain_collocations(rows, top: int) -> list[tuple]:
    """Every phrase counted and scored."""
    counts, totals, found = {}, Counter(), []
    for text, lang in rows:
        of = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            of.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, of in counts.items():
        often = {p: a for p, a in of.items() if len(p) > 1 and a >= 10}
        scored = []
        for p, a in often.items():
            if not any(len(q) > len(p) and p in (q[:2], q[1:]) and 2 * b >= a for q, b in often.items()):
                score, k = min((1_000_000 * a * a // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("first_pairs, top", [(2, 10), (1 << 14, 2000)])
def test_collocations_equal_brute_force(spark, first_pairs, top):
    pick = random.Random(first_pairs)
    words = [pick.choice("abAéΩ") + str(pick.randrange(9)) for _ in range(20)]
    gaps = [" "] * 14 + [". ", "\t", ", ", "\n", "  "]
    rows = [("".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.randrange(60))), pick.choice(["en", "fr", None])) for _ in range(400)]
    rows += [(None, "en"), ("", None), ("?", "es"), rows[0], rows[0], ("long " * 30_000, "en")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, phrase int")
    want = plain_collocations(rows, top)
    assert len(want) > 10
    assert sorted(map(tuple, mine_collocations(docs, top=top, first_pairs=first_pairs).collect())) == want


def test_no_words_have_no_collocations(spark):
    assert mine_collocations(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0


def test_shingle_groups_equal_brute_force(spark):
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = pick.choices(vocabulary, k=30)
    originals = [pick.choices(vocabulary, k=pick.choice([5, 40, 100, 200])) + pick.choice([[], passage]) for _ in range(12)]
    rows = []
    for i in range(400):
        words = list(pick.choice(originals[:4] if pick.random() < 0.6 else originals))
        for _ in range(pick.choice([0, 0, 1, 1, 2, 3, 5])):
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
        rows.append((i + 1, pick.choice([" ", "\n"]).join(words)))
    rows += [(901, None), (902, ""), (903, " "), (904, "A b"), (905, "a  B"), (906, "a b c"), (None, rows[3][1]), (None, rows[3][1]), (None, None), rows[5]]
    words = [lower(text).encode().split() for _, text in rows]
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for w in words]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    first = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in set(group)}
    want = [(i, len(s), first[g]) for (i, _), s, g in zip(rows, sets, group)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, digest string")
    assert sorted(map(tuple, shingle_groups(docs, percent=85).collect()), key=str) == sorted(want, key=str)
    assert shingle_groups(docs.limit(0)).count() == 0
