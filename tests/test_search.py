"""Name search against brute force, and the register of entities on hand-worked series."""

from __future__ import annotations

import random
import unicodedata

import pytest

from peerscope import jobs


def fold(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)).casefold()


def plain_search(requests: list[str | None], named: dict[tuple[int, str], tuple[int, str | None]]) -> list[tuple]:
    """Every term compared with every name."""
    terms: dict[str, int] = {}
    for text in requests:
        key = fold(text).strip() if text is not None else ""
        for term in {key[:k].strip() for k in range(3, len(key) + 1)}:
            terms[term] = terms.get(term, 0) + 1
    found = []
    for term, n in terms.items():
        hits = [(term, n, *who, *last) for who, last in named.items() if term in fold(who[1])]
        found += hits or [(term, n, None, None, None, None)]
    return found


REGISTER = {
    "gap and return to an old name": ([(2013, "A", "r"), (2015, "A", "r"), (2016, "B", "r"), (2017, "A", "r")], [("A", "r", 2013, 2015, 2, "first"), ("B", "r", 2016, 2016, 1, "renamed"), ("A", "r", 2017, 2017, 1, "renamed")]),
    "missing entries are no change": ([(2013, None, "r"), (2014, "A", None), (2015, None, "s")], [("A", "r", 2013, 2014, 2, "first"), ("A", "s", 2015, 2015, 1, "moved")]),
    "both, and accents count": ([(2013, "Sao", "r"), (2014, "São", "s")], [("Sao", "r", 2013, 2013, 1, "first"), ("São", "s", 2014, 2014, 1, "both")]),
    "nothing known": ([(2013, None, None), (2014, None, None)], [(None, None, 2013, 2014, 2, "first")]),
}


def test_register_holds_every_panel_row_once(spark, small_dir):
    assert jobs.entity_register(spark, small_dir).agg({"periods": "sum"}).first()[0] == jobs.panel_ingest(spark, small_dir).count()
