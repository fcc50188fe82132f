"""Text folds, slugs and catalog resolution checked against plain Python."""

from __future__ import annotations

import os
import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerscope import jobs
from peerscope.functions.text import search_fold, slug, sort_key, trim_ws
from peerscope.plans import catalog as cat
from peerscope.plans.inputs import Inputs

HIGHER = {"maior_melhor", "maior_e_melhor", "higher_better", "positive", "positivo", "1", "true", "sim"}
LOWER = {"menor_melhor", "menor_e_melhor", "lower_better", "negative", "negativo", "-1", "false", "nao", "não"}


def py_ascii(s):
    return unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")


def py_slug(s):
    if s is None:
        return None
    return re.sub(r"^_+|_+$", "", re.sub(r"[^a-z0-9]+", "_", py_ascii(s).lower()))


def py_search(s):
    d = unicodedata.normalize("NFKD", s)
    return "".join(c for c in d if not unicodedata.combining(c)).casefold()


def py_sort(s):
    return py_ascii(s).casefold().strip()


SAMPLES = [
    "Hospital beds per 1000", "vaccine_coverage ", "Ação", "%%", "1º São—x", "Straße", "ÉCOLE  Publique", "\tpadded ", "ﬁnance ½", "",
    "Çugiri Açu", "İstanbul", "Ωmega",
]


def test_folds_match_python(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    out = df.select("s", slug(df.s).alias("slug"), search_fold(df.s).alias("search"), sort_key(df.s).alias("sort")).collect()
    for r in out:
        assert r.slug == py_slug(r.s), r.s
        assert r.search == py_search(r.s), r.s
        assert r.sort == py_sort(r.s), r.s


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_slug_is_idempotent_and_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    out = df.select("s", slug(df.s).alias("k")).select("s", "k", slug("k").alias("kk")).collect()
    for r in out:
        assert r.k == py_slug(r.s)
        assert r.kk == r.k


def test_trim_matches_python_strip(spark):
    texts = [" a ", "\t\nb　", " c ", "d", "  ", "\x1ce\x1f"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    out = df.select("s", trim_ws(df.s).alias("t")).collect()
    assert [r.t for r in out] == [t.strip() for t in texts]


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return Inputs(spark, os.path.join(data_root, "odd"))


def catalog_by_slug(rows):
    best = {}
    for r in sorted(rows, key=lambda r: r["row_no"]):
        key = r["indicator"].strip() if r["indicator"] is not None else None
        if key is None:
            continue
        best.setdefault(py_slug(key), r)
    return best


def test_label_direction_annotation_match_python(spark, odd):
    rows = [r.asDict() for r in odd.catalog.collect()]
    by_slug = catalog_by_slug(rows)
    names = {}
    for r in sorted(rows, key=lambda r: r["row_no"]):
        k = (r["indicator"] or "").strip()
        if k and k not in names:
            names[k] = (r["indicator_name"] or "").strip()
    indicators = [r.indicator for r in odd.facts.select("indicator").where("indicator is not null").distinct().collect()]

    def override(x):
        row = by_slug.get(x)
        v = (row["label_override"] or "").strip() if row else ""
        return v or None

    labels = {r.indicator: (r.label, r.source) for r in cat.indicator_label_resolution(odd.facts, odd.catalog, odd.names).collect()}
    directions = {r.indicator: r.direction for r in cat.indicator_direction_resolution(odd.facts, odd.catalog).collect()}
    notes = {r.indicator: r for r in cat.catalog_annotation(odd.facts, odd.catalog).collect()}
    assert set(labels) == set(indicators) == set(directions) == set(notes)
    for ind in indicators:
        name = names.get(ind.strip()) or None
        if name and override(py_slug(name)):
            want = (override(py_slug(name)), "override_name")
        elif name:
            want = (name, "name")
        elif override(py_slug(ind)):
            want = (override(py_slug(ind)), "override_key")
        else:
            want = (ind.strip().replace("_", " ").capitalize(), "key")
        assert labels[ind] == want, ind
        row = by_slug.get(py_slug(ind))
        token = (row["direction"] or "").strip().lower() if row and row["direction"] is not None else None
        if token is None:
            d = "unknown"
        elif token in HIGHER:
            d = "higher_better"
        elif token in LOWER:
            d = "lower_better"
        elif py_slug(token) in HIGHER:
            d = "higher_better"
        elif py_slug(token) in LOWER:
            d = "lower_better"
        else:
            d = "unknown"
        assert directions[ind] == d, (ind, token)
        axis = (row["axis_title"] or "").strip() if row and row["axis_title"] else ""
        assert notes[ind].axis_title == (axis or "Valor do indicador")
        assert notes[ind].methodology == (row["methodology"] if row else None)


def test_unit_scaling_matches_python(spark, odd):
    by_slug = catalog_by_slug([r.asDict() for r in odd.catalog.collect()])
    out = cat.unit_scaling(odd.facts, odd.catalog).collect()
    assert len(out) == odd.facts.count()
    for r in out:
        row = by_slug.get(py_slug(r.indicator)) if r.indicator is not None else None
        mult = row["multiplier"] if row else None
        want = None if r.raw_value is None else (r.raw_value * mult if mult is not None else r.raw_value)
        assert r.display_value == want
        unit = (row["unit"] or "").strip() if row and row["unit"] is not None else None
        assert r.is_percent == (unit == "%") and r.is_money == (unit == "R$")


def test_name_fold_keys_law(spark, odd, data_root):
    out = jobs.name_fold_keys(spark, os.path.join(data_root, "odd")).collect()
    for r in out:
        assert r.search_key == py_search(r.entity)
        assert r.sort_key == py_sort(r.entity)
