"""Approximate medians and group sizes stay within their stated error."""

from __future__ import annotations

import os

from peerscope import jobs


def test_approx_medians_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {tuple(r[:4]): r for r in jobs.indicator_peer_medians(spark, folder).collect()}
    approx = {tuple(r[:4]): r for r in jobs.approx_peer_medians(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    facts = jobs.facts_ingest(spark, folder)
    values = {}
    for r in facts.select("period", "region", "dimension", "indicator", "score_indicator").where("score_indicator is not null").collect():
        values.setdefault(tuple(r[:4]), []).append(r.score_indicator)
    for key, e in exact.items():
        a = approx[key]
        assert a.entity_count == e.entity_count
        assert (a.median_score is None) == (e.median_score is None)
        if a.median_score is None:
            continue
        ordered = sorted(values[key])
        n = len(ordered)
        middle = (n + 1) / 2
        allowed = max(1.0, 0.01 * n)
        positions = [i + 1 for i, v in enumerate(ordered) if v == a.median_score]
        assert any(abs(p - middle) <= allowed for p in positions), key


def test_approx_group_sizes_within_two_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {(r.period, r.region): r.entity_count for r in jobs.region_summary(spark, folder).collect()}
    approx = {(r.period, r.region): r.entity_count for r in jobs.approx_group_sizes(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    errors = [abs(approx[k] - v) / max(v, 1) for k, v in exact.items()]
    assert max(errors) <= 0.05 and sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)
