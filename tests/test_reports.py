"""Reports without a SQL statement: checked by hand-built cases and brute force."""

from __future__ import annotations

import os
import unicodedata

from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import rows_df
from peerscope import jobs, schema
from peerscope.plans import reports
from peerscope.plans.inputs import Inputs


def fold(s):
    return unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii").casefold().strip()


def test_current_indicators_orders_by_rank_and_label(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = jobs.current_indicators(spark, folder).collect()
    detail = jobs.indicator_detail(spark, folder).where("indicator is not null").collect()
    labels = {r.indicator: r.label for r in jobs.indicator_label_resolution(spark, folder).collect()}
    assert len(got) == len(detail)
    groups = {}
    for r in detail:
        groups.setdefault((r.entity_id, r.period, r.dimension), []).append(r)
    want = {}
    for key, rows in groups.items():
        for n, r in enumerate(sorted(rows, key=lambda r: (r.rank_tiebroken, r.indicator)), 1):
            want[(*key, r.indicator)] = [n, None]
        for n, r in enumerate(sorted(rows, key=lambda r: (fold(labels[r.indicator]), r.indicator)), 1):
            want[(*key, r.indicator)][1] = n
    for r in got:
        assert [r.by_rank, r.by_label] == want[(r.entity_id, r.period, r.dimension, r.indicator)]
        assert r.is_default == (r.by_label == 1)


def test_value_against_median_falls_back_per_series(spark):
    # Made-up facts: series of entity 1 has a stored median in 2020 only; indicator "y" never has one.
    rows = []
    for period, values in ((2020, [1.0, 3.0]), (2021, [5.0, None])):
        for eid, v in zip((1, 2), values):
            rows.append({"entity_id": eid, "entity": f"e{eid}", "period": period, "region": "R", "dimension": "health",
                         "indicator": "x", "raw_value": v, "score_indicator": v, "row_no": eid})
    rows.append({"entity_id": 1, "entity": "e1", "period": 2020, "region": "R", "dimension": "health", "indicator": "y", "raw_value": 4.0, "row_no": 9})
    facts = rows_df(spark, schema.FACTS, rows)
    catalog = spark.createDataFrame([], schema.CATALOG)
    out = {(r.entity_id, r.period, r.indicator): r for r in reports.indicator_value_vs_median(facts, catalog).collect()}
    assert (out[(1, 2020, "x")].benchmark, out[(1, 2020, "x")].source) == (2.0, "stored")
    assert (out[(1, 2021, "x")].benchmark, out[(1, 2021, "x")].source) == (None, None)
    assert (out[(1, 2020, "y")].benchmark, out[(1, 2020, "y")].source) == (4.0, "plain")


def test_indicator_profile_decides_per_row(spark):
    rows = [
        {"entity_id": 1, "entity": "a", "period": 2020, "region": "R", "dimension": "health", "indicator": "x", "score_indicator": 2.0},
        {"entity_id": 2, "entity": "b", "period": 2020, "region": "R", "dimension": "health", "indicator": "x", "score_indicator": 4.0},
        {"entity_id": 1, "entity": "a", "period": 2020, "region": "R", "dimension": "health", "indicator": "y", "score_indicator": 7.0},
        {"entity_id": 1, "entity": "a", "period": 2020, "region": "R", "dimension": "health", "indicator": "z"},
    ]
    out = {r.indicator: (r.score, r.benchmark, r.source) for r in reports.indicator_profile(rows_df(spark, schema.FACTS, rows)).where("entity_id = 1").collect()}
    assert out == {"x": (2.0, 3.0, "stored"), "y": (7.0, 7.0, "plain"), "z": (0.0, 0.0, "none")}


def test_matrices_and_full_report_shapes(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    inputs = Inputs(spark, folder)
    recent = reports.latest_five_periods(inputs.panel)
    dim = jobs.dimension_rank_matrix(spark, folder)
    assert dim.count() == recent.count() * 7
    assert dim.where("recency > 5").count() == 0
    ind = jobs.indicator_rank_matrix(spark, folder)
    assert ind.where("recency > 5").count() == 0
    assert ind.groupBy("entity_id", "region", "dimension", "selected_period", "indicator", "period").count().where("count > 1").count() == 0
    full = jobs.entity_full_report(spark, folder)
    assert full.count() == inputs.panel.count()
    row = full.where(F.size("scorecard") == 7).first()
    assert row is not None and len(row.dimension_profile) == 6
    so_far = F.row_number().over(Window.partitionBy("entity_id", "region").orderBy("period"))
    assert full.withColumn("so_far", so_far).where(F.size("trend") != F.col("so_far")).count() == 0
    assert all(p.period <= row.period for p in row.trend) and row.trend[-1].period == row.period


def test_mart_or_base_scan_prefers_the_written_mart(spark, small_dir, tmp_path):
    base = jobs.mart_or_base_scan(spark, small_dir, str(tmp_path / "missing"))
    assert base.count() == jobs.indicator_detail(spark, small_dir).count()
    spark.createDataFrame([], base.schema).write.parquet(str(tmp_path / "empty" / "indicator_detail.parquet"))
    assert jobs.mart_or_base_scan(spark, small_dir, str(tmp_path / "empty")).count() == base.count()
    base.limit(5).write.parquet(str(tmp_path / "mart" / "indicator_detail.parquet"))
    assert jobs.mart_or_base_scan(spark, small_dir, str(tmp_path / "mart")).count() == 5


def test_slug_keys_cover_every_spelling(spark, data_root):
    folder = os.path.join(data_root, "odd")
    keys = jobs.indicator_slug_keys(spark, folder)
    inputs = Inputs(spark, folder)
    spellings = inputs.raw("indicator_facts").select("indicator").union(inputs.catalog.select("indicator")).where("indicator is not null").distinct()
    assert keys.count() == spellings.count()
    assert keys.where(F.col("indicator") == "Hospital beds per 1000").select("slug").first()[0] == "hospital_beds_per_1000"
