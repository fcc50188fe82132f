"""The full refresh: row counts, repeatability, input validation, empty marts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from peerscope import schema
from peerscope.plans.inputs import Inputs
from peerscope.sources.tables import MissingColumnsError, conform


def test_missing_required_column_is_named(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "panel_scores.parquet")).drop("score_final")
    with pytest.raises(MissingColumnsError, match="score_final"):
        conform(raw, schema.PANEL, "panel_scores")


def test_panel_as_of_laws(spark, small_dir):
    i = Inputs(spark, small_dir)
    raw = i.raw("panel_scores")
    latest = raw.agg(F.max("loaded_at")).first()[0]
    from peerscope.sources.ingest import panel_as_of

    assert panel_as_of(raw, latest).exceptAll(i.panel).count() == 0
    early = panel_as_of(raw, "2016-01-01 00:00:00").select("entity_id", "period")
    later = panel_as_of(raw, "2020-01-01 00:00:00").select("entity_id", "period")
    assert early.exceptAll(later).count() == 0


def test_whole_numbers_from_text(spark):
    df = spark.createDataFrame([("3.0",), ("9007199254740993",), ("n/a",), (None,)], "row_no string")
    found = conform(df, schema.struct(("row_no", schema.L))).collect()
    assert [r.row_no for r in found] == [3, 9007199254740993, None, None]
    with pytest.raises(Exception, match="not a whole number: 3.7"):
        conform(spark.createDataFrame([(3.7,)], "row_no double"), schema.struct(("row_no", schema.L))).collect()
