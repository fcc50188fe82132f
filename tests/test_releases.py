"""Published releases and incremental refreshes: what readers see, what is written, and agreement with a full build."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from builders import fact_rows, panel_rows

from peerscope import schema
from peerscope.sources.releases import Draft, ReleaseConflict, open_table, take_back

LATER = dt.datetime(2025, 3, 1)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_readers_see_whole_releases_only(spark, tmp_path):
    store = str(tmp_path)
    one = spark.createDataFrame([(2020, "a"), (2021, "b"), (None, "c")], "period long, region string")
    draft = Draft(spark, store)
    draft.write("t", one)
    draft.write("empty", one.limit(0))
    with pytest.raises(LookupError, match="no table t"):
        open_table(spark, store, "t")
    draft.publish()
    assert rows(open_table(spark, store, "t")) == rows(one) and open_table(spark, store, "empty").columns == ["period", "region"]
    assert rows(open_table(spark, store, "t", [None, 2021, 1999])) == [(2021, "b"), (None, "c")]

    second, late = Draft(spark, store), Draft(spark, store)
    second.write("t", spark.createDataFrame([(2021, "new")], one.schema), [2021, None])
    assert rows(open_table(spark, store, "t")) == rows(one)
    assert second.publish().version == 2
    assert rows(open_table(spark, store, "t")) == [(2020, "a"), (2021, "new")]
    with pytest.raises(ReleaseConflict):
        late.publish()
    take_back(spark, store, 1)
    assert rows(open_table(spark, store, "t")) == rows(one)
    assert Draft(spark, store).publish().version == 3
    with pytest.raises(LookupError, match="version 9"):
        take_back(spark, store, 9)


def write_tables(spark, folder, panel: list[dict], facts: list[dict]) -> str:
    panel_rows(spark, panel).write.mode("overwrite").parquet(str(folder / "panel_scores.parquet"))
    fact_rows(spark, facts).write.mode("overwrite").parquet(str(folder / "indicator_facts.parquet"))
    for name in ("score_predictions", "indicator_catalog"):
        spark.createDataFrame([], schema.TABLES[name]).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
    return str(folder)
