"""Small hand-built inputs for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from peerscope import schema

LOADED = dt.datetime(2024, 1, 1, 0, 0, 0)


def rows_df(spark: SparkSession, declared, rows: list[dict]) -> DataFrame:
    names = [f.name for f in declared.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], declared)


def panel_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    filled = []
    for i, r in enumerate(rows):
        base = {"loaded_at": LOADED, "row_no": i + 1, "region": "RF 1 - Norte"}
        base.update(r)
        filled.append(base)
    return rows_df(spark, schema.PANEL, filled)


def fact_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    filled = []
    for i, r in enumerate(rows):
        base = {"loaded_at": LOADED, "row_no": i + 1, "region": "RF 1 - Norte", "dimension": "education", "indicator": "ind_a"}
        base.update(r)
        filled.append(base)
    return rows_df(spark, schema.FACTS_RAW, filled)


def small_panel(spark: SparkSession) -> DataFrame:
    """Four entities in one region over 2020, 2021 and 2023 (no row has 2022)."""
    spec = [
        (1, "A", 2020, "X", 8.0, 1), (2, "B", 2020, "X", 6.0, 2), (3, "C", 2020, "Y", 4.0, 3),
        (1, "A", 2021, "X", 5.0, 2), (2, "B", 2021, "X", 7.0, 1),
        (1, "A", 2023, "X", 9.0, 1), (2, "B", 2023, "X", 9.0, 1), (3, "C", 2023, "Y", 6.0, 3), (4, "D", 2023, None, None, None),
    ]
    return panel_rows(
        spark,
        [{"entity_id": i, "entity": e, "period": p, "subregion": s, "score_final": f, "rank_region": r} for i, e, p, s, f, r in spec],
    )
