"""Hand-worked cases of the change reports and the indicator matrix; all rows are made up for the tests."""

from __future__ import annotations

from builders import panel_rows
from peerscope.plans import reports


def test_matrix_shows_the_selected_periods_indicators_or_all(spark):
    panel = panel_rows(spark, [{"entity_id": 1, "entity": "A", "period": p, "region": "R"} for p in (2019, 2020, 2021)])
    detail = spark.createDataFrame(
        [(1, "R", "health", "x", 2019, 1, 4), (1, "R", "health", "y", 2019, 4, 4), (1, "R", "health", "y", 2020, 2, 4)],
        "entity_id long, region string, dimension string, indicator string, period long, rank_tiebroken long, group_size long",
    )
    labels = spark.createDataFrame([("x", "Zinc"), ("y", "Air")], "indicator string, label string")
    out = reports.indicator_rank_matrix(panel, detail, labels)
    cells = {(r.selected_period, r.row_order, r.label, r.period): (r.recency, r.rank_tiebroken, r.band) for r in out.collect()}
    both = {(1, "Air", 2020): (1, 2, "good"), (1, "Air", 2019): (2, 4, "low"), (2, "Zinc", 2020): (1, None, "neutral"), (2, "Zinc", 2019): (2, 1, "top")}
    one = {k: v for k, v in both.items() if k[1] == "Air"}
    assert cells == {(p, *k): v for p, shown in ((2019, both), (2020, one), (2021, both)) for k, v in shown.items()}
