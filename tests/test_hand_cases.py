"""Hand-worked cases: small made-up panels with known answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import fact_rows, panel_rows, rows_df, small_panel
from peerscope import schema
from peerscope.functions.text import natural_key, region_code
from peerscope.operators.periods import calendar
from peerscope.plans import catalog, marts, reports
from peerscope.sources.ingest import current_facts, current_panel


def by(df, *keys):
    if len(keys) == 1:
        return {r[keys[0]]: r for r in df.collect()}
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def no_predictions(spark):
    return spark.createDataFrame([], schema.PREDICTIONS)


def test_calendar_skips_missing_periods(spark):
    cal = {r.period: r.prev_period for r in calendar(small_panel(spark)).collect()}
    assert cal == {2020: None, 2021: 2020, 2023: 2021}


def test_ranking_movement_against_panel_predecessor(spark):
    rows = by(marts.ranking_movement(current_panel(small_panel(spark)), no_predictions(spark)), "entity", "period")
    a = rows[("A", 2023)]
    assert (a.prev_period, a.prev_rank, a.rank_delta, a.score_delta) == (2021, 2, 1, 4.0)
    c = rows[("C", 2023)]
    assert (c.prev_period, c.prev_rank, c.rank_delta, c.score_delta) == (2021, None, None, None)
    assert a.region_code == "RF1" and a.group_size == 4 and a.class_status == "missing"


def test_multi_cut_ranks_means_and_sizes(spark):
    out = marts.multi_cut_metric_ranking(current_panel(small_panel(spark))).where("period = 2023 and metric = 'score_final'")
    region = by(out.where("cut_level = 'region'"), "entity")
    assert [region[e].cut_rank for e in "ABCD"] == [1, 1, 3, None]
    assert {region[e].cut_mean for e in "ABCD"} == {8.0} and {region[e].cut_size for e in "ABCD"} == {4}
    sub = by(out.where("cut_level = 'subregion'"), "entity")
    assert sorted(sub) == ["A", "B", "C"]
    assert all(r.cut_rank == 1 for r in sub.values())


def test_region_summary_and_history(spark):
    panel = current_panel(small_panel(spark))
    s = marts.region_summary(panel).where("period = 2023").collect()[0]
    assert (s.region_code, s.entity_count, s.subregion_count, s.subregions, s.mean_score_final) == ("RF1", 4, 2, "X, Y", 8.0)
    h = by(marts.peer_group_history(panel).where("period = 2023"), "cut_level", "cut_value")
    assert (h[("region", "RF 1 - Norte")].entity_count, h[("region", "RF 1 - Norte")].mean_score_final) == (4, 8.0)
    assert (h[("subregion", "X")].entity_count, h[("subregion", "X")].mean_score_final) == (2, 9.0)
    assert (h[("subregion", "Y")].entity_count, h[("subregion", "Y")].mean_score_final) == (1, 6.0)


def test_previous_observation_skips_gaps_and_tiebroken_rank(spark):
    facts = fact_rows(
        spark,
        [
            {"entity_id": 1, "entity": "A", "period": 2020, "rank_dimension": 1.0, "rank_indicator": 1.0},
            {"entity_id": 3, "entity": "C", "period": 2020, "rank_dimension": 3.0, "rank_indicator": 3.0},
            {"entity_id": 1, "entity": "A", "period": 2023, "rank_indicator": 1.0, "rank_dimension": 1.0},
            {"entity_id": 2, "entity": "B", "period": 2023, "rank_indicator": 1.0, "rank_dimension": 1.0},
            {"entity_id": 3, "entity": "C", "period": 2023, "rank_indicator": 3.0, "rank_dimension": 3.0},
            {"entity_id": 4, "entity": "D", "period": 2023},
        ],
    )
    current = current_facts(facts).facts
    prev = by(marts.previous_observation_ranks(current), "entity_id", "period")
    assert (prev[(3, 2023)].prev_period, prev[(3, 2023)].prev_rank) == (2020, 3)
    names = spark.createDataFrame([], "indicator string, indicator_name string")
    detail = by(marts.indicator_detail(current, names, current_panel(small_panel(spark))).where("period = 2023"), "entity")
    assert [detail[e].rank_tiebroken for e in "ABCD"] == [1, 2, 3, 4]


def test_quarantine_keeps_newest_fractional_version(spark):
    import datetime as dt

    facts = fact_rows(
        spark,
        [
            {"entity_id": 1, "entity": "A", "period": 2020, "rank_indicator": 2.0, "loaded_at": dt.datetime(2021, 1, 1)},
            {"entity_id": 1, "entity": "A", "period": 2020, "rank_indicator": 2.5, "loaded_at": dt.datetime(2022, 1, 1)},
            {"entity_id": 2, "entity": "B", "period": 2020, "rank_indicator": float("nan"), "raw_value": float("inf")},
        ],
    )
    out = current_facts(facts)
    assert [r.entity_id for r in out.quarantine.collect()] == [1]
    kept = out.facts.collect()
    assert len(kept) == 1 and kept[0].entity_id == 2 and kept[0].rank_indicator is None and kept[0].raw_value is None


def test_latest_version_wins_and_copies_count_once(spark):
    import datetime as dt

    rows = [
        {"entity_id": 1, "entity": "A", "period": 2020, "score_final": 1.0, "loaded_at": dt.datetime(2021, 1, 1), "row_no": 5},
        {"entity_id": 1, "entity": "A", "period": 2020, "score_final": 2.0, "loaded_at": dt.datetime(2022, 1, 1), "row_no": 1},
        {"entity_id": 1, "entity": "A", "period": 2020, "score_final": 2.0, "loaded_at": dt.datetime(2022, 1, 1), "row_no": 1},
        {"entity_id": 2, "entity": "B", "period": 2020, "score_final": 3.0, "loaded_at": dt.datetime(2022, 1, 1), "row_no": 7},
        {"entity_id": 2, "entity": "B", "period": 2020, "score_final": 4.0, "loaded_at": dt.datetime(2022, 1, 1), "row_no": 9},
    ]
    values = sorted((r.entity_id, r.score_final) for r in current_panel(panel_rows(spark, rows)).collect())
    assert values == [(1, 2.0), (2, 4.0)]


def test_stored_medians_collapse_and_guard(spark):
    def facts(values):
        return current_facts(fact_rows(spark, values)).facts

    four = facts([{"entity_id": i, "entity": str(i), "period": 2020, "score_indicator": v, "raw_value": v} for i, v in enumerate([1.0, 2.0, 4.0, 10.0])])
    m = marts.indicator_peer_medians(four).collect()[0]
    assert (m.median_score, m.entity_count) == (3.0, 4)
    single = facts([{"entity_id": 1, "entity": "a", "period": 2020, "score_indicator": 5.0}])
    assert marts.indicator_peer_medians(single).count() == 0
    one_raw = facts(
        [
            {"entity_id": 1, "entity": "a", "period": 2020, "score_indicator": 1.0, "raw_value": 7.0},
            {"entity_id": 2, "entity": "b", "period": 2020, "score_indicator": 3.0},
        ]
    )
    m = marts.indicator_peer_medians(one_raw).collect()[0]
    assert (m.median_score, m.median_raw, m.entity_count) == (2.0, None, 2)


def test_stored_median_collapses_repeated_entity_rows(spark):
    # The same entity twice (2 and 4) and another entity (9): collapsed median 6, plain median 4.
    rows = [
        {"entity_id": 1, "entity": "a", "period": 2020, "region": "R", "dimension": "health", "indicator": "x", "score_indicator": 2.0},
        {"entity_id": 1, "entity": "a", "period": 2020, "region": "R", "dimension": "health", "indicator": "x", "score_indicator": 4.0},
        {"entity_id": 2, "entity": "b", "period": 2020, "region": "R", "dimension": "health", "indicator": "x", "score_indicator": 9.0},
    ]
    df = rows_df(spark, schema.FACTS, rows)
    stored = marts.indicator_peer_medians(df).collect()[0]
    assert (stored.median_score, stored.entity_count) == (6.0, 2)
    plain = reports.plain_peer_median(df).where("level = 'indicator'").collect()[0]
    assert plain.median_score == 4.0


def test_natural_region_order(spark):
    df = spark.createDataFrame([("RF10",), ("Sul",), ("RF2",)], "region string")
    assert [r.region for r in df.orderBy(natural_key(F.col("region")), "region").collect()] == ["RF2", "RF10", "Sul"]


def test_cluster_settings_scale_with_input():
    from peerscope.session import cluster_conf

    small, large = cluster_conf(1 << 30), cluster_conf(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_rank_matrix_takes_each_cell_from_its_first_source(spark):
    panel = current_panel(small_panel(spark))
    facts = current_facts(fact_rows(spark, [
        {"entity_id": 1, "entity": "A", "period": 2023, "rank_dimension": 3.0, "score_dimension": 5.0},
        {"entity_id": 2, "entity": "B", "period": 2021, "rank_dimension": 1.0, "score_dimension": 6.0},
        # Another entity of the same name: its rank stands in where C has none of its own.
        {"entity_id": 77, "entity": "C", "period": 2023, "rank_dimension": 2.0, "score_dimension": 5.5},
    ])).facts
    summary = marts.entity_summary(panel, facts, no_predictions(spark))
    cells = reports.dimension_rank_matrix(panel, summary, facts, k=2)
    rows = by(cells, "entity_id", "period", "card")
    assert {(e, p): r.recency for (e, p, _), r in rows.items()} == {(1, 2023): 1, (1, 2021): 2, (2, 2023): 1, (2, 2021): 2, (3, 2023): 1, (3, 2020): 2, (4, 2023): 1}
    assert len(rows) == 7 * 7 and cells.count() == len(rows)

    def cell(*key):
        return tuple(rows[key][c] for c in ("card_order", "rank", "group_size", "band", "source"))

    assert cell(1, 2023, "overall") == (1, 1, 4, "top", "panel")
    assert cell(3, 2020, "overall") == (1, 3, 3, "low", "panel")
    assert cell(1, 2023, "education") == (2, 3, 4, "mid", "summary")
    assert cell(2, 2021, "education") == (2, 1, 2, "good", "summary")
    assert cell(3, 2023, "education") == (2, 2, 4, "good", "facts")
    assert cell(4, 2023, "overall")[1:] == (None, 4, "neutral", None) == cell(1, 2023, "health")[1:]


def test_report_text_of_whole_facts(spark):
    units = [
        {"indicator": "share ", "unit": " % ", "multiplier": 100.0, "row_no": 1},
        {"indicator": "Share", "unit": "R$", "multiplier": 1.0, "row_no": 2},
        {"indicator": "income", "unit": "R$", "row_no": 3},
    ]
    facts = current_facts(fact_rows(spark, [
        {"entity_id": 1, "period": 2023, "indicator": "share", "score_indicator": 2.675, "rank_indicator": 3.0, "raw_value": 0.4567},
        {"entity_id": 2, "period": 2023, "indicator": "income", "score_indicator": 10.0, "rank_indicator": 1200.0, "raw_value": 1234.5},
        {"entity_id": 3, "period": 2023, "indicator": "income", "score_indicator": float("nan")},
        {"entity_id": 4, "period": 2023, "indicator": "unlisted", "raw_value": -1234567.891},
    ])).facts
    text = catalog.report_formatting(facts, rows_df(spark, schema.CATALOG, units))
    assert {r.entity_id: (r.score_text, r.rank_text, r.value_text) for r in text.collect()} == {
        1: ("2,67", "3º", "45,67%"), 2: ("10,00", "1200º", "R$ 1.234,50"), 3: ("-", "-", "-"), 4: ("-", "-", "-1.234.567,89"),
    }
