"""How large tables are dealt out to tasks, and ranks that move each row once."""

from __future__ import annotations

import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peerscope.operators import keys
from peerscope.operators.numbering import rank_rows
from peerscope.plans import  marts, reports
from peerscope.session import written
from peerscope.sources.ingest import choose_fact_versions, split_fact_versions
from tests.builders import fact_rows, panel_rows


def test_versions_are_compared_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_A_TASK", 20)
    rows = spark.range(2000).select((F.col("id") % 500).alias("k"), F.lit(1).alias("v"), "id")
    chosen = keys.latest_per_key(rows, ["k"], ("v", "id"))
    assert chosen.rdd.getNumPartitions() == 100
    assert {(r.k, r.id) for r in chosen.collect()} == {(k, k + 1500) for k in range(500)}


def test_rows_go_straight_to_their_tasks_until_these_are_full(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_A_TASK", 10)
    monkeypatch.setattr(keys, "DIRECT_TASKS", 20)
    monkeypatch.setattr(keys, "MOST_ROWS_A_TASK", 50)
    assert [keys.dealt_out(spark.range(n), "id").rdd.getNumPartitions() for n in (150, 500, 2000)] == [15, 20, 40]


def test_shuffle_files_go_once_a_table_is_written(spark):
    def shuffled() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffled()
    table = written(spark.range(1000).repartition(4, "id"), "numbers")
    until = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not shuffled() - before and table.count() == 1000


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.one_of(st.none(), st.integers(-3, 3))), min_size=1, max_size=40), st.sampled_from([None, 0.1, 1e-9]))
def test_rank_is_one_plus_strictly_better(spark, rows, unit):
    data = [(g, s if s is None or unit is None else s * unit, i) for i, (g, s) in enumerate(rows)]
    df = spark.createDataFrame(data, f"g string, s {'long' if unit is None else 'double'}, i long").repartition(3)
    got = {r.i: r.rank for r in rank_rows(df, "s", ["g"]).collect()}
    assert got == {i: None if s is None else 1 + sum(1 for h, t, _ in data if h == g and t is not None and t > s) for g, s, i in data}


def test_matrix_cells_are_not_shuffled_once_unfolded(spark):
    panel = panel_rows(spark, [{"entity_id": 1, "entity": "A", "period": p} for p in (2021, 2022, 2023)])
    detail = spark.createDataFrame(
        [(1, "RF 1 - Norte", "health", i, p, r, 9) for i, p, r in (("b", 2021, 4), ("a", 2021, 3), ("a", 2022, 2), (None, 2023, 1))],
        "entity_id long, region string, dimension string, indicator string, period long, rank_tiebroken long, group_size long",
    )
    labels = spark.createDataFrame([("a", "Zeta"), ("b", "Alfa")], "indicator string, label string")
    matrix = reports.indicator_rank_matrix(panel, detail, labels, k=2)
    plan = matrix._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Exchange" not in plan[: plan.index("Generate")]
    got = sorted(((r.selected_period, r.row_order, r.indicator, r.period, r.recency, r.rank_tiebroken) for r in matrix.collect()), key=lambda r: r[:4])
    lines = {2021: ["b", "a"], 2022: ["a"], 2023: ["b", "a"]}
    ranks = {("a", 2022): 2}
    assert got == sorted(
        (((s, n + 1, i, p, 2024 - p, ranks.get((i, p))) for s, shown in lines.items() for n, i in enumerate(shown) for p in (2023, 2022))), key=lambda r: r[:4]
    )


def test_flagged_rows_alone_give_every_block(spark):
    made = [(1, 2020, "b", 7, 4.0), (1, 2020, "a", 7, 3.0), (1, 2020, "c", 9, 1.0), (1, 2021, "a", 2, 5.0), (2, 2020, "a", 1, 6.0)]
    delivered = fact_rows(spark, [{"entity_id": e, "period": p, "indicator": i, "row_no": n, "rank_dimension": r} for e, p, i, n, r in made])
    facts = marts.with_block_heads(split_fact_versions(choose_fact_versions(delivered, True)).facts)
    assert facts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    heads = facts.where("block_head")
    assert heads.count() == 3
    got = {(r.entity_id, r.period): r.rank_dimension for r in marts.dimension_blocks(heads, ("rank_dimension",)).collect()}
    assert got == {(1, 2020): 3, (1, 2021): 5, (2, 2020): 6}


def test_indicators_are_numbered_after_one_shuffle(spark):
    columns = "entity_id long, period long, dimension string, indicator string, rank_tiebroken long"
    detail = spark.createDataFrame([(1, 2020, "health", "x", 1), (1, 2020, "health", "y", None), (1, 2020, "health", None, 2)], columns)
    labels = spark.createDataFrame([("x", "Zinc"), ("y", "Air")], "indicator string, label string")
    out = reports.current_indicators(detail, labels)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
    assert {tuple(r)[3:] for r in out.collect()} == {("x", "Zinc", 1, 2, False), ("y", "Air", 2, 1, True)}
