"""Plan checks: filters reach the scan, columns are pruned, Python stays out of the marts."""

from __future__ import annotations

from peerscope import jobs, schema
from peerscope.plans.inputs import Inputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df) -> list[str]:
    return [line for line in plan_text(df).split("\n") if "FileScan parquet" in line]


def test_as_of_filter_reaches_the_scan(spark, small_dir):
    df = jobs.panel_as_of_load(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().treeString()
    assert "LessThanOrEqual(loaded_at" in text


def test_unused_columns_are_not_read(spark, small_dir):
    summary = jobs.region_summary(spark, small_dir)
    assert all("rank_region" not in s for s in scans(summary))
    profile = jobs.imputation_profile(spark, small_dir)
    assert all("dimension_label" not in s and "scored_value" not in s for s in scans(profile))


def test_marts_run_without_python(spark, small_dir):
    for name in ("region_summary", "entity_summary", "indicator_detail", "multi_cut_metric_ranking", "indicator_peer_medians"):
        text = plan_text(getattr(jobs, name)(spark, small_dir))
        assert "EvalPython" not in text, name


def test_python_folds_see_distinct_values_only(spark, small_dir):
    """Unicode folds run on distinct values, or on the fixed-size indicator catalog, never per fact or panel row."""
    for name in ("ranking_movement", "region_leaderboard", "unit_scaling", "name_fold_keys"):
        df = getattr(jobs, name)(spark, small_dir)
        df.count()
        lines = plan_text(df).split("\n")
        for i, line in enumerate(lines):
            if "EvalPython" in line:
                below = lines[i + 1]
                catalog_scan = any("indicator_catalog" in x for x in lines[i + 1 : i + 6])
                assert "HashAggregate" in below or catalog_scan, (name, below)


def test_top_k_is_cut_before_the_shuffle(spark, small_dir):
    df = jobs.top_movers(spark, small_dir)
    df.count()
    assert "Partial" in plan_text(df) and "WindowGroupLimit" in plan_text(df)


def test_scan_skips_unset_filters_and_pushes_the_rest(spark, small_dir):
    from peerscope.sources.tables import scan

    df = scan(spark, small_dir, "panel_scores", ["entity_id", "period", "region"], period=2019, region=None)
    text = df._jdf.queryExecution().executedPlan().treeString()
    assert "EqualTo(period,2019)" in text and "region" not in text.split("PushedFilters")[1].split("]")[0]
    assert {r.period for r in df.collect()} <= {2019}


def test_reports_copy_only_the_fact_columns_they_use(spark, small_dir):
    kept = Inputs(spark, small_dir, frozenset({"facts"}), fact_columns=("raw_value",)).facts
    assert set(kept.columns) == {*schema.FACTS_KEY, *schema.VERSION, "rank_indicator", "rank_dimension", "raw_value"}
    whole = Inputs(spark, small_dir).facts
    assert whole.select(kept.columns).exceptAll(kept).count() == 0 == kept.exceptAll(whole.select(kept.columns)).count()
    for name in ("unit_scaling", "report_formatting"):
        read = scans(getattr(jobs, name)(spark, small_dir))
        assert read and all("score_dimension" not in s and "current-" not in s for s in read), name


def test_numbered_reports_compute_the_panel_once(spark, small_dir):
    for name in ("ranking_scan", "filter_domains", "indicator_detail"):
        read = [s for s in scans(getattr(jobs, name)(spark, small_dir)) if "panel_scores" in s or "indicator_facts" in s]
        # What is left is the group size of the indicator detail, which comes from the panel.
        assert len(read) == (name == "indicator_detail"), (name, read)


def test_versions_are_chosen_after_one_shuffle_by_entity(spark, small_dir):
    """Nothing is sorted before the shuffle, where a task holds as many rows as its file has."""
    lines = plan_text(Inputs(spark, small_dir).facts).split("\n")
    moved = [i for i, line in enumerate(lines) if "Exchange" in line]
    assert len(moved) == 1 and "hashpartitioning(entity_id" in lines[moved[0]] and "period" not in lines[moved[0]]
    assert not any("Aggregate" in line or "Sort" in line for line in lines[moved[0] :])


def test_group_statistics_come_to_the_rows(spark, small_dir):
    """The indicator detail joins names, means and sizes without shuffling the facts again."""
    detail = jobs.indicator_detail(spark, small_dir)
    assert "SortMergeJoin" not in plan_text(detail) and "ShuffledHashJoin" not in plan_text(detail)


def test_medians_shuffle_only_values_near_the_middle(spark, small_dir):
    """The ranges in the middle come to the values, so that all others are left out before the shuffle."""
    text = plan_text(jobs.indicator_peer_medians(spark, small_dir))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
