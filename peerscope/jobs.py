"""Runnable jobs: each takes a session and a folder of delivered tables.

Every job reads the whole delivered tables it needs (``<name>.parquet`` in
the folder), derives the current panel and facts, and returns its result as
a DataFrame. Jobs that must write (ingest, refresh, streams) write under
a fresh folder of the session's shared checkpoint directory and return what
they wrote, read back.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.operators.keys import dealt_out
from peerscope.plans import audits, catalog, changes, expectations, marts, reports, requests, scoring, search, slices
from peerscope.plans.inputs import Inputs
from peerscope.plans.incremental import incremental_refresh as refresh_marts
from peerscope.plans.refresh import MART_ORDER
from peerscope.plans.refresh import full_refresh as run_full_refresh
from peerscope.session import run_dir, written
from peerscope.sources import headers as header_ops
from peerscope.sources.ingest import current_panel, panel_as_of
from peerscope.sources.releases import current_release, open_table
from peerscope.sources.sinks import read_table_if_present, write_table
from peerscope.sources.tables import scan, table_path
from peerscope.streaming import upsert

# Load time used by ``panel_as_of_load`` when none is given: the panel as it
# stood at the end of 2020 (UTC), before the later loads and revisions.
DEFAULT_AS_OF = "2020-12-31 23:59:59.999999"
# When the latest yearly load began (UTC).
LATEST_YEARLY_LOAD = "2025-01-01 00:00:00"


# Columns of the facts, besides their keys and ranks, that jobs use which read the current facts more than once.
BLOCK_FACTS = ("entity", "region", "subregion", "dimension", "score_dimension")
PEER_FACTS = ("region", "dimension", "score_indicator", "raw_value")
RANKED_FACTS = ("entity", *PEER_FACTS)
DETAIL_FACTS = (*BLOCK_FACTS, *PEER_FACTS, "scored_value", "imputed")


def _in(spark: SparkSession, tables_dir: str, *keep: str, fact_columns: tuple[str, ...] = ()) -> Inputs:
    """The inputs of one job; ``keep`` names the current tables its plan reads more than once."""
    return Inputs(spark, tables_dir, frozenset(keep), fact_columns=fact_columns)


# ---------------------------------------------------------------- ingest and sources

def panel_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current panel (greatest version per entity and period) and return it."""
    out = os.path.join(run_dir(spark, "panel_ingest"), "panel")
    write_table(current_panel(_in(spark, tables_dir).raw("panel_scores"), whole_rows=True), out)
    return spark.read.parquet(out)


def facts_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current facts and the quarantine of fractional-rank keys; return the facts."""
    root = run_dir(spark, "facts_ingest")
    ingest = _in(spark, tables_dir, "facts").facts_ingest
    write_table(ingest.quarantine, os.path.join(root, "quarantine"))
    write_table(ingest.facts, os.path.join(root, "facts"))
    return spark.read.parquet(os.path.join(root, "facts"))


def panel_as_of_load(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The current panel as it stood at load time ``as_of`` (UTC)."""
    ts = F.lit(f"{as_of}+00:00").cast("timestamp")
    return panel_as_of(_in(spark, tables_dir).raw("panel_scores"), ts)


def name_catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator name catalog: trimmed keys and names, first row per key."""
    return _in(spark, tables_dir).names


def header_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique column names for every header cell; workbooks with an invalid header are reported as failed."""
    normalized = header_ops.normalize_headers(_in(spark, tables_dir).raw("sheet_headers"))
    header_ops.report_failed(normalized)
    return normalized


def mart_or_base_scan(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Indicator detail as a refresh wrote it in ``marts_dir``, or built from the fact sheets when it is missing or empty."""
    written = read_table_if_present(spark, table_path(marts_dir or tables_dir, "indicator_detail"))
    return indicator_detail(spark, tables_dir) if written is None else written


def full_refresh(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild every mart and replace it under ``target``, by default a fresh folder of the shared directory; return (mart, rows)."""
    return run_full_refresh(spark, _in(spark, tables_dir, "facts"), target or run_dir(spark, "refresh"))


def incremental_refresh(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Bring the marts published in ``store`` up to date with the deliveries; return their rows by mart and period.

    Without a store a fresh one is built first from what was delivered before the latest yearly load.
    """
    if store is None:
        store = run_dir(spark, "store")
        refresh_marts(Inputs(spark, tables_dir, loaded_before=LATEST_YEARLY_LOAD), store)
    refresh_marts(_in(spark, tables_dir), store)
    return published_rows(spark, store)


def published_rows(spark: SparkSession, store: str) -> DataFrame:
    """Rows by mart and period, as a reader of the store finds them."""
    release = current_release(spark, store)
    counts = [open_table(spark, store, mart, release=release).groupBy("period").count().select(F.lit(mart).alias("mart"), "period", F.col("count").alias("rows")) for mart in MART_ORDER]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- marts

def entity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide entity summary: panel, group size, size class and 18 dimension-rank columns."""
    i = _in(spark, tables_dir, "panel")
    return marts.entity_summary(i.panel, i.facts, i.predictions)


def dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension score, rank and regional group size per entity, period and dimension."""
    i = _in(spark, tables_dir)
    return marts.dimension_history(i.facts, i.panel)


def indicator_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current fact with its name, peer means, tie-broken rank and group size."""
    i = _in(spark, tables_dir, fact_columns=DETAIL_FACTS)
    return marts.indicator_detail(i.facts, i.names, i.panel)


def region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period and region: code, entity count, subregion list and count, score means."""
    return marts.region_summary(_in(spark, tables_dir).panel)


def ranking_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Official rank and final score against the panel's previous period."""
    i = _in(spark, tables_dir, "panel")
    return marts.ranking_movement(i.panel, i.predictions)


def peer_group_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity count and score means per period at region and subregion level."""
    return marts.peer_group_history(_in(spark, tables_dir).panel)


def multi_cut_metric_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank on seven metrics within region and subregion cuts, with change since the previous period."""
    return marts.multi_cut_metric_ranking(_in(spark, tables_dir, "panel").panel)


def indicator_peer_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional medians of indicator score and raw value for groups of two or more entities."""
    return marts.indicator_peer_medians(_in(spark, tables_dir, "facts", fact_columns=PEER_FACTS).facts, collapse_repeats=False)


def size_class_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current panel plus the model's size class, matched on id, period and region."""
    i = _in(spark, tables_dir)
    return marts.size_class_enrichment(i.panel, i.predictions)


def previous_observation_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each block's previous observed rank and period for the same entity, region and dimension."""
    return marts.previous_observation_ranks(_in(spark, tables_dir).facts)


# ---------------------------------------------------------------- audits

def name_identity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names shared by several entities in one region-period, and entities under several names."""
    return audits.name_identity_audit(_in(spark, tables_dir).panel)


def imputation_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period, dimension and indicator: missing values and imputed-flag disagreements."""
    return audits.imputation_profile(_in(spark, tables_dir).facts)


def dimension_score_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel dimension scores that disagree with the dimension score carried by the facts."""
    i = _in(spark, tables_dir)
    return audits.dimension_score_reconciliation(i.panel, i.facts)


def prediction_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (entity_id, period) of the panel or the predictions: coverage, repeats, labels, score agreement."""
    i = _in(spark, tables_dir)
    return audits.prediction_consistency_check(i.predictions, i.panel)


def class_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities per performance class, period and region."""
    i = _in(spark, tables_dir)
    return audits.class_status_counts(i.panel, i.predictions)


def official_rank_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity-periods whose official rank differs from the competition rank of the final score."""
    return audits.official_rank_audit(_in(spark, tables_dir).panel)


def weight_catalog_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weight dimension: rows, indicators, weight sum, null weights, repeats, unknown indicators."""
    i = _in(spark, tables_dir)
    return audits.weight_catalog_check(i.raw("dimension_weights"), i.raw("indicator_facts"))


def delivery_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and period: rows, repeats, revised keys, late rows, NaN cells, missing scores."""
    i = _in(spark, tables_dir)
    return audits.delivery_quality_report(i.raw("panel_scores"), i.raw("indicator_facts"))


def integral_column_narrowing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per double column: how many non-null values, and whether all are whole numbers."""
    i = _in(spark, tables_dir)
    return audits.integral_column_narrowing({t: i.raw(t) for t in ("panel_scores", "indicator_facts", "score_predictions")})


# ---------------------------------------------------------------- catalog and text

def indicator_slug_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slug of every indicator spelling found in the facts or the catalog."""
    i = _in(spark, tables_dir)
    return catalog.indicator_slug_keys(i.raw("indicator_facts"), i.catalog)


def class_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label of each distinct size class (null included)."""
    return catalog.class_label(_in(spark, tables_dir).predictions)


def rank_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band of every dimension-history rank within its regional group size."""
    i = _in(spark, tables_dir)
    return catalog.rank_band(marts.dimension_history(i.facts, i.panel))


def indicator_label_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label of every indicator of the facts, and which rule gave it."""
    i = _in(spark, tables_dir)
    return catalog.indicator_label_resolution(i.facts, i.catalog, i.names)


def indicator_direction_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether higher or lower values are better, for every indicator of the facts."""
    i = _in(spark, tables_dir)
    return catalog.indicator_direction_resolution(i.facts, i.catalog)


def unit_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display value and unit flags of every current fact."""
    i = _in(spark, tables_dir)
    return catalog.unit_scaling(i.facts, i.catalog, i.raw("indicator_facts"))


def report_formatting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score, rank and value of every current fact as local-style report text."""
    i = _in(spark, tables_dir)
    return catalog.report_formatting(i.facts, i.catalog, i.raw("indicator_facts"))


def catalog_annotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Methodology, axis title and direction text of every indicator, with defaults."""
    i = _in(spark, tables_dir)
    return catalog.catalog_annotation(i.facts, i.catalog)


def name_fold_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accent- and case-insensitive search and sort keys of every distinct entity name."""
    return catalog.name_fold_keys(_in(spark, tables_dir).panel)


def name_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entity that users may have meant while they typed the names of their stored requests."""
    i = _in(spark, tables_dir)
    return search.name_search(i.raw("filter_requests"), i.panel)


def expected_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final score that each entity's population leads one to expect, and where the actual one lies."""
    i = _in(spark, tables_dir, "panel")
    return expectations.expected_scores(i.panel, i.predictions)


def entity_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The names and regions of every entity over time."""
    return search.entity_register(_in(spark, tables_dir).panel)


# ---------------------------------------------------------------- reports

def peer_group_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each peer group's size and mean final score since the previous period."""
    panel = _in(spark, tables_dir, "panel").panel
    return reports.peer_group_trend(marts.peer_group_history(panel), panel)


def plain_peer_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain regional medians: dimension scores per dimension, indicator scores and raw values per indicator."""
    return reports.plain_peer_median(_in(spark, tables_dir, "facts", fact_columns=BLOCK_FACTS + PEER_FACTS).facts)


def indicator_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each peer group an indicator's statistics rest on."""
    i = _in(spark, tables_dir)
    return reports.indicator_coverage(i.facts, i.panel)


def dimension_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period, region, dimension and entity name: its position in the dimension's list."""
    i = _in(spark, tables_dir, "facts", fact_columns=BLOCK_FACTS)
    return reports.dimension_positions(i.facts, i.panel)


def best_dimension_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best (smallest) dimension rank per period, region, dimension and entity name."""
    return reports.best_dimension_rank(_in(spark, tables_dir).facts)


def largest_peer_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest regional group size each entity has been ranked against, overall and per dimension."""
    i = _in(spark, tables_dir, "panel")
    return reports.largest_peer_group(i.panel, i.facts)


def overview_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: regions, entities summed over regions, and distinct subregions."""
    return reports.overview_totals(_in(spark, tables_dir).panel)


def region_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region summary rows numbered per period in natural region order (RF2 before RF10 before Sul)."""
    return reports.region_overview(marts.region_summary(_in(spark, tables_dir).panel))


def region_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity summary rows in official order per region, with class label and six rank bands."""
    i = _in(spark, tables_dir, "panel")
    return reports.region_leaderboard(marts.entity_summary(i.panel, i.facts, i.predictions), i.panel)


def entity_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall and six dimension ranks against the previous calendar period, with movement."""
    i = _in(spark, tables_dir, "panel")
    return reports.entity_scorecard(i.panel, marts.entity_summary(i.panel, i.facts, i.predictions))


def overall_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Official rank and final score over time, with the largest group size of the region."""
    return reports.overall_rank_history(_in(spark, tables_dir, "panel").panel)


def dimension_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six dimension scores of each row beside the regional median (zero when missing)."""
    return reports.dimension_profile(_in(spark, tables_dir, "panel").panel)


def dimension_rank_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest k periods of each entity by overall and six dimension ranks, banded."""
    i = _in(spark, tables_dir, "panel", "facts", fact_columns=BLOCK_FACTS)
    return reports.dimension_rank_matrix(i.panel, marts.entity_summary(i.panel, dealt_out(i.facts, "entity_id"), i.predictions), i.facts)


def dimension_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension rank and score per period, with the largest group size over the series."""
    i = _in(spark, tables_dir)
    return reports.dimension_trend(marts.dimension_history(i.facts, i.panel))


def indicator_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each indicator score beside the stored median, else the plain median, else zero."""
    return reports.indicator_profile(_in(spark, tables_dir, "facts", fact_columns=PEER_FACTS).facts)


def indicator_rank_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each selected period of an entity, its latest k periods by indicator, with banded tie-broken ranks."""
    i = _in(spark, tables_dir, "panel", "facts", fact_columns=RANKED_FACTS)
    detail = marts.indicator_detail(i.facts, i.names, i.panel)
    labels = catalog.indicator_label_resolution(i.facts, i.catalog, i.names)
    return reports.indicator_rank_matrix(i.panel, detail, labels)


def indicator_rank_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator rank, score and raw value per period, with the series' largest group size."""
    i = _in(spark, tables_dir, fact_columns=RANKED_FACTS)
    return reports.indicator_rank_trend(marts.indicator_detail(i.facts, i.names, i.panel))


def indicator_value_vs_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator values over time against the regional median, both scaled for display."""
    i = _in(spark, tables_dir, "facts", fact_columns=PEER_FACTS)
    return reports.indicator_value_vs_median(i.facts, i.catalog)


def current_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity-period's indicators per dimension, numbered by rank and by label."""
    i = _in(spark, tables_dir, "facts", fact_columns=RANKED_FACTS)
    detail = marts.indicator_detail(i.facts, i.names, i.panel)
    return reports.current_indicators(detail, catalog.indicator_label_resolution(i.facts, i.catalog, i.names))


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period and region, the k entities that rose most and the k that fell most."""
    i = _in(spark, tables_dir, "panel")
    return reports.top_movers(marts.ranking_movement(i.panel, i.predictions))


def approx_peer_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional indicator medians by ``percentile_approx``, for very large peer groups."""
    return reports.approx_peer_medians(_in(spark, tables_dir).facts, collapse_repeats=False)


def approx_group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct entity names per period and region by HyperLogLog++ (bounded memory per group)."""
    return reports.approx_group_sizes(_in(spark, tables_dir).panel)


def ranking_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named panel rows in presentation order, numbered 1..n."""
    return reports.ranking_scan(_in(spark, tables_dir).panel)


def blank_subregion_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows whose subregion is real: not null and not blank after trimming."""
    return reports.blank_subregion_filter(_in(spark, tables_dir).panel)


def serving_text_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel with null entity, region and subregion text served as empty text."""
    return reports.serving_text_defaults(_in(spark, tables_dir).panel)


def coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest period with its entity, region and subregion counts, and the period range."""
    return reports.coverage_summary(_in(spark, tables_dir).panel)


def filter_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choice lists of the filters, each numbered in display order."""
    return reports.filter_domains(_in(spark, tables_dir).panel)


def latest_five_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's k most recent periods, recency 1 being the latest."""
    return reports.latest_five_periods(_in(spark, tables_dir).panel)


def entity_full_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One drill-down report row per entity-period with every section nested."""
    i = _in(spark, tables_dir, "panel", fact_columns=RANKED_FACTS)
    facts = written(marts.with_block_heads(i.facts), "facts")
    summary = written(marts.entity_summary(i.panel, facts.where("block_head"), i.predictions), "summary")
    detail = marts.indicator_detail(facts.drop("block_head"), i.names, i.panel)
    labels = catalog.indicator_label_resolution(facts, i.catalog, i.names)
    return reports.entity_full_report(
        summary, reports.entity_scorecard(i.panel, summary), reports.dimension_profile(i.panel), catalog.scaled_facts(detail, i.catalog, facts), labels
    )


# ---------------------------------------------------------------- filter requests

def optional_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct entities and mean final score of the slice each request selects."""
    i = _in(spark, tables_dir)
    return requests.optional_slice(i.raw("filter_requests"), i.panel)


def period_predecessor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each request with a period, the latest earlier period of the panel."""
    i = _in(spark, tables_dir)
    return requests.period_predecessor(i.raw("filter_requests"), i.panel)


def entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve (period, name, optional region) to one panel entity, first match winning."""
    i = _in(spark, tables_dir)
    return requests.entity_resolution(i.raw("filter_requests"), i.panel)


def selection_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each request against its period's hierarchy, dropping what is out of scope."""
    i = _in(spark, tables_dir)
    return requests.selection_validation(i.raw("filter_requests"), i.panel)


# ---------------------------------------------------------------- changes

def dimension_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each dimension's rank and score since the entity's previous observation."""
    i = _in(spark, tables_dir)
    return changes.dimension_movement(marts.dimension_history(i.facts, i.panel))


def movement_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each indicator's score changed since the previous observation, the largest change first."""
    i = _in(spark, tables_dir, fact_columns=("region", "dimension", "score_indicator"))
    return changes.movement_drivers(i.facts, i.raw("indicator_facts"))


def reweighted_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks on scores recomputed from indicators and published weights, beside the official ones."""
    i = _in(spark, tables_dir)
    return changes.reweighted_ranking(i.panel, i.facts, i.raw("dimension_weights"))


def fact_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores and ranks of every indicator and dimension, computed anew from the raw measurements."""
    i = _in(spark, tables_dir, fact_columns=("region", "dimension", "raw_value"))
    return scoring.fact_scoring(i.facts, i.catalog, i.raw("dimension_weights"), i.raw("indicator_facts"))


def pca_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator weights that the scores themselves suggest, beside the published ones."""
    i = _in(spark, tables_dir)
    return scoring.pca_weights(i.facts, i.raw("dimension_weights"))


def restatement_report(spark: SparkSession, tables_dir: str, since: str = LATEST_YEARLY_LOAD) -> DataFrame:
    """Entity-periods added, and published figures changed, by what was loaded from ``since`` (UTC) on."""
    before, after = Inputs(spark, tables_dir, frozenset({"panel"}), since), _in(spark, tables_dir, "panel")
    return changes.restatement_report(*[marts.entity_summary(i.panel, i.facts, i.predictions) for i in (before, after)])


# ---------------------------------------------------------------- slices of written marts

def _written_mart(spark: SparkSession, tables_dir: str, marts_dir: str | None, build) -> DataFrame:
    """The mart that ``build`` makes as a refresh wrote or published it in ``marts_dir``; without a folder it is written first."""
    if marts_dir is None:
        marts_dir = run_dir(spark, "marts")
        write_table(build(spark, tables_dir), table_path(marts_dir, build.__name__))
    if current_release(spark, marts_dir):
        return open_table(spark, marts_dir, build.__name__)
    return scan(spark, marts_dir, build.__name__)


def entity_summary_slice(
    spark: SparkSession, tables_dir: str, marts_dir: str | None = None,
    period: int | None = 2024, region: str | None = None, subregion: str | None = None, entity: str | None = None,
) -> DataFrame:
    """Rows of the written entity summary that a page asks for, in display order."""
    summary = _written_mart(spark, tables_dir, marts_dir, entity_summary)
    return slices.entity_summary_slice(summary, period=period, region=region, subregion=subregion, entity=entity)


def regional_median_slice(
    spark: SparkSession, tables_dir: str, marts_dir: str | None = None,
    dimension: str = "health", region: str | None = None, period: int | None = None, indicator: str | None = None,
) -> DataFrame:
    """Rows of the written regional medians that a page asks for, in display order."""
    medians = _written_mart(spark, tables_dir, marts_dir, indicator_peer_medians)
    return slices.regional_median_slice(medians, dimension, region=region, period=period, indicator=indicator)


def request_answers(spark: SparkSession, tables_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Every stored request for an entity answered from the written marts."""
    written = [_written_mart(spark, tables_dir, marts_dir, build) for build in (entity_summary, indicator_detail, indicator_peer_medians)]
    return slices.request_answers(_in(spark, tables_dir).raw("filter_requests"), *written)


# ---------------------------------------------------------------- streams
# A stream resumes where it stopped when it is given the same ``state`` folder again.

def _stream_to_end(query) -> None:
    """Wait for an available-now stream to read everything, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_panel_deliveries(spark: SparkSession, tables_dir: str, landing: str | None = None, max_files: int | None = None, state: str | None = None) -> DataFrame:
    """Stream panel deliveries into the current panel table; return the table once all are read."""
    paths = upsert.StreamPaths(state or run_dir(spark, "panel_stream"))
    src = landing or upsert.exact_file_glob(table_path(tables_dir, "panel_scores"))
    _stream_to_end(upsert.start_panel_upsert(spark, src, paths, max_files))
    return upsert.read_current_panel(spark, paths)


def stream_fact_deliveries(spark: SparkSession, tables_dir: str, landing: str | None = None, max_files: int | None = None, state: str | None = None) -> DataFrame:
    """Stream fact deliveries into the current facts table; return it once all are read."""
    paths = upsert.StreamPaths(state or run_dir(spark, "fact_stream"))
    src = landing or upsert.exact_file_glob(table_path(tables_dir, "indicator_facts"))
    _stream_to_end(upsert.start_fact_upsert(spark, src, paths, max_files))
    return upsert.read_current_facts(spark, paths)


def stream_region_summary(spark: SparkSession, tables_dir: str, landing: str | None = None, max_files: int | None = None, state: str | None = None) -> DataFrame:
    """Keep the region summary current while panel deliveries stream in; return its final state."""
    paths = upsert.StreamPaths(state or run_dir(spark, "summary_stream"))
    src = landing or upsert.exact_file_glob(table_path(tables_dir, "panel_scores"))
    _stream_to_end(upsert.start_panel_upsert(spark, src, paths, max_files, with_summary=True))
    return upsert.read_summary(spark, paths)
