"""The eight marts of a refresh, built from the current panel and facts.

Every function is a pure DataFrame transformation; the refresh job writes
their results. Peer statistics are computed over whole peer groups before
any selection, since filtering by entity first would change ranks, means
and medians.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerscope import schema
from peerscope.functions.classes import class_status
from peerscope.functions.text import has_text, region_code, trim_ws
from peerscope.operators.keys import first_per_key, join_keys, per_distinct
from peerscope.operators.numbering import number_rows, rank_rows
from peerscope.operators.peers import attach, attach_groups, attach_medians, group_sizes, means
from peerscope.operators.periods import calendar, previous_observation, with_prev_period

DIMENSIONS = schema.DIMENSIONS
SCORES = schema.SCORES
PANEL_COLUMNS = [f.name for f in schema.PANEL.fields]


def size_class_lookup(predictions: DataFrame) -> DataFrame:
    """Per (entity_id, period, region), the labelled prediction with the smallest row_no."""
    labelled = predictions.where(F.col("size_class").isNotNull())
    return first_per_key(labelled, ["entity_id", "period", "region"], ["row_no"], ["size_class"])


def size_class_enrichment(panel: DataFrame, predictions: DataFrame) -> DataFrame:
    """Current panel plus the model's size class, matched on id, period and region."""
    out = attach(panel, size_class_lookup(predictions), ["entity_id", "period", "region"])
    return out.select(*PANEL_COLUMNS, "size_class")


def dimension_blocks(facts: DataFrame, take: tuple[str, ...] = ("entity", "subregion", "score_dimension", "rank_dimension")) -> DataFrame:
    """One row per (entity_id, period, region, dimension) block of current facts.

    The block's row with the smallest row_no (then indicator) supplies the
    name, subregion, dimension score and rank, even if other rows disagree.
    Columns left out of ``take`` are neither read nor moved.
    """
    return first_per_key(
        facts,
        ["entity_id", "period", "region", "dimension"],
        ["row_no", "indicator"],
        take,
    )


def with_block_heads(facts: DataFrame) -> DataFrame:
    """``facts`` with a flag ``block_head`` on the row that supplies its block in ``dimension_blocks``.

    Facts that are dealt out by entity, as chosen versions are, stay where
    they lie. Once they are written, blocks are built from the flagged rows
    alone instead of shuffling all of them again.
    """
    first = Window.partitionBy("entity_id", "period", "region", "dimension").orderBy("row_no", "indicator")
    return facts.withColumn("block_head", F.row_number().over(first) == 1)


def dimension_history(facts: DataFrame, panel: DataFrame) -> DataFrame:
    """Dimension score, rank and regional group size per entity, period and dimension."""
    out = attach(dimension_blocks(facts), group_sizes(panel), ["period", "region"])
    return out.select(
        "entity_id", "entity", "period", "region", "subregion", "dimension", "score_dimension", "rank_dimension", "group_size"
    )


def previous_observation_ranks(facts: DataFrame, blocks: DataFrame | None = None) -> DataFrame:
    """Each block's previous observed rank and period for the same entity, region and dimension.

    ``blocks`` may pass already-built dimension blocks (for example a written
    dimension history) instead of deriving them from ``facts`` again.
    """
    blocks = (dimension_blocks(facts, ("rank_dimension",)) if blocks is None else blocks).select("entity_id", "period", "region", "dimension", "rank_dimension")
    return previous_observation(blocks, ["entity_id", "region", "dimension"], {"prev_period": "period", "prev_rank": "rank_dimension"})


def entity_summary(
    panel: DataFrame, facts: DataFrame, predictions: DataFrame, blocks: DataFrame | None = None, enriched: DataFrame | None = None
) -> DataFrame:
    """Wide entity summary: panel, group size, size class and 18 dimension-rank columns.

    The dimension ranks are pivoted in one aggregation over the declared
    dimension list, so all 18 columns exist even when a dimension is absent.
    ``blocks`` may pass already-built dimension blocks and ``enriched`` an
    already-built size-class enrichment of the panel.
    """
    prev = previous_observation_ranks(facts, blocks)
    wide = prev.groupBy("entity_id", "period", "region").pivot("dimension", list(DIMENSIONS)).agg(
        F.max("rank_dimension").alias("rank"), F.max("prev_rank").alias("prev_rank"), F.max("prev_period").alias("prev_period")
    )
    wide = wide.select(
        "entity_id",
        "period",
        "region",
        *[F.col(f"{d}_{m}").cast("long").alias(f"{m}_{d}") for d in DIMENSIONS for m in ("rank", "prev_rank", "prev_period")],
    )
    enriched = size_class_enrichment(panel, predictions) if enriched is None else enriched
    out = attach(enriched, group_sizes(panel), ["period", "region"])
    out = attach(out, wide, ["entity_id", "period", "region"])
    return out.select(
        "entity_id", "entity", "period", "region", "subregion", *SCORES, "rank_region", "group_size", "size_class",
        *[f"{m}_{d}" for d in DIMENSIONS for m in ("rank", "prev_rank", "prev_period")],
    )


def indicator_detail(facts: DataFrame, names: DataFrame, panel: DataFrame) -> DataFrame:
    """Every current fact with its name, peer means, tie-broken rank and group size.

    The tie-broken rank orders a peer group by indicator rank, dimension
    rank, name and id (ascending, nulls last). Numbering writes the facts, so
    they are computed once for all that follows. Columns that are only passed
    through may be missing from ``facts``.
    """
    peer = ["period", "region", "dimension", "indicator"]
    order = [F.col(c).asc_nulls_last() for c in ("rank_indicator", "rank_dimension", "entity", "entity_id")]
    # Versions are chosen already, so nothing of them is sorted and written along.
    ranked = number_rows(facts.drop("loaded_at", "row_no", "dimension_label"), order, peer, "rank_tiebroken")
    named = join_keys(ranked, names, ["indicator"], "left")
    named = named.withColumn("indicator_name", F.coalesce("indicator_name", F.lit("")))
    stats = means(ranked, peer, {"peer_mean_score": "score_indicator", "peer_mean_raw": "raw_value"})
    # One row for each period and region.
    out = attach(attach_groups(named, stats, peer), F.broadcast(group_sizes(panel)), ["period", "region"])
    columns = [
        "entity_id", "entity", "period", "region", "subregion", "dimension", "indicator", "indicator_name",
        "score_indicator", "rank_indicator", "rank_tiebroken", "score_dimension", "rank_dimension",
        "raw_value", "scored_value", "imputed", "peer_mean_score", "peer_mean_raw", "group_size",
    ]
    passed_through = {"subregion", "score_dimension", "scored_value", "imputed"}
    return out.select(*[c for c in columns if c in out.columns or c not in passed_through])


def subregion_set(c: str = "subregion"):
    """Distinct subregions non-empty after trimming, trimmed, in code-point order."""
    return F.array_sort(F.collect_set(F.when(has_text(F.col(c)), trim_ws(F.col(c)))))


def region_summary(panel: DataFrame) -> DataFrame:
    """Per period and region: code, entity count, subregion list and count, score means."""
    agg = panel.groupBy("period", "region").agg(
        F.count_distinct("entity").alias("entity_count"),
        subregion_set().alias("__subs"),
        *[F.avg(c).alias(f"mean_{c}") for c in SCORES],
    )
    return agg.select(
        "period", "region", region_code(F.col("region")).alias("region_code"), "entity_count",
        F.size("__subs").cast("long").alias("subregion_count"), F.array_join("__subs", ", ").alias("subregions"),
        *[f"mean_{c}" for c in SCORES],
    )


def cut_rows(panel: DataFrame, *columns: str) -> DataFrame:
    """Each row once under its region cut and once under its non-blank subregion cut.

    Both cuts come from one scan: an array of (cut_level, cut_value) structs
    is exploded, the subregion entry being null when the subregion is blank.
    """
    cuts = F.filter(
        F.array(
            F.struct(F.lit("region").alias("cut_level"), F.col("region").alias("cut_value")),
            F.when(has_text(F.col("subregion")), F.struct(F.lit("subregion").alias("cut_level"), F.col("subregion").alias("cut_value"))),
        ),
        lambda c: c.isNotNull(),
    )
    return panel.select(*columns, F.inline(cuts))


def peer_group_history(panel: DataFrame) -> DataFrame:
    """Entity count and score means per period at region and subregion level."""
    rows = cut_rows(panel, "period", "region", "entity", *SCORES)
    agg = rows.groupBy("period", "region", "cut_level", "cut_value").agg(
        F.count_distinct("entity").alias("entity_count"), *[F.avg(c).alias(f"mean_{c}") for c in SCORES]
    )
    return agg.select(
        "period", "region", region_code(F.col("region")).alias("region_code"), "cut_level", "cut_value",
        "entity_count", *[f"mean_{c}" for c in SCORES],
    )


def ranking_movement(panel: DataFrame, predictions: DataFrame, enriched: DataFrame | None = None) -> DataFrame:
    """Official rank and final score against the panel's previous period.

    The previous row shares the entity name and region (nulls matching) at
    the calendar predecessor; several matches give several rows. ``enriched``
    may pass an already-built size-class enrichment of the panel.
    """
    cal = calendar(panel)
    enriched = size_class_enrichment(panel, predictions) if enriched is None else enriched
    cur = with_prev_period(enriched, cal)
    prev = panel.select(
        F.col("entity").alias("__e"), F.col("region").alias("__g"), F.col("period").alias("__p"),
        F.col("rank_region").alias("prev_rank"), F.col("score_final").alias("prev_score_final"),
    )
    joined = cur.join(
        prev,
        (cur["prev_period"] == prev["__p"]) & cur["entity"].eqNullSafe(prev["__e"]) & cur["region"].eqNullSafe(prev["__g"]),
        "left",
    )
    out = attach(joined, group_sizes(panel), ["period", "region"])
    out = per_distinct(out, "size_class", class_status, "class_status")
    return out.select(
        "entity_id", "entity", "period", "region", "subregion", region_code(F.col("region")).alias("region_code"),
        "prev_period", "rank_region", "prev_rank", (F.col("prev_rank") - F.col("rank_region")).alias("rank_delta"),
        "group_size", "size_class", "class_status",
        "score_final", "prev_score_final", (F.col("score_final") - F.col("prev_score_final")).alias("score_delta"),
        *schema.DIMENSION_SCORES,
    )


def metric_rows(panel: DataFrame) -> DataFrame:
    """The seven metrics of each panel row, under each of its cuts; null scores kept."""
    metrics = F.array(
        *[
            F.struct(F.lit(i + 1).cast("long").alias("metric_order"), F.lit(c).alias("metric"), F.lit(label).alias("metric_label"), F.col(c).alias("score"))
            for i, (c, label) in enumerate(schema.METRIC_LABELS)
        ]
    )
    rows = cut_rows(panel, "entity_id", "entity", "period", "region", "subregion", *SCORES)
    return rows.select("entity_id", "entity", "period", "region", "subregion", "cut_level", "cut_value", F.inline(metrics))


def multi_cut_metric_ranking(panel: DataFrame) -> DataFrame:
    """Rank on seven metrics within region and subregion cuts, with change since the previous period."""
    group = ["period", "region", "cut_level", "cut_value", "metric"]
    rows = metric_rows(panel)
    ranked = rank_rows(rows, "score", group, "cut_rank")
    sizes = group_sizes(cut_rows(panel, "period", "region", "entity"), ["period", "region", "cut_level", "cut_value"], alias="cut_size")
    cur = attach(attach(ranked, means(rows, group, {"cut_mean": "score"}), group), sizes, ["period", "region", "cut_level", "cut_value"])
    cur = with_prev_period(cur, calendar(panel))
    prev = ranked.select(
        F.col("entity").alias("__e"), F.col("region").alias("__g"), F.col("cut_level").alias("__l"), F.col("cut_value").alias("__v"),
        F.col("metric").alias("__m"), F.col("period").alias("__p"), F.col("score").alias("prev_score"), F.col("cut_rank").alias("prev_rank"),
    )
    cond = (
        (cur["prev_period"] == prev["__p"]) & cur["entity"].eqNullSafe(prev["__e"]) & cur["region"].eqNullSafe(prev["__g"])
        & (cur["cut_level"] == prev["__l"]) & cur["cut_value"].eqNullSafe(prev["__v"]) & (cur["metric"] == prev["__m"])
    )
    out = cur.join(prev, cond, "left")
    return out.select(
        "entity_id", "entity", "period", "region", "subregion", "prev_period", "metric_order", "metric", "metric_label",
        "cut_level", "cut_value", "score", "prev_score", (F.col("score") - F.col("prev_score")).alias("score_delta"),
        "cut_rank", "prev_rank", (F.col("prev_rank") - F.col("cut_rank")).alias("rank_delta"), "cut_mean", "cut_size",
    )


def indicator_peer_medians(facts: DataFrame, collapse_repeats: bool = True) -> DataFrame:
    """Regional medians of indicator score and raw value for groups of two or more entities.

    Step one collapses each entity's rows per indicator to their means (over
    rows carrying a score or a raw value); step two takes exact interpolated
    medians, null below two values, computed by ``exact_median`` so that no
    task holds all the values of a large group.

    Current facts hold one row per entity, period and indicator, so for them
    step one changes nothing; ``collapse_repeats=False`` skips its shuffle.
    """
    peer = ["period", "region", "dimension", "indicator"]
    present = facts.where(F.col("score_indicator").isNotNull() | F.col("raw_value").isNotNull())
    if collapse_repeats:
        step1 = present.groupBy(*peer, "entity_id", "entity").agg(F.avg("score_indicator").alias("__s"), F.avg("raw_value").alias("__r"))
    else:
        step1 = present.select(*peer, F.col("score_indicator").alias("__s"), F.col("raw_value").alias("__r"))
    groups = step1.groupBy(*peer).agg(F.count(F.lit(1)).alias("entity_count")).where(F.col("entity_count") > 1)
    out = attach_medians(groups, step1, peer, {"median_score": "__s", "median_raw": "__r"}, min_count=2)
    return out.select(*peer, "median_score", "median_raw", "entity_count")
