"""Report queries behind the dashboard pages, answered for every entity at once.

A page in a dashboard asks about one entity; here each report is computed
for all entities in one plan and a page is a filter on the result. Windows
are partitioned by an entity's own series (a handful of periods) or run over
pre-aggregated tables; peer-group statistics come from aggregations joined
back, so a very large region never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscope import schema
from peerscope.functions.classes import class_label, movement, rank_band
from peerscope.functions.formatting import num_text, rank_text, value_text
from peerscope.functions.text import has_text, natural_key, region_code, sort_key, trim_ws
from peerscope.operators.keys import dealt_out, join_keys, per_distinct
from peerscope.operators.numbering import number_rows
from peerscope.operators.peers import attach, attach_groups, attach_medians, exact_median, group_sizes
from peerscope.operators.periods import calendar, with_prev_period
from peerscope.plans.catalog import scaled_facts
from peerscope.plans.marts import dimension_blocks, dimension_history
from peerscope.session import written

DIMENSIONS = schema.DIMENSIONS
PANEL_OUT = [f.name for f in schema.PANEL.fields]
BLOCK_KEYS = ("entity_id", "period", "region", "dimension")


# ---------------------------------------------------------------- panel slices

def ranking_scan(panel: DataFrame) -> DataFrame:
    """Named panel rows in presentation order, numbered 1..n.

    Order: period descending, then region, official rank, name and id
    ascending, nulls last.
    """
    named = panel.where(F.col("entity").isNotNull())
    order = [
        F.col("period").desc_nulls_last(), F.col("region").asc_nulls_last(), F.col("rank_region").asc_nulls_last(),
        F.col("entity").asc_nulls_last(), F.col("entity_id").asc_nulls_last(),
    ]
    return number_rows(named.select(*PANEL_OUT[:13]), order)


def blank_subregion_filter(panel: DataFrame) -> DataFrame:
    """Panel rows whose subregion is real: not null and not blank after trimming."""
    return panel.where(has_text(F.col("subregion")))


def serving_text_defaults(panel: DataFrame) -> DataFrame:
    """Panel with null entity, region and subregion text served as empty text."""
    cols = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in ("entity", "region", "subregion") else F.col(c) for c in PANEL_OUT[:13]]
    return panel.select(*cols)


def coverage_summary(panel: DataFrame) -> DataFrame:
    """Latest period with its entity, region and subregion counts, and the period range.

    One aggregation per period (small), then one over those rows: the latest
    period's counts are picked with ``max_by``, so no join is needed.
    """
    per_period = panel.where(F.col("period").isNotNull()).groupBy("period").agg(
        F.count_distinct("entity").alias("entities"),
        F.count_distinct("region").alias("regions"),
        F.count_distinct(F.when(has_text(F.col("subregion")), trim_ws(F.col("subregion")))).alias("subregions"),
    )
    return per_period.agg(
        F.max("period").alias("latest_period"),
        F.max_by("entities", "period").cast("long").alias("entities"),
        F.max_by("regions", "period").cast("long").alias("regions"),
        F.max_by("subregions", "period").cast("long").alias("subregions"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count("period").alias("period_count"),
    )


def latest_five_periods(panel: DataFrame, k: int = 5) -> DataFrame:
    """Each entity's k most recent periods, recency 1 being the latest.

    The row-number filter is planned as a group limit, cut map-side.
    """
    w = Window.partitionBy("entity_id").orderBy(F.col("period").desc())
    periods = panel.select("entity_id", "period").distinct()
    return periods.select("entity_id", "period", F.row_number().over(w).cast("long").alias("recency")).where(F.col("recency") <= k)


def filter_domains(panel: DataFrame) -> DataFrame:
    """Choice lists of the filters, each numbered in display order.

    Every panel row offers one choice to each list. The distinct ones of all
    lists are numbered together, so the panel is read once. Periods form one
    list, newest first; the other lists belong to a period, or to a period
    and region, and follow the text, regions by their number first.
    """
    def choice(domain: str, value: Column, listed: Column, region: Column = F.lit(None).cast("string"), first: Column = F.lit(0)) -> Column:
        return F.struct(
            F.lit(domain).alias("domain"), F.col("period"), region.alias("region"), value.cast("string").alias("value"),
            listed.cast("long").alias("__listed"), first.cast("long").alias("__first"),
        )

    period, region, subregion = F.col("period"), F.col("region"), F.col("subregion")
    choices = F.array(
        choice("period", period, F.lit(None), first=-period),
        choice("region", region, period, first=natural_key(region)),
        choice("subregion", F.when(subregion != "", subregion), period, region),
        choice("entity", F.col("entity"), period, region),
    )
    offered = panel.select(F.inline(choices)).where(F.col("value").isNotNull()).distinct()
    numbered = number_rows(offered, [F.col("__first").asc(), F.col("value").asc()], ["domain", "__listed", "region"])
    return numbered.select("domain", "period", "region", "value", "ordinal")


# ---------------------------------------------------------------- regional views

def region_overview(summary: DataFrame) -> DataFrame:
    """Region summary rows numbered per period in natural region order (RF2 before RF10 before Sul)."""
    w = Window.partitionBy("period").orderBy(natural_key(F.col("region")), F.col("region"))
    named = summary.where(F.col("region").isNotNull()).withColumn("ordinal", F.row_number().over(w).cast("long"))
    unnamed = summary.where(F.col("region").isNull()).withColumn("ordinal", F.lit(None).cast("long"))
    cols = ["period", "region", "region_code", "entity_count", "subregion_count", "subregions", "mean_score_final", "ordinal"]
    return named.select(*cols).unionByName(unnamed.select(*cols))


def overview_totals(panel: DataFrame) -> DataFrame:
    """Per period: regions, entities summed over regions, and distinct subregions."""
    per_region = group_sizes(panel).groupBy("period").agg(
        F.count("region").alias("regions"), F.sum("group_size").cast("long").alias("entities")
    )
    subs = panel.groupBy("period").agg(F.count_distinct(F.when(has_text(F.col("subregion")), trim_ws(F.col("subregion")))).alias("subregions"))
    return join_keys(per_region, subs, ["period"], "left", ["period"]).select("period", "regions", "entities", "subregions")


def region_leaderboard(summary: DataFrame, panel: DataFrame) -> DataFrame:
    """Entity summary rows in official order per region, with class label and six rank bands.

    The order needs the panel only, so its few key columns are sorted instead of the summary.
    """
    order = [F.col("rank_region").asc_nulls_last(), F.col("entity").asc_nulls_last(), F.col("entity_id").asc_nulls_last()]
    places = number_rows(panel.select("entity_id", "entity", "period", "region", "rank_region"), order, ["period", "region"])
    ranked = join_keys(summary, places.select("entity_id", "period", "ordinal"), ["entity_id", "period"], "inner")
    ranked = per_distinct(ranked, "size_class", class_label, "class_label")
    return ranked.select(
        "entity_id", "entity", "period", "region", "subregion", "ordinal", "rank_region", "class_label",
        *[rank_band(F.col(f"rank_{d}"), F.col("group_size")).alias(f"band_{d}") for d in DIMENSIONS],
    )


def peer_group_trend(history: DataFrame, panel: DataFrame) -> DataFrame:
    """Change of each peer group's size and mean final score since the previous period."""
    cur = with_prev_period(history, calendar(panel))
    prev = history.select(
        F.col("period").alias("prev_period"), "region", "cut_level", "cut_value",
        F.col("mean_score_final").alias("prev_mean_score_final"), F.col("entity_count").alias("prev_entity_count"),
    )
    out = join_keys(cur, prev, ["prev_period", "region", "cut_level", "cut_value"], "left", ["region", "cut_value"])
    return out.select(
        "period", "region", "cut_level", "cut_value", "prev_period", "mean_score_final", "prev_mean_score_final",
        (F.col("mean_score_final") - F.col("prev_mean_score_final")).alias("delta_mean"),
        "entity_count", "prev_entity_count", (F.col("entity_count") - F.col("prev_entity_count")).alias("delta_entities"),
    )


def top_movers(movement_rows: DataFrame, k: int = 3) -> DataFrame:
    """Per period and region, the k entities that rose most and the k that fell most.

    The row-number filter becomes a group limit that keeps k rows per group
    in every task before the shuffle, so a large region costs k rows.
    """
    moved = movement_rows.where(F.col("rank_delta").isNotNull() & (F.col("rank_delta") != 0)).withColumn(
        "direction", F.when(F.col("rank_delta") > 0, F.lit("up")).otherwise(F.lit("down"))
    )
    strength = F.when(F.col("direction") == "up", F.col("rank_delta")).otherwise(-F.col("rank_delta"))
    w = Window.partitionBy("period", "region", "direction").orderBy(
        strength.desc(), F.abs(F.col("score_delta")).desc_nulls_last(), F.col("entity_id").asc()
    )
    return moved.select(
        "period", "region", "direction", F.row_number().over(w).cast("long").alias("position"),
        "entity_id", "entity", "rank_region", "prev_rank", "rank_delta", "score_delta",
    ).where(F.col("position") <= k)


# ---------------------------------------------------------------- entity views

def overall_rank_history(panel: DataFrame) -> DataFrame:
    """Official rank and final score over time, with the largest group size of the region."""
    sizes = group_sizes(panel)
    largest = sizes.groupBy("region").agg(F.max("group_size").alias("max_group_size"))
    out = attach(attach(panel, sizes, ["period", "region"]), largest, ["region"])
    return out.select("entity_id", "period", "region", "rank_region", "score_final", "group_size", "max_group_size")


def largest_peer_group(panel: DataFrame, facts: DataFrame) -> DataFrame:
    """Largest regional group size each entity has been ranked against, overall and per dimension."""
    sizes = group_sizes(panel)
    largest = sizes.groupBy("region").agg(F.max("group_size").alias("max_group_size"))
    overall = attach(panel.select("entity_id", "region").distinct(), largest, ["region"]).select(
        "entity_id", "region", F.lit("overall").alias("scope"), "max_group_size"
    )
    seen = facts.select("entity_id", "region", "dimension", "period").distinct()
    per_dim = attach(seen, sizes, ["period", "region"]).groupBy("entity_id", "region", "dimension").agg(F.max("group_size").alias("max_group_size"))
    per_dim = per_dim.select("entity_id", "region", F.col("dimension").alias("scope"), "max_group_size")
    return overall.unionByName(per_dim)


def dimension_profile(panel: DataFrame) -> DataFrame:
    """Six dimension scores of each row beside the regional median (zero when missing)."""
    cells = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"score_{d}").alias("__score")) for d in DIMENSIONS])
    long = panel.select("entity_id", "period", "region", F.inline(cells))
    out = attach_medians(long, long, ["period", "region", "dimension"], {"__median": "__score"})
    return out.select(
        "entity_id", "period", "region", "dimension",
        F.coalesce("__score", F.lit(0.0)).alias("score"), F.coalesce("__median", F.lit(0.0)).alias("peer_median"),
    )


def entity_scorecard(panel: DataFrame, summary: DataFrame) -> DataFrame:
    """Overall and six dimension ranks against the previous calendar period, with movement."""
    cards = F.array(
        F.struct(F.lit("overall").alias("card"), F.lit(1).cast("long").alias("card_order"), F.col("rank_region").alias("rank")),
        *[F.struct(F.lit(d).alias("card"), F.lit(i + 2).cast("long").alias("card_order"), F.col(f"rank_{d}").alias("rank")) for i, d in enumerate(DIMENSIONS)],
    )
    rows = summary.select("entity_id", "entity", "period", "region", F.inline(cards))
    prev = rows.groupBy("entity", "region", "period", "card").agg(F.min(F.struct("entity_id", "rank")).alias("__first"))
    prev = prev.select(
        F.col("entity"), F.col("region"), F.col("period").alias("prev_period"), "card", F.col("__first.rank").alias("prev_rank")
    )
    cur = with_prev_period(rows, calendar(panel))
    out = join_keys(cur, prev, ["entity", "region", "prev_period", "card"], "left", ["entity", "region"])
    direction, magnitude = movement(F.col("prev_rank"), F.col("rank"))
    return out.select(
        "entity_id", "period", "region", "card", "card_order", "rank", "prev_period", "prev_rank",
        direction.alias("movement"), F.when(direction != "no_history", magnitude).alias("magnitude"),
    )


def dimension_trend(history: DataFrame) -> DataFrame:
    """Dimension rank and score per period, with the largest group size over the series."""
    w = Window.partitionBy("entity_id", "region", "dimension")
    return history.select(
        "entity_id", "region", "dimension", "period", "rank_dimension", "score_dimension", "group_size",
        F.max("group_size").over(w).alias("max_group_size"),
    )


def indicator_rank_trend(detail: DataFrame) -> DataFrame:
    """Indicator rank, score and raw value per period, with the series' largest group size."""
    w = Window.partitionBy("entity_id", "region", "dimension", "indicator")
    return detail.select(
        "entity_id", "region", "dimension", "indicator", "period", "score_indicator", "raw_value", "rank_indicator", "rank_tiebroken",
        F.coalesce("rank_tiebroken", "rank_indicator").alias("rank_shown"), F.max("group_size").over(w).alias("max_group_size"),
    )


# ---------------------------------------------------------------- medians and benchmarks

def plain_peer_median(facts: DataFrame) -> DataFrame:
    """Plain regional medians: dimension scores per dimension, indicator scores and raw values per indicator."""
    blocks = written(dimension_blocks(dealt_out(facts.select(*BLOCK_KEYS, "row_no", "indicator", "score_dimension"), "entity_id"), ("score_dimension",)), "blocks")
    dim_keys = ["period", "region", "dimension"]
    dim = attach_medians(blocks.select(*dim_keys).distinct(), blocks, dim_keys, {"median_score": "score_dimension"}).select(
        F.lit("dimension").alias("level"), "period", "region", "dimension", F.lit(None).cast("string").alias("indicator"),
        "median_score", F.lit(None).cast("double").alias("median_raw"),
    )
    peer = [*dim_keys, "indicator"]
    medians = attach_medians(facts.select(*peer).distinct(), facts, peer, {"median_score": "score_indicator", "median_raw": "raw_value"})
    ind = medians.select(
        F.lit("indicator").alias("level"), "period", "region", "dimension", "indicator", "median_score", "median_raw"
    )
    return dim.unionByName(ind)


def with_benchmark(facts: DataFrame, column: str) -> DataFrame:
    """Current facts with the regional median of ``column`` and how it counts: ``stored``, ``plain`` or null.

    A median over two values or more is the one that the medians' table
    stores; the plain median differs only in allowing a single value. So one
    aggregation gives both.
    """
    peer = ["period", "region", "dimension", "indicator"]
    out = attach_groups(facts, exact_median(facts, peer, column, "__median"), peer)
    return out.withColumn("__kind", F.when(F.col("__median_count") >= 2, "stored").when(F.col("__median_count") == 1, "plain"))


def indicator_coverage(facts: DataFrame, panel: DataFrame) -> DataFrame:
    """How much of each peer group an indicator's statistics rest on.

    Per (period, region, dimension, indicator) of the current facts: the
    region's group size in the panel, the entities with a fact, with a score
    and with a raw value, the share of the group that has a score, and
    whether a stored median exists (at least two entities with a score).
    An entity has one current fact per period and indicator, so counting rows
    counts entities. The group sizes are joined back.
    """
    peer = ["period", "region", "dimension", "indicator"]
    counts = facts.groupBy(*peer).agg(
        F.count("entity_id").alias("fact_entities"),
        F.count(F.when(F.col("score_indicator").isNotNull(), F.col("entity_id"))).alias("scored_entities"),
        F.count(F.when(F.col("raw_value").isNotNull(), F.col("entity_id"))).alias("raw_entities"),
    )
    out = attach(counts, group_sizes(panel), ["period", "region"])
    share = F.when(F.col("group_size") > 0, F.col("scored_entities") / F.col("group_size"))
    return out.select(
        *peer, "group_size", "fact_entities", "scored_entities", "raw_entities", share.alias("score_coverage"),
        (F.col("scored_entities") >= 2).alias("has_stored_median"),
    )


def best_dimension_rank(facts: DataFrame) -> DataFrame:
    """Best (smallest) dimension rank per period, region, dimension and entity name."""
    return facts.groupBy("period", "region", "dimension", "entity").agg(F.min("rank_dimension").alias("rank"))


def dimension_positions(facts: DataFrame, panel: DataFrame) -> DataFrame:
    """Per period, region, dimension and entity name: its position in the dimension's list.

    The rank is the dimension-history rank of the entity carrying the name
    (the smallest id when several share it), else the best dimension rank of
    the name in the facts; ``source`` says which. Names are compared as
    given, a null name being a value of its own.
    """
    keys = ["period", "region", "dimension", "entity"]
    history = dimension_history(dealt_out(facts, "entity_id"), panel)
    first = history.groupBy(*keys).agg(F.min(F.struct("entity_id", "rank_dimension")).alias("__f"))
    first = first.select(*keys, F.col("__f.rank_dimension").alias("__history"))
    out = join_keys(best_dimension_rank(facts), first, keys, "left", ["region", "dimension", "entity"])
    source = F.when(F.col("__history").isNotNull(), F.lit("history")).when(F.col("rank").isNotNull(), F.lit("facts"))
    return out.select(*keys, F.coalesce("__history", "rank").alias("rank"), source.alias("source"))


def indicator_profile(facts: DataFrame) -> DataFrame:
    """Each indicator score beside the stored median, else the plain median, else zero."""
    return with_benchmark(facts, "score_indicator").select(
        "entity_id", "period", "region", "dimension", "indicator", F.coalesce("score_indicator", F.lit(0.0)).alias("score"),
        F.coalesce("__median", F.lit(0.0)).alias("benchmark"), F.coalesce("__kind", F.lit("none")).alias("source"),
    )


def indicator_value_vs_median(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Indicator values over time against the regional median, both scaled for display.

    The stored median is used for a whole series if any of its periods has
    one (gaps stay gaps); otherwise the plain median is used.
    """
    out = with_benchmark(scaled_facts(facts, catalog), "raw_value")
    series = Window.partitionBy("entity_id", "region", "dimension", "indicator")
    any_stored = F.coalesce(F.max(F.col("__kind") == "stored").over(series), F.lit(False))
    shown = ~any_stored | (F.col("__kind") == "stored")
    base, source = F.when(shown, F.col("__median")), F.when(shown, F.col("__kind"))
    scale = F.coalesce(F.col("__mult"), F.lit(1.0))
    return out.select(
        "entity_id", "period", "region", "dimension", "indicator", F.col("display_value").alias("value"),
        (base * scale).alias("benchmark"), source.alias("source"),
    )


def approx_peer_medians(facts: DataFrame, accuracy: int = 10000, collapse_repeats: bool = True) -> DataFrame:
    """Regional indicator medians by ``percentile_approx``, for very large peer groups.

    Same groups, counts and null pattern as the exact medians; each median is
    an actual value whose rank is within 1/accuracy of the middle. The
    sketch has a bounded size per group, however large the group. As for the
    exact medians, ``collapse_repeats=False`` skips the per-entity step on
    input that has one row per entity, period and indicator.
    """
    peer = ["period", "region", "dimension", "indicator"]
    present = facts.where(F.col("score_indicator").isNotNull() | F.col("raw_value").isNotNull())
    if collapse_repeats:
        step1 = present.groupBy(*peer, "entity_id", "entity").agg(F.avg("score_indicator").alias("__s"), F.avg("raw_value").alias("__r"))
    else:
        step1 = present.select(*peer, F.col("score_indicator").alias("__s"), F.col("raw_value").alias("__r"))
    step2 = step1.groupBy(*peer).agg(
        F.when(F.count("__s") >= 2, F.percentile_approx("__s", 0.5, accuracy)).alias("median_score"),
        F.when(F.count("__r") >= 2, F.percentile_approx("__r", 0.5, accuracy)).alias("median_raw"),
        F.count(F.lit(1)).alias("entity_count"),
    )
    return step2.where(F.col("entity_count") > 1)


def approx_group_sizes(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct entity names per period and region by HyperLogLog++ (bounded memory per group)."""
    return panel.groupBy("period", "region").agg(F.approx_count_distinct("entity", rsd).cast("long").alias("entity_count"))


# ---------------------------------------------------------------- indicator lists and matrices

def current_indicators(detail: DataFrame, labels: DataFrame) -> DataFrame:
    """Each entity-period's indicators per dimension, numbered by rank and by label.

    There are few indicators, so their labels are put in order once. Rows
    carry the place in that order instead of the texts until they are numbered.
    """
    keyed = labels.select("indicator", "label", sort_key(F.col("label")).alias("__sort"))
    place = F.row_number().over(Window.orderBy(F.col("__sort").asc_nulls_last(), F.col("indicator")))
    listed = written(keyed.select("indicator", "label", place.alias("__place")), "labels")
    rows = join_keys(detail.where(F.col("indicator").isNotNull()), listed.select("indicator", "__place"), ["indicator"], "left")
    group = Window.partitionBy("entity_id", "period", "dimension")
    by_rank = F.row_number().over(group.orderBy(F.col("rank_tiebroken").asc_nulls_last(), F.col("indicator")))
    by_label = F.row_number().over(group.orderBy(F.col("__place").asc_nulls_last(), F.col("indicator")))
    numbered = rows.select("entity_id", "period", "dimension", "indicator", by_rank.cast("long").alias("by_rank"), by_label.cast("long").alias("by_label"))
    out = join_keys(numbered, listed.select("indicator", "label"), ["indicator"], "left")
    return out.select("entity_id", "period", "dimension", "indicator", "label", "by_rank", "by_label", (F.col("by_label") == 1).alias("is_default"))


def dimension_rank_matrix(panel: DataFrame, summary: DataFrame, facts: DataFrame, k: int = 5) -> DataFrame:
    """Latest k periods of each entity by overall and six dimension ranks, banded.

    Each cell takes the first available source: the panel (overall rank), the
    entity summary's dimension rank, else the best dimension rank of the
    entity's name in the facts. The band uses that period's group size.
    """
    recent = latest_five_periods(panel, k)
    rows = join_keys(summary, recent, ["entity_id", "period"], "inner")
    cards = F.array(
        F.struct(F.lit("overall").alias("card"), F.lit(1).cast("long").alias("card_order"), F.col("rank_region").alias("__rank")),
        *[F.struct(F.lit(d).alias("card"), F.lit(i + 2).cast("long").alias("card_order"), F.col(f"rank_{d}").alias("__rank")) for i, d in enumerate(DIMENSIONS)],
    )
    cells = rows.select("entity_id", "entity", "period", "region", "recency", "group_size", F.inline(cards))
    best = best_dimension_rank(facts).select("period", "region", F.col("dimension").alias("card"), "entity", F.col("rank").alias("__best"))
    cells = join_keys(cells, best, ["period", "region", "card", "entity"], "left", ["region", "entity"])
    rank = F.coalesce("__rank", "__best")
    source = F.when(F.col("__rank").isNotNull(), F.when(F.col("card") == "overall", F.lit("panel")).otherwise(F.lit("summary"))).when(
        F.col("__best").isNotNull(), F.lit("facts")
    )
    return cells.select(
        "entity_id", "period", "region", "recency", "card", "card_order", rank.alias("rank"), "group_size",
        rank_band(rank, F.col("group_size")).alias("band"), source.alias("source"),
    )


def indicator_rank_matrix(panel: DataFrame, detail: DataFrame, labels: DataFrame, k: int = 5) -> DataFrame:
    """For each period of an entity that may be selected, its latest k periods by indicator, with banded tie-broken ranks.

    Every panel period of the entity and region may be selected. Its matrix
    shows the dimension's indicators of that period, or all that the entity
    ever had in the dimension if that period has none. The columns are the
    latest k periods with facts, filled from the indicator detail.

    Rows are dealt out once, by entity. From there on all that a matrix needs
    lies in one task, and its cells are unfolded last.
    """
    series = ["entity_id", "region", "dimension"]
    # The indicators in the order of their labels; there are few, however large the panel.
    spelled = detail.select("indicator").where(F.col("indicator").isNotNull()).distinct()
    keyed = join_keys(spelled, labels.select("indicator", "label", sort_key(F.col("label")).alias("__sort")), ["indicator"], "left")
    place = F.row_number().over(Window.orderBy(F.col("__sort").asc_nulls_last(), F.col("indicator")))
    listed = written(keyed.select("indicator", "label", place.alias("__row")), "indicators")

    cells = join_keys(detail, listed.select("indicator", "__row"), ["indicator"], "left").select(*series, "__row", "period", "rank_tiebroken", "group_size")
    lines = dealt_out(cells, "entity_id").groupBy(*series, "__row").agg(F.collect_list(F.struct("period", "rank_tiebroken", "group_size")).alias("__cells"))
    whole = Window.partitionBy(*series)
    named = F.when(F.col("__row").isNotNull(), F.col("__cells.period"))
    lines = lines.select(
        *series, "__row", "__cells", F.array_distinct(F.flatten(F.collect_list(named).over(whole))).alias("__any"),
        F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("__cells.period").over(whole))), False), 1, k).alias("__recent"),
    ).where(F.col("__row").isNotNull())
    selected = panel.groupBy("entity_id").agg(F.collect_list(F.struct("region", "period")).alias("__selected"))
    own = F.filter("__selected", lambda s: s["region"].eqNullSafe(F.col("region")) & (
        F.array_contains("__cells.period", s["period"]) | ~F.array_contains("__any", s["period"])
    ))
    # Only the latest k periods are shown, so no other cell is carried on.
    shown = F.transform("__recent", lambda p: F.struct(p.alias("period"), F.get(F.filter("__cells", lambda c: c["period"] == p), F.lit(0)).alias("cell")))
    grid = join_keys(lines, selected, ["entity_id"], "inner").select(*series, "__row", shown.alias("__shown"), F.explode(own["period"]).alias("selected_period"))
    row_order = F.dense_rank().over(Window.partitionBy(*series, "selected_period").orderBy("__row"))
    grid = grid.withColumn("row_order", row_order.cast("long")).select(*series, "selected_period", "__row", "row_order", F.posexplode("__shown").alias("__pos", "__at"))
    grid = join_keys(grid, listed, ["__row"], "inner").withColumns({"rank_tiebroken": F.col("__at.cell.rank_tiebroken"), "group_size": F.col("__at.cell.group_size")})
    return grid.select(
        *series, "selected_period", "indicator", "label", "row_order", F.col("__at.period").alias("period"), (F.col("__pos") + 1).cast("long").alias("recency"),
        "rank_tiebroken", "group_size", rank_band(F.col("rank_tiebroken"), F.col("group_size")).alias("band"),
    )


def entity_full_report(summary: DataFrame, scorecard: DataFrame, profile: DataFrame, detail: DataFrame, labels: DataFrame) -> DataFrame:
    """One drill-down report row per entity-period with every section nested.

    Sections are bounded per entity-period (seven cards, six dimensions, one
    entry per indicator, one trend point per period), so collecting
    them per key stays small; all keys are distributed by the aggregations'
    shuffles. The trend is the entity's own series in its region up to this
    period. ``detail`` is the indicator detail scaled for display; its rows are
    dealt out before any text is made of them.
    """
    key = ["entity_id", "period"]
    recent = Window.partitionBy("entity_id", "region").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    point = F.struct("period", "rank_region", "score_final", "group_size", *[F.col(f"rank_{d}") for d in DIMENSIONS])
    trend = summary.select(*key, F.collect_list(point).over(recent).alias("trend"))
    cards = scorecard.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("card_order", "card", "rank", "prev_rank", "movement", "magnitude", rank_text(F.col("rank")).alias("rank_text")))).alias("scorecard")
    )
    prof = profile.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("dimension", "score", "peer_median", num_text(F.col("score"), 2).alias("score_text")))).alias("dimension_profile")
    )
    shown = ["dimension", "indicator", "score_indicator", "rank_tiebroken", "peer_mean_score", "display_value", "is_percent", "is_money"]
    ind = join_keys(dealt_out(detail.select(*key, *shown), *key), written(labels.select("indicator", "label"), "labels"), ["indicator"], "left")
    ind_section = ind.groupBy(*key).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    "dimension", "rank_tiebroken", "indicator", "label", "score_indicator", "peer_mean_score",
                    num_text(F.col("score_indicator"), 2).alias("score_text"),
                    value_text(F.col("display_value"), F.col("is_percent"), F.col("is_money")).alias("value_text"),
                )
            )
        ).alias("indicators")
    )
    head = per_distinct(summary, "size_class", class_label, "class_label").select(
        *key, "entity", "region", region_code(F.col("region")).alias("region_code"), "subregion", "rank_region", "group_size",
        "class_label", num_text(F.col("score_final"), 2).alias("score_final_text"),
        rank_text(F.col("rank_region")).alias("rank_text"),
    )
    out = join_keys(head, trend, key, "left")
    out = join_keys(out, cards, key, "left")
    out = join_keys(out, prof, key, "left")
    return join_keys(out, ind_section, key, "left")
