"""Indicator catalog resolution: slugs, labels, directions, units and text.

The catalog is typed by hand, so indicators are matched to it by slug. Slugs
need Unicode decomposition (a pandas UDF), so they are computed once per
distinct indicator spelling and joined back; the per-row work stays in
native expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.functions.classes import class_label as class_label_text
from peerscope.functions.classes import rank_band as band
from peerscope.functions.formatting import num_text, rank_text, value_text
from peerscope.functions.text import ascii_fold, search_fold, slug, trim_ws
from peerscope.operators.keys import first_per_key, join_keys
from peerscope.session import written

# Direction tokens read as "higher is better" and "lower is better".
HIGHER_TOKENS = ("maior_melhor", "maior_e_melhor", "higher_better", "positive", "positivo", "1", "true", "sim")
LOWER_TOKENS = ("menor_melhor", "menor_e_melhor", "lower_better", "negative", "negativo", "-1", "false", "nao", "não")

# Texts used where the catalog is silent.
DEFAULT_AXIS_TITLE = "Valor do indicador"
DIRECTION_TEXTS = {
    "higher_better": "Valores mais altos indicam melhor desempenho neste indicador.",
    "lower_better": "Valores mais altos indicam pior desempenho neste indicador.",
    "unknown": "Direção interpretativa do indicador não informada.",
}


def non_empty(c):
    return F.when(F.coalesce(c, F.lit("")) != "", c)


def catalog_by_slug(catalog: DataFrame) -> DataFrame:
    """Per slug of the trimmed key, the catalog row with the smallest row_no."""
    keyed = catalog.withColumn("slug", slug(trim_ws(F.col("indicator")))).where(F.col("slug").isNotNull())
    take = ["indicator_name", "label_override", "direction", "direction_text", "unit", "multiplier", "axis_title", "methodology"]
    return first_per_key(keyed, ["slug"], ["row_no"], take)


def indicator_spellings(facts: DataFrame) -> DataFrame:
    """Distinct non-null indicators with their slug (the UDF runs once per spelling)."""
    return facts.select("indicator").where(F.col("indicator").isNotNull()).distinct().withColumn("slug", slug(F.col("indicator")))


def indicator_catalog_rows(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each distinct indicator of ``facts`` with its catalog row (matched by slug), if any."""
    return join_keys(indicator_spellings(facts), catalog_by_slug(catalog), ["slug"], "left")


def indicator_slug_keys(facts_raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Slug of every indicator spelling found in the facts or the catalog."""
    spellings = facts_raw.select("indicator").unionByName(catalog.select("indicator")).where(F.col("indicator").isNotNull()).distinct()
    return spellings.select("indicator", slug(F.col("indicator")).alias("slug"))


def class_label(predictions: DataFrame) -> DataFrame:
    """Display label of each distinct size class (null included)."""
    return predictions.select("size_class").distinct().select("size_class", class_label_text(F.col("size_class")).alias("label"))


def rank_band(history: DataFrame) -> DataFrame:
    """Band of every dimension-history rank within its regional group size."""
    return history.select(
        "entity_id", "period", "region", "dimension", "rank_dimension", "group_size",
        band(F.col("rank_dimension"), F.col("group_size")).alias("band"),
    )


def key_label(c):
    """The key as a label: trimmed, ``_`` as spaces, first character upper-cased, the rest lower."""
    t = F.regexp_replace(trim_ws(c), "_", " ")
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def indicator_label_resolution(facts: DataFrame, catalog: DataFrame, names: DataFrame) -> DataFrame:
    """Display label of every indicator of the facts, and which rule gave it."""
    ind = indicator_spellings(facts)
    named = names.select(F.col("indicator").alias("__key"), non_empty(F.col("indicator_name")).alias("name"))
    ind = ind.join(named, trim_ws(F.col("indicator")) == F.col("__key"), "left").drop("__key")
    ind = ind.withColumn("__name_slug", F.when(F.col("name").isNotNull(), slug(F.col("name"))))
    overrides = catalog_by_slug(catalog).select("slug", non_empty(trim_ws(F.col("label_override"))).alias("override"))
    by_name = overrides.select(F.col("slug").alias("__ns"), F.col("override").alias("__ov_name"))
    by_key = overrides.select(F.col("slug").alias("__ks"), F.col("override").alias("__ov_key"))
    ind = ind.join(by_name, F.col("__name_slug") == F.col("__ns"), "left").join(by_key, F.col("slug") == F.col("__ks"), "left")
    ov_name = F.col("name").isNotNull() & F.col("__ov_name").isNotNull()
    label = (
        F.when(ov_name, F.col("__ov_name"))
        .when(F.col("name").isNotNull(), F.col("name"))
        .when(F.col("__ov_key").isNotNull(), F.col("__ov_key"))
        .otherwise(key_label(F.col("indicator")))
    )
    source = (
        F.when(ov_name, F.lit("override_name"))
        .when(F.col("name").isNotNull(), F.lit("name"))
        .when(F.col("__ov_key").isNotNull(), F.lit("override_key"))
        .otherwise(F.lit("key"))
    )
    return ind.select("indicator", label.alias("label"), source.alias("source"))


def direction_of(token):
    """higher_better, lower_better or null for one token (no slug retry)."""
    return F.when(token.isin(*HIGHER_TOKENS), F.lit("higher_better")).when(token.isin(*LOWER_TOKENS), F.lit("lower_better"))


def direction_column(direction):
    """Resolve a free-text direction: the token, then its slug, else unknown."""
    token = F.lower(trim_ws(direction))
    return F.coalesce(direction_of(token), direction_of(slug(token)), F.lit("unknown"))


def indicator_direction_resolution(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Whether higher or lower values are better, for every indicator of the facts."""
    rows = indicator_catalog_rows(facts, catalog)
    return rows.select("indicator", direction_column(F.col("direction")).alias("direction"))


def scaled_facts(facts: DataFrame, catalog: DataFrame, indicators: DataFrame | None = None) -> DataFrame:
    """Current facts with display scaling: multiplier and percent or money flags.

    The catalog rows are resolved per distinct indicator and joined back on
    the indicator text, so the slug UDF never runs per fact. ``indicators``
    may pass a table with every indicator of the facts that is cheaper to
    read, such as the facts as delivered.
    """
    units = indicator_catalog_rows(facts if indicators is None else indicators, catalog).select(
        "indicator",
        F.col("multiplier").alias("__mult"),
        F.coalesce(trim_ws(F.col("unit")) == "%", F.lit(False)).alias("is_percent"),
        F.coalesce(trim_ws(F.col("unit")) == "R$", F.lit(False)).alias("is_money"),
    )
    # There are few indicators; once written, they are sent to the facts.
    out = join_keys(facts, written(units, "units"), ["indicator"], "left")
    return out.select(
        "*",
        F.when(F.col("__mult").isNotNull(), F.col("raw_value") * F.col("__mult")).otherwise(F.col("raw_value")).alias("display_value"),
    ).withColumn("is_percent", F.coalesce("is_percent", F.lit(False))).withColumn("is_money", F.coalesce("is_money", F.lit(False)))


def unit_scaling(facts: DataFrame, catalog: DataFrame, indicators: DataFrame | None = None) -> DataFrame:
    """Display value and unit flags of every current fact."""
    return scaled_facts(facts, catalog, indicators).select("entity_id", "period", "indicator", "raw_value", "display_value", "is_percent", "is_money")


def report_formatting(facts: DataFrame, catalog: DataFrame, indicators: DataFrame | None = None) -> DataFrame:
    """Score, rank and value of every current fact as local-style report text."""
    s = scaled_facts(facts, catalog, indicators)
    return s.select(
        "entity_id", "period", "indicator",
        num_text(F.col("score_indicator"), 2).alias("score_text"),
        rank_text(F.col("rank_indicator")).alias("rank_text"),
        value_text(F.col("display_value"), F.col("is_percent"), F.col("is_money")).alias("value_text"),
    )


def catalog_annotation(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Methodology, axis title and direction text of every indicator, with defaults."""
    rows = indicator_catalog_rows(facts, catalog)
    direction = direction_column(F.col("direction"))
    default_text = F.when(direction == "higher_better", F.lit(DIRECTION_TEXTS["higher_better"])).when(
        direction == "lower_better", F.lit(DIRECTION_TEXTS["lower_better"])
    ).otherwise(F.lit(DIRECTION_TEXTS["unknown"]))
    return rows.select(
        "indicator",
        "methodology",
        F.coalesce(non_empty(trim_ws(F.col("axis_title"))), F.lit(DEFAULT_AXIS_TITLE)).alias("axis_title"),
        F.coalesce(non_empty(trim_ws(F.col("direction_text"))), default_text).alias("direction_text"),
    )


def name_fold_keys(panel: DataFrame) -> DataFrame:
    """Accent- and case-insensitive search and sort keys of every distinct entity name."""
    names = panel.select("entity").where(F.col("entity").isNotNull()).distinct()
    return names.select(
        "entity", search_fold(F.col("entity")).alias("search_key"), trim_ws(F.lower(ascii_fold(F.col("entity")))).alias("sort_key")
    )
