"""Declared schemas and column vocabulary of the ranking panel.

Every input is read with a fixed schema so that the marts never depend on
what a delivery happened to contain. Outputs have fixed column lists too.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six dimensions of the panel, in their display order.
DIMENSIONS = ("education", "finance", "environment", "health", "safety", "socioeconomic")

# Score columns of the wide panel: one per dimension, then the final score.
DIMENSION_SCORES = tuple(f"score_{d}" for d in DIMENSIONS)
SCORES = DIMENSION_SCORES + ("score_final",)

# Display labels of the seven ranked metrics, in metric order 1-7.
METRIC_LABELS = (
    ("score_education", "Educação"),
    ("score_finance", "Finanças"),
    ("score_environment", "Meio ambiente"),
    ("score_health", "Saúde"),
    ("score_safety", "Segurança"),
    ("score_socioeconomic", "Socioeconômico"),
    ("score_final", "Ranking geral"),
)

L, D, S, TS, B = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType(), T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


KEY_FIELDS = (("entity_id", L), ("entity", S), ("period", L), ("region", S), ("subregion", S))

PANEL = struct(
    *KEY_FIELDS,
    *((c, D) for c in SCORES),
    ("rank_region", L),
    ("loaded_at", TS),
    ("row_no", L),
)

FACTS_RAW = struct(
    *KEY_FIELDS,
    ("dimension", S),
    ("dimension_label", S),
    ("indicator", S),
    ("score_indicator", D),
    ("rank_indicator", D),
    ("score_dimension", D),
    ("rank_dimension", D),
    ("raw_value", D),
    ("scored_value", D),
    ("imputed", S),
    ("loaded_at", TS),
    ("row_no", L),
)

# Current facts: the same columns with ranks typed as integers.
FACTS = struct(*((f.name, L if f.name in ("rank_indicator", "rank_dimension") else f.dataType) for f in FACTS_RAW.fields))

PREDICTIONS = struct(
    *KEY_FIELDS,
    ("score_official", D),
    ("rank_region", L),
    ("population", L),
    ("log_population", D),
    ("score_predicted", D),
    ("lower_bound", D),
    ("upper_bound", D),
    ("diff_official_predicted", D),
    ("size_class", S),
    ("how_far_above", D),
    ("how_far_below", D),
    ("row_no", L),
)

CATALOG = struct(
    ("indicator", S),
    ("indicator_name", S),
    ("label_override", S),
    ("direction", S),
    ("direction_text", S),
    ("unit", S),
    ("multiplier", D),
    ("axis_title", S),
    ("methodology", S),
    ("dimension", S),
    ("row_no", L),
)

WEIGHTS = struct(("dimension", S), ("indicator", S), ("weight", D))

REQUESTS = struct(
    ("request_id", L),
    ("requested_at", TS),
    ("period", L),
    ("region", S),
    ("subregion", S),
    ("entity", S),
    ("dimension", S),
    ("indicator", S),
)

HEADERS = struct(("workbook", S), ("position", L), ("header", S))

# Table name -> declared schema. Every declared column is required.
TABLES = {
    "panel_scores": PANEL,
    "indicator_facts": FACTS_RAW,
    "score_predictions": PREDICTIONS,
    "indicator_catalog": CATALOG,
    "dimension_weights": WEIGHTS,
    "filter_requests": REQUESTS,
    "sheet_headers": HEADERS,
}

# Keys that identify one delivered row version.
PANEL_KEY = ("entity_id", "period")
FACTS_KEY = ("entity_id", "period", "indicator")
VERSION = ("loaded_at", "row_no")
