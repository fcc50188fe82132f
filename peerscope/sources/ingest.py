"""Ingest: from raw deliveries to the current panel and current facts.

Deliveries arrive as repeated loads. A row version is ordered by
``(loaded_at, row_no)``; the current table keeps the greatest version per
key. Late rows and revisions therefore win or lose by their stamp, never by
arrival order, which is what lets the streaming jobs reach the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscope import schema
from peerscope.functions.text import trim_ws
from peerscope.operators.keys import first_per_key, latest_per_key


def clean_double(c: Column) -> Column:
    """NaN and infinities (bad cells) become null."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def clean_doubles(df: DataFrame) -> DataFrame:
    """Apply ``clean_double`` to every double column."""
    return df.select(*[clean_double(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name) for f in df.schema.fields])


def current_panel(panel: DataFrame, whole_rows: bool = False) -> DataFrame:
    """The current panel: one cleaned row per (entity_id, period).

    The greatest ``(loaded_at, row_no)`` wins; identical repeats count once;
    text and nulls pass through untouched. ``whole_rows`` suits callers that
    keep every column (see ``latest_per_key``).
    """
    return latest_per_key(clean_doubles(panel), schema.PANEL_KEY, schema.VERSION, whole_rows)


def panel_as_of(panel: DataFrame, as_of) -> DataFrame:
    """The current panel as it stood at load time ``as_of`` (inclusive).

    The filter on ``loaded_at`` reaches the Parquet scan, so later loads are
    skipped by row-group statistics.
    """
    return current_panel(panel.where(F.col("loaded_at") <= F.lit(as_of).cast("timestamp")))


def is_fractional(c: Column) -> Column:
    return c.isNotNull() & (c != F.floor(c))


@dataclass(frozen=True)
class FactsIngest:
    """Current facts and the quarantine of keys whose current row has fractional ranks."""

    facts: DataFrame
    quarantine: DataFrame


def choose_fact_versions(facts_raw: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Per (entity_id, period, indicator), the greatest-version row, cleaned."""
    return latest_per_key(clean_doubles(facts_raw), schema.FACTS_KEY, schema.VERSION, whole_rows)


def split_fact_versions(chosen: DataFrame) -> FactsIngest:
    """Split chosen rows, whole or with some columns only, into typed current facts and the quarantine."""
    bad = is_fractional(F.col("rank_indicator")) | is_fractional(F.col("rank_dimension"))
    flagged = chosen.withColumn("__bad", bad)
    facts = flagged.where(~F.col("__bad")).select(
        *[F.col(f.name).cast("long").alias(f.name) if f.name in ("rank_indicator", "rank_dimension") else F.col(f.name) for f in schema.FACTS.fields if f.name in chosen.columns]
    )
    quarantine = flagged.where(F.col("__bad")).select(*chosen.columns)
    return FactsIngest(facts, quarantine)


def current_facts(facts_raw: DataFrame) -> FactsIngest:
    """Current facts with integer ranks, and the quarantine.

    When the current version of a key carries a non-whole rank, the whole key
    is quarantined with that row's values; an older version never stands in.
    Both outputs come from one aggregation of the raw facts.
    """
    return split_fact_versions(choose_fact_versions(facts_raw))


def name_catalog(catalog: DataFrame) -> DataFrame:
    """Indicator name catalog: trimmed keys and names, first row per key.

    Blank keys are dropped, a null name becomes empty text, and keys compare
    exactly after trimming (case and accents matter).
    """
    cleaned = catalog.select(
        trim_ws(F.col("indicator")).alias("indicator"),
        F.coalesce(trim_ws(F.col("indicator_name")), F.lit("")).alias("indicator_name"),
        "row_no",
    ).where(F.coalesce(F.col("indicator"), F.lit("")) != "")
    return first_per_key(cleaned, ["indicator"], ["row_no", "indicator_name"], ["indicator_name"])
