"""Loading the delivered tables once and deriving the current tables lazily."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope import schema
from peerscope.session import run_dir, shuffles_freed
from peerscope.sources.ingest import FactsIngest, choose_fact_versions, current_panel, name_catalog, split_fact_versions
from peerscope.sources.tables import read_table


@dataclass
class Inputs:
    """The delivered tables of one folder and the current tables derived from them.

    ``keep`` names the derived tables ("panel", "facts") that a plan reads
    in several branches. Each of those is computed once and written as a
    Parquet table under the session's shared checkpoint folder, then read
    back: the branches share one computation, keep column pruning and filter
    pushdown, and a lost executor re-reads files instead of recomputing from
    the raw deliveries. Tables read once stay lazy, so their computation is
    fused into the plan that reads them.

    ``fact_columns`` names the columns of the facts that the plan uses; keys,
    versions and ranks come with them, and the rest is never read or written.

    ``loaded_before`` (a UTC time) leaves out what was delivered from then on.
    """

    spark: SparkSession
    tables_dir: str
    keep: frozenset = frozenset()
    loaded_before: str | None = None
    fact_columns: tuple[str, ...] = ()
    _cache: dict = field(default_factory=dict)

    def _keep(self, df: DataFrame, name: str, table: str) -> DataFrame:
        if table not in self.keep:
            return df
        if "__dir" not in self._cache:
            self._cache["__dir"] = run_dir(self.spark, "current")
        path = os.path.join(self._cache["__dir"], name)
        with shuffles_freed(self.spark):
            df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def raw(self, name: str) -> DataFrame:
        key = ("raw", name)
        if key not in self._cache:
            table = read_table(self.spark, self.tables_dir, name)
            if self.loaded_before and "loaded_at" in table.columns:
                table = table.where(F.col("loaded_at") < F.lit(f"{self.loaded_before}+00:00").cast("timestamp"))
            self._cache[key] = table
        return self._cache[key]

    @property
    def panel(self) -> DataFrame:
        """The current panel (one row per entity and period)."""
        if "panel" not in self._cache:
            whole = "panel" in self.keep
            self._cache["panel"] = self._keep(current_panel(self.raw("panel_scores"), whole), "panel", "panel")
        return self._cache["panel"]

    @property
    def facts_ingest(self) -> FactsIngest:
        if "facts" not in self._cache:
            whole = "facts" in self.keep or bool(self.fact_columns)
            delivered = self.raw("indicator_facts")
            if self.fact_columns:
                used = {*schema.FACTS_KEY, *schema.VERSION, "rank_indicator", "rank_dimension", *self.fact_columns}
                delivered = delivered.select(*[c for c in delivered.columns if c in used])
            chosen = self._keep(choose_fact_versions(delivered, whole), "fact_versions", "facts")
            self._cache["facts"] = split_fact_versions(chosen)
        return self._cache["facts"]

    @property
    def facts(self) -> DataFrame:
        """The current facts (one row per entity, period and indicator)."""
        return self.facts_ingest.facts

    @property
    def predictions(self) -> DataFrame:
        return self.raw("score_predictions")

    @property
    def catalog(self) -> DataFrame:
        return self.raw("indicator_catalog")

    @property
    def names(self) -> DataFrame:
        """The indicator name catalog (trimmed key, name)."""
        if "names" not in self._cache:
            self._cache["names"] = name_catalog(self.catalog)
        return self._cache["names"]
