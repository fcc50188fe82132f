"""Tables published together, as releases that readers see whole or not at all.

A store is a folder. Each table lies in slices, one folder for each period,
that are never changed once written. A release is a small file naming the
slices of every table. It is put in place last, by one rename, and readers
open tables through the newest release. So a run that breaks off leaves
them on the release before, a new release can share the slices that
did not change, and going back to an earlier one writes no table.
Rows of a slice are sorted by region, so that files and row groups of other regions are skipped.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscope.session import shuffles_freed

SLICE = "__slice"
NO_PERIOD = "none"


class ReleaseConflict(RuntimeError):
    """Another run published a release in the meantime."""


@dataclass(frozen=True)
class Release:
    """Entry ``number`` of a store's log: the tables of ``version``, with notes for the next run; ``last_version`` is the highest given so far."""

    number: int = 0
    version: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    last_version: int = 0


def _entries(spark: SparkSession, store: str) -> list[str]:
    """Files of the log, oldest first."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(store, "releases"))
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [str(f.getPath()) for f in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(f for f in found if f.endswith(".json"))


def _read(spark: SparkSession, files: list[str]) -> list[Release]:
    return sorted((Release(**json.loads(r.value)) for r in spark.read.text(files).collect()), key=lambda r: r.number) if files else []


def current_release(spark: SparkSession, store: str) -> Release | None:
    """The release that readers see, or None before the first. Only the newest entry of the log is read."""
    return next(iter(_read(spark, _entries(spark, store)[-1:])), None)


def open_table(spark: SparkSession, store: str, name: str, periods: Iterable[int | None] | None = None, release: Release | None = None) -> DataFrame:
    """A table of the current (or given) release by name; with ``periods``, only their slices are read."""
    release = release or current_release(spark, store)
    if release is None or name not in release.tables:
        raise LookupError(f"no table {name} has been published in {store}")
    return open_together(spark, store, [name], periods, release)


def open_together(spark: SparkSession, store: str, names: list[str], periods: Iterable[int | None] | None, release: Release) -> DataFrame:
    """The rows of several tables of a release that have the same columns, read in one scan."""
    declared = T.StructType.fromJson(release.tables[names[0]]["schema"])
    wanted = None if periods is None else set(map(_label, periods))
    paths = [os.path.join(store, path) for name in names for p, path in release.tables[name]["slices"].items() if wanted is None or p in wanted]
    return spark.read.schema(declared).parquet(*sorted(paths)) if paths else spark.createDataFrame([], declared)


def _label(period: int | None) -> str:
    return NO_PERIOD if period is None else str(period)


def held_periods(table: dict) -> set[int | None]:
    """The periods that a table of a release has rows of."""
    return {None if p == NO_PERIOD else int(p) for p in table["slices"]}


class Draft:
    """A release in the making. It begins with the tables of the current one and is seen by no reader before ``publish``."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self.store = spark, store
        self.base = current_release(spark, store) or Release()
        self.tables, self.notes = dict(self.base.tables), dict(self.base.notes)

    def write(self, name: str, df: DataFrame, periods: Iterable[int | None] | None = None, by_period: bool = False) -> None:
        """Write ``df`` as the table's slices of ``periods``, or as the whole table; other slices stay as they are.

        ``by_period`` says that each task of ``df`` has a range of the periods, so that no row need be moved again.
        """
        folder = os.path.join("tables", name, uuid.uuid4().hex[:12])
        order = [c for c in ("region", "entity_id") if c in df.columns]
        rows = df.withColumn(SLICE, F.coalesce(F.col("period").cast("string"), F.lit(NO_PERIOD)))
        # Rebalancing splits large periods and joins small ones, so that files are of an even size.
        rows = rows if by_period else rows.hint("rebalance", SLICE)
        with shuffles_freed(df.sparkSession):
            rows.sortWithinPartitions(SLICE, *order).write.option("compression", "zstd").partitionBy(SLICE).parquet(os.path.join(self.store, folder))
        written = self.spark.read.schema(f"{SLICE} string").parquet(os.path.join(self.store, folder)).select(SLICE).distinct().collect()
        kept = {} if periods is None else {p: path for p, path in self.tables.get(name, {"slices": {}})["slices"].items() if p not in set(map(_label, periods))}
        self.tables[name] = {"schema": df.schema.jsonValue(), "slices": kept | {r[0]: f"{folder}/{SLICE}={r[0]}" for r in written}}

    def open(self, name: str, periods: Iterable[int | None] | None = None) -> DataFrame:
        """A table as the draft has it."""
        return open_table(self.spark, self.store, name, periods, Release(tables=self.tables))

    def periods(self, name: str) -> set[int | None]:
        """The periods that a table has rows of."""
        return held_periods(self.tables[name])

    def leave_out(self, name: str, periods: Iterable[int | None]) -> None:
        """Take the slices of ``periods`` out of a table, and the table out of the draft when none is left. Their files stay for earlier releases."""
        gone = set(map(_label, periods))
        kept = {p: path for p, path in self.tables[name]["slices"].items() if p not in gone}
        if kept:
            self.tables[name] = self.tables[name] | {"slices": kept}
        else:
            del self.tables[name]

    def publish(self) -> Release:
        """Let readers see all tables of the draft at once."""
        version = self.base.last_version + 1
        return _append(self.spark, self.store, Release(self.base.number + 1, version, self.tables, self.notes, version))


def take_back(spark: SparkSession, store: str, version: int) -> Release:
    """Make an earlier version current again. Its tables are still there, so none is written."""
    log = _read(spark, _entries(spark, store))
    earlier = next((r for r in log if r.version == version), None)
    if earlier is None:
        raise LookupError(f"{store} has no version {version}")
    return _append(spark, store, Release(log[-1].number + 1, version, earlier.tables, earlier.notes, log[-1].last_version))


def _append(spark: SparkSession, store: str, release: Release) -> Release:
    """Write the release beside its place, then rename it; a release of that number that is there already is a conflict."""
    java = spark.sparkContext._jvm.org.apache.hadoop.fs
    place = java.Path(os.path.join(store, "releases", f"{release.number:08d}.json"))
    draft = java.Path(os.path.join(store, "releases", f"_{uuid.uuid4().hex}"))
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(draft, False)
    out.write(bytearray(json.dumps(release.__dict__).encode()))
    out.close()
    if files.exists(place) or not files.rename(draft, place):
        files.delete(draft, False)
        raise ReleaseConflict(f"release {release.number} of {store} exists already")
    return release
