"""Groups of documents whose sets of word shingles overlap, by a similarity join.

Two sets link when their intersection is at least a given share of their
union. Shingles that no other document has lower the share that can be
reached, so a first count of a quarter of all shingles, chosen by hash,
rules out most documents. The sets of the others are ordered by how many of them
hold a shingle, the rarest first. Linked sets then share a shingle among their
first ones (the prefix), so only documents that meet at such a shingle are
compared, and only if their lengths, the shingle's positions and the sizes of
16 parts of both sets allow the overlap. What remains is verified on the whole sets, once a pair.

A thousand near copies would make half a million pairs. Groups are all that is
asked for, so documents that meet at a shingle are first compared with the few
that have the least of their own, which are likely to be the originals.
Afterwards only those still in different groups are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerscope.llm.components import connected_components
from peerscope.llm.substring_dedup import run_hashes
from peerscope.session import run_dir

SAMPLED = 1 << 62
ORIGINALS = 4
PART_BITS = 4
SETS = "row long, doc_id long, n long, digest long, shingles array<long>, parts array<int>"


def shingle_set(text: str | None, words: int = 4) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; with fewer words, of all its words as one shingle.

    Words are what ASCII white space separates, with A-Z lower-cased.
    """
    found = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    # The number of words keeps a short text apart from a shingle of a longer one.
    return np.unique(run_hashes(hashes, words) if len(found) >= words else run_hashes(hashes, len(found)) + np.uint64(len(found))) if found else hashes


def shingle_sets(docs: DataFrame, words: int, below: int = 1 << 64) -> DataFrame:
    """Per row of ``docs`` (row, doc_id, text): size and digest of its set, its shingles with a hash under ``below``, and the sizes of 16 parts of the set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), words) for text in batch.column("text")]
            kept = [s if below == 1 << 64 else s[: np.searchsorted(s, np.uint64(below))] for s in found]
            parts = [np.bincount((s >> np.uint64(64 - PART_BITS)).astype(np.int64), minlength=1 << PART_BITS) for s in found]
            digests = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in found], np.uint64).view(np.int64)
            shingles = pa.ListArray.from_arrays(np.cumsum([0, *map(len, kept)]).astype(np.int32), pa.array(np.concatenate([np.empty(0, np.uint64), *kept]).view(np.int64)))
            sizes = pa.ListArray.from_arrays((np.arange(len(found) + 1) << PART_BITS).astype(np.int32), pa.array(np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(map(len, found), pa.int64()), pa.array(digests), shingles, sizes], ["row", "doc_id", "n", "digest", "shingles", "parts"])

    return docs.mapInArrow(sets, SETS)


def may_link(sets: DataFrame, percent: int) -> DataFrame:
    """One row (first) for each distinct set of ``sets`` that can have a partner, judged by the sampled shingles that are in no other set."""
    held = sets.select("digest", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("digest").alias("digest"), F.max("digest").alias("other"))
    own = held.where("digest = other").groupBy("digest").agg(F.count("*").alias("own"))
    distinct = sets.where("n > 0").groupBy("digest").agg(F.min("n").alias("n"), F.min("row").alias("row"))
    return distinct.join(own, "digest", "left").where(100 * (F.col("n") - F.coalesce("own", F.lit(0))) >= percent * F.col("n")).select("row")


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The shared shingles among each set's first ones, the rarest first: shingle, digest, n, place (from 0), own and parts.

    ``own`` counts the shingles that no other of the ``sets`` has; they take the first places.
    """
    rows = sets.select("digest", "n", F.explode("shingles").alias("shingle"))
    held = rows.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    # A window holds the shingles of one document.
    rows = rows.join(held, "shingle").withColumn("own", F.col("n") - F.count("*").over(Window.partitionBy("digest")))
    place = F.col("own") + F.row_number().over(Window.partitionBy("digest").orderBy("sets", "shingle")) - 1
    rows = rows.withColumn("place", place).where(100 * (F.col("n") - F.col("place")) >= percent * F.col("n"))
    return rows.join(sets.select("digest", "parts"), "digest").select("shingle", "digest", "n", "place", "own", "parts")


def allowed_pairs(members: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different groups that meet at a shingle, as far as length, position and parts allow a link."""
    a, b = members.alias("a"), others.alias("b")
    both = F.col("a.n") + F.col("b.n")

    def enough(overlap: F.Column) -> F.Column:
        return (100 + percent) * overlap >= percent * both

    by_length = enough(F.least("a.n", "b.n"))
    by_place = enough(F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place")))
    apart = F.aggregate(F.zip_with("a.parts", "b.parts", lambda x, y: F.abs(x - y)), F.lit(0), lambda total, x: total + x)
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & by_length & by_place)
    met = met.where(enough((both - apart) / 2))
    return met.select(F.least("a.digest", "b.digest").alias("a"), F.greatest("a.digest", "b.digest").alias("b")).distinct()


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets overlap enough."""
    left = sets.select(F.col("digest").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("digest").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return pairs.join(left, "a").join(right, "b").where((100 + percent) * shared >= percent * (F.size("left") + F.size("right"))).select("a", "b")


def link_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Group (node, component) of each distinct set that links with another."""
    spark, folder = sets.sparkSession, run_dir(sets.sparkSession, "shingle_links")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    members = written(prefixes(sets, percent), "members")
    links = tested = spark.createDataFrame([], "a long, b long")
    groups, before = spark.createDataFrame([], "node long, component long"), None
    for step in itertools.count():
        rows = members.join(groups.withColumnRenamed("node", "digest"), "digest", "left").withColumn("component", F.coalesce("component", "digest"))
        # Where few met, each has been compared with all others.
        sizes = rows.groupBy("shingle", "component").agg(F.count("*").alias("size")).groupBy("shingle").agg(F.sum("size").alias("size"), F.count("*").alias("groups"), F.max_by("component", "size").alias("largest"))
        unsettled = sizes.where((F.col("groups") > 1) & (F.col("size") > ORIGINALS * step + (1 if step else 0))).select("shingle", "largest")
        rows = written(rows.join(unsettled, "shingle"), f"rows{step}")
        outside = rows.where("component != largest")
        left = outside.count()
        if not left:
            return groups
        final = before is not None and 2 * left > before
        if final:
            others = outside
        else:
            place = F.row_number().over(Window.partitionBy("shingle").orderBy("own", "digest"))
            others = rows.withColumn("nearest", place).where(F.col("nearest") <= ORIGINALS * (step + 1)).where(F.col("nearest") > ORIGINALS * step).drop("nearest")
        pairs = written(allowed_pairs(rows, written(others, f"others{step}"), percent).join(tested, ["a", "b"], "left_anti"), f"pairs{step}")
        links = links.union(written(verified(pairs, sets, percent), f"links{step}"))
        groups, tested, before = connected_components(links), tested.union(pairs), left
        if final:
            return groups


def shingle_groups(docs: DataFrame, words: int = 4, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id.

    Documents link when 100 * intersection >= ``percent`` * union of their
    sets of distinct shingles of ``words`` words. ``component_id`` is the
    smallest doc_id reachable over links, the document's own included. Null
    and empty texts have no shingles and link with nothing. Rows without an id
    are grouped like others but never name a group.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "shingle_sets")
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    shingle_sets(rows, words, SAMPLED).drop("parts").write.parquet(f"{folder}/sampled")
    found = spark.read.parquet(f"{folder}/sampled")
    chosen = rows.join(may_link(found, percent), "row", "left_semi").dropDuplicates(["row"])
    shingle_sets(chosen, words).drop("row", "doc_id").write.parquet(f"{folder}/sets")
    groups = link_groups(spark.read.parquet(f"{folder}/sets"), percent)
    filled = found.where("n > 0").select("doc_id", "n", "digest")
    sets = filled.groupBy("digest").agg(F.min("doc_id").alias("first")).join(groups.withColumnRenamed("node", "digest"), "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    firsts = sets.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = filled.join(sets.join(firsts, "component").select("digest", "component_id"), "digest")
    empty = found.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return labelled.select("doc_id", "n", "component_id").union(empty).withColumnRenamed("n", "n_shingles")
