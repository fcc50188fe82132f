"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

A fingerprint has a bit for each bit of the shingles' hashes: 1 if more than
half of the shingles have it set. Two documents link when their fingerprints
differ in at most ``radius`` bits, and groups are the connected components.

Fingerprints that differ in at most ``radius`` bits agree on at least two of
``radius + 2`` equal parts, so only those that share two parts are compared.
Within such a bucket the comparison is bit-sliced: bit planes are stored
vertically, 64 fingerprints a word, and one pass over the planes adds up the
distances of a fingerprint to all others in carry-save counters. Rows whose
counters have all passed the radius are abandoned on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.llm.components import connected_components
from peerscope.session import run_dir

SEED = 42
BITS = 64
CHUNK = 1024
CHECK_EVERY = 8


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text's word shingles, repeats included, as an unsigned 64-bit number.

    Words are what ASCII white space separates, with A-Z lower-cased; a text
    of fewer words is one shingle, one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    spans = map(slice, starts[:n].tolist(), ends[len(words) - n :].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 255):  # 255 ones still fit a byte
        counts += np.unpackbits(hashes[at : at + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint8)
    return int(((2 * counts > n).astype(np.uint64) << np.arange(BITS, dtype=np.uint64)).sum())


def fingerprints(docs: DataFrame, shingle_words: int = 4, text: str = "text") -> DataFrame:
    """``docs`` with the column ``fingerprint`` (long, the same 64 bits)."""

    @F.udf("long", useArrow=True)
    def simhash(value):
        found = fingerprint(value, shingle_words)
        return found - (1 << 64) if found >> 63 else found

    return docs.withColumn("fingerprint", simhash(docs[text]))


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row b holds bit b of every value, 64 values a word (padded with zeros)."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)


def within_radius(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Matrix of which ``left`` and ``right`` fingerprints differ in at most ``radius`` bits.

    Counters of each distance are kept as bit slices that start at
    ``2**width - radius - 1``, so that passing the radius carries out of the
    highest slice, where it stays.
    """
    planes, width = bit_planes(right), (radius + 1).bit_length()
    start = (1 << width) - radius - 1
    rows = np.arange(len(left))
    found = np.zeros((len(left), planes.shape[1]), np.uint64)
    slices = [np.full(found.shape, np.uint64(0xFFFFFFFFFFFFFFFF if start >> k & 1 else 0)) for k in range(width)]
    beyond = np.zeros_like(found)
    for b in range(BITS):
        flip = np.uint64(0) - (left[rows] >> np.uint64(b) & np.uint64(1))
        carry = planes[b] ^ flip[:, None]
        for counter in slices:
            counter ^= carry
            carry &= ~counter
        beyond |= carry
        if b % CHECK_EVERY == CHECK_EVERY - 1:
            alive = (beyond != np.uint64(0xFFFFFFFFFFFFFFFF)).any(axis=1)
            if not alive.all():
                rows, beyond, slices = rows[alive], beyond[alive], [s[alive] for s in slices]
                if not len(rows):
                    break
    found[rows] = ~beyond
    return np.unpackbits(found.view(np.uint8), axis=1, bitorder="little")[:, : len(right)].astype(bool)


def spanning_links(left: np.ndarray, right: np.ndarray, near: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what ``near`` connects, at most one for each fingerprint."""
    links, waiting = [], np.ones(len(right), bool)
    todo = near.any(axis=1)
    for first in np.flatnonzero(todo):
        if not todo[first]:
            continue
        todo[first] = False
        reached = np.zeros(len(left), bool)
        reached[first] = True
        while reached.any():
            columns = near[reached].any(axis=0) & waiting
            waiting &= ~columns
            links += zip(repeat(int(left[first])), right[columns].tolist())
            reached = near[:, columns].any(axis=1) & todo if columns.any() else np.zeros(len(left), bool)
            todo &= ~reached
            links += zip(repeat(int(left[first])), left[reached].tolist())
    return links


def near_links(distinct: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` has one row per fingerprint. A bucket of more than ``CHUNK``
    fingerprints is cut into chunks and every two chunks meet in a group of
    their own, so that no group outgrows a task however many fingerprints
    agree on two parts.
    """
    edges = np.linspace(0, BITS, radius + 3).astype(int).tolist()
    parts = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(parts, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared")) for k, m in enumerate(signed)]))
    rows = distinct.select("fingerprint", keys.alias("k")).select("fingerprint", "k.mask", "k.shared")
    sizes = rows.groupBy("mask", "shared").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / CHUNK)
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), chunks)
    crowded = rows.join(sizes, ["mask", "shared"]).select("fingerprint", "mask", "shared", own.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
    pairs = crowded.select("mask", "shared", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = batch.to_pandas()
            rows = rows if kept is None else pd.concat([kept, rows])
            # The last group may go on in the next batch.
            last = (rows[GROUP] == rows[GROUP].iloc[-1]).all(axis=1)
            kept = rows[last]
            yield from _links_of_groups(rows[~last], radius)
        if kept is not None:
            yield from _links_of_groups(kept, radius)

    # Groups are small and many, so a task takes a sorted run of them at once.
    dealt = pairs.repartition(*GROUP).sortWithinPartitions(*GROUP)
    return dealt.mapInArrow(compare, "a long, b long").distinct()


GROUP = ["mask", "shared", "i", "j"]


def _links_of_groups(rows: pd.DataFrame, radius: int) -> Iterator[pa.RecordBatch]:
    if not len(rows):
        return
    new = np.flatnonzero((rows[GROUP].to_numpy()[1:] != rows[GROUP].to_numpy()[:-1]).any(axis=1)) + 1
    starts, ends = np.concatenate(([0], new)), np.concatenate((new, [len(rows)]))
    values, own, i, j = (rows[c].to_numpy() for c in ("fingerprint", "own", "i", "j"))
    values = values.view(np.uint64)
    links = []
    pairs = starts[(ends - starts) == 2]  # most groups are pairs: one vector operation for all of them
    if len(pairs):
        a, b = values[pairs], values[pairs + 1]
        close = (np.bitwise_count(a ^ b) <= radius) & ((i == j)[pairs] | (own[pairs] != own[pairs + 1]))
        links += zip(a[close].tolist(), b[close].tolist())
    for at, to in zip(starts, ends):
        if to - at < 3:
            continue
        group, side = values[at:to], own[at:to] == i[at]
        left, right = (group, group) if i[at] == j[at] else (group[side], group[~side])
        if len(left) and len(right):
            links += spanning_links(left, right, within_radius(left, right, radius))
    found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    found = found[found[:, 0] != found[:, 1]]
    if len(found):
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def _components(found: DataFrame, radius: int, first: F.Column) -> DataFrame:
    """Per distinct fingerprint of ``found``: its component, and ``first`` aggregated over its rows."""
    distinct = found.groupBy("fingerprint").agg(first.alias("first"))
    linked = connected_components(near_links(distinct.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    return distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id reachable over links, the
    document's own included. Null and empty texts have fingerprint zero and
    link like any other. Rows without an id get a component like others but
    never name one: it is null only if no document in it has an id.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "simhash")
    fingerprints(docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text")), shingle_words).select("doc_id", "fingerprint").write.parquet(f"{folder}/fingerprints")
    found = spark.read.schema("doc_id long, fingerprint long").parquet(f"{folder}/fingerprints")
    groups = _components(found, radius, F.min("doc_id"))
    firsts = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = groups.join(firsts, "component").select("fingerprint", "component_id")
    return found.join(labels, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that remain when one row of each group stays: that with the smallest id, of these the smallest text hash.

    A row without an id stays only where no row of its group has one.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "simhash")
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("text_hash"))
    fingerprints(rows, shingle_words).drop("text").write.parquet(f"{folder}/fingerprints")
    found = spark.read.schema("doc_id long, text_hash long, fingerprint long").parquet(f"{folder}/fingerprints")
    groups = _components(found, radius, F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")))
    stay = groups.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.doc_id").alias("__id"), F.col("first.text_hash").alias("__hash"))
    same = docs[doc_id].cast("long").eqNullSafe(stay["__id"]) & (F.xxhash64(docs[text]) == stay["__hash"])
    return docs.join(stay, same, "left_semi").dropDuplicates([doc_id, text])
