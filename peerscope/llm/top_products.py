"""Exact top-k search by inner product, over buckets of vectors of similar length.

Vectors are sorted by length and cut into buckets, longest first. For a query
whose k-th best product so far is t, a bucket can only matter if
``t / (length of query * longest length in bucket)`` is at most 1: that is the
cosine a vector in it needs. The higher this local threshold, the more the
coordinates tell: above ``SHARP`` vectors are ruled out by a few coordinates,
below it by their length. What is left is verified with its full product.

Every query first meets the bucket of the longest vectors. The scores it finds
there are its thresholds from then on, and a block of queries is joined only
with the buckets long enough for one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerscope.session import written

BUCKET, QUERY_BLOCK = 2048, 512
SHARP, FOCUS = 0.7, 4
PACKED = "longest double, ids binary, vectors binary"
ASKED = "query_ids binary, queries binary, least binary, needed double"
FOUND = "query_id long, vec_id long, score long"
EXACT = 2.0**53


def quantized(embeddings: DataFrame, scale: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, vector) with each component as the whole number below ``scale`` times it.

    Vectors that are null or have a null or non-finite component are left out,
    and so are rows without an id.
    """
    whole = F.transform(embeddings[vector], lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double"))
    fine = F.forall(embeddings[vector], lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(embeddings[vec_id].isNotNull() & fine).select(embeddings[vec_id].cast("long").alias("vec_id"), whole.alias("vector"))


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of at most ``size`` vectors of similar length, the longest first within a partition."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in batches:
            waiting += zip(*(batch.column(c).to_pylist() for c in ("vec_id", "vector", "length")))
            while len(waiting) >= size:
                yield _bucket(waiting[:size])
                waiting = waiting[size:]
        if waiting:
            yield _bucket(waiting)

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    order = [F.desc("length"), F.asc("vec_id")]
    return vectors.withColumn("length", length).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, PACKED)


def _bucket(rows: list[tuple]) -> pa.RecordBatch:
    ids, vectors, lengths = zip(*rows)
    width = max(map(len, vectors))
    table = np.array([v + [0.0] * (width - len(v)) for v in vectors], np.float64)
    return pa.RecordBatch.from_arrays([pa.array([lengths[0]]), pa.array([np.array(ids, np.int64).tobytes()]), pa.array([table.tobytes()])], ["longest", "ids", "vectors"])


def _unpacked(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(vectors, np.float64).reshape(len(numbers), -1)


class Search:
    """Best products of one block of queries, kept over the buckets it meets."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | None = None):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.sqrt((vectors**2).sum(axis=1))
        self.least = np.full(len(ids), -np.inf) if least is None else least.copy()  # scores below it can't be among the best
        self.best = [np.empty(0, np.int64) for _ in range(3)]  # row of the query, id, score

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        width = max(vectors.shape[1], self.vectors.shape[1])
        queries, vectors = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (self.vectors, vectors))
        lengths = np.sqrt((vectors**2).sum(axis=1))
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(self.least > 0, self.least / (self.lengths * lengths.max()), -1.0)
        by_coordinates = (cosine > SHARP) & (cosine <= 1 + 1e-9)
        by_length = np.flatnonzero(~(cosine > SHARP))
        if len(by_length):
            shortest = np.where(self.least[by_length] > 0, self.least[by_length] / self.lengths[by_length], 0).min()
            near = np.flatnonzero(lengths >= shortest * (1 - 1e-9))
            self._verify(queries, by_length, ids[near], vectors[near])
        if by_coordinates.any():
            unit = vectors / np.maximum(lengths, 1e-300)[:, None]
            for q in np.flatnonzero(by_coordinates):
                near = self._near_in_coordinates(queries[q] / self.lengths[q], cosine[q], unit)
                self._verify(queries, np.array([q]), ids[near], vectors[near])

    @staticmethod
    def _near_in_coordinates(query: np.ndarray, cosine: float, unit: np.ndarray) -> np.ndarray:
        """Vectors whose angle to the query's strongest axes allows the cosine."""
        most = np.arccos(min(1.0, cosine)) + 1e-6
        near = np.arange(len(unit))
        for axis in np.argsort(-np.abs(query))[:FOCUS]:
            angle = np.arccos(np.clip(query[axis], -1, 1))
            low, high = np.cos(min(np.pi, angle + most)), np.cos(max(0.0, angle - most))
            values = unit[near, axis]
            near = near[(values >= low - 1e-9) & (values <= high + 1e-9)]
        return near

    def _verify(self, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        if not len(ids):
            return
        chosen = queries[rows]
        exact = self.lengths[rows].max() * np.sqrt((vectors**2).sum(axis=1).max()) < EXACT
        scores = chosen @ vectors.T if exact else (chosen.astype(np.int64) @ vectors.T.astype(np.int64))
        others = self.ids[rows][:, None] != ids[None]
        if scores.shape[1] > self.k:  # only what can be among the best of this bucket
            top = np.partition(np.where(others, scores, -np.inf), -self.k, axis=1)[:, -self.k]
            others &= scores >= np.maximum(top, self.least[rows])[:, None]
        row, column = np.nonzero(others)
        new = rows[row], ids[column], scores[row, column].astype(np.int64)
        row, other, score = (np.concatenate(pair) for pair in zip(self.best, new))
        order = np.lexsort((other, -score, row))
        row, other, score = row[order], other[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        self.best = [v[place < self.k] for v in (row, other, score)]
        full = place == self.k - 1
        self.least[row[full]] = np.maximum(self.least[row[full]], score[full])

    def needed(self) -> float:
        """The least length of a vector that can still be among the best of any query."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return float(np.where(self.least > 0, self.least / self.lengths, 0.0).min())


def with_thresholds(blocks: DataFrame, buckets: DataFrame, k: int) -> DataFrame:
    """Blocks of queries with the k-th best scores they have in the bucket of the longest vectors, and the length these ask for."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own, asked, ids, rows = (batch.column(c)[row].as_py() for c in ("query_ids", "queries", "ids", "vectors"))
                search = Search(*_unpacked(own, asked), k)
                search.meet(*_unpacked(ids, rows))
                yield pa.RecordBatch.from_pydict({"query_ids": [own], "queries": [asked], "least": [search.least.tobytes()], "needed": [search.needed()]})

    # A single bucket, whose size is fixed.
    longest = buckets.orderBy(F.desc("longest"), "ids").limit(1)
    return blocks.crossJoin(F.broadcast(longest.select("ids", "vectors"))).mapInArrow(ask, ASKED)


def pairs_that_matter(asked: DataFrame, buckets: DataFrame) -> DataFrame:
    """Each block of queries with the buckets that can hold one of its best vectors."""
    return asked.join(buckets, F.col("longest") * (1 + 1e-9) >= F.col("needed")).select("query_ids", "queries", "least", "ids", "vectors")


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors of another id.

    Both tables have vec_id and vector, an array of whole doubles; a shorter
    vector counts as filled up with zeros. Returns query_id, rank from 1,
    vec_id and score; ties go to the smaller vec_id, and a query with fewer
    others has all of them. A repeated query counts once.
    """
    blocks = _packed(queries.dropDuplicates(["vec_id"]), QUERY_BLOCK).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    buckets = written(_packed(vectors, BUCKET), "buckets")
    asked = written(with_thresholds(blocks, buckets, k), "asked")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches: dict[bytes, Search] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                own, questions, least, ids, rows = (batch.column(c)[row].as_py() for c in ("query_ids", "queries", "least", "ids", "vectors"))
                if own not in searches:
                    yield from map(_results, searches.values())
                    searches = {own: Search(*_unpacked(own, questions), k, np.frombuffer(least))}
                searches[own].meet(*_unpacked(ids, rows))
        yield from map(_results, searches.values())

    found = pairs_that_matter(asked, buckets).mapInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _results(search: Search) -> pa.RecordBatch:
    row, other, score = search.best
    return pa.RecordBatch.from_arrays([pa.array(search.ids[row]), pa.array(other), pa.array(score)], ["query_id", "vec_id", "score"])
