"""Removal of repeated passages by hashes of all runs of ``length`` words.

The corpus is cut into blocks. The phrases of each, all runs of ``length``
words, are hashed and matched with those of all other blocks. A factor is a
passage whose phrases all begin earlier in the corpus too, at one place or at
several; the words inside factors are removed.

Blocks never meet pairwise. Equal phrases meet by hash, in two rounds. Each
phrase has an anchor, the smallest hash of its short word groups, which equal
phrases share. The first round finds the anchors that two blocks have; only
phrases with such an anchor are sent in the second. A block sends each hash
once, so a passage that a third of all documents hold weighs one row per block.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANCHOR_WORDS = 4
BLOCKS_PER_PARTITION = 2
SENT = "shard int, block int, hashes binary, first binary"
ANSWER = "block int, shard int, found binary"
RESULT = "doc_id long, n_words long, n_removed long, text string"
MIX = np.uint64(0x9E3779B97F4A7C15)


def _join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of what follows each other, from the hashes of both parts."""
    mixed = (left ^ left >> np.uint64(32)) * MIX + right
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, by doubling."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    done, size, result = words, 1, None
    covered = 0
    while True:
        if length & size:
            result = done if result is None else _join_hashes(result[: len(done) - covered], done[covered:])
            covered += size
        if covered == length:
            return result[: len(words) - length + 1]
        done, size = _join_hashes(done[:-size], done[size:]), 2 * size


def running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values, size = np.minimum(values[:-step], values[step:]), size + step
    return values


class Block:
    """Documents of one reference block with the hashes of their phrases, in order of id and place."""

    def __init__(self, table: pa.Table, length: int):
        table = table.sort_by("doc_id")
        self.ids, self.length = table.column("doc_id"), length
        self.texts = table.column("text")
        self.n_words, phrases, anchors = [], [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for text in self.texts:
            words = (text.as_py() or "").encode().split()
            self.n_words.append(len(words))
            if len(words) >= length:
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
                phrases.append(run_hashes(hashes, length))
                anchors.append(running_minimum(run_hashes(hashes, ANCHOR_WORDS), length - ANCHOR_WORDS + 1))
        self.phrases, self.anchors = np.concatenate(phrases), np.concatenate(anchors)

    def distinct(self, shared_anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct phrases that have one of the anchors, sorted, and the first place of each."""
        sent = np.flatnonzero(np.isin(self.anchors, shared_anchors))
        hashes, first = np.unique(self.phrases[sent], return_index=True)
        return hashes, sent[first]

    def document_of(self, places: np.ndarray) -> np.ndarray:
        """Id of the document that each phrase is in; without an id, the largest there is."""
        ids = np.array([2**63 - 1 if i is None else i for i in self.ids.to_pylist()], np.int64)
        return np.repeat(ids, np.maximum(0, np.array(self.n_words, np.int64) - self.length + 1))[places]

    def without_factors(self, earlier: np.ndarray) -> pa.Table:
        """The documents without the words in factors, given which phrases begin earlier."""
        removed, texts, at = [], [], 0
        for text, n in zip(self.texts, self.n_words):
            words, phrases = (text.as_py() or "").encode().split(), max(0, n - self.length + 1)
            inside = in_factors(earlier[at : at + phrases], self.length) if phrases else np.zeros(n, bool)
            at += phrases
            removed.append(int(inside.sum()))
            texts.append(b" ".join(compress(words, ~inside)).decode())
        return pa.table([self.ids, pa.array(self.n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def _send(block: int, hashes: np.ndarray, first: np.ndarray | None, shards: int) -> pa.Table:
    """The sorted hashes, cut into equal ranges of hash values."""
    edges = np.array([(s << 64) // shards for s in range(shards)], np.uint64)
    cuts = [*np.searchsorted(hashes, edges).tolist(), len(hashes)]
    filled = [s for s in range(shards) if cuts[s] < cuts[s + 1]]

    def parts(values: np.ndarray | None) -> pa.Array:
        return pa.array([None if values is None else values[cuts[s] : cuts[s + 1]].tobytes() for s in filled], pa.binary())

    return pa.table([pa.array(filled, pa.int32()), pa.array([block] * len(filled), pa.int32()), parts(hashes), parts(first)], ["shard", "block", "hashes", "first"])


def _meet(table: pa.Table) -> pa.Table:
    """For each hash of each block: is it in another block (no ``first`` sent), or in an earlier document of one?"""
    hashes = [np.frombuffer(h, np.uint64) for h in table.column("hashes").to_pylist()]
    sizes, merged = [len(h) for h in hashes], np.concatenate(hashes)
    blocks = np.repeat(table.column("block").to_numpy(), sizes)
    if table.column("first").null_count:
        order = np.argsort(merged, kind="stable")
    else:
        order = np.lexsort((blocks, np.concatenate([np.frombuffer(f, np.int64) for f in table.column("first").to_pylist()]), merged))
    again = np.concatenate(([False], merged[order][1:] == merged[order][:-1]))
    if table.column("first").null_count:
        again |= np.concatenate((again[1:], [False]))
    found = np.empty(len(merged), bool)
    found[order] = again
    bits = [np.packbits(f).tobytes() for f in np.split(found, np.cumsum(sizes)[:-1])]
    return pa.table([table.column("block"), table.column("shard"), pa.array(bits, pa.binary())], ["block", "shard", "found"])


def _answers(table: pa.Table, hashes: np.ndarray, shards: int) -> np.ndarray:
    """Which of the sorted hashes were found, from the answers of all shards."""
    edges = np.array([(s << 64) // shards for s in range(shards)], np.uint64)
    sizes = np.diff([*np.searchsorted(hashes, edges), len(hashes)])
    parts = table.sort_by("shard").to_pydict()
    found = [np.unpackbits(np.frombuffer(bits, np.uint8), count=int(sizes[s])) for s, bits in zip(parts["shard"], parts["found"])]
    return np.concatenate([np.empty(0, np.uint8), *found]).astype(bool)


def in_factors(earlier: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in a factor, given which of a document's phrases begin earlier."""
    change = np.zeros(len(earlier) + length, np.int64)
    change[: len(earlier)] += earlier
    change[length:] -= earlier
    return np.cumsum(change)[:-1] > 0


def drop_repeated_passages(docs: DataFrame, length: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the passages of ``length`` words or more that begin earlier in the corpus.

    Earlier is a smaller doc_id, or the same document further up. Returns per
    row of ``docs``: doc_id, n_words, n_removed and ``text``, the words kept,
    joined by single spaces. Windows are judged on the input, not on what is
    left. A null text has no words. Rows without an id count as last, those
    of equal id follow each other in no fixed order.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.xxhash64(docs[doc_id], F.when(docs[doc_id].isNull(), docs[text]))
    rows = docs.select(F.pmod(key, F.lit(shards * BLOCKS_PER_PARTITION)).cast("int").alias("block"), docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    blocks = rows.groupBy("block")

    def send_anchors(table: pa.Table) -> pa.Table:
        return _send(table.column("block")[0].as_py(), np.unique(Block(table, length).anchors), None, shards)

    def sent_phrases(block: Block, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        anchors = np.unique(block.anchors)
        return block.distinct(anchors[_answers(answers, anchors, shards)])

    def send_phrases(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({c: [] for c in ("shard", "block", "hashes", "first")})
        block = Block(table, length)
        hashes, places = sent_phrases(block, answers)
        return _send(table.column("block")[0].as_py(), hashes, block.document_of(places), shards)

    def parse(table: pa.Table, answers: pa.Table) -> pa.Table:
        block, second = Block(table, length), pa.compute.equal(answers.column("round"), 2)
        hashes, _ = sent_phrases(block, answers.filter(pa.compute.invert(second)))
        known = hashes[_answers(answers.filter(second), hashes, shards)]
        earlier = np.isin(block.phrases, known)
        again = np.ones(len(earlier), bool)
        again[np.unique(block.phrases, return_index=True)[1]] = False
        return block.without_factors(earlier | again)

    first = blocks.applyInArrow(send_anchors, SENT).groupBy("shard").applyInArrow(_meet, ANSWER)
    second = blocks.cogroup(first.groupBy("block")).applyInArrow(send_phrases, SENT).groupBy("shard").applyInArrow(_meet, ANSWER)
    answers = first.withColumn("round", F.lit(1)).union(second.withColumn("round", F.lit(2)))
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(parse, RESULT)
