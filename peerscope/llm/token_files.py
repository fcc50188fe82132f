"""Token-id files: one zstandard frame a document and a seek table at the end.

A file is a row of independent frames, each the ids of one document, and ends
with the seek table of zstandard's seekable format: a skippable frame that has
every frame's compressed size, size and checksum (the low 32 bits of XXH64).
Any zstandard tool can unpack the whole file; ``read_tokens`` unpacks only the
frames it is asked for and checks each.

``write_tokens`` sorts the documents by id over the files. Its index names the
file and frame of each document. A file written by a task that failed is not
in the index, so a rerun of the task needs no clean-up to be right.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from peerscope.llm.bpe import byte_symbols
from peerscope.llm.units import UnitCache, pack

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
INDEX = "doc_id long, file string, frame long"
TOKENS = "doc_id long, file string, first long, tokens binary"
OUT_BATCH = 32 << 20


class LibraryEncoder:
    """The ``tokenizers`` library behind a cache of units, for byte-level BPE files; gives the library's own ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.symbols = {b: s for s, b in byte_symbols().items()}
        self.stops = {s: pack(self.tokenizer.encode(s, add_special_tokens=False).ids) for s in ".,;:!?"}
        self.units = UnitCache(self._unit)

    def _unit(self, unit: str) -> bytes:
        word = unit[1:] if unit[0] == " " else ""
        if word[-1:] in self.stops and word[:-1].isalpha():  # two pieces, the first often known
            return self.units[word[:-1]] + self.stops[word[-1]]
        if word.isalpha():  # one piece, which the library's model can take directly
            return pack([t.id for t in self.tokenizer.model.tokenize(unit.encode().decode("latin-1").translate(self.symbols))])
        return pack(self.tokenizer.encode(unit, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        if any(t in text for t in self.added):
            return pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return self.units.encode(text)


@lru_cache(maxsize=2)
def _library_encoder(path: str) -> LibraryEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return LibraryEncoder(path)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that Spark uses, and the path in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class FrameWriter:
    """Writes frames to a stream; ``close`` adds the seek table."""

    def __init__(self, stream):
        self.stream, self.entries = stream, []
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, content: bytes) -> int:
        frame = self.packer.compress(content)
        self.stream.write(frame)
        self.entries.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        return len(self.entries) - 1

    def close(self) -> None:
        table = np.array(self.entries, "<u4").tobytes()
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + 9) + table + struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC))
        self.stream.close()


class FrameReader:
    """Reads the seek table, then any frame by its number."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("not a file with a seek table and checksums")
        source.seek(size - 9 - 12 * count)
        self.table = np.frombuffer(source.read(12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.at = np.concatenate(([0], np.cumsum(self.table[:, 0])))
        self.first = np.concatenate(([0], np.cumsum(self.table[:, 1])))
        self.unpacker = zstandard.ZstdDecompressor()

    def read(self, frame: int) -> bytes:
        self.source.seek(int(self.at[frame]))
        content = self.unpacker.decompress(self.source.read(int(self.table[frame, 0])), max_output_size=max(1, int(self.table[frame, 1])))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.table[frame, 2]:
            raise ValueError(f"frame {frame} is damaged")
        return content


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and write the ids under ``folder``; return the index, one row per document.

    Documents stand in ascending order of id through the files in order of
    name, those of equal id in order of text. ``end_id`` follows each document
    unless it is None. A null text counts as empty; a null id comes first. An
    empty table writes no file. The index is read from ``folder``, where it
    lies beside the files.
    """
    spark, run = docs.sparkSession, uuid.uuid4().hex[:12]
    root, end = f"{folder}/tokens", b"" if end_id is None else pack([end_id])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, writer = TaskContext.get(), None
        name = f"{context.partitionId():06d}-{run}-{context.taskAttemptId()}.zst"
        for batch in batches:
            if writer is None and batch.num_rows:
                store, path = open_folder(root)
                store.create_dir(path, recursive=True)
                writer = FrameWriter(store.open_output_stream(f"{path}/{name}", compression=None))
            encode = _library_encoder(tokenizer).encode
            frames = [writer.add(encode(t.as_py() or "") + end) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([name] * len(frames), pa.string()), pa.array(frames, pa.int64())], ["doc_id", "file", "frame"])
        if writer is not None:
            writer.close()

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str, index: DataFrame | None = None) -> DataFrame:
    """Ids of the documents in ``index`` (rows of the written index, all by default), unpacking only their frames.

    Returns doc_id, file, first (ids before the document in its file) and
    tokens: little-endian unsigned 32-bit integers. A damaged frame is an error.
    """
    root = f"{folder}/tokens"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, reader, rows, size = None, None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != opened:
                    store, path = open_folder(root)
                    opened, reader = row["file"], FrameReader(store.open_input_file(f"{path}/{row['file']}"))
                tokens = reader.read(row["frame"])
                rows.append((row["doc_id"], opened, int(reader.first[row["frame"]]) // 4, tokens))
                size += len(tokens)
                if size > OUT_BATCH:
                    yield _token_rows(rows)
                    rows, size = [], 0
        if rows:
            yield _token_rows(rows)

    wanted = spark.read.schema(INDEX).parquet(f"{folder}/index") if index is None else index
    return wanted.select("doc_id", "file", "frame").repartition("file").sortWithinPartitions("file", "frame").mapInArrow(read, TOKENS)


def _token_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.string(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "file", "first", "tokens"])


def digests(tokens: DataFrame) -> DataFrame:
    """Of rows of ``read_tokens``: doc_id, file, first, n_tokens and ids_crc32, the CRC-32 of the ids."""
    return tokens.select("doc_id", "file", "first", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def with_starts(per_doc: DataFrame) -> DataFrame:
    """``digests`` of all documents with ``start``, the ids of all documents before each.

    The ids before a file come from one running sum over the files' totals;
    there are as many rows in it as files.
    """
    totals = per_doc.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = totals.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    return per_doc.join(before, "file").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
