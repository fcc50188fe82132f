"""Byte-level BPE as a streaming transducer, for encoding and decoding whole texts.

A merge list has a *sufficient lookahead*: a number of bytes beyond which text
still to come cannot change the tokens already formed. ``MergeList`` computes
it from the merges. ``Encoder`` reads a text in pieces, emits tokens as soon
as they are stable and keeps at most one block plus the lookahead, however
long a run of letters is. ``Decoder`` turns ids back into text with an
incremental UTF-8 state machine, so a character may span tokens or calls.

Both give what the ``tokenizers`` library gives for the same file:
``encode(text, add_special_tokens=False)`` and
``decode(ids, skip_special_tokens=False)``.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import re
from functools import lru_cache, partial

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscope.llm.units import CACHED_UNITS, UnitCache, last_cut, pack, unpack

# The split pattern of byte-level BPE vocabularies of this family.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# What continues a piece that has been cut inside: letters, numbers, other signs, or white space but for the one before a word.
RUNS = tuple(regex.compile(p) for p in (r"\p{L}+", r"\p{N}+", r"[^\s\p{L}\p{N}]+", r"\s+(?!\S)|\s$"))
BLOCK = 1 << 16
UNITS_OF_TASK = 150_000
NO_MERGE = (1 << 60, 0)


def byte_symbols() -> dict[str, int]:
    """Vocabulary files write bytes as printable characters: Latin-1's printable ones as themselves, the rest from U+0100 on."""
    printable = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class MergeList:
    """Vocabulary and merges of a tokenizer file, with their sufficient lookahead in bytes."""

    def __init__(self, vocab: dict[str, int], merges: list, added: dict[str, int] | None = None):
        symbols = byte_symbols()
        self.added = added or {}
        self.bytes_of = {i: bytes(symbols[c] for c in t) for t, i in vocab.items() if t not in self.added}
        self.bytes_of |= {i: t.encode() for t, i in self.added.items()}
        self.byte_ids = [0] * 256
        for i, raw in self.bytes_of.items():
            if len(raw) == 1:
                self.byte_ids[raw[0]] = i
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.pairs.setdefault((vocab[left], vocab[right]), (rank, vocab[left + right]))
        self.lookahead = self._sufficient_lookahead()

    @classmethod
    def from_file(cls, path: str) -> MergeList:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        return cls(spec["model"]["vocab"], spec["model"]["merges"], {t["content"]: t["id"] for t in spec["added_tokens"]})

    def _sufficient_lookahead(self) -> int:
        """How far right of a merge's first byte text can decide whether the merge happens.

        A merge of (u, v) happens unless an earlier-ranked merge made or took u
        or v, so its reach is the furthest of those merges' reaches, each seen
        from where it starts. Going through the merges by rank needs only the
        best reach so far of merges that begin with, end in or make a token.
        """
        size = {i: len(b) for i, b in self.bytes_of.items()}
        begins: dict[int, int] = {}
        ends: dict[int, int] = {}
        makes: dict[int, int] = {}
        furthest = 1
        for (u, v), (_, whole) in self.pairs.items():
            reach = max(
                size[u] + size[v], begins.get(u, 0), ends.get(u, 0), makes.get(u, 0),
                size[u] + max(begins.get(v, 0), ends.get(v, 0), makes.get(v, 0)),
            )
            begins[u] = max(begins.get(u, 0), reach)
            ends[v] = max(ends.get(v, 0), reach - size[u])
            makes[whole] = max(makes.get(whole, 0), reach)
            furthest = max(furthest, reach)
        return furthest

    def merge(self, raw: bytes) -> list[int]:
        """Tokens of one piece: the lowest-ranked pair merges first, the leftmost of equals."""
        ids = [self.byte_ids[b] for b in raw]
        return self._merge_long(ids) if len(ids) > 48 else self._merge_short(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        find = self.pairs.get
        found = [find(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while found and (best := min(found)) is not NO_MERGE:
            at = found.index(best)
            ids[at : at + 2] = [best[1]]
            del found[at]
            if at:
                found[at - 1] = find((ids[at - 1], ids[at]), NO_MERGE)
            if at < len(found):
                found[at] = find((ids[at], ids[at + 1]), NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        n, pairs = len(ids), self.pairs
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(*pairs[p], k, p) for k, p in enumerate(zip(ids, ids[1:])) if p in pairs]
        heapq.heapify(queue)
        while queue:
            _, whole, k, pair = heapq.heappop(queue)
            right = after[k]
            if right >= n or (ids[k], ids[right]) != pair:
                continue
            ids[k], ids[right], after[k] = whole, -1, after[right]
            if after[k] < n:
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] < n and (p := (ids[left], ids[after[left]])) in pairs:
                    heapq.heappush(queue, (*pairs[p], left, p))
        return [i for i in ids if i >= 0]


def _unit_ids(merges: MergeList, unit: str) -> bytes:
    return pack([i for piece in PRE_TOKEN.findall(unit) for i in merges.merge(piece.encode())])


class Encoder:
    """Feeds on text and returns the ids that are stable; ``finish`` returns the rest.

    Ids come as little-endian unsigned 32-bit integers. It holds the text since
    the last place where a cut can't matter and, inside a piece longer than
    ``block``, that piece's bytes less the tokens already emitted.
    """

    def __init__(self, merges: MergeList, block: int = BLOCK, cached_units: int = CACHED_UNITS):
        if any(re.search(r"\s", t) for t in merges.added):
            raise ValueError("added tokens with white space are not supported")
        self.merges, self.block = merges, block
        self.added = re.compile("|".join(map(re.escape, sorted(merges.added, key=len, reverse=True))) or r"(?!)")
        # The end of the text so far may be the beginning of an added token, and two characters decide how a piece splits.
        self.hold = max(map(len, merges.added), default=0) + 2
        # Without a reference back to the encoder, the cache is freed as soon as the encoder is.
        self.units = UnitCache(partial(_unit_ids, merges), cached_units)
        self.text, self.open, self.run = "", b"", None

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, read in pieces of ``block`` characters."""
        out = [self.feed(text[at : at + self.block]) for at in range(0, len(text), self.block)]
        return b"".join((*out, self.finish()))

    def feed(self, text: str) -> bytes:
        self.text += text
        return self._read(last=False)

    def finish(self) -> bytes:
        return self._read(last=True)

    def _read(self, last: bool) -> bytes:
        out: list[bytes] = []
        while found := self.added.search(self.text):
            self.text, rest = self.text[: found.start()], self.text[found.end() :]
            self._segment(True, out)
            out.append(pack([self.merges.added[found.group()]]))
            self.text = rest
        self._segment(last, out)
        return b"".join(out)

    def _segment(self, last: bool, out: list[bytes]) -> None:
        """Take what is stable off the front of the text, which has no whole added token."""
        if self.run is not None:
            self._continue_run(last, out)
            if self.run is not None:
                return
        cut = len(self.text) if last else last_cut(self.text)
        out.append(self.units.encode(self.text[:cut]))
        self.text = self.text[cut:]
        if len(self.text) > self.block:
            self._without_cut(out)

    def _without_cut(self, out: list[bytes]) -> None:
        """More than a block without a cut: emit its whole pieces; one that fills the block is read as an open run."""
        limit, at = len(self.text) - self.hold, 0
        for found in PRE_TOKEN.finditer(self.text):
            if found.end() > limit:
                break
            out.append(pack(self.merges.merge(found.group().encode())))
            at = found.end()
        if limit - at > self.block // 2:
            self.run = next(r for r in RUNS if r.match(self.text[limit - 1]))
            self.open, at = self.text[at:limit].encode(), limit
        self.text = self.text[at:]

    def _continue_run(self, last: bool, out: list[bytes]) -> None:
        limit = len(self.text) if last else max(0, len(self.text) - self.hold)
        found = self.run.match(self.text)
        end = min(found.end(), limit) if found else 0
        self.open, self.text = self.open + self.text[:end].encode(), self.text[end:]
        ids = self.merges.merge(self.open)
        if last or end < limit:
            self.open, self.run = b"", None
        else:  # only tokens that end a full lookahead before the end are stable
            stable, done = 0, 0
            for token in ids:
                done += len(self.merges.bytes_of[token])
                if done > len(self.open) - self.merges.lookahead:
                    done -= len(self.merges.bytes_of[token])
                    break
                stable += 1
            ids, self.open = ids[:stable], self.open[done:]
        out.append(pack(ids))


class Decoder:
    """Ids to text; the bytes of an unfinished character wait for the next call."""

    def __init__(self, merges: MergeList):
        self.bytes_of = merges.bytes_of
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def decode(self, ids: list[int]) -> str:
        """Text of all ids, read in steps of ``BLOCK`` ids."""
        out = [self.feed(ids[at : at + BLOCK]) for at in range(0, len(ids), BLOCK)]
        return "".join((*out, self.finish()))

    def feed(self, ids: list[int]) -> str:
        return self.state.decode(b"".join(map(self.bytes_of.__getitem__, ids)))

    def finish(self) -> str:
        text = self.state.decode(b"", final=True)
        self.state.reset()
        return text


@lru_cache(maxsize=1)
def _merges(path: str) -> MergeList:
    return MergeList.from_file(path)


@lru_cache(maxsize=1)
def _coders(path: str) -> tuple[Encoder, Decoder]:
    return Encoder(_merges(path)), Decoder(_merges(path))


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with a column of the text's token ids as binary: little-endian unsigned 32-bit integers.

    A null text counts as empty and has no ids. Other columns, repeated rows
    and row order stay as they are; an existing column ``ids`` is replaced.
    """
    of_task: list[Encoder] = []  # known units go with the task; a worker keeps the merge list only

    @F.udf("binary", useArrow=True)
    def encoded(value):
        if not of_task:
            of_task.append(Encoder(_merges(tokenizer), cached_units=UNITS_OF_TASK))
        return of_task[0].encode(value or "")

    return docs.withColumn(ids, encoded(docs[text]))


def decode_texts(docs: DataFrame, tokenizer: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``docs`` with the text that the column ``ids`` of ``encode_texts`` stands for; null ids give an empty text."""

    @F.udf("string", useArrow=True)
    def decoded(value):
        return _coders(tokenizer)[1].decode(unpack(value or b""))

    return docs.withColumn(text, decoded(docs[ids]))


def coding_digests(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``: a check of the round trip that keeps no ids.

    ``ids_sha256`` is of the decimal ids joined by commas, ``decoded_sha256`` of
    the UTF-8 text decoded from the ids. A null text counts as empty.
    """

    @F.udf("n_tokens long, ids_sha256 string, decoded_sha256 string", useArrow=True)
    def digests(value):
        encoder, decoder = _coders(tokenizer)
        ids = unpack(encoder.encode(value or ""))
        decimal = ",".join(map(str, ids)).encode()
        return len(ids), hashlib.sha256(decimal).hexdigest(), hashlib.sha256(decoder.decode(ids).encode()).hexdigest()

    found = docs.withColumn("__digests", digests(docs[text]))
    return found.withColumns({c: F.col(f"__digests.{c}") for c in ("n_tokens", "ids_sha256", "decoded_sha256")}).drop("__digests")
