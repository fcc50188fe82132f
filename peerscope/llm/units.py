"""Units of text that byte-level BPE encodes alike wherever they stand: a space and what follows up to the next."""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Callable

CACHED_UNITS = 600_000
CACHED_LENGTH = 48
SPACE_BEFORE_SPACE = re.compile(r" (?=\s|$)")
SPACE_BEFORE_TEXT = re.compile(r" (?=\S)")


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


def unpack(ids: bytes) -> list[int]:
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tolist()


def last_cut(text: str) -> int:
    """The last place where ``text`` can be cut whatever follows: before a single space between two words; 0 if none."""
    at = len(text) - 1
    while (at := text.rfind(" ", 1, at)) > 0:
        if not (text[at - 1].isspace() or text[at + 1].isspace()):
            return at
    return 0


class UnitCache(dict):
    """Ids of units by their text without the space before it, each encoded once; emptied when full, to bound memory."""

    def __init__(self, encode_unit: Callable[[str], bytes], most: int = CACHED_UNITS):
        super().__init__()
        self.encode_unit, self.most = encode_unit, most

    def __missing__(self, unit: str) -> bytes:
        ids = self.encode_unit(" " + unit)
        if len(unit) <= CACHED_LENGTH:
            if len(self) >= self.most:
                self.clear()
            self[unit] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text without added tokens."""
        if not text:
            return b""
        first, *units = SPACE_BEFORE_TEXT.split(text) if SPACE_BEFORE_SPACE.search(text) else text.split(" ")
        return b"".join(((self.encode_unit(first) if first else b""), *map(self.__getitem__, units)))
