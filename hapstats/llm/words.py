"""Columnar word tables: every word of a block of texts with a 64-bit hash, by whole-array arithmetic.

Texts are cut into blocks of about 256 kB, which keeps the arrays in the processor's cache.  A block's bytes are hashed with
a running polynomial modulo 2**64, so that the hash of any word, line or run of
words is one subtraction and one multiplication, whatever its length.  Words
are runs of bytes that are no separators; by default these are the blank and
the five ASCII control spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
WORDS_BASE = 0xD6E8FEB86659FD93
RUN_BASE = 0xA0761D6478BD642F
IDENTITY = np.arange(256, dtype=np.uint8)


def ascii_lower() -> np.ndarray:
    """Byte map that turns A-Z into a-z and leaves all other bytes alone."""
    table = IDENTITY.copy()
    table[ord("A"):ord("Z") + 1] += 32
    return table


def separators(chars: bytes) -> np.ndarray:
    """Flag per byte value: does it separate words?"""
    table = np.zeros(256, bool)
    table[np.frombuffer(chars, np.uint8)] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of an odd base and of its inverse modulo 2**64."""
    if base not in _POWERS or len(_POWERS[base][0]) < size:
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(1 << max(10, size.bit_length()), b, np.uint64)
            p[0] = 1
            both.append(np.cumprod(p, dtype=np.uint64))
        _POWERS[base] = tuple(both)
    return _POWERS[base]


def prefix_sums(codes: np.ndarray, base: int) -> np.ndarray:
    """Running polynomial over ``codes``; see :func:`span_hash`."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(base, len(codes))[0][:len(codes)], out=out[1:], dtype=np.uint64)
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """64-bit hash of the codes from ``start`` to ``end``; equal contents give equal hashes."""
    return mix((prefix[end] - prefix[start]) * _powers(base, len(prefix))[1][start])


@dataclass
class Words:
    """All words of a block of texts, in order."""

    data: np.ndarray      # bytes of all texts, one after another
    offsets: np.ndarray   # first byte of each text, and the end
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    first: np.ndarray     # number of each text's first word, and the end
    hash: np.ndarray      # hash of each word
    prefix: np.ndarray    # running polynomial over the bytes

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.first))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` words that lies within one text."""
        n = len(self.hash)
        if n < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        ends = np.repeat(self.first[1:], np.diff(self.first))
        at = np.flatnonzero(np.arange(n) + length <= ends)
        return at, span_hash(prefix_sums(self.hash, RUN_BASE), at, at + length, RUN_BASE)


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as an empty text."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES, rows: int = 10_000) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``rows`` texts that hold about ``limit`` bytes, or one longer text each."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = size[at - 1] if at else 0
        to = min(at + rows, max(at + 1, int(np.searchsorted(size, before + limit, side="right"))))
        yield at, to
        at = to


def word_table(texts: pa.Array, fold: np.ndarray = IDENTITY, split_at: np.ndarray | None = None) -> Words:
    """The words of ``texts``; ``fold`` maps bytes before they are split and hashed."""
    data, offsets = as_bytes(texts)
    if fold is not IDENTITY:
        data = fold[data]
    inside = ~(separators(SPACES) if split_at is None else split_at)[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    prefix = prefix_sums(BYTE_CODES[data], WORDS_BASE)
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), span_hash(prefix, start, end, WORDS_BASE), prefix)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flag per key: does it occur more than once?"""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys
