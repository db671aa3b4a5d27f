"""Words and byte blocks: what several text operators share.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Lower-casing touches A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(32)


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on the whole input."""
    x = (x ^ (x >> _SHIFT)) * _MIX
    return x ^ (x >> _SHIFT)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into (first row, bytes, row offsets) of about ``limit`` bytes.

    A null text is an empty one.  A text longer than ``limit`` is a block of its own.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def _next_space(data: np.ndarray, at: int) -> int:
    """Place of the first space from ``at`` on, or the end."""
    while at < len(data):
        found = _SPACE[data[at : at + BLOCK_BYTES]]
        if found.any():
            return at + int(found.argmax())
        at += BLOCK_BYTES
    return len(data)


def _piece_hashes(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the words of a piece that no word leaves; texts meet at ``cuts``."""
    space = _SPACE[data]
    edge = np.ones(len(data), bool)
    edge[1:] = space[:-1]
    edge[cuts[cuts < len(data)]] = True
    starts = np.flatnonzero(edge & ~space)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    edge = np.ones(len(data), bool)
    edge[:-1] = space[1:]
    edge[cuts[cuts > 0] - 1] = True
    ends = np.flatnonzero(edge & ~space)
    # a polynomial over the word's bytes, from prefix-free sums of byte * base^(place in word)
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    longest = int((ends - starts).max()) + 1
    powers = np.cumprod(np.full(longest, _WORD_BASE, np.uint64))
    value = (_LOWER[data].astype(np.uint64) + np.uint64(1)) * powers[np.minimum(place, longest - 1)]
    value[space] = 0
    return np.add.reduceat(value, starts), starts


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all lower-cased words of a block and each row's offsets into them.

    A long text is read in pieces, so that the memory it takes is a small multiple of its words.
    """
    hashes, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = _next_space(data, at + BLOCK_BYTES)
        first, last = np.searchsorted(offsets, [at, end], "left")
        found, places = _piece_hashes(data[at:end], offsets[first : last + 1][offsets[first : last + 1] <= end] - at)
        hashes.append(found)
        starts.append(places + at)
        at = end
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(starts), offsets)
