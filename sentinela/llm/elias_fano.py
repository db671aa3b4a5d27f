"""Elias-Fano code for non-decreasing sequences.

``n`` values below ``u`` take about ``2 + log2(u / n)`` bits each: the low bits
are stored as they are, the high bits in unary in one bitmap.  Every 512th set
bit's place is kept, so one value is read by looking at a few bytes.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 512
_HEAD = struct.Struct("<qqqq")


def encode(values: np.ndarray) -> bytes:
    """Bytes for non-decreasing whole numbers (int64)."""
    values = np.asarray(values, np.int64)
    n = len(values)
    base = int(values[0]) if n else 0
    spread = (values - base).astype(np.uint64)
    top = int(spread[-1]) if n else 0
    width = max(0, (top // n).bit_length() - 1) if n else 0
    bits = (spread[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
    ones = (spread >> np.uint64(width)).astype(np.int64) + np.arange(n)
    bitmap = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    bitmap[ones] = 1
    high = np.packbits(bitmap, bitorder="little")
    return b"".join(
        [_HEAD.pack(n, base, width, len(high)), ones[::SAMPLE].astype("<i8").tobytes(), high.tobytes(), low.tobytes()]
    )


class Sequence:
    """Read access to encoded values: one by ``select``, a run by ``slice``."""

    def __init__(self, data: bytes):
        self.n, self.base, self.width, high = _HEAD.unpack_from(data)
        samples = -(-self.n // SAMPLE)
        at = _HEAD.size
        self._samples = np.frombuffer(data, "<i8", samples, at)
        self._high = np.frombuffer(data, np.uint8, high, at + 8 * samples)
        self._low = np.frombuffer(data, np.uint8, offset=at + 8 * samples + high)

    def __len__(self) -> int:
        return self.n

    def select(self, i: int) -> int:
        """Value number ``i``."""
        return int(self.slice(i, i + 1)[0])

    def slice(self, first: int, last: int) -> np.ndarray:
        """Values ``first`` to ``last - 1``, decoding only the bytes they touch."""
        if last <= first:
            return np.zeros(0, np.int64)
        block = first // SAMPLE
        start = int(self._samples[block])
        stop = -(-last // SAMPLE)
        end = int(self._samples[stop]) if stop < len(self._samples) else 8 * len(self._high)
        bits = np.unpackbits(self._high[start // 8 : end // 8 + 1], bitorder="little")
        bits[: start % 8] = 0
        ones = np.flatnonzero(bits)[first - block * SAMPLE : last - block * SAMPLE] + start // 8 * 8
        high = ones - np.arange(first, last)
        if not self.width:
            return high + self.base
        begin, over = first * self.width, last * self.width
        raw = np.unpackbits(self._low[begin // 8 : -(-over // 8)], bitorder="little")
        raw = raw[begin % 8 : begin % 8 + over - begin].reshape(-1, self.width).astype(np.int64)
        return (high << self.width) + (raw << np.arange(self.width)).sum(1) + self.base
