"""Hashes of all windows of a sequence, and of the words of a text, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
CHUNK = 1 << 19

BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of BASE and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        size = max(n, CHUNK + (CHUNK >> 2))
        _powers = np.ones((2, size), np.uint64)
        for row, base in zip(_powers, (BASE, pow(BASE, -1, 1 << 64)), strict=True):
            row[1:] = np.uint64(base)
            np.cumprod(row, out=row)
    return _powers[:, :n]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit hashes; different salts give unrelated values."""
    x = x ^ np.uint64(salt * 0xD6E8FEB86659FD93 & (1 << 64) - 1)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


class Prefixes:
    """Polynomial hashes of any window of ``values``, from prefix sums."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def all_windows(self, length: int) -> np.ndarray:
        n = max(len(self.sums) - length, 0)
        return (self.sums[length:] - self.sums[:n]) * self.down[:n]

    def windows(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.down[starts]


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of every ``width`` consecutive values, the first at ties.

    Only the upper 32 bits of the values count; positions must fit the lower 32.
    """
    packed = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    done = 1
    while done < width:
        step = min(done, width - done)
        packed = np.minimum(packed[:-step], packed[step:])
        done += step
    return (packed & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _slices(starts: np.ndarray, ends: np.ndarray) -> Iterator[slice]:
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + CHUNK)))
        yield slice(at, to)
        at = to


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of UTF-8 bytes.

    Words are runs of bytes that are not ASCII white space.
    """
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.diff(inside)
    starts, ends = np.nonzero(edges == 1)[0], np.nonzero(edges == -1)[0]
    hashes = np.empty(len(starts), np.uint64)
    for part in _slices(starts, ends):
        low = starts[part.start]
        prefixes = Prefixes(BYTE_VALUES[data[low : ends[part.stop - 1]]])
        hashes[part] = mix(prefixes.windows(starts[part] - low, ends[part] - low))
    return hashes, starts, ends
