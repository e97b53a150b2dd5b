"""Texts of an Arrow batch as numpy arrays: bytes, words and rolling hashes.

All functions work on many texts at once, laid end to end, with ``offsets``
telling where each text starts (one entry more than there are texts).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time: small enough for the arrays to stay in the
# processor's cache.  A longer text is handled on its own.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20_240_517).integers(1, 2**64, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and their offsets; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of up to ``limit`` bytes: first row, bytes, offsets."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, in tables that hold all rows of each of their keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        # The last group of a batch may go on in the next one.
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


class Rolling:
    """Hashes of any stretch of a token array, from one pass of prefix sums."""

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if len(_powers[0]) < n:
            for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                _powers[i] = np.cumprod(steps)
        self.prefix = np.zeros(n, np.uint64)
        np.cumsum(values * _powers[0][:n - 1], out=self.prefix[1:])

    def at(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash of ``length`` tokens from each ``start``."""
        return mix((self.prefix[start + length] - self.prefix[start]) * _powers[1][start])

    def every(self, length: int) -> np.ndarray:
        """Hash of ``length`` tokens from every start where they fit."""
        n = max(len(self.prefix) - length, 0)
        return mix((self.prefix[length:] - self.prefix[:n]) * _powers[1][:n])


def byte_tokens(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (run of bytes other than space and
    0x09-0x0D), and the offsets of each text's words."""
    space = _SPACE[data]
    first, last = ~space, ~space
    first[1:] &= space[:-1]
    last[:-1] &= space[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner] = ~space[inner]
    last[inner - 1] = ~space[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_tokens(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` reads A-Z as a-z."""
    return Rolling(byte_tokens(_LOWER[data] if lower else data)).at(starts, ends - starts)


def sliding_minimum(keys: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring keys, by doubling windows."""
    if len(keys) < width:
        return keys[:0]
    out, done = keys, 1
    while 2 * done <= width:
        out = np.minimum(out[:-done], out[done:])
        done *= 2
    return np.minimum(out[:len(keys) - width + 1], out[width - done:]) if done < width else out
