"""Word and shingle hashes of whole Arrow text columns, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text handled at once, in bytes; a longer document is handled on its own.
BLOCK_BYTES = 1 << 19
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PLAIN = np.arange(1, 257, dtype=np.uint64)
_LOWER = _PLAIN.copy()
_LOWER[65:91] += np.uint64(32)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        with np.errstate(over="ignore"):  # sums and products are meant modulo 2 ** 64
            _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds) of consecutive rows; row i of a block is ``bytes[bounds[i]:bounds[i + 1]]``.

    NULL texts are empty.
    """
    column = column.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): byte spans of the words, and each row's first word. A word is a run without white space."""
    word = np.ones(len(data) + 2, bool)
    word[[0, -1]] = False
    np.logical_not(_SPACE[data], out=word[1:-1])
    start, end = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    start[cuts] |= word[1:-1][cuts]
    end[cuts - 1] |= word[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = _PLAIN) -> np.ndarray:
    """A 64-bit hash of each byte span, wherever it stands.

    Sums of byte times power are taken once for the block; a span's hash is the
    difference of two sums, moved back to the span's start.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(fold[data] * _power(_BASE, len(data)), out=sums[1:])
    back = _power(pow(_BASE, -1, 1 << 64), len(data))
    return mix((sums[ends] - sums[starts]) * back[starts]) if len(starts) else np.zeros(0, np.uint64)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): a hash of each word, A-Z in lower case, and the index of each row's first word."""
    starts, ends, first = word_spans(data, bounds)
    return span_hashes(data, starts, ends, _LOWER), first


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of word hashes, wherever it stands."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power(_STEP, len(words)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(pow(_STEP, -1, 1 << 64), len(words) + 1)[starts])


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every row with words; shorter texts are one shingle."""
    for row, data, bounds in text_blocks(column):
        words, first = word_hashes(data, bounds)
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for i in range(size):
            runs += words[i:i + len(runs)] * np.uint64(pow(_STEP, i + 1, 1 << 64))
        runs = mix(runs)
        for i in range(len(bounds) - 1):
            a, b = first[i], first[i + 1]
            if b - a >= size:
                yield row + i, np.unique(runs[a:b - size + 1])
            elif b > a:
                short = words[a:b] * _power(_STEP, size + 1)[1:b - a + 1]
                yield row + i, mix(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
