"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.  All of these are single bytes in UTF-8, so words are found
and hashed on bytes, many texts at a time, without building Python strings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 18  # bytes hashed at once, which bounds the tables and temporary arrays of each worker
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit (a splitmix finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, PIECE), _powers(pow(_BASE, -1, 2**64), PIECE)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``[start, end)``; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + PIECE, "right")))
        n = int(ends[j - 1] - low)
        up, down = (_UP, _DOWN) if n <= PIECE else (_powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[data[low : low + n]] * up[:n], out=sums[1:])
        first, last = starts[i:j] - low, ends[i:j] - low
        lengths = (last - first).astype(np.uint64)
        out[i:j] = mixed((sums[last] - sums[first]) * down[np.minimum(first, n - 1)] + lengths)
        i = j
    return out


@dataclass
class Words:
    """``data``: bytes of all texts.  Text ``d`` has bytes ``offsets[d]:offsets[d + 1]`` and
    words ``first[d]:first[d + 1]``; word ``w`` has bytes ``starts[w]:ends[w]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        return span_hashes(LOWER[self.data] if fold_case else self.data, self.starts, self.ends)


def words_of(texts: pa.Array, breaks: np.ndarray = SPACES) -> Words:
    """The words of an Arrow array of strings; null counts as empty.  ``breaks`` marks the
    bytes that stand between words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64, len(texts) + 1, texts.offset * 8)
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(buffers[2], np.uint8, high - low, low) if high > low else np.zeros(0, np.uint8)
    offsets = offsets - low
    solid = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)  # where a text begins or ends
    edge[offsets] = True
    begins, closes = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    closes[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring words; the last ``size - 1`` places are cut off."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mixed(out * np.uint64(_BASE) + hashes[k : k + n])
    return out


def slices(batch: pa.RecordBatch, column: str, most: int = 4 << 20):
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes, one row at least."""
    sizes = np.cumsum(np.asarray(pc.binary_length(batch[column]).fill_null(0).cast(pa.int64())))
    i = 0
    while i < batch.num_rows:
        before = sizes[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield batch.slice(i, j - i)
        i = j
