"""Words of whole text columns as numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Each word gets a 64-bit hash of its bytes with A-Z
lower-cased, computed for a whole chunk of texts at once: a polynomial in an
odd base modulo 2**64, taken from prefix sums, so the cost is a few array
operations per byte and no Python code per word.  Two different words share a
hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xBF58476D1CE4E5B9)



def is_space(data: np.ndarray) -> np.ndarray:
    """True for space and bytes 9 to 13."""
    return (data == 32) | ((data - np.uint8(9)) < 5)


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased and all others kept."""
    return data + ((data - np.uint8(65)) < 26).view(np.uint8) * np.uint8(32)


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**i modulo 2**64 for i below ``size`` at least."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


class Texts:
    """A few consecutive texts: their bytes, and where each one starts and ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        solid = ~is_space(data)
        start = solid.copy()
        start[1:] &= ~solid[:-1]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        start[inner] = solid[inner]
        end = solid.copy()
        end[:-1] &= ~solid[1:] | start[1:]
        self.starts = np.flatnonzero(start)
        self.ends = np.flatnonzero(end) + 1
        #: words of text i are bounds[i]:bounds[i + 1]
        self.bounds = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same for A-Z and a-z."""
        return span_hashes(lower(self.data), self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges, in ascending order of start, by prefix sums over bounded blocks."""
    if not len(starts):
        return np.empty(0, np.uint64)
    parts, first = [], 0
    inverse = pow(BASE, -1, 1 << 64)
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + CHUNK_BYTES, "right")))
        block = data[base:ends[last - 1]].astype(np.uint64)
        sums = np.zeros(len(block) + 1, np.uint64)
        block *= _power_table(BASE, len(block))[:len(block)]
        np.cumsum(block, out=sums[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        parts.append(mix((sums[b] - sums[a]) * _power_table(inverse, len(block))[a]))
        first = last
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a batch into row ranges of about ``limit`` bytes of text: (first row, end row, Texts).

    A null text counts as empty.  A text longer than the limit makes a range of its own.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    rows = len(texts)
    if not rows:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + rows + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < rows:
        last = min(rows, max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1))
        own = offsets[first:last + 1]
        yield first, last, Texts(data[own[0]:own[-1]], own - own[0])
        first = last


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; callers cut runs that cross two texts."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + hashes[i:i + count]
    return mix(total)


class HashTable:
    """A number for each known 64-bit hash: open addressing in 2**bits slots, looked up for many hashes at once."""

    def __init__(self, bits: int):
        self.bits = bits
        self.keys, self.places = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int64)
        self.size = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        slots = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        keys = self.keys[slots]
        places = np.where(keys == hashes, self.places[slots], -1)
        open_ = np.flatnonzero((keys != hashes) & (keys != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            keys = self.keys[slots[open_]]
            same = keys == hashes[open_]
            places[open_[same]] = self.places[slots[open_[same]]]
            open_ = open_[~same & (keys != 0)]
        return places

    def add(self, hashes: np.ndarray, places: np.ndarray) -> None:
        """Add distinct hashes that are not there yet."""
        slots = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        rest = np.arange(len(hashes))
        while len(rest):
            own, first = np.unique(slots[rest], return_index=True)
            free = self.keys[own] == 0
            own, placed = own[free], rest[first[free]]
            self.keys[own], self.places[own] = hashes[placed], places[placed]
            rest = np.setdiff1d(rest, placed, assume_unique=True)
            slots[rest] = (slots[rest] + 1) & ((1 << self.bits) - 1)
        self.size += len(hashes)


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's BIGINT."""
    return values.view(np.int64)
