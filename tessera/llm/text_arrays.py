"""Words and shingles of whole Arrow text columns as numpy arrays.

Texts are read straight from the column's buffers, about a megabyte at a time, so a task
needs little memory whatever the batch holds and no Python string is made per word. Words
are runs of bytes other than ASCII white space. Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Base of the polynomial word hash, odd so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        size = max(size, SLICE_BYTES + 1)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class TextSlice:
    """Some consecutive texts of a column: ``offsets`` bound each text within ``data``."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> TextSlice:
        """The same texts with A-Z in lower case."""
        data = self.data.copy()
        data[(data >= 65) & (data <= 90)] += 32
        return TextSlice(self.first, self.offsets, data)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The column's texts in order, in slices of about ``size`` bytes, whole texts only.
    Null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield TextSlice(i, offsets[i:j + 1] - offsets[i], data[offsets[i]:offsets[j]])
        i = j


@dataclass
class Words:
    """The words of a slice: byte ranges, 64-bit hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of every ``n`` consecutive words of one text, the index of the first word of
        each, and the bounds by text."""
        h = self.hashes
        per_text = np.maximum(np.diff(self.bounds) - n + 1, 0)
        bounds = np.concatenate(([0], np.cumsum(per_text)))
        if not bounds[-1]:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), bounds
        total = np.zeros(len(h) - n + 1, np.uint64)
        for k in range(n):
            total = total * np.uint64(_BASE) + h[k:len(h) - n + 1 + k]
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], per_text)
        return mix(total[at]), at, bounds


def words(part: TextSlice) -> Words:
    """Find and hash the words of every text of a slice."""
    data, size = part.data, len(part.data)
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edge = part.offsets[(part.offsets > 0) & (part.offsets < size)]
    begins[edge] = inside[edge + 1]
    stops[edge - 1] = inside[edge]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    bounds = np.searchsorted(starts, part.offsets)
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):  # one turn for all but very long texts
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES, "right")))
        base = starts[i]
        piece = data[base:ends[j - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * _power_table(_BASE, len(piece))[:len(piece)], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        hashes[i:j] = (sums[e] - sums[s]) * _power_table(_INVERSE, len(piece))[s]
        i = j
    return Words(starts, ends, mix(hashes), bounds)


def shingle_sets(part: TextSlice, n: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``n``-word shingles. A text with
    fewer words has its whole word sequence as one shingle; one without words has none."""
    found = words(part)
    hashes, _, bounds = found.windows(n)
    for k in range(part.count):
        count = found.bounds[k + 1] - found.bounds[k]
        if count >= n:
            yield np.unique(hashes[bounds[k]:bounds[k + 1]])
        elif count:
            total = int(count)
            for h in found.hashes[found.bounds[k]:found.bounds[k + 1]].tolist():
                total = (total * _BASE + h) % (1 << 64)
            yield mix(np.array([total], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
