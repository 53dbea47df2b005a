"""Find passages that repeat themselves word by word, and cut them to their first period.

A run is a stretch of words that keeps a period q, is at least ``MIN_REPEATS`` periods long and cannot be
extended. Such a run covers two places q words apart on any grid of 3 q words, so the grids of all
periods together, n log n pairs of places, meet every run. What remains is to extend each pair to
both sides: a longest common extension (LCE).

Extensions are read off a grammar made by recompression. Blocks of one symbol and pairs of symbols
are replaced by new symbols in turn, until each text is one symbol. Equal stretches are replaced
alike but for their ends, so an extension climbs the levels while symbols agree and comes down
where they differ, a few steps a level. Whole slices of texts share one grammar, and all extensions of
a slice climb together as arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import TextSlice, Words, mix, slices, words

MIN_REPEATS, MIN_WORDS = 4, 6
# Pairs of places that are extended at once; this bounds a task's memory for long texts.
PAIRS_AT_ONCE = 1 << 19


@dataclass
class Level:
    """The symbols of a level, the parent of each on the next level and the first child of each
    parent. ``blocks`` tells whether parents are blocks of one symbol or pairs of symbols."""

    symbols: np.ndarray
    parents: np.ndarray
    firsts: np.ndarray
    blocks: bool


def _named(*parts: np.ndarray) -> np.ndarray:
    """A number for each different combination of ``parts``, from zero."""
    names = parts[0]
    for part in parts[1:]:
        names = np.unique(names * (part.max(initial=0) + 1) + part, return_inverse=True)[1]
    return names


class Grammar:
    """The levels of a sequence of texts. ``ends`` marks the places between texts; their
    symbols, one each, must occur nowhere else, and are never replaced with others."""

    def __init__(self, symbols: np.ndarray, ends: np.ndarray):
        self.levels: list[Level] = []
        while np.any(~ends[1:] & ~ends[:-1]):
            turn = len(self.levels)
            if turn % 2 == 0:
                joined = symbols[1:] == symbols[:-1]
            else:
                # Each symbol stands on the left or on the right side of pairs, by a hash of this turn.
                left = mix(symbols.astype(np.uint64) + np.uint64(turn << 40)) & np.uint64(1) == 1
                joined = left[:-1] & ~left[1:] & ~ends[1:] & ~ends[:-1]
            is_first = np.concatenate(([True], ~joined))
            firsts = np.flatnonzero(is_first)
            self.levels.append(Level(symbols, np.cumsum(is_first) - 1, np.append(firsts, len(symbols)), turn % 2 == 0))
            sizes = np.diff(self.levels[-1].firsts)
            second = sizes if turn % 2 == 0 else np.where(
                sizes == 2, symbols[np.minimum(firsts + 1, len(symbols) - 1)] + 1, 0)
            symbols, ends = _named(symbols[firsts], second), ends[firsts]
        self.top = symbols

    def extend(self, x: np.ndarray, y: np.ndarray, step: int) -> np.ndarray:
        """How many symbols from places ``x`` and ``y`` on agree, going right (``step`` 1) or left (-1)."""

        def left_in_parent(level: Level, at: np.ndarray) -> np.ndarray:
            parent = level.parents[at]
            return level.firsts[parent + 1] - at if step > 0 else at - level.firsts[parent] + 1

        start, x, y = x, x.copy(), y.copy()
        # Where each pair meets its first difference: the level and both places there.
        found = np.full(len(x), len(self.levels))
        going = np.arange(len(x))
        for height, level in enumerate(self.levels):
            a, b = x[going], y[going]
            rest_a, rest_b = left_in_parent(level, a), left_in_parent(level, b)
            sizes = np.diff(level.firsts)
            # Two places that begin a parent each go up at once; others first walk to its end.
            inside = (rest_a != sizes[level.parents[a]]) | (rest_b != sizes[level.parents[b]])
            same = level.symbols[a] == level.symbols[b]
            walk = np.where(inside & same, np.minimum(rest_a, rest_b), 0) * step
            stop = inside & (~same | (rest_a != rest_b))
            x[going], y[going] = a + walk, b + walk
            found[going[stop]] = height
            going = going[~stop]
            x[going], y[going] = level.parents[x[going]], level.parents[y[going]]
        for height in range(len(self.levels) - 1, -1, -1):
            level, down = self.levels[height], np.flatnonzero(found > height)
            sizes = np.diff(level.firsts)
            a, b = x[down], y[down]
            edge = level.firsts[:-1] if step > 0 else level.firsts[1:] - 1
            walk = np.minimum(sizes[a], sizes[b]) if level.blocks else 1
            walk = np.where(level.symbols[edge[a]] == level.symbols[edge[b]], walk, 0) * step
            x[down], y[down] = edge[a] + walk, edge[b] + walk
        return (x - start) * step


def _pairs(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, place, period) on the grids of all periods of texts with ``sizes`` words, a part at a time."""
    periods = np.where(sizes >= MIN_WORDS, sizes // MIN_REPEATS, 0)
    done, total = 0, int(periods.sum())
    ends = np.cumsum(periods)
    while done < total:
        at = np.arange(done, min(total, done + PAIRS_AT_ONCE // 4))
        text = np.searchsorted(ends, at, "right")
        period = at - (ends[text] - periods[text]) + 1
        places = -((period - sizes[text]) // (3 * period))
        cut = max(1, int(np.searchsorted(np.cumsum(places), PAIRS_AT_ONCE, "right")))
        text, period, places = text[:cut], period[:cut], places[:cut]
        number = np.arange(places.sum()) - np.repeat(np.cumsum(places) - places, places)
        period = np.repeat(period, places)
        yield np.repeat(text, places), number * 3 * period, period
        done += cut


def find_runs(part: Words) -> np.ndarray:
    """The runs of every text as rows (text, start, length, period), in this order.

    ``start`` counts the words of the text before the run, and the period is the smallest one.
    """
    sizes = np.diff(part.bounds)
    texts = len(sizes)
    # One symbol of its own before, between and after the texts.
    own = np.arange(len(part.hashes)) + np.repeat(np.arange(texts), sizes) + 1
    ends = np.ones(len(part.hashes) + texts + 1, bool)
    ends[own] = False
    symbols = np.empty(len(ends), np.int64)
    symbols[own] = np.unique(part.hashes, return_inverse=True)[1] + texts + 1
    symbols[ends] = np.arange(texts + 1)
    begins = part.bounds[:-1] + np.arange(texts) + 1
    grammar, found = None, []
    for text, place, period in _pairs(sizes):
        x = begins[text] + place
        alike = np.flatnonzero(symbols[x] == symbols[x + period])
        if len(alike):
            grammar = grammar or Grammar(symbols, ends)
            text, x, period = text[alike], x[alike], period[alike]
            back = grammar.extend(x, x + period, -1) - 1
            length = back + grammar.extend(x, x + period, 1) + period
            long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
            found.append(np.stack([text, x - back - begins[text], length, period])[:, long])
    if not found:
        return np.zeros((0, 4), np.int64)
    text, start, length, period = np.concatenate(found, axis=1)
    # A run is met at several places, and again under multiples of its period.
    order = np.lexsort((period, length, start, text))
    rows = np.stack([text, start, length, period], axis=1)[order]
    new = np.concatenate(([True], np.any(rows[1:, :3] != rows[:-1, :3], axis=1)))[:len(rows)]
    rows = rows[new]
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def kept_words(part: Words, runs: np.ndarray) -> np.ndarray:
    """Whether each word stays when every run is cut to its first period."""
    text, start, length, period = runs.T
    change = np.zeros(len(part.hashes) + 1, np.int64)
    np.add.at(change, part.bounds[text] + start + period, 1)
    np.add.at(change, part.bounds[text] + start + length, -1)
    return np.cumsum(change[:-1]) == 0


def _collapsed(part: TextSlice, found: Words, kept: np.ndarray) -> Iterator[bytes]:
    """The kept words of each text, joined by one space."""
    # A word takes the character behind it along, unless its text ends there.
    behind = found.ends < part.offsets[np.searchsorted(part.offsets, found.ends)]
    data = part.data.copy()
    data[found.ends[behind]] = 32
    change = np.zeros(len(data) + 1, np.int8)
    np.add.at(change, found.starts[kept], 1)
    np.add.at(change, (found.ends + behind)[kept], -1)
    stays = np.cumsum(change[:-1], dtype=np.int8) > 0
    for lo, hi, first, last in zip(part.offsets, part.offsets[1:], found.bounds, found.bounds[1:]):
        own = data[lo:hi][stays[lo:hi]]
        whole = last > first and kept[last - 1] and not behind[last - 1]
        yield (own if whole else own[:-1]).tobytes()


_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _finder(with_text: bool):
    """A column function: text to its number of words, its runs and the text without repeats, or
    digests of the last two."""
    kinds = f"runs: {_RUNS}, collapsed: string" if with_text else (
        "n_runs: bigint, longest: struct<start: bigint, length: bigint, period: bigint>, "
        "runs_sha256: string, collapsed_sha256: string")

    @F.arrow_udf(f"struct<{kinds}>")
    def finder(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ["start", "length", "period"]
        for texts in batches:
            rows = []
            for part in slices(texts):
                found = words(part)
                runs = find_runs(found)
                bounds = np.searchsorted(runs[:, 0], np.arange(part.count + 1))
                short = _collapsed(part, found, kept_words(found, runs))
                if with_text:
                    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
                        [pa.array(column, pa.int64()) for column in runs.T[1:]], names))
                    rows.append(pa.StructArray.from_arrays(
                        [lists, pa.array([x.decode() for x in short], pa.string())], ["runs", "collapsed"]))
                    continue
                longest, digests = [], []
                for i, j in zip(bounds, bounds[1:]):
                    own = runs[i:j, 1:].tolist()
                    best = min(own, key=lambda r: (-r[1], r[0], r[2]), default=None)
                    longest.append(best and dict(zip(names, best)))
                    digests.append(hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in own).encode()).hexdigest())
                rows.append(pa.StructArray.from_arrays(
                    [pa.array(np.diff(bounds), pa.int64()),
                     pa.array(longest, pa.struct([(name, pa.int64()) for name in names])), pa.array(digests, pa.string()),
                     pa.array([hashlib.sha256(x).hexdigest() for x in short], pa.string())],
                    ["n_runs", "longest", "runs_sha256", "collapsed_sha256"]))
            yield pa.chunked_array(rows).combine_chunks() if rows else pa.nulls(0)

    return finder


def periodic_runs(docs: DataFrame, text_col: str = "text", to: str = "periodic") -> DataFrame:
    """``docs`` with a struct of the ``runs`` of each whole text and its text ``collapsed``.

    Words are separated by ASCII white space. A run has at least 6 words and 4 periods. ``start`` and ``length`` count words, and
    ``period`` is the smallest. ``collapsed`` joins by one space the words that no run holds after its
    first period. A null, empty or blank text has no runs and an empty ``collapsed``. Repeated rows get
    equal results, and an empty table stays empty. Words are told apart by 64-bit hashes.
    """
    return docs.withColumn(to, _finder(True)(F.col(text_col).cast("string")))


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256), as :func:`periodic_runs` finds them.

    The run given is the longest one, of equal ones the first and then that of the smallest period; without
    runs it is null. ``exponent_milli`` is a thousand times length by period, rounded down. The digests are of the lines
    ``start,length,period`` of all runs and of the collapsed text.
    """
    found = docs.select(F.col(id_col).alias("id"), _finder(False)(F.col(text_col).cast("string")).alias("s"))
    best = F.col("s.longest")
    return found.select(
        F.col("id").alias(id_col), "s.n_runs", best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.expr("1000 * s.longest.length div s.longest.period").alias("exponent_milli"),
        "s.runs_sha256", "s.collapsed_sha256")
