"""Periodic runs against a search of every period, on small texts made up for the test."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm.periodic_runs import Grammar, find_runs, periodic_runs, run_report
from tessera.llm.text_arrays import slices, words


def _search(w):
    """Runs (start, length, period) and the collapsed text, from every period and every word."""
    found = set()
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            whole = range(i, j + q)
            if len(whole) >= max(6, 4 * q) and not any(all(w[k] == w[k + p] for k in whole[:-p]) for p in range(1, q)):
                found.add((i, len(whole), q))
            i = max(j, i + 1)
    runs = sorted(found, key=lambda r: (r[0], r[2]))
    return runs, " ".join(x for i, x in enumerate(w) if not any(s + q <= i < s + n for s, n, q in runs))


def _texts(rng, count):
    for _ in range(count):
        letters, w = "abcdé"[:rng.choice([1, 2, 2, 3, 5])], []
        for _ in range(rng.randint(0, 9)):
            w += [rng.choice(letters) * rng.choice([1, 1, 2]) for _ in range(rng.randint(1, 7))] * rng.choice([1, 1, 2, 4, 5, 9])
        yield rng.choice(["", " "]) + rng.choice([" ", "\n\t"]).join(w) + rng.choice(["", " ", "  "])


@pytest.mark.parametrize("step", [1, -1])
def test_extensions_equal_a_comparison_word_by_word(step):
    rng = np.random.default_rng(7)
    texts = [rng.integers(10, 12, n) for n in (0, 1, 2, 40, 300)] + [np.full(50, 10), np.tile([10, 11, 10], 30)]
    symbols, ends = [np.array([0])], [np.array([True])]
    for i, text in enumerate(texts):
        symbols += [text, np.array([i + 1])]
        ends += [np.zeros(len(text), bool), np.array([True])]
    symbols, ends = np.concatenate(symbols), np.concatenate(ends)
    own = np.flatnonzero(~ends)
    x, y = own[rng.integers(0, len(own), (2, 3000))]
    x, y = x[x != y], y[x != y]

    def agree(i, j):
        n = 0
        while symbols[i + n * step] == symbols[j + n * step]:
            n += 1
        return n

    assert Grammar(symbols, ends).extend(x, y, step).tolist() == [agree(i, j) for i, j in zip(x, y)]


def test_runs_equal_a_search_of_every_period(spark):
    rows = list(enumerate([None, "", " \n", *_texts(random.Random(5), 400)]))
    docs = spark.createDataFrame(rows, "start int, text string")  # a column named like a field of the result
    for row in periodic_runs(docs).collect():
        runs, text = _search((row.text or "").split())
        assert ([tuple(r) for r in row.periodic.runs], row.periodic.collapsed) == (runs, text)
    report = {r[0]: tuple(r[1:]) for r in run_report(docs, id_col="start").collect()}
    for i, text in rows:
        runs, short = _search((text or "").split())
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert report[i] == (len(runs), *(best or [None] * 3), best and 1000 * best[1] // best[2],
                             *[hashlib.sha256(x.encode()).hexdigest() for x in (lines, short)])


def test_very_long_texts():
    part = next(slices(pa.array(["x " * 100_000 + " ".join(map(str, range(50_000))) + " a b c" * 40_000])))
    assert find_runs(words(part)).tolist() == [[0, 0, 100_000, 1], [0, 150_000, 120_000, 3]]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(None, "a " * 9), (1, "a " * 9), (1, "a " * 9)]
    found = run_report(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "None"] and len({r[1:] for r in found}) == 1
    assert run_report(spark.createDataFrame([], "doc_id int, text string")).count() == 0
