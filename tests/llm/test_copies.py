"""Exact and near duplicates against brute force, on small texts made up for the test."""

import random

import pytest

from tessera.llm import exact_dedup, near_dedup

ROWS = [(1, "a b"), (2, "ab"), (3, " a\tb  "), (4, None), (5, ""), (6, "x"), (7, "y" * 50_000), (8, "ab"), (8, "ab"),
        (None, "x"), (9, "é\n")]


@pytest.fixture(scope="module")
def words():
    return [f"w{i}" for i in range(4000)]


def test_exact_copies(spark):
    rows = {r.doc_id: r for r in exact_dedup.find_copies(spark.createDataFrame(ROWS, "doc_id int, text string")).collect()}
    assert [rows[i].keep_id for i in (1, 2, 3, 8)] == [3] * 4 and rows[3].kept and not rows[1].kept
    assert rows[1].group_size == 4 and rows[8].n_rows == 2
    assert rows[4].keep_id == 4 and rows[5].keep_id == 4 and rows[7].group_size == 1
    assert rows[None].kept and rows[6].keep_id is None


def test_dropping_copies_keeps_one_whole_row_of_each_text(spark):
    docs = spark.createDataFrame([(i, t, "n", 1) for i, t in [*ROWS, (8, "ab"), (10, "q"), (10, "q")]],
                                 "doc_id int, text string, sha string, held int")
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), (r.text or "")[:5]) for r in kept.collect()) == [
        ("10", "q"), ("3", " a\tb "), ("4", ""), ("7", "yyyyy"), ("9", "é\n"), ("None", "x")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert exact_dedup.find_copies(docs).count() == 0
    assert exact_dedup.drop_copies(docs).count() == 0
    assert near_dedup.find_near_copies(docs).count() == 0


def _brute(rows, n, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())
    comp = {i: i for i in sets}

    def root(i):
        while comp[i] != i:
            i = comp[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                comp[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (len(sets[i]), root(i)) for i in ids}


@pytest.mark.parametrize("n, percent", [(3, 85), (5, 80)])
def test_near_copies_equal_brute_force(spark, words, n, percent):
    rng = random.Random(n)
    rows = [(0, None), (1, ""), (2, "  \n"), (3, "One"), (4, "one"), (5, "one two"), (6, "one two three four")]
    shared = rng.choices(words, k=60)
    for base in range(12):
        text = rng.choices(words, k=rng.choice([8, 40, 150, 600]))
        if base % 2:
            text = text[:20] + shared + text[20:]
        for _ in range(14):  # copies with none to many changed words
            copy = list(text)
            for _ in range(rng.choice([0, 1, 2, 4, 8, 16])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    found = near_dedup.find_near_copies(spark.createDataFrame(rows, "doc_id int, text string"), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _brute(rows, n, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


@pytest.mark.parametrize("percent", [50, 60, 80])
def test_short_texts_with_a_word_added_equal_brute_force(spark, words, percent):
    rng, rows = random.Random(percent), []
    for size in [5, 6, 7, 8, 8, 8, 9, 12] * 8:
        text = rng.sample(words, size)
        rows += [(len(rows), " ".join(text)), (len(rows) + 1, " ".join([*text, rng.choice(words)]))]
    found = near_dedup.find_near_copies(spark.createDataFrame(rows, "doc_id int, text string"), 5, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _brute(rows, 5, percent)
