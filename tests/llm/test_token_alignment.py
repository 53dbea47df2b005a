"""Token alignment against a walk over both token lists, on small texts made up for the test."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from tessera.llm import common, token_alignment
from tessera.llm.token_alignment import Incidence, TokenizerPair, align, alignment_report, product

TEXTS = [(1, "The quick brown fox jumps over the lazy dog."), (2, None), (3, ""), (4, " "), (5, "ungewöhnlich 中文 🙂  \n\tx  "),
         (6, "<|endoftext|> </s> <s>"), (7, "a▁b"), (8, "The quick brown fox"), (8, "The quick brown fox"), (None, "1234567 der"),
         (9, "Donaudampfschifffahrtsgesellschaft " * 300)]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _spans(ids, table):
    ends = np.cumsum([len(table[i]) for i in ids]).tolist()
    return list(zip([0, *ends], ends))


def _walk(both, text):
    """Ids, overlapping positions with shared bytes, and groups, found pair by pair."""
    a, b = both.encode(text)
    sa, sb = _spans(a, both.a_bytes), _spans(b, both.b_bytes)
    links = [(i, j, min(x[1], y[1]) - max(x[0], y[0])) for i, x in enumerate(sa) for j, y in enumerate(sb)
             if x[0] < y[1] and y[0] < x[1]]
    groups, low = [], 0
    for high in sorted({x[1] for x in sa} & {y[1] for y in sb}):
        groups.append([[i for i, x in enumerate(spans) if low < x[1] <= high] for spans in (sa, sb)])
        low = high
    return a, b, links, groups


def test_product_equals_the_dense_one():
    rng = np.random.default_rng(1)
    left, right = rng.integers(0, 2, (7, 5)), rng.integers(0, 2, (5, 9))

    def sparse(m):
        return Incidence(np.concatenate(([0], np.cumsum(m.sum(1)))), np.nonzero(m)[1])

    rows, columns, values = product(sparse(left), sparse(right))
    dense = np.zeros((7, 9), int)
    dense[rows, columns] = values
    assert (dense == left @ right).all() and len(rows) == np.count_nonzero(dense)
    turned = sparse(left).transposed(5)
    assert (turned.bounds == sparse(left.T).bounds).all() and (turned.columns == sparse(left.T).columns).all()


def test_links_equal_a_walk_over_both_token_lists(spark, files):
    both = TokenizerPair(*files)
    docs = spark.createDataFrame(TEXTS[:10], "doc_id int, text string").withColumnRenamed("doc_id", "a_ids")
    for row in align(docs, *files).collect():
        a, b, links, groups = _walk(both, row.text)
        assert (row.alignment.a_ids, row.alignment.b_ids) == (a, b)
        assert [tuple(link) for link in row.alignment.overlaps] == links
        assert [tuple(link) for link in row.alignment.same_group] == sorted((i, j) for x, y in groups for i in x for j in y)


def test_report_equals_a_walk_over_both_token_lists(spark, files):
    both = TokenizerPair(*files)
    walks = [(doc, *_walk(both, text)) for doc, text in TEXTS]
    pairs = [Counter((a[i], b[j]) for i, j, _ in links) for _, a, b, links, _ in walks]
    counts = Counter(pair for found in pairs for pair in found)
    highest = {}
    for (first, _), n in counts.items():
        highest[first] = max(highest.get(first, 0), n)
    expected = []
    for (doc, a, b, links, groups), found in zip(walks, pairs):
        text = ";".join(",".join(str(a[i]) for i in x) + "|" + ",".join(str(b[j]) for j in y) for x, y in groups)
        expected.append((doc, len(a), len(b), len(groups), len(links),
                         sum(n for pair, n in found.items() if counts[pair] == highest[pair[0]]),
                         sum(n * counts[pair] for pair, n in found.items()),
                         hashlib.sha256(text.encode()).hexdigest() if text else ""))
    found = alignment_report(spark.createDataFrame(TEXTS, "doc_id int, text string"), *files)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert expected[0][1] and not any(expected[i][1] for i in (1, 2, 6))


def test_words_are_encoded_as_in_whole_texts(files):
    both = TokenizerPair(*files)
    for _, text in TEXTS:
        if text and "▁" not in text:
            assert both.b.encode(text) == both.b.model.encode(text)


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert alignment_report(docs, *files).count() == 0 and align(docs, *files).count() == 0


@pytest.mark.parametrize("most", [1, 3, 100])
def test_a_join_with_uneven_keys_loses_no_row(spark, most):
    rows = spark.createDataFrame([(k, n) for k in range(8) for n in range(3 ** min(k, 4))], "k int, n int")
    known = rows.groupBy("k").count()
    joined = common.spread_join(rows, known, "k", "count", most)
    assert sorted(joined.select("k", "n").collect()) == sorted(rows.collect())
