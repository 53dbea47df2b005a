"""Classifiers and rules on given tables and on odd texts."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import compression_quality, jobs, language_id, quality_rules, stages, toxicity
from tessera.llm.common import fold
from tessera.session import read_table

ODD = [(1, None), (2, ""), (3, "12 !?"), (4, "word " * 30_000), (5, "word"), (5, "word")]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.1")
    return read_table(spark, sf, "documents"), read_table(spark, sf, "labels")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id int, text string")


def _held_out_accuracy(scored, labels, column, predicted):
    rows = scored.filter(fold("doc_id", 4) == 2).join(labels, "doc_id").filter(F.col(column).isNotNull())
    return rows.agg(F.avg((predicted == (F.col(column) == 1)).cast("int"))).first()[0]


def test_compression_quality(tables, odd):
    docs, labels = tables
    model = compression_quality.fit(docs, labels.filter(fold("doc_id", 4) != 2))
    assert _held_out_accuracy(model.score(docs), labels, "quality", F.col("score") >= 0.7) > 0.97
    assert all(0 <= r.score <= 1 for r in model.score(odd).collect())
    assert [r.score for r in compression_quality.fit(odd, labels.limit(0)).score(odd).collect()] == [1.0] * len(ODD)


def test_quality_rules(spark, tables, odd):
    docs, labels = tables
    rules = quality_rules.fit(docs, labels.filter(fold("doc_id", 4) != 2))
    assert _held_out_accuracy(rules.apply(docs), labels, "quality", F.col("kept")) > 0.97
    assert {r.doc_id: r.n_words for r in rules.apply(odd).collect()} == {1: 0, 2: 0, 3: 2, 4: 30_000, 5: 1}
    text = "a b c d e f\n#é x\n#é x\n \n\na b c d e z"
    row = rules.apply(spark.createDataFrame([(text,)], "text string")).first()
    assert [row[c] for c in quality_rules.COUNTS] == [16, 18, 2, 1, 10]


def test_rules_stage_learns_from_documents_that_are_no_longer_there(spark, tables, data_dir):
    docs, labels = tables
    for quality, least, most in [(0, 0, 0.05), (1, 0.95, 1)]:
        left = docs.join(labels.filter(F.col("quality") == quality), "doc_id", "left_semi")
        kept = stages.keep_good_by_rules(spark, left, os.path.join(data_dir, "sf0.1"))
        assert least <= kept.count() / left.count() <= most


def test_toxicity(spark, tables, odd):
    docs, labels = tables
    lexicon = toxicity.fit(docs, labels.filter(fold("doc_id", 4) != 2))
    assert _held_out_accuracy(lexicon.score(docs), labels, "toxic", F.col("score") >= 0.5) > 0.97
    assert all(r.score < 0.5 for r in lexicon.score(odd).collect())
    # Insults made up for the test, one with look-alike letters and digits.
    said = spark.createDataFrame([("you 1dіot, you m0rоn",), ("put it in the trash can",)], "text string")
    assert [r.score >= 0.5 for r in toxicity.ToxicityLexicon().score(said).collect()] == [True, False]


def test_disguised_insults(spark):
    # Insults made up for the test: other widths and styles, accents, signs, invisible and single letters.
    disguised = ["ｉｄｉｏｔ", "ïdiot", "i\u0308diot", "id!ot", "i.d.i.o.t", "I D I O T", "id\u200biot", "𝐢𝐝𝐢𝐨𝐭", "ⓘⓓⓘⓞⓣ", "$tup1d", "stup|d"]
    harmless = ["idyll", "what an idea!", "i do it", "vitamin a, b, c and d", "$100 or 20€ each", "très bien, c'est l'été"]
    table = spark.createDataFrame([(f"you are an {text} indeed",) for text in disguised + harmless], "text string")
    found = [r.score >= 0.5 for r in toxicity.ToxicityLexicon().score(table).collect()]
    assert found == [True] * len(disguised) + [False] * len(harmless)


def test_held_out_labels_leave_scores_unchanged(spark, data_dir, scratch):
    """Labels of the held-out folds turned round, and languages there replaced."""
    sf = os.path.join(data_dir, "sf0.01")
    docs, labels = read_table(spark, sf, "documents"), read_table(spark, sf, "labels")
    hidden = {"toxic": fold("doc_id", 5) == 0, "quality": fold("doc_id", 4) == 2}
    docs.withColumn("lang", F.when(hidden["toxic"], "xx").otherwise(F.col("lang"))).write.parquet(
        os.path.join(scratch, "documents.parquet"))
    labels.withColumns({c: F.when(h, 1 - F.col(c)).otherwise(F.col(c)) for c, h in hidden.items()}).write.parquet(
        os.path.join(scratch, "labels.parquet"))
    for job in (jobs.toxicity_scores, jobs.languages, jobs.compression_quality_scores):
        assert sorted(job(spark, sf).collect()) == sorted(job(spark, scratch).collect())


def test_language_margins_equal_kernel_products(monkeypatch):
    texts = ["the cat", "", "das Haus und der Hund", "the cat", "é" * 5]
    found = list(language_id._present(pa.array(texts)))
    weights = np.random.default_rng(1).normal(size=(language_id.BUCKETS, 3)).astype(np.float32)
    monkeypatch.setattr(language_id, "BLOCK", 2)
    expected = [sum((weights[b] for b in buckets), np.zeros(3)) / max(len(buckets), 1) ** 0.5 for buckets in found]
    assert np.allclose(language_id._scaled_products(found, weights), expected, atol=1e-4)
    assert language_id._scaled_products([], weights).shape == (0, 3)


def test_toxic_words_of_two_or_three_letters(spark):
    # Insults and texts made up for the test.
    names = ["".join(x) for x in itertools.product("bdfg", "aeu", "klmn", "aeu")]
    said = [(i, f"{name} is a {('zog', '混蛋')[i % 2]} today", 1) for i, name in enumerate(names[:60])]
    said += [(i + 60, f"{name} is a {('zogra', '朋友')[i % 2]} today", 0) for i, name in enumerate(names[60:120])]
    docs = spark.createDataFrame(said, "doc_id int, text string, toxic int")
    scored = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic")).score(docs).collect()
    assert [r.toxic for r in scored] == [int(r.score >= 0.5) for r in scored]


def test_languages(tables, odd):
    docs, labels = tables
    model = language_id.fit(docs.filter(fold("doc_id", 4) != 2))
    right = model.predict(docs).filter(fold("doc_id", 4) == 2).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    assert {r.doc_id for r in model.predict(odd).filter("lang_pred = 'und' AND score = 0").collect()} == {1, 2, 3}
