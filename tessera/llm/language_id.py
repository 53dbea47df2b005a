"""Language identification with string kernels.

Two texts are as alike as the n-grams of one to four bytes that both contain, over the geometric
mean of how many each has (the blended-spectrum presence kernel). Some labelled texts of every
language serve as Nystroem landmarks, and ridge regression, one language against the rest,
weighs a text's likeness to each landmark. Both steps are linear in the n-grams that a text
has, so their matrices are multiplied once, and a block of texts is scored by one product of its
presence matrix with the result.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import whole_text, written
from tessera.llm.text_arrays import slices

BUCKETS = 1 << 16
LONGEST = 4
# Texts whose n-grams are multiplied together; their presence matrix takes 16 MB.
BLOCK = 64


def _present(texts: pa.Array):
    """For each text, the hash buckets of its distinct n-grams."""
    seen = np.zeros(BUCKETS, bool)
    for part in slices(texts):
        part = part.lowered()
        data = part.data.astype(np.uint64)
        gram, grams = np.zeros(len(data), np.uint64), []
        for n in range(LONGEST):
            gram = (gram[:len(data) - n] << np.uint64(8)) | data[n:]
            grams.append((((gram + np.uint64(n << 40)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int32))
        for begin, end in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist()):
            seen[:] = False
            for n, buckets in enumerate(grams):
                seen[buckets[begin:max(begin, end - n)]] = True
            yield np.flatnonzero(seen)


def _scaled_products(found: Iterable[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """For each text, given as the buckets it has, the sum of their ``weights`` over the square
    root of their number: the product of the presence matrix with ``weights``, block by block."""
    present = np.zeros((BLOCK, len(weights)), np.float32)
    products, found = [np.zeros((0, weights.shape[1]), np.float32)], iter(found)
    while block := list(islice(found, BLOCK)):
        for row, buckets in zip(present, block):
            row[buckets] = 1
        sizes = np.array([max(len(buckets), 1) for buckets in block], np.float32)
        products.append((present[:len(block)] @ weights) / np.sqrt(sizes)[:, None])
        for row, buckets in zip(present, block):
            row[buckets] = 0
    return np.concatenate(products)


def ngram_buckets():
    """A column function: text to the buckets of its distinct n-grams, as 32-bit integers."""

    @F.arrow_udf("binary")
    def buckets(texts: pa.Array) -> pa.Array:
        return pa.array([found.astype(np.int32).tobytes() for found in _present(texts)], pa.binary())

    return buckets


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each n-gram bucket and a column for each language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with lang_pred and score (0 to 1). A null text, one without any letter, and
        every text of a model without languages is ``und`` with score 0. Of languages that fit
        equally well, the first by name is taken. Repeated rows get the same answer, an empty table
        stays empty, and existing columns named lang_pred or score are replaced."""
        languages, weights = list(self.languages), self.weights

        @F.arrow_udf("struct<lang: string, score: double>")
        def best(texts: pa.Array) -> pa.Array:
            margins = _scaled_products(_present(texts), weights).astype(float)
            likely = np.exp(4 * (margins - margins.max(1, keepdims=True)))
            return pa.StructArray.from_arrays(
                [pa.array([languages[i] for i in margins.argmax(1)], pa.string()), pa.array(1 / likely.sum(1))],
                ["lang", "score"])

        if not languages:
            return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
        has_letter = whole_text(text_col).rlike(r"\p{L}")
        return docs.withColumn("_best", best(whole_text(text_col))).withColumns({
            "lang_pred": F.when(has_letter, F.col("_best.lang")).otherwise("und"),
            "score": F.when(has_letter, F.col("_best.score")).otherwise(0.0)}).drop("_best")


def fit(docs: DataFrame, lang_col: str = "lang", rows_per_language: int = 600, landmarks_per_language: int = 60,
        ridge: float = 0.1, id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """Fit on at most ``rows_per_language`` texts of each language, picked by a hash of their id.
    Rows without a language or a letter are left out."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    picked = (docs.filter(F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
              .withColumn("k", F.row_number().over(order)).filter(F.col("k") <= rows_per_language))
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    sample = written(texts.join(F.broadcast(picked), "id").filter(F.col("text").rlike(r"\p{L}")), "language-sample")
    rows = sample.select("lang", "k", ngram_buckets()("text").alias("b")).orderBy("lang", "k").toArrow()
    lang = np.array(rows["lang"].to_pylist(), object)
    languages = sorted(set(lang))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32))
    found = [np.frombuffer(x.as_buffer(), np.int32) for x in rows["b"]]
    marks = np.concatenate([np.flatnonzero(lang == name)[:landmarks_per_language] for name in languages])
    table = np.zeros((BUCKETS, len(marks)), np.float32)
    for column, i in enumerate(marks):
        table[found[i], column] = 1 / np.sqrt(len(found[i]))
    likeness = _scaled_products(found, table).astype(float)
    target = np.where(lang[:, None] == np.array(languages, object)[None], 1.0, -1.0)
    inner = likeness.T @ likeness + ridge * likeness[marks] + 1e-6 * np.eye(len(marks))
    return LanguageModel(tuple(languages), (table @ np.linalg.solve(inner, likeness.T @ target)).astype(np.float32))
