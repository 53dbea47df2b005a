"""Text quality from compression: which of two dictionaries shortens a text more?

One Zstandard dictionary is built from good and one from bad labelled texts. Each text is
compressed with both; the difference of the two sizes, normalised by the larger, says which
kind it resembles. A logistic fit on other labelled texts turns that difference into the
probability of good quality. It also sees how far the text shrank at all, since text that
repeats itself shrinks to almost nothing with either dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import fit_logistic, labelled_sample, whole_text

LEVEL = 3
DICTIONARY_BYTES = 112_640
# Dictionaries are built from blocks of so many characters, at most so many of each kind.
BLOCK_CHARS = 4096
BLOCKS = 3000


def compressed_sizes(good: bytes, bad: bytes):
    """A column function: text to (good, bad, size), its bytes with either dictionary and without."""

    @F.arrow_udf("struct<good: int, bad: int, size: int>")
    def sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tools = []
        for content in (good, bad):
            own = zstandard.ZstdCompressionDict(content)
            own.precompute_compress(level=LEVEL)
            tools.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=own, write_content_size=False,
                                                  write_checksum=False, write_dict_id=False))
        for texts in batches:
            out = np.empty((3, len(texts)), np.int32)
            for i, text in enumerate(texts):
                raw = text.as_buffer() if text.is_valid else b""
                out[:, i] = len(tools[0].compress(raw)), len(tools[1].compress(raw)), len(raw)
            yield pa.StructArray.from_arrays([pa.array(x) for x in out], ["good", "bad", "size"])

    return sizes


def _terms(good, bad, size, largest, smallest, log1p):
    """What the calibration sees, alike for numpy arrays and for columns."""
    difference = (bad - good) / (largest(good, bad) + 1)
    left = smallest(good, bad) / (size + 16)
    return [difference * 0 + 1, difference, left, left * left, difference * left, log1p(size) / 10]


@dataclass(frozen=True)
class CompressionQuality:
    """Two dictionaries and the calibration; without dictionaries every text gets ``share``."""

    good: bytes | None
    bad: bytes | None
    weights: tuple[float, ...]
    share: float = 1.0

    def score(self, docs: DataFrame, text_col: str = "text", to: str = "score") -> DataFrame:
        """``docs`` with the probability, 0 to 1, that each whole text is of good quality.

        Null counts as empty text, and empty texts are scored like any other.
        """
        if self.good is None:
            return docs.withColumn(to, F.lit(float(self.share)))
        sized = docs.withColumn("_sizes", compressed_sizes(self.good, self.bad)(whole_text(text_col)))
        return sized.withColumn(to, self._probability(F.col("_sizes"))).drop("_sizes")

    def _probability(self, sizes: Column) -> Column:
        terms = _terms(sizes["good"], sizes["bad"], sizes["size"], F.greatest, F.least, F.log1p)
        total = sum((t * w for t, w in zip(terms, self.weights)), F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _dictionary(blocks: DataFrame) -> bytes | None:
    rows = blocks.orderBy(F.xxhash64("block"), "block").limit(BLOCKS).collect()
    content = [r.block.encode() for r in rows]
    if sum(map(len, content)) < 4096:
        return None
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, content, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: take them as they are
        return b"".join(content)[-DICTIONARY_BYTES:]


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample_rows: int = 8000,
        id_col: str = "doc_id", text_col: str = "text") -> CompressionQuality:
    """Build dictionaries and calibration from at most ``sample_rows`` labelled documents.

    Half of the sample, split by a hash of the text, builds the dictionaries, the other half
    the calibration. When either half lacks a class or has hardly any text, every text gets
    the share of good labels instead, or 1 where nothing is labelled.
    """
    sample = labelled_sample(docs, labels, label_col, sample_rows, id_col, text_col)
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    blocks = sample.filter(half == 0).select("label", F.explode(F.expr(
        f"transform(sequence(1, greatest(length(text), 1), {BLOCK_CHARS}), i -> substring(text, i, {BLOCK_CHARS}))"
    )).alias("block")).filter("block <> ''")
    good, bad = (_dictionary(blocks.filter(F.col("label") == kind)) for kind in (1, 0))
    share = sample.agg(F.avg("label")).first()[0]
    nothing = CompressionQuality(None, None, (), 1.0 if share is None else share)
    if good is None or bad is None:
        return nothing
    rows = (sample.filter(half == 1).select("label", compressed_sizes(good, bad)("text").alias("s"))
            .select("label", "s.*").collect())
    table = np.array(rows, float).reshape(-1, 4)
    if len(set(table[:, 0])) < 2:
        return nothing
    terms = _terms(table[:, 1], table[:, 2], table[:, 3], np.maximum, np.minimum, np.log1p)
    return CompressionQuality(good, bad, tuple(map(float, fit_logistic(np.stack(terms, 1), table[:, 0]))))
