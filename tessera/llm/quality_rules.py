"""Quality rules for text: fixed limits on counts, then a regression on hashed n-grams.

The base rules reject texts of few words and texts that repeat themselves. What passes is judged
by a logistic regression on the shares of a text's words and three-byte n-grams, both hashed,
trained on labelled documents and calibrated on others. One pass over Arrow batches yields the
counts and the score of whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import fit_logistic, labelled_sample, whole_text, written
from tessera.llm.text_arrays import TextSlice, Words, mix, slices, words

# Hash buckets of the words, and as many again for the n-grams.
BUCKETS = 1 << 16
# Shares that the training works on at a time, so that it needs little memory.
SHARES_AT_ONCE = 1 << 18
WINDOW = 5
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True
# White space and the bytes that continue a character count for no character of a word.
_IS_WORD_CHAR = np.ones(256, bool)
_IS_WORD_CHAR[[9, 10, 11, 12, 13, 32, *range(0x80, 0xC0)]] = False


def _sums(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values)))
    return total[np.maximum(begins, ends)] - total[begins]


def _repeated_lines(text: bytes) -> int:
    seen, repeated = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated += 1
        elif line.strip():
            seen.add(line)
    return repeated


def _repeated_words(found: Words) -> np.ndarray:
    """Per text, the words that lie in a window which occurs more than once in that text."""
    hashes, first, bounds = found.windows(WINDOW)
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    hashes = mix(hashes + text * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    again = np.zeros(len(hashes), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(len(found.hashes) + WINDOW + 1, np.int64)
    np.add.at(edges, first[again], 1)
    np.add.at(edges, first[again] + WINDOW, -1)
    covered = np.cumsum(edges)[:len(found.hashes)] > 0
    return _sums(covered, found.bounds[:-1], found.bounds[1:])


def _counts(part: TextSlice, found: Words) -> list[np.ndarray]:
    begins, ends = part.offsets[:-1], part.offsets[1:]
    raw = part.data.tobytes()
    lines = [_repeated_lines(raw[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
    return [np.diff(found.bounds), _sums(_IS_WORD_CHAR[part.data], begins, ends),
            _sums(_IS_SYMBOL[part.data], begins, ends), np.array(lines), _repeated_words(found)]


def _buckets(part: TextSlice, found: Words) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For words and for n-grams: the bucket of each, and where each text begins and ends."""
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    data = part.data.astype(np.uint64)
    grams = data[:-2] | (data[1:-1] << np.uint64(8)) | (data[2:] << np.uint64(16))
    ends = np.maximum(part.offsets[1:] - 2, part.offsets[:-1])
    return [((found.hashes >> shift).astype(np.int64), found.bounds[:-1], found.bounds[1:]),
            (((grams * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int64) + BUCKETS,
             np.minimum(part.offsets[:-1], len(grams)), np.minimum(ends, len(grams)))]


def judge(weights: np.ndarray):
    """A column function: text to its counts and the margin of the regression."""
    names = [*COUNTS, "margin"]

    @F.arrow_udf(f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}, margin: double>")
    def judged(texts: pa.Array) -> pa.Array:
        columns = [[] for _ in names]
        for part in slices(texts):
            found = words(part)
            margin = np.zeros(part.count)
            for buckets, begins, ends in _buckets(part, found):
                margin += _sums(weights[buckets].astype(float), begins, ends) / np.maximum(ends - begins, 1)
            for column, values in zip(columns, [*_counts(part, found), margin]):
                column.append(values)
        kinds = [np.int64] * len(COUNTS) + [np.float64]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, k), *c]).astype(k)) for c, k in zip(columns, kinds)], names)

    return judged


def shares():
    """A column function: text to its buckets and their shares among its words or n-grams."""

    @F.arrow_udf("struct<buckets: binary, shares: binary>")
    def found_shares(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in (part for texts in batches for part in slices(texts)):
            both, buckets, values = _buckets(part, words(part)), [], []
            for k in range(part.count):
                kinds = [np.unique(b[i[k]:j[k]], return_counts=True) for b, i, j in both]
                buckets.append(np.concatenate([b for b, _ in kinds]).astype(np.int32).tobytes())
                values.append(np.concatenate([n / max(n.sum(), 1) for _, n in kinds]).astype(np.float32).tobytes())
            yield pa.StructArray.from_arrays([pa.array(buckets, pa.binary()), pa.array(values, pa.binary())],
                                             ["buckets", "shares"])

    return found_shares


def _sparse(rows: pa.Table, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shares of those ``rows`` that ``part`` marks, as (row, bucket, share)."""
    rows = rows.filter(pa.array(part))
    buckets = [np.frombuffer(x.as_buffer(), np.int32) for x in rows["buckets"]]
    values = [np.frombuffer(x.as_buffer(), np.float32) for x in rows["shares"]]
    row = np.repeat(np.arange(len(buckets), dtype=np.int32), [len(x) for x in buckets])
    return row, np.concatenate(buckets), np.concatenate(values)


def _weighted(to: np.ndarray, weights: np.ndarray, by: np.ndarray, share: np.ndarray, size: int) -> np.ndarray:
    """For each place in ``to``, the sum of its shares times the weights that ``by`` points at."""
    total = np.zeros(size)
    for i in range(0, len(share), SHARES_AT_ONCE):
        j = i + SHARES_AT_ONCE
        total += np.bincount(to[i:j], weights[by[i:j]] * share[i:j], size)
    return total


def _train(row: np.ndarray, bucket: np.ndarray, share: np.ndarray, label: np.ndarray, steps: int = 80) -> np.ndarray:
    """Logistic regression on sparse shares by gradient steps scaled per bucket."""
    w, seen, bias, bias_seen = np.zeros(2 * BUCKETS), np.full(2 * BUCKETS, 1e-8), 0.0, 1e-8
    for _ in range(steps):
        margin = _weighted(row, w, bucket, share, len(label)) + bias
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label
        slope = _weighted(bucket, error, row, share, len(w)) / len(label) + 1e-7 * w
        seen += slope * slope
        w -= 2 * slope / np.sqrt(seen)
        bias_seen += error.mean() ** 2
        bias -= 0.5 * error.mean() / np.sqrt(bias_seen)
    return w


@dataclass(frozen=True)
class QualityRules:
    """Weights of the buckets and the calibration (intercept, slope) of their sum."""

    weights: np.ndarray
    calibration: tuple[float, float]
    least_words: int = 10
    most_repeated_percent: int = 20
    least_probability: float = 0.5

    def apply(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
        probability (of good quality, calibrated) and kept. Null counts as text without words."""
        judged = docs.withColumn("_j", judge(self.weights)(whole_text(text_col)))
        out = judged.withColumns({c: F.col(f"_j.{c}") for c in COUNTS})
        a, b = self.calibration
        return out.withColumns({
            "base_failed": (F.col("n_words") < self.least_words)
            | (100 * F.col("n_repeat_words") > self.most_repeated_percent * F.col("n_words")),
            "probability": 1 / (1 + F.exp(-(a + b * F.col("_j.margin")))),
        }).withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= self.least_probability)).drop("_j")


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample_rows: int = 6000,
        id_col: str = "doc_id", text_col: str = "text") -> QualityRules:
    """Train on at most ``sample_rows`` labelled documents that pass the base rules.

    Of these, one in four, by a hash of the text, calibrates the probability and the rest
    train the weights. Without both labels in either part, every text gets probability 1, and
    only the base rules decide.
    """
    only_rules = QualityRules(np.zeros(2 * BUCKETS, np.float32), (100.0, 0.0))
    sample = labelled_sample(docs, labels, label_col, sample_rows, id_col, text_col)
    passed = written(only_rules.apply(sample).filter("NOT base_failed").select("label", "text"), "quality-sample")
    rows = (passed.select("label", (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("check"), shares()("text").alias("s"))
            .select("label", "check", "s.*").toArrow())
    label, check = np.array(rows["label"].to_pylist(), float), np.array(rows["check"].to_pylist(), bool)
    if min((len(set(label[part])) for part in (check, ~check)), default=0) < 2:
        return only_rules
    weights = _train(*_sparse(rows, ~check), label[~check])
    row, bucket, share = _sparse(rows, check)
    margin = _weighted(row, weights, bucket, share, int(check.sum()))
    a, b = fit_logistic(np.stack([np.ones(len(margin)), margin], 1), label[check])
    return QualityRules(weights.astype(np.float32), (float(a), float(b)))
