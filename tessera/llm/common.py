"""Helpers shared by the corpus operators: tables between steps, folds, small fits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import run_dir

# The characters that separate words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def written(df: DataFrame, step: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    This cuts the lineage: a lost executor costs only the running step, and later steps
    read the stored rows instead of computing them again.
    """
    path = run_dir(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_join(rows: DataFrame, known: DataFrame, key: str, share: str, most: int = 1 << 20) -> DataFrame:
    """``rows`` joined with the one row that ``known`` has for each ``key``, however uneven the keys.

    ``known[share]`` tells how many rows a key has. Up to ``most`` rows of ``known`` are sent to every
    task. Beyond that, only keys with more than one in ``most`` of all rows are, of which there are
    fewer than ``most``; the others are joined by a shuffle, in which no key weighs much.
    """
    size, total = known.agg(F.count(F.lit(1)), F.coalesce(F.sum(share), F.lit(0))).first()
    if size <= most:
        return rows.join(F.broadcast(known), key)
    frequent = F.col(share) > total // most
    sent = F.broadcast(known.filter(frequent))
    rest = rows.join(sent.select(key), key, "left_anti").join(known.filter(~frequent), key)
    return rows.join(sent, key).unionByName(rest)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, 0 to ``folds`` - 1: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def whole_text(text_col: str) -> Column:
    """The text of a row; null counts as empty."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``rows`` labelled documents as (id, text, label), picked by a hash of their id.

    Only the ids of the sample are sent to the scan of ``docs``, so their size is bounded by
    ``rows`` at any corpus size. Labels other than 0 and 1 are left out.
    """
    picked = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    return written(texts.join(F.broadcast(picked), "id"), "labelled-sample")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 60) -> np.ndarray:
    """Weights of a logistic regression with a few columns, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(h, x.T @ (y - p) - ridge * w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return w
