"""Pipeline stages of (spark, docs, tables_dir) made from the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import compression_quality, exact_dedup, near_dedup, packing, quality_rules
from tessera.session import read_table


def _with_text(docs: DataFrame) -> DataFrame:
    """Whole rows as one column beside their text, so that no name can clash."""
    return docs.select(F.struct("*").alias("doc"), "text")


def keep_good_by_compression(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the compression classifier, fitted on all labels, scores 0.5 or more."""
    model = compression_quality.fit(docs, read_table(spark, tables_dir, "labels"))
    return model.score(_with_text(docs)).filter("score >= 0.5").select("doc.*")


def keep_good_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, fitted on all labelled documents.

    Earlier stages may have taken nearly all bad examples out of ``docs``, so the rules learn
    from the whole table.
    """
    rules = quality_rules.fit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return rules.apply(_with_text(docs)).filter("kept").select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group linked by 80 % of their five-word shingles."""
    return near_dedup.drop_near_copies(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 1024 ids with the documents in them; the vocabulary is in TOKENIZER_DIR."""
    return packing.sequences(packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
