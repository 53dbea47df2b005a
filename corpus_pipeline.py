"""Prepare a document corpus for training: filter by quality, deduplicate, pack.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; it works on everything
that the stage before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import stages
from tessera.llm.common import written
from tessera.session import read_table

STAGES = [
    ("quality classifier", stages.keep_good_by_compression),
    ("quality rules", stages.keep_good_by_rules),
    ("exact dedup", stages.drop_exact_copies),
    ("near dedup", stages.drop_near_copies),
    ("packing", stages.pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
