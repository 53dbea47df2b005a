"""Operators on pin records: publishing as messages, and unions across sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.schema import PIN_FIELDS


def to_message_value(records: DataFrame) -> DataFrame:
    """Add ``value``: the record's eleven fields as UTF-8 bytes of one JSON object.

    Null fields are written as JSON null, so every message carries all eleven members.
    """
    body = F.to_json(F.struct(*[F.col(f) for f in PIN_FIELDS]), {"ignoreNullFields": "false"})
    return records.withColumn("value", F.encode(body, "UTF-8"))


def as_messages(records: DataFrame, topic: str) -> DataFrame:
    """Records as keyless messages for ``topic`` (columns key, value, topic)."""
    return to_message_value(records).select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"))


def union_sources(**sources: DataFrame) -> DataFrame:
    """Union record tables by column name, tagging each row with its source name."""
    out = None
    for name, df in sources.items():
        tagged = df.select(F.lit(name).alias("source"), *[F.col(f) for f in PIN_FIELDS])
        out = tagged if out is None else out.unionByName(tagged)
    return out
