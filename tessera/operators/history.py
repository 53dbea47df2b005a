"""The history of each pin's record, from the messages that carry it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import with_positions
from tessera.operators.topic import accepted_messages
from tessera.schema import PIN_FIELDS

_FIELDS = [f for f in PIN_FIELDS if f != "unique_id"]


def change_history(messages: DataFrame) -> DataFrame:
    """One row per stretch of messages in which a pin's record stayed the same.

    A pin's messages are taken by (timestamp, partition, offset). Their positions are found over
    range partitions, and neighbours meet in a join on pin and position, so the messages of a pin
    that is posted very often spread over many tasks.
    """
    accepted = accepted_messages(messages)
    digest = F.sha2(F.to_json(F.struct(*_FIELDS), {"ignoreNullFields": "false"}), 256)
    placed = with_positions(accepted.withColumn("_digest", digest), ["timestamp", "partition", "offset", "topic"],
                            out_col="_at", start=1, groups=["unique_id"])
    before = placed.select("unique_id", (F.col("_at") + 1).alias("_at"), F.col("_digest").alias("_before"))
    begins = placed.join(before, ["unique_id", "_at"], "left").filter(~F.col("_digest").eqNullSafe(F.col("_before")))
    versions = with_positions(begins.drop("_before", "_digest"), ["_at"], out_col="version", start=1, groups=["unique_id"])
    totals = placed.groupBy("unique_id").agg(F.max("_at").alias("_last"))
    after = versions.select("unique_id", (F.col("version") - 1).alias("version"), F.col("timestamp").alias("valid_to"),
                            F.col("_at").alias("_next"))
    spans = versions.join(after, ["unique_id", "version"], "left").join(totals, "unique_id")
    count = F.coalesce("_next", F.col("_last") + 1) - F.col("_at")
    return spans.select("unique_id", "version", F.col("timestamp").alias("valid_from"), "valid_to",
                        count.alias("messages"), *_FIELDS)
