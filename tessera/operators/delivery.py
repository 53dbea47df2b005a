"""How well messages get through: consumers behind the topic, and posts on their way to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.topic import distinct_messages, utc_floor

_PARTITION = ["topic", "partition"]


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per consumer group and partition: committed offset, end of the partition, lag, and the
    number and least timestamp of the messages still to be read.

    The last commit counts, even if it is a rewind. A group without an offset stands at the
    partition's first message. Messages are counted once per stretch between two groups'
    positions and the stretches then added up, so they are never repeated per group.
    """
    last = commits.groupBy("consumer_group", *_PARTITION).agg(
        F.max(F.struct("commit_id", "committed_offset")).getField("committed_offset").alias("committed_offset"))
    ends = messages.groupBy(*_PARTITION).agg(F.min("offset").alias("_first"), (F.max("offset") + 1).alias("end_offset"))
    groups = commits.select("consumer_group", "topic").distinct().join(ends, "topic")
    groups = groups.join(last, ["consumer_group", *_PARTITION], "left").withColumn(
        "_position", F.coalesce("committed_offset", "_first"))
    # One position per group, so the arrays are as short as the list of consumer groups.
    positions = groups.groupBy(*_PARTITION).agg(F.sort_array(F.collect_set("_position")).alias("_positions"))
    passed = F.size(F.filter("_positions", lambda p: p <= F.col("offset")))
    stretches = (distinct_messages(messages, ["timestamp"]).join(positions, _PARTITION)
                 .groupBy(*_PARTITION, passed.alias("_passed"))
                 .agg(F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_oldest")))
    ahead = groups.join(positions, _PARTITION).withColumn("_rank", F.array_position("_positions", F.col("_position")))
    pending = ahead.join(stretches, _PARTITION, "left").groupBy(
        "consumer_group", *_PARTITION, "committed_offset", "end_offset", "_position").agg(
        F.sum(F.when(F.col("_passed") >= F.col("_rank"), F.col("_n")).otherwise(0)).alias("pending_messages"),
        F.min(F.when(F.col("_passed") >= F.col("_rank"), F.col("_oldest"))).alias("oldest_pending"))
    lag = F.greatest(F.col("end_offset") - F.col("_position"), F.lit(0)).cast("bigint")
    return pending.select("consumer_group", "topic", F.col("partition").cast("int").alias("partition"),
                          "committed_offset", "end_offset", lag.alias("lag"), "pending_messages", "oldest_pending")


def ingest_latency(requests: DataFrame, traced: DataFrame) -> DataFrame:
    """Milliseconds from a request to its first message: median, 95th percentile and maximum
    per topic partition and UTC hour of the request.

    A percentile is the least latency that so many percent of the latencies do not exceed. It is
    taken from counts per distinct latency, which each task sums up before the shuffle.
    """
    first = traced.groupBy("request_id").agg(F.min(F.struct("timestamp", *_PARTITION, "offset")).alias("m"))
    received = requests.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
    millis = F.floor((F.unix_micros("m.timestamp") - F.unix_micros("received_at")) / 1000).cast("bigint")
    group = [*_PARTITION, "hour"]
    counts = received.join(first, "request_id").groupBy(
        "m.topic", "m.partition", utc_floor("received_at", 3_600_000_000).alias("hour"), millis.alias("ms")).agg(
        F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    ranked = counts.withColumn("_all", F.sum("n").over(whole)).withColumn("_upto", F.sum("n").over(whole.orderBy("ms")))

    def percentile(percent: int):
        return F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, F.col("ms")))

    return ranked.groupBy(*group).agg(F.sum("n").alias("requests"), percentile(50).alias("median_ms"),
                                      percentile(95).alias("p95_ms"), F.max("ms").alias("max_ms"))
