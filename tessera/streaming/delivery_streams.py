"""Watch the request log and the topic side by side for posts that never arrived.

The API hands posts to the topic without waiting, so a post can be lost without an error. Each
request and each message is reduced to what counts: a request to its time and body, the messages
of a request to their earliest time. Both are joined per request by taking minima and maxima, so
the outcome is the same for any order of arrival and any split into batches, and a report ends by
itself when a timely message is read after all.

The join is kept as one small table per batch, merged into a base every few hundred batches. In
the base, a delivered request keeps its id and times but not its body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sinks import compact_batches, read_merged, write_batch
from tessera.streaming.runner import run_stream

_STATE_SCHEMA = ("request_id bigint, request struct<received_at: timestamp, body: string>, "
                 "first_message timestamp, newest_message timestamp")


def _in_time(window_seconds: int) -> Column:
    """Whether a message came at most the window after its request; null without either."""
    return F.col("first_message") <= F.col("request.received_at") + F.make_dt_interval(secs=F.lit(window_seconds))


def _merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("request_id").agg(
        F.max("request").alias("request"), F.min("first_message").alias("first_message"),
        F.max("newest_message").alias("newest_message"))


def _settle(window_seconds: int):
    """Merge, and drop the bodies of delivered requests: no later row can undo a delivery."""
    def merge(parts: DataFrame) -> DataFrame:
        body = F.when(~F.coalesce(_in_time(window_seconds), F.lit(False)), F.col("request.body"))
        request = F.when(F.col("request").isNotNull(), F.struct(F.col("request.received_at"), body.alias("body")))
        return _merge(parts).withColumn("request", request)

    return merge


def watch_deliveries(requests: DataFrame, messages: DataFrame, out: str, window_seconds: int = 600,
                     every: str | None = None) -> StreamingQuery:
    """Take in the streams ``requests`` (request_id, received_at, body) and ``messages`` (request_id,
    timestamp) until caught up, or keep running with one batch per ``every``.

    Both are read by one query with one checkpoint, so a restart resumes both where they stopped.
    """
    nothing = F.lit(None).cast("timestamp")
    posted = requests.select("request_id", F.struct("received_at", "body").alias("request"),
                             nothing.alias("first_message"), nothing.alias("newest_message"))
    # Messages without a known request deliver nothing, but they show how far the topic is.
    arrived = messages.select("request_id", F.lit(None).cast(posted.schema["request"].dataType).alias("request"),
                              F.col("timestamp").alias("first_message"), F.col("timestamp").alias("newest_message"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        compact_batches(batch.sparkSession, f"{out}/deliveries", _STATE_SCHEMA, _settle(window_seconds), batch_id)
        write_batch(_merge(batch), f"{out}/deliveries", batch_id)

    return run_stream(posted.unionByName(arrived), on_batch, f"{out}/_checkpoint", "undelivered_requests", every)


def read_undelivered(spark: SparkSession, out: str, window_seconds: int = 600) -> DataFrame:
    """The reports that stand now: (request_id, received_at, body) of each request that no message
    followed within the window, once the topic has moved on by more than the window.

    ``window_seconds`` is that of :func:`watch_deliveries`.
    """
    state = read_merged(spark, f"{out}/deliveries", _STATE_SCHEMA, _merge)
    newest = F.timestamp_micros(F.lit(state.agg(F.unix_micros(F.max("newest_message"))).first()[0]).cast("bigint"))
    due = F.col("request.received_at") + F.make_dt_interval(secs=F.lit(window_seconds)) < newest
    return state.filter(due & ~F.coalesce(_in_time(window_seconds), F.lit(False))).select(
        "request_id", "request.received_at", "request.body")
