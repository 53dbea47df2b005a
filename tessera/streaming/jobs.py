"""Stream jobs over the input tables: each runs its stream to the end of the available
input, with progress under the job's run folder, and returns the resulting table.

Captured tables are read as file streams, in micro-batches of a bounded size; pointing the same jobs
at Kafka only changes the source (see :mod:`tessera.sources`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.payload import judge_pins
from tessera.plans.topic_jobs import publish_requests
from tessera.session import read_table, run_dir
from tessera.sinks import read_batches, write_batch
from tessera.sources import read_table_stream, read_topic_stream
from tessera.streaming import delivery_streams
from tessera.streaming import topic_streams as S
from tessera.streaming.runner import persisted, run_stream

_PUBLISHED_SCHEMA = (
    "request_id bigint, category string, index bigint, unique_id string, title string, "
    "description string, follower_count string, tag_list string, is_image_or_video string, "
    "image_src string, downloaded bigint, save_location string, value binary"
)
_REQUEST_QUARANTINE_SCHEMA = "request_id bigint, body string, reason string"


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_stream(spark, path=os.path.join(tables_dir, "pin_messages.parquet"))


def read_topic_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message once, with its envelope, delivered by a resumable stream."""
    out = run_dir(spark, "topic_mirror")
    S.mirror_topic(_topic(spark, tables_dir), out)
    return S.read_mirror(spark, out)


def stream_topic_to_append_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The append table of payloads and their eleven text fields."""
    out = run_dir(spark, "append_table")
    S.stream_to_append_table(_topic(spark, tables_dir), out)
    return S.read_append_table(spark, out)


def _archived(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    # Progress lies beside the target, under a name that no landing prefix matches.
    parent, name = target.rstrip("/").rsplit("/", 1)
    S.archive_topic(_topic(spark, tables_dir), target, f"{parent}/_archive_progress/{name}")
    return S.read_archive(spark, target)


def archive_topic_stream(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The landing archive written by the archiving stream, read back."""
    return _archived(spark, tables_dir, target or f"{run_dir(spark, 'archive_stream')}/landing/pin_archive_V2")


def archive_topic_to_landing(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Archive every pin payload on the topic into JSON Lines objects under ``target``.

    Progress is recorded beside the archive, so running it again into the same target
    resumes where it stopped and never rewrites earlier objects.
    """
    return _archived(spark, tables_dir, target or f"{run_dir(spark, 'archive')}/landing/pin_archive_V2")


def stream_rejects_to_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of messages whose payload fails validation."""
    out = run_dir(spark, "rejects_stream")
    S.stream_rejects(_topic(spark, tables_dir), out)
    return S.read_quarantine(spark, out)


def stream_latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest accepted record per pin, upserted per micro-batch."""
    out = run_dir(spark, "latest_stream")
    S.stream_latest_per_key(_topic(spark, tables_dir), out)
    return S.read_latest(spark, out)


def stream_category_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages and distinct pins per category and UTC hour."""
    out = run_dir(spark, "hourly_stream")
    S.stream_category_counts_hourly(_topic(spark, tables_dir), out)
    return S.read_category_counts_hourly(spark, out)


def topic_throughput_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and payload bytes per topic partition and UTC minute."""
    out = run_dir(spark, "throughput_stream")
    S.stream_throughput(_topic(spark, tables_dir), out)
    return S.read_throughput(spark, out)


def fan_out_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows held by the append sink and by the keyed sink after both consumed the topic."""
    out = run_dir(spark, "fan_out")
    S.fan_out(lambda: _topic(spark, tables_dir), out)
    sinks = {
        "append": S.read_append_table(spark, f"{out}/append"),
        "keyed": S.read_keyed_sink(spark, f"{out}/keyed", read_table(spark, tables_dir, "keyed_cells")),
    }
    counts = [table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("sink"), "rows")
              for name, table in sinks.items()]
    return counts[0].unionByName(counts[1])


def stream_requests_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate arriving requests, publish accepted ones once each, quarantine the rest."""
    out = run_dir(spark, "requests_stream")
    schema = read_table(spark, tables_dir, "pin_requests").schema
    stream = read_table_stream(spark, os.path.join(tables_dir, "pin_requests.parquet"), schema)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        judged = persisted(judge_pins(batch.select("request_id", "body"), "body"))
        published, quarantined = publish_requests(judged)
        write_batch(published, f"{out}/topic", batch_id)
        write_batch(quarantined, f"{out}/quarantine", batch_id)
        judged.unpersist()

    run_stream(stream, on_batch, f"{out}/_checkpoint", "requests_to_topic")
    return read_batches(spark, f"{out}/topic", _PUBLISHED_SCHEMA)


def stream_undelivered_requests(spark: SparkSession, tables_dir: str, window_seconds: int = 600) -> DataFrame:
    """Posts that never reached the topic, from the request log and the topic read side by side."""
    out = run_dir(spark, "undelivered_requests")
    streams = [read_table_stream(spark, os.path.join(tables_dir, f"{name}.parquet"), read_table(spark, tables_dir, name).schema)
               for name in ("pin_requests", "traced_messages")]
    delivery_streams.watch_deliveries(*streams, out, window_seconds)
    return delivery_streams.read_undelivered(spark, out, window_seconds)
