"""Streaming jobs fed by the topic: mirror, append table, archive, quarantine, latest
record per pin, windowed counts, throughput, and the two-sink fan-out.

Each job takes a streaming DataFrame with the topic envelope (from Kafka or a capture, see
:mod:`tessera.sources`) and an output root. It stops when caught up, or keeps running with one
batch per ``every`` where that interval is given. Its outputs are one folder per micro-batch;
the ``read_*`` helpers turn those folders into the job's current table, combining
per-batch results so that the answer does not depend on batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.payload import is_json_object, judge_pins, parsed, pin_texts, utf8_text
from tessera.operators import keyed as K
from tessera.operators import topic as TOP
from tessera.schema import APPEND_TABLE_COLUMNS, ENVELOPE_STRUCT, PIN_FIELDS, PIN_TYPES
from tessera.sinks import compact_batches, read_batches, read_merged, write_batch
from tessera.streaming.runner import once_per_message, run_stream

ENVELOPE = [f.name for f in ENVELOPE_STRUCT.fields]
_VERSION = ("timestamp", "partition", "offset")


# Mirror of the topic ------------------------------------------------------------------

def mirror_topic(stream: DataFrame, out: str, every: str | None = None) -> StreamingQuery:
    """Deliver every message once, with its envelope, into ``out/messages``."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*ENVELOPE), f"{out}/messages", batch_id)

    return run_stream(stream, once_per_message(on_batch, f"{out}/_delivered"), f"{out}/_checkpoint", "mirror_topic", every)


def read_mirror(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/messages", ENVELOPE_STRUCT)


# Append table and quarantine ----------------------------------------------------------

_APPEND_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in APPEND_TABLE_COLUMNS])
_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()), T.StructField("converted_value", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def _decoded(batch: DataFrame) -> DataFrame:
    staged = parsed(batch.withColumn("converted_value", utf8_text(F.col("value"))), "converted_value")
    return staged.withColumn("_is_object", is_json_object(F.col("_v"))).drop("_v")


def _judged(batch: DataFrame) -> DataFrame:
    # Without the text, which takes as much room as the bytes and is cheaply made from them again.
    return _decoded(batch).drop("converted_value")


def _with_text(judged: DataFrame) -> DataFrame:
    return judged.withColumn("converted_value", utf8_text(F.col("value")))


def append_rows(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch into append-table rows (UTF-8 JSON objects) and quarantined messages."""
    return _split_append_rows(_decoded(batch))


def _split_append_rows(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    good = pin_texts(decoded.filter(F.col("_is_object")).select("converted_value"), "converted_value")
    reason = F.when(F.col("converted_value").isNull(), F.lit("payload is not UTF-8")).otherwise(
        F.lit("payload is not one JSON object"))
    bad = decoded.filter(~F.col("_is_object")).select(
        "topic", "partition", "offset", "timestamp", "value", "converted_value", reason.alias("reason"))
    return good.select(*APPEND_TABLE_COLUMNS), bad


def stream_to_append_table(stream: DataFrame, out: str, every: str | None = None,
                           sink: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Append each message's payload and its eleven fields as text to ``out/append``;
    payloads that are not UTF-8 or not one JSON object go to ``out/quarantine``.

    ``sink(rows, batch_id)`` takes the rows instead of ``out/append``, for example into a database by
    :func:`tessera.sinks.external.append_jdbc_batch`. A batch that failed midway is handed over again
    with the same id.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = _split_append_rows(_with_text(batch))
        if sink is None:
            write_batch(good, f"{out}/append", batch_id)
        else:
            sink(good, batch_id)
        write_batch(bad, f"{out}/quarantine", batch_id)

    once = once_per_message(on_batch, f"{out}/_delivered", _judged)
    return run_stream(stream, once, f"{out}/_checkpoint", "append_table", every)


def read_append_table(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/append", _APPEND_SCHEMA)


# Rejects to quarantine -----------------------------------------------------------------

def quarantine_rows(batch: DataFrame) -> DataFrame:
    """Messages of a batch whose payload is not an accepted pin record, with a reason."""
    judged = judge_pins(batch.withColumn("converted_value", utf8_text(F.col("value"))), "converted_value")
    reason = F.when(F.col("converted_value").isNull(), F.lit("payload is not UTF-8")).otherwise(F.col("reason"))
    return judged.filter(~F.col("accepted")).select(
        "topic", "partition", "offset", "timestamp", "value", "converted_value", reason.alias("reason"))


def stream_rejects(stream: DataFrame, out: str, every: str | None = None) -> StreamingQuery:
    """Append every message that fails validation to ``out/quarantine``."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(quarantine_rows(batch), f"{out}/quarantine", batch_id)

    return run_stream(stream, once_per_message(on_batch, f"{out}/_delivered"), f"{out}/_checkpoint", "rejects", every)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", _QUARANTINE_SCHEMA)


# Archive into the landing zone ---------------------------------------------------------

def archive_lines(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One JSON Lines line per archivable payload, and the quarantined rest.

    A payload that is UTF-8 and one JSON object is kept unchanged except that line breaks,
    which valid JSON can only hold as white space between tokens, become spaces.
    """
    return _split_archive_lines(_decoded(batch))


def _split_archive_lines(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    line = F.regexp_replace(F.col("converted_value"), "[\r\n]+", " ")
    good = decoded.filter(F.col("_is_object")).select(line.alias("value"))
    reason = F.when(F.col("converted_value").isNull(), F.lit("payload is not UTF-8")).otherwise(
        F.lit("payload is not one JSON object"))
    bad = decoded.filter(~F.col("_is_object")).select(
        "topic", "partition", "offset", "timestamp", "value", "converted_value", reason.alias("reason"))
    return good, bad


def archive_topic(stream: DataFrame, target: str, out: str,
                  records_per_object: int = 100_000, every: str | None = None) -> StreamingQuery:
    """Copy payloads into JSON Lines objects under ``target/batch_id=<id>/``.

    Each batch writes objects of its own, so objects of earlier batches are never
    overwritten and may be purged while the stream runs. Bad payloads go to
    ``out/quarantine`` with their partition and offset.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        good, bad = _split_archive_lines(_with_text(batch))
        path = f"{target.rstrip('/')}/batch_id={batch_id:012d}"
        good.write.mode("overwrite").option("maxRecordsPerFile", records_per_object).text(path)
        write_batch(bad, f"{out}/quarantine", batch_id)

    once = once_per_message(on_batch, f"{out}/_delivered", _judged)
    return run_stream(stream, once, f"{out}/_checkpoint", "archive_topic", every)


def read_archive(spark: SparkSession, target: str) -> DataFrame:
    """The archive read back: one row per line, the eleven fields by name as text."""
    lines = spark.read.text(f"{target.rstrip('/')}/batch_id=*")
    return pin_texts(lines, "value").select(*PIN_FIELDS)


# Latest accepted record per pin ---------------------------------------------------------

_LATEST_SCHEMA = T.StructType(
    [T.StructField("unique_id", T.StringType()), T.StructField("partition", T.IntegerType()),
     T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(f, PIN_TYPES[f]) for f in PIN_FIELDS if f != "unique_id"]
)


def batch_winners(batch: DataFrame) -> DataFrame:
    """The greatest (timestamp, partition, offset) accepted message per pin in a batch."""
    judged = judge_pins(batch.withColumn("converted_value", utf8_text(F.col("value"))), "converted_value")
    accepted = judged.filter(F.col("accepted"))
    return _winners(accepted)


def _winners(rows: DataFrame) -> DataFrame:
    fields = [f for f in PIN_FIELDS if f != "unique_id"]
    best = rows.groupBy("unique_id").agg(F.max(F.struct(*_VERSION, *fields)).alias("w"))
    return best.select("unique_id", "w.partition", "w.offset", "w.timestamp",
                       *[F.col(f"w.{f}").alias(f) for f in fields])


def stream_latest_per_key(stream: DataFrame, out: str, every: str | None = None) -> StreamingQuery:
    """Upsert the latest accepted record per pin, one delta of winners per micro-batch.

    The table is merged on read: the current row of a pin is the greatest version across
    all deltas, so a late message never replaces a newer one, whatever the batch order.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        compact_batches(batch.sparkSession, f"{out}/latest", _LATEST_SCHEMA, _winners, batch_id)
        write_batch(batch_winners(batch), f"{out}/latest", batch_id)

    # Repeated deliveries cannot change a greatest version, so no ledger is kept.
    return run_stream(stream, on_batch, f"{out}/_checkpoint", "latest_per_key", every)


def read_latest(spark: SparkSession, out: str) -> DataFrame:
    return read_merged(spark, f"{out}/latest", _LATEST_SCHEMA, _winners)


# Windowed counts --------------------------------------------------------------------------

_HOURLY_SCHEMA = "window_start timestamp, category string, unique_id string, messages bigint"
_MINUTE_SCHEMA = "topic string, partition int, minute_start timestamp, messages bigint, bytes bigint"


def stream_category_counts_hourly(stream: DataFrame, out: str, every: str | None = None) -> StreamingQuery:
    """Per batch, accepted messages per (UTC hour, category, pin); windows are updated as
    batches arrive, and late messages count in their own hour."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        judged = judge_pins(batch.withColumn("converted_value", utf8_text(F.col("value"))), "converted_value")
        per = judged.filter(F.col("accepted")).groupBy(
            TOP.utc_floor("timestamp", 3_600_000_000).alias("window_start"), "category", "unique_id"
        ).agg(F.count(F.lit(1)).alias("messages"))
        compact_batches(batch.sparkSession, f"{out}/hourly", _HOURLY_SCHEMA, _merge_hourly, batch_id)
        write_batch(per, f"{out}/hourly", batch_id)

    return run_stream(stream, once_per_message(on_batch, f"{out}/_delivered"), f"{out}/_checkpoint", "hourly_counts", every)


def _merge_hourly(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start", "category", "unique_id").agg(
        F.sum("messages").cast("bigint").alias("messages"))


def read_category_counts_hourly(spark: SparkSession, out: str) -> DataFrame:
    parts = read_merged(spark, f"{out}/hourly", _HOURLY_SCHEMA, _merge_hourly)
    return parts.groupBy("window_start", "category").agg(
        F.sum("messages").cast("bigint").alias("messages"), F.count_distinct("unique_id").alias("pins"))


def stream_throughput(stream: DataFrame, out: str, every: str | None = None) -> StreamingQuery:
    """Per batch, messages and payload bytes per (topic, partition, UTC minute)."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        compact_batches(batch.sparkSession, f"{out}/throughput", _MINUTE_SCHEMA, _merge_throughput, batch_id)
        write_batch(TOP.throughput_per_minute(batch), f"{out}/throughput", batch_id)

    return run_stream(stream, once_per_message(on_batch, f"{out}/_delivered"), f"{out}/_checkpoint", "throughput", every)


def _merge_throughput(parts: DataFrame) -> DataFrame:
    return parts.groupBy("topic", "partition", "minute_start").agg(
        F.sum("messages").cast("bigint").alias("messages"), F.sum("bytes").cast("bigint").alias("bytes"))


def read_throughput(spark: SparkSession, out: str) -> DataFrame:
    return read_merged(spark, f"{out}/throughput", _MINUTE_SCHEMA, _merge_throughput)


# Fan-out: one topic, two independent sinks ----------------------------------------------------

def keyed_sink(stream: DataFrame, out: str, every: str | None = None) -> StreamingQuery:
    """The keyed sink of the fan-out: latest accepted message per pin, per batch."""
    return stream_latest_per_key(stream, out, every)


def read_keyed_sink(spark: SparkSession, out: str, stored_cells: DataFrame) -> DataFrame:
    """The wide keyed table: stored keys, with pins from the topic replaced by their
    latest message."""
    loaded = K.map_columns(read_latest(spark, out)).alias("loaded")
    stored = K.wide_view(stored_cells).alias("stored")
    # Both sides have one row per key and are dealt by it, so each is read once.
    rows = stored.join(loaded, F.col("stored.row_key") == F.col("loaded.row_key"), "full_outer")
    is_loaded = F.col("loaded.row_key").isNotNull()
    return rows.select(*[F.when(is_loaded, F.col(f"loaded.{c}")).otherwise(F.col(f"stored.{c}")).alias(c)
                         for c in loaded.columns])


def fan_out(stream_factory, out: str, every: str | None = None) -> dict[str, StreamingQuery]:
    """Feed one topic to two sinks at the same time, each its own query with its own progress.

    ``stream_factory()`` returns a fresh streaming DataFrame of the topic for each sink, so
    a stop or failure of one query neither stops nor rewinds the other.
    """
    sinks = {"append": stream_to_append_table, "keyed": keyed_sink}
    with ThreadPoolExecutor(len(sinks)) as pool:
        runs = {name: pool.submit(sink, stream_factory(), f"{out}/{name}", every) for name, sink in sinks.items()}
    errors = {name: run.exception() for name, run in runs.items() if run.exception()}
    if errors:
        raise RuntimeError(f"fan-out sinks failed: {errors}")
    return {name: run.result() for name, run in runs.items()}
