"""Batch jobs over the topic capture (``pin_messages``) and the ingest API log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.payload import judge_pins
from tessera.operators import delivery
from tessera.operators import ingest as I
from tessera.operators import keyed as K
from tessera.operators import pins as P
from tessera.operators import topic as T
from tessera.operators.history import change_history
from tessera.operators.records import to_message_value
from tessera.operators.recovery import recover_pins
from tessera.schema import MESSAGE_ID, PIN_FIELDS
from tessera.session import read_table, run_dir
from tessera.sinks import batch_ids_committed, read_batches, read_snapshot, write_batch, write_snapshot

TOPIC = "pin_messages"
REQUESTS = "pin_requests"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TOPIC)


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's bytes as text, with whether they are well-formed UTF-8."""
    return T.decode_payload(messages(spark, tables_dir))


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven pin fields of each UTF-8 message, as text, beside the payload."""
    return T.extract_fields(messages(spark, tables_dir))


def json_field(spark: SparkSession, tables_dir: str, name: str = "unique_id") -> DataFrame:
    """One named top-level payload member of each UTF-8 message, as text."""
    return T.json_field(messages(spark, tables_dir), name)


def read_topic_batch(spark: SparkSession, tables_dir: str,
                     start: Mapping[tuple[str, int], int] | None = None,
                     end: Mapping[tuple[str, int], int] | None = None) -> DataFrame:
    """The retained messages between offsets, one row per message, full envelope."""
    return T.read_range(messages(spark, tables_dir), start, end)


def first_messages(spark: SparkSession, tables_dir: str, n: int | None = 1000) -> DataFrame:
    """The first ``n`` messages by (offset, partition), numbered from zero."""
    return T.first_messages(messages(spark, tables_dir), n)


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest accepted message per unique_id and its typed fields."""
    return T.latest_per_key(messages(spark, tables_dir))


def rebuild_keyed_table_from_topic(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Rebuild the keyed pin table from every message and publish it as a new snapshot.

    The previous table stays readable until the new snapshot is complete.
    """
    wide = K.map_columns(T.latest_per_key(messages(spark, tables_dir)))
    root = table_root or run_dir(spark, "keyed_pins")
    write_snapshot(wide, root, sort_by=("row_key",))
    return read_snapshot(spark, root)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages captured more than once, with the number of copies."""
    return T.duplicate_deliveries(messages(spark, tables_dir))


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads published at two or more offsets."""
    return T.repeated_payloads(messages(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges within each topic partition."""
    return T.offset_gaps(messages(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str, threshold_seconds: int = 600) -> DataFrame:
    """Messages created well before an earlier-offset message of their partition."""
    return T.late_messages(messages(spark, tables_dir), threshold_seconds)


def feed_repeat_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pin: messages, distinct payloads, first and last seen."""
    return T.feed_repeat_stats(messages(spark, tables_dir))


def top_repeated_pins(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The pins with the most messages."""
    return T.top_repeated_pins(messages(spark, tables_dir), n)


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages, distinct pins and share per category."""
    return T.category_counts(messages(spark, tables_dir))


def approx_distinct_pins_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct pins per category and UTC day."""
    return T.approx_distinct_pins_per_category(messages(spark, tables_dir))


def approx_payload_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate payload-size quantiles per topic partition."""
    return T.approx_payload_size_quantiles(messages(spark, tables_dir))


def payload_field_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per set of top-level payload member names."""
    return T.payload_field_sets(messages(spark, tables_dir))


def topic_throughput_per_minute_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and bytes per topic partition and minute, over the whole capture."""
    return T.throughput_per_minute(messages(spark, tables_dir))


def topic_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected topic messages counted by reason class and offending field."""
    return T.rejects_by_reason(messages(spark, tables_dir))


def reconcile_topic_vs_keyed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys missing from, extra in, or changed in the keyed table versus the topic."""
    expected = K.map_columns(T.latest_per_key(messages(spark, tables_dir)))
    stored = K.wide_view(read_table(spark, tables_dir, "keyed_cells"))
    return K.reconcile_wide(expected, stored)


# The ingest API log -----------------------------------------------------------------

def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REQUESTS)


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with its verdict, reason and the typed fields when accepted."""
    judged = judge_pins(requests(spark, tables_dir).select("request_id", "body"), "body")
    return judged.select("request_id", "accepted", "reason", *PIN_FIELDS)


def rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected requests counted by reason class and the first offending field."""
    judged = judge_pins(requests(spark, tables_dir).select("request_id", "body"), "body")
    return (judged.filter(~F.col("accepted"))
            .groupBy(F.col("reject_class").alias("reason"), F.col("reject_field").alias("field"))
            .agg(F.count(F.lit(1)).alias("requests")))


def retried_requests(spark: SparkSession, tables_dir: str, window_seconds: int = 60) -> DataFrame:
    """Requests repeating an earlier request's exact body within ``window_seconds``, as
    client retries do, with the request they repeat and the gap in milliseconds."""
    return I.retried_requests(requests(spark, tables_dir), window_seconds)


def publish_requests(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split judged requests into published messages and quarantined requests."""
    published = to_message_value(judged.filter(F.col("accepted"))).select(
        "request_id", *PIN_FIELDS, "value")
    quarantined = judged.filter(~F.col("accepted")).select("request_id", "body", "reason")
    return published, quarantined


def ingest_posts_to_topic(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate posted bodies, publish accepted records as keyless JSON messages, and
    quarantine the rest with a reason. Returns the published records read back.

    Bodies are judged once; the verdicts are written first and both outputs are cut from
    them, so published plus quarantined always equals the requests.
    """
    judged = judge_pins(requests(spark, tables_dir).select("request_id", "body"), "body")
    root = out_root or run_dir(spark, "ingest_posts")
    judged.write.parquet(f"{root}/verdicts")
    published, quarantined = publish_requests(spark.read.parquet(f"{root}/verdicts"))
    published.withColumn("key", F.lit(None).cast("binary")).write.parquet(f"{root}/topic")
    quarantined.write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/topic").select("request_id", *PIN_FIELDS, "value")


def build_clean_pin_table(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """The feed's current pins as a clean typed table for analysts, published as a new
    snapshot that counts only once complete."""
    root = table_root or f"{run_dir(spark, 'clean_pins')}/table"
    write_snapshot(P.clean_pins(T.latest_per_key(messages(spark, tables_dir))), root)
    return read_snapshot(spark, root)


def pins_per_follower_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pins per band of follower count."""
    return P.pins_per_follower_band(T.latest_per_key(messages(spark, tables_dir)))


def trending_tags_daily(spark: SparkSession, tables_dir: str, places: int = 20) -> DataFrame:
    """For each day, the tags that gained most pins on the day before."""
    fields = ["unique_id", "tag_list"]
    return P.trending_tags(T.accepted_messages(messages(spark, tables_dir), fields, distinct=False), places)


def related_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags used together on the same pins, with how strongly they belong together."""
    return P.related_tags(T.latest_per_key(messages(spark, tables_dir)))


def pin_change_history(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Write every pin's history, one row per stretch in which its record stayed the same."""
    root = table_root or run_dir(spark, "pin_history")
    write_snapshot(change_history(messages(spark, tables_dir)), root)
    return read_snapshot(spark, root)


def consumer_lag_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer group is behind on every partition of its topics."""
    return delivery.consumer_lag(read_table(spark, tables_dir, "consumer_commits"), messages(spark, tables_dir))


def ingest_latency_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long posted pins take from the API to the topic, per partition and hour."""
    return delivery.ingest_latency(requests(spark, tables_dir), read_table(spark, tables_dir, "traced_messages"))


def recover_rejected_messages(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish again the pins that were rejected only for a byte-order mark or for being a Python
    literal, and leave the other rejected messages in the quarantine with a reason.

    Every run into the same ``out_root`` publishes only what no earlier run did, as one batch that
    counts once complete. Returns all records published there, with the message each came from.
    """
    root = out_root or run_dir(spark, "recovered_messages")
    recovered, rest = recover_pins(messages(spark, tables_dir))
    columns = [*MESSAGE_ID, *PIN_FIELDS]
    found = to_message_value(recovered.select(*columns)).withColumn("key", F.lit(None).cast("binary"))
    earlier = batch_ids_committed(spark, f"{root}/topic")
    if earlier:
        found = found.join(read_batches(spark, f"{root}/topic", found.schema).select(*MESSAGE_ID), list(MESSAGE_ID), "left_anti")
    write_batch(found, f"{root}/topic", max(earlier, default=-1) + 1)
    write_snapshot(rest, f"{root}/quarantine")
    order = ["unique_id", *[f for f in PIN_FIELDS if f != "unique_id"]]
    return read_batches(spark, f"{root}/topic", found.schema).select(*MESSAGE_ID, *order)
