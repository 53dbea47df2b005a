"""Operators over topic messages (the Kafka envelope: key, value, topic, partition,
offset, timestamp, timestampType).

A message is identified by (topic, partition, offset). A capture of the topic may hold
exact copies of a message; :func:`distinct_messages` keeps one. Aggregations here use
grouped aggregates, which combine map-side, so a pin carried by a large share of the
messages is reduced in every task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.payload import fence, is_utf8, judge_pins, member_names, pin_texts, utf8_text
from tessera.operators.ordering import first_rows, max_before
from tessera.schema import APPEND_TABLE_COLUMNS, MESSAGE_ID, PIN_FIELDS

ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
_VERSION = ("timestamp", "partition", "offset")


def distinct_messages(messages: DataFrame, columns: Sequence[str | F.Column] = ENVELOPE_COLUMNS) -> DataFrame:
    """One row per message with the message id and ``columns``.

    Copies of a message are exact, so deduplicating on the id plus only the columns a job
    needs is exact too, and shuffles far less than whole envelopes with their payloads.
    """
    named = [c for c in columns if isinstance(c, str)]
    cols = [c for c in MESSAGE_ID if c not in named] + list(columns)
    return messages.select(*cols).distinct()


def decode_payload(messages: DataFrame) -> DataFrame:
    """Every row with ``valid_utf8`` and ``converted_value`` (the text, null if not UTF-8)."""
    return messages.select(
        "partition", "offset",
        is_utf8(F.col("value")).alias("valid_utf8"),
        utf8_text(F.col("value")).alias("converted_value"),
    )


def utf8_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is well-formed UTF-8, with the text as ``converted_value``."""
    return messages.withColumn("converted_value", utf8_text(F.col("value"))).filter(
        F.col("converted_value").isNotNull()
    )


def extract_fields(messages: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """The eleven pin fields as text, by name, next to the decoded payload.

    Rows whose value is not UTF-8 are left out; a payload that is not one JSON object
    gives null in all eleven fields.
    """
    texts = pin_texts(utf8_messages(messages).select(*keep, "converted_value"), "converted_value")
    return texts.select(*keep, *APPEND_TABLE_COLUMNS)


def json_field(messages: DataFrame, name: str = "unique_id") -> DataFrame:
    """One named top-level member of each UTF-8 payload, as text, with no schema."""
    texts = pin_texts(utf8_messages(messages).select("partition", "offset", "converted_value"),
                      "converted_value", names=[name])
    return texts.select("partition", "offset", F.col(name).alias("field"))


def judged_messages(messages: DataFrame) -> DataFrame:
    """Messages (copies included) with the record verdict of :func:`judge_pins`."""
    decoded = messages.select(*MESSAGE_ID, "timestamp", utf8_text(F.col("value")).alias("converted_value"))
    return judge_pins(decoded, "converted_value")


def accepted_messages(messages: DataFrame, fields: Sequence[str] = PIN_FIELDS, distinct: bool = True) -> DataFrame:
    """Messages whose payload is UTF-8 and an accepted pin record, with the id, timestamp
    and the typed ``fields``.

    Records are judged where they are read and only the needed fields are deduplicated,
    so the shuffle carries small typed columns instead of payloads. Pass
    ``distinct=False`` when the consumer is unaffected by copies (a grouped max).
    """
    accepted = judged_messages(messages).filter(F.col("accepted")).select(*MESSAGE_ID, "timestamp", *fields)
    return accepted.distinct() if distinct else accepted


def read_range(messages: DataFrame, start: Mapping[tuple[str, int], int] | None = None,
               end: Mapping[tuple[str, int], int] | None = None) -> DataFrame:
    """Messages with start <= offset < end per (topic, partition); defaults take everything.

    Bounds map (topic, partition) to an offset; partitions without a bound are unbounded.
    """
    out = distinct_messages(messages)
    if start:
        out = out.filter(_bounded(start, lambda off, b: off >= b))
    if end:
        out = out.filter(_bounded(end, lambda off, b: off < b))
    return out


def _bounded(bounds: Mapping[tuple[str, int], int], keep) -> F.Column:
    cond = None
    for (topic, part), bound in bounds.items():
        here = (F.col("topic") == topic) & (F.col("partition") == part)
        test = keep(F.col("offset"), F.lit(bound))
        cond = F.when(here, test) if cond is None else cond.when(here, test)
    return cond.otherwise(F.lit(True))


def first_messages(messages: DataFrame, n: int | None = 1000) -> DataFrame:
    """The first ``n`` messages by (offset, partition, topic), numbered ``seq`` from zero."""
    # Ids are ranked alone; only the messages taken fetch their payload.
    first = first_rows(distinct_messages(messages, []), ["offset", "partition", "topic"], n, out_col="seq")
    payloads = messages.select(*[F.col(c).alias(f"_{c}") for c in MESSAGE_ID], "value")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in MESSAGE_ID])
    taken = payloads.join(first, same).dropDuplicates(["seq"])
    return taken.select("seq", "topic", "partition", "offset", "value")


def rejects_by_reason(messages: DataFrame) -> DataFrame:
    """Distinct messages that fail validation, counted by reason class and first failing
    field; payloads that are not UTF-8 count under class 'encoding'."""
    judged = judged_messages(messages).filter(~F.col("accepted"))
    cls = F.when(F.col("converted_value").isNull(), F.lit("encoding")).otherwise(F.col("reject_class"))
    ids = judged.select(*MESSAGE_ID, cls.alias("reason"), F.col("reject_field").alias("field")).distinct()
    return ids.groupBy("reason", "field").agg(F.count(F.lit(1)).alias("messages"))


def latest_per_key(messages: DataFrame) -> DataFrame:
    """The winning accepted message per unique_id: greatest (timestamp, partition, offset).

    A late message loses to a newer one even at a higher offset. The winner is a grouped
    ``max`` over a struct that leads with the version, so each task keeps one candidate per
    key before the shuffle.
    """
    fields = [f for f in PIN_FIELDS if f != "unique_id"]
    # Copies of a message carry the same version, so the max needs no deduplication.
    best = accepted_messages(messages, distinct=False).groupBy("unique_id").agg(
        F.max(F.struct(*_VERSION, *fields)).alias("w")
    )
    return best.select(
        "unique_id", "w.partition", "w.offset", "w.timestamp",
        *[F.col(f"w.{f}").alias(f) for f in fields],
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """(topic, partition, offset) carried by more than one row, with the number of rows."""
    return (messages.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Payload bytes carried by two or more distinct messages, with first and last time."""
    distinct = distinct_messages(messages, ["value", "timestamp"]).filter(F.col("value").isNotNull())
    return (distinct.groupBy("value").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    ).filter(F.col("messages") >= 2))


def offset_gaps(messages: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """Missing offset ranges between consecutive present offsets of each partition."""
    offsets = messages.select("topic", "partition", "offset").distinct()
    # The previous present offset; offsets are distinct, so the running max of smaller
    # offsets is exactly the predecessor.
    prev = max_before(offsets, ["topic", "partition"], "offset", F.col("offset"), "prev",
                      bucket_bits=bucket_bits, rows=messages)
    gaps = prev.filter(F.col("offset") > F.col("prev") + 1)
    return gaps.select(
        "topic", "partition",
        (F.col("prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev") - 1).alias("missing"),
    )


def late_messages(messages: DataFrame, threshold_seconds: int = 600, bucket_bits: int = 16) -> DataFrame:
    """Messages older, by more than the threshold, than an earlier-offset message."""
    distinct = distinct_messages(messages, ["timestamp"])
    micros = F.unix_micros(F.col("timestamp"))
    prior = max_before(distinct, ["topic", "partition"], "offset", micros, "_max_before",
                       bucket_bits=bucket_bits, rows=messages)
    late = prior.filter(micros < F.col("_max_before") - F.lit(threshold_seconds * 1_000_000))
    return late.select(
        "topic", "partition", "offset", "timestamp",
        F.timestamp_micros(F.col("_max_before")).alias("max_before"),
        F.floor((F.col("_max_before") - micros) / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def with_unique_id(messages: DataFrame) -> DataFrame:
    """Distinct messages with their time, ``unique_id`` read by name (null when unreadable) and
    the SHA-256 of their payload, which itself is not shuffled."""
    read = messages.select(*MESSAGE_ID, "timestamp", F.sha2("value", 256).alias("payload_sha256"),
                           utf8_text(F.col("value")).alias("_text"))
    return pin_texts(read, "_text", names=["unique_id"]).drop("_text").distinct()


def feed_repeat_stats(messages: DataFrame) -> DataFrame:
    """Per unique_id (null included): messages, distinct payloads, first and last seen."""
    return with_unique_id(messages).groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("payload_sha256").alias("distinct_payloads"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def top_repeated_pins(messages: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` pins with the most messages; ties by unique_id ascending."""
    counts = (with_unique_id(messages).filter(F.col("unique_id").isNotNull())
              .groupBy("unique_id").agg(F.count(F.lit(1)).alias("messages")))
    top = first_rows(counts, [F.col("messages").desc(), F.col("unique_id")], n, out_col="rank", start=1)
    return top.select("rank", "unique_id", "messages")


def category_counts(messages: DataFrame) -> DataFrame:
    """Accepted messages and distinct pins per category, with each category's share."""
    # Messages per (category, pin) first, then per category: two grouped aggregates that
    # combine map-side, instead of a distinct count's expand.
    per_pin = accepted_messages(messages, ["category", "unique_id"]).groupBy("category", "unique_id").agg(
        F.count(F.lit(1)).alias("_n"))
    per = per_pin.groupBy("category").agg(
        F.sum("_n").cast("bigint").alias("messages"),
        F.count("unique_id").alias("pins"),
    )
    # The total is one row, so joining it on a constant key is a proven-small broadcast.
    total = per.agg(F.sum("messages").alias("_total")).withColumn("_k", F.lit(1))
    out = per.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return out.select("category", "messages", "pins",
                      (F.col("messages") / F.col("_total")).cast("double").alias("share"))


def utc_day(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_floor(ts: str, unit_micros: int) -> F.Column:
    """The timestamp rounded down to a whole multiple of ``unit_micros`` since the epoch."""
    m = F.unix_micros(F.col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(unit_micros)))


def approx_distinct_pins_per_category(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact messages and approximate distinct pins per (category, UTC day)."""
    return accepted_messages(messages, ["category", "unique_id"]).groupBy("category", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("unique_id", rsd).alias("pins_approx"),
    )


def approx_payload_size_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Messages and approximate p50, p90 and p99 of payload bytes per topic partition."""
    sized = distinct_messages(messages, [F.octet_length("value").alias("_bytes")]).filter(F.col("_bytes").isNotNull())
    q = F.percentile_approx("_bytes", [0.5, 0.9, 0.99], accuracy)
    out = sized.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
    return out.select("topic", "partition", "messages",
                      *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def payload_field_sets(messages: DataFrame) -> DataFrame:
    """Messages per set of top-level member names (null when not one JSON object)."""
    fields = member_names(utf8_text(F.col("value"))).alias("fields")
    # Names are read before copies are dropped, so payloads are not shuffled.
    keyed = fence(messages.select(*MESSAGE_ID, "timestamp", fields)).distinct()
    return keyed.groupBy("fields").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def throughput_per_minute(messages: DataFrame) -> DataFrame:
    """Messages and payload bytes per (topic, partition, UTC minute of create time)."""
    sized = distinct_messages(messages, ["timestamp", F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes")])
    return sized.groupBy(
        "topic", "partition", utc_floor("timestamp", 60_000_000).alias("minute_start")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_bytes").cast("bigint").alias("bytes"),
    )


def category_counts_hourly(accepted: DataFrame) -> DataFrame:
    """Accepted messages and distinct pins per (UTC hour window, category)."""
    return accepted.groupBy(utc_floor("timestamp", 3_600_000_000).alias("window_start"), "category").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("unique_id").alias("pins"),
    )
