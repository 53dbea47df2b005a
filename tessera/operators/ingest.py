"""Operators over the ingest API's request log (``pin_requests``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000


def retried_requests(requests: DataFrame, window_seconds: int = 60, bucket_factor: int = 8) -> DataFrame:
    """Requests whose exact body an earlier request posted at most ``window_seconds`` before.

    Requests are ordered by (received_at, request_id). The only candidate for a request's
    ``previous_id`` is the previous request with the same body: every other earlier one is
    older still. Output: request_id, previous_id and gap_ms (whole milliseconds, rounded
    down).

    The work is one shuffle on (body, time bucket), buckets being ``bucket_factor`` windows
    wide, so a body posted very often (an empty body, say) spreads over one task per
    bucket instead of one task in all. A request within one window of its bucket's end is
    also sent to the next bucket, marked as carried, where it can be the predecessor of that
    bucket's first requests; only ``1 / bucket_factor`` of the rows are sent twice, and the
    table is scanned once.
    """
    if window_seconds < 0:
        raise ValueError("window_seconds must not be negative")
    if bucket_factor < 1:
        raise ValueError("bucket_factor must be at least 1")
    window_us = window_seconds * _MICROS
    bucket_us = max(window_seconds, 1) * bucket_factor * _MICROS

    us = F.unix_micros(F.col("received_at"))
    # Floor division on integers, exact also before 1970.
    home = F.expr(f"(_us - pmod(_us, {bucket_us})) div {bucket_us}")
    tail = F.col("_us") >= (F.col("_home") + 1) * F.lit(bucket_us) - F.lit(window_us)
    buckets = F.when(tail, F.array("_home", F.col("_home") + 1)).otherwise(F.array("_home"))
    rows = (requests.select("request_id", "body", us.alias("_us"))
            .withColumn("_home", home)
            .withColumn("_bucket", F.explode(buckets))
            .withColumn("_carried", F.col("_bucket") != F.col("_home")))

    w = Window.partitionBy("body", "_bucket").orderBy("_us", "request_id")
    linked = (rows
              .withColumn("_prev_us", F.lag("_us").over(w))
              .withColumn("previous_id", F.lag("request_id").over(w)))
    gap_us = F.col("_us") - F.col("_prev_us")
    retries = linked.filter(~F.col("_carried") & F.col("previous_id").isNotNull()
                            & (gap_us <= F.lit(window_us)))
    return retries.select(
        F.col("request_id").cast("bigint"),
        F.col("previous_id").cast("bigint"),
        F.expr("(_us - _prev_us) div 1000").cast("bigint").alias("gap_ms"),
    )
