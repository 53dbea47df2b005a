"""Lost posts are found whatever the order of arrival, on requests and messages made up for the test."""

import datetime as dt
import random
import tempfile

import pytest

from tessera import sinks
from tessera.sources import read_table_stream
from tessera.streaming.delivery_streams import read_undelivered, watch_deliveries

REQUESTS = "request_id bigint, received_at timestamp, content_type string, body string"
MESSAGES = "topic string, partition bigint, offset bigint, timestamp timestamp, request_id bigint, value binary"
START = dt.datetime(2026, 3, 2, 12)


def at(seconds, micros=0):
    return START + dt.timedelta(seconds=seconds, microseconds=micros)


def example(rng):
    """Requests, messages, and the ids of those that are lost."""
    requests = [(i, at(60 * i), None, f"body {i}") for i in range(40)]
    messages = [("t", 0, 10_000, at(60 * 30, 1), None, b"")]  # the newest message knows no request
    delays = [None, -5, 0, 599, 600, 601, 5000]
    lost = set()
    for i, received, _, _ in requests:
        own = [d for d in rng.sample(delays, 2) if d is not None and 60 * i + d <= 60 * 30]
        messages += [("t", 0, i * 10 + k, at(60 * i + d), i, b"") for k, d in enumerate(own)]
        if 60 * i + 600 <= 60 * 30 and not any(d <= 600 for d in own):
            lost.add(i)
    return requests, messages + messages[:7] + [("t", 1, 1, at(0), 999, b"")], lost


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_split_with_restarts(spark, monkeypatch, seed):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 3)
    rng = random.Random(seed)
    requests, messages, lost = example(rng)
    assert lost
    folders, out = [tempfile.mkdtemp(prefix="tessera-live-") for _ in range(2)], tempfile.mkdtemp(prefix="tessera-out-")
    rng.shuffle(requests)
    rng.shuffle(messages)
    for part in range(3):
        for rows, schema, folder in ((requests, REQUESTS, folders[0]), (messages, MESSAGES, folders[1])):
            spark.createDataFrame(rows[part::3], schema).repartition(2).write.mode("append").parquet(folder)
        watch_deliveries(read_table_stream(spark, folders[0], REQUESTS), read_table_stream(spark, folders[1], MESSAGES), out)
    found = read_undelivered(spark, out).collect()
    assert sorted(tuple(r) for r in found) == sorted((i, r, b) for i, r, _, b in requests if i in lost)


def test_a_report_is_withdrawn_when_a_timely_message_is_read_after_all(spark):
    folders, out = [tempfile.mkdtemp(prefix="tessera-live-") for _ in range(2)], tempfile.mkdtemp(prefix="tessera-out-")

    def run(requests, messages):
        spark.createDataFrame(requests, REQUESTS).write.mode("append").parquet(folders[0])
        spark.createDataFrame(messages, MESSAGES).write.mode("append").parquet(folders[1])
        watch_deliveries(read_table_stream(spark, folders[0], REQUESTS), read_table_stream(spark, folders[1], MESSAGES), out)
        return [r.request_id for r in read_undelivered(spark, out).collect()]

    assert run([(1, at(0), None, "a")], []) == []  # nothing tells yet how far the topic is
    assert run([], [("t", 0, 5, at(600), None, b"")]) == []
    assert run([], [("t", 0, 6, at(600, 1), None, b"")]) == [1]
    assert run([], [("t", 0, 7, at(900), 1, b"")]) == [1]  # too late
    assert run([], [("t", 0, 4, at(600), 1, b"")]) == []
