"""Topic operators on small built messages, copies and bad bytes included.

Payloads are made up for the tests.
"""

import datetime as dt
import json

from tessera.operators import topic as T

ENV = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def pin(uid, category="c", index=1):
    return json.dumps({"category": category, "index": index, "unique_id": uid, "title": "t", "description": "d",
                       "follower_count": "1k", "tag_list": "a", "is_image_or_video": "image",
                       "image_src": "https://i/1.jpg", "downloaded": 0, "save_location": "/s"}).encode()


def messages(spark):
    t0 = dt.datetime(2026, 3, 2)
    rows = [
        (None, pin("u1"), "pins", 0, 0, t0, 0),
        (None, pin("u1", index=2), "pins", 0, 1, t0 + dt.timedelta(minutes=5), 0),
        (None, pin("u1", index=2), "pins", 0, 1, t0 + dt.timedelta(minutes=5), 0),  # an exact copy
        (None, pin("u2", category="x"), "pins", 1, 0, t0 + dt.timedelta(hours=2), 0),
        (None, pin("u1", index=3), "pins", 1, 5, t0 - dt.timedelta(hours=1), 0),  # late, older timestamp
        (None, b"\xff\xfe", "pins", 1, 6, t0, 0),
        (None, b"{'category': 'c'}", "pins", 1, 7, t0, 0),
        (None, json.dumps({"category": None}).encode(), "pins", 1, 9, t0, 0),
        (None, None, "pins", 1, 10, t0, 0),
    ]
    return spark.createDataFrame(rows, ENV)


def test_latest_per_key_prefers_newest_timestamp(spark):
    latest = {r["unique_id"]: r for r in T.latest_per_key(messages(spark)).collect()}
    assert latest["u1"]["index"] == 2 and latest["u1"]["offset"] == 1
    assert latest["u2"]["category"] == "x"


def test_rejects_and_counts(spark):
    m = messages(spark)
    rejects = {(r["reason"], r["field"]): r["messages"] for r in T.rejects_by_reason(m).collect()}
    assert rejects == {("encoding", None): 2, ("malformed", None): 1, ("null", "category"): 1}
    counts = {r["category"]: (r["messages"], r["pins"], r["share"]) for r in T.category_counts(m).collect()}
    assert counts == {"c": (3, 1, 0.75), "x": (1, 1, 0.25)}


def test_delivery_diagnostics(spark):
    m = messages(spark)
    assert [tuple(r) for r in T.duplicate_deliveries(m).collect()] == [("pins", 0, 1, 2)]
    gaps = sorted(tuple(r) for r in T.offset_gaps(m).collect())
    assert gaps == [("pins", 1, 1, 4, 4), ("pins", 1, 8, 8, 1)]
    late = sorted((r["partition"], r["offset"], r["delay_seconds"]) for r in T.late_messages(m).collect())
    # Partition 1 starts two hours after t0, so everything after it at or before t0 is late.
    assert late == [(1, 5, 3 * 3600), (1, 6, 7200), (1, 7, 7200), (1, 9, 7200), (1, 10, 7200)]
