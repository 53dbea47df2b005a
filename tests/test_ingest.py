"""Retried requests against a brute-force reading of the rule, on rows built here."""

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators.ingest import retried_requests

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def brute_force(rows, window_seconds):
    """For each request, the previous same-body request if it is at most the window older."""
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    out = set()
    for i, (rid, ts, body) in enumerate(order):
        earlier = [r for r in order[:i] if r[2] == body]
        if earlier:
            pid, pts, _ = earlier[-1]
            gap = ts - pts
            us = (gap.days * 86_400 + gap.seconds) * 1_000_000 + gap.microseconds
            if us <= window_seconds * 1_000_000:
                out.add((rid, pid, us // 1000))
    return out


def _frame(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp, body string")


def test_edges(spark):
    us = dt.timedelta(microseconds=1)
    rows = [
        (1, T0, "{}"),
        (2, T0 + dt.timedelta(seconds=60), "{}"),             # exactly the window later: a retry
        (3, T0 + dt.timedelta(seconds=120) + us, "{}"),         # one microsecond too late
        (4, T0, "{ }"),                                         # white space makes another body
        (6, T0 + dt.timedelta(seconds=5), "x"),
        (5, T0 + dt.timedelta(seconds=5), "x"),                 # same instant: the smaller id is earlier
        (7, T0 + dt.timedelta(seconds=5, microseconds=1999), "x"),  # gap rounds down to 1 ms
        (8, T0 + dt.timedelta(seconds=479, microseconds=999_999), ""),  # just before a bucket edge
        (9, T0 + dt.timedelta(seconds=480), ""),                # just after it
        (10, T0 - dt.timedelta(seconds=30), "{}"),             # earlier than every other "{}"
        (11, dt.datetime(1969, 12, 31, 23, 59, 50), "old"),     # before 1970
        (12, dt.datetime(1970, 1, 1, 0, 0, 5), "old"),
    ]
    got = {tuple(r) for r in retried_requests(_frame(spark, rows), 60).collect()}
    assert got == brute_force(rows, 60)
    assert (1, 10, 30_000) in got and (2, 1, 60_000) in got and all(r[0] != 3 for r in got)
    assert (6, 5, 0) in got and (7, 6, 1) in got and (9, 8, 0) in got and (12, 11, 15_000) in got


@pytest.mark.parametrize("window", [0, 1, 7, 60])
def test_random_against_brute_force(spark, window):
    rng = random.Random(window)
    bodies = ["", "{}", "a", "b", "é", "{\"a\": 1}"]
    rows = []
    for rid in range(400):
        # One body holds most rows, as a hot group would.
        body = "hot" if rng.random() < 0.5 else rng.choice(bodies)
        ts = T0 + dt.timedelta(microseconds=rng.randrange(0, 900 * 1_000_000, rng.choice([1, 1000, 1_000_000])))
        rows.append((rid, ts, body))
    got = [tuple(r) for r in retried_requests(_frame(spark, rows), window, bucket_factor=2).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, window)


def test_rejects_negative_window(spark):
    with pytest.raises(ValueError):
        retried_requests(_frame(spark, []), -1)


_ROW = st.tuples(st.integers(0, 30 * 1_000_000), st.sampled_from(["", "{}", "x", " x", "hot"]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_ROW, max_size=40), window=st.integers(0, 5), factor=st.integers(1, 4))
def test_property_matches_brute_force(spark, rows, window, factor):
    # Offsets in microseconds from one instant; ids are positions, so ties in time occur.
    built = [(i, T0 + dt.timedelta(microseconds=us), body) for i, (us, body) in enumerate(rows)]
    got = {tuple(r) for r in retried_requests(_frame(spark, built), window, bucket_factor=factor).collect()}
    assert got == brute_force(built, window)
