"""Pin histories, purge checks and headed imports on small made-up rows."""

import datetime as dt
import itertools
import json

from pyspark.sql import functions as F

from tessera.operators import history, landing, staff
from tessera.plans import topic_jobs
from tessera.schema import PIN_FIELDS

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def pin(uid, title):
    return json.dumps({**dict.fromkeys(PIN_FIELDS, "x"), "unique_id": uid, "title": title, "index": 1, "downloaded": 1})


def test_history_of_small_feed(spark):
    titles = ["a", "a", "b", "a", "a"]
    rows = [("t", 0, i, NOON + dt.timedelta(minutes=i), bytearray(pin("p", t).encode())) for i, t in enumerate(titles)]
    # A late message takes its place by time; a copy and a bad payload change nothing.
    rows += [("t", 0, 9, NOON + dt.timedelta(seconds=30), bytearray(pin("p", "c").encode())), rows[0],
             ("t", 1, 0, NOON, bytearray(b"{}")), ("t", 1, 1, NOON, bytearray(pin("q", "a").encode()))]
    feed = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    got = sorted((r.unique_id, r.version, r.title, r.messages, r.valid_to is None) for r in history.change_history(feed).collect())
    assert got == [("p", 1, "a", 1, False), ("p", 2, "c", 1, False), ("p", 3, "a", 1, False), ("p", 4, "b", 1, False),
                   ("p", 5, "a", 2, True), ("q", 1, "a", 1, True)]
    assert history.change_history(feed.limit(0)).count() == 0


def test_history_of_the_whole_feed(spark, sf001):
    accepted = sorted(topic_jobs.T.accepted_messages(topic_jobs.messages(spark, sf001)).collect(),
                      key=lambda r: (r.unique_id.encode(), r.timestamp, r.partition, r.offset))
    expected = []
    for uid, rows in itertools.groupby(accepted, key=lambda r: r.unique_id):
        spans = [list(g) for _, g in itertools.groupby(rows, key=lambda r: tuple(r[f] for f in PIN_FIELDS))]
        ends = [s[0].timestamp for s in spans[1:]] + [None]
        expected += [(uid, n, s[0].timestamp, end, len(s), s[0].title) for n, (s, end) in enumerate(zip(spans, ends), 1)]
    got = topic_jobs.pin_change_history(spark, sf001).select(
        "unique_id", "version", "valid_from", "valid_to", "messages", "title").collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0].encode(), r[1])) == expected


def test_objects_are_safe_once_their_pins_are_stored(spark):
    landed = int(NOON.timestamp() * 1000)
    bodies = {"in/1": pin("a", "") + "\n" + pin("b", "") + "\n" + pin("c", ""), "in/2": pin("a", ""), "in/3": "bad", "in/4": pin("z", "")}
    objects = spark.createDataFrame([(k, b, NOON) for k, b in bodies.items()], "object_key string, body string, last_modified timestamp")
    manifest = spark.createDataFrame([("r", k) for k in ("in/1", "in/2", "in/3", "gone")] + [("s", "in/1")], "run_id string, line string")
    cells = spark.createDataFrame([("a", "cf", landed), ("b", "cf", landed - 1), ("c", "meta", landed)],
                                  "row_key string, family string, version bigint")
    got = {r.object_key: (r.pins, r.missing, r.safe) for r in landing.verify_stored(objects, manifest, cells, "in/").collect()}
    assert got == {"in/1": (3, ["b", "c"], False), "in/2": (1, [], True), "in/3": (0, [], True)}


def test_import_by_header(spark):
    lines = [("f", 1, "id,name,boss\r"), ("f", 2, "1,Ann,NULL\r"), ("f", 3, ",x,y"), ("f", 4, "2,,null"), ("f", 5, ""),
             ("g", 1, "id,boss,name"), ("g", 2, "1,7,NULL"), ("g", 3, "1,2"), ("h", 2, "3,a,b")]
    df = spark.createDataFrame(lines, "file_name string, line_number bigint, line string")
    got = {(r.row_key, r.qualifier): r.value for r in staff.import_by_header(df, F.lit(5)).collect()}
    assert got == {("1", "name"): "Ann", ("1", "boss"): "7", ("2", "name"): "", ("2", "boss"): "null"}
    audit = {r.file_name: (r.lines, r.written, r.bad) for r in staff.headed_audit(df).collect()}
    assert audit == {"f": (5, 2, 2), "g": (3, 1, 1), "h": (1, 0, 1), None: (9, 3, 4)}
