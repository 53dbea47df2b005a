"""Feed reports on built messages, against brute-force readings of their rules.

Payloads and object bodies are made up for the tests.
"""

import collections
import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tessera.operators import keyed as K
from tessera.operators import landing as L
from tessera.operators import topic as T

ENV = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
T0 = dt.datetime(2026, 3, 2)


def pin(uid, **extra):
    record = {"category": "c", "index": 1, "unique_id": uid, "title": "t", "description": "d",
              "follower_count": "1k", "tag_list": "a", "is_image_or_video": "image",
              "image_src": "https://i/1.jpg", "downloaded": 0, "save_location": "/s"}
    record.update(extra)
    return json.dumps(record).encode()


PAYLOADS = [
    pin("u1"), pin("u1", title="changed"), pin("u2"), pin("u3"),
    b'{"unique_id": 7, "x": 1}',            # a number where text is expected
    b'{"unique_id": null}',                 # a JSON null member
    b'  {"unique_id": "u2"}\n',             # padding around one object
    b"[1, 2]", b"not json", b"\xff\xfe", None,
]


def random_messages(spark, n=300, seed=3):
    rng = random.Random(seed)
    rows = []
    for off in range(n):
        part = rng.randrange(3)
        value = rng.choice(PAYLOADS)
        ts = T0 + dt.timedelta(seconds=rng.randrange(0, 10_000))
        rows.append((None, value, "pins", part, off, ts, 0))
        if rng.random() < 0.1:  # an exact copy of the message
            rows.append((None, value, "pins", part, off, ts, 0))
    return spark.createDataFrame(rows, ENV), rows


def read_payload(value):
    """(is one JSON object, members) for the bytes, by the strict rules."""
    if value is None:
        return False, {}
    try:
        doc = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return False, {}
    return isinstance(doc, dict), doc if isinstance(doc, dict) else {}


def uid_text(value):
    is_obj, doc = read_payload(value)
    if not is_obj or doc.get("unique_id") is None:
        return None
    u = doc["unique_id"]
    return u if isinstance(u, str) else json.dumps(u)


def distinct(rows):
    return {(r[2], r[3], r[4]): r for r in rows}.values()


def test_feed_repeat_stats_and_top_pins(spark):
    df, rows = random_messages(spark)
    per = collections.defaultdict(list)
    for r in distinct(rows):
        per[uid_text(r[1])].append(r)
    expected = {u: (len(rs), len({r[1] for r in rs if r[1] is not None}), min(r[5] for r in rs), max(r[5] for r in rs))
                for u, rs in per.items()}
    got = {r["unique_id"]: (r["messages"], r["distinct_payloads"], r["first_seen"], r["last_seen"])
           for r in T.feed_repeat_stats(df).collect()}
    assert got == expected

    counts = sorted(((-len(rs), u) for u, rs in per.items() if u is not None))
    top = [(i + 1, u, -c) for i, (c, u) in enumerate(counts[:3])]
    assert [tuple(r) for r in T.top_repeated_pins(df, 3).orderBy("rank").collect()] == top


def test_payload_field_sets(spark):
    df, rows = random_messages(spark)
    per = collections.defaultdict(list)
    for r in distinct(rows):
        is_obj, doc = read_payload(r[1])
        per[tuple(sorted(doc)) if is_obj else None].append(r[5])
    expected = {k: (len(v), min(v), max(v)) for k, v in per.items()}
    got = {(tuple(r["fields"]) if r["fields"] is not None else None): (r["messages"], r["first_seen"], r["last_seen"])
           for r in T.payload_field_sets(df).collect()}
    assert got == expected


def test_reconcile_wide_statuses(spark):
    cols = ("title", "category")
    schema = "row_key string, title string, category string"
    expected = spark.createDataFrame([("a", "t", "c"), ("b", "t", "c"), ("c", "t", None), ("d", "t", "c")], schema)
    stored = spark.createDataFrame([("a", "t", "c"), ("b", "T", "c"), ("c", "t", ""), ("e", "t", "c")], schema)
    got = {(r["row_key"], r["status"], tuple(r["changed_columns"]))
           for r in K.reconcile_wide(expected, stored, cols).collect()}
    # A null and an empty value differ; "a" is the same on both sides.
    assert got == {("b", "changed", ("title",)), ("c", "changed", ("category",)),
                   ("d", "missing", ()), ("e", "extra", ())}


def test_validate_objects_counts_lines(spark):
    good = pin("u1").decode()
    objects = spark.createDataFrame([
        ("p/a.json", good + "\n" + good + "\r\n"),        # two records, CRLF on the last
        ("p/b.json", good + "\nnot json\n\n"),            # one good, one bad, blank lines skipped
        ("p/c.json", ""),                                 # empty object
        ("q/d.json", good),                               # outside the prefix
    ], "object_key string, body string").withColumn("size", F.lit(0).cast("bigint")) \
        .withColumn("last_modified", F.lit(T0).cast("timestamp"))
    report, rejects = L.validate_objects(objects, "p/")
    got = {r["object_key"]: (r["records"], r["accepted"], r["rejected"], r["empty"]) for r in report.collect()}
    assert got == {"p/a.json": (2, 2, 0, False), "p/b.json": (2, 1, 1, False), "p/c.json": (0, 0, 0, True)}
    assert [(r["object_key"], r["line"], r["text"]) for r in rejects.collect()] == [("p/b.json", 2, "not json")]


def test_archive_completeness_counts_both_sides(spark):
    msgs = spark.createDataFrame([
        (None, pin("u1"), "pins", 0, 0, T0, 0),
        (None, pin("u1"), "pins", 0, 0, T0, 0),                 # an exact copy counts once
        (None, pin("u1", title="again"), "pins", 0, 1, T0, 0),
        (None, pin("u2"), "pins", 0, 2, T0, 0),
        (None, b"not json", "pins", 0, 3, T0, 0),
    ], ENV)
    good = {u: pin(u).decode() for u in ("u1", "u2", "u3")}
    objects = spark.createDataFrame([
        ("pin_archive/a.json", good["u1"] + "\n" + good["u1"]),
        ("pin_archive_V2/b.json", good["u2"] + "\nnot json"),
        ("pin_archive/c.json", good["u3"]),
        ("other/d.json", good["u1"]),                            # outside the prefix
    ], "object_key string, body string")
    got = {tuple(r) for r in L.archive_completeness(msgs, objects, "pin_archive").collect()}
    # u1 matches (two and two); u2 matches; u3 is only archived.
    assert got == {("u3", 0, 1)}
    got_v2 = {tuple(r) for r in L.archive_completeness(msgs, objects, "pin_archive/").collect()}
    assert got_v2 == {("u2", 1, 0), ("u3", 0, 1)}


def test_reports_on_ids_shuffle_no_payload(spark):
    messages = spark.createDataFrame([], ENV)
    for report in (T.first_messages(messages, 5).select("seq"), T.top_repeated_pins(messages), T.payload_field_sets(messages)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        partial = [line for line in plan.splitlines() if "HashAggregate(keys" in line or "hashpartitioning" in line]
        assert partial and not any("value#" in line for line in partial)


def test_field_sets_need_one_whole_object(spark):
    # Made-up payloads; the second goes on after its object.
    rows = [(None, text, "t", 0, i, T0, 0) for i, text in enumerate([b'{"b": 1, "a": 2}', b'{"a": 1} more'])]
    got = {tuple(r["fields"] or ()): r["messages"] for r in T.payload_field_sets(spark.createDataFrame(rows, ENV)).collect()}
    assert got == {("a", "b"): 1, (): 1}
