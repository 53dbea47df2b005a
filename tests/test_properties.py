"""Property tests: round trips and invariants over generated records.

Each example is a whole list of records, judged in one Spark job, so few examples cover
many records. Generated text is made up by the tests.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.payload import judge_pins
from tessera.operators import topic as T
from tessera.operators.records import to_message_value
from tessera.schema import PIN_FIELDS, PIN_STRUCT

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
records = st.lists(
    st.fixed_dictionaries({f: (st.integers(-2**63, 2**63 - 1) if f in ("index", "downloaded") else text)
                           for f in PIN_FIELDS}),
    min_size=1, max_size=40,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(records)
def test_publish_then_judge_is_lossless(spark, recs):
    df = spark.createDataFrame([tuple(r[f] for f in PIN_FIELDS) for r in recs], PIN_STRUCT)
    published = to_message_value(df).select(F.col("value").cast("string").alias("body"))
    judged = judge_pins(published, "body").collect()
    assert all(r["accepted"] for r in judged)
    got = sorted(tuple(r[f] for f in PIN_FIELDS) for r in judged)
    assert got == sorted(tuple(r[f] for f in PIN_FIELDS) for r in recs)


bodies = st.lists(st.one_of(text, st.sampled_from(['{"index": 1}', "[]", "null", '{"category": "c"}'])),
                  min_size=1, max_size=40)


@SETTINGS
@given(bodies)
def test_accepted_plus_rejected_is_every_request(spark, items):
    df = spark.createDataFrame(list(enumerate(items)), "request_id int, body string")
    judged = judge_pins(df, "body")
    accepted = judged.filter("accepted").count()
    rejected = judged.filter("NOT accepted AND reason IS NOT NULL").count()
    assert accepted + rejected == len(items)


ENV = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(0, 5), st.integers(0, 3)),
                min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1])),
       st.integers(1, 4))
def test_latest_per_key_does_not_depend_on_batches(spark, msgs, parts):
    import datetime as dt
    import json

    t0 = dt.datetime(2026, 3, 2)
    rows = []
    for part, off, minute, pin in msgs:
        rec = {"category": "c", "index": off, "unique_id": f"u{pin}", "title": "t", "description": "d",
               "follower_count": "1", "tag_list": "a", "is_image_or_video": "image", "image_src": "s",
               "downloaded": 0, "save_location": "l"}
        rows.append((None, json.dumps(rec).encode(), "pins", part, off, t0 + dt.timedelta(minutes=minute), 0))
    df = spark.createDataFrame(rows, ENV)
    whole = sorted(map(tuple, T.latest_per_key(df).collect()))
    pieces = [df.filter(F.pmod("offset", F.lit(parts)) == i) for i in range(parts)]
    winners = [T.latest_per_key(p) for p in pieces]
    merged = winners[0]
    for w in winners[1:]:
        merged = merged.unionByName(w)
    fields = [c for c in merged.columns if c != "unique_id"]
    again = merged.groupBy("unique_id").agg(F.max(F.struct("timestamp", "partition", "offset", *[
        c for c in fields if c not in ("timestamp", "partition", "offset")])).alias("w"))
    recombined = sorted(tuple(r) for r in again.select("unique_id", "w.partition", "w.offset", "w.timestamp", *[
        f"w.{c}" for c in fields if c not in ("timestamp", "partition", "offset")]).collect())
    assert recombined == whole
