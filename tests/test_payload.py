"""Record validation and field extraction on small hand-built payloads.

All payloads below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from tessera.functions.payload import judge_pins, member_names, pin_texts, utf8_text
from tessera.schema import PIN_FIELDS

GOOD = {
    "category": "travel", "index": 7, "unique_id": "u-1", "title": "Café été 🌿",
    "description": "  padded  ", "follower_count": "12k", "tag_list": "a,b",
    "is_image_or_video": "image", "image_src": "https://img.example.com/1.jpg", "downloaded": 1,
    "save_location": "/data/travel",
}


def body(**changes):
    import json

    rec = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            rec.pop(k)
        else:
            rec[k] = v
    return json.dumps(rec, ensure_ascii=False)


CASES = [
    ("good", body(), True, None, None),
    ("missing title", body(title=KeyError), False, "missing", "title"),
    ("null category", body(category=None), False, "null", "category"),
    ("index abc", body(index="abc"), False, "type", "index"),
    ("downloaded fraction", body(downloaded=1.5), False, "type", "downloaded"),
    ("downloaded boolean", body(downloaded=True), False, "type", "downloaded"),
    ("tag list array", body(tag_list=["a", "b"]), False, "type", "tag_list"),
    ("title object", body(title={"text": "x"}), False, "type", "title"),
    ("cut short", body()[:-5], False, "malformed", None),
    ("python expression", "dict(title=__import__('os').getcwd())", False, "malformed", None),
    ("python literal", body().replace('"', "'"), False, "malformed", None),
    ("byte order mark", "﻿" + body(), False, "malformed", None),
    ("empty", "", False, "malformed", None),
    ("array", "[1, 2]", False, "malformed", None),
    ("quoted digits", body(index="42"), True, None, None),
    ("negative digits", body(index="-42"), True, None, None),
    ("digits beyond 64 bits", body(index="99999999999999999999"), False, "type", "index"),
    ("number beyond 64 bits", body().replace('"index": 7', '"index": 99999999999999999999'), False, "type", "index"),
    ("follower count number", body(follower_count=987), True, None, None),
    ("extra field", body(board_id=5), True, None, None),
    ("padding and line breaks", "  \n" + body() + "\n ", True, None, None),
    ("two errors, first wins", body(category=None, title=KeyError), False, "null", "category"),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, c[1]) for i, c in enumerate(CASES)]
    df = spark.createDataFrame(rows, "id int, body string")
    return {r["id"]: r for r in judge_pins(df, "body").collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_verdicts(judged, i):
    _, _, accepted, cls, field = CASES[i]
    row = judged[i]
    assert row["accepted"] is accepted
    assert row["reject_class"] == cls
    assert row["reject_field"] == field
    assert (row["reason"] is None) == accepted
    if accepted:
        assert row["unique_id"] == "u-1"
    else:
        assert all(row[f] is None for f in PIN_FIELDS)


def test_typed_values(judged):
    names = [c[0] for c in CASES]
    assert judged[names.index("quoted digits")]["index"] == 42
    assert judged[names.index("negative digits")]["index"] == -42
    assert judged[names.index("follower count number")]["follower_count"] == "987"
    good = judged[names.index("good")]
    assert good["title"] == GOOD["title"]
    assert good["description"] == "  padded  "


def test_member_texts_by_name(spark):
    text = '{"title": {"z": 1, "a" : [1, 2]}, "tag_list": ["\\ud83c\\udf4b", "x y"], "index": 5, "downloaded": true}'
    reversed_keys = '{"save_location": "s", "category": "c"}'
    df = spark.createDataFrame([(1, text), (2, reversed_keys), (3, "{'category': 'c'}")], "id int, t string")
    rows = {r["id"]: r for r in pin_texts(df, "t").collect()}
    assert rows[1]["title"] == '{"z":1,"a":[1,2]}'
    assert rows[1]["tag_list"] == '["🍋","x y"]'
    assert rows[1]["index"] == "5"
    assert rows[1]["downloaded"] == "true"
    assert rows[1]["category"] is None
    assert rows[2]["category"] == "c" and rows[2]["save_location"] == "s"
    assert all(rows[3][f] is None for f in PIN_FIELDS)


# Member as written in the payload, and the text expected of it.
WRITTEN = [
    ('{"b": "\U0001F34B", "a" : 1.50}', '{"b":"\U0001F34B","a":1.50}'),
    (r'{"b": "\ud83c\udf4b \\ud83c\\udf4b"}', '{"b":"\U0001F34B ' + r'\\ud83c\\udf4b"}'),
    ('[{"b":1,"a":2}, 1e3, -0.10, "1.0 \\" 2.0"]', '[{"b":1,"a":2},1e3,-0.10,"1.0 \\" 2.0"]'),
    ("1.50", "1.50"), ("1E400", "1E400"), ("-7", "-7"), ("false", "false"), ("null", None), ("{ }", "{}"),
    ('"1.50"', "1.50"), ('["' + "é1\\n" * 5000 + '"]', '["' + "é1\\n" * 5000 + '"]'),
]


def test_members_keep_their_spelling(spark):
    rows = [(i, '{"x": {"title": 1.5, "n": "2.0"}, "title": %s}' % w) for i, (w, _) in enumerate(WRITTEN)]
    got = {r["id"]: r["title"] for r in pin_texts(spark.createDataFrame(rows, "id int, t string"), "t", ["title"]).collect()}
    assert [got[i] for i in range(len(WRITTEN))] == [expected for _, expected in WRITTEN]


# Payloads with a title written in an odd way or with names that repeat, and the title expected.
ODD_TITLES = [
    ('{"x": {"title": 1.50}, "title": 1.5}', "1.5"), ('{"title": 1.50, "x": {"title": 1.5}}', "1.50"),
    ('{"title": -0}', "-0"), ('{"title": 0, "x": -0}', "0"), ('{"title": -0.0}', "-0.0"), ('{"title": 1e3, "x": "\\"title\\": 1000"}', "1e3"),
    ('{"title": "a", "x": 1, "x": 2}', "a"), ('{"x": {"y": 1, "y": [2]}, "title": 7}', "7"), ('{"title": "a", "title": "b"}', "b"),
]


def test_odd_titles_are_read_and_judged_alike(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(ODD_TITLES)], "id int, t string")
    got = {r["id"]: r["title"] for r in pin_texts(df, "t").collect()}
    assert [got[i] for i in range(len(ODD_TITLES))] == [expected for _, expected in ODD_TITLES]
    # The same members within a whole pin.
    rest = body(title=KeyError)[1:]
    pins = spark.createDataFrame([(i, t[:-1] + ", " + rest) for i, (t, _) in enumerate(ODD_TITLES)], "id int, t string")
    judged = {r["id"]: (r["accepted"], r["title"]) for r in judge_pins(pins, "t").collect()}
    assert [judged[i] for i in range(len(ODD_TITLES))] == [(True, expected) for _, expected in ODD_TITLES]


def test_member_names(spark):
    texts = ['{"b": 1, "a": {"c": 2}, "b": 3}', " {}\n", '{"a": 1} x', '{"a": 1}{"b": 2}', "{'a': 1}", '[{"a": 1}]', "", None, '{"a": NaN}']
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string").repartition(2)
    got = {r[0]: r[1] for r in df.select("id", member_names(F.col("t"))).collect()}
    assert [got[i] for i in range(len(texts))] == [["a", "b"], [], *[None] * 7]


def test_utf8_decoding(spark):
    df = spark.createDataFrame([(b"ok \xc3\xa9",), (b"\xff\xfe bad",), (b"\xef\xbb\xbf{}",), (None,), (b"",)], "v binary")
    out = [r[0] for r in df.select(utf8_text(F.col("v"))).collect()]
    assert out == ["ok é", None, "﻿{}", None, ""]


def test_one_parse_and_no_python(spark):
    df = spark.createDataFrame([(body(),)], "body string")
    plan = judge_pins(df, "body").filter("accepted AND index > 3")._jdf.queryExecution().executedPlan().toString()
    assert plan.lower().count("parsejson(") == 1
    assert "from_json(" not in plan.lower()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_member_names_with_quotes(spark):
    df = spark.createDataFrame([("{\"it's\": \"yes\", \"a`b\": 2, \"x\": 1}",)], "t string")
    row = pin_texts(df, "t", ["it's", "a`b", "missing"]).first()
    assert (row["it's"], row["a`b"], row["missing"]) == ("yes", "2", None)


def test_members_of_a_column_named_like_a_stage(spark):
    # Callers may name their text column anything, including the names used inside.
    df = spark.createDataFrame([("{\"unique_id\": \"u1\"}",), ("[1]",)], "_text string")
    got = [r["unique_id"] for r in pin_texts(df, "_text", names=["unique_id"]).collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == ["u1", None]
