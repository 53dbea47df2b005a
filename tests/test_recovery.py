"""Pins recovered from Python literals and texts with a byte-order mark. All payloads are made up for the test."""

import ast
import json
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions.python_literal import literal_to_json
from tessera.operators.recovery import recover_pins
from tessera.plans.topic_jobs import recover_rejected_messages
from tessera.sinks import read_snapshot
from tests.test_payload import GOOD, body

REFUSED = [
    "{'a': __import__('os').getcwd()}", "dict(a=1)", "{'a': open('x')}", "{'a': 0x1}", "{'a': 1j}", "{'a': b'x'}", "{'a': f'x'}",
    "{'a': (1, 2)}", "{'a': 1 + 1}", "{'a': 'x", "{'a': 'x}", "{'a': '\\ud800'}", "{'a': '\\x4'}", "{'a': 1}.keys()", "[1]", "", "{'a': nan}",
    "{'a': 1e}", "{'a': Truey}", "{'a': 1} # end",
]
value = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(st.characters(codec="utf-8")),
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(st.characters(codec="utf-8")), inner, max_size=4), max_leaves=12)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.text(st.characters(codec="utf-8")), value, max_size=5))
def test_literals_keep_their_values(record):
    assert json.loads(literal_to_json(f" \n{record!r}\t")) == record


@pytest.mark.parametrize("text", REFUSED)
def test_other_expressions_are_refused(text):
    assert literal_to_json(text) is None


@pytest.mark.parametrize("text", ["{,}", "{'a': 1,,}", "{'a' 1}", "{1: 2}", "{'a': 1 2}", "{'a', 'b'}", "{'a': 1}}", "{'a': [1}"])
def test_broken_lists_and_dicts_are_no_json(text):
    with pytest.raises(ValueError):
        json.loads(literal_to_json(text))


def test_spellings_of_strings():
    text = r"""{'a': 'it\'s' " ok", "b": r'\d', 'c': '''x
y''', 'd': '\x41\u00e9\N{BULLET}\101', 'e': '\ud83c\udf4b', 'f': [1,],}"""
    found = json.loads(literal_to_json(text))
    assert found.pop("e") == "🍋"
    assert found == {k: v for k, v in ast.literal_eval(text).items() if k != "e"}


def test_recovered_and_remaining_messages(spark):
    literal = repr(GOOD)
    payloads = [
        body(), "\ufeff" + body(), literal, " \n" + literal + "\n", "\ufeff" + literal, literal, "\ufeff\ufeff" + body(),
        repr({**GOOD, "title": None}), repr({**GOOD, "downloaded": True}), repr({**GOOD, "index": "7"}), body(title=KeyError),
        literal[:-4], literal.replace("7", "int(7)"), literal.replace("'12k'", "1.50"), "",
    ]
    rows = [("t", 0, i, p.encode()) for i, p in enumerate(payloads)] + [("t", 1, 0, b"\xff"), ("t", 0, 2, literal.encode())]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary").selectExpr(
        "*", "timestamp '2026-03-02' AS timestamp")
    recovered, rest = recover_pins(df)
    found = {r.offset: r for r in recovered.collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 9, 13] and recovered.count() == 7
    assert {f: found[2][f] for f in GOOD} == GOOD and found[13].follower_count == "1.50"
    reasons = {(r.partition, r.offset): r.reason for r in rest.collect()}
    assert sorted(reasons) == [(0, i) for i in (6, 7, 8, 10, 11, 12, 14)] + [(1, 0)] and all(reasons.values())
    assert reasons[0, 7] == "null: title" and reasons[0, 8] == "type: downloaded"


def test_a_second_run_publishes_nothing_again(spark, sf001):
    tables, root = sf001, tempfile.mkdtemp(prefix="tessera-recovery-")
    first = recover_rejected_messages(spark, tables, root).collect()
    assert first and sorted(recover_rejected_messages(spark, tables, root).collect()) == sorted(first)
    published = spark.read.parquet(f"{root}/topic")
    assert published.filter("batch_id = 1").isEmpty() and published.count() == len(first)
    assert json.loads(published.first()["value"])["unique_id"] == published.first()["unique_id"]
    assert read_snapshot(spark, f"{root}/quarantine").filter("reason IS NULL OR reason = ''").isEmpty()
