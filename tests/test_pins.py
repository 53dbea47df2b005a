"""Pin reports on made-up rows, against hand-written answers and a brute-force count."""

import collections
import datetime as dt
import itertools

import pytest

from tessera.operators import pins as P

NUMBERS = {"950": 950, " 12k\n": 12_000, "1.5k": 1500, "1.50K": 1500, "3M": 3_000_000, "0.0001k": None, "1.2345k": None,
           "1.0": 1, "1.5": None, "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "9223372036854776k": None,
           "": None, "k": None, ".5k": None, "1.k": None, "-1": None, "User Info Error": None, "1 k": None, "٣": None, None: None}
TAGS = ["a, B,b", "b,a ,c", "No Tags", "", None, "c,,a", "é,É, z"]


def test_follower_texts_as_numbers(spark):
    rows = spark.createDataFrame([(text,) for text in NUMBERS], "follower_count string")
    assert {r[0]: r[1] for r in rows.select("follower_count", P.follower_number()).collect()} == NUMBERS
    bands = {r["band_from"]: r["pins"] for r in P.pins_per_follower_band(rows).collect()}
    expected = collections.Counter(None if n is None else max(b for b in P.BANDS if b <= n) for n in NUMBERS.values())
    assert bands == expected


def test_clean_values(spark):
    at = dt.datetime(2026, 3, 2)
    row = (" u1 ", "\tart ", 1, "n/A", "No description available.", "2k", " a , ,B,a", "image", "Image src error.", 0, " ", at)
    rows = [row, ("u2", *row[1:6], "No Tags", *row[7:]), ("u3", *row[1:6], " , ", *row[7:])]
    latest = spark.createDataFrame(rows, "unique_id string, category string, index long, title string, description string, "
                                         "follower_count string, tag_list string, is_image_or_video string, image_src string, "
                                         "downloaded long, save_location string, timestamp timestamp")
    got = {r["unique_id"]: r for r in P.clean_pins(latest).collect()}
    assert tuple(got[" u1 "]) == (" u1 ", "art", 1, None, None, 2000, ["a", "B", "a"], "image", None, 0, None, at)
    assert got["u2"]["tags"] is None and got["u3"]["tags"] == []


def tags_of(text):
    return {t.strip(" \t\r\n").lower() for t in (text or "").split(",")} - {"", "no tags"}


def test_related_tags_equal_a_brute_force_count(spark):
    sets = [tags_of(text) for text in TAGS]
    expected = {}
    for a, b in itertools.combinations(sorted(set().union(*sets), key=str.encode), 2):
        both = sum(a in s and b in s for s in sets)
        if both:
            expected[a, b] = (both, both / sum(a in s or b in s for s in sets))
    got = P.related_tags(spark.createDataFrame([(t,) for t in TAGS], "tag_list string")).collect()
    assert {(r[0], r[1]): (r[2], pytest.approx(r[3])) for r in got} == expected and len(got) == len(expected)


def test_trending_tags_compare_with_the_calendar_day_before(spark):
    rows = [(dt.datetime(2026, 3, day, hour), f"u{pin}", tags) for day, hour, pin, tags in [
        (1, 0, 1, "a"), (1, 23, 1, "A"), (1, 5, 2, "a,b"), (2, 0, 1, "a"), (2, 1, 3, "c"), (4, 1, 1, "a"), (4, 2, 2, "b, no tags")]]
    got = P.trending_tags(spark.createDataFrame(rows, "timestamp timestamp, unique_id string, tag_list string"), places=2)
    assert sorted((r[0].day, *r[1:]) for r in got.collect()) == [
        (1, 1, "a", 2, 2), (1, 2, "b", 1, 1), (2, 1, "c", 1, 1), (2, 2, "a", 1, -1), (4, 1, "a", 1, 1), (4, 2, "b", 1, 1)]
