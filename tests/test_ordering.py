"""Distributed positions and running maxima against brute force, with odd inputs."""

import random

from pyspark.sql import functions as F

from tessera.operators.ordering import first_rows, max_before, with_positions


def test_positions_match_a_sort(spark):
    rnd = random.Random(7)
    # A hot group holding a third of the rows, ties broken by a unique second key.
    rows = [("hot" if i % 3 == 0 else f"g{rnd.randrange(20)}", rnd.randrange(50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k int, u int").repartition(5)
    out = with_positions(df, ["k", "u"], groups=["g"], start=1, num_partitions=6).collect()
    expected = {}
    for g in {r[0] for r in rows}:
        for pos, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])), start=1):
            expected[r[2]] = pos
    assert {r["u"]: r["pos"] for r in out} == expected


def test_global_positions_and_top_rows(spark):
    df = spark.createDataFrame([(i * 7 % 101,) for i in range(101)], "k int")
    assert [r["pos"] for r in with_positions(df, ["k"]).orderBy("k").collect()] == list(range(101))
    top = first_rows(df, [F.col("k").desc()], 3, out_col="rank", start=1).collect()
    assert [(r["rank"], r["k"]) for r in top] == [(1, 100), (2, 99), (3, 98)]


def test_max_before_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for g in ("a", "b"):
        offsets = rnd.sample(range(1_000_000), 500)
        rows += [(g, o, rnd.randrange(10_000)) for o in offsets]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    for desc in (False, True):
        out = max_before(df, ["g"], "o", F.col("v"), "m", descending=desc, bucket_bits=12).collect()
        got = {(r["g"], r["o"]): r["m"] for r in out}
        for g, o, _ in rows:
            prior = [v for gg, oo, v in rows if gg == g and ((oo > o) if desc else (oo < o))]
            assert got[(g, o)] == (max(prior) if prior else None)
