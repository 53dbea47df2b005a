"""Keyed-table mutations on small built cells, against a step-by-step brute force.

Row keys and values are made up for the tests.
"""

import datetime as dt
import random

from tessera.operators import keyed as K

CELLS = "row_key string, family string, qualifier string, version long, value string"
MUTS = ("mutation_id long, issued_at timestamp, op string, row_key string, family string, "
        "qualifier string, value string, version long")


def brute(cells, muts, kinds):
    vers = [((c[0], c[1], c[2]), c[3], 0, -1, c[4]) for c in set(cells)]
    for mid, issued, op, rk, fa, q, val, ver in sorted(muts):
        op = op.strip().lower()
        if op not in kinds:
            continue
        t = ver if ver is not None else int(issued.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        if op == "put":
            vers.append(((rk, fa, q), t, 1, mid, val))
        elif op == "delete":
            vers = [x for x in vers if not (x[0] == (rk, fa, q) and x[1] <= t)]
        else:
            vers = [x for x in vers if not (x[0][0] == rk and x[1] <= t)]
    best = {}
    for k, v, src, mid, val in vers:
        c = (v, src, mid, val.encode())
        if k not in best or c > best[k][0]:
            best[k] = (c, k + (v, val))
    return sorted(b[1] for b in best.values())


def random_case(seed):
    rnd = random.Random(seed)
    keys = ["r1", "r2", "R1", " r1"]
    quals = ["title", "index"]
    cells = [(rnd.choice(keys), "cf", rnd.choice(quals), rnd.randrange(1, 20), rnd.choice(["a", "b", ""]))
             for _ in range(30)]
    cells += cells[:3]  # exact repeats
    muts = []
    base = dt.datetime(2026, 3, 2)
    for mid in range(1, 25):
        op = rnd.choice(["put", " Put", "delete", "deleteall", "DELETE ", "noop"])
        ver = rnd.choice([None, rnd.randrange(1, 25)])
        issued = base + dt.timedelta(milliseconds=rnd.randrange(1, 25))
        fam, q, val = ("cf", rnd.choice(quals), rnd.choice(["x", "y"])) if "all" not in op else (None, None, None)
        if op.strip().lower() == "delete":
            val = None
        muts.append((mid, issued, op, rnd.choice(keys), fam, q, val, ver))
    return cells, muts


def test_mutations_match_brute_force(spark):
    for seed in range(4):
        cells, muts = random_case(seed)
        c = spark.createDataFrame(cells, CELLS)
        m = spark.createDataFrame(muts, MUTS)
        # Versions of a put issued at epoch+ms are compared in UTC milliseconds.
        for fn, kinds in ((K.put_cells, {"put"}), (K.delete_cells, {"delete"}),
                          (K.delete_rows, {"deleteall"}), (K.apply_cell_mutations, {"put", "delete", "deleteall"})):
            got = sorted(tuple(r) for r in fn(c, m).select("row_key", "family", "qualifier", "version", "value").collect())
            assert got == brute(cells, muts, kinds), (seed, fn.__name__)


def test_current_cells_prefer_greatest_value_at_one_version(spark):
    c = spark.createDataFrame([("k", "cf", "t", 5, "a"), ("k", "cf", "t", 5, "b"), ("k", "cf", "t", 4, "z")], CELLS)
    assert [tuple(r) for r in K.current_cells(c).collect()] == [("k", "cf", "t", 5, "b")]


def test_prune_versions_both_plans_match_brute_force(spark):
    from tessera.operators.keyed import prune_versions

    rows = [("hot", "cf", "t", v % 40, f"v{v % 7}") for v in range(300)]      # many versions, repeats
    rows += [("k", "cf", "t", 5, "a"), ("k", "cf", "t", 5, "b"), ("k", "cf", "t", 5, "b"), ("k", "cf", "u", 1, "")]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version bigint, value string")
    expected = set()
    for key in {r[:3] for r in rows}:
        versions = sorted({r[3:] for r in rows if r[:3] == key}, reverse=True)
        expected |= {(*key, i + 1, v, val) for i, (v, val) in enumerate(versions[:3])}
    got = {tuple(r) for r in prune_versions(cells, 3).collect()}
    assert got == expected
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "2")
    try:
        assert {tuple(r) for r in prune_versions(cells, 3).collect()} == expected
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")


def test_wide_changes_against_brute_force(spark):
    from tessera.operators.keyed import cell_changes, wide_changes

    rows = [
        ("a", "cf", "title", 5, "x"), ("a", "cf", "title", 15, "y"),          # changed
        ("b", "cf", "title", 5, "x"), ("b", "cf", "title", 15, "x"),          # same value again
        ("c", "cf", "category", 15, "new"),                                   # added
        ("d", "cf", "title", 5, "p"), ("d", "cf", "title", 5, "q"),           # tie at one version
        ("d", "cf", "category", 12, ""),                                      # empty value appears
        ("e", "meta", "title", 12, "m"), ("e", "cf", "colour", 12, "red"),    # not wide columns
        ("f", "cf", "title", 30, "late"),                                     # after both instants
    ]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version bigint, value string")
    wide = ("category", "title")

    def as_of(t):
        best = {}
        for k, fam, q, v, val in rows:
            if fam == "cf" and q in wide and v <= t:
                best[(k, q)] = max(best.get((k, q), (v, val)), (v, val))
        return {kq: vv[1] for kq, vv in best.items()}

    for t1, t2 in ((10, 20), (20, 10)):
        before, after = as_of(t1), as_of(t2)
        expected = set()
        for k in {k for k, _ in before} | {k for k, _ in after}:
            changed = tuple(sorted(q for q in wide if before.get((k, q), None) != after.get((k, q), None)
                                   or ((k, q) in before) != ((k, q) in after)))
            had, has = any(kk == k for kk, _ in before), any(kk == k for kk, _ in after)
            status = "added" if not had else "removed" if not has else "changed" if changed else None
            if status:
                expected.add((k, status, changed))
        got = {(r["row_key"], r["status"], tuple(r["changed_columns"]))
               for r in wide_changes(cells, t1, t2, qualifiers=wide).collect()}
        assert got == expected
    assert ("c", "added", ("category",)) in got or ("c", "removed", ("category",)) in got
    changes = {tuple(r) for r in cell_changes(cells, 10, 20).collect()}
    assert ("a", "cf", "title", "x", "y") in changes and ("d", "cf", "category", None, "") in changes
    assert not any(r[0] in ("b", "f") for r in changes)
