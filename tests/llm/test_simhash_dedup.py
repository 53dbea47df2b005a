"""SimHash near duplicates against all pairs, on small texts made up for the test."""

import random

import pytest
import xxhash

from tessera.llm.simhash_dedup import close_fingerprints, find_near_copies


def _fingerprint(text, n, seed=42):
    w = (text or "").encode().lower().split()  # bytes: only A-Z change
    k = min(n, len(w))
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + k]), seed) for i in range(len(w) - k + 1)] if w else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _least_reachable(values):
    """For each id, the least id that links within two bits lead to."""
    name = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i in values:
            for j in values:
                if (values[i] ^ values[j]).bit_count() <= 2 and name[j] < name[i]:
                    name[i], changed = name[j], True
    return name


@pytest.mark.parametrize("n", [3, 5])
def test_near_copies_equal_all_pairs(spark, n):
    rng, rows = random.Random(n), [(0, None), (1, ""), (2, " \n\x0b"), (3, "One"), (4, "one"), (5, "one two")]
    for _ in range(12):
        text = [f"w{rng.randrange(900)}" for _ in range(rng.choice([4, 60, 400]))]
        for changes in (0, 0, 1, 1, 2, 3, 8):
            copy = list(text)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "Änderung"
            rows.append((len(rows), rng.choice([" ", "\t\n"]).join(copy)))
    found = {r.doc_id: (r.fingerprint, r.component_id)
             for r in find_near_copies(spark.createDataFrame(rows, "doc_id int, text string"), n).collect()}
    values = {i: _fingerprint(text, n) for i, text in rows}
    names = _least_reachable(values)
    assert found == {i: (f"{values[i]:016x}", names[i]) for i in values}
    assert len(set(names.values())) > 12 and any(values[i] != values[names[i]] for i in values)


def test_links_join_exactly_the_values_within_two_bits(spark):
    rng, values = random.Random(9), set()
    while len(values) < 300:
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(12)):  # a walk of one to three bits a step
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    links = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")).collect()
    assert all((signed[a] ^ signed[b]).bit_count() <= 2 for a, b in links)
    name = {v: v for v in signed}
    for _ in signed:
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    assert {signed[v]: name[v] for v in signed} == {
        signed[i]: j for i, j in _least_reachable(signed).items()}


def test_repeated_rows_null_ids_extra_columns_and_empty_tables(spark):
    rows = [(None, "x y z", 1), (7, "x y z", 1), (7, "x y z", 2), (None, "q", 3), (8, "é " * 200_000, 4)]
    found = find_near_copies(spark.createDataFrame(rows, "doc_id int, text string, fingerprint int")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [
        ("7", "7"), ("7", "7"), ("8", "8"), ("None", "7"), ("None", "None")]
    assert find_near_copies(spark.createDataFrame([], "doc_id int, text string")).count() == 0
