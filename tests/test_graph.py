"""Connected groups of pins sharing images, against union-find. Ids are made up."""

import random

from tessera.operators.graph import group_pins_sharing_image


def test_groups_match_union_find(spark):
    rnd = random.Random(11)
    ids = [f"id{i:03d}" for i in range(120)]
    rows = []
    for i, u in enumerate(ids):
        img = rnd.choice([f"https://img/{rnd.randrange(60)}", "Image src error.", None, "http://x/1"])
        rows.append((u, img))
    rows += [("id000", "https://img/hot")] + [(u, "https://img/hot") for u in ids[::10]]
    rows += [(None, "https://img/1")]
    df = spark.createDataFrame(rows, "unique_id string, image_src string")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_img = {}
    for u, img in rows:
        if u is None:
            continue
        find(u)
        if img and img.startswith("https://"):
            by_img.setdefault(img, []).append(u)
    for us in by_img.values():
        for v in us[1:]:
            a, b = find(us[0]), find(v)
            if a != b:
                parent[a] = b
    comps = {}
    for u in parent:
        comps.setdefault(find(u), []).append(u)
    expected = {u: (min(c), len(c)) for c in comps.values() for u in c}
    got = {r["unique_id"]: (r["group_id"], r["group_size"]) for r in group_pins_sharing_image(df).collect()}
    assert got == expected


def test_a_long_chain_is_one_group(spark):
    # Pins 0..199 linked in a chain: pin i and pin i+1 share image i.
    rows = [(f"p{i:03d}", f"https://img/{i}") for i in range(200)] + [(f"p{i + 1:03d}", f"https://img/{i}") for i in range(199)]
    df = spark.createDataFrame(rows, "unique_id string, image_src string")
    out = {(r["group_id"], r["group_size"]) for r in group_pins_sharing_image(df).collect()}
    assert out == {("p000", 200)}
