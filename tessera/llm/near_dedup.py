"""Near-duplicate texts: bottom-k sketches, inverted lists and exact Jaccard similarity.

Every text becomes the set of its distinct word shingles, hashed with one hash function.
Texts with the same set form one class, so thousands of copies count once from then on. The
smallest hashes of a class, its sketch, stand for the whole set:

1. Inverted lists hold, for each three neighbouring values at the low end of the sketches, the
   classes that retain them. Two large sets of similarity 0.8 share none of their 30 lists about
   twice in a hundred thousand cases; at 0.85 it is less than once in a million. Thresholds below
   0.8 take two neighbouring values, and below 0.6 single ones. Few shingles leave few neighbours,
   so small sets are also listed by each single value, and none of their pairs is lost.
2. The sketch of a union is the low end of both sketches together; the share of it that both
   hold estimates the similarity, and pairs clearly below the threshold go.
3. What remains is confirmed on the full sets.

A list may hold a large share of all classes, so it is never expanded into all its pairs. Each
class is first compared with one hub, the class of widest reach that it shares most lists with;
that joins most copies at a cost in proportion to their number. Around such a hub, classes that
are not yet joined are then compared with the others block by block, on full sets held in
memory, and only links leave a block. A few rounds with different hubs leave few pairs of
classes that share a list and were never compared; those are compared one by one. So every pair
that shares a list is either compared or already joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.llm.common import whole_text, written
from tessera.llm.links import connected_components
from tessera.llm.text_arrays import mix, shingle_sets, slices

# Values of a sketch that make keys of inverted lists, and values kept for the estimate.
KEY_VALUES = 32
SKETCH_VALUES = 64
# Sets of fewer shingles are also listed by each single value. From 6 values on, two whole sets
# at the threshold always have enough common neighbours.
SMALL_SET = 6
# Standard deviations below the threshold that an estimate may lie before its pair goes.
MARGIN = 5
# Rounds of comparing blocks around different hubs.
BLOCK_ROUNDS = 2
# Size of a block: classes to join, classes to compare them with, and shingles of either.
BLOCK_OPEN, BLOCK_ALL, BLOCK_SHINGLES = 256, 2048, 200_000


def _lists(arrays: list[np.ndarray], kind) -> pa.ListArray:
    bounds = np.cumsum([0] + [len(x) for x in arrays], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([np.zeros(0, kind), *arrays])))


def _list_keys(values: np.ndarray, neighbours: int) -> np.ndarray:
    """The inverted lists of a sorted set: one for each ``neighbours`` values in a row at its low end."""
    low = values[:KEY_VALUES]
    keys = low
    for k in range(1, neighbours):
        keys = mix(keys[:-1] * np.uint64(3) + low[k:])
    return np.concatenate([keys, low]) if neighbours > 1 and len(values) < SMALL_SET else keys


def sketcher(shingle_words: int, percent: int):
    """A column function: text to the size, fingerprint, list keys and sketch of its shingle set."""
    neighbours = 3 if percent >= 80 else 2 if percent >= 60 else 1

    @F.arrow_udf("struct<n_shingles: bigint, set_id: binary, keys: array<bigint>, sketch: array<int>>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, ids, keys, sketches = [], [], [], []
        for part in slices(texts):
            for values in shingle_sets(part.lowered(), shingle_words):
                sizes.append(len(values))
                ids.append(xxhash.xxh3_128_digest(values))
                keys.append(_list_keys(values, neighbours).view(np.int64))
                sketches.append((values[:SKETCH_VALUES] >> np.uint64(33)).astype(np.int32))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
             _lists(keys, np.int64), _lists(sketches, np.int32)],
            ["n_shingles", "set_id", "keys", "sketch"])

    return sketch


def shingle_values(shingle_words: int):
    """A column function: text to the bytes of its sorted shingle hashes, a slice at a time."""

    @F.arrow_udf("binary")
    def values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slices(texts):
                yield pa.array([found.tobytes() for found in shingle_sets(part.lowered(), shingle_words)], pa.binary())

    return values


def _least_estimate(percent: int) -> float:
    """The lowest estimate that a pair at the threshold may well have."""
    t = percent / 100
    return t - MARGIN * (t * (1 - t) / SKETCH_VALUES) ** 0.5


def union_estimate(a: str, b: str) -> Column:
    """Similarity of two sets: the share of their union's sketch that both hold."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH_VALUES)
    return F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)


@F.arrow_udf(LongType())
def shared_values(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many shingles two full sets share."""
    return pa.array([len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64),
                                        np.frombuffer(y.as_buffer(), np.uint64), True))
                     for x, y in zip(a, b)], pa.int64())


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets share ``percent`` of their union."""
    sketches = classes.select("node", "sketch")
    likely = written(
        pairs.join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("sb")), "b")
        .join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("sa")), "a")
        .filter(union_estimate("sa", "sb") >= _least_estimate(percent)).select("a", "b"), "likely-pairs")
    wanted = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = written(texts.join(wanted, "node", "left_semi").select(
        "node", shingle_values(shingle_words)("text").alias("values")), "shingle-sets")
    size = lambda c: F.octet_length(c) / 8
    return (likely.join(sets.select(F.col("node").alias("b"), F.col("values").alias("vb")), "b")
            .join(sets.select(F.col("node").alias("a"), F.col("values").alias("va")), "a")
            .withColumn("both", shared_values("va", "vb"))
            .filter(100 * F.col("both") >= percent * (size("va") + size("vb") - F.col("both"))).select("a", "b"))


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """``rows`` with the component of each class; an unlinked class is its own."""
    return rows.join(components, "node", "left").withColumn("comp", F.coalesce("comp", "node"))


def _hub_groups(lists: DataFrame, close: str, turn: int) -> tuple[DataFrame, DataFrame]:
    """(node, n, hub, other_n) and (node, n, hub): each class with the hub it shares most lists with, of a size that
    allows a link; in the second, a hub belongs to its own group.

    The hub of a list is its member of widest reach; later turns weigh the reach at random.
    """
    weight = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1000)) if turn else F.lit(1)
    heads = lists.groupBy("key").agg(F.max(F.struct(F.col("degree") * weight, "node", "n")).alias("h"))
    chosen = (lists.join(heads.select("key", F.col("h.node").alias("hub"), F.col("h.n").alias("other_n")), "key")
              .filter("node <> hub").filter(close)
              .groupBy("node", "n", "hub", "other_n").agg(F.count(F.lit(1)).alias("c"))
              .groupBy("node", "n").agg(F.max(F.struct("c", "hub", "other_n")).alias("best")))
    both = written(chosen.select("node", "n", "best.hub", "best.other_n"), "hubs")
    rows = both.select(F.inline(F.array(
        F.struct("node", "n", "hub", F.lit(False).alias("own")),
        F.struct(F.col("hub").alias("node"), F.col("other_n").alias("n"), "hub", F.lit(True).alias("own")))))
    group = F.max(F.struct("own", "hub"))
    return both, written(rows.groupBy("node", "n").agg(group.alias("g")).select("node", "n", "g.hub"), "hub-groups")


def _block_links(percent: int):
    """Links between the open classes of a block and its other classes, one for each open
    class and component."""

    def links(block: pa.Table) -> pa.Table:
        nodes, comps = block["node"].to_pylist(), block["comp"].to_pylist()
        is_open = np.array(block["open"].to_pylist(), bool)
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in block["values"]]
        left = np.flatnonzero(is_open)
        found, done = ([], []), set()
        if len(left):
            known = np.unique(np.concatenate([sets[i] for i in left]))
            held = np.zeros((len(known), len(left)), np.uint8)
            for column, i in enumerate(left):
                held[np.searchsorted(known, sets[i]), column] = 1
            sizes = np.array([len(sets[i]) for i in left])
            for i in np.flatnonzero(~is_open):
                at = np.searchsorted(known, sets[i])
                at[at == len(known)] = 0
                both = held[at[known[at] == sets[i]]].sum(0, dtype=np.int64)
                for column in np.flatnonzero(100 * both >= percent * (sizes + len(sets[i]) - both)):
                    other = left[column]
                    if comps[other] != comps[i] and (other, comps[i]) not in done:
                        done.add((other, comps[i]))
                        found[0].append(nodes[i])
                        found[1].append(nodes[other])
        kind = block.schema.field("node").type
        return pa.table({"a": pa.array(found[0], kind), "b": pa.array(found[1], kind)})

    return links


def _links_around_hubs(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between classes (node, comp, hub, n) of one hub and different components."""
    sizes = members.groupBy("hub", "comp").agg(F.count(F.lit(1)).alias("c"), F.sum("n").alias("n"))
    groups = (sizes.groupBy("hub").agg(
        F.max(F.struct("c", "comp", "n")).alias("main"), F.sum("c").alias("c"), F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("comps")).filter("comps > 1")
        .select("hub", F.col("main.comp").alias("main"),
                F.expr(f"greatest((c - main.c) div {BLOCK_OPEN}, (n - main.n) div {BLOCK_SHINGLES}) + 1").alias("lefts"),
                F.expr(f"greatest(c div {BLOCK_ALL}, n div ({BLOCK_SHINGLES} * 10)) + 1").alias("rights")))
    rows = written(members.drop("n").join(groups, "hub"), "hub-members")
    sets = written(texts.join(rows.select("node").distinct(), "node", "left_semi").select(
        "node", shingle_values(shingle_words)("text").alias("values")), "shingle-sets").dropDuplicates(["node"])
    place = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    opened = rows.filter("comp <> main").withColumn("i", place("lefts")).withColumn("j", every("rights"))
    others = rows.withColumn("j", place("rights")).withColumn("i", every("lefts"))
    blocks = opened.withColumn("open", F.lit(True)).unionByName(others.withColumn("open", F.lit(False)))
    kind = members.schema["node"].dataType.simpleString()
    return (blocks.join(sets, "node").select("hub", "i", "j", "node", "comp", "open", "values")
            .groupBy("hub", "i", "j").applyInArrow(_block_links(percent), f"a {kind}, b {kind}"))


def _never_compared(lists: DataFrame, classes: DataFrame, close: str, hubs: list[str], percent: int) -> DataFrame:
    """Pairs (a, b) that share a list but neither a component nor a hub in any turn, and whose
    sketches share enough values for a link."""
    sizes = lists.groupBy("key", "comp").agg(F.count(F.lit(1)).alias("c"))
    main = (sizes.groupBy("key").agg(F.max(F.struct("c", "comp")).alias("m"), F.count(F.lit(1)).alias("k"))
            .filter("k > 1").select("key", F.col("m.comp").alias("main")))
    # Fewer bits of each value are enough here; a chance match only lets a pair through.
    short = classes.select("node", F.expr("transform(sketch, v -> cast(v & 32767 AS smallint))").alias("sketch"),
                           F.expr("transform(keys, k -> cast(k & 2147483647 AS int))").alias("keys"))
    mixed = lists.join(main, "key").join(short, "node")
    rest = mixed.filter("comp <> main").select(*[
        F.col(c).alias(f"other_{c}") for c in ("key", "node", "comp", "n", "sketch", "keys", *hubs)])
    apart = " AND ".join(f"{c} <> other_{c}" for c in ("comp", *hubs))
    enough = (f"size(array_intersect(sketch, other_sketch)) >= "
              f"{_least_estimate(percent)} * least(size(sketch), size(other_sketch)) - 1")
    # Of the lists that a pair shares, the first one yields it.
    first = "(key & 2147483647) = array_min(array_intersect(keys, other_keys))"
    return rest.join(mixed, F.expr(f"key = other_key AND {apart} AND {close} AND {enough} AND {first}")).select(
        F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def find_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, n_shingles, component_id, kept).

    Two texts are linked when 100 * intersection >= percent * union of their sets of
    ``shingle_words``-word shingles, after lower-casing A-Z. ``component_id`` is the least id
    reachable through links, and ``kept`` marks its own row. A text with fewer words has its
    whole sequence as one shingle. A null, empty or blank text has no shingle and no link.
    A null id is never a component's name unless it stands alone. Rows that repeat an id repeat
    its result. An empty table gives an empty result.
    """
    signed = written(docs.select(F.col(id_col).alias("_id"), sketcher(shingle_words, percent)(whole_text(text_col)).alias("s"))
                     .select("_id", "s.*"), "sketches")
    classes = written(
        signed.filter("n_shingles > 0 AND _id IS NOT NULL").groupBy("set_id")
        .agg(F.min(F.struct("_id", "n_shingles", "keys", "sketch")).alias("c"))
        .select(F.col("c._id").alias("node"), "set_id", "c.n_shingles", "c.keys", "c.sketch"), "classes")
    texts = docs.select(F.col(id_col).alias("node"), whole_text(text_col).alias("text"))
    postings = classes.select(F.explode("keys").alias("key"), "node", F.col("n_shingles").alias("n"))
    shared = postings.groupBy("key").agg(F.count(F.lit(1)).alias("length")).filter("length > 1")
    listed = written(postings.join(shared, "key"), "list-members")
    degrees = listed.groupBy("node").agg(F.sum("length").alias("degree"))
    lists = written(listed.drop("length").join(degrees, "node"), "inverted-lists")

    close = f"100 * least(n, other_n) >= {percent} * greatest(n, other_n)"
    around, groups = _hub_groups(lists, close, 0)
    links = written(_confirmed(around.select(F.col("hub").alias("a"), F.col("node").alias("b")),
                               classes, texts, shingle_words, percent), "links")
    components, hubs = connected_components(links), []
    for turn in range(BLOCK_ROUNDS):
        if turn:
            _, groups = _hub_groups(lists, close, turn)
        hubs.append(groups.select("node", F.col("hub").alias(f"hub{turn}")))
        found = written(_links_around_hubs(_with_components(groups, components), texts, shingle_words, percent), "links")
        if not found.isEmpty():
            links = links.unionByName(found)
            components = connected_components(links)
    named = _with_components(lists, components)
    for turn, hub in enumerate(hubs):
        named = named.join(hub, "node", "left").withColumn(f"hub{turn}", F.coalesce(f"hub{turn}", "node"))
    pairs = written(_never_compared(written(named, "open-lists"), classes, close,
                                    [f"hub{turn}" for turn in range(BLOCK_ROUNDS)], percent), "pairs")
    if not pairs.isEmpty():
        found = written(_confirmed(pairs, classes, texts, shingle_words, percent), "links")
        if not found.isEmpty():
            components = connected_components(links.unionByName(found))

    out = signed.select("_id", "n_shingles", "set_id")
    named = _with_components(classes.select("set_id", "node"), components).select("set_id", "comp")
    return (out.join(written(named, "class-components"), "set_id", "left")
            .select(F.col("_id").alias(id_col), "n_shingles", F.coalesce("comp", "_id").alias("component_id"),
                    F.coalesce("comp", "_id").eqNullSafe(F.col("_id")).alias("kept")))


def _across_components(lists: DataFrame, close: str) -> DataFrame:
    """Pairs (a, b) of one list and different components, of sizes that allow a link.

    Within a list, the members of its largest component need no comparison with each other,
    so they stand on one side only.
    """
    sizes = lists.groupBy("key", "comp").agg(F.count(F.lit(1)).alias("c"))
    main = sizes.groupBy("key").agg(F.max(F.struct("c", "comp")).alias("m"), F.count(F.lit(1)).alias("k")).filter("k > 1")
    rest = lists.join(main.select("key", F.col("m.comp").alias("main")), "key").filter("comp <> main").select(
        "key", F.col("node").alias("other"), F.col("comp").alias("other_comp"), F.col("n").alias("other_n"))
    return (rest.join(lists, "key").filter("comp <> other_comp").filter(close)
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` without the documents whose component keeps another one."""
    going = find_near_copies(docs, shingle_words, percent, id_col, text_col).filter("NOT kept").select(
        F.col(id_col).alias("going")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"))
    return rows.join(going, F.col("id") == F.col("going"), "left_anti").select("doc.*")
