"""Near-duplicate texts by SimHash fingerprints within a few bits, found with ball hashing.

A fingerprint sums up all shingles of a text in 64 bits; texts that share most shingles differ in
few of them. To find all pairs within two bits, every fingerprint emits itself and its 64 variants
with one bit changed. Two fingerprints within two bits meet halfway, in a common variant, and no
others do: whatever meets in a variant is one bit away from it, so a variant has at most
65 fingerprints. Each is linked with the least of them, which joins them all without
expanding pairs; the links found are confirmed by their distance.

Texts of one fingerprint count once from then on, so a group of copies costs no more than one text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import spread_join, written
from tessera.llm.links import connected_components

BITS = 64
# Shingles whose bits are counted at once.
CHUNK = 1 << 15


def fingerprinter(shingle_words: int, seed: int):
    """A column function: text to its fingerprint as a signed 64-bit integer.

    A bit is set if it is set in over half of the hashes of all shingles, repeats included.
    """

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        hashed = xxhash.xxh64_intdigest
        found = np.zeros(len(texts), np.uint64)
        for row, text in enumerate(texts):
            words = text.as_buffer().to_pybytes().lower().split() if text.is_valid else []
            if not words:
                continue
            joined = b" ".join(words)
            ends = np.cumsum([len(word) + 1 for word in words]) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))
            n = min(shingle_words, len(words))
            counts, total = np.zeros(BITS, np.int64), len(words) - n + 1
            for at in range(0, total, CHUNK):
                spans = zip(starts[at:min(at + CHUNK, total)].tolist(), ends[at + n - 1:].tolist())
                hashes = np.array([hashed(joined[i:j], seed) for i, j in spans], "<u8")
                bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                counts += bits.sum(0, dtype=np.int64)
            found[row] = np.packbits(2 * counts > total, bitorder="little").view("<u8")[0]
        return pa.array(found.view(np.int64))

    return fingerprint


def ball(fingerprint: Column) -> Column:
    """The fingerprint and its variants with one bit changed."""
    flipped = F.expr(f"transform(sequence(0, {BITS - 1}), i -> shiftleft(1L, i))")
    return F.concat(F.array(fingerprint), F.transform(flipped, lambda bit: fingerprint.bitwiseXOR(bit)))


def close_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within two bits of each other.

    Two such values have a path of links within two bits; few have one of their own.
    """
    met = (fingerprints.select("fingerprint", F.explode(ball(F.col("fingerprint"))).alias("variant"))
           .groupBy("variant").agg(F.collect_list("fingerprint").alias("near")).filter(F.size("near") > 1))
    pairs = met.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).filter("a <> b").distinct()
    return pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)


def find_near_copies(docs: DataFrame, shingle_words: int = 5, seed: int = 42, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, fingerprint, component_id).

    Texts are lower-cased (A-Z), split at ASCII white space and hashed in shingles of ``shingle_words``
    words; a text with fewer words is one shingle. Texts whose fingerprints differ in two bits or fewer are
    linked, and ``component_id`` is the least id reachable through links. ``fingerprint`` is in hexadecimal. A null,
    empty or blank text has fingerprint zero and is linked like any other. Rows that repeat an id repeat
    its result. Null ids stay null; a component has a null name only if all its ids are null. An
    empty table gives an empty result.
    """
    text = F.col(text_col).cast("string")
    signed = written(docs.select(F.col(id_col).alias("_id"), fingerprinter(shingle_words, seed)(text).alias("fingerprint")),
                     "fingerprints")
    classes = written(signed.groupBy("fingerprint").agg(
        F.min("_id").alias("least"), F.count(F.lit(1)).alias("rows")), "fingerprint-classes")
    components = connected_components(written(close_fingerprints(classes), "fingerprint-links"))
    named = classes.join(components, F.col("node") == F.col("fingerprint"), "left").select(
        "fingerprint", "least", "rows", F.coalesce("comp", "fingerprint").alias("comp"))
    names = named.groupBy("comp").agg(F.min("least").alias("component_id"))
    by_class = written(named.join(names, "comp").select("fingerprint", "rows", "component_id"), "fingerprint-names")
    return spread_join(signed, by_class, "fingerprint", "rows").select(
        F.col("_id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
