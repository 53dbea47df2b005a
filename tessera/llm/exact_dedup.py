"""Exact duplicates of texts, found with a two-pass Bloom filter.

Two texts are equal when they are identical after deleting ASCII white space. The first pass
reduces every text to its SHA-256 and counts the cells of a blocked Bloom filter that more
than one text has set. The second pass tests each hash against the filter of those cells:
only hashes that may repeat are grouped, and every other row passes straight through. False
positives only cost a little grouping; no copy is missed.

Texts are read once and never shuffled: ids, hashes and lengths do the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import WHITE_SPACE, whole_text, written

# A filter of at most so many 64-cell words (about 50 MB in memory) is broadcast; a larger
# one is joined by shuffling the hashes.
BROADCAST_WORDS = 1 << 20
# Lists of at most so many ids are broadcast.
BROADCAST_IDS = 1 << 21


def text_key(text_col: str) -> Column:
    """Lower-case hex SHA-256 of the text without its white space."""
    return F.sha2(F.translate(whole_text(text_col), WHITE_SPACE, ""), 256)


def _cells(words: int) -> tuple[Column, Column]:
    """The filter word of a hash, and its two cells (0 to 63) within that word."""
    h = F.xxhash64("text_sha256", F.lit(1))
    return (F.pmod(F.xxhash64("text_sha256"), F.lit(words)),
            F.array_distinct(F.array(h.bitwiseAND(63), F.shiftrightunsigned(h, 6).bitwiseAND(63))))


def repeated_cells(hashes: DataFrame, words: int) -> DataFrame:
    """The filter (word, bits): a bit is set where more than one row of ``hashes`` fell."""
    word, cells = _cells(words)
    counted = (hashes.select(word.alias("word"), F.explode(cells).alias("cell"))
               .groupBy("word", "cell").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    return counted.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, cast(cell AS INT)))").alias("bits"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, keep_id, group_size, kept, text_sha256, n_rows).

    Of equal texts the one with the most code points stays, then the smallest id. Null texts
    count as empty, and empty texts are copies of each other. Rows that repeat an id with an
    equal text are one document, with ``n_rows`` of them. A null id sorts before all others.
    An empty table gives an empty result.
    """
    rows = written(docs.select(F.col(id_col).alias("_id"), text_key(text_col).alias("text_sha256"),
                               F.char_length(whole_text(text_col)).alias("_chars")), "text-hashes")
    words = max(1, rows.count() // 2)
    cells = written(repeated_cells(rows, words), "repeated-cells")
    if cells.count() <= BROADCAST_WORDS:
        cells = F.broadcast(cells)
    word, own = _cells(words)
    mask = F.aggregate(own, F.lit(0).cast("long"), lambda m, c: m.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), c.cast("int"))))
    tested = (rows.withColumn("word", word).join(cells, "word", "left")
              .withColumn("_maybe", F.coalesce(F.col("bits").bitwiseAND(mask) == mask, F.lit(False))))

    single = tested.filter("NOT _maybe").select(
        "_id", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        "text_sha256", F.lit(1).cast("long").alias("n_rows"))
    members = (tested.filter("_maybe").groupBy("text_sha256", "_id")
               .agg(F.max("_chars").alias("_chars"), F.count(F.lit(1)).alias("n_rows")))
    members = written(members, "possible-copies")
    groups = written(members.groupBy("text_sha256").agg(
        F.min(F.struct((-F.col("_chars")).alias("_order"), "_id")).getField("_id").alias("keep_id"),
        F.count(F.lit(1)).alias("group_size")), "copy-groups")
    grouped = members.join(groups, "text_sha256").select(
        "_id", "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "n_rows")
    return single.unionByName(grouped).withColumnRenamed("_id", id_col)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts; all columns stay as they are.

    The ids to drop are few next to the texts, so up to ``BROADCAST_IDS`` of them are sent to
    the scan and the texts stay where they are.
    """
    copies = written(find_copies(docs, id_col, text_col), "copies")
    # Whole rows travel as one column, so no name of theirs can clash.
    keyed = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), text_key(text_col).alias("sha"))
    # Rows to hold back: dropped documents, and documents that several rows repeat.
    held = copies.filter("NOT kept OR n_rows > 1").select(F.col(id_col).alias("held"), "text_sha256")
    if held.count() <= BROADCAST_IDS:
        held = F.broadcast(held)
    same = F.col("id").eqNullSafe(F.col("held")) & (F.col("sha") == F.col("text_sha256"))
    rest = keyed.join(held, same, "left_anti").select("doc.*")
    repeated = copies.filter("kept AND n_rows > 1").select(F.col(id_col).alias("held"), "text_sha256")
    if repeated.isEmpty():
        return rest
    once = keyed.join(repeated, same, "left_semi").dropDuplicates(["id", "sha"]).select("doc.*")
    return rest.unionByName(once)
