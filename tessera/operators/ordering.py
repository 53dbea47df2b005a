"""Positions, limits and running maxima that stay distributed.

A global ``row_number()`` runs in one task, and a window partitioned by a hot key puts
that key in one task. The helpers here split such work into bounded pieces: positions
come from range partitions plus per-partition offsets, and running maxima from
fixed-width buckets of the ordering key plus a running maximum over bucket maxima.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Row numbers within a partition occupy the low 33 bits of monotonically_increasing_id.
_LOCAL_BITS = 33
# Orderings no longer than this are computed with a single bounded top-k.
TOP_K_LIMIT = 100_000


def _sort_key(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    out_col: str = "pos",
    start: int = 0,
    groups: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add dense positions in ``order`` (within each of ``groups``), without one-task sorts.

    The rows are range-partitioned and sorted on ``groups + order``, cut from lineage with
    a reliable checkpoint so that the partitioning is stable, and numbered by partition
    offset plus local row number. A group larger than one partition simply spans several.
    ``order`` must be total within a group for the positions to be deterministic.
    """
    spark = df.sparkSession
    keys = [F.col(g) for g in groups] + [_sort_key(c) for c in order]
    n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    staged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    staged = staged.withColumn("_part", part)
    stats = staged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_base", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = staged.join(stats.drop("_n"), ["_part", *groups])
    pos = F.lit(start) + F.col("_base") + (F.col("_mid") - F.col("_first"))
    return out.withColumn(out_col, pos.cast("bigint")).drop("_mid", "_part", "_first", "_base")


def first_rows(df: DataFrame, order: Sequence[str | Column], n: int | None,
               out_col: str = "pos", start: int = 0) -> DataFrame:
    """The first ``n`` rows in ``order`` (all rows when ``n`` is None), numbered from ``start``.

    Small ``n`` is a bounded top-k: each task keeps its best ``n`` rows before one merge.
    """
    keys = [_sort_key(c) for c in order]
    if n is not None and n <= TOP_K_LIMIT:
        top = df.orderBy(*keys).limit(n)
        w = Window.orderBy(*keys)
        return top.withColumn(out_col, (F.row_number().over(w) - 1 + start).cast("bigint"))
    ranked = with_positions(df, order, out_col=out_col, start=start)
    if n is not None:
        ranked = ranked.filter(F.col(out_col) < start + n)
    return ranked


def rows_at_positions(df: DataFrame, order: Sequence[str | Column], first: int, count: int,
                      out_col: str = "pos") -> DataFrame:
    """Rows at zero-based positions ``first`` .. ``first + count - 1`` of ``order``."""
    if first + count <= TOP_K_LIMIT:
        return first_rows(df, order, first + count, out_col=out_col).filter(F.col(out_col) >= first)
    ranked = with_positions(df, order, out_col=out_col)
    return ranked.filter((F.col(out_col) >= first) & (F.col(out_col) < first + count))


def max_before(
    df: DataFrame,
    groups: Sequence[str],
    order_col: str,
    value: Column,
    out_col: str,
    descending: bool = False,
    bucket_bits: int = 16,
    rows: DataFrame | None = None,
) -> DataFrame:
    """For each row, the greatest ``value`` among rows of its group with a smaller order.

    With ``descending`` the rows considered are those with a greater order instead.
    ``order_col`` must be an integer that is distinct within a group. The work is split
    into buckets of ``2**bucket_bits`` consecutive order values: a window per bucket, and
    a window over the per-bucket maxima, so that no task holds a whole group. Where ``df`` was made
    from ``rows`` by dropping copies, give those too: the maxima are then taken from them directly.
    """
    bucket = F.shiftright(F.col(order_col), bucket_bits)
    staged = df.withColumn("_val", value).withColumn("_bucket", bucket)
    inner = Window.partitionBy(*groups, "_bucket")
    outer = Window.partitionBy(*groups)
    if descending:
        inner = inner.orderBy(F.col(order_col).desc())
        outer = outer.orderBy(F.col("_bucket").desc())
    else:
        inner = inner.orderBy(F.col(order_col))
        outer = outer.orderBy(F.col("_bucket"))
    frame = (Window.unboundedPreceding, -1)
    staged = staged.withColumn("_in", F.max("_val").over(inner.rowsBetween(*frame)))
    buckets = (df if rows is None else rows).groupBy(*groups, bucket.alias("_bucket")).agg(F.max(value).alias("_bmax"))
    buckets = buckets.withColumn("_out", F.max("_bmax").over(outer.rowsBetween(*frame))).drop("_bmax")
    joined = staged.join(buckets, [*groups, "_bucket"], "left")
    return joined.withColumn(out_col, F.greatest("_in", "_out")).drop("_val", "_bucket", "_in", "_out")
