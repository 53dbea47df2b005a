"""Operators on the relational pin source table: positions, sampling and projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import TOP_K_LIMIT, first_rows, rows_at_positions, with_positions

SOURCE_COLUMNS = ("index", "unique_id", "category", "title", "description", "follower_count", "tag_list",
                  "is_image_or_video", "image_src", "downloaded", "save_location")
DEFAULT_PROJECTION = ("unique_id", "category", "title", "follower_count")


def project_columns(rows: DataFrame, names: Sequence[str] = DEFAULT_PROJECTION) -> DataFrame:
    """Exactly the named columns, in the given order."""
    return rows.select(*names)


def fetch_at_offset(rows: DataFrame, position: int = 50, count: int = 1, order: str = "index") -> DataFrame:
    """The rows at zero-based positions ``position`` .. ``position + count - 1`` of ``order``."""
    found = rows_at_positions(rows, [order], position, count)
    return found.select("pos", *SOURCE_COLUMNS)


def draw_positions(spark: SparkSession, draws: int, bound: int, seed: int) -> DataFrame:
    """Seeded uniform positions in [0, bound], with replacement.

    Draw ``i`` takes the first eight hex digits of md5('<seed>:<i>') as an unsigned
    integer, modulo ``bound + 1``; every engine with md5 gets the same draws.
    """
    digits = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string"))), 1, 8)
    h = F.conv(digits, 16, 10).cast("bigint")
    return spark.range(draws).select(F.col("id").alias("draw"), F.pmod(h, F.lit(bound + 1)).alias("pos"))


def sample_with_replacement(rows: DataFrame, draws: int = 20_000, bound: int = 11_000, seed: int = 100,
                            order: str = "index") -> DataFrame:
    """The row at each drawn position of ``order``; positions past the end give nothing."""
    spark = rows.sparkSession
    if bound + 1 <= TOP_K_LIMIT:
        positioned = first_rows(rows, [order], bound + 1)
    else:
        positioned = with_positions(rows, [order]).filter(F.col("pos") <= bound)
    picks = draw_positions(spark, draws, bound, seed)
    return picks.join(positioned, "pos").select("draw", "pos", *SOURCE_COLUMNS)
