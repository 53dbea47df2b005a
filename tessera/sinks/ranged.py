"""A table kept in key ranges, of which a change rewrites only those it touches.

Each range is a folder of its own. What counts as the table is a small list of ranges, each with its
least key and its folder, that is published as a snapshot once all folders are written. Unchanged ranges
keep their folders from one snapshot to the next.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sinks import read_snapshot, subfolders

RANGES_SCHEMA = "low string, folder string"


def _written(rows: DataFrame, root: str, sort_by: Sequence[str]) -> dict[int, str]:
    """Write ``rows`` to one new folder per ``range_id`` and return those folders."""
    base = f"{root.rstrip('/')}/ranges/{uuid.uuid4().hex}"
    rows.sortWithinPartitions("range_id", *sort_by).write.partitionBy("range_id").parquet(base)
    names = subfolders(rows.sparkSession, base)
    return {int(name.partition("=")[2]): f"{base}/{name}" for name in names if name.startswith("range_id=")}


def new_ranges(rows: DataFrame, root: str, key: str, sort_by: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Write ``rows`` as a new table of about ``ranges`` key ranges; returns its list of ranges."""
    spark = rows.sparkSession
    count = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(count, key).withColumn("range_id", F.spark_partition_id())
    folders = _written(dealt, root, sort_by)
    if not folders:
        return spark.createDataFrame([], RANGES_SCHEMA)
    # One row per range.
    lows = spark.read.parquet(*folders.values()).groupBy(F.regexp_extract(F.input_file_name(), r"range_id=(\d+)", 1).cast("int")).agg(
        F.min(key)).collect()
    return spark.createDataFrame([(low, folders[number]) for number, low in lows], RANGES_SCHEMA)


def changed_ranges(changes: DataFrame, root: str, key: str, sort_by: Sequence[str],
                   merge: Callable[[DataFrame, DataFrame], DataFrame], schema) -> DataFrame:
    """Write those ranges of the table at ``root`` anew that hold a key of ``changes``.

    ``merge(stored, changes)`` gives the rows of these ranges after the change. Returns the new list of
    ranges, which counts once it is published with :func:`tessera.sinks.write_snapshot`.
    """
    spark = changes.sparkSession
    ranges = sorted(map(tuple, read_snapshot(spark, root, RANGES_SCHEMA).collect()), key=lambda r: r[0].encode())
    # The first range also takes all smaller keys, the last one all greater keys.
    bounds = spark.createDataFrame([(i, low if i else "", ranges[i + 1][0] if i + 1 < len(ranges) else None)
                                    for i, (low, _) in enumerate(ranges)], "range_id int, _low string, _next string")
    within = (F.col(key) >= F.col("_low")) & (F.col("_next").isNull() | (F.col(key) < F.col("_next")))

    def placed(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(bounds), within).drop("_low", "_next")

    touched = sorted(r[0] for r in placed(changes.select(key)).select("range_id").distinct().collect())
    if not touched:
        return spark.createDataFrame(ranges, RANGES_SCHEMA)
    stored = spark.read.schema(schema).parquet(*[ranges[i][1] for i in touched])
    folders = _written(placed(merge(stored, changes)).repartition(len(touched), "range_id"), root, sort_by)
    return spark.createDataFrame([(low, folders.get(i, folder)) for i, (low, folder) in enumerate(ranges)], RANGES_SCHEMA)


def read_ranges(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """The table at ``root``, or None if there is none yet."""
    ranges = read_snapshot(spark, root, RANGES_SCHEMA)
    if ranges is None:
        return None
    folders = [r["folder"] for r in ranges.collect()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
