"""Table and object-store sinks.

Tables are Parquet folders. A table that is replaced as a whole is written as a new
snapshot folder, and a snapshot counts only once its ``_SUCCESS`` marker exists, so
readers never see a half-written table. Micro-batch outputs go to one folder per batch id,
overwritten on replay, so a replayed batch lands exactly once. A table merged from its
batches (latest row per key, running counts) is compacted every ``COMPACT_EVERY`` batches
into one base folder, so reading it costs one base plus the batches since.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished."""
    fs, marker, _ = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return fs.exists(marker)


def subfolders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders in ``root``, sorted; none if it does not exist."""
    fs, path, _ = _fs(spark, root)
    if not fs.exists(path):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory())


def written_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` as first written to ``path``. A step that is run again after a stop finds what it
    wrote before; an unfinished write is replaced."""
    spark = df.sparkSession
    if not is_complete(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_snapshot(df: DataFrame, table_root: str, sort_by: tuple[str, ...] = (),
                   num_partitions: int | None = None) -> str:
    """Write ``df`` as a new snapshot of the table at ``table_root``; return its path.

    With ``sort_by`` the rows are range-partitioned and sorted on those columns, so that
    Parquet row-group statistics let key lookups and key-range scans skip data.
    """
    spark = df.sparkSession
    name = f"snapshot={time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
    path = f"{table_root.rstrip('/')}/{name}"
    out = df
    if sort_by:
        n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        out = df.repartitionByRange(n, *sort_by).sortWithinPartitions(*sort_by)
    out.write.mode("errorifexists").parquet(path)
    return path


def latest_snapshot(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest complete snapshot under ``table_root``, or None."""
    fs, root, jvm = _fs(spark, table_root)
    if not fs.exists(root):
        return None
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(root)
        if st.isDirectory() and st.getPath().getName().startswith("snapshot=")
    )
    for name in reversed(names):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_root.rstrip('/')}/{name}/_SUCCESS")):
            return f"{table_root.rstrip('/')}/{name}"
    return None


def read_snapshot(spark: SparkSession, table_root: str, schema=None) -> DataFrame | None:
    """The newest complete snapshot of a table, or None when it has none."""
    path = latest_snapshot(spark, table_root)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_batch(df: DataFrame, table_root: str, batch_id: int, fmt: str = "parquet") -> str:
    """Write one micro-batch's rows to its own folder, replacing a replay of it."""
    path = f"{table_root.rstrip('/')}/batch_id={batch_id:012d}"
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def batch_ids_committed(spark: SparkSession, table_root: str, prefix: str = "batch_id=",
                        above: int = -1) -> set[int]:
    """Ids greater than ``above`` whose ``<prefix><id>`` folder under ``table_root`` is
    complete. Batches run one after another, so every folder but the newest is complete, and
    one listing and one look at a marker are enough, however many batches there are."""
    found = {int(name[len(prefix):]): name for name in subfolders(spark, table_root) if name.startswith(prefix)}
    newest = max(found, default=None)
    if newest is not None and not is_complete(spark, f"{table_root.rstrip('/')}/{found[newest]}"):
        del found[newest]
    return {i for i in found if i > above}


def read_batches(spark: SparkSession, table_root: str, schema, fmt: str = "parquet") -> DataFrame:
    """All complete batch folders of a table as one DataFrame (empty when none exist)."""
    ids = sorted(batch_ids_committed(spark, table_root))
    if not ids:
        return spark.createDataFrame([], schema)
    paths = [f"{table_root.rstrip('/')}/batch_id={i:012d}" for i in ids]
    return spark.read.schema(schema).format(fmt).load(paths)


# Batches between two merged bases of a table kept as per-batch deltas.
COMPACT_EVERY = 256
_BASE_PREFIX = "base_upto="


def read_merged(spark: SparkSession, table_root: str, schema, merge: Callable[[DataFrame], DataFrame],
                before: int | None = None) -> DataFrame:
    """``merge`` over the newest complete base and the delta batches written after it.

    ``merge`` must give the same rows when applied again to its own output unioned with
    more deltas (a grouped max or sum does). With ``before``, only bases and batches below
    that batch id count.
    """
    root = table_root.rstrip("/")
    bases = [i for i in batch_ids_committed(spark, root, _BASE_PREFIX) if before is None or i < before]
    upto = max(bases, default=-1)
    ids = sorted(i for i in batch_ids_committed(spark, root, above=upto) if before is None or i < before)
    paths = [f"{root}/batch_id={i:012d}" for i in ids]
    if upto >= 0:
        paths.append(f"{root}/{_BASE_PREFIX}{upto:012d}")
    if not paths:
        return merge(spark.createDataFrame([], schema))
    return merge(spark.read.schema(schema).parquet(*paths))


def compact_batches(spark: SparkSession, table_root: str, schema, merge: Callable[[DataFrame], DataFrame],
                    batch_id: int, every: int | None = None) -> None:
    """Before batch ``batch_id`` writes its delta, merge the table so far into a new base
    when ``batch_id`` is a multiple of ``every``. Batches run one after another, so the
    base holds exactly the batches below ``batch_id``; a replay finds it complete and
    leaves it."""
    every = every or COMPACT_EVERY
    if batch_id <= 0 or batch_id % every:
        return
    root = table_root.rstrip("/")
    if batch_id - 1 in batch_ids_committed(spark, root, _BASE_PREFIX, above=batch_id - 2):
        return
    merged = read_merged(spark, root, schema, merge, before=batch_id)
    merged.write.mode("overwrite").parquet(f"{root}/{_BASE_PREFIX}{batch_id - 1:012d}")
