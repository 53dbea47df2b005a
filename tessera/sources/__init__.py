"""Sources: the topic, the object store and the relational source table.

The topic is read either from Kafka (``format("kafka")``) or from a Parquet capture with
the same envelope columns; both give one DataFrame schema, so every operator downstream is
the same. Streams read captures in batches of a bounded size, however many files a capture has.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.schema import ENVELOPE_STRUCT
from tessera.session import run_dir

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_STRUCT.fields]


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file. Spark writes tables as folders, whatever their name."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(where) and files.getFileStatus(where).isFile()


def _table_reader(spark: SparkSession, reader, path: str):
    # A file stream needs a folder, so a single file is read as its folder filtered to its name.
    path = path.rstrip("/")
    if "/" in path and is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", re.sub(r"([\\*?\[\]{}])", r"\\\1", name)), folder
    return reader, path


def read_topic(spark: SparkSession, path: str | None = None, kafka: dict | None = None) -> DataFrame:
    """The topic's retained messages as a bounded DataFrame with the full envelope.

    Pass ``kafka`` options (``kafka.bootstrap.servers``, ``subscribe``, ...) to read a live
    topic from the earliest to the latest offsets, or ``path`` to read a Parquet capture.
    """
    if kafka is not None:
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest", **kafka}
        return spark.read.format("kafka").options(**opts).load().select(*ENVELOPE_COLUMNS)
    return spark.read.schema(ENVELOPE_STRUCT).parquet(path).select(*ENVELOPE_COLUMNS)


# Spark's file streams skip files much older than the newest one they have seen. Late files are
# data here, so the age is set beyond any file's.
MAX_FILE_AGE = "36500d"
# Every batch has fixed costs and small files give few tasks, so a batch takes files up to this size, and at least one.
BYTES_PER_BATCH = 256 << 20


def read_topic_stream(spark: SparkSession, path: str | None = None, kafka: dict | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """The topic as an unbounded stream from the earliest offset, with the full envelope."""
    if kafka is not None:
        opts = {"startingOffsets": "earliest", **kafka}
        return spark.readStream.format("kafka").options(**opts).load().select(*ENVELOPE_COLUMNS)
    return read_table_stream(spark, path, ENVELOPE_STRUCT, files_per_trigger).select(*ENVELOPE_COLUMNS)


def read_table_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder, or one file) read as a stream of its files.

    A batch takes ``files_per_trigger`` files or, without that number, files of ``BYTES_PER_BATCH`` in all.
    """
    bound = ("maxBytesPerTrigger", BYTES_PER_BATCH) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    reader = spark.readStream.schema(schema).option(*bound).option("maxFileAge", MAX_FILE_AGE)
    reader, where = _table_reader(spark, reader, path)
    return reader.parquet(where)


def read_jdbc_table(spark: SparkSession, url: str, table: str, column: str,
                    num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a whole relational table in ``num_partitions`` parallel ranges of ``column``.

    The bounds come from the table's own min and max, so range edges neither drop nor
    repeat rows: Spark's JDBC partitioning makes the first and last ranges open-ended.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                           properties=props)


def _numbered_within_splits():
    # Built in a function so that tasks receive it by value and need nothing of this package installed.
    def run(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        split, seen = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            places = [batch["path"], batch["begin"]]
            new = np.ones(batch.num_rows, bool)
            new[0] = split != tuple(c[0].as_py() for c in places)
            new[1:] = np.logical_or(*[pc.not_equal(c.slice(1), c.slice(0, len(c) - 1)).to_numpy(False) for c in places])
            first = np.flatnonzero(new)
            at = np.arange(batch.num_rows)
            number = at - np.concatenate(([-seen], first))[np.searchsorted(first, at, "right")]
            split, seen = tuple(c[-1].as_py() for c in places), int(number[-1]) + 1
            yield pa.record_batch([*batch.columns, pa.array(number, pa.int64())], [*batch.schema.names, "number"])

    return run


def read_lines(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """The lines of the objects under ``root`` whose key starts with ``prefix``: (object_key,
    last_modified, line, text), with ``line`` counted from 1.

    A large object is read by several tasks. Each numbers the lines of its own part; the parts' line counts,
    one number each, then give the lines before every part. One carriage return at a line's end is
    removed, and empty lines are counted but left out. Text that is not UTF-8 is null. Objects with hidden names, which
    Spark's readers pass over, are not among them; :func:`read_objects` has those.
    """
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = files.makeQualified(where).toUri().toString().rstrip("/").replace("file:///", "file:/")
    path = F.regexp_replace("_metadata.file_path", "^file:///", "file:/")
    if not files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{prefix}*")):
        return spark.createDataFrame([], "object_key string, last_modified timestamp, line bigint, text string")
    found = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(f"{root.rstrip('/')}/{prefix}*")
             .select(path.alias("path"), F.col("_metadata.file_modification_time").alias("last_modified"),
                     F.col("_metadata.file_block_start").alias("begin"), F.try_validate_utf8("value").alias("text")))
    kept = f"{run_dir(spark, 'lines')}/numbered"
    # Written once: another read could cut the objects into other parts.
    found.mapInArrow(_numbered_within_splits(), "path string, last_modified timestamp, begin bigint, text string, number bigint"
                     ).write.parquet(kept)
    numbered = spark.read.parquet(kept)
    counts = numbered.groupBy("path", "begin").agg((F.max("number") + 1).alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1))
    # Only parts after an object's first have lines before them; their number is that of the splits.
    later = counts.select("path", "begin", before.alias("before")).filter("before IS NOT NULL")
    key = F.url_decode(F.replace(F.expr(f"substr(path, {len(base) + 2})"), F.lit("+"), F.lit("%2B")))
    text = F.regexp_replace("text", r"\r\z", "")
    return numbered.join(F.broadcast(later), ["path", "begin"], "left").select(
        key.alias("object_key"), "last_modified", (F.coalesce("before", F.lit(0)) + F.col("number") + 1).alias("line"),
        text.alias("text")).filter("text IS NULL OR text <> ''")
