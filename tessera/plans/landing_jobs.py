"""Batch jobs on the landing zone listing (``landing_objects``) and load manifests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.payload import judge_pins
from tessera.operators import landing as L
from tessera.operators import topic as T
from tessera.operators.ordering import with_positions
from tessera.operators.records import union_sources
from tessera.session import read_table, run_dir
from tessera.sources import read_lines

OBJECTS = "landing_objects"
MANIFEST = "load_manifest"
ARCHIVE_PREFIX = "pin_archive"
LOAD_PREFIX = "pin_archive_V2/"
# Default listing instant of a manifest run: 2026-03-16 00:00:00 UTC.
LISTED_AT = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, OBJECTS)


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MANIFEST)


def list_objects(spark: SparkSession, tables_dir: str, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Keys and sizes of the objects under a string prefix."""
    return L.list_objects(objects(spark, tables_dir), prefix)


def first_objects(spark: SparkSession, tables_dir: str, prefix: str = LOAD_PREFIX, n: int = 100) -> DataFrame:
    """The first ``n`` keys under a prefix in byte order."""
    return L.first_objects(objects(spark, tables_dir), prefix, n)


def load_json_objects(spark: SparkSession, tables_dir: str, prefix: str = LOAD_PREFIX,
                      out_root: str | None = None) -> DataFrame:
    """Accepted records under a prefix as one typed table; rejects go to their own output.

    Lines are judged once and written split by verdict: ``lines/accepted=true`` holds the
    records, ``lines/accepted=false`` the rejects with their text and reason.
    """
    judged = L.judge_lines(L.under_prefix(objects(spark, tables_dir), prefix))
    return _loaded(judged, out_root or run_dir(spark, "load_json_objects"))


def load_json_store(spark: SparkSession, store_root: str, prefix: str = LOAD_PREFIX,
                    out_root: str | None = None) -> DataFrame:
    """:func:`load_json_objects` from a real store, where several tasks read a large object."""
    return _loaded(judge_pins(read_lines(spark, store_root, prefix), "text"), out_root or run_dir(spark, "load_json_store"))


def _loaded(judged: DataFrame, root: str) -> DataFrame:
    records, _ = L.split_verdicts(L.write_verdicts(judged, f"{root}/lines"))
    return records.select(*L.RECORD_COLUMNS)


def validate_landing_records(spark: SparkSession, tables_dir: str, prefix: str = ARCHIVE_PREFIX,
                             out_root: str | None = None) -> DataFrame:
    """Per object: records, accepted, rejected and whether it is empty; rejected
    records are quarantined with their object key and line."""
    selected = L.under_prefix(objects(spark, tables_dir), prefix)
    root = out_root or run_dir(spark, "validate_landing")
    # Judged once: the rejects stay in lines/accepted=false, the report counts the verdicts.
    verdicts = L.write_verdicts(L.judge_lines(selected), f"{root}/lines")
    return L.object_report(selected, verdicts)


def sort_records(spark: SparkSession, tables_dir: str, prefix: str = LOAD_PREFIX) -> DataFrame:
    """Accepted records sorted by category with a total tiebreak, numbered ``ord``."""
    records, _ = L.load_json_objects(objects(spark, tables_dir), prefix)
    ranked = with_positions(records, ["category", "unique_id", "object_key", "line"], out_col="ord", start=1)
    return ranked.select("ord", "object_key", "line", "unique_id", "category", "title", "follower_count")


def union_batches(spark: SparkSession, tables_dir: str, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Pin records from the topic and from the landing zone, by column name."""
    topic = T.extract_fields(read_table(spark, tables_dir, "pin_messages"))
    landing = L.landing_texts(objects(spark, tables_dir), prefix)
    return union_sources(topic=topic, landing=landing)


def match_manifest(spark: SparkSession, tables_dir: str, prefix: str = ARCHIVE_PREFIX,
                   run_id: str | None = None) -> DataFrame:
    """Existing objects under a prefix that a run's manifest names."""
    return L.match_manifest(objects(spark, tables_dir), manifest(spark, tables_dir), prefix, run_id)


def pending_objects(spark: SparkSession, tables_dir: str, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Objects under a prefix that no manifest names yet."""
    return L.pending_objects(objects(spark, tables_dir), manifest(spark, tables_dir), prefix)


def reconcile_landing_vs_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest lines whose object still exists, and lines naming no object."""
    return L.reconcile_manifest(objects(spark, tables_dir), manifest(spark, tables_dir))


def write_manifest(spark: SparkSession, tables_dir: str, run_id: str = "run-test", prefix: str = LOAD_PREFIX,
                   listed_at: dt.datetime = LISTED_AT, out_root: str | None = None) -> DataFrame:
    """Write the manifest of the objects a run lists (keys under the prefix modified by
    the listing instant), partitioned by run, and return it read back. Manifests of other
    runs under the same ``out_root`` are kept."""
    listing = L.listing_at(objects(spark, tables_dir), prefix, listed_at)
    entries = listing.select(F.lit(run_id).alias("run_id"), "object_key").distinct()
    root = out_root or run_dir(spark, "manifests")
    # Only this run's partition is replaced (a rerun of the run); other runs' manifests stay.
    entries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(root)
    return spark.read.schema(entries.schema).parquet(root).filter(F.col("run_id") == run_id).select("run_id", "object_key")


def archive_completeness(spark: SparkSession, tables_dir: str, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Pins whose accepted record count on the topic differs from that in the archive."""
    return L.archive_completeness(read_table(spark, tables_dir, "pin_messages"), objects(spark, tables_dir), prefix)


def verify_load_before_purge(spark: SparkSession, tables_dir: str, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Per object that a manifest names: whether all its pins were stored since it landed."""
    cells = read_table(spark, tables_dir, "keyed_cells")
    return L.verify_stored(objects(spark, tables_dir), manifest(spark, tables_dir), cells, prefix)
