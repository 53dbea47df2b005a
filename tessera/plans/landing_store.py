"""Jobs that change the landing zone: purge, compaction and the daily load.

They take the object store's root and a listing of it — (object_key, size, last_modified,
body) — taken once per run, so that load, manifest and purge all see the same objects.
Changes are ordered so that a stop at any step loses nothing: new data is committed first,
the manifest next, and objects are deleted last. Deletes run on executors and treat an
object that is already gone as deleted, so every step can simply be run again.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import keyed as K
from tessera.operators import landing as L
from tessera.session import run_dir
from tessera.sinks import is_complete, subfolders, write_snapshot, written_once
from tessera.sinks.objects import delete_objects, list_objects, read_versions, replace_objects
from tessera.sinks.ranged import changed_ranges, new_ranges, read_ranges
from tessera.schema import CELL_KEY, CELL_STRUCT


def purge_loaded_objects(listing: DataFrame, manifest: DataFrame, store_root: str, prefix: str = "pin_archive",
                         run_id: str | None = None, out_root: str | None = None) -> DataFrame:
    """Delete the objects under ``prefix`` named by manifest lines, and nothing else.

    The purged keys are written to ``out_root/purged`` as the report; the objects that
    remain are returned. Running it again deletes nothing more and is not an error.
    """
    spark = listing.sparkSession
    root = out_root or run_dir(spark, "purge")
    selected = listing.select("object_key", "last_modified").join(
        L.purge_selection(listing, manifest, prefix, run_id), "object_key", "left_semi")
    delete_objects(selected, store_root).write.parquet(f"{root}/purged")
    # Keys that the store refused, and objects written anew since the listing, are not gone.
    purged = spark.read.parquet(f"{root}/purged").filter("done").select("object_key")
    return listing.select("object_key", "size", "last_modified").join(purged, "object_key", "left_anti")


def compact_objects(listing: DataFrame, store_root: str, prefix: str = "pin_archive/",
                    records_per_object: int = 100_000, out_root: str | None = None) -> DataFrame:
    """Rewrite the record lines of the objects under ``prefix`` into JSON Lines objects.

    Each line (one trailing carriage return removed, empty lines left out) is copied as its
    exact text, bad JSON included. Every run first logs the objects that it replaces, then
    writes their copies under ``prefix`` in a folder of its own, and deletes the originals last.
    The log lies in the store (or in ``out_root``), so the next run first completes one that
    was stopped, and an object is never copied twice, even from an old listing. Once its originals
    are gone, a run empties its log of their bodies and keeps names and times; bodies that a stopped
    run logged stay. Returns the copies read back, those of earlier runs included, one row per record.
    """
    spark = listing.sparkSession
    store = store_root.rstrip("/")
    log = (out_root or f"{store}/_compactions/{hashlib.sha256(prefix.encode()).hexdigest()[:16]}").rstrip("/")
    names = "object_key string, last_modified timestamp"

    def originals(runs: list[str]) -> DataFrame:
        return spark.read.schema(names).parquet(*[f"{log}/{run}/originals" for run in runs])

    def bodies(run: str) -> DataFrame:
        return spark.read.schema(f"{names}, body string").parquet(f"{log}/{run}/bodies")

    def copies(run: str) -> str:
        return f"{prefix}compacted-{run}"

    earlier = [run for run in subfolders(spark, log) if is_complete(spark, f"{log}/{run}/originals")]
    stopped = [run for run in earlier if not is_complete(spark, f"{log}/{run}/deleted")]
    selected = L.under_prefix(listing, prefix).select("object_key", "last_modified", "body").filter(F.col("body").isNotNull())
    for run in stopped:
        selected = selected.filter(~F.col("object_key").startswith(f"{copies(run)}/"))
    if earlier:
        old = originals(earlier).select(F.col("object_key").alias("_key"), F.col("last_modified").alias("_modified"))
        selected = selected.join(old, (F.col("object_key") == F.col("_key")) & F.col("last_modified").eqNullSafe(
            F.col("_modified")), "left_anti")
    run = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
    selected.write.parquet(f"{log}/{run}/bodies")
    # The run counts from here on; before, all its objects are still in the store.
    bodies(run).select("object_key", "last_modified").write.parquet(f"{log}/{run}/originals")

    todo = [*stopped, run]
    for i, one in enumerate(todo):
        target = f"{store}/{copies(one)}"
        if not is_complete(spark, target):
            L.object_lines(bodies(one)).select("text").write.mode("overwrite").option("lineSep", "\n").option(
                "maxRecordsPerFile", records_per_object).text(target)
        keys = originals([one])
        if todo[i + 1:]:  # a key that was written anew since then belongs to a later run
            keys = keys.join(originals(todo[i + 1:]).select("object_key"), "object_key", "left_anti")
        delete_objects(keys, store).write.mode("overwrite").parquet(f"{log}/{one}/deleted")
    spark.createDataFrame([], f"{names}, body string").write.mode("overwrite").parquet(f"{log}/{run}/bodies")
    lines = spark.read.option("lineSep", "\n").text([f"{store}/{copies(one)}" for one in [*earlier, run]])
    return lines.select(F.col("value").alias("record"))


def load_version(stored_cells: DataFrame) -> int:
    """A cell version for this load: now, or one past the newest stored version."""
    newest = stored_cells.agg(F.max("version")).first()[0]
    now = int(time.time() * 1000)
    return max(now, (newest or 0) + 1)


def load_to_keyed_table(listing: DataFrame, stored_cells: DataFrame, store_root: str,
                        prefix: str = "pin_archive_V2/", run_id: str | None = None,
                        table_root: str | None = None, out_root: str | None = None) -> DataFrame:
    """The daily batch: load the records under ``prefix``, upsert the keyed pin table,
    write the run's manifest, then purge the loaded objects.

    Each loaded pin takes all nine values from its latest record (latest last_modified,
    then greatest object_key, then last line), written as new cell versions; other stored
    cells stay. The table lies at ``table_root`` in key ranges, and a load rewrites only those that it has
    pins for; ``stored_cells`` is what a new table starts with. Objects that are not UTF-8 are kept under ``out_root/unreadable``. Returns the
    wide table after the run. A run that was stopped resumes when given its ``out_root`` again.
    """
    spark = listing.sparkSession
    root = out_root or run_dir(spark, "daily_load")
    # One listing serves load, manifest and purge.
    frozen = written_once(L.under_prefix(listing, prefix), f"{root}/listing")
    name = run_id or f"run-{time.strftime('%Y-%m-%dT%H%M%S', time.gmtime())}"
    keyed_root = table_root or f"{root}/keyed_cells"
    stored = read_ranges(spark, keyed_root, CELL_STRUCT)
    run, version = written_once(spark.range(1).select(F.lit(name).alias("run_id"), F.lit(load_version(
        stored_cells if stored is None else stored)).alias("version")), f"{root}/run").first()
    if not is_complete(spark, f"{root}/committed"):
        written_once(L.unreadable_objects(frozen), f"{root}/unreadable")
        # Lines are judged once: the quarantine is lines/accepted=false, the records the rest.
        judged = L.judge_lines(frozen, keep=("last_modified",))
        verdicts = L.write_verdicts(judged, f"{root}/lines", keep=("last_modified",))
        records, _ = L.split_verdicts(verdicts, keep=("last_modified",))
        winners = K.map_columns(L.latest_records(records))
        if stored is None:
            ranges = new_ranges(K.upsert_rows(stored_cells, winners, F.lit(version)), keyed_root, "row_key", CELL_KEY)
        else:
            ranges = changed_ranges(winners, keyed_root, "row_key", CELL_KEY,
                                    lambda cells, rows: K.upsert_rows(cells, rows, F.lit(version)), CELL_STRUCT)
        snapshot = write_snapshot(ranges, keyed_root)
        written_once(spark.range(1).select(F.lit(snapshot).alias("snapshot")), f"{root}/committed")
    # The keyed table is committed; now the manifest, then the purge.
    entries = frozen.select(F.lit(run).alias("run_id"), "object_key", "last_modified")
    entries.write.mode("overwrite").partitionBy("run_id").parquet(f"{root}/manifest")
    manifest = spark.read.schema(entries.schema).parquet(f"{root}/manifest").filter(F.col("run_id") == run)
    # An object that was written anew since the listing stays for the next run.
    delete_objects(manifest, store_root).write.mode("overwrite").parquet(f"{root}/purged")
    return K.wide_view(read_ranges(spark, keyed_root, CELL_STRUCT))


def read_listing(spark: SparkSession, store_root: str, prefix: str) -> DataFrame:
    """A listing with bodies of the objects under ``prefix`` in a real store."""
    return read_versions(list_objects(spark, store_root, prefix), store_root)


def erase_deleted_pins(listing: DataFrame, mutations: DataFrame, store_root: str, prefix: str = "pin_archive",
                       out_root: str | None = None) -> DataFrame:
    """Remove pins that were deleted from the keyed store from the objects under ``prefix`` too, so
    that the next load does not bring them back.

    Returns (object_key, removed, body) for each object that loses a line; see
    :func:`tessera.operators.landing.erase_lines`. What will change is written down first. Each object is
    then replaced as a whole and keeps its time, so a stop at any point leaves every object either as it was or as
    it should be, and running it again finishes the rest. Objects written anew since the listing are left
    to the next run.
    """
    root = out_root or run_dir(listing.sparkSession, "erasure")
    changes = written_once(L.erase_lines(listing, mutations, prefix), f"{root}/changes")
    replace_objects(changes, store_root).write.mode("overwrite").parquet(f"{root}/replaced")
    return changes.select("object_key", "removed", "body")
