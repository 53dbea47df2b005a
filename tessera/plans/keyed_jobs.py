"""Batch jobs on the keyed pin table (``keyed_cells``) and its requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import keyed as K
from tessera.schema import CELL_KEY
from tessera.session import read_table, run_dir
from tessera.sinks import read_snapshot, write_snapshot

CELLS = "keyed_cells"
MUTATIONS = "cell_mutations"
GETS = "row_gets"

# Default change-capture and as-of instants, epoch milliseconds (2026-03-09, 2026-03-23
# and 2026-03-16 00:00:00 UTC).
CHANGES_FROM_MS = 1773014400000
CHANGES_TO_MS = 1774224000000
AS_OF_MS = 1773619200000


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CELLS)


def scan_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cells in row-key then column order, numbered ``ord`` from 1."""
    return K.scan_cells(cells(spark, tables_dir))


def scan_key_range(spark: SparkSession, tables_dir: str, start: str = "4", stop: str = "8") -> DataFrame:
    """Current cells of row keys in [start, stop), in key order."""
    return K.scan_cells(cells(spark, tables_dir), start=start, stop=stop)


def get_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cells of each requested row key, per get."""
    return K.get_rows(cells(spark, tables_dir), read_table(spark, tables_dir, GETS))


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct row keys, cells and versions."""
    return K.count_rows(cells(spark, tables_dir))


def wide_view_from_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cf cells pivoted to one row per key with the nine pin columns."""
    return K.wide_view(cells(spark, tables_dir))


def cell_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored version of the requested rows' cells, newest first."""
    return K.version_history(cells(spark, tables_dir), read_table(spark, tables_dir, GETS))


def cells_as_of_time(spark: SparkSession, tables_dir: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """The table as it stood at ``as_of_ms``."""
    return K.cells_as_of(cells(spark, tables_dir), as_of_ms)


def cell_changes_between(spark: SparkSession, tables_dir: str, t1_ms: int = CHANGES_FROM_MS,
                         t2_ms: int = CHANGES_TO_MS) -> DataFrame:
    """Cells whose value changed between two instants."""
    return K.cell_changes(cells(spark, tables_dir), t1_ms, t2_ms)


def keyed_table_snapshot_diff(spark: SparkSession, tables_dir: str, t1_ms: int = CHANGES_FROM_MS,
                              t2_ms: int = CHANGES_TO_MS) -> DataFrame:
    """Pins whose wide row was added, removed or changed between two instants, with the
    changed columns: an audit of what the loads in between did to the keyed table."""
    return K.wide_changes(cells(spark, tables_dir), t1_ms, t2_ms)


def _mutations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MUTATIONS)


def put_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cells after the put requests."""
    return K.put_cells(cells(spark, tables_dir), _mutations(spark, tables_dir))


def delete_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cells after the delete requests."""
    return K.delete_cells(cells(spark, tables_dir), _mutations(spark, tables_dir))


def delete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cells after the deleteall requests."""
    return K.delete_rows(cells(spark, tables_dir), _mutations(spark, tables_dir))


def apply_cell_mutations(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Apply every mutation in order, write the changed table as a new snapshot of all
    surviving versions, and return its current cells."""
    versions = K.apply_mutations(cells(spark, tables_dir), _mutations(spark, tables_dir))
    root = table_root or run_dir(spark, "keyed_cells")
    write_snapshot(versions, root, sort_by=CELL_KEY)
    written = read_snapshot(spark, root)
    stored = written.filter(F.col("mutation_id").isNull())
    puts = written.filter(F.col("mutation_id").isNotNull())
    return K.resolve_versions(stored, puts)


def prune_cell_versions(spark: SparkSession, tables_dir: str, keep: int = 3,
                        table_root: str | None = None) -> DataFrame:
    """Keep the newest ``keep`` versions of each cell; the pruned table replaces the old
    one only once its snapshot is complete."""
    pruned = K.prune_versions(cells(spark, tables_dir), keep)
    root = table_root or run_dir(spark, "keyed_cells_pruned")
    write_snapshot(pruned, root, sort_by=CELL_KEY)
    return read_snapshot(spark, root)
