"""Batch jobs on the relational pin source (``pin_source``) and staff imports."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph, source, staff
from tessera.operators.keyed import map_columns as _map_columns
from tessera.session import read_table, run_dir

SOURCE = "pin_source"
STAFF = "staff_import_lines"


def pins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SOURCE)


def read_source_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole source table, every row once, columns unchanged.

    Parquet splits are the parallel ranges here; against a database use
    :func:`tessera.sources.read_jdbc_table`.
    """
    return pins(spark, tables_dir).select(*source.SOURCE_COLUMNS)


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A named subset of the source columns, in order."""
    return source.project_columns(pins(spark, tables_dir))


def map_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows as keyed-table row keys and text cells."""
    return _map_columns(pins(spark, tables_dir))


def fetch_at_offset(spark: SparkSession, tables_dir: str, position: int = 50, count: int = 1) -> DataFrame:
    """Source rows at a zero-based position in index order."""
    return source.fetch_at_offset(pins(spark, tables_dir), position, count)


def sample_with_replacement(spark: SparkSession, tables_dir: str, draws: int = 20_000, bound: int = 11_000,
                            seed: int = 100) -> DataFrame:
    """Seeded draws of source rows, with replacement, by position in index order."""
    return source.sample_with_replacement(pins(spark, tables_dir), draws, bound, seed)


def group_pins_sharing_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of pin ids that share image sources."""
    return graph.group_pins_sharing_image(pins(spark, tables_dir))


def staff_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAFF)


def import_staff_file(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                      version_ms: int | None = None) -> DataFrame:
    """Bulk-import staff lines as cf cells sharing one timestamp; write the cells and the
    import audit, and return the cells read back."""
    lines = staff_lines(spark, tables_dir)
    version = version_ms if version_ms is not None else int(time.time() * 1000)
    root = out_root or run_dir(spark, "staff_import")
    staff.import_audit(lines).write.parquet(f"{root}/audit")
    staff.import_cells(lines, F.lit(version)).write.parquet(f"{root}/cells")
    return spark.read.parquet(f"{root}/cells")


def import_delimited(spark: SparkSession, tables_dir: str, separator: str = ",", null_value: str = "NULL",
                     out_root: str | None = None, version_ms: int | None = None) -> DataFrame:
    """Bulk-import lines as cells named by each file's header, all with one timestamp; write the
    cells and the import audit, and return the cells read back."""
    lines = staff_lines(spark, tables_dir)
    version = version_ms if version_ms is not None else int(time.time() * 1000)
    root = out_root or run_dir(spark, "delimited_import")
    staff.headed_audit(lines, separator).write.parquet(f"{root}/audit")
    staff.import_by_header(lines, F.lit(version), separator, null_value).write.parquet(f"{root}/cells")
    return spark.read.parquet(f"{root}/cells")


def import_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, written records, bad lines and bytes per file and in total."""
    return staff.import_audit(staff_lines(spark, tables_dir))


def typed_staff_table(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """One typed row per employee, the latest import winning; lines that do not convert
    are quarantined."""
    table, rejects = staff.typed_staff(staff_lines(spark, tables_dir))
    root = out_root or run_dir(spark, "typed_staff")
    rejects.write.parquet(f"{root}/quarantine")
    return table
