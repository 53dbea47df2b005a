"""Bulk import of comma-separated staff files into the keyed store, and a typed view.

Each line is split on every comma (no quoting, no trimming) after one trailing carriage
return is removed. A line is good when it is not empty, its first field is not empty and
it has exactly seven fields: the row key, then the cells ``cf:ename``, ``cf:designation``,
``cf:manager``, ``cf:hire_date``, ``cf:sal`` and ``cf:deptno``. Header lines are imported as
data (row ``empno``), and the text ``NULL`` stays text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.schema import STAFF_COLUMNS

_QUALIFIERS = STAFF_COLUMNS[1:]


def split_lines(lines: DataFrame, separator: str = ",", width: int = len(STAFF_COLUMNS),
                row_key_index: int = 0) -> DataFrame:
    """Lines with ``fields`` (the split text) and ``good`` (whether the line imports)."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = F.split(text, _literal_pattern(separator), -1)
    staged = lines.withColumn("_text", text).withColumn("fields", fields)
    good = (F.col("_text") != "") & (F.size("fields") == width) & (F.col("fields")[row_key_index] != "")
    return staged.withColumn("good", good).drop("_text")


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def import_delimited(lines: DataFrame, columns: Sequence[str], version: Column, separator: str = ",",
                     row_key_index: int = 0) -> DataFrame:
    """Bulk-import delimited lines as cells, by position.

    ``columns`` names every field in order: the one at ``row_key_index`` is the row key, and
    each other is ``family:qualifier``. A line is good when it is not empty, its row key is
    not empty and it has exactly ``len(columns)`` fields. Per (row key, cell) the value of
    the last good line in (file_name, line_number) order wins; every cell gets ``version``.
    """
    good = split_lines(lines, separator, len(columns), row_key_index).filter(F.col("good"))
    best = good.groupBy(F.col("fields")[row_key_index].alias("row_key")).agg(
        F.max(F.struct("file_name", "line_number", "fields")).alias("w"))
    cells = best.select("row_key", F.posexplode(F.col("w.fields")).alias("_i", "value")).filter(
        F.col("_i") != row_key_index)
    fams = F.array(*[F.lit(c.split(":", 1)[0] if ":" in c else "") for c in columns])
    quals = F.array(*[F.lit(c.split(":", 1)[1] if ":" in c else c) for c in columns])
    return cells.select("row_key", F.element_at(fams, F.col("_i") + 1).alias("family"),
                        F.element_at(quals, F.col("_i") + 1).alias("qualifier"),
                        version.cast("bigint").alias("version"), "value")


STAFF_CELL_COLUMNS = (STAFF_COLUMNS[0],) + tuple(f"cf:{q}" for q in _QUALIFIERS)


def import_cells(lines: DataFrame, version: Column) -> DataFrame:
    """The staff import: row key empno, the other six fields as cf cells."""
    return import_delimited(lines, STAFF_CELL_COLUMNS, version)


def import_audit(lines: DataFrame) -> DataFrame:
    """Per file and in total (file_name null): lines, written, bad and bytes.

    Bytes are the UTF-8 length of every line, carriage returns included, plus one per line
    for its newline.
    """
    staged = split_lines(lines)
    audit = staged.rollup("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("good")).alias("written"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
    )
    return audit.select("file_name", "lines", "written", (F.col("lines") - F.col("written")).alias("bad"), "bytes")


def _integer(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def typed_staff(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One typed row per empno from its last convertible line, and the lines that fail.

    Fields are trimmed of spaces, then typed: empno BIGINT; ename and designation text;
    manager BIGINT (``NULL`` or empty is null); hire_date DATE from month/day/year; sal
    DECIMAL(12,2); deptno INT. Header lines are left out. Returns ``(table, rejects)``.
    """
    good = split_lines(lines).filter(F.col("good") & (F.col("fields")[0] != "empno"))
    f = [F.trim(F.col("fields")[i]) for i in range(len(STAFF_COLUMNS))]
    manager_null = f[3].isin("NULL", "")
    typed = good.select(
        "file_name", "line_number", "line",
        _integer(f[0]).alias("empno"),
        f[1].alias("ename"),
        f[2].alias("designation"),
        F.when(manager_null, F.lit(None).cast("bigint")).otherwise(_integer(f[3])).alias("manager"),
        manager_null.alias("_manager_null"),
        F.when(f[4].rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(f[4], "M/d/yyyy")).alias("hire_date"),
        F.when(f[5].rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), f[5].try_cast("decimal(12,2)")).alias("sal"),
        F.when(f[6].rlike(r"^[+-]?[0-9]+\z"), f[6].try_cast("int")).alias("deptno"),
    )
    ok = (F.col("empno").isNotNull() & (F.col("manager").isNotNull() | F.col("_manager_null"))
          & F.col("hire_date").isNotNull() & F.col("sal").isNotNull() & F.col("deptno").isNotNull())
    accepted = typed.filter(ok)
    rejects = typed.filter(~ok).select("file_name", "line_number", "line",
                                       F.lit("a field does not convert").alias("reason"))
    cols = ("ename", "designation", "manager", "hire_date", "sal", "deptno")
    best = accepted.groupBy("empno").agg(F.max(F.struct("file_name", "line_number", *cols)).alias("w"))
    table = best.select("empno", *[F.col(f"w.{c}").alias(c) for c in cols])
    return table, rejects


def headed_lines(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Lines with ``fields``, the ``names`` of their file's first line, and ``good``: not empty,
    with a first field and as many fields as names. First lines themselves have null ``good``."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    split = lines.withColumn("fields", F.split(text, _literal_pattern(separator), -1))
    headers = split.filter(F.col("line_number") == 1).groupBy(F.col("file_name").alias("_file")).agg(
        F.max("fields").alias("names"))
    good = (F.size("fields") == F.size("names")) & (F.col("fields")[0] != "")
    return split.join(headers, F.col("file_name").eqNullSafe(F.col("_file")), "left").drop("_file").withColumn(
        "good", F.when(~F.col("line_number").eqNullSafe(F.lit(1)), F.coalesce(good, F.lit(False))))


def import_by_header(lines: DataFrame, version: Column, separator: str = ",", null_value: str = "NULL") -> DataFrame:
    """Bulk-import delimited lines as ``cf`` cells named by each file's first line.

    The first field is the row key. A field equal to ``null_value`` writes no cell, so an earlier
    one stays. The last cell in (file_name, line_number, column) order wins.
    """
    good = headed_lines(lines, separator).filter(F.col("good"))
    fields = good.select("file_name", "line_number", F.col("fields")[0].alias("row_key"),
                         F.posexplode(F.arrays_zip("names", "fields")).alias("at", "cell"))
    cells = fields.filter((F.col("at") > 0) & (F.col("cell.fields") != null_value))
    best = cells.groupBy("row_key", F.col("cell.names").alias("qualifier")).agg(
        F.max(F.struct("file_name", "line_number", "at", F.col("cell.fields").alias("value"))).alias("w"))
    return best.select("row_key", F.lit("cf").alias("family"), "qualifier", version.cast("bigint").alias("version"), "w.value")


def headed_audit(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Per file and in total (file_name null): lines, written records, bad lines and bytes."""
    return headed_lines(lines, separator).rollup("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("good").alias("written"), F.count_if(~F.col("good")).alias("bad"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"))
