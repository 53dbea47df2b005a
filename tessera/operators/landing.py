"""Operators on the landing zone of the object store and its load manifests.

An object listing is a DataFrame of (object_key, size, last_modified[, body]). Prefixes are
plain string prefixes of the key, not folders: ``pin_archive`` matches ``pin_archive/``,
``pin_archive_V2/`` and ``pin_archive_backup/``. Keys order by their UTF-8 bytes, so
``pin_data_10.json`` sorts before ``pin_data_2.json``. A manifest line names the object whose
key equals the line exactly; empty lines name nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.payload import judge_pins, pin_texts
from tessera.operators.keyed import map_columns, normalized_ops
from tessera.operators.ordering import first_rows
from tessera.operators.topic import accepted_messages
from tessera.schema import PIN_FIELDS

RECORD_COLUMNS = ("object_key", "line", *PIN_FIELDS)


def under_prefix(objects: DataFrame, prefix: str) -> DataFrame:
    """Objects whose key starts with ``prefix`` (case counts)."""
    return objects.filter(F.col("object_key").startswith(F.lit(prefix)))


def list_objects(objects: DataFrame, prefix: str) -> DataFrame:
    """Keys and sizes under ``prefix``; contents are not read."""
    return under_prefix(objects.select("object_key", "size"), prefix)


def first_objects(objects: DataFrame, prefix: str, n: int | None = 100) -> DataFrame:
    """The first ``n`` keys under ``prefix`` in byte order, ranked ``pos`` from zero."""
    keys = under_prefix(objects.select("object_key"), prefix)
    return first_rows(keys, ["object_key"], n, out_col="pos").select("pos", "object_key")


def object_lines(objects: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per non-empty line of each body: object_key, ``keep``, line (1-based), text.

    ``keep`` names listing columns, such as last_modified, carried onto every line so that
    later steps need no join back to the listing. One trailing carriage return is removed
    from each line before the emptiness test.
    """
    lines = objects.select("object_key", *keep,
                           F.posexplode(F.split(F.col("body"), "\n", -1)).alias("_i", "_raw"))
    text = F.regexp_replace(F.col("_raw"), r"\r\z", "")
    return lines.select("object_key", *keep, (F.col("_i") + 1).cast("bigint").alias("line"),
                        text.alias("text")).filter(F.col("text") != "")


def judge_lines(objects: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every record line of the bodies with the verdict of :func:`judge_pins`."""
    return judge_pins(object_lines(objects, keep), "text")


def unreadable_objects(objects: DataFrame) -> DataFrame:
    """Objects without a text body, with their bytes where the listing has them."""
    content = F.col("undecoded") if "undecoded" in objects.columns else F.lit(None).cast("binary")
    return objects.filter(F.col("body").isNull()).select(
        "object_key", content.alias("content"), F.lit("object is not UTF-8 text").alias("reason"))


def load_json_objects(objects: DataFrame, prefix: str) -> tuple[DataFrame, DataFrame]:
    """Accepted records under ``prefix`` as one typed table, and the rejected lines.

    Fields are matched by name in any order; extra fields are dropped. Returns
    ``(records, rejects)``; rejects carry object_key, line, text and reason.
    """
    judged = judge_lines(under_prefix(objects, prefix))
    records = judged.filter(F.col("accepted")).select(*RECORD_COLUMNS)
    rejects = judged.filter(~F.col("accepted")).select("object_key", "line", "text", "reason")
    return records, rejects


def write_verdicts(judged: DataFrame, path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Write judged record lines once, in ``accepted=true`` and ``accepted=false`` folders,
    and return them read back.

    Accepted lines keep their typed fields, rejected lines their text and reason, so both
    outputs of a load come from one pass of the judge instead of one per output.
    """
    acc = F.col("accepted")
    rows = judged.select("object_key", *keep, "line", "accepted", F.when(~acc, F.col("text")).alias("text"),
                         "reason", *PIN_FIELDS)
    rows.write.mode("overwrite").partitionBy("accepted").parquet(path)
    return judged.sparkSession.read.schema(rows.schema).parquet(path)


def split_verdicts(verdicts: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)`` of :func:`write_verdicts` output; each reads only its folder."""
    # A folder read without a schema types the partition column as text.
    accepted = F.col("accepted").cast("boolean")
    records = verdicts.filter(accepted).select("object_key", *keep, "line", *PIN_FIELDS)
    rejects = verdicts.filter(~accepted).select("object_key", "line", "text", "reason")
    return records, rejects


def landing_texts(objects: DataFrame, prefix: str) -> DataFrame:
    """Every record line under ``prefix`` with the eleven fields read by name as text."""
    return pin_texts(object_lines(under_prefix(objects, prefix)), "text").select(*PIN_FIELDS)


def validate_objects(objects: DataFrame, prefix: str) -> tuple[DataFrame, DataFrame]:
    """Per object under ``prefix``: records, accepted, rejected and whether it is empty.

    Returns ``(report, rejects)``; rejects carry object_key, line, text and reason.
    """
    selected = under_prefix(objects, prefix)
    judged = judge_lines(selected)
    rejects = judged.filter(~F.col("accepted")).select("object_key", "line", "text", "reason")
    return object_report(selected, judged), rejects


def object_report(selected: DataFrame, judged: DataFrame) -> DataFrame:
    """Per listed object: records, accepted, rejected and empty, from its judged lines."""
    per = judged.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("accepted").cast("boolean")).alias("accepted"),
    )
    report = selected.select("object_key").join(per, "object_key", "left").select(
        "object_key",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
    )
    return report.withColumn("rejected", F.col("records") - F.col("accepted")).withColumn(
        "empty", F.col("records") == 0)


def manifest_names(manifest: DataFrame, run_id: str | None = None) -> DataFrame:
    """(run_id, object_key) named by manifest lines, each once; empty lines name nothing."""
    m = manifest if run_id is None else manifest.filter(F.col("run_id") == run_id)
    return m.filter(F.col("line") != "").select("run_id", F.col("line").alias("object_key")).distinct()


def match_manifest(objects: DataFrame, manifest: DataFrame, prefix: str,
                   run_id: str | None = None) -> DataFrame:
    """(run_id, object_key) for each existing object under ``prefix`` a run's manifest names."""
    keys = under_prefix(objects.select("object_key"), prefix)
    return manifest_names(manifest, run_id).join(keys, "object_key", "left_semi").select("run_id", "object_key")


def pending_objects(objects: DataFrame, manifest: DataFrame, prefix: str) -> DataFrame:
    """Objects under ``prefix`` that no manifest line of any run names: the next input."""
    named = manifest_names(manifest).select("object_key")
    return under_prefix(objects.select("object_key", "size", "last_modified"), prefix).join(
        named, "object_key", "left_anti")


def purge_selection(objects: DataFrame, manifest: DataFrame, prefix: str,
                    run_id: str | None = None) -> DataFrame:
    """Keys to purge: under ``prefix`` and named by a selected manifest line, each once."""
    named = manifest_names(manifest, run_id).select("object_key").distinct()
    return under_prefix(objects.select("object_key"), prefix).join(named, "object_key", "left_semi")


def reconcile_manifest(objects: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per distinct (run_id, line): 'unpurged' when the object exists, else 'orphan'."""
    lines = manifest.filter(F.col("line") != "").select("run_id", "line").distinct()
    present = objects.select(F.col("object_key").alias("line"), F.lit(True).alias("_present"))
    out = lines.join(present, "line", "left")
    return out.select("run_id", "line",
                      F.when(F.col("_present"), F.lit("unpurged")).otherwise(F.lit("orphan")).alias("status"))


def listing_at(objects: DataFrame, prefix: str, listed_at) -> DataFrame:
    """The listing a run takes at ``listed_at``: keys under ``prefix`` modified by then."""
    return under_prefix(objects, prefix).filter(F.col("last_modified") <= F.lit(listed_at))


def archive_completeness(messages: DataFrame, objects: DataFrame, prefix: str) -> DataFrame:
    """Pins whose count of accepted records differs between the topic (distinct messages)
    and the archive under ``prefix`` (record lines), with both counts.

    Each side is a grouped count per pin, combined map-side, and the two are joined on
    the pin once reduced, so a hot pin costs one row per side.
    """
    topic = accepted_messages(messages, ["unique_id"]).groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("topic_records"))
    archived = judge_lines(under_prefix(objects, prefix)).filter(F.col("accepted")).groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("landing_records"))
    both = topic.join(archived, "unique_id", "full_outer").select(
        "unique_id",
        F.coalesce("topic_records", F.lit(0)).alias("topic_records"),
        F.coalesce("landing_records", F.lit(0)).alias("landing_records"),
    )
    return both.filter(F.col("topic_records") != F.col("landing_records"))


def latest_records(records: DataFrame) -> DataFrame:
    """The winning accepted record per unique_id: latest last_modified, then greatest
    object_key, then last line. ``records`` carry their object's last_modified (see
    :func:`object_lines`). A grouped max, so a hot pin is reduced map-side."""
    fields = [f for f in PIN_FIELDS if f != "unique_id"]
    best = records.groupBy("unique_id").agg(
        F.max(F.struct("last_modified", "object_key", "line", *fields)).alias("w"))
    return best.select("unique_id", *[F.col(f"w.{f}").alias(f) for f in fields])


def records_to_wide(records: DataFrame) -> DataFrame:
    """Records as keyed-table wide rows (row key and nine text columns)."""
    return map_columns(records)


def verify_stored(objects: DataFrame, manifest: DataFrame, cells: DataFrame, prefix: str) -> DataFrame:
    """Per object that a manifest names: its pins, those without a cell stored since the object
    landed, and whether it is safe to purge.

    Older cells come from earlier loads and prove nothing. An object without accepted records
    has no pins and is safe.
    """
    named = match_manifest(objects, manifest, prefix).select("object_key").distinct()
    listed = objects.join(named, "object_key", "left_semi")
    pins = judge_lines(listed, ["last_modified"]).filter(F.col("accepted")).groupBy("object_key", "unique_id").agg(
        F.unix_millis(F.max("last_modified")).alias("_landed"))
    stored = cells.filter(F.col("family") == "cf").groupBy(F.col("row_key").alias("unique_id")).agg(
        F.max("version").alias("_stored"))
    missing = F.when(~F.coalesce(F.col("_stored") >= F.col("_landed"), F.lit(False)), F.col("unique_id"))
    per = pins.join(stored, "unique_id", "left").groupBy("object_key").agg(
        F.count(F.lit(1)).alias("pins"), F.sort_array(F.collect_list(missing)).alias("missing"))
    report = named.join(per, "object_key", "left").select(
        "object_key", F.coalesce("pins", F.lit(0)).cast("bigint").alias("pins"),
        F.coalesce("missing", F.array().cast("array<string>")).alias("missing"))
    return report.withColumn("safe", F.size("missing") == 0)


def _without_lines(objects: DataFrame, numbers: str) -> DataFrame:
    """Objects with their bodies lacking the lines of the given numbers, from zero; null if only empty lines remain."""
    split = objects.withColumn("_lines", F.split("body", "\n", -1))
    inside = split.withColumn("_cuts", F.array_sort(F.filter(F.array_distinct(numbers), lambda i: i < F.size("_lines"))))
    # What lies between two removed lines is taken as a whole, so the work follows the lines, however many go.
    kept = F.flatten(F.zip_with(F.array_prepend("_cuts", F.lit(-1)), F.array_append("_cuts", F.size("_lines")),
                                lambda before, after: F.slice("_lines", before + 2, after - before - 1)))
    # A line goes with its line feed, so one ends the body if the last line went.
    end = F.when(F.array_contains("_cuts", F.size("_lines") - 1), "\n").otherwise("")
    body = F.when(F.exists("_kept", lambda line: ~line.isin("", "\r")), F.concat(F.array_join("_kept", "\n"), end))
    return inside.withColumn("_kept", kept).withColumn("body", body).drop("_lines", "_cuts", "_kept")


def erase_lines(objects: DataFrame, mutations: DataFrame, prefix: str) -> DataFrame:
    """Objects under ``prefix`` that hold records of deleted pins, without these: (object_key,
    last_modified, removed, body).

    A record goes, with its line feed, if its ``unique_id`` is the row key of a ``deleteall`` that is not older
    than the object, so pins posted again later stay, as do lines that are not one JSON object. All
    other bytes stay as they are. ``body`` is null if only empty lines remain.
    """
    erased = normalized_ops(mutations).filter("op = 'deleteall'").groupBy(F.col("row_key").alias("unique_id")).agg(
        F.max("t").alias("_erased"))
    selected = under_prefix(objects, prefix).filter(F.col("body").isNotNull())
    lines = selected.select("object_key", F.unix_millis("last_modified").alias("_modified"),
                            F.posexplode(F.split("body", "\n", -1)).alias("_line", "_text"))
    # Only ids and line numbers are joined, not texts.
    ids = pin_texts(lines, "_text", ["unique_id"]).select("object_key", "_modified", "_line", "unique_id")
    gone = ids.join(erased, "unique_id").filter("_modified <= _erased").groupBy("object_key").agg(
        F.collect_list("_line").alias("_gone"))
    return _without_lines(selected.join(gone, "object_key"), "_gone").select(
        "object_key", "last_modified", F.size("_gone").cast("bigint").alias("removed"), "body")
