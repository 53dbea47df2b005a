"""Operators on the keyed wide-column table, held as cells.

The cells view has one row per stored cell version: (row_key, family, qualifier, version,
value). The current cell of (row_key, family, qualifier) is its newest version; among equal
versions the greatest value (code-point order) wins. Keys, families and qualifiers compare
exactly. Winners are grouped ``max`` aggregates over structs that lead with the ordering,
so a row holding a large share of all versions is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import max_before, with_positions
from tessera.schema import CELL_KEY, KEYED_COLUMN_MAP, KEYED_FAMILY, KEYED_QUALIFIERS

CELL_COLUMNS = ("row_key", "family", "qualifier", "version", "value")
# Source ranks for ties at one version: a put beats a stored cell.
_STORED, _PUT = 0, 1


def distinct_cells(cells: DataFrame) -> DataFrame:
    """Stored versions with exact repeats collapsed."""
    return cells.select(*CELL_COLUMNS).distinct()


def current_cells(cells: DataFrame) -> DataFrame:
    """One row per cell: its newest version, equal versions falling to the greatest value."""
    best = cells.groupBy(*CELL_KEY).agg(F.max(F.struct("version", "value")).alias("c"))
    return best.select(*CELL_KEY, "c.version", "c.value")


def scan_cells(cells: DataFrame, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Current cells with ``ord``, the 1-based position by row_key, family, qualifier.

    ``start`` (inclusive) and ``stop`` (exclusive) bound the row keys in UTF-8 byte order;
    an empty or missing stop means no upper bound. The bounds are plain comparisons on
    ``row_key``, so a store written sorted by key skips data outside the range.
    """
    if start is not None:
        cells = cells.filter(F.col("row_key") >= F.lit(start))
    if stop:
        cells = cells.filter(F.col("row_key") < F.lit(stop))
    current = current_cells(cells)
    ranked = with_positions(current, list(CELL_KEY), out_col="ord", start=1)
    return ranked.select("ord", *CELL_COLUMNS)


def get_rows(cells: DataFrame, gets: DataFrame) -> DataFrame:
    """Every current cell of each requested row key, answered per get.

    The cells are first cut to the requested keys, so only their versions are aggregated;
    a small key list is broadcast by the planner, on measured size, making the cut a
    filter in each scan task, before the partial aggregate.
    """
    wanted = gets.select("get_id", "row_key")
    keys = wanted.select("row_key").distinct()
    current = current_cells(cells.join(keys, "row_key", "left_semi"))
    return wanted.join(current, "row_key").select("get_id", *CELL_COLUMNS)


def mutation_time(issued_at: str = "issued_at", version: str = "version") -> Column:
    """A mutation's time in epoch milliseconds: its version, else its issue time."""
    return F.coalesce(F.col(version), F.unix_millis(F.col(issued_at)))


def normalized_ops(mutations: DataFrame) -> DataFrame:
    """Mutations with ``op`` trimmed and lower-cased and ``t`` their time; others dropped."""
    trimmed = F.regexp_replace(F.col("op"), r"^\s+|\s+\z", "")
    op = None
    for name in ("put", "delete", "deleteall"):
        # A case-insensitive match on the whole trimmed text.
        test = trimmed.rlike(rf"(?iu)^{name}\z")
        op = F.when(test, F.lit(name)) if op is None else op.when(test, F.lit(name))
    ops = mutations.withColumn("op", op).filter(F.col("op").isNotNull())
    return ops.withColumn("t", mutation_time())


def _puts(ops: DataFrame) -> DataFrame:
    return ops.filter(F.col("op") == "put").select(
        *CELL_KEY, F.col("t").alias("version"), "value", "mutation_id"
    )


def resolve_versions(stored: DataFrame, puts: DataFrame) -> DataFrame:
    """Current cells over stored versions and put versions.

    At one version a put beats a stored cell, a higher mutation_id beats a lower, and stored
    cells fall to the greatest value.
    """
    s = stored.select(*CELL_KEY, "version", F.lit(_STORED).alias("src"),
                      F.lit(None).cast("bigint").alias("mutation_id"), "value")
    p = puts.select(*CELL_KEY, "version", F.lit(_PUT).alias("src"), "mutation_id", "value")
    best = s.unionByName(p).groupBy(*CELL_KEY).agg(
        F.max(F.struct("version", "src", "mutation_id", "value")).alias("c")
    )
    return best.select(*CELL_KEY, "c.version", "c.value")


def put_cells(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Current cells after the puts among ``mutations``; other rows of a cell stay."""
    return resolve_versions(distinct_cells(cells), _puts(normalized_ops(mutations)))


def _latest_deletes(ops: DataFrame, op: str, keys: Sequence[str]) -> DataFrame:
    return ops.filter(F.col("op") == op).groupBy(*keys).agg(F.max("t").alias(f"_{op}_t"))


def _survivors(stored: DataFrame, ops: DataFrame) -> DataFrame:
    """Stored versions not removed by any delete (of the cell) or deleteall (of the row).

    A delete removes every version at or before its time. Every mutation comes after the
    stored versions, so only the latest delete time per cell and per row matters here.
    """
    cell_del = _latest_deletes(ops, "delete", CELL_KEY)
    row_del = _latest_deletes(ops, "deleteall", ["row_key"])
    out = stored.join(cell_del, list(CELL_KEY), "left").join(row_del, ["row_key"], "left")
    removed_until = F.greatest("_delete_t", "_deleteall_t")
    return out.filter(removed_until.isNull() | (F.col("version") > removed_until)).select(*CELL_COLUMNS)


def delete_cells(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Current cells after the deletes among ``mutations``."""
    ops = normalized_ops(mutations).filter(F.col("op") == "delete")
    return current_cells(_survivors(distinct_cells(cells), ops))


def delete_rows(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Current cells after the deleteall requests among ``mutations``."""
    ops = normalized_ops(mutations).filter(F.col("op") == "deleteall")
    return current_cells(_survivors(distinct_cells(cells), ops))


def apply_mutations(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """All surviving versions after applying puts, deletes and deleteall in mutation order.

    A put adds a version at its time. A delete (or deleteall, for every cell of its row)
    removes the versions existing when it is applied — stored versions and earlier puts —
    at or before its time. So a put survives unless a later delete of its cell or row has a
    time at or after the put's version; the latest such time comes from a running maximum
    over later mutations, split into bounded buckets of mutation_id.
    """
    ops = normalized_ops(mutations)
    stored = _survivors(distinct_cells(cells), ops)
    puts = _puts(ops).withColumn("kind", F.lit("put"))
    cell_events = puts.unionByName(
        ops.filter(F.col("op") == "delete").select(
            *CELL_KEY, F.col("t").alias("version"), F.lit(None).cast("string").alias("value"),
            "mutation_id", F.lit("delete").alias("kind")),
    )
    del_time = F.when(F.col("kind") == "delete", F.col("version"))
    cell_events = max_before(cell_events, list(CELL_KEY), "mutation_id", del_time, "_cell_del",
                             descending=True)
    row_events = cell_events.filter(F.col("kind") == "put").unionByName(
        ops.filter(F.col("op") == "deleteall").select(
            "row_key", F.lit(None).cast("string").alias("family"),
            F.lit(None).cast("string").alias("qualifier"),
            F.col("t").alias("version"), F.lit(None).cast("string").alias("value"),
            "mutation_id", F.lit("deleteall").alias("kind"), F.lit(None).cast("bigint").alias("_cell_del")),
    )
    row_del = F.when(F.col("kind") == "deleteall", F.col("version"))
    row_events = max_before(row_events, ["row_key"], "mutation_id", row_del, "_row_del", descending=True)
    removed_until = F.greatest("_cell_del", "_row_del")
    live_puts = row_events.filter(
        (F.col("kind") == "put") & (removed_until.isNull() | (F.col("version") > removed_until))
    ).select(*CELL_KEY, "version", "value", "mutation_id")
    s = stored.select(*CELL_KEY, "version", "value", F.lit(None).cast("bigint").alias("mutation_id"))
    return s.unionByName(live_puts)


def apply_cell_mutations(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Current cells after applying ``mutations`` in mutation_id order."""
    versions = apply_mutations(cells, mutations)
    stored = versions.filter(F.col("mutation_id").isNull())
    puts = versions.filter(F.col("mutation_id").isNotNull())
    return resolve_versions(stored, puts)


def count_rows(cells: DataFrame) -> DataFrame:
    """Distinct row keys, distinct cells and distinct versions of the store."""
    return cells.agg(
        F.count_distinct("row_key").alias("rows"),
        F.count_distinct(*CELL_KEY).alias("cells"),
        F.count_distinct(*CELL_COLUMNS).alias("versions"),
    )


def wide_view(cells: DataFrame, family: str = KEYED_FAMILY,
              qualifiers: Sequence[str] = KEYED_QUALIFIERS) -> DataFrame:
    """One row per row key with a current cell among ``qualifiers`` of ``family``.

    One grouped aggregate per row key takes each qualifier's newest (version, value), so
    the pivot costs a single shuffle and a row with very many versions is reduced in each
    task before it.
    """
    picked = cells.filter((F.col("family") == family) & F.col("qualifier").isin(*qualifiers))
    wide = picked.groupBy("row_key").agg(*[
        F.max(F.when(F.col("qualifier") == q, F.struct("version", "value"))).alias(f"_q{i}")
        for i, q in enumerate(qualifiers)])
    return wide.select("row_key", *[F.col(f"_q{i}.value").alias(q) for i, q in enumerate(qualifiers)])


def version_history(cells: DataFrame, gets: DataFrame) -> DataFrame:
    """Every distinct version of each requested row's cells, ranked newest first."""
    keys = gets.select("row_key").distinct()
    wanted = distinct_cells(cells).join(keys, "row_key", "left_semi")
    ranked = with_positions(wanted, [F.col("version").desc(), F.col("value").desc()],
                            out_col="rank", start=1, groups=list(CELL_KEY))
    return ranked.select(*CELL_KEY, "rank", "version", "value")


def cells_as_of(cells: DataFrame, as_of_ms: int) -> DataFrame:
    """The store as it stood at ``as_of_ms``: newest version not later than that time."""
    return current_cells(cells.filter(F.col("version") <= F.lit(as_of_ms)))


def _newest_by(t_ms: int) -> Column:
    """Aggregate: the newest (version, value) not later than ``t_ms``, null if none."""
    return F.max(F.when(F.col("version") <= F.lit(t_ms), F.struct("version", "value")))


def _differs(before: str, after: str) -> Column:
    """Whether two (version, value) winners differ in value or in presence."""
    b, a = F.col(before), F.col(after)
    return ~F.col(f"{before}.value").eqNullSafe(F.col(f"{after}.value")) | (b.isNull() != a.isNull())


def cell_changes(cells: DataFrame, t1_ms: int, t2_ms: int) -> DataFrame:
    """Cells whose value at ``t2_ms`` differs from that at ``t1_ms``; absence is a value.

    Both instants come from one grouped aggregate with a conditional max for each, so
    the table is scanned once and shuffled once, already reduced in each task.
    """
    both = (cells.filter(F.col("version") <= F.lit(max(t1_ms, t2_ms)))
            .groupBy(*CELL_KEY).agg(_newest_by(t1_ms).alias("_b"), _newest_by(t2_ms).alias("_a")))
    return both.filter(_differs("_b", "_a")).select(
        *CELL_KEY, F.col("_b.value").alias("before"), F.col("_a.value").alias("after"))


def wide_changes(cells: DataFrame, t1_ms: int, t2_ms: int, family: str = KEYED_FAMILY,
                 qualifiers: Sequence[str] = KEYED_QUALIFIERS) -> DataFrame:
    """Row keys whose wide row (``qualifiers`` of ``family``) differs between the store as
    it stood at ``t1_ms`` and at ``t2_ms``: status 'added', 'removed' or 'changed', and the
    changed columns in name order.

    One grouped aggregate per row key holds, for every qualifier, its winner at each
    instant, so the table is scanned once and shuffled once; a row with very many
    versions is reduced in each task before the shuffle.
    """
    picked = cells.filter((F.col("family") == family) & F.col("qualifier").isin(*qualifiers)
                          & (F.col("version") <= F.lit(max(t1_ms, t2_ms))))
    aggs = []
    for i, q in enumerate(qualifiers):
        here = picked["qualifier"] == q
        for tag, t in (("b", t1_ms), ("a", t2_ms)):
            winner = F.max(F.when(here & (F.col("version") <= F.lit(t)), F.struct("version", "value")))
            aggs.append(winner.alias(f"_{tag}{i}"))
    rows = picked.groupBy("row_key").agg(*aggs)
    order = sorted(range(len(qualifiers)), key=lambda i: qualifiers[i])
    changed = F.filter(F.array(*[F.when(_differs(f"_b{i}", f"_a{i}"), F.lit(qualifiers[i])) for i in order]),
                       lambda x: x.isNotNull())
    had = F.greatest(*[F.col(f"_b{i}").isNotNull() for i in range(len(qualifiers))])
    has = F.greatest(*[F.col(f"_a{i}").isNotNull() for i in range(len(qualifiers))])
    status = (F.when(~had, F.lit("added")).when(~has, F.lit("removed"))
              .when(F.size(changed) > 0, F.lit("changed")))
    out = rows.select("row_key", status.alias("status"), changed.alias("changed_columns"))
    return out.filter(F.col("status").isNotNull())


def prune_versions(cells: DataFrame, keep: int = 3) -> DataFrame:
    """The newest ``keep`` distinct versions of each cell, with their rank.

    Up to Spark's window group limit threshold, ``row_number() <= keep`` is planned with a
    partial limit before the shuffle: each task passes on at most ``keep`` versions per
    cell, so a cell with very many versions is cut down map-side, like a partial aggregate.
    Beyond it the ranks come from range partitions and per-partition offsets.
    """
    newest_first = [F.col("version").desc(), F.col("value").desc()]
    distinct = distinct_cells(cells)
    threshold = int(cells.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if 0 < keep <= threshold:
        w = Window.partitionBy(*CELL_KEY).orderBy(*newest_first)
        ranked = distinct.withColumn("rank", F.row_number().over(w).cast("bigint"))
    else:
        ranked = with_positions(distinct, newest_first, out_col="rank", start=1, groups=list(CELL_KEY))
    return ranked.filter(F.col("rank") <= keep).select(*CELL_KEY, "rank", "version", "value")


def map_columns(rows: DataFrame, mapping: Sequence[tuple[str, str]] = KEYED_COLUMN_MAP,
                row_key: str = "unique_id") -> DataFrame:
    """Rows as the keyed table's row key and qualifier columns, all as text."""
    return rows.select(
        F.col(row_key).cast("string").alias("row_key"),
        *[F.col(src).cast("string").alias(q) for q, src in mapping],
    )


def wide_to_cells(wide: DataFrame, version: Column, family: str = KEYED_FAMILY,
                  qualifiers: Sequence[str] = KEYED_QUALIFIERS) -> DataFrame:
    """Wide rows as cells at ``version``; null values are no cell, empty text is a cell."""
    cells = wide.unpivot("row_key", list(qualifiers), "qualifier", "value").filter(F.col("value").isNotNull())
    return cells.select("row_key", F.lit(family).alias("family"), "qualifier",
                        version.cast("bigint").alias("version"), "value")


def upsert_rows(stored_cells: DataFrame, wide_rows: DataFrame, version: Column,
                family: str = KEYED_FAMILY, qualifiers: Sequence[str] = KEYED_QUALIFIERS) -> DataFrame:
    """Stored versions plus the wide rows written as new cells at ``version``.

    With ``version`` newer than every stored version, the rows' values become current and
    the rows' other cells stay, as a wide-column store's put does.
    """
    return distinct_cells(stored_cells).unionByName(wide_to_cells(wide_rows, version, family, qualifiers))


def reconcile_wide(expected: DataFrame, stored: DataFrame,
                   columns: Sequence[str] = KEYED_QUALIFIERS) -> DataFrame:
    """Row keys that are missing from, extra in, or changed in ``stored``."""
    e = expected.select("row_key", F.struct(*columns).alias("e"), F.lit(True).alias("_in_e"))
    s = stored.select("row_key", F.struct(*columns).alias("s"), F.lit(True).alias("_in_s"))
    both = e.join(s, "row_key", "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"e.{c}").eqNullSafe(F.col(f"s.{c}")), F.lit(c)) for c in sorted(columns)]),
        lambda x: x.isNotNull(),
    )
    status = (F.when(F.col("_in_s").isNull(), F.lit("missing"))
              .when(F.col("_in_e").isNull(), F.lit("extra"))
              .when(F.size(diffs) > 0, F.lit("changed")))
    out = both.select("row_key", status.alias("status"),
                      F.when(status == "changed", diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return out.filter(F.col("status").isNotNull())
