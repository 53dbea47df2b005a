"""Streams over several input files, stopped and restarted, equal the batch answers."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera import sinks
from tessera.operators import topic as T
from tessera.sources import read_topic_stream
from tessera.streaming import topic_streams as S


def split_capture(spark, sf_dir, parts=4):
    """The topic capture cut into ``parts`` chunks, later chunks repeating a few messages of
    the one before as exact copies. Returns the messages and the chunks."""
    msgs = spark.read.parquet(os.path.join(sf_dir, "pin_messages.parquet"))
    rows = msgs.withColumn("_part", F.pmod(F.col("offset"), F.lit(parts)))
    chunks = []
    for p in range(parts):
        chunk = rows.filter(F.col("_part") == p).drop("_part")
        if p > 0:
            chunk = chunk.unionByName(rows.filter(F.col("_part") == p - 1).drop("_part").limit(20))
        chunks.append(chunk)
    return msgs, chunks


def arrive(chunk, live):
    """Add one chunk to the watched folder as a new file."""
    chunk.coalesce(1).write.mode("append").parquet(live)


def stream_from(spark, folder):
    return read_topic_stream(spark, path=folder)


def test_append_table_survives_a_restart(spark, sf001):
    msgs, files = split_capture(spark, sf001)
    live = tempfile.mkdtemp(prefix="tessera-live-")
    out = tempfile.mkdtemp(prefix="tessera-out-")
    # First run sees half the files, the restart sees all; progress comes from the checkpoint.
    for i, chunk in enumerate(files):
        arrive(chunk, live)
        if i == 1:
            S.stream_to_append_table(stream_from(spark, live), out)
    S.stream_to_append_table(stream_from(spark, live), out)
    got = S.read_append_table(spark, out)
    batch = S.append_rows(T.distinct_messages(msgs))[0]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_latest_per_key_is_independent_of_batches(spark, sf001):
    msgs, files = split_capture(spark, sf001)
    live = tempfile.mkdtemp(prefix="tessera-live-")
    out = tempfile.mkdtemp(prefix="tessera-out-")
    for chunk in files:
        arrive(chunk, live)
        S.stream_latest_per_key(stream_from(spark, live), out)
    got = sorted(map(tuple, S.read_latest(spark, out).collect()))
    expected = sorted(map(tuple, T.latest_per_key(msgs).collect()))
    assert got == expected


def test_windowed_counts_and_mirror_count_each_message_once(spark, sf001):
    msgs, files = split_capture(spark, sf001, parts=3)
    live = tempfile.mkdtemp(prefix="tessera-live-")
    for chunk in files:
        arrive(chunk, live)
    hourly, mirror, thr = (tempfile.mkdtemp(prefix="tessera-out-") for _ in range(3))
    S.stream_category_counts_hourly(stream_from(spark, live), hourly)
    S.mirror_topic(stream_from(spark, live), mirror)
    S.stream_throughput(stream_from(spark, live), thr)
    expected = T.category_counts_hourly(T.accepted_messages(msgs))
    assert sorted(map(tuple, S.read_category_counts_hourly(spark, hourly).collect())) == \
        sorted(map(tuple, expected.collect()))
    assert S.read_mirror(spark, mirror).count() == T.distinct_messages(msgs).count()
    assert sorted(map(tuple, S.read_throughput(spark, thr).collect())) == \
        sorted(map(tuple, T.throughput_per_minute(msgs).collect()))


def test_archive_resumes_without_repeats(spark, sf001):
    msgs, files = split_capture(spark, sf001)
    live = tempfile.mkdtemp(prefix="tessera-live-")
    out = tempfile.mkdtemp(prefix="tessera-out-")
    target = os.path.join(out, "landing", "pin_archive_V2")
    for i, chunk in enumerate(files):
        arrive(chunk, live)
        if i in (0, 2):
            S.archive_topic(stream_from(spark, live), target, out)
    S.archive_topic(stream_from(spark, live), target, out)
    got = S.read_archive(spark, target)
    good, bad = S.archive_lines(T.distinct_messages(msgs))
    assert got.count() == good.count()
    assert S.read_quarantine(spark, out).count() == bad.count()


def most_held(spark, monkeypatch, run):
    """The most cached tables beyond those before ``run``, looked at whenever it writes a part of a batch."""
    def held():
        return spark.sparkContext._jsc.sc().getPersistentRDDs().size()

    before, seen, write = held(), [], S.write_batch
    monkeypatch.setattr(S, "write_batch", lambda *args: write(*args) and seen.append(held()))
    run()
    return max(seen) - before


@pytest.mark.parametrize("name", ["archive", "append"])
def test_streams_of_two_outputs_hold_a_batch_once(spark, data_dir, scratch, monkeypatch, name):
    topic = read_topic_stream(spark, path=os.path.join(data_dir, "sf0.001", "pin_messages.parquet"))
    # The judged messages, and the few numbers of repeated ones.
    assert most_held(spark, monkeypatch, lambda: TABLE_STREAMS[name][0](topic, scratch)) <= 2


def test_merged_tables_survive_compaction(spark, sf001, monkeypatch):
    import tessera.sinks as sinks

    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    msgs, files = split_capture(spark, sf001, parts=5)
    live = tempfile.mkdtemp(prefix="tessera-live-")
    out = tempfile.mkdtemp(prefix="tessera-out-")
    for chunk in files:
        arrive(chunk, live)
        S.stream_latest_per_key(stream_from(spark, live), f"{out}/latest")
        S.stream_category_counts_hourly(stream_from(spark, live), f"{out}/hourly")
        S.stream_throughput(stream_from(spark, live), f"{out}/throughput")
    bases = sorted(n for n in os.listdir(f"{out}/latest/latest") if n.startswith("base_upto="))
    assert bases == ["base_upto=000000000001", "base_upto=000000000003"]
    assert sorted(map(tuple, S.read_latest(spark, f"{out}/latest").collect())) == \
        sorted(map(tuple, T.latest_per_key(msgs).collect()))
    expected = T.category_counts_hourly(T.accepted_messages(msgs, ["category", "unique_id"]))
    assert sorted(map(tuple, S.read_category_counts_hourly(spark, f"{out}/hourly").collect())) == \
        sorted(map(tuple, expected.collect()))
    assert sorted(map(tuple, S.read_throughput(spark, f"{out}/throughput").collect())) == \
        sorted(map(tuple, T.throughput_per_minute(msgs).collect()))


def test_quarantine_stream_equals_batch_rejects(spark, sf001):
    msgs, files = split_capture(spark, sf001, parts=3)
    live = tempfile.mkdtemp(prefix="tessera-live-")
    out = tempfile.mkdtemp(prefix="tessera-out-")
    for chunk in files:
        arrive(chunk, live)
        S.stream_rejects(stream_from(spark, live), out)
    got = sorted(map(tuple, S.read_quarantine(spark, out).collect()))
    expected = sorted(map(tuple, S.quarantine_rows(T.distinct_messages(msgs)).collect()))
    assert got == expected and len(got) > 0
    # Repeated deliveries land once.
    assert len({(r[0], r[1], r[2]) for r in got}) == len(got)


def test_fan_out_sinks_each_equal_their_batch_answer(spark, sf001):
    msgs, files = split_capture(spark, sf001, parts=2)
    live = tempfile.mkdtemp(prefix="tessera-live-")
    out = tempfile.mkdtemp(prefix="tessera-out-")
    for chunk in files:
        arrive(chunk, live)
    S.fan_out(lambda: stream_from(spark, live), out)
    appended = sorted(map(tuple, S.read_append_table(spark, f"{out}/append").collect()))
    assert appended == sorted(map(tuple, S.append_rows(T.distinct_messages(msgs))[0].collect()))
    latest = sorted(map(tuple, S.read_latest(spark, f"{out}/keyed").collect()))
    assert latest == sorted(map(tuple, T.latest_per_key(msgs).collect()))


def test_keyed_sink_replaces_whole_rows_and_reads_its_pins_once(spark, data_dir, scratch):
    from tessera.operators import keyed as K

    S.keyed_sink(read_topic_stream(spark, path=os.path.join(data_dir, "sf0.001", "pin_messages.parquet")), scratch)
    loaded = K.map_columns(S.read_latest(spark, scratch)).collect()
    keys = (loaded[0].row_key, "elsewhere", None)
    cells = spark.createDataFrame([(k, "cf", "title", 1, "stored") for k in keys],
                                  "row_key string, family string, qualifier string, version bigint, value string")
    table = S.read_keyed_sink(spark, scratch, cells)
    kept = [(k, None, "stored", *[None] * 7) for k in keys[1:]]
    assert sorted(map(str, map(tuple, table.collect()))) == sorted(map(str, [*map(tuple, loaded), *kept]))
    assert table._jdf.queryExecution().optimizedPlan().toString().count("Relation [unique_id") == 1


def test_compacted_base_holds_only_earlier_batches(spark):
    from tessera.sinks import compact_batches, read_merged, write_batch

    root = os.path.join(tempfile.mkdtemp(prefix="tessera-merged-"), "counts")
    schema = "k string, n bigint"

    def merge(df):
        return df.groupBy("k").agg(F.sum("n").cast("bigint").alias("n"))

    for b in range(3):
        write_batch(spark.createDataFrame([("a", 1), ("b", b)], schema), root, b)
    # Batch 3 failed after writing its delta and is replayed: its base must not include it.
    write_batch(spark.createDataFrame([("a", 100)], schema), root, 3)
    compact_batches(spark, root, schema, merge, 3, every=3)
    base = os.path.join(root, "base_upto=000000000002")
    stamp = os.path.getmtime(base)
    compact_batches(spark, root, schema, merge, 3, every=3)
    assert os.path.getmtime(base) == stamp
    assert sorted(map(tuple, spark.read.parquet(base).collect())) == [("a", 3), ("b", 3)]
    write_batch(spark.createDataFrame([("a", 10)], schema), root, 3)
    assert sorted(map(tuple, read_merged(spark, root, schema, merge).collect())) == [("a", 13), ("b", 3)]


def test_archiving_again_into_a_target_adds_nothing(spark, sf001, scratch):
    from tessera.streaming import jobs

    def files():
        return {os.path.join(base, n): os.stat(os.path.join(base, n)).st_mtime_ns
                for base, _, names in os.walk(target) for n in names}

    target = os.path.join(scratch, "landing", "pin_archive_V2")
    first, before = jobs.archive_topic_to_landing(spark, sf001, target).count(), files()
    assert jobs.archive_topic_to_landing(spark, sf001, target).count() == first > 0 and files() == before


def test_a_running_stream_hands_a_failed_batch_to_its_sink_again(spark, sf001):
    msgs, files = split_capture(spark, sf001, parts=2)
    live, out = (tempfile.mkdtemp(prefix="tessera-sink-") for _ in range(2))
    stored, calls = {}, []

    def sink(rows, batch_id):  # stands in for a database: the rows of a batch replace those of its last try
        stored[batch_id] = [r.converted_value for r in rows.select("converted_value").collect()]
        calls.append(batch_id)
        if len(calls) == 1:
            raise OSError("the connection broke after the rows were stored")

    arrive(files[0], live)
    with pytest.raises(Exception, match="connection broke"):
        S.stream_to_append_table(stream_from(spark, live), out, sink=sink)
    query = S.stream_to_append_table(stream_from(spark, live), out, every="1 second", sink=sink)
    try:
        query.processAllAvailable()
        assert query.isActive
        arrive(files[1], live)
        query.processAllAvailable()
    finally:
        query.stop()
    expected = S.append_rows(T.distinct_messages(msgs))[0].select("converted_value").collect()
    assert calls[:2] == [0, 0]
    assert sorted(v for rows in stored.values() for v in rows) == sorted(r[0] for r in expected)


def test_completed_batches_need_one_look_at_a_marker(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="tessera-batches-")
    for i in range(4):
        sinks.write_batch(spark.range(1), root, i)
    os.makedirs(f"{root}/batch_id={4:012d}")  # a write that has not finished
    looked = []
    complete = sinks.is_complete
    monkeypatch.setattr(sinks, "is_complete", lambda s, path: looked.append(path) or complete(s, path))
    assert sinks.batch_ids_committed(spark, root) == {0, 1, 2, 3}
    assert len(looked) == 1


TABLE_STREAMS = {
    "mirror": (S.mirror_topic, S.read_mirror),
    "append": (S.stream_to_append_table, S.read_append_table),
    "rejects": (S.stream_rejects, S.read_quarantine),
    "latest": (S.stream_latest_per_key, S.read_latest),
    "hourly": (S.stream_category_counts_hourly, S.read_category_counts_hourly),
    "throughput": (S.stream_throughput, S.read_throughput),
    "archive": (lambda stream, out: S.archive_topic(stream, f"{out}/landing", out),
                lambda spark, out: S.read_archive(spark, f"{out}/landing")),
}


@pytest.mark.parametrize("name", sorted(TABLE_STREAMS))
def test_a_table_stored_as_a_folder_gives_the_same_as_one_file(spark, data_dir, name):
    run, read = TABLE_STREAMS[name]
    single = os.path.join(data_dir, "sf0.001", "pin_messages.parquet")
    assert os.path.isfile(single)
    folder = os.path.join(tempfile.mkdtemp(prefix="tessera-table-"), "pin_messages.parquet")
    outs = [tempfile.mkdtemp(prefix="tessera-out-") for _ in range(2)]
    run(read_topic_stream(spark, path=single), outs[0])
    for part in spark.read.parquet(single).randomSplit([1.0, 1.0], seed=3):  # stopped and restarted in between
        part.repartition(2).write.mode("append").parquet(folder)
        run(read_topic_stream(spark, path=folder), outs[1])
    expected, found = (sorted(map(str, read(spark, out).collect())) for out in outs)
    assert found == expected and found


def batches_and_rows(spark, tables, name, monkeypatch):
    """Run a job over the tables; the number of batches of each of its streams, and its result."""
    from tessera.streaming import jobs

    out = tempfile.mkdtemp(prefix="tessera-job-")
    monkeypatch.setattr(jobs, "run_dir", lambda session, job: f"{out}/{job}")
    rows = sorted(map(str, getattr(jobs, name)(spark, tables).collect()))
    commits = [files for base, _, files in os.walk(out) if os.path.basename(base) == "commits"]
    return {sum(f.isdigit() for f in files) for files in commits}, rows


@pytest.mark.parametrize("name", [
    "stream_topic_to_append_table",
    "fan_out_topic",
    "stream_category_counts_hourly",
    "archive_topic_to_landing",
    "stream_rejects_to_quarantine",
    "archive_topic_stream",
    "stream_latest_per_key",
])
def test_small_files_share_a_batch_of_bounded_size(spark, data_dir, monkeypatch, name):
    from tessera import sources

    small, tables = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="tessera-tables-")
    os.symlink(os.path.join(small, "keyed_cells.parquet"), f"{tables}/keyed_cells.parquet")
    spark.read.parquet(f"{small}/pin_messages.parquet").repartition(3).write.parquet(f"{tables}/pin_messages.parquet")
    batches, rows = batches_and_rows(spark, tables, name, monkeypatch)
    assert batches == {1} and rows
    monkeypatch.setattr(sources, "BYTES_PER_BATCH", 1)
    assert batches_and_rows(spark, tables, name, monkeypatch) == ({3}, rows)
