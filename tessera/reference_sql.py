"""Reference SQL (DuckDB dialect) for the jobs whose results plain SQL states exactly.

Each statement reads the input tables as views under their table names and returns the
job's columns. Tests compare the Spark jobs with these; jobs whose rules need strict JSON
judging, streams with side effects, or approximate answers have no entry.
"""

# Messages captured more than once.
DUPLICATE_DELIVERIES = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM pin_messages GROUP BY ALL HAVING count(*) > 1
"""

# Missing offset ranges between consecutive present offsets.
OFFSET_GAPS = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM pin_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

# Messages older than an earlier-offset message of their partition by more than 600 s.
LATE_MESSAGES = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM pin_messages),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM d)
SELECT topic, "partition", "offset", "timestamp", max_before,
       CAST(floor((epoch_us(max_before) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS delay_seconds
FROM m WHERE epoch_us("timestamp") < epoch_us(max_before) - 600 * 1000000
"""

# Payload bytes carried by two or more distinct messages.
REPEATED_PAYLOADS = """
WITH d AS (SELECT DISTINCT * FROM pin_messages WHERE value IS NOT NULL)
SELECT value, count(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM d GROUP BY value HAVING count(*) >= 2
"""

# Every message once, full envelope.
READ_TOPIC_BATCH = "SELECT DISTINCT key, value, topic, \"partition\", \"offset\", \"timestamp\", timestampType FROM pin_messages"

# The first 1000 messages by (offset, partition, topic).
FIRST_MESSAGES = """
WITH d AS (SELECT DISTINCT * FROM pin_messages)
SELECT row_number() OVER (ORDER BY "offset", "partition", topic) - 1 AS seq, topic, "partition", "offset", value
FROM d ORDER BY "offset", "partition", topic LIMIT 1000
"""

# Messages and payload bytes per partition and UTC minute.
TOPIC_THROUGHPUT_PER_MINUTE = """
WITH d AS (SELECT DISTINCT * FROM pin_messages)
SELECT topic, "partition",
       make_timestamp(epoch_us("timestamp") - (epoch_us("timestamp") % 60000000)) AS minute_start,
       count(*) AS messages, sum(coalesce(octet_length(value), 0)) AS bytes
FROM d GROUP BY ALL
"""

_CURRENT = """
current AS (
  SELECT row_key, family, qualifier, version, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn
    FROM (SELECT DISTINCT row_key, family, qualifier, version, value FROM keyed_cells)) WHERE rn = 1)
"""

# Current cells in key order.
SCAN_CELLS = f"""
WITH {_CURRENT}
SELECT row_number() OVER (ORDER BY row_key, family, qualifier) AS ord, * FROM current
"""

# Current cells of keys in ['4', '8').
SCAN_KEY_RANGE = f"""
WITH {_CURRENT}, r AS (SELECT * FROM current WHERE row_key >= '4' AND row_key < '8')
SELECT row_number() OVER (ORDER BY row_key, family, qualifier) AS ord, * FROM r
"""

# Current cells of each requested key, per get.
GET_ROWS = f"""
WITH {_CURRENT}
SELECT g.get_id, c.row_key, c.family, c.qualifier, c.version, c.value
FROM row_gets g JOIN current c ON c.row_key = g.row_key
"""

# Distinct rows, cells and versions.
COUNT_ROWS = """
SELECT count(DISTINCT row_key) AS "rows",
       (SELECT count(*) FROM (SELECT DISTINCT row_key, family, qualifier FROM keyed_cells)) AS cells,
       (SELECT count(*) FROM (SELECT DISTINCT row_key, family, qualifier, version, value FROM keyed_cells)) AS versions
FROM keyed_cells
"""

# The nine pin columns from current cf cells.
WIDE_VIEW_FROM_CELLS = f"""
WITH {_CURRENT}
SELECT row_key,
  max(value) FILTER (WHERE qualifier = 'category') AS category,
  max(value) FILTER (WHERE qualifier = 'title') AS title,
  max(value) FILTER (WHERE qualifier = 'followers_count') AS followers_count,
  max(value) FILTER (WHERE qualifier = 'index') AS "index",
  max(value) FILTER (WHERE qualifier = 'tag_list') AS tag_list,
  max(value) FILTER (WHERE qualifier = 'description') AS description,
  max(value) FILTER (WHERE qualifier = 'downloaded') AS downloaded,
  max(value) FILTER (WHERE qualifier = 'is_image_or_video') AS is_image_or_video,
  max(value) FILTER (WHERE qualifier = 'image_src') AS image_src
FROM current
WHERE family = 'cf' AND qualifier IN ('category', 'title', 'followers_count', 'index', 'tag_list',
                                      'description', 'downloaded', 'is_image_or_video', 'image_src')
GROUP BY row_key
"""

# Every version of the requested rows' cells, newest first.
CELL_VERSION_HISTORY = """
WITH d AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM keyed_cells
           WHERE row_key IN (SELECT row_key FROM row_gets))
SELECT row_key, family, qualifier,
       row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rank,
       version, value
FROM d
"""

# The newest N = 3 versions of each cell.
PRUNE_CELL_VERSIONS = """
WITH d AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM keyed_cells),
r AS (SELECT row_key, family, qualifier,
             row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rank,
             version, value FROM d)
SELECT * FROM r WHERE rank <= 3
"""


def _as_of(t: int) -> str:
    return f"""
  SELECT row_key, family, qualifier, version, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn
    FROM keyed_cells WHERE version <= {t}) WHERE rn = 1"""


# The table as of 2026-03-16 00:00:00 UTC.
CELLS_AS_OF_TIME = _as_of(1773619200000)

# Cells whose value differs between 2026-03-09 and 2026-03-23.
CELL_CHANGES_BETWEEN = f"""
WITH a AS ({_as_of(1773014400000)}), b AS ({_as_of(1774224000000)})
SELECT coalesce(a.row_key, b.row_key) AS row_key, coalesce(a.family, b.family) AS family,
       coalesce(a.qualifier, b.qualifier) AS qualifier, a.value AS before, b.value AS after
FROM a FULL OUTER JOIN b USING (row_key, family, qualifier)
WHERE a.value IS DISTINCT FROM b.value OR (a.row_key IS NULL) <> (b.row_key IS NULL)
"""

# Wide rows (the nine cf qualifiers) added, removed or changed between 2026-03-09 and
# 2026-03-23, with the changed columns in name order.
_WIDE_QUALIFIERS = ("'category', 'title', 'followers_count', 'index', 'tag_list', 'description', "
                    "'downloaded', 'is_image_or_video', 'image_src'")
KEYED_TABLE_SNAPSHOT_DIFF = f"""
WITH b AS (SELECT * FROM ({_as_of(1773014400000)}) WHERE family = 'cf' AND qualifier IN ({_WIDE_QUALIFIERS})),
a AS (SELECT * FROM ({_as_of(1774224000000)}) WHERE family = 'cf' AND qualifier IN ({_WIDE_QUALIFIERS})),
j AS (SELECT row_key, qualifier, b.value AS bv, a.value AS av,
             b.version IS NOT NULL AS hb, a.version IS NOT NULL AS ha
      FROM b FULL OUTER JOIN a USING (row_key, family, qualifier)),
r AS (SELECT row_key, bool_or(hb) AS had, bool_or(ha) AS has,
             list_sort(list(qualifier) FILTER (WHERE hb <> ha OR bv IS DISTINCT FROM av)) AS changed
      FROM j GROUP BY row_key)
SELECT row_key,
       CASE WHEN NOT had THEN 'added' WHEN NOT has THEN 'removed' ELSE 'changed' END AS status,
       changed AS changed_columns
FROM r WHERE NOT had OR NOT has OR len(changed) > 0
"""

_OPS = """
ops AS (
  SELECT mutation_id, regexp_matches(trim(op), '^(?i)put$') AS is_put,
         regexp_matches(trim(op), '^(?i)delete$') AS is_delete,
         regexp_matches(trim(op), '^(?i)deleteall$') AS is_deleteall,
         row_key, family, qualifier, value,
         coalesce(version, epoch_us(issued_at) // 1000) AS t
  FROM cell_mutations)
"""

# Current cells after the deletes.
DELETE_CELLS = f"""
WITH {_OPS}, d AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM keyed_cells),
s AS (SELECT * FROM d WHERE NOT EXISTS (
  SELECT 1 FROM ops o WHERE o.is_delete AND o.row_key = d.row_key AND o.family = d.family
                        AND o.qualifier = d.qualifier AND o.t >= d.version))
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn FROM s)
WHERE rn = 1
"""

# Current cells after the deleteall requests.
DELETE_ROWS = f"""
WITH {_OPS}, d AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM keyed_cells),
s AS (SELECT * FROM d WHERE NOT EXISTS (
  SELECT 1 FROM ops o WHERE o.is_deleteall AND o.row_key = d.row_key AND o.t >= d.version))
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn FROM s)
WHERE rn = 1
"""

# Current cells after the puts.
PUT_CELLS = f"""
WITH {_OPS}, v AS (
  SELECT DISTINCT row_key, family, qualifier, version, 0 AS src, CAST(NULL AS BIGINT) AS mutation_id, value FROM keyed_cells
  UNION ALL
  SELECT row_key, family, qualifier, t, 1, mutation_id, value FROM ops WHERE is_put)
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, src DESC, mutation_id DESC NULLS LAST, value DESC) AS rn FROM v)
WHERE rn = 1
"""

# Current cells after every mutation, in mutation_id order.
APPLY_CELL_MUTATIONS = f"""
WITH {_OPS}, v AS (
  SELECT DISTINCT row_key, family, qualifier, version, 0 AS src, CAST(-1 AS BIGINT) AS mid, value FROM keyed_cells
  UNION ALL
  SELECT row_key, family, qualifier, t, 1, mutation_id, value FROM ops WHERE is_put),
live AS (SELECT * FROM v WHERE NOT EXISTS (
  SELECT 1 FROM ops o WHERE o.mutation_id > v.mid AND o.t >= v.version AND o.row_key = v.row_key
    AND (o.is_deleteall OR (o.is_delete AND o.family = v.family AND o.qualifier = v.qualifier))))
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, src DESC, mid DESC, value DESC) AS rn FROM live)
WHERE rn = 1
"""

# Objects under the string prefix 'pin_archive'.
LIST_OBJECTS = "SELECT object_key, size FROM landing_objects WHERE starts_with(object_key, 'pin_archive')"

# The first 100 keys under 'pin_archive_V2/' in byte order.
FIRST_OBJECTS = """
SELECT row_number() OVER (ORDER BY object_key) - 1 AS pos, object_key
FROM landing_objects WHERE starts_with(object_key, 'pin_archive_V2/') ORDER BY object_key LIMIT 100
"""

# Existing objects under 'pin_archive' named by a run's manifest.
MATCH_MANIFEST = """
SELECT DISTINCT m.run_id, m.line AS object_key
FROM load_manifest m JOIN landing_objects o ON o.object_key = m.line
WHERE m.line <> '' AND starts_with(o.object_key, 'pin_archive')
"""

# Objects under 'pin_archive' that no manifest names.
PENDING_OBJECTS = """
SELECT object_key, size, last_modified FROM landing_objects
WHERE starts_with(object_key, 'pin_archive')
  AND object_key NOT IN (SELECT line FROM load_manifest WHERE line <> '')
"""

# What remains after purging the named objects under 'pin_archive'.
PURGE_LOADED_OBJECTS = """
SELECT object_key, size, last_modified FROM landing_objects
WHERE NOT (starts_with(object_key, 'pin_archive')
           AND object_key IN (SELECT line FROM load_manifest WHERE line <> ''))
"""

# Manifest lines whose object exists ('unpurged') or not ('orphan').
RECONCILE_LANDING_VS_MANIFEST = """
SELECT DISTINCT m.run_id, m.line,
       CASE WHEN m.line IN (SELECT object_key FROM landing_objects) THEN 'unpurged' ELSE 'orphan' END AS status
FROM load_manifest m WHERE m.line <> ''
"""

# The manifest of run 'run-test': keys under 'pin_archive_V2/' modified by 2026-03-16.
WRITE_MANIFEST = """
SELECT DISTINCT 'run-test' AS run_id, object_key FROM landing_objects
WHERE starts_with(object_key, 'pin_archive_V2/') AND last_modified <= TIMESTAMPTZ '2026-03-16 00:00:00+00'
"""

_SOURCE_COLUMNS = ("\"index\", unique_id, category, title, description, follower_count, tag_list, "
                   "is_image_or_video, image_src, downloaded, save_location")

# The whole source table.
READ_SOURCE_TABLE = f"SELECT {_SOURCE_COLUMNS} FROM pin_source"

# Four named source columns.
PROJECT_COLUMNS = "SELECT unique_id, category, title, follower_count FROM pin_source"

# Source rows as keyed-table columns.
MAP_COLUMNS = """
SELECT unique_id AS row_key, category, title, follower_count AS followers_count, CAST("index" AS VARCHAR) AS "index",
       tag_list, description, CAST(downloaded AS VARCHAR) AS downloaded, is_image_or_video, image_src
FROM pin_source
"""

# The source row at position 50 in index order.
FETCH_AT_OFFSET = f"""
SELECT * FROM (SELECT row_number() OVER (ORDER BY "index") - 1 AS pos, {_SOURCE_COLUMNS} FROM pin_source)
WHERE pos = 50
"""

# 20000 seeded draws of positions 0..11000 with replacement.
SAMPLE_WITH_REPLACEMENT = f"""
WITH draws AS (
  SELECT i AS draw, CAST('0x' || substr(md5('100:' || CAST(i AS VARCHAR)), 1, 8) AS BIGINT) % 11001 AS pos
  FROM range(20000) t(i)),
p AS (SELECT row_number() OVER (ORDER BY "index") - 1 AS pos, {_SOURCE_COLUMNS} FROM pin_source)
SELECT d.draw, p.* FROM draws d JOIN p USING (pos)
"""

# Lines, written records, bad lines and bytes of the staff import, per file and in total.
IMPORT_AUDIT = """
WITH l AS (
  SELECT file_name, line, regexp_replace(line, '\\r$', '') AS t FROM staff_import_lines),
g AS (SELECT file_name, line,
             (t <> '' AND len(string_split(t, ',')) = 7 AND string_split(t, ',')[1] <> '') AS good FROM l)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE good) AS written,
       count(*) FILTER (WHERE NOT good) AS bad, sum(octet_length(encode(line)) + 1) AS bytes
FROM g GROUP BY ROLLUP (file_name)
"""

# Requests whose exact body the previous same-body request posted at most 60 s before.
RETRIED_REQUESTS = """
WITH p AS (
  SELECT request_id, epoch_us(received_at) AS us,
         lag(request_id) OVER (PARTITION BY body ORDER BY received_at, request_id) AS previous_id,
         lag(epoch_us(received_at)) OVER (PARTITION BY body ORDER BY received_at, request_id) AS prev_us
  FROM pin_requests)
SELECT request_id, previous_id, (us - prev_us) // 1000 AS gap_ms
FROM p WHERE previous_id IS NOT NULL AND us - prev_us <= 60 * 1000000
"""

# Last commit of each consumer group against the end of every partition of its topics.
CONSUMER_LAG_PER_PARTITION = """
WITH m AS (SELECT DISTINCT topic, partition, "offset" AS o, timestamp FROM pin_messages),
e AS (SELECT topic, partition, min(o) AS first, max(o) + 1 AS end_offset FROM m GROUP BY ALL),
c AS (SELECT * FROM consumer_commits
      QUALIFY row_number() OVER (PARTITION BY consumer_group, topic, partition ORDER BY commit_id DESC) = 1),
p AS (SELECT g.consumer_group, e.*, c.committed_offset, coalesce(c.committed_offset, e.first) AS position
      FROM (SELECT DISTINCT consumer_group, topic FROM consumer_commits) g JOIN e USING (topic)
      LEFT JOIN c ON c.consumer_group = g.consumer_group AND c.topic = e.topic AND c.partition = e.partition)
SELECT consumer_group, p.topic, p.partition, committed_offset, end_offset,
       greatest(end_offset - position, 0) AS lag, count(m.o) AS pending_messages, min(m.timestamp) AS oldest_pending
FROM p LEFT JOIN m ON m.topic = p.topic AND m.partition = p.partition AND m.o >= p.position
GROUP BY ALL
"""

# Milliseconds from each request to its first message, per partition and hour.
INGEST_LATENCY_HOURLY = """
WITH f AS (SELECT * FROM traced_messages WHERE request_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY timestamp, topic, partition, "offset") = 1),
l AS (SELECT f.topic, f.partition, date_trunc('hour', r.received_at) AS hour,
             CAST(floor((epoch_us(f.timestamp) - epoch_us(r.received_at)) / 1000) AS BIGINT) AS ms
      FROM (SELECT request_id, min(received_at) AS received_at FROM pin_requests GROUP BY ALL) r
      JOIN f USING (request_id)),
n AS (SELECT *, row_number() OVER (PARTITION BY topic, partition, hour ORDER BY ms) AS k,
             count(*) OVER (PARTITION BY topic, partition, hour) AS n FROM l)
SELECT topic, partition, hour, count(*) AS requests, min(ms) FILTER (WHERE k * 100 >= n * 50) AS median_ms,
       min(ms) FILTER (WHERE k * 100 >= n * 95) AS p95_ms, max(ms) AS max_ms
FROM n GROUP BY ALL
"""

# Requests without a topic message in time, once messages newer than that have arrived.
STREAM_UNDELIVERED_REQUESTS = """
SELECT request_id, received_at, body FROM pin_requests r
WHERE received_at + INTERVAL 10 MINUTE < (SELECT max("timestamp") FROM traced_messages)
  AND NOT EXISTS (SELECT 1 FROM traced_messages m
                  WHERE m.request_id = r.request_id AND m."timestamp" <= r.received_at + INTERVAL 10 MINUTE)
"""

QUERIES = {
    "stream_undelivered_requests": STREAM_UNDELIVERED_REQUESTS,
    "consumer_lag_per_partition": CONSUMER_LAG_PER_PARTITION,
    "ingest_latency_hourly": INGEST_LATENCY_HOURLY,
    "retried_requests": RETRIED_REQUESTS,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
    "offset_gaps": OFFSET_GAPS,
    "late_messages": LATE_MESSAGES,
    "repeated_payloads": REPEATED_PAYLOADS,
    "read_topic_batch": READ_TOPIC_BATCH,
    "first_messages": FIRST_MESSAGES,
    "topic_throughput_per_minute": TOPIC_THROUGHPUT_PER_MINUTE,
    "scan_cells": SCAN_CELLS,
    "scan_key_range": SCAN_KEY_RANGE,
    "get_rows": GET_ROWS,
    "count_rows": COUNT_ROWS,
    "wide_view_from_cells": WIDE_VIEW_FROM_CELLS,
    "cell_version_history": CELL_VERSION_HISTORY,
    "prune_cell_versions": PRUNE_CELL_VERSIONS,
    "cells_as_of_time": CELLS_AS_OF_TIME,
    "cell_changes_between": CELL_CHANGES_BETWEEN,
    "keyed_table_snapshot_diff": KEYED_TABLE_SNAPSHOT_DIFF,
    "delete_cells": DELETE_CELLS,
    "delete_rows": DELETE_ROWS,
    "put_cells": PUT_CELLS,
    "apply_cell_mutations": APPLY_CELL_MUTATIONS,
    "list_objects": LIST_OBJECTS,
    "first_objects": FIRST_OBJECTS,
    "match_manifest": MATCH_MANIFEST,
    "pending_objects": PENDING_OBJECTS,
    "reconcile_landing_vs_manifest": RECONCILE_LANDING_VS_MANIFEST,
    "write_manifest": WRITE_MANIFEST,
    "read_source_table": READ_SOURCE_TABLE,
    "project_columns": PROJECT_COLUMNS,
    "map_columns": MAP_COLUMNS,
    "fetch_at_offset": FETCH_AT_OFFSET,
    "sample_with_replacement": SAMPLE_WITH_REPLACEMENT,
    "import_audit": IMPORT_AUDIT,
}
