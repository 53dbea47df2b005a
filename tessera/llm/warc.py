"""Web archives (WARC): write pages, and read archives back into whole payloads.

Payloads are sent as HTTP responses in chunked framing. A long response is split into segments:
a first record and continuation records that name it as their origin. Reading groups the
segments by origin, orders them by number, verifies the total length and decodes the chunks. A
payload that another page already has is stored once; the other pages get revisit records.

Spark's text source and sink do the file access, with the words that begin a record as line
separator, so archives may lie in any store that Spark reaches and large uncompressed files are
read in splits. Both versions of the format, 1.0 and 1.1, are read.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import written

# What every record begins with, before the last digit of its version.
MARK = b"WARC/1."
SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 14
# Payloads below this size are always stored, for a revisit record would be no shorter.
LEAST_REVISIT = 100
# Lists of at most so many revisits are broadcast.
BROADCAST_REVISITS = 1 << 19

RECORD = ("record_id string, record_type string, origin string, segment int, total_length bigint, page string, "
          "url string, payload_digest string, refers_to string, block binary")


def _chunked(payload: bytes) -> bytes:
    """The payload in chunks. No chunk holds the words that begin a record."""
    out, at = [], 0
    while at < len(payload):
        end = min(at + CHUNK_BYTES, len(payload))
        marker = payload.find(MARK, at, end + len(MARK) - 1)
        if marker >= 0:
            end = marker + 4
        out.append(b"%x\r\n%b\r\n" % (end - at, payload[at:end]))
        at = end
    return b"".join(out) + b"0\r\n\r\n"


def _unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; null when the framing is broken."""
    out, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or line + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(out)
        out.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def _record(kind: bytes, record_id: str, block: bytes, **fields) -> bytes:
    lines = [b"WARC-Type: " + kind, b"WARC-Record-ID: <%b>" % record_id.encode()]
    for name, value in fields.items():
        if value is not None:
            clean = str(value).replace("\r", "%0D").replace("\n", "%0A")
            lines.append(f"{name.replace('_', '-')}: {clean}".encode())
    return MARK + b"1\r\n" + b"\r\n".join([*lines, b"Content-Length: %d" % len(block), b"", b""]) + block


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out, size = [], 0
        for page, url, html, digest, first, first_url, date in zip(*(batch.column(i) for i in range(7))):
            name = f"urn:uuid:{uuid.uuid4()}"
            about = {"WARC_Date": date.as_py(), "WARC_Target_URI": url.as_py(), "X_Page_ID": page.as_py(),
                     "WARC_Payload_Digest": f"sha256:{digest.as_py()}"}
            head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
            if first.is_valid:
                out.append(_record(b"revisit", name, head, **about, X_Refers_To_Page_ID=first.as_py(),
                                   WARC_Refers_To_Target_URI=first_url.as_py(), WARC_Refers_To_Date=date.as_py(),
                                   WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
            else:
                block = head + _chunked(html.as_py())
                parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
                out.append(_record(b"response", name, parts[0], **about,
                                   WARC_Segment_Number=1 if len(parts) > 1 else None))
                for i, part in enumerate(parts[1:], 2):
                    out.append(_record(b"continuation", f"urn:uuid:{uuid.uuid4()}", part, WARC_Date=date.as_py(),
                                       WARC_Segment_Origin_ID=f"<{name}>", WARC_Segment_Number=i,
                                       WARC_Segment_Total_Length=len(block) if i == len(parts) else None))
                size += len(block)
            if size > 1 << 23:
                yield pa.record_batch([pa.array(out, pa.binary())], ["record"])
                out, size = [], 0
        if out:
            yield pa.record_batch([pa.array(out, pa.binary())], ["record"])


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> None:
    """Write one record per row of ``pages`` to gzipped archives in the new folder ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id holds the
    payload. A null payload is empty; a null id never holds the payload for others. Rows that
    repeat an id each get a record of their own. An empty table gives an archive without records.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).cast("string").alias("url"), html.alias("html"),
                        F.sha2(html, 256).alias("digest"))
    light = written(rows.select("page", "url", "digest", F.octet_length("html").alias("size"))
                    .filter(F.col("size") >= LEAST_REVISIT), "payload-digests")
    named = F.when(F.col("page").isNotNull(), F.struct("page", "url"))
    firsts = written(light.groupBy("digest").agg(F.min(named).alias("first"), F.count(F.lit(1)).alias("n"))
                     .filter("n > 1 AND first IS NOT NULL")
                     .select("digest", F.col("first.page").alias("first"), F.col("first.url").alias("first_url")),
                     "repeated-payloads")
    if firsts.count() <= BROADCAST_REVISITS:
        firsts = F.broadcast(firsts)
    linked = rows.join(firsts, "digest", "left").select(
        F.col("page").cast("string"), "url", "html", "digest",
        F.when(~F.col("first").eqNullSafe(F.col("page")), F.col("first")).cast("string").alias("first"),
        "first_url", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                   "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))
    records = linked.mapInArrow(_records, "record binary")
    # A record ends with two line breaks, which the sink adds as its line separator.
    records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip").text(path)


def _fields(piece: bytes) -> tuple[dict[str, str], int]:
    """The header fields of a record, and where its block begins."""
    end = piece.find(b"\r\n\r\n")
    end = len(piece) if end < 0 else end
    lines = piece[:end].decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, end + 4


def _length(fields: dict[str, str]) -> int:
    size = fields.get("content-length", "")
    return int(size) if size.isdecimal() else 0


def _assembled(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Header fields and block of every record, from the ``pieces`` between two marks.

    A block may hold the mark too, so a record that is shorter than its length says takes the
    next pieces in. If they do not end where it should, it was cut off: its block is null, and
    the pieces are read as records of their own. So is the rest of a record that a split of an
    uncompressed file cuts at such a mark.
    """
    fields, begin, held, missing = {}, 0, [], 0
    for piece in chain(pieces, [None]):  # null: nothing follows
        todo = deque([piece])
        while todo:
            piece = todo.popleft()
            if held and piece is not None:
                held.append(piece)
                missing -= len(MARK) + len(piece)
            elif piece is not None and piece[:3] in (b"0\r\n", b"1\r\n"):
                fields, begin = _fields(piece)
                held, missing = [piece], _length(fields) - len(piece[begin:])
            if not held or missing > 0 and piece is not None:
                continue
            # Two line breaks follow a block; a record of one piece may have more after it.
            if missing <= 0 and (missing >= -4 or len(held) == 1):
                yield fields, MARK.join(held)[begin:begin + _length(fields)]
            else:
                yield fields, None
                todo.extendleft(reversed([*held[1:], *([None] if piece is None else [])]))
            held = []


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string()] * 3 + [pa.int32(), pa.int64()] + [pa.string()] * 4 + [pa.binary()]

    def batch(rows):
        return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                               [f.split()[0] for f in RECORD.split(", ")])

    def pieces():
        for texts in batches:
            yield from (value.as_py() for value in texts.column(0))

    rows, size = [], 0
    for fields, block in _assembled(pieces()):
        number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
        record = fields.get("warc-record-id", "").strip("<>")
        rows.append((record, fields.get("warc-type"), fields.get("warc-segment-origin-id", record).strip("<>"),
                     int(number) if number else None, int(total) if total else None, fields.get("x-page-id"),
                     fields.get("warc-target-uri"), fields.get("warc-payload-digest"),
                     fields.get("x-refers-to-page-id"), block))
        size += len(block or b"")
        if size > 1 << 23 or len(rows) == 10_000:
            yield batch(rows)
            rows, size = [], 0
    yield batch(rows)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, as stored; a cut-off record has a null block."""
    pieces = spark.read.option("lineSep", MARK.decode()).text(path).filter("value <> ''")
    return pieces.select(F.col("value").cast("binary")).mapInArrow(_parsed, RECORD)


def _joined():
    @F.arrow_udf("binary")
    def joined(segments: pa.Array) -> pa.Array:
        # A segment that was cut off leaves the whole too short, which its length then tells.
        return pa.array([b"".join(block or b"" for block in parts.as_py()) for parts in segments], pa.binary())

    return joined


def _payload():
    @F.arrow_udf("binary")
    def payload(blocks: pa.Array) -> pa.Array:
        out = []
        for block in blocks:
            head, _, body = (block.as_py() or b"").partition(b"\r\n\r\n")
            chunked = b"transfer-encoding: chunked" in head.lower()
            out.append((_unchunked(body) if chunked else body) if block.is_valid else None)
        return pa.array(out, pa.binary())

    return payload


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit: (page, url, record_type, payload_digest, refers_to, payload).

    The payload is null for revisits, and for responses with a missing segment, a wrong total
    length or broken chunks. Only segments are shuffled; whole records stay where they are read.
    """
    records = read_records(spark, path)
    columns = ["page", "url", "record_type", "payload_digest", "refers_to"]
    single = records.filter("segment IS NULL AND record_type IN ('response', 'revisit')").select(*columns, "block")
    parts = F.array_sort(F.collect_list(F.struct("segment", "block")))
    joined = (records.filter("segment IS NOT NULL").groupBy("origin")
              .agg(parts.alias("parts"), F.max("total_length").alias("total"),
                   *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in columns])
              .withColumn("joined", _joined()(F.col("parts.block")))
              .filter("record_type IS NOT NULL")
              .select(*columns, F.when(F.octet_length("joined") == F.col("total"), F.col("joined")).alias("block")))
    return single.unionByName(joined).select(
        *columns[:3], F.regexp_replace("payload_digest", "^sha256:", "").alias("payload_digest"), "refers_to",
        F.when(F.col("record_type") == "response", _payload()("block")).alias("payload"))


def archive_report(spark: SparkSession, path: str) -> DataFrame:
    """(page, payload_bytes, payload_digest, record_type, refers_to) of every page in the archives,
    measured on the payloads read; a revisit has the size of the payload it refers to."""
    read = written(read_payloads(spark, path).select(
        "page", "record_type", "refers_to", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest")), "archive-payloads")
    sizes = (read.filter("record_type = 'response'").groupBy("payload_digest")
             .agg(F.max("payload_bytes").alias("first_bytes")))
    wanted = read.filter("record_type = 'revisit'").select("payload_digest").distinct()
    sizes = written(sizes.join(wanted, "payload_digest"), "revisited-payloads")
    return read.join(sizes, "payload_digest", "left").select(
        "page", F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        "refers_to")
