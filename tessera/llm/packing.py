"""Pack tokenised documents into sequences of fixed length: concatenate and cut.

All documents form one stream of token ids, each ended by a separator, that is cut every
``length`` ids, so only the very last sequence can be short. The first pass tokenises each
text once and keeps where it begins within its partition. Prefix sums over the partitions'
totals, one number each, then place every partition in the stream, and the second pass cuts
each document where a sequence ends. No partition waits for another, and no text is shuffled.
Windows that lie within one partition are complete there; only the pieces of windows on a
border between two partitions are brought together.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.common import whole_text, written

# The tokenizer's pattern for splitting text before pairs of bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Encodes like the byte-level BPE of a ``tokenizers`` JSON file, several times faster.

    The same vocabulary, read as merge ranks, drives tiktoken. Texts that hold one of the
    file's special tokens go to the tokenizer itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = file.read()
        spec = json.loads(content)
        self.exact = Tokenizer.from_str(content)
        self.special = [token["content"] for token in spec["added_tokens"]]
        # Byte-level vocabularies write each byte as one visible character.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in visible}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(visible))}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.fast = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in self.special):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def _tokenise(path: str, separator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, at = ByteTokenizer(path), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, begins = [], []
            for text in batch.column("text"):
                own = np.array([*tokenizer.encode(text.as_py()), separator], np.uint32)
                # Vocabularies of up to 65,536 tokens need two bytes an id.
                ids.append(own.astype(np.uint16).tobytes() if own.max() < 65536 else b"\0" + own.tobytes())
                begins.append(at)
                at += len(own)
            yield pa.record_batch([batch.column("id"), pa.array([part] * len(ids), pa.int32()),
                                   pa.array(begins, pa.int64()), pa.array(ids, pa.binary())],
                                  ["id", "part", "begin", "ids"])

    return run


def _unpacked(raw: bytes) -> np.ndarray:
    """Token ids as stored: an odd number of bytes marks four bytes an id."""
    return np.frombuffer(raw, np.uint32, offset=1) if len(raw) % 2 else np.frombuffer(raw, np.uint16).astype(np.uint32)


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces = [], []
            for i, (begin, raw) in enumerate(zip(batch.column("begin").to_pylist(), batch.column("ids"))):
                ids = _unpacked(raw.as_py())
                edges = np.arange(begin // length * length, begin + len(ids), length)[1:] - begin
                for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(ids)]):
                    piece = ids[start:end].tobytes()
                    rows.append((i, start, end - start, zlib.crc32(piece), len(ids), *divmod(begin + start, length)))
                    pieces.append(piece)
                    if len(pieces) == 16384:
                        yield _batch(batch, rows, pieces)
                        rows, pieces = [], []
            if rows:
                yield _batch(batch, rows, pieces)

    return run


def _batch(batch: pa.RecordBatch, rows: list[tuple], pieces: list[bytes]) -> pa.RecordBatch:
    at, *columns = np.array(rows, np.int64).T
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pa.record_batch([batch.column("id").take(pa.array(at)), *map(pa.array, columns), pa.array(pieces, pa.binary())],
                           ["id", *names, "ids"])


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, separator: int = 0, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece of a document: (id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset, ids).

    ``tokenizer`` is the path of a byte-level BPE JSON file. ``start`` counts the ids of the
    document before the piece, ``offset`` those of the sequence, ``doc_tokens`` all ids of the
    document with its separator. ``ids`` holds the piece as little-endian 32-bit integers. A null
    or empty text is a separator only. Repeated rows are packed as often as they occur, null
    ids stay null, and an empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    tokens = written(source.mapInArrow(_tokenise(os.path.abspath(tokenizer), separator),
                                       f"id {kind}, part int, begin bigint, ids binary"), "token-ids")
    size = F.expr("octet_length(ids) div if(octet_length(ids) % 2 = 0, 2, 4)")
    # One row per partition of the first pass, so this window is as small as the task list.
    totals = tokens.groupBy("part").agg(F.sum(size).alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    places = written(totals.select("part", F.coalesce(before, F.lit(0)).alias("before")), "partition-offsets")
    placed = tokens.join(F.broadcast(places), "part").select(
        "id", (F.col("begin") + F.col("before")).alias("begin"), "ids")
    pieces = placed.mapInArrow(_cut(length), (
        f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
        "offset bigint, ids binary"))
    return pieces.withColumnRenamed("id", id_col)


def sequences(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The packed sequences: (sequence_id, doc_ids, starts, ids), pieces in their order.

    A sequence holds at most ``length`` ids, so each group is small.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "start", F.col(id_col).alias("doc"), "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id", F.col("p.doc").alias("doc_ids"), F.col("p.offset").alias("starts"),
        F.expr("aggregate(p.ids, cast('' AS binary), (a, b) -> concat(a, b))").alias("ids"))
