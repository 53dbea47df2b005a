"""Align the tokens of two tokenizers over the same text by sparse matrix products.

Every tokenizer cuts the bytes of a text into tokens, which gives a token-byte incidence matrix.
The product of one matrix with the transpose of the other holds, for each pair of tokens, how many
bytes they share: its entries are the overlap links. Where tokens of both end at one byte, the
text falls into groups, and the product of the two token-group matrices links all tokens of a
group. Matrices are in compressed row form and multiplied row by row after Gustavson, so work and
memory follow the entries, not the shape.

How often two ids are linked across a corpus tells which token of one vocabulary stands for a
token of the other. Those counts are summed in each task before they move.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import spread_join, written
from tessera.llm.packing import ByteTokenizer

SPACE = "▁"
# Texts are aligned together in slices of about so many characters.
SLICE_CHARS = 1 << 19


@dataclass
class Incidence:
    """A sparse matrix of ones: row i has its columns at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_rows(cls, sizes: np.ndarray) -> Incidence:
        """Row i holds the next ``sizes[i]`` columns."""
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        return cls(bounds, np.arange(bounds[-1]))

    @classmethod
    def of_columns(cls, columns: np.ndarray) -> Incidence:
        """Row i holds the one column ``columns[i]``."""
        return cls(np.arange(len(columns) + 1), columns)

    def transposed(self, width: int) -> Incidence:
        """The transpose of a matrix with ``width`` columns."""
        rows = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        if np.any(self.columns[1:] < self.columns[:-1]):
            rows = rows[np.argsort(self.columns, kind="stable")]
        return Incidence(np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=width)))), rows)


def product(left: Incidence, right: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries (row, column, value) of ``left`` times ``right``, in order.

    Gustavson's method: row i is the sum of those rows of ``right`` that row i of ``left`` names.
    """
    sizes = np.diff(right.bounds)[left.columns]
    begins = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(right.bounds[left.columns] - begins, sizes)
    rows = np.repeat(np.repeat(np.arange(len(left.bounds) - 1), np.diff(left.bounds)), sizes)
    columns = right.columns[at]
    new = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
    if np.any((rows[1:] == rows[:-1]) & (columns[1:] < columns[:-1])):
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
        new = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(rows)), bool), new)))
    return rows[first], columns[first], np.diff(np.append(first, len(rows)))


@dataclass
class Aligned:
    """Texts as tokens of both tokenizers: ids, the first token of each text, the group of each
    token (groups do not cross texts), and the overlap links with the bytes they share."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray
    a_links: np.ndarray
    b_links: np.ndarray
    shared: np.ndarray

    def group_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of tokens (a, b) of the same group."""
        groups = int(self.a_groups[-1]) + 1 if len(self.a_groups) else 0
        rows, columns, _ = product(Incidence.of_columns(self.a_groups),
                                   Incidence.of_columns(self.b_groups).transposed(groups))
        return rows, columns


class PieceEncoder:
    """Encodes like a SentencePiece model made by merging pairs, but each frequent word only once.

    No piece of such a model runs from a word into the space behind it, so no merge does, and
    words are encoded alone. A model with other pieces encodes whole texts.
    """

    # Results are kept for so many different words of at most so many characters.
    KEPT, LONGEST = 400_000, 32

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        self.model = model
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", model.id_to_piece(i)) for i in range(model.get_piece_size()))
        # The model puts a space before every text, but gives nothing for an empty one.
        self.known = {" ": [model.piece_to_id(SPACE)]}

    def encode(self, text: str) -> list[int]:
        if not self.by_word:
            return self.model.encode(text)
        ids, known = [], self.known
        for word in re.findall(r" +[^ ]*", f" {text}"):
            own = known.get(word)
            if own is None:
                own = self.model.encode(word[1:])
                if len(word) <= self.LONGEST and len(known) < self.KEPT:
                    known[word] = own
            ids += own
        return ids


class TokenizerPair:
    """A byte-level BPE (a) and a SentencePiece model (b), with the bytes of every token."""

    def __init__(self, tokenizer: str, model: str):
        self.a = ByteTokenizer(tokenizer).fast
        pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        self.b = PieceEncoder(pieces)
        self.a_bytes = [b""] * self.a.n_vocab
        for token in self.a.token_byte_values():
            self.a_bytes[self.a.encode_single_token(token)] = token
        self.b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                        else pieces.id_to_piece(i).replace(SPACE, " ").encode() for i in range(pieces.get_piece_size())]
        self.a_sizes = np.array([len(token) for token in self.a_bytes])
        self.b_sizes = np.array([len(token) for token in self.b_bytes])

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of a space and the text; none unless both tokenizers keep every byte."""
        if text:
            whole = f" {text}"
            a, b, raw = self.a.encode_ordinary(whole), self.b.encode(text), whole.encode()
            if b"".join([self.a_bytes[i] for i in a]) == raw == b"".join([self.b_bytes[i] for i in b]):
                return a, b
        return [], []

    def align(self, texts: list[str | None]) -> Aligned:
        """Align every text, all in one pair of matrices."""
        encoded = [self.encode(text) for text in texts]
        a_ids, b_ids = (np.array([i for ids in encoded for i in ids[side]], np.int64) for side in (0, 1))
        a_bounds, b_bounds = (np.concatenate(([0], np.cumsum([len(ids[side]) for ids in encoded]))) for side in (0, 1))
        a, b = Incidence.of_rows(self.a_sizes[a_ids]), Incidence.of_rows(self.b_sizes[b_ids])
        links = product(a, b.transposed(int(a.bounds[-1])))
        ends = np.intersect1d(a.bounds[1:], b.bounds[1:], assume_unique=True)
        return Aligned(a_ids, b_ids, a_bounds, b_bounds, np.searchsorted(ends, a.bounds[1:]),
                       np.searchsorted(ends, b.bounds[1:]), *links)


@lru_cache(maxsize=1)
def _pair(tokenizer: str, model: str) -> TokenizerPair:
    return TokenizerPair(tokenizer, model)


def _parts(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in order, about ``SLICE_CHARS`` at a time."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _lists(bounds: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def align(docs: DataFrame, tokenizer: str, model: str, text_col: str = "text", to: str = "alignment") -> DataFrame:
    """``docs`` with a struct of both tokenizations of each whole text and their links.

    ``tokenizer`` is the path of a byte-level BPE JSON file, ``model`` that of a SentencePiece model.
    ``a_ids`` and ``b_ids`` are the ids of a space and the text. ``overlaps`` holds every pair of token positions
    whose bytes overlap with the number of shared ``bytes``, ``same_group`` every pair between two
    neighbouring places where both have a token end. A text that is null or empty, or that a
    tokenizer changes, has none of them. Repeated rows are aligned each; an empty table stays empty.
    """
    pairs = "array<struct<a: int, b: int{}>>"

    @F.arrow_udf(f"struct<a_ids: array<int>, b_ids: array<int>, overlaps: {pairs.format(', bytes: int')}, "
                 f"same_group: {pairs.format('')}>")
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        both = _pair(os.path.abspath(tokenizer), os.path.abspath(model))
        for texts in batches:
            rows = []
            for part in _parts(texts):
                found = both.align(part)
                a_same, b_same = found.group_links()

                def links(a: np.ndarray, b: np.ndarray, *more: np.ndarray) -> pa.ListArray:
                    bounds = np.searchsorted(a, found.a_bounds)
                    text = np.repeat(np.arange(len(part)), np.diff(bounds))
                    columns = [a - found.a_bounds[text], b - found.b_bounds[text], *more]
                    return _lists(bounds, pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in columns],
                                                                     ["a", "b", "bytes"][:len(columns)]))

                rows.append(pa.StructArray.from_arrays(
                    [_lists(found.a_bounds, pa.array(found.a_ids, pa.int32())),
                     _lists(found.b_bounds, pa.array(found.b_ids, pa.int32())),
                     links(found.a_links, found.b_links, found.shared), links(a_same, b_same)],
                    ["a_ids", "b_ids", "overlaps", "same_group"]))
            yield pa.chunked_array(rows).combine_chunks() if rows else pa.array([], aligned.returnType)

    return docs.withColumn(to, aligned(F.col(text_col).cast("string")))


class _GroupWriter:
    """Writes the ids of each group, as in ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, size: int):
        self.size = size
        self.words = np.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], "S")

    def write(self, found: Aligned) -> list[bytes]:
        """The groups of every text, empty for a text without tokens."""
        groups = int(found.a_groups[-1]) + 1 if len(found.a_groups) else 0
        a_end, b_end = (np.cumsum(np.bincount(g, minlength=groups)) for g in (found.a_groups, found.b_groups))
        words = np.empty(len(found.a_ids) + len(found.b_ids), np.int64)
        for ids, own, ends, before, mark in (
                (found.a_ids, found.a_groups, a_end, np.concatenate(([0], b_end)), 1),
                (found.b_ids, found.b_groups, b_end, a_end, 2)):
            marks = np.zeros(len(ids), np.int64)
            marks[ends - 1] = mark * self.size
            words[np.arange(len(ids)) + before[own]] = ids + marks
        bounds = (found.a_bounds + found.b_bounds).tolist()
        return [self.words[words[i:j]].tobytes().translate(None, b"\0")[:-1] for i, j in zip(bounds, bounds[1:])]


def _digests(tokenizer: str, model: str):
    """A column function: text to its counts, the digest of its groups, and its distinct linked
    ids (as one number: a's id times ``2**32`` plus b's) with how often each occurs."""

    @F.arrow_udf("struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string, "
                 "pairs: array<struct<pair: bigint, times: int>>>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        both = _pair(os.path.abspath(tokenizer), os.path.abspath(model))
        writer = _GroupWriter(max(len(both.a_bytes), len(both.b_bytes)))
        for texts in batches:
            rows = []
            for part in _parts(texts):
                found = both.align(part)
                bounds = np.searchsorted(found.a_links, found.a_bounds)
                ids = found.a_ids[found.a_links] * writer.size + found.b_ids[found.b_links]
                text = np.repeat(np.arange(len(part)), np.diff(bounds))
                pairs, times = np.unique(text * writer.size ** 2 + ids, return_counts=True)
                text, ids = np.divmod(pairs, writer.size ** 2)
                a, b = np.divmod(ids, writer.size)
                last = np.concatenate(([-1], found.a_groups))[found.a_bounds]
                rows.append(pa.StructArray.from_arrays(
                    [pa.array(np.diff(x), pa.int64()) for x in (found.a_bounds, found.b_bounds, last, bounds)]
                    + [pa.array([hashlib.sha256(x).hexdigest() if x else "" for x in writer.write(found)], pa.string()),
                       _lists(np.searchsorted(text, np.arange(len(part) + 1)), pa.StructArray.from_arrays(
                           [pa.array((a << 32) + b, pa.int64()), pa.array(times, pa.int32())], ["pair", "times"]))],
                    ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"]))
            yield pa.chunked_array(rows).combine_chunks()

    return digests


def linked_ids(aligned: DataFrame) -> DataFrame:
    """(pair, docs, best): how many rows of ``aligned`` hold each linked pair of ids in ``pairs``,
    and whether that is the highest number of its first id."""
    counts = written(aligned.select(F.explode("pairs.pair").alias("pair")).groupBy("pair").agg(
        F.count(F.lit(1)).alias("docs")), "linked-id-counts")
    first = F.shiftright("pair", 32).alias("a")
    highest = counts.groupBy(first).agg(F.max("docs").alias("highest"))
    return written(counts.select("*", first).join(highest, "a").select(
        "pair", "docs", (F.col("docs") == F.col("highest")).alias("best")), "linked-ids")


def alignment_report(docs: DataFrame, tokenizer: str, model: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256).

    ``n_a`` and ``n_b`` count the tokens of either tokenizer, ``n_links`` the overlapping pairs. A pair of ids counts
    by the rows that hold it linked: ``count_sum`` adds this up over a text's links, and ``n_best``
    counts links whose b is the most frequent partner of their a, ties included. The digest is of
    the ids group by group, as in ``a1,a2|b1;a3|b2,b3``, and empty without tokens. A text that is
    null or empty, or that a tokenizer changes, has no tokens and zeros. Repeated rows count each, null ids
    stay null, and an empty table gives an empty result.

    The number of id pairs is bounded by the vocabularies, not by the corpus.
    """
    aligned = written(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                  _digests(tokenizer, model)(F.col(text_col).cast("string")).alias("s"))
                      .select("row", "id", "s.*"), "aligned-texts")
    known = linked_ids(aligned)
    counted = spread_join(aligned.select("row", F.inline("pairs")), known, "pair", "docs")
    sums = written(counted.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum")), "link-sums")
    none = F.lit(0).cast("bigint")
    return aligned.drop("pairs").join(sums, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
