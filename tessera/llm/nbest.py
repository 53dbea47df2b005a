"""N-best segmentation of texts into the pieces of a SentencePiece model, and decoding.

All ways to cut a text into pieces form a lattice. A forward Viterbi pass gives the best score up
to every position; those scores are exact heuristics for a backward A* search, which then yields
paths best first. Pieces that run across a word border are left out, so words are searched one by one, and the
best paths of a text are the best sums over its words: of the ``n`` best, none changes a word
outside the ``n`` - 1 that lose least by a change.

Unigram models give the log probability of each piece. Models made by merging pairs only rank
their pieces; a piece of rank r then has a probability in proportion to 1 / (r + 2), after Zipf's law.
Such a model encodes by its merges, not by probabilities. Its own encoding of a word therefore comes
first and counts as much as the best path; the search gives the others.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import whole_text

SPACE = "▁"
# Results are kept for so many different words per worker process.
KEPT_WORDS = 800_000
# New words are learnt from texts of so many characters together, since words that begin alike share work.
LEARNT_AT_ONCE = 4_000_000

# Words with the spaces before them, line feeds, and spaces at the end of a line.
_UNITS = re.compile(r" *[^ \n]+|\n| +")

RESULT = ("struct<ids: array<int>, score: double, intact: boolean, "
          "others: array<struct<score: double, edits: array<struct<at: int, pieces: int, ids: array<int>>>>>>")


class _KnownWords(dict):
    """Words by the position of their best segmentation in the columns of this table."""

    def __init__(self):
        super().__init__()
        self.ids, self.ends = array("i"), array("q", [0])
        self.scores, self.losses = array("d"), array("d")

    def add(self, word: str, ids: list[int], score: float, loss: float) -> None:
        self[word] = len(self)
        self.ids.extend(ids)
        self.ends.append(len(self.ids))
        self.scores.append(score)
        self.losses.append(loss)


class PieceLattice:
    """The pieces of a SentencePiece model with their scores."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        raw = [model.get_score(i) for i in range(size)]
        ranked = all(score == int(score) for score in raw)
        self.model = model if ranked else None
        whole = math.log(sum(1 / (2 - score) for score in raw)) if ranked else 0.0
        lowest = -math.log(size + 2) - whole if ranked else min(raw)
        self.text, self.bytes, self.ids, self.scores = {}, {}, {}, {}
        for i in range(size):
            if model.is_byte(i):
                self.bytes[int(model.id_to_piece(i)[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = model.id_to_piece(i).replace(SPACE, " ")
                if _UNITS.fullmatch(piece):
                    self.ids[piece] = (i,)
                    self.scores[piece] = -math.log(2 - raw[i]) - whole if ranked else raw[i]
                    self.text[i] = piece.encode()
        self.text |= {i: bytes([b]) for b, i in self.bytes.items()}
        self.byte_score = lowest - 1
        self.longest = max(map(len, self.ids), default=1)
        # Beginnings of pieces that are no pieces themselves lead on, with nothing to offer.
        for piece in self.ids:
            for n in range(1, len(piece)):
                self.scores.setdefault(piece[:n], -math.inf)
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        self.unknown = model.unk_id()
        self._spell("\n")
        self.known = _KnownWords()
        self.searched: dict[tuple[str, int], list] = {}

    def _spell(self, word: str) -> None:
        """Make every character of a word a piece; those that the model lacks are spelled in bytes."""
        for character in set(word) - self.characters:
            raw = character.encode("utf-8", "replace")
            self.ids[character] = tuple(self.bytes.get(b, self.unknown) for b in raw)
            self.scores[character] = self.byte_score * len(raw)
            self.characters.add(character)

    def forward(self, words: Iterable[str]) -> Iterator[tuple[list[float], list[float], list[int]]]:
        """For each word the best and second best score up to each position, and where the best path's
        last piece begins. The lists hold until the next word is asked for.

        A word shares what it has in common with the beginning of the word before, so sorted words are fastest.
        """
        lookup, before = self.scores.get, ""
        # Up to each position, also the starts of pieces that may go on.
        best, second, back, begun = [0.0], [-math.inf], [0], [[0]]
        for word in words:
            if not self.characters.issuperset(word):
                self._spell(word)
            same = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                same += 1
            del best[same + 1:], second[same + 1:], back[same + 1:], begun[same + 1:]
            for end in range(same + 1, len(word) + 1):
                first, other, origin, going = -math.inf, -math.inf, 0, []
                for start in begun[-1]:
                    score = lookup(word[start:end])
                    if score is None:
                        continue
                    going.append(start)
                    total = best[start] + score
                    if total > first:
                        other = second[start] + score
                        if first > other:
                            other = first
                        first, origin = total, start
                    elif total > other:
                        other = total
                going.append(end)
                best.append(first)
                second.append(other)
                back.append(origin)
                begun.append(going)
            before = word
            yield best, second, back

    def pieces_before(self, word: str, at: int) -> list[tuple[int, float]]:
        """(start, score) of every piece of a word, whose characters are all known, that ends at ``at``."""
        found = [(start, self.scores.get(word[start:at], -math.inf)) for start in range(max(0, at - self.longest), at)]
        return [(start, score) for start, score in found if score > -math.inf]

    def search(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best (score, ids) of a word, best first; fewer if it has fewer."""
        found = self.searched.get((word, n))
        if found is None:
            if len(self.searched) >= KEPT_WORDS // 40:
                self.searched.clear()
            found = self.searched[word, n] = self._search(word, n)
        return found

    def _search(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        best, _, _ = next(self.forward([word]))
        order, found = 0, []
        heap = [(-best[-1], 0, len(word), 0.0, ())]
        while heap and len(found) < n:
            cost, _, at, behind, path = heapq.heappop(heap)
            if at == 0:
                ids = []
                while path:
                    ids.extend(self.ids[path[0]])
                    path = path[1]
                found.append((-cost, tuple(ids)))
                continue
            for start, score in self.pieces_before(word, at):
                order += 1
                heapq.heappush(heap, (-(best[start] + score + behind), order, start, behind + score,
                                      (word[start:at], path)))
        return found

    def best(self, word: str) -> tuple[list[int], float, float]:
        """The best ids of a word, their score, and what the next best loses."""
        return next(self._best([word]))

    def _best(self, words: list[str]) -> Iterator[tuple[list[int], float, float]]:
        encoded = repeat(None) if self.model is None else self._encoded(words)
        for word, own, (best, second, back) in zip(words, encoded, self.forward(words)):
            at, pieces = len(word), []
            while at:
                pieces.append(self.ids[word[back[at]:at]])
                at = back[at]
            ids = list(chain.from_iterable(reversed(pieces)))
            if own is None or own == ids:
                yield ids, best[-1], best[-1] - second[-1]
            else:
                yield own, best[-1], 0.0

    def _encoded(self, words: list[str]) -> Iterator[list[int]]:
        """The model's own encodings of words within a text."""
        # The model puts one space before every text. A line feed, which no piece holds, keeps that space apart.
        found = self.model.encode([word[1:] if word[0] == " " else f"\n{word}" for word in words], num_threads=1)
        space, apart = [self.model.piece_to_id(SPACE)], 1 + len(self.ids["\n"])
        for word, ids in zip(words, found):
            yield space if word == " " else ids if word[0] == " " else ids[apart:]

    def learn(self, words: Iterable[str]) -> None:
        """Find the best segmentation of all words that are not known yet."""
        if len(self.known) >= KEPT_WORDS:
            self.known = _KnownWords()
        new = sorted(set(words).difference(self.known))
        for word, best in zip(new, self._best(new)):
            self.known.add(word, *best)

    def segment(self, text: str, n: int) -> tuple[np.ndarray, float, list[dict]]:
        """The best ids of a text, their score, and the next ``n`` - 1 as edits of the best."""
        words = _words(text)
        self.learn(words)
        return self.segment_words(words, n)

    def segment_words(self, words: list[str], n: int) -> tuple[np.ndarray, float, list[dict]]:
        """As :meth:`segment`, for the words of a text, all of them known."""
        if not words:
            return np.zeros(0, np.int32), 0.0, []
        known = self.known
        rows = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        first = np.frombuffer(known.ends, np.int64)[rows]
        sizes = np.frombuffer(known.ends, np.int64)[rows + 1] - first
        begin = np.cumsum(sizes) - sizes
        ids = np.frombuffer(known.ids, np.int32)[np.arange(sizes.sum()) + np.repeat(first - begin, sizes)]
        scores = np.frombuffer(known.scores)[rows]
        losses = np.frombuffer(known.losses)[rows]
        if len(words) >= n > 1:
            open_words = np.sort(np.argpartition(losses, n - 2)[:n - 1]).tolist()
        else:
            open_words = range(len(words)) if n > 1 else []
        totals = [(0.0, ())]
        for k in open_words:
            own = tuple(ids[begin[k]:begin[k] + sizes[k]].tolist())
            options = [(0.0, ())] + [(float(scores[k]) - score, ((k, path),))
                                     for score, path in self.search(words[k], n) if path != own]
            totals = heapq.nsmallest(n, ((a + b, x + y) for a, x in totals for b, y in options), key=lambda t: t[0])
        score = float(scores.sum())
        others = [{"score": score - loss, "edits": [
            {"at": int(begin[k]), "pieces": int(sizes[k]), "ids": list(path)} for k, path in edits]}
            for loss, edits in totals[1:]]
        return ids, score, others

    def decode(self, ids) -> str:
        """The text of some ids."""
        return b"".join(map(self.text.get, ids, repeat(b""))).decode("utf-8", "replace")[1:]


def edited(ids: list[int], edits: list) -> list[int]:
    """The ids of another segmentation, from the best one and its edits."""
    out = list(ids)
    for edit in sorted(edits, key=lambda e: -e["at"]):
        out[edit["at"]:edit["at"] + edit["pieces"]] = edit["ids"]
    return out


def _words(text: str) -> list[str]:
    return _UNITS.findall(" " + text) if text else []


def _with_known_words(lattice: PieceLattice, texts: pa.Array) -> Iterator[tuple[str, list[str]]]:
    """The texts with their words, which are learnt for many texts at once."""
    some, size = [], 0
    for text in (x.as_py() for x in texts):
        some.append((text, _words(text)))
        size += len(text)
        if size >= LEARNT_AT_ONCE:
            lattice.learn(chain.from_iterable(words for _, words in some))
            yield from some
            some, size = [], 0
    lattice.learn(chain.from_iterable(words for _, words in some))
    yield from some


@lru_cache(maxsize=1)
def _lattice(path: str) -> PieceLattice:
    """The lattice of a model, kept with its known words for the next tasks of the process."""
    return PieceLattice(path)


def _segmenter(path: str, n: int):
    @F.arrow_udf(RESULT)
    def segmented(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = _lattice(path)
        edit = pa.struct([("at", pa.int32()), ("pieces", pa.int32()), ("ids", pa.list_(pa.int32()))])
        other = pa.struct([("score", pa.float64()), ("edits", pa.list_(edit))])
        for texts in batches:
            ids, scores, intact, others, bounds = [np.zeros(0, np.int32)], [], [], [], [0]
            for text, words in _with_known_words(lattice, texts):
                best, score, rest = lattice.segment_words(words, n)
                ids.append(best)
                bounds.append(bounds[-1] + len(best))
                scores.append(score)
                intact.append(lattice.decode(best.tolist()) == text)
                others.append(rest)
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(ids))),
                 pa.array(scores, pa.float64()), pa.array(intact, pa.bool_()), pa.array(others, pa.list_(other))],
                ["ids", "score", "intact", "others"])

    return segmented


def segment(docs: DataFrame, model: str, n: int = 4, text_col: str = "text", to: str = "pieces") -> DataFrame:
    """``docs`` with a struct of the ``n`` best segmentations of each whole text.

    ``ids`` and ``score`` are the best one, and ``intact`` tells whether its ids decode to the
    very same text. ``others`` holds the next as edits of it, each with its score: replace
    ``pieces`` ids from position ``at`` by ``ids``. Among equal scores the order is fixed but has
    no meaning. A null or empty text has no ids and no others.
    """
    return docs.withColumn(to, _segmenter(model, n)(whole_text(text_col)))


def decode(rows: DataFrame, model: str, ids_col: str = "ids", to: str = "text") -> DataFrame:
    """``rows`` with the text of a column of ids; null counts as no ids."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = _lattice(model)
        for ids in batches:
            yield pa.array([lattice.decode(x or []) for x in ids.to_pylist()], pa.string())

    return rows.withColumn(to, decoded(F.col(ids_col)))
