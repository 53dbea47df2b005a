"""Toxicity of texts from a weighted lexicon.

Texts are folded first: lower case; look-alike letters of other scripts, letters
in other widths and styles, and digits and signs used as letters become plain letters; words
spelt out letter by letter are joined; everything else is a space. An Aho-Corasick automaton then finds
all terms of the lexicon at word beginnings in one pass. Exception phrases take back the weight
of the terms inside them. The total, normalised by the text's length, becomes a probability.

The lexicon is learned from labels: word beginnings that toxic texts share and others hardly
ever have. A few English insults are there from the start, for corpora without labels.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import fit_logistic, labelled_sample, whole_text, written

# Cyrillic and Greek letters and digits, above the Latin letters that they stand for.
LOOK_ALIKE = "аеорсухкмтнвіјѕԁӏαεορυικντχ0134578"
LETTERS = "aeopcyxkmthbijsdlaeopuikvtxoieastb"

# Signs used as letters, where a letter follows, and what they stand for.
SIGNS, SIGN_LETTERS = "!|@$€", "iiase"


def _styled_letters() -> tuple[str, str]:
    """Full-width, circled and mathematical letters and digits, and the plain ones.

    Accents stay, for many languages tell words apart by them; only ï hardly ever does.
    """
    plain = {}
    for code in (ord("ï"), *range(0x2460, 0x2500), *range(0xFF00, 0xFF60),
                 *range(0x1D400, 0x1D800)):
        base = [c for c in unicodedata.normalize("NFKD", chr(code)).lower() if not unicodedata.combining(c)]
        if len(base) == 1 and base[0].isascii() and base[0].isalnum():
            plain[chr(code)] = base[0].translate(str.maketrans(LOOK_ALIKE, LETTERS))
    return "".join(plain), "".join(plain.values())


STYLED, PLAIN = _styled_letters()

INSULTS = {"idiot": 3.0, "moron": 3.0, "stupid": 2.0, "scum": 3.0, "loser": 2.5, "worthless": 2.0, "pathetic": 2.0,
           "disgusting": 2.0, "trash": 1.5, "clown": 1.5}
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clownfish")

# Letters of a word beginning; words of fewer letters, down to SHORTEST_WORD, count only whole.
SHORTEST, LONGEST = 4, 12
SHORTEST_WORD = 2


def folded(text: Column) -> Column:
    """Plain letters in lower case, everything else one space, with a space at either end.

    Combining marks and characters without width vanish. Three or more single letters in a
    row, whatever stands between them, are one word.
    """
    plain = F.translate(F.lower(text), LOOK_ALIKE + STYLED, LETTERS + PLAIN)
    seen = F.regexp_replace(plain, r"[\p{M}\p{Cf}]+", "")
    for sign, letter in zip(SIGNS, SIGN_LETTERS):
        before = r"(?<=\p{L})" if letter == "i" else r"(?<!\p{N})"
        seen = F.regexp_replace(seen, rf"{before}\{sign}(?=\p{{L}})", letter)
    spaced = F.concat(F.lit(" "), F.regexp_replace(seen, r"[^\p{L}]+", " "), F.lit(" "))
    spaced = F.regexp_replace(spaced, r"  +", " ")
    return F.regexp_replace(
        spaced, r" (?:(?<= \p{L} \p{L} )(?=\p{L} )|(?<= \p{L} )(?=\p{L} \p{L} ))", "")


def lexicon_hits(terms: dict[str, float], exceptions: tuple[str, ...]):
    """A column function: folded text to the total weight of its terms and its number of words.

    A term that ends in a space matches whole words only.
    """
    patterns = {f" {term}": weight for term, weight in terms.items()}
    for phrase in exceptions:
        inside = sum(w for term, w in terms.items() if f" {term}" in f" {phrase} ")
        if inside:
            patterns[f" {phrase} "] = patterns.get(f" {phrase} ", 0.0) - inside

    @F.arrow_udf("struct<total: double, words: bigint>")
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for pattern, weight in patterns.items():
            automaton.add_word(pattern, weight)
        automaton.make_automaton()
        for texts in batches:
            total, words = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
            for i, text in enumerate(texts.to_pylist()):
                total[i] = sum(weight for _, weight in automaton.iter(text))
                words[i] = max(text.count(" ") - 1, 0)
            yield pa.StructArray.from_arrays([pa.array(total), pa.array(words)], ["total", "words"])

    return hits


def _terms(total, words, log1p, largest):
    """What the calibration sees, alike for numpy arrays and for columns."""
    return [total * 0 + 1, log1p(100 * largest(total) / (words + 20)), log1p(largest(total))]


@dataclass(frozen=True)
class ToxicityLexicon:
    """Weighted word beginnings and whole words (these end in a space), phrases that are harmless,
    and the calibration."""

    terms: dict[str, float] = field(default_factory=lambda: dict(INSULTS))
    exceptions: tuple[str, ...] = EXCEPTIONS
    weights: tuple[float, ...] = (-3.0, 1.5, 1.0)

    def hits(self, docs: DataFrame, text_col: str) -> DataFrame:
        """``docs`` with the struct ``_hits`` of each whole text; null counts as empty."""
        return docs.withColumn("_hits", lexicon_hits(self.terms, self.exceptions)(folded(whole_text(text_col))))

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with the probability, 0 to 1, that each whole text is toxic.

        Every row is scored by its own text alone, so repeated rows score alike and an empty table
        stays empty. An existing column named score is replaced.
        """
        terms = _terms(F.col("_hits.total"), F.col("_hits.words"), F.log1p, lambda x: F.greatest(x, F.lit(0.0)))
        total = sum((t * w for t, w in zip(terms, self.weights)), F.lit(0.0))
        return self.hits(docs, text_col).withColumn("score", 1 / (1 + F.exp(-total))).drop("_hits")


def _stems(counts: dict[str, tuple[int, int]]) -> list[str]:
    """The most general word beginnings in ``counts``, each as long as its words agree."""
    found = []
    for stem, (toxic, _) in counts.items():
        if stem[:-1] in counts:
            continue
        while longer := next((c for c in counts if len(c) == len(stem) + 1 and c.startswith(stem)
                              and counts[c][0] >= 0.95 * toxic), None):
            stem = longer
        found.append(stem)
    return found


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", sample_rows: int = 10_000,
        id_col: str = "doc_id", text_col: str = "text") -> ToxicityLexicon:
    """Learn terms, exceptions and calibration from at most ``sample_rows`` labelled documents,
    which also bound how many terms and exceptions there can be.

    A word beginning of 4 to 12 letters, or a whole word of 2 or 3, is a term when at least 1 % of
    the toxic texts, and 5 of them, have a word with it, and no more than one in ten of its texts
    is harmless. Words that
    begin with a term but are found in harmless texts only become exceptions. Without both
    labels, the built-in insults and calibration hold.
    """
    sample = labelled_sample(docs, labels, label_col, sample_rows, id_col, text_col).dropDuplicates(["text"])
    sample = written(sample.select("label", "text", folded(F.col("text")).alias("folded")), "toxicity-sample")
    classes = {r.label: r.n for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(classes) < 2:
        return ToxicityLexicon()
    words = written(sample.select("label", F.explode(F.array_distinct(F.split("folded", " "))).alias("word"))
                    .filter(F.length("word") >= SHORTEST_WORD).groupBy("word")
                    .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")), "toxicity-words")
    stems = (words.select(F.explode(F.expr(
        f"if(length(word) < {SHORTEST}, array(concat(word, ' ')), "
        f"transform(sequence({SHORTEST}, greatest({SHORTEST}, least(length(word), {LONGEST}))), n -> left(word, n)))"
    )).alias("stem"), "toxic", "clean")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .filter((F.col("toxic") >= max(5, classes[1] / 100)) & (F.col("toxic") >= 9 * F.col("clean"))))
    counts = {r.stem: (r.toxic, r.clean) for r in stems.orderBy(F.desc("toxic"), "stem").collect()}
    terms = dict(INSULTS) | {
        stem: float(np.log((counts[stem][0] + 0.5) / (classes[1] + 1)) - np.log((counts[stem][1] + 0.5) / (classes[0] + 1)))
        for stem in _stems(counts)}
    begins = F.split(F.lit("\n".join(terms)), "\n")
    harmless = (words.filter("toxic = 0 AND clean >= 3").filter(F.exists(begins, lambda t: F.col("word").startswith(t)))
                .orderBy("word").collect())
    lexicon = ToxicityLexicon(terms, (*EXCEPTIONS, *(r.word for r in harmless)))
    rows = np.array([(r.label, r.h.total, r.h.words) for r in sample.select(
        "label", lexicon_hits(lexicon.terms, lexicon.exceptions)("folded").alias("h")).collect()], float)
    seen = _terms(rows[:, 1], rows[:, 2], np.log1p, lambda x: np.maximum(x, 0))
    return ToxicityLexicon(lexicon.terms, lexicon.exceptions, tuple(map(float, fit_logistic(np.stack(seen, 1), rows[:, 0]))))
