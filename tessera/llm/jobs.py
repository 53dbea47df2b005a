"""Batch jobs of (spark, tables_dir) that apply each operator to its whole input table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    compression_quality,
    exact_dedup,
    language_id,
    nbest,
    near_dedup,
    packing,
    quality_rules,
    simhash_dedup,
    token_alignment,
    toxicity,
    url_filter,
    warc,
)
from tessera.llm.common import fold
from tessera.session import read_table, run_dir


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    copies = exact_dedup.find_copies(read_table(spark, tables_dir, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def compression_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by compression; learns from three of four folds of labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    scored = compression_quality.fit(docs, labels).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and which one stays."""
    docs = read_table(spark, tables_dir, "documents")
    return near_dedup.find_near_copies(docs, shingle_words=3, percent=85)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into pieces of 1024-token sequences; the vocabulary is in TOKENIZER_DIR."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).drop("ids")


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    judged = quality_rules.fit(docs, read_table(spark, tables_dir, "labels")).apply(docs)
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "probability")


# Sites by language and top-level domain: the longest rule that fits a URL decides.
SITE_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block")]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed: by the site rules, else by patterns of pages without prose."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = url_filter.rule_table(spark, SITE_RULES, rank=2).unionByName(
        url_filter.rule_table(spark, [(pattern, "block") for pattern in url_filter.NO_PROSE]))
    judged = url_filter.match_urls(pages, rules)
    own = F.col("rule").isin([rule for rule, _ in SITE_RULES])
    return judged.select("page_id", "host", "path", F.when(own, F.col("rule")).alias("rule"),
                         F.coalesce("verdict", F.lit("allow")).alias("verdict"),
                         F.when(~own, F.col("rule")).alias("pattern"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; learns from four of five folds of labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    lexicon = toxicity.fit(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    return lexicon.score(docs).select("doc_id", held_out.alias("held_out"), "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; learns from four of five folds of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    predicted = language_id.fit(docs.filter(~held_out)).predict(docs)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, read them back, and report what each record holds."""
    archive = run_dir(spark, "web-archive")
    warc.write_archive(read_table(spark, tables_dir, "pages"), archive)
    report = warc.archive_report(spark, archive)
    return report.select(F.col("page").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
                         "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))


def best_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four best segmentations of every document, and whether the best decodes to its text;
    the piece model is in TOKENIZER_DIR."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return nbest.segment(docs, model).select("doc_id", "pieces.*")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up over every document;
    both files are in TOKENIZER_DIR."""
    docs = read_table(spark, tables_dir, "documents")
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.alignment_report(docs, os.path.join(folder, "byte_bpe_50k.json"),
                                            os.path.join(folder, "piece_bpe_32k.model"))


def close_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of three-word shingles differ in at most two bits."""
    return simhash_dedup.find_near_copies(read_table(spark, tables_dir, "documents"), shingle_words=3)
