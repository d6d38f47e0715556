"""The text operators applied to the stored tables: one function of (spark, folder) for each job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.llm import contamination, line_dedup, near_copies, ngram_scores, pieces, quality, repeated_text, secrets, toxicity, vector_links, warc
from thermolake.config import new_run_dir
from thermolake.sources.tables import read_table


def vocabulary_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by kind, with their places."""
    return secrets.scan_secrets(read_table(spark, data_dir, "documents"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of lines that stand elsewhere."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents")).select("row.doc_id", "text", "n_lines", "n_removed")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings with equal labels."""
    return vector_links.near_vectors(read_table(spark, data_dir, "embeddings"))


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"))


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a word model of the collection."""
    return ngram_scores.score_texts(read_table(spark, data_dir, "documents"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as vocabulary pieces, checked by decoding."""
    return pieces.encode_pieces(read_table(spark, data_dir, "documents"), pieces.load_vocabulary(vocabulary_path()))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxicity of every document."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_severity(docs, toxicity.fit_severity(docs, read_table(spark, data_dir, "labels")))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, read_table(spark, data_dir, "labels")))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark text in every document."""
    return contamination.contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that also stand elsewhere."""
    return repeated_text.repeated_text(read_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives, and what a reader finds there: size, digest, and which page holds the payload."""
    archives = warc.write_archives(read_table(spark, data_dir, "pages"), f"{new_run_dir(spark, 'warc')}/archives")
    return warc.read_archives(archives).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "problem",
    )
