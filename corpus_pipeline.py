"""From raw documents to training input, in stages that each write their result.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. All but the last return
the columns of the documents; `run` writes each result to the shared folder as Parquet and
hands the stored rows to the next stage, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.llm import contamination, line_dedup, near_copies, pieces, quality
from thermolake.llm.groups import stage
from thermolake.llm.queries import vocabulary_path
from thermolake.sources.tables import read_table


def _with_text(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The original columns, in order, from `row` and a changed `text`; n_chars follows the text."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return changed.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the limit."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_table(spark, data_dir, "labels")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of three or more lines that already stand elsewhere."""
    return _with_text(line_dedup.remove_repeated_lines(docs), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    return near_copies.keep_one_of_each(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut all text shared with the benchmark."""
    found = contamination.find_benchmark_text(docs, read_table(spark, data_dir, "benchmark"), cut=True)
    return _with_text(found, docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the remaining texts."""
    return pieces.encode_pieces(docs, pieces.load_vocabulary(vocabulary_path()))


STAGES = [
    ("quality", keep_good_quality),
    ("repeated_lines", remove_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_text", remove_benchmark_text),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name)
    return docs
