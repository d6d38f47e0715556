"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out_fold(folds: int, fold: int = 0) -> Column:
    """Whether a row is kept from training: the CRC-32 of its id as text, modulo `folds`, is `fold`.

    A row without an id counts as one with an empty id.
    """
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == fold


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label): of several labels for one id the smallest counts; null labels count as none."""
    return labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(F.col(label).cast("int")).alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, classes: tuple[int, ...] = ()) -> DataFrame:
    """(doc_id, text, label) of at most `max_rows` labelled documents, the first by a hash of the id.

    With `classes`, up to `max_rows` of each class. Only the ids are sorted and broadcast,
    so the bound holds whatever the size of the tables.
    """
    known = known_labels(labels, label)
    order = F.xxhash64("doc_id"), F.col("doc_id")
    parts = [known.where(F.col("label") == c) for c in classes] or [known]
    chosen = parts[0].orderBy(*order).limit(max_rows)
    for part in parts[1:]:
        chosen = chosen.union(part.orderBy(*order).limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
