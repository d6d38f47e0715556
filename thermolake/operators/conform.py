"""Conforming a raw input to the canonical reading columns.

All steps are narrow projections: they fuse into the scan's codegen stage and
never shuffle. Absent columns are tolerated, so exports with fewer or other
columns conform to the same shape.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.config import CANONICAL_COLUMNS, RAW_TO_CANONICAL

ORDER_COLUMNS = ("source_file", "line_no")


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = RAW_TO_CANONICAL) -> DataFrame:
    """Rename raw columns to canonical names; mapped names the input lacks are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns and new not in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_source_id(df: DataFrame, column: str = "id") -> DataFrame:
    """Drop the exporter's record id when present; the table makes its own key."""
    return df.drop(column) if column in df.columns else df


def add_missing_columns(df: DataFrame, names: Iterable[str] = CANONICAL_COLUMNS) -> DataFrame:
    """Add every listed column the input lacks as an all-NULL text column."""
    missing = {n: F.lit(None).cast("string") for n in names if n not in df.columns}
    return df.withColumns(missing) if missing else df


def project_canonical(
    df: DataFrame,
    keep: Iterable[str] = ORDER_COLUMNS,
    mapping: Mapping[str, str] = RAW_TO_CANONICAL,
) -> DataFrame:
    """Conform to the order columns plus the four canonical text columns, in order.

    The raw device and location columns are renamed, the record id and any
    other column are dropped, and absent canonical columns become NULL text.
    Values stay unparsed.
    """
    out = add_missing_columns(drop_source_id(rename_columns(df, mapping)))
    keep = [c for c in keep if c in out.columns]
    return out.select(*keep, *[F.col(c).cast("string").alias(c) for c in CANONICAL_COLUMNS])
