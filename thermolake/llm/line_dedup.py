"""Removal of passages of three or more lines that already stand elsewhere.

Every run of three consecutive lines is hashed; runs found more than once, in the same
document or in another, keep their first place (smallest doc_id, then position), and all
lines covered by a later occurrence go. The first occurrence of a line is never removed,
so no line disappears from the collection.

Lines are compared without outer white space; blank lines count for nothing, and go only
when they stand within a removed passage. Texts of fewer than three lines, null and empty
texts stay as they are. Rows with equal id and text share one result, so repeated rows are
all kept alike. Ids may be null. Other columns pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.llm.groups import stage

WHITE_SPACE = " \t\r\v\f"


def _once(value: Column) -> Column:
    """An array to explode as a column of its own, so that lambdas below read it instead of computing it again."""
    return F.explode(F.array(value))


def _windows(lines: Column, size: int) -> Column:
    """Array of (first line, last line, two hashes) for each run of `size` of the given lines."""

    def window(x: Column, i: Column) -> Column:
        held = [x["line"], *[F.get(lines, i + k)["line"] for k in range(1, size)]]
        last = F.get(lines, i + size - 1)["at"]
        return F.struct(x["at"].alias("first"), last.alias("last"), F.xxhash64(*held).alias("h1"), F.xxhash64(F.lit(1), *held).alias("h2"))

    return F.transform(F.slice(lines, 1, F.greatest(F.size(lines) - (size - 1), F.lit(0))), window)


def repeated_lines(docs: DataFrame, size: int = 3) -> DataFrame:
    """(id, text_hash, lines): for each document with repeated passages, the numbers of the lines to remove."""
    # Hashes stand for the lines, so windows stay small.
    numbered = F.transform(F.split("text", "\n", -1), lambda line, i: F.struct(i.alias("at"), F.btrim(line, F.lit(WHITE_SPACE)).alias("line")))
    filled = F.transform(F.filter(numbered, lambda x: x["line"] != ""), lambda x: F.struct(x["at"].alias("at"), F.struct(F.xxhash64(x["line"]), F.xxhash64(F.lit(1), x["line"])).alias("line")))
    lines = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), _once(filled).alias("filled"))
    found = lines.select("id", "text_hash", F.inline(_windows(F.col("filled"), size)))
    place = F.struct("id", "text_hash", "first")
    # Repeated rows are one place, so they don't make their own lines repeated.
    repeated = found.groupBy("h1", "h2").agg(F.min(place).alias("kept"), F.max(place).alias("other")).where("kept <> other").drop("other")
    # Stored first, so that the join can split a passage that a large part of the documents have.
    repeated = stage(repeated, "passages")
    later = found.join(repeated, ["h1", "h2"]).where(~place.eqNullSafe(F.col("kept")))
    covered = later.select("id", "text_hash", F.explode(F.sequence("first", "last")).alias("line"))
    return covered.groupBy("id", "text_hash").agg(F.collect_set("line").alias("lines"))


def remove_repeated_lines(docs: DataFrame, size: int = 3) -> DataFrame:
    """One row per document: `row` with all its columns but the text, the remaining `text`, and lines before and removed."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    whole = docs.select(F.struct(*others).alias("row"), "text", F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    gone = repeated_lines(docs, size)
    joined = whole.join(gone, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")), "left").select("row", "text", _once(F.split("text", "\n", -1)).alias("all"), F.col("lines").alias("gone"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("all") - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("all", i)), "\n"))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size("all")).cast("long")
    return joined.select("row", text.alias("text"), n_lines.alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))
