"""Dense 1..N numbering of rows in a total order, without a one-task window.

A plain ``row_number()`` over an unpartitioned window moves every row into a
single task. Instead rows are grouped into ordered buckets (a prefix of the
order, e.g. the file and a block of line numbers), each bucket is numbered by a
window partitioned by the bucket, and a running sum over the small table of
bucket sizes gives each bucket its offset. The numbering depends only on the
order, never on partitioning or on which task handled a row.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermolake.config import new_run_dir


def number_in_order(
    df: DataFrame,
    order: Sequence[Column],
    buckets: Sequence[Column],
    name: str = "id",
    start: int = 1,
    restart_by: Sequence[Column] = (),
) -> DataFrame:
    """Add column `name` = start + rank of the row in `order` (ties must not occur).

    With `restart_by` (a prefix of the buckets), numbering restarts at `start`
    for every value of it, e.g. line numbers per file.

    `buckets` must be a prefix-compatible coarsening of `order`: if row a comes
    before row b, a's bucket tuple is not after b's. Bucket sizes should be
    bounded (for example ``floor(line_no / 65536)`` within a file), since one
    bucket is numbered inside one task.
    """
    bucket_names = [f"_bk{i}" for i in range(len(buckets))]
    b = df.withColumns({n: c for n, c in zip(bucket_names, buckets)})
    within = Window.partitionBy(*bucket_names).orderBy(*order)
    numbered = b.withColumn("_rn", F.row_number().over(within))
    sizes = b.groupBy(*bucket_names).agg(F.count(F.lit(1)).alias("_n"))
    restart_names = bucket_names[: len(restart_by)]
    # Level 1: offsets of buckets inside their leading group (e.g. blocks of a
    # file), or inside the restart group.
    group = restart_names or bucket_names[:1]
    rest = [n for n in bucket_names if n not in group]
    if rest:
        inner = (
            Window.partitionBy(*group)
            .orderBy(*[F.col(n).asc_nulls_first() for n in rest])
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sizes = sizes.withColumn("_in", F.coalesce(F.sum("_n").over(inner), F.lit(0)))
    else:
        sizes = sizes.withColumn("_in", F.lit(0).cast("long"))
    if restart_names:
        offsets = sizes.select(*bucket_names, F.col("_in").alias("_offset"))
    else:
        # Level 2: a running sum over one row per leading group only (e.g. one
        # row per file), so the single ordered window stays small.
        totals = sizes.groupBy(*group).agg(F.sum("_n").alias("_tot"))
        outer = Window.orderBy(*[F.col(n).asc_nulls_first() for n in group]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        totals = totals.select(
            *[F.col(n).alias(f"{n}_g") for n in group], F.coalesce(F.sum("_tot").over(outer), F.lit(0)).alias("_out")
        )
        joined = sizes.join(totals, [F.col(n).eqNullSafe(F.col(f"{n}_g")) for n in group])
        offsets = joined.select(*bucket_names, (F.col("_in") + F.col("_out")).alias("_offset"))
    cond = [numbered[n].eqNullSafe(offsets[n]) for n in bucket_names]
    out = numbered.join(offsets, cond, "inner").select(
        numbered["*"], (offsets["_offset"] + numbered["_rn"] + F.lit(start - 1)).cast("long").alias(name)
    )
    return out.drop(*bucket_names, "_rn")


def number_sorted(df: DataFrame, order: Sequence[str], name: str = "id", start: int = 1) -> DataFrame:
    """Add column `name` = start + rank of the row in `order`, for tables of any size.

    Rows are dealt to tasks by ranges of the order, sorted there and stored with
    their place in the task. Only the tasks' row counts, one row each, are then
    summed up to give every range its offset; the rows are not shuffled again.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'numbered')}/rows"
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The generated id counts up from 0 within a task, in its lower 33 bits.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    dealt.withColumns({"_range": F.spark_partition_id(), "_place": place}).write.parquet(path)
    stored = spark.read.parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = stored.join(F.broadcast(offsets), "_range")
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_place") + start).cast("long").alias(name))


def _block(line: str, block_lines: int) -> Column:
    return F.floor(F.col(line) / block_lines).alias("_block")


def count_blocks(df: DataFrame, order: Sequence[str], *others: Column, block_lines: int = 1 << 16) -> pa.Table:
    """The rows in every block of lines of a file, in `order`, for :func:`number_blocks`, and any `others` that are to be aggregated."""
    *files, line = order
    sizes = df.groupBy(*files, _block(line, block_lines)).agg(F.count(F.lit(1)).alias("_n"), *others)
    return sizes.toArrow().sort_by([(c, "ascending") for c in (*files, "_block")], null_placement="at_start")


def number_blocks(
    df: DataFrame, order: Sequence[str], name: str = "id", start: int = 1, block_lines: int = 1 << 16, blocks: pa.Table | None = None
) -> tuple[DataFrame, int]:
    """Add column `name` = start + rank of the row in `order`, which ends in a line number; also returns the number of rows.

    For the rows of a few files: every block of lines of a file is numbered on its own, and one count per
    block passes through the driver, unless these `blocks` are given. Nothing is stored, unlike in :func:`number_sorted`.
    """
    *files, line = order
    if blocks is None:
        blocks = count_blocks(df, order, block_lines=block_lines)
    # The start is data as well: a number in the plan would have every call's code compiled anew.
    before = pc.add(pc.subtract(pc.cumulative_sum(blocks["_n"]), blocks["_n"]), start - 1)
    offsets = df.sparkSession.createDataFrame(blocks.select([*files, "_block"]).append_column("_offset", before))
    place = F.row_number().over(Window.partitionBy(*files, "_block").orderBy(line))
    placed = df.select("*", _block(line, block_lines)).withColumn("_place", place).alias("p")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"o.{c}")) for c in (*files, "_block")]
    numbered = placed.join(F.broadcast(offsets.alias("o")), same)
    return numbered.select(*[f"p.{c}" for c in df.columns], (F.col("_offset") + F.col("_place")).cast("long").alias(name)), pc.sum(blocks["_n"]).as_py() or 0


def rank_by(
    df: DataFrame,
    order: Sequence[Column],
    bucket: Column,
    name: str = "position",
) -> DataFrame:
    """Positions 1..N in `order`, bucketed by one coarse sort key (see number_in_order)."""
    return number_in_order(df, order, [bucket], name=name)
