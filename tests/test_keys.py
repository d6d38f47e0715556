"""Ordered numbering against plain enumeration, with many buckets per group."""

import random

from pyspark.sql import functions as F

from thermolake.operators.keys import number_blocks, number_in_order


def test_numbering_spans_buckets_and_groups(spark):
    rng = random.Random(3)
    rows = [(f"f{f:02d}", line) for f in range(7) for line in rng.sample(range(1, 500), rng.randint(0, 40))]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint").repartition(5)
    order = [F.col("source_file"), F.col("line_no")]
    got = number_in_order(df, order, [F.col("source_file"), F.floor(F.col("line_no") / 7)], start=11)
    expected = {r: i + 11 for i, r in enumerate(sorted(rows))}
    assert {(r.source_file, r.line_no): r.id for r in got.collect()} == expected

    per_file = number_in_order(
        df, order, [F.col("source_file"), F.floor(F.col("line_no") / 5)], name="n", restart_by=[F.col("source_file")]
    )
    expected_per_file = {}
    for f in sorted({r[0] for r in rows}):
        for i, line in enumerate(sorted(x[1] for x in rows if x[0] == f)):
            expected_per_file[(f, line)] = i + 1
    assert {(r.source_file, r.line_no): r.n for r in per_file.collect()} == expected_per_file


def test_blocks_of_lines_are_numbered_in_order(spark):
    rows = spark.range(500).select(
        F.when(F.col("id") % 7 > 0, F.format_string("f%02d", F.col("id") % 7)).alias("source_file"), F.col("id").alias("line_no")
    )
    numbered, n = number_blocks(rows.repartition(5), ["source_file", "line_no"], start=11, block_lines=100)
    got = sorted(numbered.collect(), key=lambda r: r.id)
    assert n == 500 and [r.id for r in got] == list(range(11, 511))
    assert [(r.source_file or "", r.line_no) for r in got] == sorted((r.source_file or "", r.line_no) for r in got)
    assert number_blocks(rows.limit(0), ["source_file", "line_no"])[1] == 0
