"""Rows gathered by key inside tasks, and connected groups of linked ids."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.config import new_run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and read it back: later steps start from files that every executor reaches."""
    path = os.path.join(new_run_dir(df.sparkSession, name), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that tasks read or write by themselves, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 0) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, with the index where each group begins (and the end), from batches sorted by `key`.

    A table holds a batch's groups, or more until it has `min_rows`.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < min_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1])
        if len(cuts):
            whole, rest = [*held[:-1], batch.slice(0, cuts[-1] + 1)], batch.slice(cuts[-1] + 1)
            yield _with_bounds(whole, key)
            held = [rest]
    if held:
        yield _with_bounds(held, key)


def _with_bounds(parts: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(parts).combine_chunks()
    keys = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def components(links: DataFrame) -> DataFrame:
    """(id, component): for every id in links (a, b), the smallest id it is connected to.

    Each round links all neighbours of an id to the smallest of them, first the larger ones
    and then the smaller ones, until only stars around the smallest ids are left. The
    number of rounds grows with the logarithm of the longest chain.
    """
    links = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        centre = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("c"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(centre, F.col("a") == F.col("c")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("c"), "m")
        small = large.join(low, F.col("a") == F.col("c")).select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        links = stage(small.select("x.*").where("a <> b").distinct(), "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            # Every id now has one link, to its smallest.
            return links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).union(links.select("b", "b").distinct())
        before = now
