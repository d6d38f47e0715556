"""Near-duplicate embeddings through an inverted multi-index.

Vectors are scaled to length one and cut into halves; each half has a codebook of its own,
and the two codes of a vector name its cell in the product grid. For every code of a half,
geometry gives the least distance at which a vector can have that code. A vector visits the
cells in the order of their summed least distances and stops at a limit, chosen so that of
partners right at the threshold, in any direction from sampled vectors, the share `recall`
lies in a visited cell. Of two vectors only the one with the lower cell looks for the other,
so a pair meets once, and counts for both or for neither. Links are then verified in double
precision. With a recall of 1 the limit is the distance at the threshold itself: no link can
be missed, but in many dimensions nearly all cells are visited.

Only vectors with equal, non-null labels are compared. Vectors that are null, empty, zero or
hold null or non-finite components link with nothing. Equal vectors are handled as one with
a count. Rows with repeated ids keep one result each. The codebooks are fitted on at most
`SAMPLE` vectors; all vectors are indexed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.llm.flat_text import ordinals, rows
from thermolake.llm.groups import components, sorted_groups, stage

MAX_CODES = 256
CELL = 200  # vectors per cell to aim at
RECALL = 0.999
SAMPLE = 10_000
PART = 1024


def unit_vectors(flat: np.ndarray, n: int) -> np.ndarray:
    """`n` vectors of equal size, in double precision, scaled to length one."""
    x = flat.astype(np.float64).reshape(n, -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_codebook(x: np.ndarray, k: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Centres of `k` groups of the rows of x (Lloyd's rounds from random rows)."""
    distinct = np.unique(x, axis=0)
    centres = distinct[np.random.default_rng(seed).permutation(len(distinct))[:k]]
    for _ in range(rounds):
        code = np.argmin((centres**2).sum(1) - 2 * x @ centres.T, 1)
        count = np.bincount(code, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, code, x)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def least_distances(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code of each row, and for each code a bound below the squared distance to any vector that has it.

    A vector with code c is nearer to centre c than to the row's own, so it lies beyond the
    plane between both centres.
    """
    d = np.maximum((x**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * x @ centres.T, 0)
    code = d.argmin(1)
    apart = np.sqrt(np.maximum(((centres[:, None] - centres) ** 2).sum(2), 1e-300))[code]
    beyond = np.maximum(d - d.min(1)[:, None], 0) / (2 * apart)
    beyond[np.arange(len(x)), code] = 0
    return code, beyond**2


def visited_cells(first: np.ndarray, second: np.ndarray, limit: float) -> np.ndarray:
    """Cells (pairs of codes) whose summed distances stay within the limit.

    Both halves are walked in ascending order: for each code of the first, as far along the second as the rest allows.
    """
    one, two = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    reach = np.searchsorted(second[two], limit - first[one], side="right")
    return np.stack([np.repeat(one, reach), two[ordinals(reach)]], 1)


def traversal_limit(x: np.ndarray, books: list[np.ndarray], threshold: float, recall: float = RECALL, seed: int = 11) -> float:
    """Summed least distance within which the share `recall` of partners at the threshold is found."""
    if recall >= 1:
        # The squared distance of unit vectors at the threshold, and room for rounding.
        return 2 - 2 * threshold + 1e-9
    aside = np.random.default_rng(seed).normal(size=x.shape)
    aside -= (aside * x).sum(1, keepdims=True) * x
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partner = threshold * x + np.sqrt(1 - threshold**2) * aside
    half, total = books[0].shape[1], np.zeros(len(x))
    for book, own, other in ((books[0], x[:, :half], partner[:, :half]), (books[1], x[:, half:], partner[:, half:])):
        code, _ = least_distances(other, book)
        total += least_distances(own, book)[1][np.arange(len(x)), code]
    return float(np.quantile(total, recall))


def _spanning(linked: np.ndarray) -> np.ndarray:
    """Links (row, column index) that connect what a matrix of links connects, at most one per row and column."""
    n, m = linked.shape
    rows_, cols = np.nonzero(linked)
    label = np.arange(n + m)
    while True:
        before = label.copy()
        np.minimum.at(label, rows_, label[n + cols])
        np.minimum.at(label, n + cols, label[rows_])
        label = label[label]
        if (label == before).all():
            return np.stack([np.arange(n + m), label], 1)[label != np.arange(n + m)]


def _place(vectors: DataFrame, books: list[np.ndarray], limit: float) -> DataFrame:
    """(cell, home, from, id): each vector in its own cell (home), and as a guest there and in later cells that may hold links."""
    arrow = pa.schema([("label", pa.int64()), ("cell", pa.int32()), ("home", pa.bool_()), ("from", pa.int32()), ("id", pa.int64())])
    half, k = books[0].shape[1], max(len(b) for b in books)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = unit_vectors(batch.column("vec").flatten().to_numpy(), batch.num_rows)
            (c1, d1), (c2, d2) = least_distances(x[:, :half], books[0]), least_distances(x[:, half:], books[1])
            own = c1 * k + c2
            cells = [visited_cells(a, b, limit) @ [k, 1] for a, b in zip(d1, d2)]
            cells = [c[c >= o] for c, o in zip(cells, own)]
            at = np.concatenate([np.arange(len(x)), np.repeat(np.arange(len(x)), [len(c) for c in cells])])
            cell = np.concatenate([own, *cells])
            yield rows(arrow, batch.column("label").take(pa.array(at)), cell, np.arange(len(at)) < len(x), own[at], batch.column("id").take(pa.array(at)))

    return vectors.mapInArrow(place, "label long, cell int, home boolean, from int, id long")


def near_vectors(embeddings: DataFrame, threshold: float = 0.93, recall: float = RECALL) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and whether it stands for its component."""
    vec = F.transform(F.col("embedding"), lambda v: v.cast("double"))
    usable = (F.size(vec) > 0) & F.forall(vec, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(vec, lambda v: v != 0)
    source = embeddings.select("vec_id", F.col("label").cast("long").alias("label"), F.when(F.col("label").isNotNull() & usable, F.col("embedding")).alias("vec"))
    good = source.where("vec IS NOT NULL AND vec_id IS NOT NULL")
    distinct = stage(good.groupBy("label", "vec").agg(F.min("vec_id").cast("long").alias("id"), F.count("*").alias("n")), "vectors")
    # Vectors of different sizes have no cosine; each size is searched by itself.
    found = None
    for (size,) in distinct.select(F.size("vec")).distinct().orderBy(F.size("vec")).collect():
        part = _search(distinct.where(F.size("vec") == size), size, threshold, recall)
        found = part if found is None else tuple(a.union(b) for a, b in zip(found, part))
    if found is None:
        return source.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    counts, links = found
    own = distinct.join(counts.groupBy("id").agg(F.sum("linked").alias("linked")), "id", "left").join(components(links), "id", "left")
    own = own.select(F.col("label").alias("l"), F.col("vec").alias("v"), (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return (
        source.join(own, (source["label"] == own["l"]) & (source["vec"] == own["v"]) & source["vec_id"].isNotNull(), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", F.col("vec_id").cast("long")).alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _search(vectors: DataFrame, size: int, threshold: float, recall: float) -> tuple[DataFrame, DataFrame]:
    """Numbers of linked vectors by id, and links that connect all linked vectors."""
    sample = vectors.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vec").toPandas()["vec"]
    x = unit_vectors(np.concatenate([np.asarray(v) for v in sample]), len(sample))
    # The grid suits the largest label, since labels are searched apart.
    largest = vectors.groupBy("label").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    codes = int(min(MAX_CODES, max(2, np.sqrt(largest / CELL))))
    books = [fit_codebook(x[:, : size // 2], codes), fit_codebook(x[:, size // 2 :], codes)]
    placed = stage(_place(vectors, books, traversal_limit(x, books, threshold, recall)), "cells")
    # Cells are compared in blocks of at most about PART by PART vectors.
    cells = placed.groupBy("label", "cell").agg(F.count_if("home").alias("homes"), F.count_if(~F.col("home")).alias("guests")).where("homes > 0 AND guests > 0")
    h, g = (F.ceil(F.col(c) / PART) for c in ("homes", "guests"))
    own = F.pmod(F.xxhash64("id"), F.when(F.col("home"), h).otherwise(g))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("home"), g).otherwise(h) - 1))
    dealt = placed.join(cells, ["label", "cell"]).select("id", "home", (F.col("from") == F.col("cell")).alias("inside"), "label", "cell", own.alias("own"), other.alias("other"))
    block = F.xxhash64("label", "cell", F.when(F.col("home"), F.col("own")).otherwise(F.col("other")), F.when(F.col("home"), F.col("other")).otherwise(F.col("own")))
    met = dealt.select("id", "home", "inside", block.alias("block")).join(vectors.select("id", "vec", "n"), "id").repartition("block").sortWithinPartitions("block")
    arrow = pa.schema([("id", pa.int64()), ("linked", pa.int64()), ("to", pa.int64())])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_groups(batches, "block"):
            ids, n, home, inside = (table.column(c).to_numpy() for c in ("id", "n", "home", "inside"))
            x = unit_vectors(table.column("vec").combine_chunks().flatten().to_numpy(), len(ids))
            out = []
            for a, b in zip(bounds, bounds[1:]):
                at = np.arange(a, b)
                homes, guests = at[home[a:b]], at[~home[a:b]]
                linked = (x[guests] @ x[homes].T >= threshold) & (ids[guests][:, None] != ids[homes])
                some, them = linked.any(1), linked.any(0)
                guests, homes, linked = guests[some], homes[them], linked[some][:, them]
                both = np.concatenate([guests, homes])
                links = both[_spanning(linked)]
                out.append(np.stack([ids[guests], linked @ n[homes], ids[guests]], 1))
                # Guests from other cells are met here only, so they count for their hosts too.
                out.append(np.stack([ids[homes], (linked & ~inside[guests][:, None]).T @ n[guests], ids[homes]], 1))
                out.append(np.stack([ids[links[:, 0]], np.zeros(len(links), np.int64), ids[links[:, 1]]], 1))
            out = np.concatenate(out)
            yield rows(arrow, out[:, 0], out[:, 1], out[:, 2])

    found = stage(met.mapInArrow(compare, "id long, linked long, to long"), "found")
    return found.where("linked > 0").select("id", "linked"), found.where("id <> to").select(F.col("id").alias("a"), F.col("to").alias("b"))
