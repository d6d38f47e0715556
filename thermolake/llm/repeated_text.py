"""Exact removal of all strings of 200 bytes that start at more than one place.

Every string of that length holds one smallest hashed run of 32 bytes, its anchor; equal
strings have equal anchors at equal places. So texts are cut into stretches around anchors,
and only stretches with a common anchor can share a string. Their suffixes are sorted by
column-wise construction: starting from the right end, each round puts one more symbol
before every stretch, which updates the order (the Burrows-Wheeler transform of the
collection, a column at a time) and the common prefixes of neighbours. A start whose suffix
agrees with a neighbour over 200 bytes is repeated.

Equal stretches are sorted once, with a count. Shuffled files hold the stretches in order of
their anchors, and a task reads them in sequence, a bounded number of anchors at a time.
An anchor that stands in very many different surroundings, such as a line of a licence, is
divided first, by more and more of the bytes beside it, so that no task holds all of them.

Null texts count as empty. Repeated rows are copies of each other like any others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from thermolake.llm.flat_text import BYTE_VALUES, ordinals, prefix_hashes, rows, span_hashes, text_blocks
from thermolake.llm.groups import sorted_groups, stage

LENGTH = 200
ANCHOR = 32
# Different stretches that one task sorts at once; each takes about 5 kB there.
MAX_GROUP = 8192
# Places of at most 40 bytes each that are sent to all executors; more are joined by a shuffle.
MAX_BROADCAST = 100_000
_STRIDE = 1 << 20


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbours, from running minima to both sides of block borders."""
    blocks = np.full((-(-len(x) // width) * width), np.iinfo(x.dtype).max, x.dtype)
    blocks[: len(x)] = x
    blocks = blocks.reshape(-1, width)
    right = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    left = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    n = len(x) - width + 1
    return np.minimum(left[:n], right[width - 1 : width - 1 + n])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> list[np.ndarray]:
    """For each run of starts with one anchor: text, first start in it, number of starts, bytes before the anchor, hash of the anchor, hash of the stretch."""
    sums, found = prefix_hashes(data, BYTE_VALUES), []
    room = np.maximum(np.diff(offsets) - length + 1, 0)
    valid = np.repeat(offsets[:-1], room) + ordinals(room)
    text = np.repeat(np.arange(len(room)), room)
    for begin in range(0, len(data) - length + 1, _STRIDE):
        a, b = np.searchsorted(valid, [begin, begin + _STRIDE])
        if a == b:
            continue
        end = min(len(data), begin + _STRIDE + length - 1)
        at = np.arange(begin, end - anchor + 1)
        hashes = span_hashes(sums, at, at + anchor)
        # The low bits name the place, so the first of equal anchors counts.
        ranked = (hashes & ~np.uint64((1 << 21) - 1)) | (at - begin).astype(np.uint64)
        least = _sliding_minimum(ranked, length - anchor + 1)[valid[a:b] - begin]
        place = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(text[a:b], prepend=-1) != 0))
        starts, n = valid[a:b][new], np.diff(np.append(new, b - a))
        owner = text[a:b][new]
        found.append([owner, starts - offsets[owner], n, place[new] + begin - starts, hashes[place[new]], span_hashes(sums, starts, starts + n + length - 1)])
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 4 + [np.zeros(0, np.uint64)] * 2


def repeated_starts(symbols: np.ndarray, group: np.ndarray, first: np.ndarray, n_starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which starts of each aligned stretch (row) are repeated in another row of its group.

    `symbols` holds byte + 1, and 0 outside of a stretch; starts of a row begin at column `first`.
    Groups are consecutive rows.
    """
    n, columns = symbols.shape
    out = np.zeros((n, int((first + n_starts).max(initial=0))), bool)
    order, common = np.arange(n), np.zeros(n, np.int32)
    by_column = np.ascontiguousarray(symbols.T).astype(np.int64)
    base = group.astype(np.int64) << 9
    for c in reversed(range(columns)):
        key = (base + by_column[c])[order]
        moved = np.argsort(key, kind="stable")
        key = key[moved]
        same = np.zeros(n, bool)
        same[1:] = (key[1:] == key[:-1]) & (key[1:] & 511 > 0)
        # Neighbours now were apart before; they share what all between them shared.
        spans = np.empty(2 * n, np.int64)
        spans[0], spans[2::2], spans[1::2] = 0, moved[:-1] + 1, moved + 1
        spans = np.minimum(spans, n)
        shared = np.minimum.reduceat(np.append(common, 0), spans)[::2]
        common = np.where(same, shared + 1, 0).astype(np.int32)
        order = order[moved]
        if c < out.shape[1]:
            long = common >= length
            long[:-1] |= long[1:]
            out[order[long], c] = True
    column = np.arange(out.shape[1])
    return out & (column >= first[:, None]) & (column < (first + n_starts)[:, None])


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, begin and end of every run of true values."""
    edges = np.diff(np.pad(flags.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, begin = np.nonzero(edges == 1)
    return row, begin, np.nonzero(edges == -1)[1]


def _document() -> Column:
    return F.xxhash64("doc_id", "text")


def _find_stretches(docs: DataFrame) -> DataFrame:
    """(doc, anchor, body, start, shape) of all stretches; shape packs bytes before the anchor and number of starts."""
    arrow = pa.schema([("doc", pa.int64()), ("anchor", pa.int64()), ("body", pa.int64()), ("start", pa.int64()), ("shape", pa.int32())])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches):
            text, start, n, before, anchor, body = stretches(data, offsets)
            yield rows(arrow, block.column("doc").take(pa.array(text)), anchor.view(np.int64), body.view(np.int64), start, before << 9 | n)

    return docs.select(_document().alias("doc"), "text").mapInArrow(find, "doc long, anchor long, body long, start long, shape int")


def _cut_out(docs: DataFrame, places: DataFrame, few: bool = False) -> DataFrame:
    """(anchor, body, shape, n, bytes) for the places (start, ...) listed with each document; `few` says that they may be broadcast."""
    arrow = pa.schema([("anchor", pa.int64()), ("body", pa.int64()), ("shape", pa.int32()), ("n", pa.int64()), ("bytes", pa.binary())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches):
            raw, out = data.tobytes(), []
            for places, begin in zip(block.column("places").to_pylist(), offsets.tolist()):
                for p in places:
                    at = begin + p["start"]
                    out.append((p["anchor"], p["body"], p["shape"], p["n"], raw[at : at + (p["shape"] & 511) + LENGTH - 1]))
            yield rows(arrow, *zip(*out))

    listed = places.groupBy("doc").agg(F.collect_list(F.struct("anchor", "body", "shape", "n", "start")).alias("places"))
    texts = docs.select(_document().alias("doc"), "text").join(F.broadcast(listed) if few else listed, "doc").dropDuplicates(["doc"])
    return texts.select("text", "places").mapInArrow(cut, "anchor long, body long, shape int, n long, bytes binary")


def _repeated(bodies: DataFrame) -> DataFrame:
    """(anchor, body, low, high): runs of starts that repeat within a `place`, counted from a stretch's first start.

    `skip` is how many starts of the stretch come before those in `bytes`.
    """
    arrow = pa.schema([("anchor", pa.int64()), ("body", pa.int64()), ("low", pa.int32()), ("high", pa.int32())])
    left = LENGTH - ANCHOR

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_groups(batches, "place"):
            # A bounded number of rows at a time, in whole groups.
            cuts = [0]
            while cuts[-1] < len(bounds) - 1:
                cuts.append(max(cuts[-1] + 1, int(np.searchsorted(bounds, bounds[cuts[-1]] + MAX_GROUP, side="right")) - 1))
            for a, b in zip(cuts, cuts[1:]):
                part = table.slice(bounds[a], bounds[b] - bounds[a])
                shape, n = part.column("shape").to_numpy(), part.column("n").to_numpy()
                before, n_starts = (shape >> 9).astype(np.int64), (shape & 511).astype(np.int64)
                texts = part.column("bytes").to_pylist()
                size = np.array([len(t) for t in texts])
                symbols = np.zeros((len(n), 2 * LENGTH), np.int16)
                row = np.repeat(np.arange(len(n)), size)
                symbols[row, np.repeat(left - before, size) + ordinals(size)] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int16) + 1
                group = np.repeat(np.arange(b - a), np.diff(bounds[a : b + 1]))
                first = left - before
                flags = repeated_starts(symbols, group, first, n_starts)
                column = np.arange(flags.shape[1])
                flags |= (n > 1)[:, None] & (column >= first[:, None]) & (column < (first + n_starts)[:, None])
                row, low, high = _runs(flags)
                moved = part.column("skip").to_numpy()[row] - first[row]
                yield rows(arrow, part.column("anchor").take(pa.array(row)), part.column("body").take(pa.array(row)), low + moved, high + moved)

    columns = bodies.select("place", "anchor", "body", "skip", "shape", "n", "bytes")
    return columns.repartition("place").sortWithinPartitions("place").mapInArrow(sort, "anchor long, body long, low int, high int")


def _halved(pieces: DataFrame) -> DataFrame:
    """Each piece as two: strings with their anchor further left, and further right.

    All strings of a half reach equally far at least to both sides of the anchor. What lies
    in that reach becomes part of the `place`, so only pieces that agree there stay together.
    """
    middle = F.expr("(low + high) div 2").cast("int")
    halves = F.explode(F.array(F.struct("low", middle.alias("high")), F.struct((middle + 1).alias("low"), "high")))
    before, starts = F.shiftright("shape", 9), F.col("shape").bitwiseAND(511)
    cut = pieces.withColumn("half", halves).withColumn("before", before)
    cut = cut.withColumn("least", F.greatest("half.low", F.col("before") - starts + 1)).withColumn("most", F.least("half.high", "before")).where("least <= most")
    reach = F.substring("bytes", F.col("before") - F.col("half.low") + 1, F.col("half.low") + LENGTH - F.col("half.high"))
    n_starts, skipped = F.col("most") - F.col("least") + 1, F.col("before") - F.col("most")
    return cut.select(
        F.xxhash64("place", "half.low", "half.high", reach).alias("place"), "anchor", "body", (F.col("skip") + skipped).alias("skip"),
        F.shiftleft("most", 9).bitwiseOR(n_starts).alias("shape"), "n", F.substring("bytes", skipped + 1, n_starts + LENGTH - 1).alias("bytes"), "half.low", "half.high",
    )


def _repeated_in_crowds(bodies: DataFrame, max_group: int) -> DataFrame:
    """The same as `_repeated` for anchors with more than `max_group` different stretches.

    Pieces are halved until a place holds few of them or only equal ones, which is so at the
    latest when a place stands for one string: after 8 rounds.
    """
    found, crowded = [], bodies.withColumn("low", F.lit(0)).withColumn("high", F.lit(LENGTH - ANCHOR))
    while True:
        pieces = stage(_halved(crowded), "pieces")
        content = F.xxhash64("shape", "bytes")
        places = pieces.groupBy("place").agg(F.count("*").alias("size"), F.sum("n").alias("copies"), (F.min(content) == F.max(content)).alias("alike"))
        # Stored first, so that the join can split a place that many pieces share.
        pieces = pieces.join(stage(places.where("copies > 1"), "places"), "place")
        found.append(pieces.where("alike").select("anchor", "body", F.col("skip").alias("low"), (F.col("skip") + F.col("shape").bitwiseAND(511)).alias("high")))
        found.append(_repeated(pieces.where((~F.col("alike")) & (F.col("size") <= max_group))))
        crowded = pieces.where((~F.col("alike")) & (F.col("size") > max_group)).drop("size", "copies", "alike")
        if crowded.isEmpty():
            return reduce(DataFrame.union, found)


def repeated_text(docs: DataFrame, max_group: int = MAX_GROUP) -> DataFrame:
    """One row per document: its bytes, bytes and spans removed, and the SHA-256 of what remains.

    `max_group` bounds how many different stretches around one anchor a task sorts; results do not depend on it.
    """
    found = _find_stretches(docs)
    again = stage(found.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1"), "anchors")
    # Stored first, so that the join can split an anchor that a large part of the rows have.
    shared = stage(found.join(again.select("anchor"), "anchor"), "stretches")

    def different(some: DataFrame) -> DataFrame:
        return some.groupBy("anchor", "body").agg(F.count("*").alias("n"), F.min(F.struct("doc", "start", "shape")).alias("at")).select("anchor", "body", "n", "at.*")

    def bodies(places: DataFrame, few: bool = False) -> DataFrame:
        return _cut_out(docs, places, few).withColumn("place", F.col("anchor")).withColumn("skip", F.lit(0))

    # Stored, so that Spark knows how small these tables are and need not shuffle what they join.
    frequent = stage(again.where(F.col("times") > max_group).select("anchor"), "frequent")
    held = shared.join(frequent, "anchor").select("anchor", "body").distinct()
    crowded = stage(held.groupBy("anchor").count().where(F.col("count") > max_group).select("anchor"), "crowded")
    if crowded.isEmpty():
        repeated = _repeated(bodies(different(shared)))
    else:
        in_crowds = stage(different(shared.join(crowded, "anchor")), "in_crowds")
        repeated = _repeated(bodies(different(shared.join(crowded, "anchor", "left_anti")))).union(_repeated_in_crowds(bodies(in_crowds, in_crowds.count() <= MAX_BROADCAST), max_group))
    spans = shared.join(repeated, ["anchor", "body"]).select("doc", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + (LENGTH - 1)).alias("high"))
    spans = spans.groupBy("doc").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    schema = StructType([docs.schema["doc_id"], *[StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")], StructField("kept_sha256", StringType())])
    arrow = to_arrow_schema(schema)

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches):
            raw, out = data.tobytes(), []
            for spans_, a, b in zip(block.column("spans").to_pylist(), offsets.tolist(), offsets[1:].tolist()):
                kept, at, removed, n = hashlib.sha256(), 0, 0, 0
                for low, high in sorted((s["low"], s["high"]) for s in spans_ or ()):
                    if low > at or not n:
                        kept.update(raw[a + at : a + low])
                        n += 1
                        at = low
                    removed += max(0, high - at)
                    at = max(at, high)
                kept.update(raw[a + at : b])
                out.append((b - a, removed, n, kept.hexdigest()))
            yield rows(arrow, block.column("doc_id"), *zip(*out))

    texts = docs.select("doc_id", "text", _document().alias("doc")).join(spans, "doc", "left")
    return texts.select("doc_id", "text", "spans").mapInArrow(remove, schema)
