"""Near-duplicate documents: DartMinHash signatures, a banded join, an exact check.

Documents with equal weighted shingles are one text from the start. Signatures are cut into
bands; texts that agree in a whole band meet in a bucket. Within a bucket texts are compared
exactly, by their shingles: every text is held against those not yet reached from it, so
near copies form one class without listing all pairs, and no link is left out.

A bucket of more than `CHUNK` texts is first split; every part also gets the same few dozen
members of the bucket, which connect the parts. Where more than one class is left in such a
bucket, its texts are compared across classes once more, by their rarest shingles: two near
copies must share one of those, while pages that only have a template in common do not.

Texts without words (null, empty) are no copies of anything. Rows without an id join the
class of their text but never name it. Repeated rows get the same class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermolake.llm.dart_signatures import dart_signatures, shingle_units
from thermolake.llm.flat_text import mix, rows, text_blocks
from thermolake.llm.groups import components, sorted_groups, stage

BANDS, BAND_ROWS = 24, 6
CHUNK, SHARED = 512, 32
SIMILARITY = 0.8


def _text_keys(units: np.ndarray, begin: np.ndarray) -> pa.Array:
    """Equal keys for equal shingle counts; null without words."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(units), dtype=np.uint64)])[begin]
    return pa.array(mix(np.diff(sums) + np.diff(begin).astype(np.uint64)).view(np.int64), mask=np.diff(begin) == 0)


def _signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, version, text_key, signature) of every document; the version is a hash of the text as it stands."""
    arrow = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("text_key", pa.int64()), ("signature", pa.binary())])

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches):
            units, begin = shingle_units(data, offsets)
            yield rows(arrow, block.column("doc_id"), block.column("version"), _text_keys(units, begin), [s.tobytes() for s in dart_signatures(units, begin, BANDS * BAND_ROWS)])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version")).mapInArrow(sign, "doc_id long, version long, text_key long, signature binary")


def _shingles(docs: DataFrame) -> DataFrame:
    """(id, units) by text key, with all shingle units of each text as 32-bit hashes."""
    arrow = pa.schema([("id", pa.int64()), ("units", pa.list_(pa.int32()))])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_blocks(batches):
            units, begin = shingle_units(data, offsets)
            short = (units >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield rows(arrow, _text_keys(units, begin), pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(short)))

    return docs.select("text").mapInArrow(cut, "id long, units array<int>").where("id IS NOT NULL")


def _bands(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(band, id) of all texts, and (band, n) of the bands that several texts have; of bands with the same texts, one."""
    width = 4 * BAND_ROWS
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.substring("signature", b * width + 1, F.lit(width))))
    members = signatures.select(F.explode(keys).alias("band"), "id")
    same = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"set{k}") for k in range(2)]
    met = members.groupBy("band").agg(F.count("*").alias("n"), *same).where("n > 1")
    # Stored first, so that the join can split a band that a large part of the texts have.
    return members, stage(met.groupBy("n", "set0", "set1").agg(F.min("band").alias("band")).select("band", "n"), "bands")


def _parts(members: DataFrame, met: DataFrame) -> DataFrame:
    """(part, id) of texts that share a band with others."""
    parts = F.ceil(F.col("n") / CHUNK)
    own = F.pmod(F.xxhash64("id", "band"), parts)
    shared = (parts > 1) & (F.pmod(F.xxhash64("band", "id", F.lit(1)), F.col("n")) < SHARED)
    placed = members.join(met, "band").select("id", F.explode(F.when(shared, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(own))).alias("k"), "band")
    return placed.select("id", F.xxhash64("band", "k").alias("part"))


def near_links(units: np.ndarray, begin: np.ndarray, similarity: float, marks: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all texts of a group that are near copies of each other, directly or through others.

    Text k has the units from begin[k] to begin[k + 1], numbers below the length of `marks`,
    which is all zeros before and after.
    """
    size, links, reached = np.diff(begin), [], []
    left, rest = np.arange(len(size)), units[begin[0] : begin[-1]]
    while len(left):
        if not reached:
            reached, rest, left = [int(left[0])], rest[size[left[0]] :], left[1:]
            continue
        at = reached.pop()
        own = units[begin[at] : begin[at + 1]]
        marks[own] = 1
        shared = np.add.reduceat(marks[rest], np.cumsum(size[left]) - size[left], dtype=np.int64)
        marks[own] = 0
        near = shared >= similarity * (size[at] + size[left] - shared)
        if near.any():
            links += [(at, int(k)) for k in left[near]]
            reached += left[near].tolist()
            rest, left = rest[np.repeat(~near, size[left])], left[~near]
    return links


def _links(parts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) within each part, from rows (part, id, units)."""
    arrow = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_groups(batches, "part"):
            ids, lists = table.column("id").to_numpy(), table.column("units").combine_chunks()
            begin = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            known, units = np.unique(lists.flatten().to_numpy(), return_inverse=True)
            marks, links = np.zeros(len(known), np.uint8), []
            for a, b in zip(bounds, bounds[1:]):
                links += [(a + x, a + y) for x, y in near_links(units, begin[a : b + 1], similarity, marks)]
            pairs = np.unique(np.sort(ids[np.array(links, np.int64).reshape(-1, 2)], 1), axis=0)
            yield rows(arrow, pairs[:, 0], pairs[:, 1])

    return parts.repartition("part").sortWithinPartitions("part", "id").mapInArrow(compare, "a long, b long").distinct()


def links_across(texts: DataFrame, similarity: float) -> DataFrame:
    """All links (a, b) between near copies of different classes, from rows (id, class, units).

    With the shingles of each text ordered from rare to frequent, the first one that two
    near copies share stands so early in both that enough others can follow. In the
    smaller text that is earlier still, before any shingle of a mere template.
    """
    each = texts.select("id", "class", F.size("units").alias("size"), F.explode("units").alias("unit"))
    counts = each.groupBy("unit").agg(F.count("*").alias("n"))
    ranked = each.join(counts, "unit").withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy("n", "unit")))
    early = ranked.where((F.col("n") > 1) & (F.col("size") - F.col("place") + 1 >= similarity * F.col("size") - 1e-6))
    early = stage(early.select("unit", "id", "class", "size", "place"), "rare")
    # Members of a shingle's most frequent class meet only those of other classes.
    usual = early.groupBy("unit").agg(F.mode("class").alias("usual"), F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    early = early.join(usual.select("unit", "usual"), "unit").withColumn("usual", F.col("class") == F.col("usual"))
    least = similarity / (1 + similarity)
    x, y = early.where(F.col("size") - F.col("place") + 1 >= 2 * least * F.col("size") - 1e-6).alias("x"), early.alias("y")
    fits = F.expr("x.unit = y.unit AND x.class <> y.class AND (x.size < y.size OR x.size = y.size AND x.id < y.id)")
    fits &= F.expr("least(x.size - x.place, y.size - y.place) + 1") >= least * F.expr("x.size + y.size") - 1e-6
    pairs = x.where("NOT usual").join(y, fits).union(x.where("usual").join(y.where("NOT usual"), fits))
    pairs = stage(pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), "pairs")
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("units").alias("x")), "a").join(texts.select(F.col("id").alias("b"), F.col("units").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(shared >= similarity * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _classes(docs: DataFrame, texts: DataFrame, signatures: DataFrame, similarity: float) -> DataFrame:
    """(id, component) of the texts that have near copies."""
    members, met = _bands(signatures)
    parts = stage(_parts(members, met), "parts")
    used = texts.join(parts.select("id").distinct(), "id", "left_semi").select(F.col("first_id").alias("doc_id")).distinct()
    units = stage(_shingles(docs.join(used, "doc_id", "left_semi")).dropDuplicates(["id"]), "shingles")
    classes = components(_links(parts.join(units, "id"), similarity))
    crowded = met.where(F.col("n") > CHUNK)
    if crowded.isEmpty():
        return classes
    placed = members.join(crowded, "band").join(classes, "id", "left").select("band", "id", F.coalesce("component", "id").alias("class"))
    placed = stage(placed, "crowded")
    mixed = placed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    open_texts = placed.join(mixed, "band", "left_semi").select("id", "class").distinct()
    more = links_across(stage(open_texts.join(units, "id"), "open"), similarity)
    return components(classes.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))


def _classified(docs: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """(doc_id, text_key, version) of all rows, and (text_key, component, class_id) of all texts; equal versions for equal text."""
    signed = stage(_signatures(docs), "signatures")
    # Documents of equal text have one signature; the smallest id names them.
    named = signed.where("text_key IS NOT NULL AND doc_id IS NOT NULL").withColumnRenamed("text_key", "id")
    texts = stage(named.groupBy("id").agg(F.min("doc_id").alias("first_id")), "texts")
    found = _classes(docs, texts, named.select("id", "signature").dropDuplicates(["id"]), similarity).join(texts, "id")
    found = stage(found, "classes")
    names = found.groupBy("component").agg(F.min("first_id").alias("class_id"))
    classes = texts.join(found.join(names, "component").select("id", "component", "class_id"), "id", "left")
    classes = classes.select(F.col("id").alias("text_key"), F.coalesce("component", "id").alias("component"), F.coalesce("class_id", "first_id").alias("class_id"))
    return signed.select("doc_id", "text_key", "version"), classes


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest doc_id of its class) and whether it stands for the class."""
    signed, classes = _classified(docs, similarity)
    return signed.join(classes, "text_key", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of `docs`, unchanged, that stand for their class of near copies, and all rows without an id.

    Of rows with one id, different texts are kept apart; only repeated texts and near copies go.
    """
    signed, classes = _classified(docs, similarity)
    known = signed.where("doc_id IS NOT NULL")
    first = known.join(classes, "text_key").groupBy("component").agg(F.min(F.struct("doc_id", "version")).alias("first")).select("first.*")
    stay = first.union(known.where("text_key IS NULL").select("doc_id", "version")).toDF("stay_id", "stay_version")
    kept = docs.join(stay, (docs["doc_id"] == stay["stay_id"]) & (F.xxhash64(docs["text"]) == stay["stay_version"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id IS NULL"))
