"""Benchmark decontamination with an FM-index per shard of the training text.

A benchmark item is searched as all its runs of ten words (an item with fewer words as one
run). Each Arrow batch of documents is a shard. Only stretches made of benchmark words can
hold a match, so these are indexed: their Burrows-Wheeler transform, kept as a wavelet
matrix, answers for all runs at once where they occur, and sampled suffix positions tell
the places. Overlapping finds are merged, counted or cut out.

Words are runs of digits, letters and non-ASCII characters, compared with A-Z in lower
case. Null texts have no words. Every document is judged on its own, so repeated rows give
repeated results. Items may repeat; an item without an id counts as one with an empty id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from thermolake.config import new_run_dir
from thermolake.llm.flat_text import LOWER_VALUES, find_words, flatten, ordinals, powers, prefix_hashes, rows, separators, span_hashes, text_blocks
from thermolake.llm.groups import opened

RUN_WORDS = 10
# Benchmark text that a task holds at once; a larger benchmark is searched part by part.
MAX_ITEM_BYTES = 8 << 20
_INSIDE = separators([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_SAMPLE = 8


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of all words, and each text's first word."""
    starts, ends, first = find_words(data, offsets, _INSIDE)
    return starts, ends, span_hashes(prefix_hashes(data, LOWER_VALUES), starts, ends), first


class Runs:
    """The distinct word runs of a set of items, as symbols of their common vocabulary."""

    def __init__(self, names: pa.Array, texts: pa.Array, size: int = RUN_WORDS):
        _, _, hashes, first = word_hashes(*flatten(texts))
        self.vocabulary, symbols = np.unique(hashes, return_inverse=True)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.vocabulary >> np.uint64(48)).astype(np.int64)] = True
        self.names = names
        words = np.diff(first)
        n = np.where(words > 0, np.maximum(words - size + 1, 1), 0)
        starts, lengths = np.repeat(first[:-1], n) + ordinals(n), np.repeat(np.minimum(words, size), n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(len(hashes))[0])])
        _, one, run = np.unique(span_hashes(sums, starts, starts + lengths), return_index=True, return_inverse=True)
        starts, self.lengths = starts[one], lengths[one].astype(np.int64)
        self.shortest = int(self.lengths.min(initial=size))
        # Right-aligned, zeros before short runs.
        self.symbols = np.zeros((len(one), size), np.int32)
        for k in range(1, size + 1):
            held = np.flatnonzero(self.lengths >= k)
            self.symbols[held, size - k] = symbols[(starts + self.lengths)[held] - k] + 1
        # Items of one run stand together.
        pairs = np.unique(run * max(len(n), 1) + np.repeat(np.arange(len(n)), n))
        self.owner = pairs % max(len(n), 1)
        self.owned = np.searchsorted(pairs // max(len(n), 1), np.arange(len(one) + 1))

    def items(self, run: np.ndarray) -> list[str]:
        """Ids of the items that have any of the runs."""
        owners = [self.owner[self.owned[r] : self.owned[r + 1]] for r in run]
        return self.names.take(pa.array(np.unique(np.concatenate(owners)))).to_pylist()

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Symbol of each word, or 0 where no item has it."""
        out = np.zeros(len(hashes), np.int64)
        if len(self.vocabulary):
            likely = np.flatnonzero(self.maybe[(hashes >> np.uint64(48)).astype(np.int64)])
            at = np.minimum(np.searchsorted(self.vocabulary, hashes[likely]), len(self.vocabulary) - 1)
            out[likely] = np.where(self.vocabulary[at] == hashes[likely], at + 1, 0)
        return out


class ShardIndex:
    """FM-index of stretches of symbols, each ended by a 0."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        ends = text == 0
        # Every 0 is a symbol of its own, so that all suffixes differ.
        rank = np.where(ends, np.cumsum(ends), text + ends.sum())
        width = 1
        while True:
            following = np.zeros(n, np.int64)
            following[: n - width] = rank[width:]
            key = rank * (int(rank.max()) + 1) + following
            order = np.argsort(key, kind="stable")
            steps = np.diff(key[order], prepend=-1) != 0
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(steps)
            if steps.all():
                break
            width *= 2
        self.bwt = text[order - 1]
        counts = np.bincount(text, minlength=int(text.max(initial=0)) + 2)
        self.before = np.cumsum(counts) - counts
        self.levels = []
        row, symbols = self.bwt, np.arange(len(counts))
        self.base = np.zeros(len(counts), np.int64)
        for bit in reversed(range(int(len(counts)).bit_length())):
            ones = (row >> bit) & 1
            zeros = np.concatenate([[0], np.cumsum(1 - ones)])
            self.levels.append((bit, zeros))
            self.base = self._down(zeros, (symbols >> bit) & 1, self.base)
            row = np.concatenate([row[ones == 0], row[ones == 1]])
        at = order % _SAMPLE == 0
        at |= text[order - 1] == 0
        self.sample = np.where(at, order, -1)

    @staticmethod
    def _down(zeros: np.ndarray, one: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.where(one == 0, zeros[at], zeros[-1] + at - zeros[at])

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """First row of `symbol` plus its number of occurrences before row `at`, by wavelet ranks."""
        for bit, zeros in self.levels:
            at = self._down(zeros, (symbol >> bit) & 1, at)
        return self.before[symbol] + at - self.base[symbol]

    def search(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(run, position) of all occurrences of right-aligned runs, read backwards."""
        live = np.arange(len(runs))
        low, high = np.zeros(len(runs), np.int64), np.full(len(runs), len(self.bwt))
        for k in reversed(range(runs.shape[1])):
            symbol = runs[live, k]
            more = symbol > 0
            known = symbol < len(self.before)
            on, symbol = live[more & known], symbol[more & known]
            high[live[more & ~known]] = 0
            low[on], high[on] = self.step(symbol, low[on]), self.step(symbol, high[on])
            live = live[low[live] < high[live]]
        n = high[live] - low[live]
        row = np.repeat(low[live] - np.cumsum(n) + n, n) + np.arange(n.sum())
        place, moved, todo = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64), np.arange(len(row))
        while len(todo):
            told = self.sample[row[todo]]
            done = todo[told >= 0]
            place[done] = told[told >= 0] + moved[done]
            todo = todo[told < 0]
            row[todo] = self.step(self.bwt[row[todo]], row[todo])
            moved[todo] += 1
        return np.repeat(live, n), place


def _stretches(symbols: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of at least `least` known words within one text."""
    known = symbols > 0
    edge = np.zeros(len(symbols) + 1, bool)
    edge[first] = True
    a, b = known.copy(), known.copy()
    a[1:] &= ~known[:-1] | edge[1:-1]
    b[:-1] &= ~known[1:] | edge[1:-1]
    a, b = np.flatnonzero(a), np.flatnonzero(b) + 1
    long = b - a >= least
    return a[long], b[long]


def search_batch(batch: pa.RecordBatch, runs: Runs) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, set[str]]]]:
    """Number of words of each text, and for texts with matches the words hit and the items found."""
    n_words, text, doc, word, row = [], [], [], [], 0
    for block, data, offsets in text_blocks([batch]):
        _, _, hashes, first = word_hashes(data, offsets)
        symbols = runs.look_up(hashes)
        a, b = _stretches(symbols, first, runs.shortest)
        size = b - a + 1
        at = np.repeat(a - np.cumsum(size) + size, size) + np.arange(size.sum())
        held = np.append(symbols, 0)[at]
        held[np.cumsum(size) - 1] = 0
        owner = np.repeat(np.searchsorted(first, a, side="right") - 1, size)
        text.append(held)
        doc.append(owner + row)
        word.append(at - first[owner])
        n_words.append(np.diff(first))
        row += block.num_rows
    text, doc, word = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (text, doc, word))
    found: dict[int, tuple[np.ndarray, set[str]]] = {}
    if len(text):
        run, place = ShardIndex(text).search(runs.symbols)
        cover = np.zeros(len(text) + 1, np.int64)
        np.add.at(cover, place, 1)
        np.add.at(cover, place + runs.lengths[run], -1)
        hit = np.flatnonzero(np.cumsum(cover)[:-1] > 0)
        cuts = np.flatnonzero(np.diff(doc[hit])) + 1
        for group in np.split(hit, cuts) if len(hit) else ():
            found[int(doc[group[0]])] = (word[group], set())
        pairs = np.unique(np.stack([doc[place], run], 1), axis=0)
        for part in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1) if len(pairs) else ():
            found[int(part[0, 0])][1].update(runs.items(part[:, 1]))
    return np.concatenate(n_words) if n_words else np.zeros(0, np.int64), found


def cut_words(text: str, hit: np.ndarray) -> str:
    """The text without each run of hit words, from its first to its last character."""
    data, offsets = flatten(pa.array([text]))
    starts, ends, _ = find_words(data, offsets, _INSIDE)
    breaks = np.flatnonzero(np.diff(hit) > 1)
    first, last = starts[hit[np.append(0, breaks + 1)]], ends[hit[np.append(breaks, len(hit) - 1)]]
    raw = data.tobytes()
    return b"".join(raw[a:b] for a, b in zip(np.append(0, last), np.append(first, len(raw)))).decode()


def _store_items(benchmark: DataFrame, max_bytes: int) -> tuple[str, int]:
    """Write the items to the shared folder, in parts whose text fits into `max_bytes` or so; the folder and the number of parts."""
    items = benchmark.where("text IS NOT NULL").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // max_bytes)
    path = f"{new_run_dir(benchmark.sparkSession, 'benchmark')}/items"
    items.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(max(n, 1)))).repartition("part").write.partitionBy("part").parquet(path)
    return path, n


@lru_cache(maxsize=1)
def _load_runs(path: str, part: int) -> Runs:
    """The runs of one part of the items, read where they are searched and kept until another part is needed."""
    system, folder = opened(path)
    files = [f.path for f in system.get_file_info(fs.FileSelector(f"{folder}/part={part}", allow_not_found=True)) if f.path.endswith(".parquet")]
    tables = [pq.ParquetFile(system.open_input_file(f)).read(["id", "text"]) for f in sorted(files)]
    items = pa.concat_tables(tables or [pa.table({"id": pa.array([], pa.string()), "text": pa.array([], pa.string())})]).combine_chunks()
    return Runs(items.column("id").combine_chunks(), items.column("text").combine_chunks())


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, cut: bool = False, max_item_bytes: int = MAX_ITEM_BYTES) -> DataFrame:
    """One row per document: `row` with all its columns but the text, `n_words`, the numbers of the `words` hit and the `items` found.

    With `cut`, `text` is the text without the words hit, else null. The items are stored
    in parts first; a task searches each batch of documents for one part after another.
    """
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")
    kept = StructField("text", StringType())
    schema = StructType([source.schema["row"], kept, StructField("n_words", LongType()), StructField("words", ArrayType(IntegerType())), StructField("items", ArrayType(StringType()))])
    arrow = to_arrow_schema(schema)
    path, parts = _store_items(benchmark, max_item_bytes)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: list = [None] * batch.num_rows
            items: list = [None] * batch.num_rows
            for part in range(max(parts, 1)):
                n_words, found = search_batch(batch, _load_runs(path, part))
                for d, (hit, names) in found.items():
                    words[d] = np.union1d(words[d] if words[d] is not None else [], hit).astype(np.int32)
                    items[d] = sorted({*(items[d] or ()), *names})
            text = batch.column("text")
            if not cut:
                text = pa.nulls(batch.num_rows, pa.string())
            elif any(w is not None for w in words):
                text = [t if w is None else cut_words(t, w) for t, w in zip(text.to_pylist(), words)]
            yield rows(arrow, batch.column("row"), text, n_words, words, items)

    return source.mapInArrow(search, schema)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words hit, items with a matching run, a digest of their ids, and whether any word was hit."""
    n = F.coalesce(F.size("words"), F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return find_benchmark_text(docs.select("doc_id", "text"), benchmark).select(
        "row.doc_id",
        "n_words",
        n.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        (n > 0).alias("contaminated"),
    )
