"""Log probabilities of documents under a word model learned from the same collection.

The model gives each word a probability from the word before it, smoothed towards the
word's overall share:

    p(w | h) = (c(h w) + M p(w)) / (c(h) + M)        p(w) = (c(w) + 1) / (N + V + 1)

Both the collection and the model are spread over shards by word. A shard holds its words
and, below each, the words seen before it: a two-level trie of flat arrays, its pointers in
Elias-Fano form, its log values quantised to 16 bits. A word before is looked up relative
to its parent: its hash says where among the parent's children it must stand. A sum of
logarithms needs c(h) only once per word, and every h is itself a word of the text, so each
shard can add up its share of every document without seeing the rest of the model.

Tokens travel as packed arrays. Very frequent words are spread over all shards by the word
before; their few totals are counted first and sent along. Text ends count as a token.

Null texts count as empty: one token, the end. Rows are scored one by one, so repeated rows
and ids, ties and other columns need no care.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType
from pyspark.taskcontext import TaskContext

from thermolake.llm.flat_text import LOWER_VALUES, WHITE_SPACE, find_words, mix, prefix_hashes, rows, separators, span_hashes, text_blocks
from thermolake.llm.groups import sorted_groups, stage
from thermolake.llm.labelled import held_out_fold

PRIOR = 60.0
END = np.uint64(0x5BF03635)
# Tokens and documents that one message covers at most.
MAX_TOKENS, MAX_DOCS = 3_000_000, 1 << 15
_PACKED = pa.schema([("shard", pa.int32()), ("source", pa.int64()), ("words", pa.binary()), ("counts", pa.binary()), ("before", pa.binary()), ("docs", pa.binary()), ("ids", pa.binary())])
_PACKED_SQL = "shard int, source long, words binary, counts binary, before binary, docs binary, ids binary"


def text_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens and of the token before each, and the number of tokens per text; every text ends with END."""
    starts, ends, first = find_words(data, offsets, separators(WHITE_SPACE))
    n = np.diff(first)
    tokens = np.insert(span_hashes(prefix_hashes(data, LOWER_VALUES), starts, ends), first[1:], END)
    before = np.concatenate([[END], tokens[:-1]]) if len(tokens) else tokens
    return tokens, before, n + 1


class Monotone:
    """An ascending sequence in Elias-Fano form: low bits as they are, high bits as gaps in a bit string."""

    def __init__(self, values: np.ndarray):
        n = max(1, len(values))
        self.low_bits = max(0, int(int(values[-1] if len(values) else 0) // n).bit_length() - 1)
        self.low = (values & ((1 << self.low_bits) - 1)).astype(np.uint32 if self.low_bits > 16 else np.uint16)
        places = (values >> self.low_bits) + np.arange(len(values))
        bits = np.zeros((int(places[-1]) // 64 + 1) * 64 if len(values) else 64, np.uint8)
        bits[places] = 1
        self.bits = np.packbits(bits, bitorder="little").view(np.uint64)
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, i, side="right") - 1
        left, x, place = i - self.ones[word], self.bits[word], word * 64
        # Find the one bit with `left` others below it, halving the range.
        for width in (32, 16, 8, 4, 2, 1):
            lower = x & np.uint64((1 << width) - 1)
            below = np.bitwise_count(lower).astype(np.int64)
            up = left >= below
            left, place = left - below * up, place + width * up
            x = np.where(up, x >> np.uint64(width), lower)
        return ((place - i) << self.low_bits) | self.low[i]


class ContextTrie:
    """For every word of a shard the words seen before it, with quantised log10(c(h w) + M p(w))."""

    def __init__(self, n_words: int, pairs: np.ndarray, floor: np.ndarray):
        """`pairs`: word << 32 | hash of the word before, one for each occurrence; `floor`: M p(w) by word."""
        keys, counts = np.unique(pairs, return_counts=True)
        word = (keys >> np.uint64(32)).astype(np.int64)
        self.before = keys.astype(np.uint32)
        size = np.bincount(word, minlength=n_words)
        self.children = Monotone(np.concatenate([[0], np.cumsum(size)]))
        # Where among its siblings each child belongs by its hash; siblings are in that order.
        first = np.repeat(np.cumsum(size) - size, size)
        bucket = first + self._within(self.before, size[word])
        self.buckets = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=len(keys)))]).astype(np.uint32)
        value = np.log10(counts + floor[word])
        self.least = float(value.min(initial=0))
        self.step = (float(value.max(initial=0)) - self.least) / 65535 or 1.0
        self.value = np.round((value - self.least) / self.step).astype(np.uint16)

    @staticmethod
    def _within(before: np.ndarray, size: np.ndarray) -> np.ndarray:
        return ((before.astype(np.uint64) * size.astype(np.uint64)) >> np.uint64(32)).astype(np.int64)

    def look_up(self, word: np.ndarray, runs: np.ndarray, before: np.ndarray, missing: np.ndarray) -> np.ndarray:
        """Values for runs of queries, each run for one word; `missing` where a word was not seen after `before`."""
        first, size = self.children[word], self.children[word + 1] - self.children[word]
        first, size = np.repeat(first, runs), np.repeat(size, runs)
        out = missing.copy()
        todo = np.flatnonzero(size > 0)
        bucket = first[todo] + self._within(before[todo], size[todo])
        at, end = self.buckets[bucket].astype(np.int64), self.buckets[bucket + 1]
        while len(todo):
            open_ = at < end
            todo, at, end = todo[open_], at[open_], end[open_]
            same = self.before[at] == before[todo]
            out[todo[same]] = self.least + self.step * self.value[at[same]]
            todo, at, end = todo[~same], at[~same] + 1, end[~same]
        return out


# Tokens per shard to aim at. A task holds one shard at a time.
SHARD_TOKENS = 1 << 22


def _vocabulary(docs: DataFrame, shards: int) -> DataFrame:
    """(word, n) of words seen often, and one row without a word per shard: its distinct words and tokens."""
    packed = pa.schema([("shard", pa.int32()), ("words", pa.binary()), ("counts", pa.binary())])

    def flush(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words, same = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
        counts = np.bincount(same, np.concatenate([c for _, c in parts]), len(words)).astype(np.int64)
        shard = (words % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(1, shards))
        return rows(packed, np.arange(shards), [x.tobytes() for x in np.split(words[order], cuts)], [x.tobytes() for x in np.split(counts[order], cuts)])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for _, data, offsets in text_blocks(batches):
            parts.append(np.unique(text_tokens(data, offsets)[0], return_counts=True))
            if sum(len(w) for w, _ in parts) > MAX_TOKENS:
                yield flush(parts)
                parts = []
        if parts:
            yield flush(parts)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_groups(batches, "shard"):
            words, counts = table.column("words").to_pylist(), table.column("counts").to_pylist()
            for a, b in zip(bounds, bounds[1:]):
                own, same = np.unique(np.frombuffer(b"".join(words[a:b]), np.uint64), return_inverse=True)
                n = np.bincount(same, np.frombuffer(b"".join(counts[a:b]), np.int64), len(own)).astype(np.int64)
                often = n >= 1000
                yield pa.RecordBatch.from_arrays([pa.array([None, *own[often].view(np.int64).tolist()], pa.int64()), pa.array([len(own), *n[often].tolist()], pa.int64()), pa.array([n.sum(), *[0] * int(often.sum())], pa.int64())], ["word", "n", "tokens"])

    counted = docs.select("text").mapInArrow(count, "shard int, words binary, counts binary")
    return stage(counted.repartition("shard").sortWithinPartitions("shard").mapInArrow(merge, "word long, n long, tokens long"), "vocabulary")


def _send(docs: DataFrame, shards: int, frequent: np.ndarray) -> DataFrame:
    """Packed tokens of many documents for each shard, and the documents' ids as shard -1."""

    def flush(source: int, parts: list) -> pa.RecordBatch:
        tokens, before, n, ids, out = (np.concatenate(x) for x in zip(*parts))
        doc = np.repeat(np.arange(len(n), dtype=np.uint16) * 2 + (out == 0), n).astype(np.uint16)
        spread = np.zeros(len(tokens), bool)
        if len(frequent):
            spread = frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] == tokens
        shard = (np.where(spread, mix(tokens + before), tokens) % np.uint64(shards)).astype(np.int32)
        order = np.lexsort((tokens, shard))
        tokens, before, doc, shard = tokens[order], before[order], doc[order], shard[order]
        heads = np.flatnonzero((np.diff(tokens, prepend=~tokens[:1]) != 0) | (np.diff(shard, prepend=-1) != 0))
        counts = np.diff(np.append(heads, len(tokens))).astype(np.uint32)
        sent = np.unique(shard)
        by_word, by_token = np.searchsorted(shard[heads], sent[1:]), np.searchsorted(shard, sent[1:])
        pack = lambda x, cuts: [b"", *[p.tobytes() for p in np.split(x, cuts)]]
        return rows(_PACKED, np.append(-1 - source % shards, sent), np.full(len(sent) + 1, source), pack(tokens[heads], by_word), pack(counts, by_word), pack((before >> np.uint64(32)).astype(np.uint32), by_token), [n.astype(np.int64).tobytes(), *pack(doc, by_token)[1:]], [np.stack([ids, out]).astype(np.int64).tobytes(), *[None] * len(sent)])

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, parts, tokens, docs_ = TaskContext.get().partitionId() << 32, [], 0, 0
        for block, data, offsets in text_blocks(batches):
            t, before, n = text_tokens(data, offsets)
            if parts and (tokens + len(t) > MAX_TOKENS or docs_ + len(n) > MAX_DOCS):
                yield flush(source, parts)
                source, parts, tokens, docs_ = source + 1, [], 0, 0
            parts.append((t, before, n, block.column("doc_id").to_numpy(zero_copy_only=False), block.column("held_out").to_numpy(zero_copy_only=False).astype(np.int64)))
            tokens, docs_ = tokens + len(t), docs_ + len(n)
        if parts:
            yield flush(source, parts)

    return docs.mapInArrow(send, _PACKED_SQL)


def score_texts(docs: DataFrame, folds: int = 7, fold: int = 2, prior: float = PRIOR, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """One row per document: its tokens, how many are known, the single-word score and the model's score.

    Learned from all documents but those of the held-out fold. `base_score` adds up
    log10((c + 1) / (N + V + 1)) over the tokens. The tokens are dealt to as many shards as it
    takes for one to hold about `shard_tokens` of those learned from.
    """
    spark = docs.sparkSession
    shards = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("doc_id"), held_out_fold(folds, fold).alias("held_out"), "text")
    counted = _vocabulary(source.where("NOT held_out"), shards)
    v, n = counted.where("word IS NULL").agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    shards = max(shards, -(-n // shard_tokens))
    # At most 4 words per shard can have such a share.
    often = counted.where((F.col("word").isNotNull()) & (F.col("n") * 4 * shards > n)).select("word", "n").collect()
    often = sorted((w % (1 << 64), c) for w, c in often)
    frequent, totals = np.array([w for w, _ in often], np.uint64), np.array([c for _, c in often], np.int64)
    summed = pa.schema([("source", pa.int64()), ("docs", pa.binary()), ("known", pa.binary()), ("base", pa.binary()), ("score", pa.binary()), ("ids", pa.binary())])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_groups(batches, "shard"):
            for a, b in zip(bounds, bounds[1:]):
                group = table.slice(a, b - a)
                read = lambda name, kind: [np.frombuffer(x, kind) for x in group.column(name).to_pylist()]
                sources = group.column("source").to_numpy()
                if group.column("shard")[0].as_py() < 0:
                    yield rows(summed, sources, group.column("docs").combine_chunks(), [b""] * len(sources), [b""] * len(sources), [b""] * len(sources), group.column("ids").combine_chunks())
                    continue
                words, runs, before, doc = read("words", np.uint64), read("counts", np.uint32), read("before", np.uint32), read("docs", np.uint16)
                own, rank = np.unique(np.concatenate(words), return_inverse=True)
                runs_all, before_all, doc_all = np.concatenate(runs), np.concatenate(before), np.concatenate(doc)
                token = np.repeat(rank.astype(np.uint32), runs_all)
                learned = (doc_all & 1) == 1
                count = np.bincount(token[learned], minlength=len(own))
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
                    count = np.where(frequent[at] == own, totals[at], count)
                floor = prior * (count + 1) / (n + v + 1)
                trie = ContextTrie(len(own), (token[learned].astype(np.uint64) << np.uint64(32)) | before_all[learned], floor)
                value = trie.look_up(rank, runs_all, before_all, np.log10(floor)[token]) - np.log10(count + prior)[token]
                base = np.log10((count + 1) / (n + v + 1))
                cuts = np.cumsum([len(d) for d in doc])[:-1]
                for k, (d, t, s) in enumerate(zip(doc, np.split(token, cuts), np.split(value, cuts))):
                    sums = [np.bincount(d >> 1, x) for x in (None, count[t] > 0, base[t], s)]
                    used = np.flatnonzero(sums[0])
                    yield rows(summed, sources[k : k + 1], [used.astype(np.uint16).tobytes()], [sums[1][used].astype(np.uint32).tobytes()], [sums[2][used].tobytes()], [sums[3][used].astype(np.float32).tobytes()], [None])

    schema = StructType([StructField("doc_id", LongType()), StructField("held_out", BooleanType())] + [StructField(c, LongType()) for c in ("n_tokens", "n_known", "train_tokens")] + [StructField(c, DoubleType()) for c in ("base_score", "score")])
    arrow = to_arrow_schema(schema)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in sorted_groups(batches, "source"):
            for a, b in zip(bounds, bounds[1:]):
                parts = table.slice(a, b - a).to_pylist()
                head = next(p for p in parts if p["ids"] is not None)
                ids, out = np.frombuffer(head["ids"], np.int64).reshape(2, -1)
                known, base, total = (np.zeros(len(ids)) for _ in range(3))
                for p in parts:
                    if p is not head:
                        at = np.frombuffer(p["docs"], np.uint16)
                        known[at] += np.frombuffer(p["known"], np.uint32)
                        base[at] += np.frombuffer(p["base"], np.float64)
                        total[at] += np.frombuffer(p["score"], np.float32)
                yield rows(arrow, pa.array(ids, mask=ids == -1 << 63), out == 1, np.frombuffer(head["docs"], np.int64), known.astype(np.int64), np.full(len(ids), n), base, total)

    sent = _send(source, shards, frequent).repartition("shard").sortWithinPartitions("shard")
    parts = sent.mapInArrow(score, "source long, docs binary, known binary, base binary, score binary, ids binary")
    return parts.repartition("source").sortWithinPartitions("source").mapInArrow(add_up, schema)
