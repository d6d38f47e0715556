"""Document quality by attention over passages (multiple-instance learning).

A document is a bag of passages of 32 words. Every passage is encoded from how it is
written (shares of kinds of characters, repeated words, word lengths); a gated attention
layer, learned from labels of whole documents, weighs the passages, and the weighted sum
of their encodings gives the document's score. One junk passage can so decide about a
long document.

Null and empty texts are one passage without words. Every row is scored on its own, so
repeated rows and ids, other columns and empty tables need no care.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from thermolake.llm.flat_text import WHITE_SPACE, BYTE_VALUES, find_words, prefix_hashes, rows, separators, span_hashes, text_blocks
from thermolake.llm.labelled import held_out_fold, labelled_sample

PASSAGE_WORDS = 32
KEEP_FROM = 0.3

# Kinds of bytes whose shares describe a passage.
_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-?",
    b"#$%&*+=<>@^~_\\/[]{}",
    b"|",
    b"!",
    bytes(range(128, 256)),
)
N_FEATURES = len(_KINDS) + 6


def passage_features(data: np.ndarray, offsets: np.ndarray, size: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of passages of each text (at least one)."""
    starts, ends, first = find_words(data, offsets, separators(WHITE_SPACE))
    n_words = np.diff(first)
    counts = np.maximum(1, -(-n_words // size))
    out = np.zeros((int(counts.sum()), N_FEATURES), np.float32)
    if not len(starts):
        return out, counts
    begin = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(n_words)), n_words)
    place = np.arange(len(starts)) - first[text]
    passage = begin[text] + place // size
    heads = np.flatnonzero(np.diff(passage, prepend=-1))
    used, tails = passage[heads], np.append(heads[1:], len(starts)) - 1
    lo, hi, words = starts[heads], ends[tails], (tails - heads + 1).astype(np.float32)
    letters = np.add.reduceat(ends - starts, heads).astype(np.float32)
    for k, kind in enumerate(_KINDS):
        member = np.zeros(256, np.int32)
        member[list(kind)] = 1
        sums = np.concatenate([[0], np.cumsum(member[data], dtype=np.int32)])
        out[used, k] = (sums[hi] - sums[lo]) / letters
    hashes = span_hashes(prefix_hashes(data, BYTE_VALUES), starts, ends)
    distinct = np.unique((passage.astype(np.uint64) << np.uint64(36)) | (hashes >> np.uint64(28)))
    distinct = np.bincount((distinct >> np.uint64(36)).astype(np.int64), minlength=len(out))[used]
    again = np.zeros(len(starts), np.float32)
    again[1:] = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
    k = len(_KINDS)
    out[used, k] = distinct / words
    out[used, k + 1] = np.add.reduceat(again, heads) / words
    out[used, k + 2] = letters / words / 10
    out[used, k + 3] = np.add.reduceat((ends - starts == 1).astype(np.float32), heads) / words
    out[used, k + 4] = words / size
    out[used, k + 5] = 1
    return out, counts


class PassageAttention:
    """Gated attention over passage encodings, with logistic output; fitted by Adam on whole bags."""

    def __init__(self, hidden: int = 16, seed: int = 7):
        r = np.random.default_rng(seed)
        shape = {"encode": (N_FEATURES, hidden), "content": (hidden, hidden), "gate": (hidden, hidden), "attend": (hidden, 1), "out": (hidden, 1), "bias": (1, 1), "shift": (1, hidden)}
        self.w = {k: (r.normal(0, 0.5 / np.sqrt(s[0]), s) if k not in ("bias", "shift") else np.zeros(s)).astype(np.float32) for k, s in shape.items()}
        self.mean, self.scale = np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32)

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, heads = self.w, np.cumsum(counts) - counts
        h = np.tanh(x @ w["encode"] + w["shift"])
        content, gate = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        e = (content * gate) @ w["attend"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, heads), counts, axis=0))
        a = e / np.repeat(np.add.reduceat(e, heads), counts, axis=0)
        z = np.add.reduceat(a * h, heads)
        p = 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["bias"], -30, 30)))
        return {"h": h, "content": content, "gate": gate, "a": a, "z": z, "p": p}

    def fit(self, x: np.ndarray, counts: np.ndarray, y: np.ndarray, steps: int = 150, rate: float = 0.03, decay: float = 1e-4) -> PassageAttention:
        """Learn from bags with labels 0 and 1; without any, every score is one half."""
        if not len(y):
            return self
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        x, y, w = (x - self.mean) / self.scale, y.reshape(-1, 1).astype(np.float32), self.w
        m, v = ({k: np.zeros_like(a) for k, a in w.items()} for _ in range(2))
        for t in range(1, steps + 1):
            f = self._forward(x, counts)
            d = (f["p"] - y) / len(y)
            dz = np.repeat(d @ w["out"].T, counts, axis=0)
            # How much more this passage's encoding would say than its document's mean does.
            da = (dz * (f["h"] - np.repeat(f["z"], counts, axis=0))).sum(1, keepdims=True) * f["a"]
            mixed = da @ w["attend"].T
            dc = mixed * f["gate"] * (1 - f["content"] ** 2)
            dg = mixed * f["content"] * f["gate"] * (1 - f["gate"])
            dh = (dz * f["a"] + dc @ w["content"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
            g = {"encode": x.T @ dh, "shift": dh.sum(0, keepdims=True), "content": f["h"].T @ dc, "gate": f["h"].T @ dg, "attend": (f["content"] * f["gate"]).T @ da, "out": f["z"].T @ d, "bias": d.sum(0, keepdims=True)}
            for k in w:
                g[k] = g[k] + decay * w[k]
                m[k] = 0.9 * m[k] + 0.1 * g[k]
                v[k] = 0.99 * v[k] + 0.01 * g[k] ** 2
                w[k] = (w[k] - rate * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.99**t)) + 1e-8)).astype(np.float32)
        return self

    def score(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each bag."""
        return self._forward((x - self.mean) / self.scale, counts)["p"][:, 0].astype(np.float64)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 5, max_rows: int = 4000, max_passages: int = 512) -> PassageAttention:
    """Learn from at most `max_rows` labelled documents outside the held-out fold.

    Only passage features reach the driver: about 1 kB for a usual document. Of a text with
    more than `max_passages` passages, so many are learned from, spread evenly over all of it.
    """
    schema = "label int, n int, features binary"
    arrow = pa.schema([("label", pa.int32()), ("n", pa.int32()), ("features", pa.binary())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches):
            x, counts = passage_features(data, offsets)
            bags = [b if len(b) <= max_passages else b[np.linspace(0, len(b) - 1, max_passages).astype(np.int64)] for b in np.split(x, np.cumsum(counts)[:-1])]
            yield rows(arrow, block.column("label"), [len(b) for b in bags], [b.tobytes() for b in bags])

    sample = labelled_sample(docs, labels.where(~held_out_fold(folds)), label, max_rows)
    got = sorted(map(tuple, sample.select("text", "label").mapInArrow(encode, schema).collect()))
    x = np.frombuffer(b"".join(bytes(r[2]) for r in got), np.float32).reshape(-1, N_FEATURES)
    return PassageAttention().fit(x, np.array([r[1] for r in got], np.int64), np.array([r[0] for r in got]))


def score_quality(docs: DataFrame, model: PassageAttention, folds: int = 5, keep_from: float = KEEP_FROM) -> DataFrame:
    """One row per document: doc_id, held_out, score and the predicted label."""
    schema = StructType([docs.schema["doc_id"], StructField("held_out", BooleanType()), StructField("score", DoubleType()), StructField("predicted", IntegerType())])
    arrow = to_arrow_schema(schema)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches):
            p = model.score(*passage_features(data, offsets))
            yield rows(arrow, block.column("doc_id"), block.column("held_out"), p, (p >= keep_from).astype(np.int32))

    return docs.select("doc_id", held_out_fold(folds).alias("held_out"), "text").mapInArrow(score, schema)


def keep_good(docs: DataFrame, model: PassageAttention, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of `docs`, unchanged, whose text scores at least `keep_from`."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches):
            yield block.filter(pa.array(model.score(*passage_features(data, offsets)) >= keep_from))

    return docs.mapInArrow(keep, docs.schema)
