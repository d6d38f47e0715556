"""Toxicity as graded severity: cumulative-link ordinal regression on sparse words.

A document's features are the words it holds and the first letters of its words, so that
unseen endings of a known insult still count. All grades share one weight per feature;
ordered thresholds turn the weighted sum into the probability of reaching each grade. The
severity of a document is its expected grade.

Null and empty texts hold no features and get the severity of an unremarkable text. Every
row is scored on its own, so repeated rows, other columns and empty tables need no care.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from thermolake.llm.flat_text import LOWER_VALUES, find_words, prefix_hashes, rows, separators, span_hashes, text_blocks
from thermolake.llm.groups import stage
from thermolake.llm.labelled import known_labels, labelled_sample

PREFIX_BYTES = 5
MAX_FEATURES = 1 << 15
# About one feature in 100,000 without any bearing on toxicity reaches this by chance.
MIN_CHI_SQUARE = 20.0
_SEPARATORS = [b for b in range(128) if not chr(b).isalnum()]


def word_features(data: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs, each once; with `known` (sorted), only its features, as positions in it."""
    starts, ends, first = find_words(data, offsets, separators(_SEPARATORS))
    sums = prefix_hashes(data, LOWER_VALUES)
    long = ends - starts > PREFIX_BYTES
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys = np.concatenate([span_hashes(sums, starts, ends), ~span_hashes(sums, starts[long], starts[long] + PREFIX_BYTES)])
    text = np.concatenate([text, text[long]])
    if known is not None:
        at = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
        hit = known[at] == keys if len(known) else np.zeros(len(keys), bool)
        pairs = np.unique(text[hit] * (len(known) + 1) + at[hit])
        return pairs // (len(known) + 1), pairs % (len(known) + 1)
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return text[new], keys[new]


@dataclass
class SeverityModel:
    """Sorted feature keys with their shared weights, and ascending thresholds between grades."""

    keys: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each text (row) to reach each grade from 1 up (column)."""
        text, at = word_features(data, offsets, self.keys)
        total = np.bincount(text, self.weights[at], len(offsets) - 1)
        return 1 / (1 + np.exp(np.clip(self.thresholds - total[:, None], -30, 30)))


def grade_by_markers(text: np.ndarray, feature: np.ndarray, toxic: np.ndarray, markers: np.ndarray) -> np.ndarray:
    """Grade 0 for texts not toxic; 1 to 3 for the others, by thirds of how many marker features they hold."""
    held = np.bincount(text[markers[feature]], minlength=len(toxic))
    low, high = np.quantile(held[toxic > 0], [1 / 3, 2 / 3]) if toxic.any() else (0, 0)
    return np.where(toxic > 0, 1 + (held > low) + (held > high), 0)


def fit_ordinal(text: np.ndarray, feature: np.ndarray, grades: np.ndarray, n_features: int, weights: np.ndarray, steps: int = 250, rate: float = 0.05, ridge: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of the grades, each text counted by its weight, by Adam."""
    top = max(1, int(grades.max(initial=0)))
    above = (grades[:, None] > np.arange(top)).astype(np.float64)
    share = weights[:, None] / max(1, weights.sum())
    # First threshold, then logarithms of the gaps, which keep the thresholds in order.
    w, b = np.zeros(n_features), np.append(1.0, np.full(top - 1, 0.5))
    params, m, v = np.append(w, b), np.zeros(n_features + top), np.zeros(n_features + top)
    for t in range(1, steps + 1):
        w, gaps = params[:n_features], np.exp(params[n_features + 1 :])
        limits = params[n_features] + np.append(0, np.cumsum(gaps))
        q = 1 / (1 + np.exp(np.clip(limits - np.bincount(text, w[feature], len(grades))[:, None], -30, 30)))
        # Grade k has probability q[k-1] - q[k]: derivative by the score, and by each threshold.
        full = np.hstack([np.ones((len(q), 1)), q, np.zeros((len(q), 1))])
        slope = full * (1 - full)
        own = np.maximum(np.take_along_axis(full, grades[:, None], 1) - np.take_along_axis(full, grades[:, None] + 1, 1), 1e-9)
        ds = (np.take_along_axis(slope, grades[:, None] + 1, 1) - np.take_along_axis(slope, grades[:, None], 1)) / own * share
        sign = np.where(np.arange(1, top + 1) == grades[:, None], 1.0, 0.0) - np.where(np.arange(1, top + 1) == grades[:, None] + 1, 1.0, 0.0)
        dl = (sign * slope[:, 1:-1] / own * share).sum(0)
        after = np.cumsum(dl[::-1])[::-1]
        g = np.concatenate([np.bincount(feature, ds[text, 0], n_features) + ridge * w, after[:1], after[1:] * gaps])
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g**2
        params = params - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-9)
    return params[:n_features], params[n_features] + np.append(0, np.cumsum(np.exp(params[n_features + 1 :])))


def telling_features(sample: DataFrame, n_texts: tuple[int, int], min_texts: int) -> DataFrame:
    """(feature, marker): at most `MAX_FEATURES` whose shares among both classes of texts differ by more than chance."""
    n0, n1 = (max(1, n) for n in n_texts)
    counts = sample.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    p1, p0, mean = F.col("toxic") / n1, (F.col("all") - F.col("toxic")) / n0, F.col("all") / max(1, sum(n_texts))
    chi_square = (p1 - p0) ** 2 / (mean * (1 - mean) + 1e-12) / (1 / n1 + 1 / n0)
    scored = counts.where(F.col("all") >= min_texts).select("feature", (p1 > 20 * p0).alias("marker"), chi_square.alias("signal"))
    return scored.where(F.col("signal") >= MIN_CHI_SQUARE).orderBy(F.desc("signal"), "feature").limit(MAX_FEATURES).select("feature", "marker")


def fit_severity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_per_class: int = 4000, min_texts: int = 3) -> SeverityModel:
    """Learn from up to `max_per_class` labelled documents of each class.

    Features must occur in `min_texts` sampled documents and their shares among toxic and
    other documents must differ by more than chance; at most `MAX_FEATURES` are used. They are
    chosen in Spark, and only they reach the driver, however long the texts are. Toxic documents are
    graded by how many clear markers of toxicity they hold. Each sampled document counts for
    all labels of its class that it stands for, so probabilities follow the classes' true shares.
    """
    arrow = pa.schema([("label", pa.int32()), ("features", pa.list_(pa.int64()))])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches):
            text, keys = word_features(data, offsets)
            ends = np.searchsorted(text, np.arange(block.num_rows + 1)).astype(np.int32)
            yield rows(arrow, block.column("label"), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64))))

    texts = labelled_sample(docs, labels, label, max_per_class, classes=(0, 1)).select("text", "label")
    sample = stage(texts.mapInArrow(encode, "label int, features array<long>"), "features")
    sampled = dict(sample.groupBy("label").count().collect())
    chosen = telling_features(sample, (sampled.get(0, 0), sampled.get(1, 0)), min_texts).toPandas()
    keys = chosen["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    keys, markers = keys[order], chosen["marker"].to_numpy(bool)[order]
    held = pa.schema([("label", pa.int32()), ("places", pa.binary())])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(np.isin(keys, f.values.to_numpy().view(np.uint64))).astype(np.int32) for f in batch.column("features")]
            yield rows(held, batch.column("label"), [f.tobytes() for f in found])

    got = sorted((r[0], bytes(r[1])) for r in sample.mapInArrow(find, "label int, places binary").collect())
    toxic = np.array([r[0] for r in got], np.int64)
    text = np.repeat(np.arange(len(got)), [len(r[1]) // 4 for r in got])
    feature = np.frombuffer(b"".join(r[1] for r in got), np.int32).astype(np.int64)
    labelled = dict(known_labels(labels, label).where("label IN (0, 1)").groupBy("label").agg(F.count("*")).collect())
    stands_for = np.array([max(1, labelled.get(c, 0) / max_per_class) for c in (0, 1)])[toxic]
    weights, thresholds = fit_ordinal(text, feature, grade_by_markers(text, feature, toxic, markers), len(keys), stands_for)
    return SeverityModel(keys, weights, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """One row per document: doc_id, expected severity, likeliest grade, and whether any grade above 0 is likelier than none."""
    schema = StructType([docs.schema["doc_id"], StructField("severity", DoubleType()), StructField("grade", IntegerType()), StructField("toxic", BooleanType())])
    arrow = to_arrow_schema(schema)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches):
            q = model.reach(data, offsets)
            each = -np.diff(np.hstack([np.ones((len(q), 1)), q, np.zeros((len(q), 1))]))
            yield rows(arrow, block.column("doc_id"), q.sum(1), each.argmax(1).astype(np.int32), q[:, 0] >= 0.5)

    return docs.select("doc_id", "text").mapInArrow(score, schema)
