"""Bounded samples of labelled texts, and small calibration helpers for scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatespark.functions.scalars import seeded_unit_hash
from estatespark.llm.texts import quoted


def bounded_sample(rows: DataFrame, key: str, max_rows: int, by: str | None = None,
                   seed: int = 17, weight_col: str | None = None) -> DataFrame:
    """About ``max_rows`` rows (for each value of ``by``, if given), chosen by a hash of the key.

    Smaller tables are kept whole.  The choice depends on keys only, so it is the same for any
    partitioning, and it costs one count instead of a sort.  ``weight_col`` gets the number of rows
    that a sampled row stands for.
    """
    group = F.lit("") if by is None else quoted(by).cast("string")
    counts = rows.groupBy(group.alias("g")).count().collect()
    share = F.lit(1.0)
    for row in counts:
        if row["count"] > max_rows:
            share = F.when(group == F.lit(row["g"]), F.lit(max_rows / row["count"])).otherwise(share)
    sample = rows.where(seeded_unit_hash(seed, quoted(key)) < share)
    return sample.withColumn(weight_col, 1 / share) if weight_col else sample


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
                   text_col: str = "text", max_rows: int = 8000, max_chars: int = 50_000) -> DataFrame:
    """A bounded sample of labelled documents to fit a model on: ``id``, ``text``, ``label``, ``weight``.

    Each of the two labels gets up to half of ``max_rows``, so a rare one keeps its examples; ``weight``
    is the number of labelled documents that a row stands for.  The sampled labels are few enough to
    be broadcast.  Of a text longer than ``max_chars``, a piece of that length is used, from a place
    chosen by a hash of the id.  Null labels, ids and texts are left out.
    """
    known = labels.where(quoted(label_col).isNotNull() & quoted(id_col).isNotNull())
    known = known.groupBy(quoted(id_col).alias("id")).agg(F.max(quoted(label_col)).cast("double").alias("label"))
    chosen = bounded_sample(known, "id", max_rows // 2, by="label", weight_col="weight")
    text, spare = quoted(text_col), F.greatest(F.length(quoted(text_col)) - max_chars, F.lit(0))
    start = F.floor(seeded_unit_hash(23, quoted(id_col)) * (spare + 1)).cast("int")
    texts = docs.where(text.isNotNull()) \
        .select(quoted(id_col).alias("id"), F.substr(text, start + 1, F.lit(max_chars)).alias("text"))
    return texts.join(F.broadcast(chosen), "id")


def with_weight(examples: DataFrame) -> DataFrame:
    """Examples with a weight each: 1 where they come without."""
    return examples if "weight" in examples.columns else examples.withColumn("weight", F.lit(1.0))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


class LogisticCalibrator:
    """Logistic regression on a few standardised features, fitted by Newton's method."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None,
                 penalty: float = 0.01):
        counts = np.ones(len(labels)) if weights is None else weights / weights.mean()
        self.mean, self.scale = features.mean(0), features.std(0) + 1e-9
        x = self._design(features)
        self.weights = np.zeros(x.shape[1])
        for _ in range(30):
            p = sigmoid(x @ self.weights)
            curvature = (x * (counts * p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
            self.weights += np.linalg.solve(curvature, x.T @ (counts * (labels - p)) - penalty * self.weights)

    def _design(self, features: np.ndarray) -> np.ndarray:
        return np.c_[np.ones(len(features)), (features - self.mean) / self.scale]

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._design(features) @ self.weights)


class MonotoneCalibrator:
    """Share of positive labels as a rising step function of a raw score (isotonic regression)."""

    def __init__(self, raw: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None):
        counts = np.ones(len(labels)) if weights is None else weights / weights.mean()
        blocks: list[list[float]] = []  # positives, rows, smallest raw score
        for value in np.unique(raw):
            same = raw == value
            blocks.append([float(counts[same] @ labels[same]), float(counts[same].sum()), float(value)])
            while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
                positives, rows, _ = blocks.pop()
                blocks[-1][0] += positives
                blocks[-1][1] += rows
        prior = (counts @ labels + 0.5) / (len(labels) + 1)
        self.starts = np.array([b[2] for b in blocks])
        self.shares = np.array([(b[0] + prior) / (b[1] + 1) for b in blocks])

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        return self.shares[np.maximum(np.searchsorted(self.starts, raw, "right") - 1, 0)]
