"""Labelled samples and the optimizer shared by the models that are fitted on the driver."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents of each class that a classifier is fitted on, chosen by the hash of their ids.
SAMPLE_PER_CLASS = 3000


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the fixed share that models never learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


@dataclass
class Sample:
    texts: list[bytes]
    labels: np.ndarray
    #: How many labelled documents of the collection each sampled one stands for.
    weights: np.ndarray


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, unseen: Column,
                    per_class: int = SAMPLE_PER_CLASS) -> Sample:
    """Whole texts of at most ``per_class`` documents of either class, outside the ``unseen`` share.

    Rows without id, text or label teach nothing, nor do ids whose labels disagree.
    """
    marks = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~unseen)
             .groupBy("doc_id").agg(F.min(label).alias("y"), F.max(label).alias("other")).where("y = other"))
    totals = {r.y: r.n for r in marks.groupBy("y").agg(F.count("*").alias("n")).collect()}
    chosen = [r for y in (0, 1) for r in marks.where(F.col("y") == y).select("doc_id", "y")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).collect()]
    if not chosen:
        return Sample([], np.empty(0), np.empty(0))
    picked = docs.sparkSession.createDataFrame(chosen, "doc_id long, y int")
    rows = sorted(docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("text is not null")
                  .join(F.broadcast(picked), "doc_id").collect(), key=lambda r: (r.doc_id, bytes(r.text)))
    y = np.array([r.y for r in rows], float)
    weights = np.array([totals[r.y] for r in rows], float) / np.where(y == 1, max(1, y.sum()), max(1, (1 - y).sum()))
    return Sample([bytes(r.text) for r in rows], y, weights)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Adam:
    """Gradient steps with momentum and a scale for each parameter.

    Parameters are updated in parts that fit a processor's cache. A part waits for its first gradient other than zero:
    until then, its steps would be zero.
    """

    PART = 1 << 15

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.step = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.moved: set[tuple[str, int]] = set()

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, gradient in gradients.items():
            rows = max(1, self.PART * len(gradient) // max(1, gradient.size))
            for i in range(0, len(gradient), rows):
                g = gradient[i : i + rows]
                if (k, i) not in self.moved:
                    if not (g.max() or g.min()):
                        continue
                    self.moved.add((k, i))
                mean, square = self.mean[k][i : i + rows], self.square[k][i : i + rows]
                change = g - mean
                change *= 0.1
                mean += change
                np.multiply(g, g, out=change)
                change -= square
                change *= 0.001
                square += change
                scale = np.divide(square, 1 - 0.999**self.step, out=change)
                np.sqrt(scale, out=scale)
                scale += 1e-8
                move = self.rate * mean
                move /= 1 - 0.9**self.step
                move /= scale
                self.parameters[k][i : i + rows] -= move


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, steps: int = 400) -> np.ndarray:
    """Coefficients of a logistic regression, the intercept last, slightly drawn to zero."""
    x = np.hstack([x, np.ones((len(x), 1))])
    found = {"w": np.zeros(x.shape[1])}
    optimizer, share = Adam(found, 0.05), weights / weights.sum()
    for _ in range(steps):
        optimizer.update({"w": x.T @ (share * (sigmoid(x @ found["w"]) - y)) + 1e-4 * found["w"]})
    return found["w"]
