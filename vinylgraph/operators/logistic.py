"""Logistic regression whose model is a plain column expression.

Training takes Newton steps. In each, every partition adds up its part of the
gradient and of the matrix of second derivatives, a few dozen numbers, and the
step itself is solved from their total. Rows may carry a weight, so that equal
ones can be counted first. Some ten passes find the best weights, and a score
needs no Python and no model object in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LogisticModel:
    """Weights of the features, and the constant term."""

    weights: dict[str, float]
    constant: float

    def probability(self, **given: Column) -> Column:
        """Probability of label 1; features that aren't ``given`` are read from the columns of their names."""
        total = F.lit(self.constant)
        for name, weight in self.weights.items():
            total = total + F.lit(weight) * given.get(name, F.col(name)).cast("double")
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def _total(rows: DataFrame, part) -> np.ndarray:
    """Sum over all partitions of what ``part`` makes of a matrix of rows."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [part(np.stack([c.to_numpy(zero_copy_only=False) for c in b.columns], axis=1)) for b in batches if b.num_rows]
        if sums:
            yield pa.RecordBatch.from_pydict({"sums": pa.array([np.sum(sums, axis=0)], pa.list_(pa.float64()))})

    return np.sum([row.sums for row in rows.mapInArrow(summed, "sums array<double>").collect()], axis=0)


def fit_logistic(rows: DataFrame, features: list[str], penalty: float = 0.001, passes: int = 30) -> LogisticModel:
    """Learn the column ``label`` (0 or 1) from ``features``; the column ``weight`` says how often a row counts.

    ``penalty`` holds back the squares of the weights, measured for features of
    standard deviation 1. The rows are read once for each step, so keep them
    stored. Without rows, every probability is one half.
    """
    rows = rows.select(*(F.col(c).cast("double") for c in ("weight", "label", *features)))
    size = len(features)

    def moments(x: np.ndarray) -> np.ndarray:
        w, x = x[:, 0], x[:, 2:]
        return np.concatenate([[w.sum()], w @ x, w @ x**2])

    first = _total(rows, moments)
    if not np.any(first):
        return LogisticModel(dict.fromkeys(features, 0.0), 0.0)
    count, mean = first[0], first[1 : size + 1] / first[0]
    spread = np.sqrt(np.maximum(first[size + 1 :] / count - mean**2, 0))
    scale = np.where(spread > 1e-9, 1 / np.maximum(spread, 1e-9), 0.0)
    held = np.append(np.full(size, penalty), 0.0)

    def slopes(at: np.ndarray):
        def part(x: np.ndarray) -> np.ndarray:
            w, y = x[:, 0], x[:, 1]
            z = np.append((x[:, 2:] - mean) * scale, np.ones((len(x), 1)), axis=1)
            sums = z @ at
            p = 1 / (1 + np.exp(-np.clip(sums, -500, 500)))
            loss = w @ (np.logaddexp(0, sums) - y * sums)
            return np.concatenate([[loss], z.T @ (w * (p - y)), ((z.T * (w * p * (1 - p))) @ z).ravel()])

        return part

    best, step, lowest = np.zeros(size + 1), np.zeros(size + 1), np.inf
    for _ in range(passes):
        at = best + step
        sums = _total(rows, slopes(at)) / count
        loss = sums[0] + held @ at**2 / 2
        if loss > lowest:
            step = step / 2  # too far
            continue
        done, best, lowest = lowest - loss < 1e-10, at, loss
        if done:
            break
        curve = sums[size + 2 :].reshape(size + 1, size + 1) + np.diag(held + 1e-9)
        step = -np.linalg.solve(curve, sums[1 : size + 2] + held * at)
    weights = best[:-1] * scale
    return LogisticModel(dict(zip(features, weights.tolist(), strict=True)), float(best[-1] - weights @ mean))
