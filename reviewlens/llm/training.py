"""What the classifiers share: bounded samples and a numpy optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.store import stored


def sampled(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen by a hash of doc_id: the same every time."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def examples(docs: DataFrame, chosen: DataFrame, name: str) -> DataFrame:
    """The texts of the ``chosen`` rows (a sample of bounded size), stored."""
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), name)


def descend(
    gradient: Callable[[list[np.ndarray], int], list[np.ndarray]],
    weights: list[np.ndarray],
    steps: int,
    rate: float = 0.01,
) -> list[np.ndarray]:
    """Minimise by Adam; ``gradient`` gets the weights and the step's number."""
    first = [np.zeros_like(w) for w in weights]
    second = [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        for w, g, m, v in zip(weights, gradient(weights, step), first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))
