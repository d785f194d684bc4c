"""Shared training utilities for the text models: labelled document sampling and the optimizer."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from wardlake.llm.batches import sanitize_text
from wardlake.operators.joins import MAX_BROADCAST_KEYS
from wardlake.sources.scratch import materialize


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_examples`` ids, sampled by hash.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null in either are dropped, and an id
    with multiple labels gets the highest one. The corpus is scanned but not shuffled.
    """
    labels_df = labels.select("doc_id", "label").dropna()
    labels_df = labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    labels_df = materialize(
        labels_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    if (n_labelled := labels_df.count()) > max_examples:
        uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
        candidates_df = labels_df.filter(
            uniform_hash <= (1.1 * max_examples + 100) / n_labelled
        )
        labels_df = candidates_df.orderBy(uniform_hash, "doc_id").limit(max_examples)
    if min(n_labelled, max_examples) <= MAX_BROADCAST_KEYS:
        labels_df = broadcast(labels_df)
    return docs.select("doc_id", sanitize_text("text").alias("text")).join(
        labels_df, "doc_id"
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates named arrays in place.

    The learning rate decays to zero after ``total_steps``.
    """

    def __init__(
        self,
        parameters: Mapping[str, np.ndarray],
        learning_rate: float,
        total_steps: int,
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = total_steps
        self._done = 0
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        step_size = self._rate * min(1.0, 3 * (1 - self._done / self._steps))
        self._done += 1
        step_size *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._parameters[name][...] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
