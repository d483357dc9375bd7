"""Bounded, deterministic sampling of labelled rows, and shared utilities for training small models."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollferry.llm.rows import text_or_empty
from pollferry.operators.selection import top_n_per_key

_ROWS_PER_SLOT = 10


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, max_rows: int, *strata: str) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows per stratum by row hash.

    Rows are hashed into many buckets that each keep a few. A plain limit would send every task's top rows to one task.
    """
    rows_per_bucket = min(max_rows, _ROWS_PER_SLOT)
    bucketed = df.withColumn(
        "_slot", F.pmod(F.hash(*df.columns), F.lit(max_rows // rows_per_bucket))
    )
    return top_n_per_key(
        bucketed,
        [*strata, "_slot"],
        [F.xxhash64(*df.columns)],
        rows_per_bucket,
        "_rank",
    ).select(*df.columns)


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows of ``(doc_id, label)``, deduplicated by id.

    Rows with a null id or label are dropped, as are ids with conflicting labels.
    """
    non_null = labels.select("doc_id", F.col("label").cast("int")).dropna()
    label_ranges = non_null.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    consistent_labels = label_ranges.filter(F.col("label") == F.col("highest")).drop(
        "highest"
    )
    return bounded_sample(consistent_labels, max_rows)


def join_texts(sample: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``text`` onto a bounded sample by ``doc_id``. The sample is broadcast to avoid shuffling the texts."""
    return documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimiser (Kingma and Ba, ICLR 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._parameters = parameters
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one gradient update to each parameter."""
        self._steps += 1
        for parameter, first_moment, second_moment, gradient in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8)
            )
