"""Prepare labelled training data for text classifiers."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32

from wakeline.errors import InputError
from wakeline.llm.corpus import sanitise_text
from wakeline.llm.frames import hash_sample, prepare_lookup
from wakeline.partitioning import repartition_by_keys
from wakeline.sources.scratch import materialise


@dataclass(frozen=True)
class Holdout:
    """Holdout split of documents where the CRC-32 of the decimal id, modulo ``folds``, equals ``remainder``."""

    folds: int
    remainder: int

    def contains_row(self) -> Column:
        """Return a predicate for holdout membership, which is false for null ids."""
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.remainder
        )


def sample_training_data(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` labelled documents, sampled by id hash.

    Labels other than 0 and 1 and rows with a null id are ignored. Duplicate ids are resolved by taking the mean label
    and the lexicographically smallest text.
    """
    if max_rows < 1:
        raise InputError(f"a training sample needs at least one row, not {max_rows}")
    label = col(label_col).cast("double")
    mean_labels = (
        labels.filter(label.isin(0, 1)).groupBy("doc_id").agg(avg(label).alias("label"))
    )
    matched_labels = materialise(
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = prepare_lookup(
        hash_sample(matched_labels, max_rows, col("doc_id"))
    )
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    # Grouping and repartitioning use the same key, so they share one shuffle. Each id already has only one label.
    deduplicated_texts = texts.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.min(sanitise_text()).alias("text")
    )
    return repartition_by_keys(deduplicated_texts, "doc_id")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, with add-one smoothing to keep them finite for empty or single-class input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
