"""Tests that the shortlist avoids a full shuffle of n-gram counts without changing the selected features."""

import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.llm.support import TOXIC_WORDS, generate_text
from wakeline.llm import toxicity

NUM_FEATURES = 16


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(toxicity, "CHARACTERS_PER_TASK", 10_000)


def make_training_sample(spark, insults: bool) -> DataFrame:
    """Build synthetic data with empty texts, duplicates and tied labels. Labels are noise if ``insults`` is false."""
    rng = random.Random(2)
    labels = [rng.choice([0.0, 0.0, 0.0, 0.5, 1.0]) for _ in range(300)]
    rows = [
        (
            label,
            f"{generate_text(n, 30)} {TOXIC_WORDS[n % 2] * (insults and label > 0)}",
        )
        for n, label in enumerate(labels)
    ]
    return spark.createDataFrame(
        [*rows, *rows[:9], (0.0, ""), (1.0, "")], "label double, text string"
    ).coalesce(4)


def get_features_and_shuffle_count(sample_df: DataFrame) -> tuple[dict, int]:
    """Return the selected features and the number of times all bucket counts were shuffled to select them."""
    with mock.patch.object(
        toxicity, "_counts_by_label", wraps=toxicity._counts_by_label
    ) as counts_spy:
        features = toxicity._select_ngram_features(sample_df, NUM_FEATURES)
    return vars(features), sum(
        call.args[1] is None for call in counts_spy.call_args_list
    )


@pytest.mark.parametrize(("insults", "full_counts"), [(True, 0), (False, 1)])
def test_falls_back_to_full_shuffle_only_when_no_bucket_is_predictive(
    spark, insults, full_counts
):
    sample_df = make_training_sample(spark, insults)
    with mock.patch.object(
        toxicity, "_shortlist", return_value=(np.array([0]), np.inf)
    ):
        expected, _ = get_features_and_shuffle_count(sample_df)
    actual, shuffle_count = get_features_and_shuffle_count(sample_df)
    np.testing.assert_equal(actual, expected)
    assert len(actual["buckets"]) == NUM_FEATURES and shuffle_count == full_counts


def test_buckets_outside_shortlist_score_below_upper_bound(spark):
    sample_df = make_training_sample(spark, insults=True)
    counts = toxicity._counts_by_label(sample_df).toPandas()
    for size in (4, 400):
        shortlist, upper_bound = toxicity._shortlist(
            sample_df, tasks=4, share=0.3, size=size
        )
        excluded = counts[~counts.bucket.isin(shortlist)]
        assert (
            toxicity._chi_squared(excluded.toxic, excluded.harmless, 0.3).max()
            < upper_bound
        )
