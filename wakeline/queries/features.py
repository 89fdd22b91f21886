"""Queries for feature engineering, feature profiling and rule-based anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import deviation_rules, feature_profiles, features
from wakeline.operators.evaluation import build_day_labels, evaluate_cutoffs
from wakeline.operators.features import Scaling
from wakeline.operators.rollups import vessel_days
from wakeline.sources import tables
from wakeline.sources.scratch import materialise, new_scratch_path
from wakeline.sources.storage import join_path


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the 18 model features per vessel-day: its aggregates excluding timestamps, with nulls imputed as 0."""
    return features.feature_vectors(
        vessel_days(tables.read_positions(spark, tables_dir))
    )


def standardised_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale features to zero mean and unit variance so that distances and durations do not dominate speed and course.

    Constant features become 0. The scaling parameters are saved for reuse on new data.
    """
    vectors, scaling = _vectors_and_scaling(spark, tables_dir)
    path = join_path(new_scratch_path(spark, "models"), "scaling.json")
    scaling.save(spark, path)
    return Scaling.load(spark, path).apply(vectors)


def feature_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each feature's imputed value count, spread and range share (its weight in an unscaled forest)."""
    return feature_profiles.feature_statistics(
        vessel_days(tables.read_positions(spark, tables_dir))
    )


def feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each feature's typical range with five approximate quantiles over all vessel-days."""
    return feature_profiles.feature_quantiles(feature_vectors(spark, tables_dir))


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise correlations to find redundant features that the forest would overweight."""
    return feature_profiles.feature_correlations(
        *_vectors_and_scaling(spark, tables_dir)
    )


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the archive and the feed, to decide when to retrain.

    ``psi`` is the population stability index over eight bins defined by the archive's mean and standard deviation.
    """
    archive_vectors, scaling = _vectors_and_scaling(spark, tables_dir)
    feed_vectors = features.feature_vectors(vessel_days(tables.feed(spark, tables_dir)))
    return feature_profiles.feature_drift(archive_vectors, feed_vectors, scaling)


def sigma_rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return feature values more than three standard deviations from the fleet mean, as an interpretable detector."""
    return deviation_rules.find_outlier_features(
        *_vectors_and_scaling(spark, tables_dir)
    )


def sigma_rule_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the z-score rule on labelled days at five cutoffs, as a baseline for the forest."""
    scores = deviation_rules.score_by_max_z_score(
        *_vectors_and_scaling(spark, tables_dir)
    )
    return evaluate_cutoffs(
        scores, build_day_labels(tables.read_day_reviews(spark, tables_dir))
    )


def vessel_baseline_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare daily speed with the vessel's previous 30 days to find anomalies that a fleet-wide baseline misses.

    A day is scored only if at least seven days in that window have a non-null speed.
    """
    return deviation_rules.compute_baseline_deviation(
        vessel_days(tables.read_positions(spark, tables_dir))
    )


def _vectors_and_scaling(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, Scaling]:
    vectors = materialise(feature_vectors(spark, tables_dir))
    return vectors, Scaling.fit(vectors)
