"""Jobs that score rollups with an isolation forest and publish the anomalies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wakeline.errors import InputError
from wakeline.forest.grouped import GroupForests
from wakeline.forest.model import Forest
from wakeline.forest.training import ForestSettings
from wakeline.operators.anomalies import (
    ScoreSpread,
    group_threshold,
    with_anomaly_flags,
)
from wakeline.operators.deviation_rules import Z_SCORE_THRESHOLD
from wakeline.operators.features import select_feature_columns, feature_vectors
from wakeline.operators.rollups import most_common_gear, vessel_days
from wakeline.plans.layout import AGGREGATED, ANOMALIES, SCORES
from wakeline.plans.training import get_model_registry
from wakeline.schema import DAY_KEY
from wakeline.sources.export import read_exported_days
from wakeline.sources.publishing import publish_table, read_published_table
from wakeline.sources.scratch import broadcast_if_small, materialise
from wakeline.sources.storage import join_path

SCORE_SCHEMA = (
    "mmsi bigint, day date, position_count bigint, score double, model_name string"
)

# Columns included with each flagged vessel-day for analyst triage.
SUMMARY_COLUMNS = (
    "position_count",
    "avg_speed",
    "max_speed",
    "avg_distance_from_port",
    "avg_lat",
    "avg_lon",
)


def run_scoring(
    spark: SparkSession, base_folder: str, days: DataFrame | None = None
) -> DataFrame:
    """Score ``days`` (default: the deployment's export) with the current model and publish the scores."""
    return publish_scores(
        _resolve_vessel_days(days, spark, base_folder),
        get_model_registry(spark, base_folder).current(),
        base_folder,
    )


def run_flagging(
    spark: SparkSession,
    base_folder: str,
    k: float = Z_SCORE_THRESHOLD,
    days: DataFrame | None = None,
) -> DataFrame:
    """Calibrate the current model's threshold from its published scores and publish the vessel-days above it."""
    forest = get_model_registry(spark, base_folder).current()
    flags = calibrate_threshold(_read_scores(forest, base_folder), forest, k)
    return publish_anomalies(
        flags, _resolve_vessel_days(days, spark, base_folder), base_folder
    )


def read_flags(spark: SparkSession, base_folder: str) -> DataFrame:
    """Read a deployment's published scores and add anomaly flags using the current model's threshold."""
    forest = get_model_registry(spark, base_folder).current()
    return with_anomaly_flags(
        _read_scores(forest, base_folder), forest.load_threshold()
    )


def score_days(days: DataFrame, forest: Forest) -> DataFrame:
    """Score each vessel-day and add the model name. The input features must match the model's exactly."""
    features = select_feature_columns(days.columns, DAY_KEY)
    if features != forest.features:
        raise InputError(
            f"model {forest.name} expects the features {forest.features}, but the input has {features}"
        )
    vectors = feature_vectors(
        days.withColumn("reports", col("position_count")),
        [*DAY_KEY, "reports"],
        features,
    )
    scores = forest.score(vectors, DAY_KEY).selectExpr(
        *DAY_KEY, "reports AS position_count", "score"
    )
    return scores.withColumn("model_name", lit(forest.name))


def publish_scores(days: DataFrame, forest: Forest, base_folder: str) -> DataFrame:
    """Score every vessel-day, overwrite the table under ``scores/`` and return it."""
    return publish_table(score_days(days, forest), join_path(base_folder, SCORES))


def calibrate_threshold(
    scores: DataFrame, forest: Forest, k: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Save a model threshold ``k`` standard deviations above the mean score and return ``scores`` with anomaly flags."""
    threshold = ScoreSpread.of(scores).threshold(k)
    forest.save_threshold(threshold)
    return with_anomaly_flags(scores, threshold)


def publish_anomalies(flags: DataFrame, days: DataFrame, base_folder: str) -> DataFrame:
    """Overwrite the table under ``anomalies/`` with the flagged vessel-days and return it."""
    anomalies = flags.filter("is_anomaly").select(*DAY_KEY, "score", "threshold")
    enriched_anomalies = anomalies.join(
        days.select(*DAY_KEY, *SUMMARY_COLUMNS), list(DAY_KEY)
    )
    return publish_table(enriched_anomalies, join_path(base_folder, ANOMALIES))


def find_outliers(
    vectors: DataFrame,
    keys: Sequence[str],
    model_folder: str,
    settings: ForestSettings = ForestSettings(),
    standardise: bool = False,
) -> DataFrame:
    """Train and save a forest on any rollup's feature vectors, then score and flag them with the reloaded model."""
    materialised_vectors = materialise(vectors)
    if materialised_vectors.isEmpty():
        return with_anomaly_flags(
            materialised_vectors.withColumn("score", lit(0.0)), None
        )
    Forest.train(materialised_vectors, keys, model_folder, settings, standardise)
    forest = Forest.load(vectors.sparkSession, model_folder)
    return calibrate_threshold(
        materialise(forest.score(materialised_vectors, keys)), forest
    )


def find_outliers_by_gear(
    reports: DataFrame,
    model_folder: str,
    settings: ForestSettings = ForestSettings(),
    k: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Score and flag vessel-days using a separate model and threshold for each gear type."""
    vectors = materialise(
        feature_vectors(vessel_days(reports)).join(most_common_gear(reports), "mmsi")
    )
    forests = GroupForests.train(vectors, DAY_KEY, "gear", model_folder, settings)
    scores = materialise(forests.score(vectors, DAY_KEY))
    thresholds = broadcast_if_small(scores.groupBy("gear").agg(group_threshold(k)))
    return with_anomaly_flags(scores.join(thresholds, "gear"), col("threshold"))


def _resolve_vessel_days(
    days: DataFrame | None, spark: SparkSession, base_folder: str
) -> DataFrame:
    return (
        read_exported_days(spark, join_path(base_folder, AGGREGATED))
        if days is None
        else days
    )


def _read_scores(forest: Forest, base_folder: str) -> DataFrame:
    scores = read_published_table(
        forest.spark, join_path(base_folder, SCORES), SCORE_SCHEMA
    )
    if any(row.model_name != forest.name for row in scores.take(1)):
        raise InputError(
            f"the published scores are not those of model {forest.name}; score with it first"
        )
    return scores
