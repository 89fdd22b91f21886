"""Queries that train isolation forests on the archive, score it and evaluate the results."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from wakeline.forest.model import Forest
from wakeline.forest.training import ForestSettings, draw_samples
from wakeline.operators import anomalies, evaluation, rollups, tracks
from wakeline.operators.features import (
    DAY_FEATURES,
    Scaling,
    feature_vectors,
    with_motion_features,
)
from wakeline.plans import detection, training
from wakeline.plans.layout import AGGREGATED
from wakeline.plans.retraining import run_monthly_retraining
from wakeline.plans.tuning import run_tuning
from wakeline.schema import GRID_CELL_KEY, DAY_KEY
from wakeline.sources import tables
from wakeline.sources.export import publish_export
from wakeline.sources.scratch import materialise, new_scratch_path
from wakeline.sources.storage import join_path

CELL_FEATURES = (*rollups.COMMON_MEASURES, "time_in_cell_hours")
VERDICT = ("score", "threshold", "is_anomaly")


class ArchiveRun:
    """Anomaly detection pipeline over the archive in a scratch deployment, with lazily computed, cached steps."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.reports = tables.read_positions(spark, tables_dir)
        self.base_folder = new_scratch_path(spark, "deployment")
        self.registry = training.get_model_registry(spark, self.base_folder)
        self.model_folder = self.registry.folder_of("archive-forest")

    @cached_property
    def days(self) -> DataFrame:
        return materialise(rollups.vessel_days(self.reports))

    @cached_property
    def vectors(self) -> DataFrame:
        return feature_vectors(self.days)

    @cached_property
    def forest(self) -> Forest:
        Forest.train(self.vectors, DAY_KEY, self.model_folder)
        return Forest.load(self.spark, self.model_folder)

    @cached_property
    def scores(self) -> DataFrame:
        return detection.publish_scores(self.days, self.forest, self.base_folder)

    @cached_property
    def flags(self) -> DataFrame:
        return detection.calibrate_threshold(self.scores, self.forest)

    def calibrated_forest(self) -> Forest:
        """Calibrate the threshold on the archive, save it with the model and return the forest."""
        detection.calibrate_threshold(self.scores, self.forest)
        return self.forest


def train_anomaly_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the training job on the archive export and return its model registry record."""
    base_dir = new_scratch_path(spark, "deployment")
    publish_export(
        rollups.vessel_days(tables.read_positions(spark, tables_dir)),
        join_path(base_dir, AGGREGATED),
    )
    training.run_training(spark, base_dir)
    record = (
        training.get_model_registry(spark, base_dir)
        .current_record()
        .drop("model_month", "threshold", "metrics")
    )
    return record.withColumn(
        "feature_columns_used", array_join("feature_columns_used", ",")
    )


def tree_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a deterministic uniform training sample of 256 vessel-days for each of the 100 trees."""
    keys = materialise(
        rollups.vessel_days(tables.read_positions(spark, tables_dir)).select(*DAY_KEY)
    )
    samples = draw_samples(
        keys.withColumn("forest", lit("archive")),
        DAY_KEY,
        lit(keys.count()),
        ForestSettings(),
    )
    return samples.select("tree", *DAY_KEY)


def forest_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the forest trained on the archive as a node table for auditing or export.

    Node paths start at the root ``T``; rows at or below the split value go to ``L`` and the rest to ``R``.
    """
    return ArchiveRun(spark, tables_dir).forest.describe_nodes()


def forest_feature_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the splits per feature in the forest trained on the archive, to identify rarely used features."""
    return ArchiveRun(spark, tables_dir).forest.describe_cuts()


def score_vessel_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every vessel-day with the saved forest; higher scores are more anomalous."""
    return ArchiveRun(spark, tables_dir).scores.drop("model_name")


def flag_anomalous_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish and return the vessel-days that score more than three standard deviations above the mean."""
    run = ArchiveRun(spark, tables_dir)
    return detection.publish_anomalies(run.flags, run.days, run.base_folder)


def anomaly_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group consecutive flagged days into episodes so that each incident is investigated once."""
    return anomalies.find_anomaly_episodes(ArchiveRun(spark, tables_dir).flags)


def rank_anomalous_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all vessels by the frequency and severity of their anomalous days."""
    return anomalies.rank_vessels(ArchiveRun(spark, tables_dir).flags)


def top_anomaly_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw reports of the 100 highest-scoring vessel-days for analyst review."""
    run = ArchiveRun(spark, tables_dir)
    return anomalies.top_day_reports(run.scores, run.reports)


def explain_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explain each flagged day by feature ablation: rescore it with one feature at a time set to the fleet mean."""
    run = ArchiveRun(spark, tables_dir)
    flagged_vectors = run.vectors.join(
        run.flags.filter("is_anomaly").select(*DAY_KEY, "score"), list(DAY_KEY)
    )
    return anomalies.explain_days(
        materialise(flagged_vectors), Scaling.fit(run.vectors).means, run.forest.score
    )


def anomaly_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the anomaly rate among the vessel-days that visit each one-degree cell."""
    run = ArchiveRun(spark, tables_dir)
    return anomalies.find_hotspots(run.flags, run.reports)


def score_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and flag vessels with a forest trained on the per-vessel rollup."""
    vectors = feature_vectors(
        rollups.vessels(tables.read_positions(spark, tables_dir)), ["mmsi"]
    )
    flags = detection.find_outliers(
        vectors, ["mmsi"], new_scratch_path(spark, "vessel-forest")
    )
    return flags.selectExpr(
        "mmsi", "bigint(position_count) AS position_count", *VERDICT
    )


def score_vessel_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and flag behaviour by location with a forest trained on the standardised vessel-cell rollup."""
    cells = rollups.aggregate_vessel_cells(
        tables.read_positions(spark, tables_dir)
    ).withColumn("reports", col("position_count"))
    key_cols = ["mmsi", *GRID_CELL_KEY, "reports"]
    vectors = feature_vectors(cells, key_cols, CELL_FEATURES)
    flags = detection.find_outliers(
        vectors, key_cols, new_scratch_path(spark, "cell-forest"), standardise=True
    )
    return flags.selectExpr(
        "mmsi", *GRID_CELL_KEY, "reports AS position_count", *VERDICT
    )


def score_standardised_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and flag vessel-days on standardised features, giving speed and course the same weight as distances."""
    vectors = feature_vectors(
        rollups.vessel_days(tables.read_positions(spark, tables_dir))
    )
    flags = detection.find_outliers(
        vectors,
        DAY_KEY,
        new_scratch_path(spark, "standardised-forest"),
        standardise=True,
    )
    l2_norm_expr = f"sqrt({' + '.join(f'{name} * {name}' for name in DAY_FEATURES)})"
    return flags.selectExpr(*DAY_KEY, f"{l2_norm_expr} AS distance_from_mean", *VERDICT)


def score_days_with_motion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outliers among vessel-days when the forest also sees the track, which exposes false positions."""
    reports = tables.read_positions(spark, tables_dir)
    vectors = feature_vectors(
        with_motion_features(rollups.vessel_days(reports), tracks.daily_motion(reports))
    )
    flags = detection.find_outliers(
        vectors, DAY_KEY, new_scratch_path(spark, "motion-forest"), standardise=True
    )
    return flags.select(*DAY_KEY, *VERDICT)


def score_days_by_gear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and flag vessel-days with a separate forest and threshold per gear type.

    Each vessel is assigned the most frequent gear type in its reports.
    """
    flags = detection.find_outliers_by_gear(
        tables.read_positions(spark, tables_dir),
        new_scratch_path(spark, "gear-forests"),
    )
    return flags.selectExpr(
        *DAY_KEY, "gear", "training_rows AS gear_days", "score", "is_anomaly"
    )


def evaluate_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the forest's accuracy, precision, recall, F-score and ROC AUC on analyst-labelled days."""
    return evaluation.evaluate_flags(
        ArchiveRun(spark, tables_dir).flags, _load_labels(spark, tables_dir)
    )


def tune_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid-search 12 combinations of tree count, sample size and scaling by ROC AUC, and save the best model."""
    run = ArchiveRun(spark, tables_dir)
    return run_tuning(run.vectors, _load_labels(spark, tables_dir), run.model_folder)


def tune_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare 11 candidate thresholds, selecting one by F-score on most vessels and testing it on the held-out rest."""
    return evaluation.tune_threshold(
        ArchiveRun(spark, tables_dir).scores, _load_labels(spark, tables_dir)
    )


def monthly_retraining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each vessel-day with a model trained only on the previous month.

    Training requires at least 30 vessel-days in a month; otherwise the following month is not scored.
    """
    run = ArchiveRun(spark, tables_dir)
    return run_monthly_retraining(
        run.vectors, tables.positions_path(tables_dir), run.registry
    )


def model_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run monthly retraining and return each model's registry record: input, features, settings and threshold."""
    run = ArchiveRun(spark, tables_dir)
    run_monthly_retraining(run.vectors, tables.positions_path(tables_dir), run.registry)
    records = run.registry.records().drop(
        "rows_per_tree", "node_count", "etl_metadata_source", "metrics"
    )
    return records.withColumn(
        "feature_columns_used", array_join("feature_columns_used", ",")
    )


def _load_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.build_day_labels(tables.read_day_reviews(spark, tables_dir))
