"""Model training job and pre-training export validation."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.forest.model import Forest
from wakeline.forest.registry import ModelRegistry
from wakeline.forest.training import ForestSettings
from wakeline.operators.anomalies import ScoreSpread, with_anomaly_flags
from wakeline.operators.deviation_rules import Z_SCORE_THRESHOLD
from wakeline.operators.evaluation import evaluate_flags
from wakeline.operators.features import DAY_FEATURES, feature_vectors
from wakeline.operators.sampling import COPY_KEY, with_copy_key
from wakeline.plans.etl import read_vessel_days
from wakeline.plans.layout import AGGREGATED, MODELS
from wakeline.schema import DAY_KEY
from wakeline.sources.export import (
    COLUMN_SOURCE_HEADER,
    Export,
    inspect_exports,
    filter_valid_vessel_days,
    open_export,
)
from wakeline.sources.scratch import materialise, scratch_scope
from wakeline.sources.storage import join_path

log = logging.getLogger(__name__)

TABLE_SCHEMA_SOURCE = "table schema"


def get_model_registry(spark: SparkSession, base_folder: str) -> ModelRegistry:
    """Return the model registry in a deployment's ``models/`` folder."""
    return ModelRegistry(spark, join_path(base_folder, MODELS))


def validate_exports(exports: DataFrame) -> DataFrame:
    """Return the training readiness and features of each export ``folder``. Invalid manifests only log a warning."""
    export_metadata = inspect_exports(exports)
    if fallback_count := export_metadata.filter(
        col("column_source") == COLUMN_SOURCE_HEADER
    ).count():
        log.warning(
            "%d exports have a missing, broken or empty manifest; using their CSV headers",
            fallback_count,
        )
    return export_metadata.selectExpr(
        "folder",
        "status",
        "column_source",
        "IF(status = 'ready', array_join(features, '|'), NULL) AS feature_columns",
        "IF(status = 'ready', size(features), 0) AS feature_count",
    )


def open_vessel_days(
    spark: SparkSession, base_folder: str, table_folder: str | None = None
) -> Export:
    """Load one vessel-day snapshot for training and scoring, from ``table_folder`` if set or the validated export."""
    if table_folder:
        return Export(
            materialise(read_vessel_days(spark, table_folder)),
            DAY_FEATURES,
            table_folder,
            TABLE_SCHEMA_SOURCE,
        )
    export = open_export(spark, join_path(base_folder, AGGREGATED))
    has_keys = {"mmsi", "date_float_ts"} <= set(export.rows.columns)
    return replace(
        export,
        rows=materialise(
            filter_valid_vessel_days(export.rows) if has_keys else export.rows
        ),
    )


def run_training(
    spark: SparkSession,
    base_folder: str,
    settings: ForestSettings = ForestSettings(),
    standardise: bool = False,
    days: Export | None = None,
    labels: DataFrame | None = None,
) -> Forest:
    """Train a forest on ``days`` (default: the export under ``aggregated/``) and deploy it to ``models/``.

    If ``labels`` is given, the registry entry also includes evaluation metrics for the labelled vessel-days.
    """
    registry = get_model_registry(spark, base_folder)
    metadata = {}
    with scratch_scope(spark):
        days = days or open_vessel_days(spark, base_folder)
        if set(DAY_KEY) <= set(days.rows.columns) - set(days.features):
            keys, vectors = DAY_KEY, feature_vectors(days.rows, DAY_KEY, days.features)
        else:
            keys, vectors = COPY_KEY, materialise(
                feature_vectors(with_copy_key(days.rows), COPY_KEY, days.features)
            )
        forest = Forest.train(
            vectors, keys, registry.new_model_folder(), settings, standardise
        )
        if labels is not None:
            scores = materialise(forest.score(vectors, keys).select(*keys, "score"))
            flags = with_anomaly_flags(
                scores, ScoreSpread.of(scores).threshold(Z_SCORE_THRESHOLD)
            )
            metadata["metrics"] = evaluate_flags(flags, labels).first().asDict()
    log.info("trained %s on %d vessel-days", forest.name, forest.training_rows)
    return registry.deploy(
        forest.folder,
        input_data_source=days.data_path,
        etl_metadata_source=days.column_source,
        **metadata,
    )
