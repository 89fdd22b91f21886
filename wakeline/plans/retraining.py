"""Monthly retraining: each month is scored by a forest trained only on the previous month."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, count, expr, lit, trunc

from wakeline.forest.model import Forest, read_nodes, save_forests
from wakeline.forest.registry import ModelRegistry
from wakeline.forest.scoring import score_in_shards
from wakeline.forest.training import ForestSettings, draw_samples, train_trees
from wakeline.operators.anomalies import group_threshold, with_anomaly_flags
from wakeline.operators.deviation_rules import Z_SCORE_THRESHOLD
from wakeline.operators.features import select_feature_columns
from wakeline.schema import DAY_KEY
from wakeline.sources.scratch import broadcast_if_small, materialise

MIN_TRAINING_DAYS = 30
RESULT_SCHEMA = "mmsi bigint, day date, model_month date, training_rows bigint, score double, threshold double, is_anomaly boolean"


def run_monthly_retraining(
    vectors: DataFrame,
    input_name: str,
    registry: ModelRegistry,
    settings: ForestSettings = ForestSettings(),
    k: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Train and register any missing monthly models, then score each vessel-day with the previous month's model.

    Model names combine the month with a hash of the training data and settings. Reruns therefore reuse completed
    models without registering duplicates, while a month with late-arriving reports gets a new model. All months are
    trained in one job and scored in another. ``vectors`` should be materialised.
    """
    spark = vectors.sparkSession
    features = select_feature_columns(vectors.columns, DAY_KEY)
    monthly_vectors = vectors.withColumn("model_month", trunc("day", "month"))
    model_months = broadcast_if_small(
        _assign_model_names(monthly_vectors, features, (*astuple(settings), float(k)))
    )
    forests = [
        Forest(
            spark,
            registry.folder_of(month.forest),
            settings,
            features,
            month.training_rows,
        )
        for month in model_months.collect()
    ]
    if not forests:
        return spark.createDataFrame([], RESULT_SCHEMA)

    def get_training_rows(selected_forests: Sequence[Forest]) -> DataFrame:
        return monthly_vectors.join(
            model_months.filter(
                col("forest").isin([forest.name for forest in selected_forests])
            ),
            "model_month",
        )

    if untrained := [forest for forest in forests if not forest.is_complete()]:
        samples = draw_samples(
            get_training_rows(untrained), DAY_KEY, col("training_rows"), settings
        )
        save_forests(
            untrained, train_trees(samples, features, settings), registry.folder
        )

    # Unregistered models also score their training month to calibrate their thresholds.
    registered_names = registry.names()
    unregistered = [forest for forest in forests if forest.name not in registered_names]
    calibration_rows = get_training_rows(unregistered).withColumn(
        "is_own_month", lit(True)
    )
    inference_rows = monthly_vectors.withColumn(
        "model_month", add_months("model_month", -1)
    ).join(model_months, "model_month")
    scoring_input = calibration_rows.unionByName(
        inference_rows.withColumn("is_own_month", lit(False))
    )
    scores = materialise(
        score_in_shards(scoring_input, DAY_KEY, features, read_nodes(forests)).drop(
            *features
        )
    )
    _register_models(
        unregistered, scores.filter("is_own_month"), input_name, registry, k
    )

    thresholds = registry.records().select(
        col("model_name").alias("forest"), "threshold"
    )
    inference_scores = scores.filter("NOT is_own_month").join(
        broadcast_if_small(thresholds), "forest"
    )
    return with_anomaly_flags(
        inference_scores.select(
            *DAY_KEY, "model_month", "training_rows", "score", "threshold"
        ),
        col("threshold"),
    )


def _assign_model_names(
    monthly_vectors: DataFrame, features: Sequence[str], settings: tuple
) -> DataFrame:
    """Return a model name and row count for each month with enough vessel-days.

    Features are cast to single precision so floating-point noise does not change the hash.
    """
    hash_inputs = ", ".join(
        [*map(str, settings), *DAY_KEY, *(f"float({name})" for name in features)]
    )
    return (
        monthly_vectors.groupBy("model_month")
        .agg(
            count("*").alias("training_rows"),
            expr(f"hex(bit_xor(xxhash64({hash_inputs}))) AS digest"),
        )
        .filter(col("training_rows") >= MIN_TRAINING_DAYS)
        .withColumn(
            "forest",
            expr("concat_ws('-', 'forest', left(string(model_month), 7), digest)"),
        )
        .drop("digest")
    )


def _register_models(
    forests: Sequence[Forest],
    scores: DataFrame,
    input_name: str,
    registry: ModelRegistry,
    k: float,
) -> None:
    forests_by_name = {forest.name: forest for forest in forests}
    for name, month, threshold in sorted(
        scores.groupBy("forest", "model_month").agg(group_threshold(k)).collect()
    ):
        forests_by_name[name].save_threshold(threshold)
        registry.add(
            forests_by_name[name],
            input_data_source=input_name,
            model_month=month.isoformat(),
            threshold=threshold,
        )
