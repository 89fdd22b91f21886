"""Supervised models that impute missing fishing activity and gear type labels."""

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    floor,
    get,
    lit,
    log2,
    struct,
    when,
)

from wakeline.functions.geo import floor_to_grid
from wakeline.functions.values import finite_or_null, valid_or_null
from wakeline.operators.cleaning import select_best_reports
from wakeline.operators.evaluation import IS_HELD_OUT
from wakeline.operators.features import feature_vectors
from wakeline.operators.rollups import most_common_gear
from wakeline.operators.sampling import DEFAULT_SEED
from wakeline.operators.tracks import PORT_RADIUS_METRES
from wakeline.partitioning import repartition_deterministically
from wakeline.schema import REPORT_KEY, UNKNOWN_GEAR
from wakeline.sources.scratch import broadcast_if_small, materialise

# Bin width for the fishing model's speed feature.
SPEED_BIN_KNOTS = 0.5

# The gear model's features include the fraction of time at sea that a vessel spends below each of these speeds.
SPEED_THRESHOLDS_KNOTS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12)


def predict_fishing_probabilities(
    reports: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the ``label``, ``split`` and predicted fishing probability per vessel and timestamp.

    The features are gear type and binned speed and distances. They have few distinct combinations regardless of
    archive size, so the model trains on label counts aggregated over all training reports and predicts once per
    combination. The baseline is the fishing rate per whole knot, which captures any pattern in speed, including
    receiver codes and missing speeds. A random forest then fits the residuals from that baseline.
    """
    feature_cols = ["gear", "has_speed", "speed_band", "port_band", "shore_band"]
    binned_reports = materialise(
        select_best_reports(reports)
        .select(
            *REPORT_KEY,
            "gear",
            finite_or_null("speed").isNotNull().alias("has_speed"),
            floor_to_grid("speed", SPEED_BIN_KNOTS).alias("speed_band"),
            _distance_bin("distance_from_port").alias("port_band"),
            _distance_bin("distance_from_shore").alias("shore_band"),
            (valid_or_null("is_fishing") > 0).cast("int").alias("label"),
        )
        .withColumn("speed_band", finite_or_null("speed_band"))
        .fillna(-1, feature_cols)
        .withColumn("split", _assign_split("label"))
    )
    training_label = when(col("split") == "train", col("label")).alias("label")
    counts = materialise(
        binned_reports.groupBy(*feature_cols, training_label).agg(
            count("*").alias("weight")
        )
    )
    gears = _collect_categories(counts.filter("label IS NOT NULL"), "gear")
    if not gears:
        return binned_reports.select(
            *REPORT_KEY, "split", "label", lit(0.5).alias("fishing_probability")
        )

    training = counts.filter("label IS NOT NULL")
    speed_key = struct("has_speed", floor_to_grid("speed_band", 1.0).alias("knots"))
    fishing_rate = (F.sum(col("label") * col("weight")) / F.sum("weight")).alias(
        "knot_share"
    )
    baselines = broadcast_if_small(
        training.groupBy(speed_key.alias("knot")).agg(fishing_rate)
    )
    overall_rate = training.agg(fishing_rate).first().knot_share

    def with_baseline(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("knot", speed_key)
            .join(baselines, "knot", "left")
            .fillna({"knot_share": overall_rate})
        )

    def with_features(df: DataFrame) -> DataFrame:
        # Index 0 represents a gear type not seen in training.
        indexed = df.withColumn("gear_no", array_position(lit(gears), col("gear")))
        indexed = indexed.withMetadata("gear_no", _nominal_metadata(len(gears) + 1))
        return _assemble_features(indexed, ["gear_no", "knot_share", *feature_cols[2:]])

    training = repartition_deterministically(
        with_baseline(training), [*feature_cols, "label"]
    )
    model = RandomForestRegressor(
        labelCol="excess",
        weightCol="weight",
        numTrees=20,
        maxDepth=7,
        maxBins=max(64, len(gears) + 1),
        bootstrap=False,
        featureSubsetStrategy="4",
        minWeightFractionPerNode=0.002,
        seed=seed,
    ).fit(
        with_features(training.withColumn("excess", col("label") - col("knot_share")))
    )
    predictions = model.transform(
        with_features(with_baseline(counts.select(*feature_cols).distinct()))
    )
    probability = F.expr(
        "greatest(0, least(1, knot_share + prediction)) AS fishing_probability"
    )
    return binned_reports.join(
        broadcast_if_small(predictions.select(*feature_cols, probability)), feature_cols
    ).select(*REPORT_KEY, "split", "label", "fishing_probability")


def predict_gears(reports: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return each vessel's ``known_gear``, ``split`` and the gear a random forest predicts from its movement."""
    vectors = feature_vectors(_build_movement_features(reports), keys=["mmsi"])
    feature_cols = vectors.columns[1:]
    known_gears = most_common_gear(
        reports.filter(col("gear") != UNKNOWN_GEAR)
    ).withColumnRenamed("gear", "known_gear")
    vessels = materialise(
        vectors.join(known_gears, "mmsi", "left").withColumn(
            "split", _assign_split("known_gear")
        )
    )
    training = vessels.filter("split = 'train'")
    gears = _collect_categories(training, "known_gear")
    if not gears:
        return vessels.selectExpr(
            "mmsi", "split", "known_gear", "string(NULL) AS predicted_gear"
        )

    # Declare at least three classes: Spark 4.1 cannot serialise a binary classifier for its tasks once the session
    # has observed metrics.
    labelled = (
        repartition_deterministically(training, ["mmsi"])
        .withColumn("label", array_position(lit(gears), col("known_gear")) - 1)
        .withMetadata("label", _nominal_metadata(max(len(gears), 3)))
    )
    forest = RandomForestClassifier(
        numTrees=50, maxDepth=7, featureSubsetStrategy="onethird", seed=seed
    )
    predictions = forest.fit(_assemble_features(labelled, feature_cols)).transform(
        _assemble_features(vessels, feature_cols)
    )
    predicted_gear = get(lit(gears), F.expr("int(prediction)")).alias("predicted_gear")
    return predictions.select("mmsi", "split", "known_gear", predicted_gear)


def _build_movement_features(reports: DataFrame) -> DataFrame:
    measures = ("speed", "distance_from_port", "distance_from_shore")
    at_sea = f"FILTER (WHERE distance_from_port > {PORT_RADIUS_METRES})"
    feature_exprs = {
        "port_distance": "avg(distance_from_port)",
        "port_distance_at_sea": f"avg(distance_from_port) {at_sea}",
        "port_distance_spread": "stddev_samp(distance_from_port)",
        "farthest_from_port": "max(distance_from_port)",
        "shore_distance_at_sea": f"avg(distance_from_shore) {at_sea}",
        "share_at_sea": f"count(*) {at_sea} / count(*)",
        "speed_at_sea": f"avg(speed) {at_sea}",
        "speed_spread": f"stddev_samp(speed) {at_sea}",
        **{
            f"share_below_{knots}": f"avg(int(speed < {knots})) {at_sea}"
            for knots in SPEED_THRESHOLDS_KNOTS
        },
    }
    # Cast to single precision to drop the low-order digits, where floating-point sums depend on row order.
    return (
        reports.filter("mmsi IS NOT NULL")
        .withColumns({name: valid_or_null(name) for name in measures})
        .groupBy("mmsi")
        .agg(
            *[
                F.expr(f"float({expr}) AS {name}")
                for name, expr in feature_exprs.items()
            ]
        )
    )


def _distance_bin(distance_col: str) -> Column:
    """Bin a distance on a log scale, with bin widths that start at 1 km and double."""
    return floor(log2(valid_or_null(distance_col) / 1000 + 1))


def _assign_split(label_col: str) -> Column:
    return F.expr(
        f"CASE WHEN {label_col} IS NULL THEN 'unlabelled' WHEN {IS_HELD_OUT} THEN 'test' ELSE 'train' END"
    )


def _collect_categories(df: DataFrame, column: str) -> list[str]:
    return sorted(value for (value,) in df.select(column).distinct().collect())


def _nominal_metadata(num_categories: int) -> dict:
    """Build the MLlib column metadata that marks a feature or label as categorical."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_categories}}


def _assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
