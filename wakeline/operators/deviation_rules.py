"""Explainable z-score anomaly detectors that complement the forest model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    stddev_samp,
    unix_date,
    when,
)

from wakeline.functions.values import explode_records
from wakeline.operators.features import Scaling
from wakeline.schema import DAY_KEY

Z_SCORE_THRESHOLD = 3.0

BASELINE_DAYS = 30
MIN_BASELINE_DAYS = 7
# A vessel that is stationary for weeks has near-zero standard deviation; this floor bounds its z-score when it moves.
MIN_STDDEV_KNOTS = 0.1


def find_outlier_features(
    vectors: DataFrame, scaling: Scaling, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Return one row per vessel-day and feature whose absolute fleet-wide z-score exceeds ``threshold``."""
    z_scores = explode_records(
        {
            "feature": f"'{name}'",
            "feature_value": name,
            "z_score": scaling.z_score(name),
        }
        for name in scaling.means
    )
    return vectors.select(*DAY_KEY, z_scores).filter(F.abs("z_score") > threshold)


def score_by_max_z_score(vectors: DataFrame, scaling: Scaling) -> DataFrame:
    """Return each vessel-day's maximum absolute z-score across features as ``score``."""
    abs_z_scores_sql = ", ".join(
        f"abs({scaling.z_score(name)})" for name in scaling.means
    )
    return vectors.selectExpr(*DAY_KEY, f"greatest(0D, {abs_z_scores_sql}) AS score")


def compute_baseline_deviation(
    vessel_days: DataFrame, threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Compute the z-score of each day's mean speed against the same vessel's preceding month.

    The input is vessel-days, so each window partition has at most one row per calendar day.
    """
    baseline_window = (
        Window.partitionBy("mmsi")
        .orderBy(unix_date("day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    has_baseline = col("baseline_days") >= MIN_BASELINE_DAYS
    return (
        vessel_days.filter("avg_speed IS NOT NULL")
        .select(
            *DAY_KEY,
            "avg_speed",
            count("*").over(baseline_window).alias("baseline_days"),
            avg("avg_speed").over(baseline_window).alias("baseline_mean"),
            greatest(
                stddev_samp("avg_speed").over(baseline_window), lit(MIN_STDDEV_KNOTS)
            ).alias("deviation"),
        )
        .withColumn("baseline_mean", when(has_baseline, col("baseline_mean")))
        .withColumn("z_score", expr("(avg_speed - baseline_mean) / deviation"))
        .withColumn("is_unusual", has_baseline & (F.abs("z_score") > threshold))
        .drop("deviation")
    )
