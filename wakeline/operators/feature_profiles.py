"""Profiling of training features: summary statistics, quantiles, correlation and drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, when

from wakeline.functions.values import explode_records
from wakeline.operators.features import DAY_FEATURES, Scaling

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# Accuracy for approx_percentile; the relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 4000

# Bin edges of the drift histogram, as z-scores relative to the training data.
DRIFT_BIN_EDGES = (-2, -1, -0.5, 0, 0.5, 1, 2)
# Pseudocount added to every bin to avoid log(0) for empty bins.
BIN_SMOOTHING = 0.5
DRIFT_DATASETS = ("old", "new")


def feature_statistics(
    vessel_days: DataFrame, features: Sequence[str] = DAY_FEATURES
) -> DataFrame:
    """Compute each feature's null count and its summary statistics after filling nulls with 0.

    ``range_share`` is the feature's expected share of the cuts in a forest trained on unscaled data.
    """
    imputed_exprs = {name: f"coalesce(double({name}), 0D)" for name in features}
    total_range_sql = " + ".join(
        f"(max({expr}) - min({expr}))" for expr in imputed_exprs.values()
    )
    profiles = explode_records(
        {
            "feature": f"'{name}'",
            "feature_no": str(feature_no),
            "row_count": "count(*)",
            "filled_count": f"count(*) - count({name})",
            "mean_value": f"avg({expr})",
            "std_value": f"stddev_samp({expr})",
            "min_value": f"min({expr})",
            "max_value": f"max({expr})",
        }
        for feature_no, (name, expr) in enumerate(imputed_exprs.items(), start=1)
    )
    return (
        vessel_days.select(F.expr(f"{total_range_sql} AS total_range"), profiles)
        .withColumn(
            "range_share", F.expr("try_divide(max_value - min_value, total_range)")
        )
        .drop("total_range")
    )


def feature_quantiles(
    vectors: DataFrame, features: Sequence[str] = DAY_FEATURES
) -> DataFrame:
    """Compute approximate quantiles per feature from mergeable sketches. Each quantile is an observed value."""
    probabilities_sql = ", ".join(
        f"{probability}D" for probability in QUANTILES.values()
    )
    summaries = explode_records(
        {
            "feature": f"'{name}'",
            "row_count": "count(*)",
            "quantiles": f"approx_percentile({name}, array({probabilities_sql}), {QUANTILE_ACCURACY})",
        }
        for name in features
    )
    return vectors.select(summaries).selectExpr(
        "feature",
        "row_count",
        *[f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)],
    )


def feature_correlations(vectors: DataFrame, scaling: Scaling) -> DataFrame:
    """Compute the Pearson correlation of each feature pair, or null if either feature is constant.

    Uses the mean product of standardised values, which needs one sum per pair and avoids catastrophic cancellation.
    """
    features = list(scaling.means)
    features_sql = ", ".join(features)
    # A row of zeros leaves the sums unchanged but keeps all pairs in the result when the input is empty.
    zero_row = vectors.sparkSession.range(1).selectExpr(
        *[f"0D AS {name}" for name in features]
    )
    products = (
        scaling.apply(vectors.select(*features))
        .unionByName(zero_row)
        .selectExpr(*features, f"posexplode(array({features_sql})) AS (a, value)")
        .groupBy("a")
        .agg(
            F.expr(
                f"array({', '.join(f'sum(value * {name})' for name in features)}) AS products"
            )
        )
        .selectExpr("a", "posexplode(products) AS (b, product)")
        .filter("a < b")
    )
    feature_names = lit(features)
    has_variance = lit([bool(scaling.deviations[name]) for name in features])
    correlation = F.expr(
        f"greatest(-1D, least(1D, try_divide(product, {scaling.row_count - 1})))"
    )
    return products.select(
        get(feature_names, "a").alias("feature_a"),
        get(feature_names, "b").alias("feature_b"),
        when(get(has_variance, "a") & get(has_variance, "b"), correlation).alias(
            "correlation"
        ),
        F.expr(f"{scaling.row_count}L AS row_count"),
    )


def feature_drift(
    reference: DataFrame, current: DataFrame, scaling: Scaling
) -> DataFrame:
    """Compute each feature's population stability index (PSI) for ``current`` against ``reference``.

    ``scaling`` must have been fitted on ``reference``.
    """
    features = list(scaling.means)
    bins = range(len(DRIFT_BIN_EDGES) + 1)

    def build_feature_record(name: str) -> dict[str, Column]:
        mean = lit(scaling.means[name])
        stddev = lit(scaling.deviations[name] or None).cast("double")
        return {
            "feature": lit(name),
            "value": col(name),
            "mean": mean,
            "deviation": stddev,
        }

    # The 'neither' placeholder row keeps all features in the result when both inputs are empty.
    combined = (
        reference.withColumn("side", lit("old"))
        .unionByName(current.withColumn("side", lit("new")))
        .unionByName(
            reference.sparkSession.sql("SELECT 'neither' AS side"),
            allowMissingColumns=True,
        )
    )
    bin_expr = F.expr(
        " + ".join(
            f"int(value >= mean + {edge}D * deviation)" for edge in DRIFT_BIN_EDGES
        )
    )
    histogram = (
        combined.select("side", explode_records(map(build_feature_record, features)))
        .groupBy("feature", "side", bin_expr.alias("bin"))
        .agg(count("*").alias("days"), F.sum("value").alias("total"))
    )

    def count_sql(side: str, filter_sql: str = "true") -> str:
        return f"sum(IF(side = '{side}' AND {filter_sql}, days, 0))"

    def proportion_sql(side: str, bin_index: int) -> str:
        return f"(({count_sql(side, f'bin = {bin_index}')} + {BIN_SMOOTHING}D) / ({count_sql(side)} + {BIN_SMOOTHING * len(bins)}D))"

    proportions = [
        (proportion_sql("new", bin_index), proportion_sql("old", bin_index))
        for bin_index in bins
    ]
    psi_sql = " + ".join(
        f"({actual} - {expected}) * ln({actual} / {expected})"
        for actual, expected in proportions
    )
    return histogram.groupBy("feature").agg(
        *[F.expr(f"{count_sql(side)} AS {side}_count") for side in DRIFT_DATASETS],
        *[
            F.expr(
                f"try_divide(sum(IF(side = '{side}', total, 0)), {count_sql(side)}) AS {side}_mean"
            )
            for side in DRIFT_DATASETS
        ],
        F.expr(
            f"IF({count_sql('new', 'bin IS NOT NULL')} > 0, {psi_sql}, NULL) AS psi"
        ),
    )
