"""Feature selection, imputation and standardisation."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log1p

from wakeline.errors import InputError
from wakeline.functions.aggregates import DAY_AGGREGATES
from wakeline.schema import DAY_KEY, NON_FEATURE_COLUMNS, quoted
from wakeline.sources.publishing import publish_json
from wakeline.sources.storage import Storage

# Means of equal values can differ by rounding error, so a feature with a relative range below this is constant.
ROUNDING_TOLERANCE = 1e-13


def select_feature_columns(
    columns: Iterable[str], keys: Sequence[str] = ()
) -> tuple[str, ...]:
    """Return the columns in their original order, excluding key, ID and time columns."""
    features = tuple(
        name for name in columns if name not in NON_FEATURE_COLUMNS and name not in keys
    )
    if not features:
        raise InputError("no feature remains once the id and time columns are left out")
    return features


DAY_FEATURES = select_feature_columns(DAY_AGGREGATES)


def feature_vectors(
    df: DataFrame, keys: Sequence[str] = DAY_KEY, features: Sequence[str] = ()
) -> DataFrame:
    """Select the keys and features, casting features to double and replacing null or non-finite values with 0.

    ``features`` defaults to all eligible columns.
    """
    quoted_names = map(quoted, features or select_feature_columns(df.columns, keys))
    return df.selectExpr(
        *keys,
        *[
            f"IF(abs({name}) < double('inf'), double({name}), 0D) AS {name}"
            for name in quoted_names
        ],
    )


def with_motion_features(vessel_days: DataFrame, motion: DataFrame) -> DataFrame:
    """Add daily track features: distance travelled, top implied speed, and reported vs. implied speed mismatch.

    The features are log-transformed so that a single bad position cannot dominate the fleet-wide scale.
    """
    return vessel_days.join(motion, list(DAY_KEY), "left").select(
        *vessel_days.columns,
        log1p("path_km").alias("log_path_km"),
        log1p("top_implied_knots").alias("log_top_implied_knots"),
        log1p(F.abs(col("avg_implied_knots") - col("avg_speed"))).alias(
            "log_speed_mismatch"
        ),
    )


def scaling_statistics(
    vectors: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``means`` and ``deviations`` arrays per group.

    The standard deviation is 0 for constant features and single-row groups.
    """
    mean_exprs, stddev_exprs = [], []
    for name in map(quoted, features):
        has_variance = (
            f"max({name}) - min({name}) > {ROUNDING_TOLERANCE} * abs(max({name}))"
        )
        mean_exprs.append(f"avg({name})")
        stddev_exprs.append(
            f"IF({has_variance} AND stddev_samp({name}) < double('inf'), stddev_samp({name}), 0D)"
        )
    return vectors.groupBy(*by).agg(
        expr("count(*) AS row_count"),
        expr(f"array({', '.join(mean_exprs)}) AS means"),
        expr(f"array({', '.join(stddev_exprs)}) AS deviations"),
    )


def standardise_within_groups(vectors: DataFrame, features: Sequence[str]) -> DataFrame:
    """Standardise rows that have been joined with their group's :func:`scaling_statistics`."""
    scaled_cols = {
        name: expr(
            f"coalesce(try_divide({quoted(name)} - get(means, {index}), get(deviations, {index})), 0D)"
        )
        for index, name in enumerate(features)
    }
    return vectors.withColumns(scaled_cols).drop("means", "deviations")


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and sample standard deviation, stored to scale new data consistently with the training data."""

    row_count: int
    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(
        cls, vectors: DataFrame, features: Sequence[str] = DAY_FEATURES
    ) -> "Scaling":
        stats = scaling_statistics(vectors, features).first()
        return cls(
            stats.row_count,
            dict(zip(features, stats.means)),
            dict(zip(features, stats.deviations)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaling":
        return cls(**Storage(spark).read_json(path))

    def save(self, spark: SparkSession, path: str) -> None:
        publish_json(spark, asdict(self), path)

    def z_score(self, feature: str) -> str:
        """Return a SQL expression for the feature's z-score, which is 0 if the feature is constant."""
        mean = self.means[feature]
        stddev = self.deviations[feature]
        return f"(({quoted(feature)} - {mean!r}D) / {stddev!r}D)" if stddev else "0D"

    def apply(self, vectors: DataFrame) -> DataFrame:
        return vectors.withColumns(
            {name: expr(self.z_score(name)) for name in self.means}
        )
