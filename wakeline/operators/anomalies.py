"""Derive flags, rankings, maps and explanations from anomaly scores.

``scores`` is always a materialised table of ``mmsi``, ``day`` and ``score``; ``flags`` also has ``is_anomaly``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    min_by,
    row_number,
    stddev_samp,
    struct,
    unix_date,
)

from wakeline.functions.geo import grid_cell, has_valid_coordinates
from wakeline.functions.times import DAY, date_to_epoch
from wakeline.functions.values import explode_records
from wakeline.operators.cleaning import prepare_reports
from wakeline.operators.deviation_rules import Z_SCORE_THRESHOLD
from wakeline.operators.ordering import with_rank
from wakeline.schema import GRID_CELL_KEY, DAY_KEY
from wakeline.sources.scratch import broadcast_if_small

TOP_DAYS = 100


@dataclass(frozen=True)
class ScoreSpread:
    """The mean and sample standard deviation of a table's scores."""

    mean: float | None
    deviation: float | None

    @classmethod
    def of(cls, scores: DataFrame) -> "ScoreSpread":
        return cls(*scores.agg(_mean_score(), stddev_samp("score")).first())

    def threshold(self, k: float = Z_SCORE_THRESHOLD) -> float | None:
        """Return the mean plus ``k`` standard deviations, or ``None`` if there are fewer than two scores."""
        return None if self.deviation is None else self.mean + k * self.deviation


def group_threshold(k: float = Z_SCORE_THRESHOLD) -> Column:
    """Return :meth:`ScoreSpread.threshold` as an aggregate expression, for tables with scores from several models."""
    return (_mean_score() + k * stddev_samp("score")).alias("threshold")


def with_anomaly_flags(
    scores: DataFrame, threshold: Column | float | None
) -> DataFrame:
    """Add ``threshold`` and ``is_anomaly``, which is true only for scores strictly above the threshold."""
    with_threshold = scores.withColumn("threshold", lit(threshold).cast("double"))
    return with_threshold.withColumn(
        "is_anomaly", expr("coalesce(score > threshold, false)")
    )


def find_anomaly_episodes(flags: DataFrame) -> DataFrame:
    """Group each vessel's consecutive flagged days into episodes, so that each incident is investigated once."""
    # Gaps and islands: the date minus the row number is constant across consecutive dates.
    run_id = unix_date("day") - row_number().over(
        Window.partitionBy("mmsi").orderBy("day")
    )
    return (
        flags.filter("is_anomaly")
        .withColumn("run", run_id)
        .groupBy("mmsi", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("day_count"),
            F.max("score").alias("max_score"),
            _highest_scoring_day(),
        )
        .drop("run")
    )


def rank_vessels(flags: DataFrame) -> DataFrame:
    """Rank all vessels by number of flagged days, then by maximum score."""
    longest_runs = (
        find_anomaly_episodes(flags)
        .groupBy("mmsi")
        .agg(F.max("day_count").alias("longest_run"))
    )
    vessel_stats = flags.groupBy("mmsi").agg(
        expr("count(*) AS day_count"),
        expr("count_if(is_anomaly) AS flagged_days"),
        expr("avg(score) AS avg_score"),
        expr("max(score) AS max_score"),
        _highest_scoring_day(),
    )
    vessels = vessel_stats.join(longest_runs, "mmsi", "left").selectExpr(
        "mmsi",
        "day_count",
        "flagged_days",
        "coalesce(longest_run, 0) AS longest_run",
        "avg_score",
        "max_score",
        "worst_day",
    )
    return with_rank(
        vessels, [desc("flagged_days"), desc("max_score"), "mmsi"], "vessel_rank"
    )


def top_day_reports(
    scores: DataFrame, reports: DataFrame, top_n: int = TOP_DAYS
) -> DataFrame:
    """Return all reports for the ``top_n`` highest-scoring vessel-days, filtering the scan by their IDs and dates."""
    sort_keys = [desc("score"), *DAY_KEY]
    top_days = scores.select(*DAY_KEY, "score").orderBy(*sort_keys).limit(top_n)
    ranked = broadcast_if_small(
        top_days.withColumn("day_rank", row_number().over(Window.orderBy(*sort_keys)))
    )
    day_start = date_to_epoch()
    vessel_ids, min_start, max_start = ranked.agg(
        collect_set("mmsi"), F.min(day_start), F.max(day_start)
    ).first()
    in_period = col("timestamp").between(lit(min_start), lit(max_start) + DAY)
    return (
        prepare_reports(reports.filter(col("mmsi").isin(vessel_ids) & in_period))
        .join(ranked, list(DAY_KEY))
        .select(
            "day_rank", *DAY_KEY, "score", "timestamp", "lat", "lon", "speed", "course"
        )
    )


def explain_days(
    vectors: DataFrame,
    baselines: Mapping[str, float],
    score_fn: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Rescore each vessel-day with one feature at a time replaced by its typical value from ``baselines``.

    ``vectors`` holds the features and the original ``score``. The feature whose replacement lowers the score most
    gets rank 1.
    """
    replacements = explode_records(
        {
            "feature_no": str(index),
            "feature": f"'{name}'",
            "feature_value": name,
            "typical_value": lit(value),
        }
        for index, (name, value) in enumerate(baselines.items())
    )
    counterfactuals = (
        vectors.withColumnRenamed("score", "own_score")
        .select("*", replacements)
        .withColumns(
            {
                name: expr(f"IF(feature = '{name}', typical_value, {name})")
                for name in baselines
            }
        )
    )
    rank = row_number().over(
        Window.partitionBy(*DAY_KEY).orderBy("score_if_typical", "feature_no")
    )
    return (
        score_fn(counterfactuals, [*DAY_KEY, "feature_no"])
        .withColumnRenamed("score", "score_if_typical")
        .select(
            *DAY_KEY,
            "feature",
            "feature_value",
            "typical_value",
            expr("own_score AS score"),
            "score_if_typical",
            rank.alias("feature_rank"),
        )
    )


def find_hotspots(
    flags: DataFrame, reports: DataFrame, grid_size: float = 1.0
) -> DataFrame:
    """Count the vessel-days in each grid cell and compute the fraction that are flagged."""
    positions = prepare_reports(reports.filter(has_valid_coordinates())).withColumns(
        grid_cell(grid_size)
    )
    per_vessel = (
        positions.select(*DAY_KEY, *GRID_CELL_KEY)
        .distinct()
        .join(flags, list(DAY_KEY))
        .groupBy(*GRID_CELL_KEY, "mmsi")
        .agg(
            expr("count(*) AS days"),
            expr("count_if(is_anomaly) AS flagged"),
            expr("max(score) AS score"),
        )
    )
    return per_vessel.groupBy(*GRID_CELL_KEY).agg(
        expr("sum(days) AS vessel_days"),
        expr("count(*) AS vessel_count"),
        expr("sum(flagged) AS flagged_days"),
        expr("count_if(flagged > 0) AS flagged_vessels"),
        expr("sum(flagged) / sum(days) AS flagged_share"),
        expr("max(score) AS max_score"),
    )


def _highest_scoring_day() -> Column:
    return min_by("day", struct(-col("score"), "day")).alias("worst_day")


def _mean_score() -> Column:
    # Floating-point rounding can put the mean of identical scores below their value, which would flag them all.
    return expr("greatest(avg(score), min(score))")
