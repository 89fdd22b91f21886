"""Normalise missing values, derive keys and deduplicate reports by vessel and timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull

from wakeline.functions.geo import grid_cell
from wakeline.functions.times import (
    is_valid_epoch,
    epoch_to_timestamp,
    date_to_epoch,
    utc_day,
)
from wakeline.functions.values import finite_or_null
from wakeline.schema import REPORT_KEY_TIME_FIRST, MEASURES, REPORT_KEY


def with_finite_measures(reports: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with nulls, which aggregates ignore rather than propagate."""
    return reports.withColumns({name: finite_or_null(name) for name in MEASURES})


def filter_valid_keys(reports: DataFrame) -> DataFrame:
    """Keep reports with a non-null ``mmsi`` and a timestamp in years 1 to 9999."""
    return reports.filter(isnotnull("mmsi")).filter(is_valid_epoch())


def prepare_reports(reports: DataFrame) -> DataFrame:
    """Drop invalid keys, null out non-finite measures and add the UTC ``day``. Most daily processing starts here."""
    return with_finite_measures(filter_valid_keys(reports)).withColumn("day", utc_day())


def clean_positions(reports: DataFrame, grid_size: float = 1.0) -> DataFrame:
    """Keep reports with valid keys, drop ``source``, and add event time, day and grid cell columns."""
    return (
        with_finite_measures(filter_valid_keys(reports.drop("source")))
        .withColumns({"event_time": epoch_to_timestamp(), "day": utc_day()})
        .withColumns({"date_float_ts": date_to_epoch(), **grid_cell(grid_size)})
    )


def select_best_reports(reports: DataFrame) -> DataFrame:
    """Select the most complete report per vessel and timestamp, breaking ties by lowest measures, then gear."""
    best = (
        prepare_reports(reports).groupBy(*REPORT_KEY_TIME_FIRST).agg(_best_report_agg())
    )
    return best.select(*REPORT_KEY, *_report_columns())


def deduplicate(reports: DataFrame) -> DataFrame:
    """Deduplicate as in :func:`select_best_reports`, adding counts of input reports and distinct versions per key."""
    versions = (
        prepare_reports(reports)
        .groupBy(*REPORT_KEY_TIME_FIRST, *MEASURES)
        .agg(expr("min(gear) AS gear"), expr("count(*) AS copies"))
    )
    best = versions.groupBy(*REPORT_KEY_TIME_FIRST).agg(
        _best_report_agg(),
        expr("sum(copies) AS report_count"),
        expr("count(*) AS version_count"),
    )
    return best.select(*REPORT_KEY, *_report_columns(), "report_count", "version_count")


def _best_report_agg() -> Column:
    """Build the aggregate that selects the best report. Unlike a window, it reduces duplicates before the shuffle.

    Null measures are encoded as infinity so that they sort last.
    """
    null_count = " + ".join(f"int({name} IS NULL)" for name in MEASURES)
    measures = ", ".join(
        f"coalesce({name}, double('inf')) AS {name}" for name in MEASURES
    )
    return expr(f"min(struct({null_count} AS missing, {measures}, gear)) AS best")


def _report_columns() -> list[Column]:
    return [
        *(finite_or_null(f"best.{name}").alias(name) for name in MEASURES),
        expr("best.gear AS gear"),
    ]
