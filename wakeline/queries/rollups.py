"""Queries that aggregate and sample the archive and compare aggregation grains."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, row_number

from wakeline.operators import grains, rollups
from wakeline.operators.angles import corrected_vessel_days
from wakeline.operators.sampling import exact_sample
from wakeline.plans.etl import store_vessel_days
from wakeline.plans.exploration import run_grain_comparison, write_previews
from wakeline.schema import GRID_CELL_KEY
from wakeline.sources import tables
from wakeline.sources.scratch import new_scratch_path

SPOT_CHECK_ROWS = 500


def vessel_day_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the table of 20 aggregates per vessel and UTC day used for anomaly detection.

    Duplicates and implausible values are included, nulls are ignored, and standard deviations require two values.
    """
    daily_aggregates, _ = store_vessel_days(
        tables.read_positions(spark, tables_dir), new_scratch_path(spark, "aggregated")
    )
    return daily_aggregates


def vessel_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate each vessel's full history into one row: report count, speed, course and bounding box.

    Reports without a timestamp are included.
    """
    return rollups.vessels(tables.read_positions(spark, tables_dir))


def vessel_date_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute six basic aggregates per vessel and UTC date for exploratory analysis."""
    return rollups.aggregate_vessel_dates(tables.read_positions(spark, tables_dir))


def vessel_cell_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate by vessel and one-degree cell, including the hours between the first and last report in the cell.

    That interval includes any time spent outside the cell; use ``cell_visits`` for the actual dwell time.
    """
    return rollups.aggregate_vessel_cells(tables.read_positions(spark, tables_dir))


def vessel_half_degree_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate by vessel and half-degree cell, for coastal fleets that rarely leave a one-degree cell."""
    return rollups.aggregate_vessel_cells(
        tables.read_positions(spark, tables_dir), grid_size=0.5
    )


def vessel_day_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate vessel-days with circular statistics for course and longitude, excluding the fishing no-data sentinel.

    Courses 359 and 1 average to 0, and longitudes 179 and -179 span 2 degrees. The mean is null if angles cancel out.
    """
    return corrected_vessel_days(tables.read_positions(spark, tables_dir))


def gear_month_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute baseline statistics by gear type and month, with subtotals for each and a grand total.

    ``level`` identifies the grouping set. A vessel with two gear types is counted once in rows that cover both.
    """
    return rollups.gear_month_profile(tables.read_positions(spark, tables_dir))


def cell_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate fleet traffic per one-degree cell, including the most active vessel's share of reports."""
    return rollups.cell_traffic(tables.read_positions(spark, tables_dir))


def grain_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare row counts at the vessel, vessel-date and vessel-cell grains to help choose one.

    Each grain excludes only reports with a null in its own grouping keys. The job also writes a preview of each.
    """
    return run_grain_comparison(
        spark, tables.positions_path(tables_dir), new_scratch_path(spark, "previews")
    )


def grain_previews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first five rows of each grain in key order, read back from the three preview files."""
    previews = write_previews(
        tables.read_positions(spark, tables_dir), new_scratch_path(spark, "previews")
    )
    tagged_previews = [
        df.withColumn("grain", lit(grain)) for grain, df in previews.items()
    ]
    key_cols = ["mmsi", "date", *GRID_CELL_KEY]
    row_no = (
        row_number()
        .over(Window.partitionBy("grain").orderBy(*key_cols))
        .alias("row_no")
    )
    combined_previews = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_previews
    )
    return combined_previews.select(
        "grain", row_no, *key_cols, *rollups.COMMON_MEASURES
    )


def grid_size_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the vessel-cell grain at five grid sizes to find one not dominated by single-report groups."""
    return grains.compare_grid_sizes(tables.read_positions(spark, tables_dir))


def approx_grain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct vessels, vessel-days, vessel-cells and cells per gear type without running the full rollups.

    The row with a null gear is the grand total. Counts are exact up to 16,384 and have a standard error of 0.8%
    above that.
    """
    return grains.estimate_grain_counts(tables.read_positions(spark, tables_dir))


def rolling_active_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct active vessels per day and over trailing 7-day and 30-day windows."""
    return grains.rolling_active_vessels(tables.read_positions(spark, tables_dir))


def sample_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of exactly one million reports (or all, if fewer) for exploration."""
    return exact_sample(tables.read_positions(spark, tables_dir))


def spot_check_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 500 reports for manual inspection."""
    return exact_sample(tables.read_positions(spark, tables_dir), SPOT_CHECK_ROWS)
