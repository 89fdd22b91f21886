"""Queries that clean the archive and report data quality for the archive and the feed."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import cleaning, quality
from wakeline.plans.etl import store_clean_positions
from wakeline.plans.monitoring import update_quality_history
from wakeline.sources import tables
from wakeline.sources.scratch import new_scratch_path


def clean_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cleaned position table, with missing values normalised and event time, day and grid cell added.

    Only reports without an MMSI or a valid timestamp are dropped; duplicates and implausible values are kept.
    """
    cleaned_positions, _ = store_clean_positions(
        tables.read_positions(spark, tables_dir), new_scratch_path(spark, "deployment")
    )
    return cleaned_positions


def dedupe_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate reports by vessel and timestamp, counting the duplicates and conflicts that inflate the rollups.

    The most complete report is kept as a whole row. A ``version_count`` above 1 indicates conflicting reports.
    """
    return cleaning.deduplicate(tables.read_positions(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the null, non-finite, out-of-range and valid values in each numeric column of the archive.

    Categories are mutually exclusive and sum to the row count. The ``is_fishing`` no-data sentinel is its own category.
    """
    return quality.column_quality(tables.read_positions(spark, tables_dir))


def daily_quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the data quality history: one row per day, with volume and completeness alerts.

    A day without reports is included if the previous day had any, so that outages are detected.
    """
    return update_quality_history(
        tables.read_positions(spark, tables_dir), new_scratch_path(spark, "deployment")
    )


def label_coverage_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute fishing label coverage and annotator disagreement per labelling batch.

    Batch names are matched exactly, so spelling variants appear as separate rows.
    """
    return quality.label_coverage(tables.read_positions(spark, tables_dir))


def feed_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile delivery delays per day to help choose the watermark delay for streaming detection.

    Buckets range from ``minute`` to ``older``; ``early`` and ``no_time`` hold reports with bad timestamps.
    """
    return quality.delay_profile(tables.feed(spark, tables_dir))
