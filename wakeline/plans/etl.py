"""ETL jobs that load position reports and publish the derived tables and export."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit

from wakeline.errors import InputError
from wakeline.functions.aggregates import VESSEL_DAY_TYPES
from wakeline.operators.cleaning import clean_positions
from wakeline.operators.parsing import (
    validate_lines,
    good_reports,
    recover_reports,
    rejected_lines,
    roll_up_lines,
    with_gear,
)
from wakeline.operators.rollups import vessel_days
from wakeline.plans.layout import PROCESSED, QUARANTINE
from wakeline.schema import (
    ACCEPTED_HEADERS,
    UNKNOWN_GEAR,
    to_ddl,
    require_position_schema,
)
from wakeline.sources.export import publish_export, publish_manifest
from wakeline.sources.partitioned_table import PartitionedTable
from wakeline.sources.publishing import publish_table, read_published_table, replacing
from wakeline.sources.raw_files import read_raw_lines
from wakeline.sources.scratch import materialise, scratch_scope
from wakeline.sources.storage import join_path
from wakeline.sources.tables import read_parquet

log = logging.getLogger(__name__)

VESSEL_DAY_TABLE = "vessel_days.parquet"
POSITION_TABLE = "positions.parquet"


@dataclass(frozen=True)
class RowCounts:
    """Counts of the rows a job read, dropped or quarantined, and wrote."""

    read: int
    left_out: int
    written: int


def load_reports(spark: SparkSession, path: str) -> DataFrame:
    """Load reports with a ``gear`` column, from Parquet if the path ends in ``.parquet`` and from CSV otherwise.

    Invalid lines are dropped and their count is logged as a warning; use :func:`run_vessel_day_etl` to quarantine them.
    """
    if path.rstrip("/").endswith(".parquet"):
        reports = require_position_schema(read_parquet(spark, path))
        return (
            reports
            if "gear" in reports.columns
            else reports.withColumn("gear", lit(UNKNOWN_GEAR))
        )
    line_metrics = Observation()
    count_exprs = [
        "count_if(reason IS NULL) AS good",
        "count_if(reason != 'repeated_header') AS bad",
    ]
    validated_lines = validate_lines(read_raw_lines(spark, path)).observe(
        line_metrics, *map(expr, count_exprs)
    )
    reports = materialise(with_gear(good_reports(validated_lines)).drop("file_path"))
    if not line_metrics.get["good"]:
        raise InputError(
            f"no line under {path} loads; a file must start with the header {ACCEPTED_HEADERS[0]}"
        )
    if line_metrics.get["bad"]:
        log.warning(
            "%d lines under %s do not load and are left out",
            line_metrics.get["bad"],
            path,
        )
    return reports


def run_recovery(spark: SparkSession, input_path: str, output_folder: str) -> DataFrame:
    """Recover reports from rejected uploads, publish them as a Parquet table and return it."""
    return publish_table(
        with_gear(recover_reports(read_raw_lines(spark, input_path))), output_folder
    )


def run_vessel_day_etl(
    spark: SparkSession, input_path: str, output_folder: str, single_file: bool = False
) -> RowCounts:
    """Aggregate raw CSV uploads into the vessel-day export and quarantine invalid lines alongside it.

    All valid lines are included, so reports without an MMSI or a usable timestamp are grouped under a null key. Both
    outputs are fully staged before either is committed, so a failure raises and leaves the previous outputs intact.
    """
    load_metrics = Observation()
    quarantine_metrics = Observation()
    with scratch_scope(spark):
        groups = roll_up_lines(validate_lines(read_raw_lines(spark, input_path)))
        groups = materialise(
            groups.observe(
                load_metrics, expr("sum(IF(rejected IS NULL, lines, 0)) AS loaded")
            )
        )
        invalid_lines = rejected_lines(
            groups.filter("rejected IS NOT NULL").select("rejected.*", "lines"), "lines"
        )
        with replacing(spark, join_path(output_folder, QUARANTINE)) as staging_path:
            invalid_lines.observe(
                quarantine_metrics, expr("count(*) AS lines")
            ).write.parquet(staging_path)
            written_count = publish_export(
                groups.filter("rejected IS NULL"), output_folder, single_file
            )
    loaded_count = load_metrics.get["loaded"]
    quarantined_count = quarantine_metrics.get["lines"]
    log.info(
        "published %d vessel-days from %d reports; %d lines set aside",
        written_count,
        loaded_count,
        quarantined_count,
    )
    return RowCounts(loaded_count + quarantined_count, quarantined_count, written_count)


def quarantine_invalid_lines(validated_lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with the invalid lines and return them. This operation is idempotent."""
    return publish_table(rejected_lines(validated_lines), folder)


def store_vessel_days(reports: DataFrame, folder: str) -> tuple[DataFrame, RowCounts]:
    """Overwrite the day-partitioned vessel-day table and manifest in ``folder``; return the table and row counts."""
    input_count = require_position_schema(reports).count()
    output_metrics = Observation()
    if not input_count:
        raise InputError("the position table is empty")
    days = vessel_days(reports).hint("rebalance", "day")
    days = days.observe(
        output_metrics,
        expr("count(*) AS days"),
        expr("coalesce(sum(position_count), 0) AS reports"),
    )
    published_table = publish_table(days, join_path(folder, VESSEL_DAY_TABLE), "day")
    publish_manifest(reports.sparkSession, days.columns, folder)
    counts = RowCounts(
        input_count,
        input_count - output_metrics.get["reports"],
        output_metrics.get["days"],
    )
    log.info(
        "read %d reports, dropped %d, wrote %d vessel-days",
        counts.read,
        counts.left_out,
        counts.written,
    )
    return published_table, counts


def read_vessel_days(spark: SparkSession, folder: str) -> DataFrame:
    """Read the vessel-day table written by :func:`store_vessel_days` or maintained by streaming merges."""
    incremental_table = PartitionedTable(spark, folder, to_ddl(VESSEL_DAY_TYPES), "day")
    if incremental_table.applied_batches():
        return incremental_table.read()
    return read_published_table(
        spark, join_path(folder, VESSEL_DAY_TABLE), to_ddl(VESSEL_DAY_TYPES)
    )


def store_clean_positions(
    reports: DataFrame, base_folder: str
) -> tuple[DataFrame, RowCounts]:
    """Overwrite the day-partitioned table of cleaned positions; return the table and row counts."""
    input_count = require_position_schema(reports).count()
    output_metrics = Observation()
    positions = (
        clean_positions(reports)
        .hint("rebalance", "day")
        .observe(output_metrics, expr("count(*) AS rows"))
    )
    published_table = publish_table(
        positions, join_path(base_folder, PROCESSED, POSITION_TABLE), "day"
    )
    counts = RowCounts(
        input_count,
        input_count - output_metrics.get["rows"],
        output_metrics.get["rows"],
    )
    log.info("kept %d reports, dropped %d", counts.written, counts.left_out)
    return published_table, counts
