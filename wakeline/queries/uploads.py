"""Queries on raw CSV uploads and previous exports."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import parsing
from wakeline.plans import etl
from wakeline.plans.end_to_end import run_detection
from wakeline.plans.layout import AGGREGATED, QUARANTINE, RAW
from wakeline.plans.training import validate_exports
from wakeline.sources import tables
from wakeline.sources.export import read_export
from wakeline.sources.raw_files import list_raw_files, read_raw_lines, restore_uploads
from wakeline.sources.scratch import new_scratch_path
from wakeline.sources.storage import join_path


def read_position_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the valid lines of all uploads into a single typed position table.

    A file is accepted only if its header exactly matches the standard one, with or without ``source``. A valid line
    has as many fields as the header, and its nine numeric fields are finite, empty or NaN. Empty and NaN values
    become null. Duplicates are kept.
    """
    raw_dir = join_path(_create_deployment_with_uploads(spark, tables_dir), RAW)
    return parsing.good_reports(parsing.validate_lines(read_raw_lines(spark, raw_dir)))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine and return invalid lines with a rejection reason, so they can be fixed and resubmitted.

    Reasons are checked in the order ``file_rejected``, ``repeated_header``, ``bad_shape``, ``bad_value``. Blank lines
    and the header of an accepted file are excluded.
    """
    base_dir = _create_deployment_with_uploads(spark, tables_dir)
    validated_df = parsing.validate_lines(
        read_raw_lines(spark, join_path(base_dir, RAW))
    )
    return etl.quarantine_invalid_lines(validated_df, join_path(base_dir, QUARANTINE))


def recover_rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover reports from rejected files by resolving columns by name.

    Handles reordered columns, extra columns and semicolon delimiters, provided each numeric column appears exactly
    once in the header.
    """
    raw_dir = join_path(_create_deployment_with_uploads(spark, tables_dir), RAW)
    return parsing.recover_reports(read_raw_lines(spark, raw_dir))


def raw_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the header status and the number of valid lines for each uploaded file.

    ``status`` is ``accepted``, ``reordered``, ``unknown_header``, or ``empty`` for a file without any text.
    """
    raw_dir = join_path(_create_deployment_with_uploads(spark, tables_dir), RAW)
    return parsing.audit_files(
        parsing.validate_lines(read_raw_lines(spark, raw_dir)),
        list_raw_files(spark, raw_dir),
    )


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer each file's column types from its values to detect schema drift.

    Includes rejected files. ``text_count`` distinguishes string columns from numeric ones with a few invalid values.
    """
    raw_dir = join_path(_create_deployment_with_uploads(spark, tables_dir), RAW)
    return parsing.infer_column_types(read_raw_lines(spark, raw_dir))


def vessel_day_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the main ETL job on the uploads and return its export: 20 aggregates per vessel and UTC day.

    ``date_float_ts`` is the start of the day in Unix seconds. All valid lines are aggregated, so those without an
    MMSI or a valid timestamp produce rows with a null key.
    """
    base_dir = _create_deployment_with_uploads(spark, tables_dir)
    etl.run_vessel_day_etl(
        spark, join_path(base_dir, RAW), join_path(base_dir, AGGREGATED)
    )
    return read_export(spark, join_path(base_dir, AGGREGATED))


def raw_files_to_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the uploads and return each vessel-day with its anomaly score and flag.

    The pipeline exports, trains, scores and publishes the flagged days. The model excludes rows with a null key.
    """
    return run_detection(spark, _create_deployment_with_uploads(spark, tables_dir))


def check_training_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each previous export is valid for training and which features it provides.

    Columns come from the manifest if it is valid, falling back to the CSV header. ``status`` is ``ready``,
    ``no_data``, ``no_columns`` or ``no_features``.
    """
    return validate_exports(tables.read_export_folders(spark, tables_dir))


def _create_deployment_with_uploads(spark: SparkSession, tables_dir: str) -> str:
    base_dir = new_scratch_path(spark, "deployment")
    restore_uploads(
        tables.read_upload_lines(spark, tables_dir), join_path(base_dir, RAW)
    )
    return base_dir
