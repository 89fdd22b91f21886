"""Readers for a deployment's input tables, each stored as a Parquet file or folder in a common directory."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.errors import InputError
from wakeline.schema import (
    NUMERIC_TYPES,
    REQUEST_TYPES,
    require_columns,
    require_position_schema,
)
from wakeline.sources.storage import Storage, join_path


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet input, raising ``InputError`` if it does not exist."""
    if not Storage(spark).exists(path):
        raise InputError(f"input not found: {path}")
    return spark.read.parquet(path)


def positions_path(tables_dir: str) -> str:
    return join_path(str(tables_dir), "ais_positions.parquet")


def read_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the archive: one row per position report, with the gear type of its source file."""
    return require_position_schema(read_parquet(spark, positions_path(tables_dir)))


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the live feed log: one row per delivery of a report."""
    column_types = {
        "delivery_id": "bigint",
        "received_at": "timestamp",
        **NUMERIC_TYPES,
    }
    return require_columns(_table(spark, tables_dir, "ais_feed"), column_types)


def read_upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the archived CSV uploads: one row per line."""
    column_types = {"file_path": "string", "line_no": "bigint", "line_text": "string"}
    return require_columns(_table(spark, tables_dir, "ais_csv_lines"), column_types)


def read_day_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the analyst reviews of vessel-days."""
    return _table(spark, tables_dir, "day_reviews")


def read_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the log of scoring requests to the deployed model."""
    return require_columns(_table(spark, tables_dir, "score_requests"), REQUEST_TYPES)


def read_export_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the manifest and CSV header of each previous vessel-day export."""
    return _table(spark, tables_dir, "export_folders")


def _table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    return read_parquet(spark, join_path(str(tables_dir), f"{table_name}.parquet"))
