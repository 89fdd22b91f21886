"""Read and write the vessel-day export: CSV data with a header, plus a JSON column manifest."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    isnull,
    lit,
    when,
)

from wakeline.errors import InputError
from wakeline.functions.aggregates import AGGREGATE_TYPES
from wakeline.functions.csv_text import split_fields
from wakeline.functions.times import date_to_epoch, utc_day
from wakeline.functions.values import evaluate_once
from wakeline.schema import DAY_KEY, NON_FEATURE_COLUMNS, to_ddl
from wakeline.sources.publishing import (
    CSV_OPTIONS,
    is_published,
    publish_json,
    replacing,
    write_csv_file,
)
from wakeline.sources.storage import Storage, join_path

log = logging.getLogger(__name__)

# Names that downstream consumers of the export rely on.
DATA_FILE = "aggregated_vessel_days.csv"
MANIFEST_FILE = "columns_daily.json"
MANIFEST_KEY = "aggregated_columns"
COLUMN_SOURCE_HEADER = "CSV Header"
COLUMN_SOURCE_MANIFEST = "manifest"

EXPORT_TYPES = {"mmsi": "bigint", "date_float_ts": "double", **AGGREGATE_TYPES}


@dataclass(frozen=True)
class Export:
    """A validated export with its data, feature columns and the source of its column list."""

    rows: DataFrame
    features: tuple[str, ...]
    data_path: str
    column_source: str


def publish_export(
    vessel_days_df: DataFrame, export_dir: str, single_file: bool = False
) -> int:
    """Overwrite the export in ``export_dir`` and return the row count. Raise ``InputError`` on empty input.

    Writes CSV part files in parallel by default. ``single_file`` writes one CSV file, which suits small fleets.
    """
    spark = vessel_days_df.sparkSession
    observation = Observation()
    df = vessel_days_df.withColumn("date_float_ts", date_to_epoch()).selectExpr(
        *EXPORT_TYPES
    )
    df = (df.repartition(1) if single_file else df).observe(
        observation, expr("count(*) AS rows")
    )
    with replacing(spark, join_path(export_dir, DATA_FILE)) as staging_path:
        if single_file:
            write_csv_file(df, staging_path)
        else:
            df.write.options(**CSV_OPTIONS).csv(staging_path)
        if not observation.get["rows"]:
            raise InputError(
                "no vessel-days were written; the earlier export stays in place"
            )
    publish_manifest(spark, list(EXPORT_TYPES), export_dir)
    return observation.get["rows"]


def publish_manifest(
    spark: SparkSession, columns: Sequence[str], export_dir: str
) -> None:
    """Overwrite the column manifest in ``export_dir``."""
    publish_json(
        spark, {MANIFEST_KEY: list(columns)}, join_path(export_dir, MANIFEST_FILE)
    )


def read_export(
    spark: SparkSession, export_dir: str, column_types: dict[str, str] = EXPORT_TYPES
) -> DataFrame:
    """Read the export with an explicit schema. The read fails if a part file's header does not match it."""
    reader = spark.read.schema(to_ddl(column_types)).options(
        **CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(_require_data_path(spark, export_dir))


def filter_valid_vessel_days(export_df: DataFrame) -> DataFrame:
    """Add a ``day`` date column and drop rows with a null ``mmsi`` or ``day``."""
    return export_df.withColumn("day", utc_day("date_float_ts")).dropna(
        subset=list(DAY_KEY)
    )


def read_exported_days(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the export in ``export_dir`` and apply :func:`filter_valid_vessel_days`."""
    return filter_valid_vessel_days(read_export(spark, export_dir))


def open_export(spark: SparkSession, export_dir: str) -> Export:
    """Validate the export in ``export_dir`` with :func:`inspect_exports` and load it for training."""
    data_path = _require_data_path(spark, export_dir)
    manifest_path = join_path(export_dir, MANIFEST_FILE)
    manifest = (
        Storage(spark).read_text(manifest_path)
        if is_published(spark, manifest_path)
        else None
    )
    inputs = {
        "manifest_text": lit(manifest).cast("string"),
        "csv_header": lit(_read_csv_header(spark, data_path)),
    }
    metadata = inspect_exports(
        spark.range(0, 1, numPartitions=1).withColumns(inputs)
    ).first()
    if metadata.status != "ready":
        raise InputError(f"cannot train on {data_path}: {metadata.status}")
    if metadata.column_source == COLUMN_SOURCE_HEADER:
        log.warning(
            "%s is missing, broken or empty; using the CSV header", manifest_path
        )
    missing_columns = [
        name for name in metadata.features if name not in metadata.header_columns
    ]
    if missing_columns:
        raise InputError(
            f"{manifest_path} names columns that the export lacks: {missing_columns}"
        )
    if len({name.lower() for name in metadata.header_columns}) < len(
        metadata.header_columns
    ):
        raise InputError(f"the header of {data_path} names a column twice")
    types = {name: EXPORT_TYPES.get(name, "double") for name in metadata.header_columns}
    source = (
        manifest_path
        if metadata.column_source == COLUMN_SOURCE_MANIFEST
        else COLUMN_SOURCE_HEADER
    )
    return Export(
        read_export(spark, export_dir, types),
        tuple(dict.fromkeys(metadata.features)),
        data_path,
        source,
    )


def inspect_exports(exports_df: DataFrame) -> DataFrame:
    """Add ``status``, ``column_source``, ``header_columns`` and ``features`` columns for each export.

    Uses the columns in ``manifest_text`` if it is valid JSON with a non-empty string array, otherwise ``csv_header``.
    """
    json_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    manifest_entries = from_json(
        "manifest_text", f"{MANIFEST_KEY} array<variant>", json_options
    )[MANIFEST_KEY]
    # from_json ignores trailing content after the first value, so wrap the text in an array to detect it.
    is_one_value = expr(
        "json_array_length(concat('[', manifest_text, ']')) = 1"
    ) & expr("json_array_length(concat('[', manifest_text, ', 0]')) = 2")
    is_valid = is_one_value & expr(
        "size(listed) > 0 AND forall(listed, name -> schema_of_variant(name) = 'STRING')"
    )
    header = when(col("csv_header") != "", split_fields(col("csv_header"))).otherwise(
        array()
    )
    status = """CASE WHEN csv_header IS NULL THEN 'no_data'
                     WHEN size(columns) = 0 THEN 'no_columns'
                     WHEN size(features) = 0 THEN 'no_features'
                     ELSE 'ready' END"""
    source = when(isnull("manifest_columns"), COLUMN_SOURCE_HEADER).otherwise(
        COLUMN_SOURCE_MANIFEST
    )
    return (
        exports_df.select(
            "*", evaluate_once(listed=manifest_entries, header_columns=header)
        )
        .withColumn(
            "manifest_columns", when(is_valid, expr("CAST(listed AS array<string>)"))
        )
        .withColumn("columns", coalesce("manifest_columns", "header_columns"))
        .withColumn(
            "features",
            F.filter("columns", lambda name: ~name.isin(*NON_FEATURE_COLUMNS)),
        )
        .withColumn("status", expr(status))
        .withColumn(
            "column_source", when(expr("status IN ('no_features', 'ready')"), source)
        )
        .drop("listed", "manifest_columns", "columns")
    )


def _read_csv_header(spark: SparkSession, data_path: str) -> str:
    """Return the first line of one of the export's files, or an empty string if there is none."""
    header_row = (
        spark.read.text(data_path).filter("_metadata.file_block_start = 0").first()
    )
    return header_row.value if header_row else ""


def _require_data_path(spark: SparkSession, export_dir: str) -> str:
    path = join_path(export_dir, DATA_FILE)
    if not is_published(spark, path):
        raise InputError(f"export not found: {path}")
    return path
