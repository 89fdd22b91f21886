"""Incremental, exactly-once ingestion of CSV uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from wakeline.operators.parsing import validate_lines, good_reports, rejected_lines
from wakeline.plans.layout import QUARANTINE
from wakeline.schema import POSITION_TYPES, to_ddl
from wakeline.sources.publishing import append_batch_once, read_table_or_empty
from wakeline.sources.raw_files import read_file_lines
from wakeline.sources.scratch import materialise
from wakeline.sources.storage import join_path
from wakeline.streaming.running import start_foreach_batch, create_file_stream_reader

POSITIONS_DIR = "positions"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_loading(
    spark: SparkSession,
    inbox: str,
    folder: str,
    interval: str | None = None,
    batch_bytes: int | None = None,
) -> list[StreamingQuery]:
    """Append each new file's valid rows to ``positions/`` and its rejected lines to ``quarantine/``.

    Uploads must appear atomically, through a rename or an atomic put. The stream contains only the paths of new files,
    and each micro-batch reads them the same way as the batch job.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialise(
            validate_lines(read_file_lines(batch_df, inbox)).drop("header")
        )
        append_batch_once(
            good_reports(validated_df), join_path(folder, POSITIONS_DIR), batch_id
        )
        append_batch_once(
            rejected_lines(validated_df), join_path(folder, QUARANTINE), batch_id
        )

    files_df = create_file_stream_reader(spark, batch_bytes).load(
        inbox, "binaryFile", FILE_SCHEMA, recursiveFileLookup=True
    )
    return [
        start_foreach_batch(
            files_df.selectExpr("_metadata.file_path AS location"),
            process_batch,
            folder,
            interval,
        )
    ]


def read_loaded_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all reports loaded so far, with their source file paths."""
    return read_table_or_empty(
        spark,
        join_path(folder, POSITIONS_DIR),
        to_ddl({"file_path": "string", **POSITION_TYPES}),
    )


def read_file_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, distinct vessel count and timestamp range of each loaded file."""
    return (
        read_loaded_positions(spark, folder)
        .groupBy("file_path")
        .agg(
            expr("count(*) AS loaded_rows"),
            expr("count(DISTINCT mmsi) AS vessel_count"),
            expr("min(timestamp) AS first_timestamp"),
            expr("max(timestamp) AS last_timestamp"),
        )
    )
