"""Helpers for starting and awaiting streaming queries.

Each query's checkpoint is stored inside its output folder, so the two cannot be separated by accident. With a trigger
``interval`` such as ``"1 minute"``, a query runs until stopped; without one, it processes the available data and stops.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from wakeline.sources.scratch import scratch_scope
from wakeline.sources.storage import join_path

CHECKPOINT = "_checkpoint"


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a reader for new files of any age. By default, Spark skips files over a week older than the newest.

    With ``batch_bytes``, a backlog is split into micro-batches of whole files, ordered by modification time.
    """
    reader = spark.readStream.option("maxFileAge", "100000d")
    return (
        reader
        if batch_bytes is None
        else reader.option("maxBytesPerTrigger", batch_bytes)
    )


def start_parquet_sink(
    rows: DataFrame, folder: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once."""
    return _start(
        rows.writeStream.format("parquet").option("path", folder), folder, interval
    )


def start_foreach_batch(
    rows: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID. The last batch may be replayed after a restart."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    return _start(
        rows.writeStream.outputMode(mode).foreachBatch(process_batch), folder, interval
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def _start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", join_path(folder, CHECKPOINT)
    ).start()
