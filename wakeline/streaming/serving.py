"""Serve the deployed model as a streaming job that reads CSV scoring requests and writes JSON responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    nvl,
    posexplode,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wakeline.forest.model import Forest
from wakeline.functions.csv_text import (
    parse_decimal,
    has_content,
    without_carriage_return,
)
from wakeline.functions.times import timestamp_to_utc_date
from wakeline.functions.values import evaluate_once
from wakeline.schema import REQUEST_TYPES, quoted
from wakeline.sources.partitioned_table import PartitionedTable
from wakeline.sources.scratch import materialise
from wakeline.streaming.feed import read_parquet_stream
from wakeline.streaming.running import start_foreach_batch

RESPONSE_SCHEMA = "request_id bigint, status string, line_count int, response string, received_day date"


def read_requests(
    spark: SparkSession, inbox: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a stream of scoring requests from ``inbox`` and its subfolders."""
    return read_parquet_stream(spark, inbox, REQUEST_TYPES, batch_bytes)


def start_serving(
    stream_df: DataFrame, forest: Forest, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Write exactly one response per request, even if requests are duplicated or arrive out of order.

    Requests are deduplicated against the responses table, so no streaming state accumulates. The table is partitioned
    by arrival date. Duplicates share the original's ``received_at``, so a batch lists and reads only its own dates.
    """
    responses_table = _responses_table(forest.spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = [
            day
            for (day,) in batch_df.select(
                timestamp_to_utc_date("received_at").cast("string")
            )
            .distinct()
            .collect()
        ]
        new_requests_df = batch_df.distinct().join(
            responses_table.read_partitions(days), "request_id", "anti"
        )
        responses_table.append(score_requests(new_requests_df, forest), batch_id)

    return [start_foreach_batch(stream_df, process_batch, folder, interval)]


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return _responses_table(spark, folder).read()


def score_requests(requests_df: DataFrame, forest: Forest) -> DataFrame:
    """Return one response per distinct request: ``ok`` with a score per line, ``empty`` or ``malformed``.

    Each line contains the model's features in order, with empty fields parsed as 0. Only valid requests are scored.
    Their lines are exploded into separate rows so that a large request is distributed across tasks.
    """

    def parse_line(line: Column) -> Column:
        return transform(
            split(line, ","),
            lambda field: when(field == "", 0.0).otherwise(parse_decimal(field)),
        )

    lines = F.filter(
        transform(split(nvl("payload", lit("")), "\n"), without_carriage_return),
        has_content,
    )
    is_valid_sql = f"size(line) = {len(forest.features)} AND forall(line, number -> abs(number) < double('inf'))"
    status_sql = f"""CASE WHEN size(lines) = 0 THEN 'empty'
                      WHEN forall(lines, line -> {is_valid_sql}) THEN 'ok'
                      ELSE 'malformed' END"""
    request_cols = ["request_id", "received_day", "status", "line_count"]
    parsed_df = materialise(
        requests_df.withColumn("received_day", timestamp_to_utc_date("received_at"))
        .select(
            "request_id",
            "received_day",
            evaluate_once(lines=transform(lines, parse_line)),
        )
        .withColumns({"status": expr(status_sql), "line_count": size("lines")})
    )
    features_df = (
        parsed_df.filter("status = 'ok'")
        .select(*request_cols, posexplode("lines").alias("line_no", "line"))
        .selectExpr(
            *request_cols,
            "line_no",
            *(f"line[{i}] AS {quoted(name)}" for i, name in enumerate(forest.features)),
        )
    )
    scores_sql = "transform(sort_array(collect_list(struct(line_no, score))), line -> named_struct('score', line.score))"
    response_col = expr(f"to_json(named_struct('scores', {scores_sql})) AS response")
    scored_df = (
        forest.score(features_df, ["request_id", "line_no"])
        .groupBy(*request_cols)
        .agg(response_col)
    )
    return scored_df.unionByName(
        parsed_df.filter("status != 'ok'").select(*request_cols),
        allowMissingColumns=True,
    )


def _responses_table(spark: SparkSession, folder: str) -> PartitionedTable:
    return PartitionedTable(spark, folder, RESPONSE_SCHEMA, "received_day")
