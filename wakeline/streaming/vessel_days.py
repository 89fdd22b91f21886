"""Aggregate the live feed into vessel-days, emitting and scoring them as each daily window closes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from wakeline.forest.model import Forest
from wakeline.functions.aggregates import VESSEL_DAY_TYPES, build_aggregates
from wakeline.functions.times import timestamp_to_utc_date
from wakeline.operators.anomalies import with_anomaly_flags
from wakeline.plans.detection import SCORE_SCHEMA, score_days
from wakeline.plans.layout import ANOMALIES, SCORES
from wakeline.schema import to_ddl
from wakeline.sources.publishing import append_batch_once, read_table_or_empty
from wakeline.sources.scratch import materialise
from wakeline.sources.storage import join_path
from wakeline.streaming.feed import is_on_time, filter_on_time_reports
from wakeline.streaming.running import start_parquet_sink, start_foreach_batch

CLOSED_DAYS_DIR = "vessel_days"
NOT_ON_TIME_DIR = "not_on_time"
FLAG_SCHEMA = f"{SCORE_SCHEMA}, threshold double, is_anomaly boolean"


def aggregate_closed_vessel_days(feed: DataFrame) -> DataFrame:
    """Aggregate the stream by vessel and day. A window closes when any on-time report is two hours past its end."""
    daily_df = (
        filter_on_time_reports(feed)
        .groupBy("mmsi", window("event_time", "1 day"))
        .agg(*build_aggregates())
    )
    return daily_df.withColumn("day", timestamp_to_utc_date("window.start")).selectExpr(
        *VESSEL_DAY_TYPES
    )


def start_rollup(
    feed: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append closed vessel-days to ``vessel_days/``, and records that fail the on-time check to ``not_on_time/``."""
    return [
        start_parquet_sink(
            aggregate_closed_vessel_days(feed),
            join_path(folder, CLOSED_DAYS_DIR),
            interval,
        ),
        start_parquet_sink(
            feed.filter(~is_on_time()), join_path(folder, NOT_ON_TIME_DIR), interval
        ),
    ]


def read_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_or_empty(
        spark, join_path(folder, CLOSED_DAYS_DIR), to_ddl(VESSEL_DAY_TYPES)
    )


def start_scoring(
    feed: DataFrame, forest: Forest, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append each closed vessel-day's score to ``scores/``, and to ``anomalies/`` if it exceeds the model's threshold."""
    threshold = forest.load_threshold()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = materialise(batch_df)
        if not daily_df.isEmpty():
            scored_df = append_batch_once(
                with_anomaly_flags(score_days(daily_df, forest), threshold),
                join_path(folder, SCORES),
                batch_id,
            )
            append_batch_once(
                scored_df.filter("is_anomaly"), join_path(folder, ANOMALIES), batch_id
            )

    return [
        start_foreach_batch(
            aggregate_closed_vessel_days(feed), process_batch, folder, interval
        )
    ]


def read_scored_days(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_or_empty(spark, join_path(folder, SCORES), FLAG_SCHEMA)
