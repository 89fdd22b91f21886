"""Current-state tables with one row per key: feed quality per hour, position per vessel, traffic per day and cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    theta_sketch_estimate,
    trunc,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.geo import grid_cell, has_valid_coordinates
from wakeline.functions.sketches import COARSE_PRECISION, build_distinct_sketch
from wakeline.functions.times import timestamp_to_utc_date, delivery_delay
from wakeline.functions.values import finite_or_null
from wakeline.operators.cleaning import with_finite_measures
from wakeline.operators.quality import IS_INCOMPLETE, IS_OUT_OF_RANGE
from wakeline.schema import GRID_CELL_KEY
from wakeline.sources.partitioned_table import MergeOnReadTable, PartitionedTable
from wakeline.sources.publishing import read_table_or_empty
from wakeline.streaming.feed import MAX_LATENESS_SECONDS, filter_on_time_reports
from wakeline.streaming.running import start_foreach_batch

QUALITY_SCHEMA = (
    "hour_start timestamp, delivery_count bigint, missing_key_count bigint, incomplete_count bigint, "
    "out_of_range_count bigint, bad_count bigint, late_count bigint, alert boolean"
)
POSITION_SCHEMA = (
    "mmsi bigint, delivery_id bigint, timestamp double, lat double, lon double, speed double, course double, "
    "usable_count bigint"
)
TRAFFIC_SCHEMA = (
    "day date, grid_lat double, grid_lon double, report_count bigint, vessels bigint"
)

# The latest-positions table has one row per vessel, and every compaction rewrites all of its few partitions.
VESSEL_BUCKETS = 4


def start_quality_monitor(
    feed: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Count invalid deliveries per arrival hour, setting ``alert`` while they exceed 10% of that hour's deliveries.

    Each batch's counts are added to the stored totals. Hourly windows never close, so out-of-order deliveries count.
    """
    missing_key = "mmsi IS NULL OR timestamp IS NULL"
    metric_conditions = {
        "delivery_count": lit(True),
        "missing_key_count": expr(missing_key),
        "incomplete_count": expr(IS_INCOMPLETE),
        "out_of_range_count": expr(IS_OUT_OF_RANGE),
        "bad_count": expr(f"{missing_key} OR {IS_INCOMPLETE} OR {IS_OUT_OF_RANGE}"),
        "late_count": delivery_delay() > MAX_LATENESS_SECONDS,
    }
    table = PartitionedTable(
        feed.sparkSession, folder, f"{QUALITY_SCHEMA}, month date", "month"
    )

    def merge_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        by_hour = (
            existing_df.drop("alert")
            .unionByName(updates_df)
            .groupBy("hour_start", "month")
        )
        totals = by_hour.agg(*[F.sum(name).alias(name) for name in metric_conditions])
        return totals.withColumn("alert", expr("10 * bad_count > delivery_count"))

    def process_batch(deliveries: DataFrame, batch_id: int) -> None:
        hourly_counts = (
            with_finite_measures(deliveries)
            .withColumn("timestamp", finite_or_null("timestamp"))
            .groupBy(window("received_at", "1 hour")["start"].alias("hour_start"))
            .agg(
                *[
                    count_if(condition).alias(name)
                    for name, condition in metric_conditions.items()
                ]
            )
        )
        table.merge(
            hourly_counts.withColumn(
                "month", trunc(timestamp_to_utc_date("hour_start"), "month")
            ),
            batch_id,
            merge_counts,
        )

    return [start_foreach_batch(feed, process_batch, folder, interval)]


def read_hourly_quality(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_or_empty(spark, folder, QUALITY_SCHEMA)


def start_latest_positions(
    feed: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain each vessel's latest position by event time, however late it arrives.

    State is one row per vessel, and each batch writes one row per updated vessel.
    """
    valid_reports = feed.filter(
        isnotnull("mmsi")
        & has_valid_coordinates()
        & isnotnull(finite_or_null("timestamp"))
        & (delivery_delay() >= 0)
    )
    latest_positions = (
        with_finite_measures(valid_reports)
        .groupBy("mmsi")
        .agg(
            expr(
                "max(struct(timestamp, received_at, delivery_id, lat, lon, speed, course)) AS latest"
            ),
            expr("count(*) AS usable_count"),
        )
        .selectExpr(
            "mmsi",
            "latest.*",
            "usable_count",
            f"pmod(hash(mmsi), {VESSEL_BUCKETS}) AS bucket",
        )
    )
    return [
        start_foreach_batch(
            latest_positions,
            _latest_positions_table(feed.sparkSession, folder).add,
            folder,
            interval,
            "update",
        )
    ]


def read_latest_positions(spark: SparkSession, folder: str) -> DataFrame:
    return _latest_positions_table(spark, folder).read().drop("bucket")


def start_traffic_map(
    feed: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert on-time report counts and approximate distinct vessel counts per day and cell, including the open day."""
    cell_traffic = (
        filter_on_time_reports(feed.filter(has_valid_coordinates()))
        .withColumns(grid_cell())
        .groupBy(window("event_time", "1 day"), *GRID_CELL_KEY)
        .agg(
            expr("count(*) AS report_count"),
            theta_sketch_estimate(
                build_distinct_sketch("mmsi", precision=COARSE_PRECISION)
            ).alias("vessels"),
        )
        .withColumn("day", timestamp_to_utc_date("window.start"))
        .drop("window")
    )
    table = PartitionedTable(feed.sparkSession, folder, cell_traffic.schema, "day")
    merge_keys = ["day", *GRID_CELL_KEY]
    return [
        start_foreach_batch(
            cell_traffic,
            lambda batch_df, batch_id: table.upsert(batch_df, batch_id, merge_keys),
            folder,
            interval,
            "update",
        )
    ]


def read_traffic_map(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_or_empty(spark, folder, TRAFFIC_SCHEMA)


def _latest_positions_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the merge-on-read table of latest positions.

    A vessel's ``usable_count`` only increases, so the row with the highest count is its latest version.
    """

    def merge_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        by_vessel = existing_df.unionByName(updates_df).groupBy("mmsi")
        return by_vessel.agg(
            max_by(struct(*existing_df.columns), "usable_count").alias("row")
        ).select("row.*")

    return MergeOnReadTable(
        PartitionedTable(spark, folder, f"{POSITION_SCHEMA}, bucket int", "bucket"),
        merge_latest,
    )
