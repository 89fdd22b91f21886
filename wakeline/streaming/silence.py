"""Alerts for vessels that stop transmitting in the live feed.

The table stores each vessel's activity sessions. A session is flagged as an alert once the gap after it exceeds the
threshold. Sessions that on-time reports can no longer change are written once. The rest, one or two per vessel, are
kept in the ``live`` partition, which every batch updates. An alert is therefore visible while the vessel is still
silent, is closed when transmission resumes, and is retracted if a delayed report fills the gap.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lead, when
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.times import HOUR, hours_between
from wakeline.operators.tracks import MIN_TRANSMISSION_GAP_HOURS
from wakeline.sources.partitioned_table import PartitionedTable
from wakeline.sources.publishing import read_table_or_empty
from wakeline.streaming.feed import MAX_LATENESS_SECONDS, is_on_time
from wakeline.streaming.running import start_foreach_batch

LIVE_DIR = "live"
SESSION_SCHEMA = (
    "mmsi bigint, heard_from double, silent_since double, resumed_at double, silent_hours double, "
    "is_alert boolean, part string"
)


def start_silence_alerts(
    feed: DataFrame,
    folder: str,
    interval: str | None = None,
    min_hours: float = MIN_TRANSMISSION_GAP_HOURS,
) -> list[StreamingQuery]:
    """Track transmission gaps longer than ``min_hours``, using the latest on-time event time as the current time."""
    table = PartitionedTable(feed.sparkSession, folder, SESSION_SCHEMA, "part")
    gap_seconds = min_hours * HOUR

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            return
        # A gap within a threshold-wide time bucket cannot trigger an alert, so keep only each vessel's min and max.
        buckets_df = batch_df.groupBy(
            "mmsi", expr(f"floor(timestamp / {gap_seconds}) AS slot")
        ).agg(
            expr("min(timestamp) AS heard_from"), expr("max(timestamp) AS silent_since")
        )
        live_df = table.read_partitions([LIVE_DIR]).select(
            "mmsi", "heard_from", "silent_since"
        )
        intervals_df = live_df.unionByName(buckets_df.drop("slot"))
        (max_ts,) = intervals_df.agg(F.max("silent_since")).first()
        if max_ts is None:
            return
        gap_end_sql = f"coalesce(resumed_at, {max_ts!r}D)"
        sessions_df = _merge_sessions(intervals_df, gap_seconds).withColumns(
            {
                "silent_hours": hours_between("silent_since", gap_end_sql),
                "is_alert": expr(f"{gap_end_sql} - silent_since > {gap_seconds}"),
                "part": when(
                    col("resumed_at") <= max_ts - MAX_LATENESS_SECONDS,
                    f"settled-{batch_id}",
                ).otherwise(LIVE_DIR),
            }
        )
        table.replace_partitions(sessions_df, batch_id)

    return [
        start_foreach_batch(
            feed.filter(is_on_time()).select("mmsi", "timestamp"),
            process_batch,
            folder,
            interval,
        )
    ]


def read_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all alerts so far. ``resumed_at`` is null while the gap is ongoing."""
    alerts_df = read_table_or_empty(spark, folder, SESSION_SCHEMA).filter("is_alert")
    return alerts_df.select("mmsi", "silent_since", "resumed_at", "silent_hours")


def _merge_sessions(intervals_df: DataFrame, gap_seconds: float) -> DataFrame:
    vessel_window = Window.partitionBy("mmsi").orderBy("heard_from", "silent_since")
    prev_max_end = F.max("silent_since").over(
        vessel_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "opens_spell", col("heard_from") - prev_max_end > gap_seconds
        )
        .withColumn("spell", count_if("opens_spell").over(vessel_window))
        .groupBy("mmsi", "spell")
        .agg(
            expr("min(heard_from) AS heard_from"),
            expr("max(silent_since) AS silent_since"),
        )
        .withColumn("resumed_at", lead("heard_from").over(vessel_window))
    )
