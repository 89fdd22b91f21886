"""Streaming deduplication: emit only the first delivery of a report, or a vessel's first visit to a new grid cell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.geo import grid_cell, has_valid_coordinates
from wakeline.partitioning import find_hot_keys
from wakeline.schema import (
    REPORT_KEY_TIME_FIRST,
    GRID_CELL_KEY,
    FEED_TYPES,
    MEASURES,
    REPORT_KEY,
    to_ddl,
)
from wakeline.sources.publishing import append_batch_once, read_table_or_empty
from wakeline.sources.scratch import broadcast_if_small, materialise
from wakeline.streaming.feed import filter_on_time_reports
from wakeline.streaming.running import start_foreach_batch

DELIVERY_TYPES = {
    name: FEED_TYPES[name]
    for name in (*REPORT_KEY, "delivery_id", "received_at", *MEASURES)
}
NEW_CELL_SCHEMA = "mmsi bigint, grid_lat double, grid_lon double, first_received_at timestamp, known_cells bigint"

# Spark drops rows that fall exactly on the watermark, so the watermark delay slightly exceeds the lateness limit.
GRACE_SECONDS = 60
# Deliveries from a hot-key vessel are salted across this many buckets, with its visited cells replicated to each.
BUSY_VESSEL_SALT_BUCKETS = 64


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    """In update mode, emit one row per key, aggregated with ``agg_expr``, in the batch where the key first appears.

    ``dropDuplicates`` would keep an arbitrary row and shuffle every duplicate to one task. An aggregate controls
    which row is kept and combines duplicates before the shuffle. The batch timestamp, which is stable across replays,
    distinguishes new keys from those already seen.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(agg_expr, expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def start_first_deliveries(
    feed: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append the earliest on-time delivery per vessel and timestamp. State covers only the last two hours."""

    def append_batch(first_deliveries: DataFrame, batch_id: int) -> None:
        append_batch_once(
            first_deliveries.selectExpr(*REPORT_KEY, "earliest.*"), folder, batch_id
        )

    earliest = expr(
        f"min(struct(received_at, delivery_id, {', '.join(MEASURES)})) AS earliest"
    )
    reports = deduplicate_stream(
        filter_on_time_reports(feed, GRACE_SECONDS),
        [*REPORT_KEY_TIME_FIRST, "event_time"],
        earliest,
    )
    return [start_foreach_batch(reports, append_batch, folder, interval, "update")]


def read_first_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_or_empty(spark, folder, to_ddl(DELIVERY_TYPES))


def build_visited_cells(archive: DataFrame) -> DataFrame:
    """Build a lookup table of each vessel's distinct ``cells`` and its hot-key flag ``is_busy``.

    The result is materialised so that batches do not rescan the archive. The global grid has 65,000 cells, which
    bounds the size of each vessel's list.
    """
    reports = _assign_grid_cells(archive)
    vessel_cells = (
        reports.select("mmsi", "cell_no")
        .distinct()
        .groupBy("mmsi")
        .agg(collect_list("cell_no").alias("cells"))
    )
    return materialise(
        vessel_cells.join(find_hot_keys(reports, "mmsi"), "mmsi", "left")
    )


def start_new_cell_alerts(
    feed: DataFrame, visited_cells: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append an alert the first time a vessel reports from a cell missing from its :func:`build_visited_cells` entry.

    Previously visited cells and unknown vessels are filtered out before the stateful step, so state holds only alerts.
    """
    num_salt_buckets = when(col("is_busy"), BUSY_VESSEL_SALT_BUCKETS).otherwise(1)
    salted_cells = visited_cells.select(
        "mmsi", "cells", explode(sequence(lit(0), num_salt_buckets - 1)).alias("lane")
    )
    new_cell_reports = (
        _assign_grid_cells(feed)
        .join(
            broadcast_if_small(visited_cells.filter("is_busy").drop("cells")),
            "mmsi",
            "left",
        )
        .withColumn("lane", pmod(F.hash("delivery_id"), num_salt_buckets))
        .join(broadcast_if_small(salted_cells), ["mmsi", "lane"])
        .filter("NOT array_contains(cells, cell_no)")
        .withColumn("known_cells", expr("bigint(size(cells))"))
    )
    earliest = expr(
        "min(struct(received_at AS first_received_at, known_cells)) AS earliest"
    )

    def append_batch(alerts: DataFrame, batch_id: int) -> None:
        append_batch_once(
            alerts.select("mmsi", *GRID_CELL_KEY, "earliest.*"), folder, batch_id
        )

    return [
        start_foreach_batch(
            deduplicate_stream(new_cell_reports, ["mmsi", *GRID_CELL_KEY], earliest),
            append_batch,
            folder,
            interval,
            "update",
        )
    ]


def read_new_cell_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_or_empty(spark, folder, NEW_CELL_SCHEMA)


def _assign_grid_cells(reports: DataFrame) -> DataFrame:
    gridded_reports = (
        reports.filter("mmsi IS NOT NULL")
        .filter(has_valid_coordinates())
        .withColumns(grid_cell())
    )
    return gridded_reports.withColumn(
        "cell_no", expr("try_cast(grid_lat * 1000 + grid_lon AS int)")
    )
