"""Skew-resistant lag, lead and run detection (gaps and islands) over each vessel's timeline.

A window partitioned by ``mmsi`` alone would send all points of a hot key to a single task. These windows are
partitioned by vessel and time ``block``, which :func:`with_time_blocks` assigns. Only the block boundaries are then
sorted per vessel, and their number is bounded by the time range, however often a vessel reports. All functions
require one point per ``mmsi`` and ``timestamp``, and their results do not depend on the block boundaries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array_size,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from wakeline.functions.times import HOUR, is_valid_epoch
from wakeline.partitioning import find_hot_keys
from wakeline.sources.scratch import broadcast_if_small, materialise

BLOCK_SECONDS = HOUR
# A vessel-hour with more reports than this is split into sub-blocks with equal report counts.
BURST_REPORTS = 200_000
BURST_PARTS = 256

_BLOCK = ("mmsi", "block")
_RUN_MEASURES = {
    "start_timestamp": ("min", "timestamp"),
    "end_timestamp": ("max", "timestamp"),
    "point_count": ("sum", "1"),
}


def with_time_blocks(points: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``block``: one per hour for vessels that are hot keys in ``reports``, otherwise one per vessel.

    Hot keys are detected on the source reports, which needs only narrow scans and avoids a second shuffle of the
    points. An hour with a burst of reports is split further at its timestamp quantiles.
    """
    hot_keys = find_hot_keys(reports, "mmsi")
    hour_block = floor(col("timestamp") / BLOCK_SECONDS) * BURST_PARTS
    blocks = points.join(hot_keys, "mmsi", "left").withColumn(
        "block", when(col("is_busy"), hour_block).otherwise(0)
    )
    hot_reports = (
        reports.filter(is_valid_epoch("timestamp"))
        .join(hot_keys, "mmsi", "semi")
        .withColumn("block", hour_block)
    )
    bursts = broadcast_if_small(
        hot_reports.groupBy(*_BLOCK).count().filter(col("count") > BURST_REPORTS)
    )
    if bursts.isEmpty():
        return blocks.drop("is_busy")
    quantiles = approx_percentile(
        "timestamp", [i / BURST_PARTS for i in range(1, BURST_PARTS)]
    )
    bounds = (
        hot_reports.join(bursts, list(_BLOCK), "semi")
        .groupBy(*_BLOCK)
        .agg(quantiles.alias("cuts"))
    )
    offset = coalesce(
        array_size(F.filter("cuts", lambda bound: bound < col("timestamp"))), lit(0)
    )
    sub_blocks = blocks.join(
        broadcast_if_small(bounds), list(_BLOCK), "left"
    ).withColumn("block", col("block") + offset)
    return sub_blocks.drop("is_busy", "cuts")


def with_previous(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``previous``, a struct of the given columns from the vessel's previous point; null for its first point."""
    return _with_neighbour(points, columns, "previous", asc("timestamp"))


def with_next(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``next``, a struct of the given columns from the vessel's next point; null for its last point."""
    return _with_neighbour(points, columns, "next", desc("timestamp"))


def find_runs(
    points: DataFrame,
    state_columns: Sequence[str],
    measures: Mapping[str, tuple[str, str]] | None = None,
    max_gap_seconds: float = math.inf,
) -> DataFrame:
    """Return one row per maximal run of a vessel's points with the same state and no gap over ``max_gap_seconds``.

    Each row has ``mmsi``, the ``state_columns``, ``run_no`` (1-based, in time order), ``is_last_run``,
    ``start_timestamp``, ``end_timestamp``, ``point_count`` and the measures. ``measures`` maps each output name to
    an aggregate function (sum, min or max) and its input column.

    A segment is the part of a run within one block. Segments are numbered per block (``piece_no``), then converted
    to run numbers using an offset computed from the preceding blocks' segment counts and boundaries.
    """
    aggregates = {**_RUN_MEASURES, **(measures or {})}
    block_window = Window.partitionBy(*_BLOCK).orderBy("timestamp")
    point = (struct(*state_columns), col("timestamp"))
    segments = materialise(
        points.withColumn(
            "opens_piece", ~_continues_run(point, point, block_window, max_gap_seconds)
        )
        .withColumn("piece_no", count_if("opens_piece").over(block_window))
        .groupBy(*_BLOCK, "piece_no", *state_columns)
        .agg(
            *[
                expr(f"{function}({column}) AS {name}")
                for name, (function, column) in aggregates.items()
            ]
        )
    )
    return (
        segments.join(
            _compute_block_run_offsets(segments, state_columns, max_gap_seconds),
            list(_BLOCK),
        )
        .withColumn("run_no", expr("runs_before + piece_no"))
        .groupBy(
            "mmsi", *state_columns, "run_no", expr("run_no = run_count AS is_last_run")
        )
        .agg(
            *[
                expr(f"{function}({name}) AS {name}")
                for name, (function, _) in aggregates.items()
            ]
        )
    )


def _compute_block_run_offsets(
    segments: DataFrame, state_columns: Sequence[str], max_gap_seconds: float
) -> DataFrame:
    """Compute the number of runs preceding each block's first run (``runs_before``) and the vessel's ``run_count``."""

    def get_boundary_state(function: str) -> Column:
        return struct(
            *[expr(f"{function}({name}, piece_no) AS {name}") for name in state_columns]
        )

    vessel_window = Window.partitionBy("mmsi").orderBy("block")
    block_end = (col("last_state"), col("end"))
    block_start = (col("first_state"), col("start"))
    return (
        segments.groupBy("mmsi", "block")
        .agg(
            count("*").alias("pieces"),
            F.min("start_timestamp").alias("start"),
            F.max("end_timestamp").alias("end"),
            get_boundary_state("min_by").alias("first_state"),
            get_boundary_state("max_by").alias("last_state"),
        )
        .withColumn(
            "new_runs",
            col("pieces")
            - _continues_run(
                block_end, block_start, vessel_window, max_gap_seconds
            ).cast("int"),
        )
        .select(
            "mmsi",
            "block",
            (F.sum("new_runs").over(vessel_window) - col("pieces")).alias(
                "runs_before"
            ),
            F.sum("new_runs").over(Window.partitionBy("mmsi")).alias("run_count"),
        )
    )


def _continues_run(
    end: tuple[Column, Column],
    start: tuple[Column, Column],
    window: WindowSpec,
    max_gap_seconds: float,
) -> Column:
    """Check whether a row's ``start`` (state, time) continues the run from the previous row's ``end``."""
    (prev_state, prev_time), (state, time) = (
        lag(column).over(window) for column in end
    ), start
    return coalesce(
        (state == prev_state) & (time - prev_time <= max_gap_seconds), lit(False)
    )


def _with_neighbour(
    points: DataFrame, columns: Sequence[str], output_col: str, order_by: Column
) -> DataFrame:
    """Add the adjacent point using a lag within each block, or over the boundary rows for a block's first point."""
    neighbour = lag(struct(*columns))
    block_window = Window.partitionBy(*_BLOCK).orderBy(order_by)
    lagged = points.withColumns(
        {
            "in_block": neighbour.over(block_window),
            "closes_block": isnull(lead("timestamp").over(block_window)),
        }
    )
    matched_in_block = lagged.filter("in_block IS NOT NULL").withColumn(
        output_col, col("in_block")
    )
    block_starts = (
        lagged.filter("in_block IS NULL OR closes_block")
        .withColumn(
            output_col, neighbour.over(Window.partitionBy("mmsi").orderBy(order_by))
        )
        .filter("in_block IS NULL")
    )
    return matched_in_block.unionByName(block_starts).drop("in_block", "closes_block")
