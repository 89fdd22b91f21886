"""Exact and approximate cardinality of reports at each aggregation grain."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, try_divide

from wakeline.errors import InputError
from wakeline.functions.geo import floor_to_grid, grid_cell, has_finite_coordinates
from wakeline.functions.sketches import (
    build_distinct_sketch,
    estimate_union_cardinality,
)
from wakeline.functions.times import is_valid_epoch, utc_day
from wakeline.functions.values import explode_records
from wakeline.operators import rollups
from wakeline.operators.cleaning import filter_valid_keys
from wakeline.schema import GRID_CELL_KEY

GRAIN_KEYS = {
    "vessel": ("mmsi",),
    "vessel_date": ("mmsi", "date"),
    "vessel_cell": ("mmsi", *GRID_CELL_KEY),
}
GRID_SIZES = (0.25, 0.5, 1.0, 2.0, 4.0)
PREVIEW_ROWS = 5


def compare_grains(reports: DataFrame, grid_size: float = 1.0) -> DataFrame:
    """Return one row per grain with its group count and the ratio of groups to input rows.

    Reports are scanned once and counted per vessel, date and cell; all three grains are rolled up from those counts.
    """
    base_counts = (
        reports.withColumns({"date": utc_day(), **grid_cell(grid_size)})
        .groupBy("mmsi", "date", *GRID_CELL_KEY)
        .count()
    )
    groups = base_counts.groupingSets(
        [list(keys) for keys in GRAIN_KEYS.values()], "mmsi", "date", *GRID_CELL_KEY
    ).agg(
        expr("sum(count) AS reports"),
        expr("grouping(date) = 1 AND grouping(grid_lat) = 1 AS by_vessel"),
    )
    grain_filters = {
        "vessel": "mmsi IS NOT NULL AND by_vessel",
        "vessel_date": "mmsi IS NOT NULL AND date IS NOT NULL",
        "vessel_cell": "mmsi IS NOT NULL AND grid_lat IS NOT NULL",
    }
    totals = groups.agg(
        expr("coalesce(sum(IF(by_vessel, reports, 0)), 0) AS input_rows"),
        expr("count(DISTINCT IF(mmsi IS NULL, NULL, grid_lat), grid_lon) AS cells"),
        *[
            expr(f"count_if({condition}) AS {grain}_groups")
            for grain, condition in grain_filters.items()
        ],
        *[
            expr(f"sum(IF({condition}, reports, 0)) AS {grain}_reports")
            for grain, condition in grain_filters.items()
        ],
    )
    return totals.select(
        explode_records(
            {
                "grain": lit(grain),
                "row_count": f"{grain}_groups",
                "avg_positions": f"try_divide({grain}_reports, {grain}_groups)",
                "share_of_input": f"try_divide({grain}_groups, input_rows)",
                "input_rows": "input_rows",
                "vessels": "vessel_groups",
                "distinct_cells": "cells" if grain == "vessel_cell" else "bigint(NULL)",
            }
            for grain in GRAIN_KEYS
        )
    )


def compare_grid_sizes(
    reports: DataFrame, grid_sizes: Sequence[float] = GRID_SIZES
) -> DataFrame:
    """Count the rows, distinct cells and single-report groups of the vessel-cell grain for each grid size.

    Sizes must be powers of two, so that cells nest exactly and every grid can be rolled up from the finest.
    """
    sizes = sorted({float(size) for size in grid_sizes})
    if not sizes or any(math.frexp(size)[0] != 0.5 for size in sizes):
        raise InputError(f"grid sizes must be powers of two, got {list(grid_sizes)}")
    valid_reports = reports.filter("mmsi IS NOT NULL").filter(has_finite_coordinates())
    base_counts = (
        valid_reports.withColumns(grid_cell(sizes[0]))
        .groupBy("mmsi", *GRID_CELL_KEY)
        .count()
    )
    parent_cells = explode_records(
        {
            "grid_size": lit(size),
            **{axis: floor_to_grid(axis, size) for axis in GRID_CELL_KEY},
        }
        for size in sizes
    )
    groups = (
        base_counts.select("mmsi", "count", parent_cells)
        .groupBy("grid_size", "mmsi", *GRID_CELL_KEY)
        .agg(expr("sum(count) AS n"))
    )
    per_size = groups.groupBy("grid_size").agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT grid_lat, grid_lon) AS distinct_cells"),
        expr("count_if(n = 1) AS single_report_rows"),
        expr("max(n) AS max_positions"),
    )
    all_sizes = reports.agg(expr("count(*) AS input_rows")).withColumn(
        "grid_size", explode(lit(sizes))
    )
    return (
        all_sizes.join(per_size, "grid_size", "left")
        .fillna(0)
        .withColumn("share_of_input", try_divide("row_count", "input_rows"))
        .drop("input_rows")
    )


def preview_grains(
    reports: DataFrame, grid_size: float = 1.0, num_rows: int = PREVIEW_ROWS
) -> dict[str, DataFrame]:
    """Return the first ``num_rows`` rows of each grain, ordered by key.

    Every key starts with ``mmsi``. Once ``num_rows`` vessels are known to appear in all grains, no higher ID can
    appear in a preview, so the rollups run on a filtered scan instead of the whole fleet.
    """
    valid_reports = reports.filter("mmsi IS NOT NULL").filter(
        is_valid_epoch() & has_finite_coordinates()
    )
    lowest_ids = valid_reports.select("mmsi").distinct().orderBy("mmsi").take(num_rows)
    preview_reports = (
        reports.filter(col("mmsi") <= lowest_ids[-1].mmsi)
        if len(lowest_ids) == num_rows
        else reports
    )
    rollups_by_grain = {
        "vessel": rollups.vessels(preview_reports),
        "vessel_date": rollups.aggregate_vessel_dates(preview_reports),
        "vessel_cell": rollups.aggregate_vessel_cells(preview_reports, grid_size),
    }
    return {
        grain: rollups_by_grain[grain].orderBy(*keys).limit(num_rows)
        for grain, keys in GRAIN_KEYS.items()
    }


def estimate_grain_counts(reports: DataFrame, grid_size: float = 1.0) -> DataFrame:
    """Estimate distinct vessels, vessel-days, vessel-cells and cells per gear, plus a total row with null gear.

    Only sketches are shuffled, and the total is computed by merging the per-gear sketches.
    """
    sketch_keys = {
        "vessels": ("mmsi",),
        "vessel_days": ("mmsi", "day"),
        "vessel_cells": ("mmsi", *GRID_CELL_KEY),
        "cells": GRID_CELL_KEY,
    }
    gear_sketches = (
        reports.filter("mmsi IS NOT NULL")
        .withColumns({"day": utc_day(), **grid_cell(grid_size)})
        .groupBy("gear")
        .agg(
            expr("count(*) AS reports"),
            *[
                build_distinct_sketch(*columns).alias(name)
                for name, columns in sketch_keys.items()
            ],
        )
    )
    empty_total = reports.sparkSession.sql("SELECT string(NULL) AS gear, 0L AS reports")
    return (
        gear_sketches.withColumn("gear", expr("explode(array(gear, NULL))"))
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("gear")
        .agg(
            expr("sum(reports) AS report_count"),
            *[estimate_union_cardinality(name).alias(name) for name in sketch_keys],
        )
    )


def rolling_active_vessels(
    reports: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct vessels over trailing windows ending on each day that has reports.

    Each daily sketch is exploded to the days whose windows include it, avoiding a global window sort.
    """
    daily_sketches = (
        filter_valid_keys(reports)
        .groupBy(utc_day().alias("day"))
        .agg(expr("count(*) AS reports"), build_distinct_sketch("mmsi").alias("fleet"))
    )
    return (
        daily_sketches.withColumn(
            "age", expr(f"explode(sequence(0, {max(window_days) - 1}))")
        )
        .groupBy(expr("date_add(day, age) AS day"))
        .agg(
            expr("sum(IF(age = 0, reports, 0)) AS report_count"),
            *[
                estimate_union_cardinality(
                    expr(f"IF(age < {days}, fleet, NULL)")
                ).alias(f"vessels_{days}d")
                for days in window_days
            ],
        )
        .filter("report_count > 0")
    )
