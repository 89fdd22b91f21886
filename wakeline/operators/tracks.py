"""Vessel track operators: transmission gaps, position jumps, distances, cell visits, trips and fishing activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, try_divide, when

from wakeline.functions.geo import (
    KM_PER_NAUTICAL_MILE,
    distance_km,
    grid_cell,
    has_valid_coordinates,
)
from wakeline.functions.times import HOUR, hours_between, utc_day, utc_month
from wakeline.functions.values import valid_or_null
from wakeline.operators.cleaning import select_best_reports, filter_valid_keys
from wakeline.operators.sequences import (
    with_time_blocks,
    find_runs,
    with_next,
    with_previous,
)
from wakeline.schema import REPORT_KEY_TIME_FIRST, GRID_CELL_KEY, REPORT_KEY

MIN_TRANSMISSION_GAP_HOURS = 12
MAX_SPEED_KNOTS = 50.0
FIX_ERROR_KM = 1.0
PORT_RADIUS_METRES = 3000
ACTIVITY_GAP_HOURS = 6
MIN_PATH_KM = 0.001

# A vessel is loitering when it stays nearly stationary for hours, at least 20 nautical miles from shore.
LOITERING_KNOTS = 2.0
LOITERING_HOURS = 2.0
OFFSHORE_METRES = 37_040


def track_points(reports: DataFrame) -> DataFrame:
    """Deduplicate valid positions by vessel and timestamp, keeping the lowest ``lat``, then ``lon``."""
    valid_reports = filter_valid_keys(reports).filter(has_valid_coordinates())
    return (
        valid_reports.groupBy(*REPORT_KEY_TIME_FIRST)
        .agg(expr("min(struct(lat, lon)) AS point"))
        .select(*REPORT_KEY, "point.*")
    )


def track_legs(reports: DataFrame) -> DataFrame:
    """Return track points with the ``previous`` point and the ``distance_km`` from it."""
    legs = with_previous(
        with_time_blocks(track_points(reports), reports), ["timestamp", "lat", "lon"]
    )
    return legs.withColumn(
        "distance_km", distance_km("previous.lat", "previous.lon", "lat", "lon")
    )


def transmission_gaps(
    reports: DataFrame, min_hours: float = MIN_TRANSMISSION_GAP_HOURS
) -> DataFrame:
    """Return transmission gaps longer than ``min_hours``, with their start and end positions.

    Such a gap cannot fit inside a time bucket of ``min_hours``, so only each bucket's first and last points are shuffled.
    """
    min_gap_seconds = min_hours * HOUR
    time_buckets = (
        filter_valid_keys(reports)
        .filter(has_valid_coordinates())
        .groupBy("mmsi", expr(f"floor(timestamp / {min_gap_seconds}) AS slot"))
        .agg(
            expr("min(struct(timestamp, lat, lon)) AS opening"),
            expr("min(struct(-timestamp, lat, lon, timestamp)) AS closing"),
        )
    )
    return (
        time_buckets.withColumn(
            "vanished", lag("closing").over(Window.partitionBy("mmsi").orderBy("slot"))
        )
        .filter(f"opening.timestamp - vanished.timestamp > {min_gap_seconds}")
        .select(
            "mmsi",
            expr("vanished.timestamp AS start_timestamp"),
            expr("opening.timestamp AS end_timestamp"),
            hours_between("vanished.timestamp", "opening.timestamp").alias("gap_hours"),
            expr("vanished.lat AS start_lat"),
            expr("vanished.lon AS start_lon"),
            expr("opening.lat AS end_lat"),
            expr("opening.lon AS end_lon"),
            distance_km(
                "vanished.lat", "vanished.lon", "opening.lat", "opening.lon"
            ).alias("distance_km"),
        )
    )


def impossible_jumps(
    reports: DataFrame, max_knots: float = MAX_SPEED_KNOTS, min_km: float = FIX_ERROR_KM
) -> DataFrame:
    """Return legs longer than ``min_km`` (the position error tolerance) with an implied speed above ``max_knots``."""
    return (
        track_legs(reports)
        .select(
            "mmsi",
            expr("previous.timestamp AS from_timestamp"),
            expr("timestamp AS to_timestamp"),
            "lat",
            "lon",
            "distance_km",
            _speed_knots(col("distance_km"), _leg_hours()).alias("implied_knots"),
        )
        .filter((col("distance_km") > min_km) & (col("implied_knots") > max_knots))
    )


def daily_distance(reports: DataFrame) -> DataFrame:
    """Compute path length, net displacement and their ratio per vessel-day, excluding legs that cross midnight."""
    same_day = utc_day("previous.timestamp") == utc_day()
    days = (
        track_legs(reports)
        .groupBy("mmsi", utc_day().alias("day"))
        .agg(
            expr("count(*) AS point_count"),
            F.sum(when(same_day, col("distance_km")).otherwise(0.0)).alias("path_km"),
            distance_km(
                "min_by(lat, timestamp)",
                "min_by(lon, timestamp)",
                "max_by(lat, timestamp)",
                "max_by(lon, timestamp)",
            ).alias("net_km"),
        )
    )
    return days.withColumn(
        "straightness", expr(f"IF(path_km >= {MIN_PATH_KM}D, net_km / path_km, NULL)")
    )


def daily_motion(reports: DataFrame) -> DataFrame:
    """Compute position-implied speeds for each vessel-day with a leg, for comparison with reported speeds.

    ``top_implied_knots`` ignores legs within the position error tolerance, and is null if no leg exceeds it.
    """
    distance_km = col("distance_km")
    return (
        track_legs(reports)
        .filter(utc_day("previous.timestamp") == utc_day())
        .groupBy("mmsi", utc_day().alias("day"))
        .agg(
            count("*").alias("leg_count"),
            F.sum(distance_km).alias("path_km"),
            _speed_knots(F.sum(distance_km), F.sum(_leg_hours())).alias(
                "avg_implied_knots"
            ),
            F.max(
                when(
                    distance_km > FIX_ERROR_KM, _speed_knots(distance_km, _leg_hours())
                )
            ).alias("top_implied_knots"),
        )
    )


def cell_visits(reports: DataFrame, grid_size: float = 1.0) -> DataFrame:
    """Return each vessel's grid cell visits. A point in another cell ends a visit; a transmission gap does not."""
    return find_runs(
        with_time_blocks(track_points(reports), reports).withColumns(
            grid_cell(grid_size)
        ),
        GRID_CELL_KEY,
    ).select(
        "mmsi",
        expr("run_no AS visit_no"),
        *GRID_CELL_KEY,
        "start_timestamp",
        "end_timestamp",
        hours_between("start_timestamp", "end_timestamp").alias("dwell_hours"),
        "point_count",
    )


def fishing_events(
    reports: DataFrame, max_gap_hours: float = ACTIVITY_GAP_HOURS
) -> DataFrame:
    """Group consecutive points labelled as fishing into events, using the mean label as a confidence score."""
    points = (
        filter_valid_keys(reports)
        .groupBy(*REPORT_KEY_TIME_FIRST)
        .agg(F.max(valid_or_null("is_fishing")).alias("label"))
    )
    runs = find_runs(
        with_time_blocks(points, reports).withColumn(
            "fishing", expr("coalesce(label > 0, false)")
        ),
        ["fishing"],
        {"label_sum": ("sum", "label")},
        max_gap_seconds=max_gap_hours * HOUR,
    )
    return _select_event_columns(
        runs.filter("fishing"), "label_sum / point_count AS avg_label"
    )


def loitering_events(
    reports: DataFrame,
    max_knots: float = LOITERING_KNOTS,
    min_hours: float = LOITERING_HOURS,
) -> DataFrame:
    """Return long periods of low speed offshore, which can indicate an encounter with a non-reporting vessel.

    Conflicting reports resolve to the maximum speed and minimum distance. A long transmission gap ends an event.
    """
    points = (
        filter_valid_keys(reports)
        .withColumns(
            {name: valid_or_null(name) for name in ("speed", "distance_from_shore")}
        )
        .dropna(subset=["speed", "distance_from_shore"])
        .groupBy(*REPORT_KEY_TIME_FIRST)
        .agg(
            F.max("speed").alias("speed"),
            F.min("distance_from_shore").alias("distance"),
        )
        .withColumn(
            "loitering",
            (col("speed") < max_knots) & (col("distance") >= OFFSHORE_METRES),
        )
    )
    aggregations = {
        "speed_sum": ("sum", "speed"),
        "min_distance_from_shore": ("min", "distance"),
    }
    runs = find_runs(
        with_time_blocks(points, reports),
        ["loitering"],
        aggregations,
        max_gap_seconds=ACTIVITY_GAP_HOURS * HOUR,
    )
    events = _select_event_columns(
        runs.filter("loitering"),
        "speed_sum / point_count AS avg_speed",
        "min_distance_from_shore",
    )
    return events.filter(col("duration_hours") >= min_hours)


def port_trips(
    reports: DataFrame, port_radius_metres: float = PORT_RADIUS_METRES
) -> DataFrame:
    """Return each trip away from port, with flags for whether its departure and return were observed."""
    points = (
        filter_valid_keys(reports)
        .filter("distance_from_port >= 0 AND distance_from_port < double('inf')")
        .groupBy(*REPORT_KEY_TIME_FIRST)
        .agg(expr("min(distance_from_port) AS distance"))
        .withColumn("at_sea", col("distance") > port_radius_metres)
    )
    # Runs alternate between port and sea, so any run adjacent to a trip is a port stay.
    aggregations = {"max_distance_from_port": ("max", "distance")}
    trips = find_runs(
        with_time_blocks(points, reports), ["at_sea"], aggregations
    ).filter("at_sea")
    return _select_event_columns(
        trips,
        "max_distance_from_port",
        "run_no > 1 AS seen_leaving",
        "NOT is_last_run AS seen_returning",
    )


def fishing_effort(
    reports: DataFrame,
    grid_size: float = 1.0,
    max_gap_hours: float = ACTIVITY_GAP_HOURS,
) -> DataFrame:
    """Aggregate presence, labelled and fishing hours by month, gear and grid cell.

    Each point is weighted by the time until the vessel's next point, to avoid bias towards vessels that report
    frequently. Gaps longer than ``max_gap_hours`` contribute zero hours.
    """
    points = with_next(
        with_time_blocks(
            select_best_reports(reports).filter(has_valid_coordinates()), reports
        ),
        ["timestamp"],
    )
    within_max_gap = expr(f"next.timestamp - timestamp <= {max_gap_hours * HOUR}")
    return (
        points.withColumns(
            {
                "hours": when(
                    within_max_gap, hours_between("timestamp", "next.timestamp")
                ).otherwise(0.0),
                "label": valid_or_null("is_fishing"),
                "month": utc_month(),
                **grid_cell(grid_size),
            }
        )
        .groupBy("month", "gear", *GRID_CELL_KEY)
        .agg(
            expr("count(DISTINCT mmsi) AS vessel_count"),
            expr("sum(hours) AS present_hours"),
            expr("sum(IF(label IS NOT NULL, hours, 0)) AS labelled_hours"),
            expr("sum(IF(label > 0, hours, 0)) AS fishing_hours"),
        )
    )


def _leg_hours() -> Column:
    return hours_between("previous.timestamp", "timestamp")


def _speed_knots(distance_km: Column, hours: Column) -> Column:
    return try_divide(distance_km / KM_PER_NAUTICAL_MILE, hours)


def _select_event_columns(runs: DataFrame, *extra_exprs: str) -> DataFrame:
    duration = hours_between("start_timestamp", "end_timestamp").alias("duration_hours")
    return runs.select(
        "mmsi",
        "start_timestamp",
        "end_timestamp",
        duration,
        "point_count",
        *map(expr, extra_exprs),
    )
