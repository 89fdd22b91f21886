"""Position report aggregations shared by all rollups."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Non-key vessel-day columns, in the order of the published export.
DAY_AGGREGATES = {
    "first_timestamp_of_day": "min(timestamp)",
    "last_timestamp_of_day": "max(timestamp)",
    "time_span_seconds_in_day": "max(timestamp) - min(timestamp)",
    "position_count": "count(mmsi)",
    "avg_speed": "avg(speed)",
    "speed_std": "stddev_samp(speed)",
    "min_speed": "min(speed)",
    "max_speed": "max(speed)",
    "avg_course": "avg(course)",
    "course_std": "stddev_samp(course)",
    "course_range": "max(course) - min(course)",
    "avg_distance_from_shore": "avg(distance_from_shore)",
    "avg_distance_from_port": "avg(distance_from_port)",
    "avg_fishing_indicator": "avg(is_fishing)",
    "avg_lat": "avg(lat)",
    "avg_lon": "avg(lon)",
    "min_lat": "min(lat)",
    "max_lat": "max(lat)",
    "min_lon": "min(lon)",
    "max_lon": "max(lon)",
}
AGGREGATE_TYPES = {
    name: "bigint" if name == "position_count" else "double" for name in DAY_AGGREGATES
}
VESSEL_DAY_TYPES = {"mmsi": "bigint", "day": "date", **AGGREGATE_TYPES}


def build_aggregates(names: Iterable[str] = DAY_AGGREGATES) -> list[Column]:
    """Build the named aggregate expressions (all by default). They also work in streaming queries."""
    return [expr(f"{DAY_AGGREGATES[name]} AS {name}") for name in names]
