"""Common table expressions and SQL fragments shared by the DuckDB queries."""

MEASURES = (
    "distance_from_shore, distance_from_port, speed, course, lat, lon, is_fishing"
)
ON_GLOBE = "abs(lat) <= 90 AND abs(lon) <= 180"
UTC_DAY = """CASE WHEN timestamp >= -62135596800 AND timestamp < 253402300800
    THEN DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) END"""

DAY_AGGREGATES = """
    min(timestamp) AS first_timestamp_of_day, max(timestamp) AS last_timestamp_of_day,
    max(timestamp) - min(timestamp) AS time_span_seconds_in_day, count(mmsi) AS position_count,
    avg(speed) AS avg_speed, stddev_samp(speed) AS speed_std, min(speed) AS min_speed, max(speed) AS max_speed,
    avg(course) AS avg_course, stddev_samp(course) AS course_std, max(course) - min(course) AS course_range,
    avg(distance_from_shore) AS avg_distance_from_shore, avg(distance_from_port) AS avg_distance_from_port,
    avg(is_fishing) AS avg_fishing_indicator, avg(lat) AS avg_lat, avg(lon) AS avg_lon,
    min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon"""


def normalised(table: str) -> str:
    """Build SQL that replaces non-finite values with null and adds each report's UTC day and one-degree cell."""
    numeric_cols = ["timestamp", *MEASURES.split(", ")]
    finite_exprs = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in numeric_cols
    )
    return f"""
    SELECT *, {UTC_DAY} AS day,
        CASE WHEN lon IS NOT NULL THEN floor(lat) + 0.0 END AS grid_lat,
        CASE WHEN lat IS NOT NULL THEN floor(lon) + 0.0 END AS grid_lon
    FROM (SELECT * REPLACE ({finite_exprs}) FROM {table})"""


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1, pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))"""


REPORTS = f"""
reports AS ({normalised("ais_positions")}),
keyed AS (SELECT * FROM reports WHERE mmsi IS NOT NULL AND day IS NOT NULL)"""

VESSEL_DAYS = f"{REPORTS}, vessel_days AS (SELECT mmsi, day, {DAY_AGGREGATES} FROM keyed GROUP BY mmsi, day)"

BEST_REPORTS = f"""{REPORTS},
best AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (
        PARTITION BY mmsi, timestamp ORDER BY list_count([{MEASURES}]) DESC, {MEASURES}, gear) = 1)"""

DELIVERIES = f"""
deliveries AS (SELECT *, epoch_us(received_at) / 1e6 - timestamp AS delay FROM ({normalised("ais_feed")})),
on_time AS (SELECT * FROM deliveries WHERE mmsi IS NOT NULL AND delay BETWEEN 0 AND 7200)"""
