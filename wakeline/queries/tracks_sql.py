"""DuckDB SQL equivalents of :mod:`wakeline.queries.tracks`, using simple windows over each vessel's full track."""

from wakeline.queries.shared_sql import BEST_REPORTS, ON_GLOBE, REPORTS, great_circle_km

_IN_TIME = "WINDOW in_time AS (PARTITION BY mmsi ORDER BY timestamp)"
_SPAN = """min(timestamp) AS start_timestamp, max(timestamp) AS end_timestamp,
    (max(timestamp) - min(timestamp)) / 3600"""

_POINTS = f"""{REPORTS},
points AS (
    SELECT * FROM keyed WHERE {ON_GLOBE}
    QUALIFY row_number() OVER (PARTITION BY mmsi, timestamp ORDER BY lat, lon) = 1)"""

_LEGS = f"""{_POINTS},
linked AS (
    SELECT *, lag(timestamp) OVER in_time AS from_time, lag(day) OVER in_time AS from_day,
        lag(lat) OVER in_time AS from_lat, lag(lon) OVER in_time AS from_lon
    FROM points {_IN_TIME}),
legs AS (SELECT *, {great_circle_km("from_lat", "from_lon", "lat", "lon")} AS km FROM linked)"""

TRANSMISSION_GAPS = f"""WITH {_LEGS}
SELECT mmsi, from_time AS start_timestamp, timestamp AS end_timestamp, (timestamp - from_time) / 3600 AS gap_hours,
    from_lat AS start_lat, from_lon AS start_lon, lat AS end_lat, lon AS end_lon, km AS distance_km
FROM legs WHERE timestamp - from_time > 43200"""

IMPOSSIBLE_JUMPS = f"""WITH {_LEGS}
SELECT mmsi, from_time AS from_timestamp, timestamp AS to_timestamp, lat, lon, km AS distance_km,
    km / 1.852 / ((timestamp - from_time) / 3600) AS implied_knots
FROM legs WHERE km > 1 AND implied_knots > 50"""

DAILY_DISTANCE = f"""WITH {_LEGS},
days AS (
    SELECT mmsi, day, count(*) AS point_count, coalesce(sum(km) FILTER (from_day = day), 0) AS path_km,
        arg_min(lat, timestamp) AS lat_a, arg_min(lon, timestamp) AS lon_a,
        arg_max(lat, timestamp) AS lat_b, arg_max(lon, timestamp) AS lon_b
    FROM legs GROUP BY mmsi, day)
SELECT mmsi, day, point_count, path_km, {great_circle_km("lat_a", "lon_a", "lat_b", "lon_b")} AS net_km,
    CASE WHEN path_km >= 0.001 THEN net_km / path_km END AS straightness
FROM days"""

DAILY_MOTION = f"""WITH {_LEGS}
SELECT mmsi, day, count(*) AS leg_count, sum(km) AS path_km, sum(km) / 1.852 / sum(leg_hours) AS avg_implied_knots,
    max(km / 1.852 / leg_hours) FILTER (km > 1) AS top_implied_knots
FROM (SELECT *, (timestamp - from_time) / 3600 AS leg_hours FROM legs WHERE from_day = day) GROUP BY mmsi, day"""

LOITERING_EVENTS = f"""WITH {REPORTS},
points AS (
    SELECT mmsi, timestamp, max(speed) AS knots, min(distance_from_shore) AS distance,
        knots < 2 AND distance >= 37040 AS is_still
    FROM keyed WHERE speed >= 0 AND speed < 102.3 AND distance_from_shore >= 0 GROUP BY mmsi, timestamp),
linked AS (
    SELECT *, coalesce(lag(is_still) OVER in_time AND timestamp - lag(timestamp) OVER in_time <= 21600, false)
        AS goes_on
    FROM points {_IN_TIME}),
numbered AS (SELECT *, count(*) FILTER (NOT goes_on) OVER in_time AS event FROM linked WHERE is_still {_IN_TIME})
SELECT mmsi, {_SPAN} AS duration_hours, count(*) AS point_count, avg(knots) AS avg_speed,
    min(distance) AS min_distance_from_shore
FROM numbered GROUP BY mmsi, event HAVING duration_hours >= 2"""

CELL_VISITS = f"""WITH {_POINTS},
moves AS (
    SELECT *, [grid_lat, grid_lon] IS DISTINCT FROM lag([grid_lat, grid_lon]) OVER in_time AS enters
    FROM points {_IN_TIME}),
numbered AS (SELECT *, count(*) FILTER (enters) OVER in_time AS visit_no FROM moves {_IN_TIME})
SELECT mmsi, visit_no, grid_lat, grid_lon, {_SPAN} AS dwell_hours, count(*) AS point_count FROM numbered GROUP BY ALL"""

FISHING_EVENTS = f"""WITH {REPORTS},
points AS (
    SELECT mmsi, timestamp, max(is_fishing) FILTER (is_fishing BETWEEN 0 AND 1) AS label FROM keyed GROUP BY ALL),
linked AS (
    SELECT *, coalesce(lag(label) OVER in_time > 0 AND timestamp - lag(timestamp) OVER in_time <= 21600, false)
        AS goes_on
    FROM points {_IN_TIME}),
numbered AS (SELECT *, count(*) FILTER (NOT goes_on) OVER in_time AS event FROM linked WHERE label > 0 {_IN_TIME})
SELECT mmsi, {_SPAN} AS duration_hours, count(*) AS point_count, avg(label) AS avg_label
FROM numbered GROUP BY mmsi, event"""

FISHING_EFFORT_GRID = f"""WITH {BEST_REPORTS},
timed AS (
    SELECT *, CAST(date_trunc('month', day) AS DATE) AS month, lead(timestamp) OVER in_time - timestamp AS until_next,
        CASE WHEN until_next <= 21600 THEN until_next / 3600 ELSE 0 END AS effort
    FROM best WHERE {ON_GLOBE} {_IN_TIME})
SELECT month, gear, grid_lat, grid_lon, count(DISTINCT mmsi) AS vessel_count, sum(effort) AS present_hours,
    coalesce(sum(effort) FILTER (is_fishing BETWEEN 0 AND 1), 0) AS labelled_hours,
    coalesce(sum(effort) FILTER (is_fishing > 0 AND is_fishing <= 1), 0) AS fishing_hours
FROM timed GROUP BY ALL"""

PORT_TRIPS = f"""WITH {REPORTS},
points AS (
    SELECT mmsi, timestamp, min(distance_from_port) AS distance FROM keyed WHERE distance_from_port >= 0 GROUP BY ALL),
numbered AS (
    SELECT *, count(*) FILTER (distance <= 3000) OVER in_time AS port_points_before,
        count(*) FILTER (distance <= 3000) OVER (PARTITION BY mmsi) AS port_points
    FROM points {_IN_TIME})
SELECT mmsi, {_SPAN} AS duration_hours, count(*) AS point_count, max(distance) AS max_distance_from_port,
    port_points_before > 0 AS seen_leaving, port_points_before < port_points AS seen_returning
FROM numbered WHERE distance > 3000 GROUP BY mmsi, port_points_before, port_points"""

VESSEL_ENCOUNTERS = f"""WITH {REPORTS},
at_sea AS (
    SELECT mmsi, timestamp, day, lat, lon, floor(timestamp / 600) AS slot
    FROM keyed WHERE {ON_GLOBE} AND distance_from_port > 10000),
contacts AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.day, a.timestamp,
        {great_circle_km("a.lat", "a.lon", "b.lat", "b.lon")} AS km
    FROM (SELECT *, slot + unnest([-1, 0, 1]) AS near FROM at_sea) a JOIN at_sea b ON a.near = b.slot
    WHERE a.mmsi < b.mmsi AND abs(a.timestamp - b.timestamp) <= 600)
SELECT mmsi_a, mmsi_b, day, count(DISTINCT timestamp) AS contact_times, min(timestamp) AS first_timestamp,
    max(timestamp) AS last_timestamp, min(km) AS min_distance_km
FROM contacts WHERE km <= 0.5 GROUP BY ALL"""

FISHING_GROUNDS = f"""WITH RECURSIVE {REPORTS},
cells AS (
    SELECT CAST(floor(lat * 4) AS INTEGER) AS y,
        CAST(floor(CASE WHEN lon = 180 THEN -180 ELSE lon END * 4) AS INTEGER) AS x,
        count(DISTINCT (mmsi, timestamp)) AS fishing_points
    FROM keyed WHERE {ON_GLOBE} AND is_fishing > 0 AND is_fishing <= 1 GROUP BY 1, 2 HAVING fishing_points >= 3),
neighbours AS (
    SELECT a.y, a.x, b.y AS next_y, b.x AS next_x
    FROM cells a JOIN cells b ON abs(a.y - b.y) <= 1 AND abs(a.x - b.x) IN (0, 1, 1439)),
reached(y, x, from_y, from_x) AS (
    SELECT y, x, y, x FROM cells
    UNION SELECT next_y, next_x, from_y, from_x FROM reached JOIN neighbours USING (y, x))
SELECT y / 4 AS grid_lat, x / 4 AS grid_lon, fishing_points, min(from_y) / 4 AS ground_lat,
    first(from_x ORDER BY from_y, from_x) / 4 AS ground_lon, count(*) AS ground_cells
FROM cells JOIN reached USING (y, x) GROUP BY y, x, fishing_points"""
