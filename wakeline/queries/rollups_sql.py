"""DuckDB SQL equivalents of the queries in :mod:`wakeline.queries.rollups`."""

from wakeline.queries.shared_sql import ON_GLOBE, REPORTS, VESSEL_DAYS

VESSEL_DAY_TABLE = f"WITH {VESSEL_DAYS} SELECT * FROM vessel_days"

VESSEL_ROLLUP = f"""WITH {REPORTS}
SELECT mmsi, count(*) AS position_count, avg(speed) AS avg_speed, stddev_samp(speed) AS speed_std,
    min(speed) AS min_speed, max(speed) AS max_speed, avg(course) AS avg_course, avg(lat) AS avg_lat,
    avg(lon) AS avg_lon, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM reports WHERE mmsi IS NOT NULL GROUP BY mmsi"""

VESSEL_DATE_ROLLUP = f"""WITH {REPORTS}
SELECT mmsi, day AS date, count(*) AS position_count, avg(speed) AS avg_speed, stddev_samp(speed) AS speed_std,
    avg(course) AS avg_course, avg(lat) AS avg_lat, avg(lon) AS avg_lon
FROM keyed GROUP BY mmsi, day"""


def _vessel_cells_sql(size: float) -> str:
    return f"""WITH {REPORTS}
SELECT mmsi, floor(lat / {size}) * {size} + 0.0 AS grid_lat, floor(lon / {size}) * {size} + 0.0 AS grid_lon,
    count(*) AS position_count, avg(speed) AS avg_speed, stddev_samp(speed) AS speed_std, avg(course) AS avg_course,
    to_timestamp(min(seen)) AS first_seen, to_timestamp(max(seen)) AS last_seen,
    (max(seen) - min(seen)) / 3600 AS time_in_cell_hours
FROM (SELECT *, CASE WHEN day IS NOT NULL THEN timestamp END AS seen FROM reports)
WHERE mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3"""


VESSEL_CELL_ROLLUP = _vessel_cells_sql(1.0)

VESSEL_HALF_DEGREE_ROLLUP = _vessel_cells_sql(0.5)

VESSEL_DAY_CORRECTED = f"""WITH {REPORTS},
angles AS (
    SELECT mmsi, day, CASE WHEN is_fishing BETWEEN 0 AND 1 THEN is_fishing END AS label,
        CASE WHEN course >= 0 AND course < 360 THEN course END AS course, CASE WHEN abs(lon) <= 180 THEN lon END AS lon
    FROM keyed),
gaps AS (
    SELECT *, coalesce(lead(lon) OVER eastwards, first(lon) OVER eastwards + 360) - lon AS gap
    FROM angles WINDOW eastwards AS (PARTITION BY mmsi, day ORDER BY lon)),
means AS (
    SELECT mmsi, day, count(label) AS labelled_count, avg(label) AS avg_fishing, 360 - max(gap) AS lon_span,
        avg(sin(radians(course))) AS cy, avg(cos(radians(course))) AS cx,
        avg(sin(radians(lon))) AS ly, avg(cos(radians(lon))) AS lx,
        sqrt(cx * cx + cy * cy) AS steadiness,
        degrees(atan2(cy, cx)) AS heading, degrees(atan2(ly, lx)) AS meridian
    FROM gaps GROUP BY mmsi, day)
SELECT mmsi, day, labelled_count, avg_fishing,
    CASE WHEN steadiness < 1e-6 THEN NULL WHEN abs(heading) <= 1e-7 THEN 0
         WHEN heading < 0 THEN heading + 360 ELSE heading END AS mean_course,
    CASE WHEN steadiness < 1e-6 THEN 0 ELSE steadiness END AS course_steadiness,
    CASE WHEN sqrt(lx * lx + ly * ly) < 1e-6 THEN NULL WHEN abs(meridian) >= 180 - 1e-7 THEN -180
         ELSE meridian END AS mean_lon,
    lon_span
FROM means"""

GEAR_MONTH_PROFILE = f"""WITH {REPORTS}
SELECT ['gear_month', 'gear', 'month', 'all'][grouping(gear, month) + 1] AS level, gear, month,
    count(*) AS position_count, count(DISTINCT mmsi) AS vessel_count, count(DISTINCT (mmsi, day)) AS vessel_days,
    avg(speed) AS avg_speed, stddev_samp(speed) AS speed_std, avg(distance_from_shore) AS avg_distance_from_shore,
    avg(distance_from_port) AS avg_distance_from_port,
    avg(is_fishing) FILTER (is_fishing BETWEEN 0 AND 1) AS avg_fishing
FROM (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM keyed) GROUP BY CUBE (gear, month)"""

CELL_TRAFFIC = f"""WITH {REPORTS},
located AS (SELECT *, count(*) OVER (PARTITION BY grid_lat, grid_lon, mmsi) AS sent FROM keyed WHERE {ON_GLOBE})
SELECT grid_lat, grid_lon, count(*) AS position_count, count(DISTINCT mmsi) AS vessel_count,
    count(DISTINCT (mmsi, day)) AS vessel_days, avg(speed) AS avg_speed,
    first(mmsi ORDER BY sent DESC, mmsi) AS top_mmsi, max(sent) / count(*) AS top_share
FROM located GROUP BY grid_lat, grid_lon"""

GRAIN_COMPARISON = f"""WITH {REPORTS},
named AS (SELECT * FROM reports WHERE mmsi IS NOT NULL),
grains AS (
    SELECT 'vessel' AS grain, count(DISTINCT mmsi) AS row_count, count(*) AS used, NULL AS cells FROM named
    UNION ALL SELECT 'vessel_date', count(DISTINCT (mmsi, day)), count(*), NULL FROM keyed
    UNION ALL SELECT 'vessel_cell', count(DISTINCT (mmsi, grid_lat, grid_lon)), count(*),
        count(DISTINCT (grid_lat, grid_lon))
    FROM named WHERE grid_lat IS NOT NULL)
SELECT grain, row_count, used / nullif(row_count, 0) AS avg_positions,
    row_count / (SELECT nullif(count(*), 0) FROM reports) AS share_of_input,
    (SELECT count(*) FROM reports) AS input_rows, (SELECT count(DISTINCT mmsi) FROM reports) AS vessels,
    cells AS distinct_cells
FROM grains"""

GRAIN_PREVIEWS = f"""
SELECT grain,
    CAST(row_number() OVER (PARTITION BY grain ORDER BY mmsi, date, grid_lat, grid_lon) AS INTEGER) AS row_no,
    mmsi, date, grid_lat, grid_lon, position_count, avg_speed, speed_std, avg_course
FROM (
    SELECT 'vessel' AS grain, * FROM ({VESSEL_ROLLUP})
    UNION ALL BY NAME SELECT 'vessel_date' AS grain, * FROM ({VESSEL_DATE_ROLLUP})
    UNION ALL BY NAME SELECT 'vessel_cell' AS grain, * FROM ({VESSEL_CELL_ROLLUP}))
QUALIFY row_no <= 5"""

GRID_SIZE_COMPARISON = f"""WITH {REPORTS},
sized AS (
    SELECT mmsi, lat, lon, unnest(CAST([0.25, 0.5, 1, 2, 4] AS DOUBLE[])) AS grid_size
    FROM reports WHERE mmsi IS NOT NULL AND grid_lat IS NOT NULL),
counted AS (
    SELECT grid_size, mmsi, floor(lat / grid_size) AS y, floor(lon / grid_size) AS x, count(*) AS n
    FROM sized GROUP BY ALL)
SELECT grid_size, count(*) AS row_count, count(DISTINCT (y, x)) AS distinct_cells,
    count(*) FILTER (n = 1) AS single_report_rows, max(n) AS max_positions,
    count(*) / (SELECT count(*) FROM reports) AS share_of_input
FROM counted GROUP BY grid_size"""

# Exact counts used to validate the two approximate queries.
EXACT_GRAIN_COUNTS = f"""WITH {REPORTS}
SELECT gear, count(*) AS report_count, count(DISTINCT mmsi) AS vessels,
    count(DISTINCT (mmsi, day)) FILTER (day IS NOT NULL) AS vessel_days,
    count(DISTINCT (mmsi, grid_lat, grid_lon)) FILTER (grid_lat IS NOT NULL) AS vessel_cells,
    count(DISTINCT (grid_lat, grid_lon)) FILTER (grid_lat IS NOT NULL) AS cells
FROM reports WHERE mmsi IS NOT NULL GROUP BY ROLLUP (gear)"""

EXACT_ACTIVE_VESSELS = f"""WITH {REPORTS},
days AS (SELECT day, count(*) AS report_count FROM keyed GROUP BY day),
seen AS (SELECT DISTINCT mmsi, day AS seen_on FROM keyed)
SELECT day, report_count, count(DISTINCT mmsi) FILTER (seen_on = day) AS vessels_1d,
    count(DISTINCT mmsi) FILTER (seen_on > day - 7) AS vessels_7d, count(DISTINCT mmsi) AS vessels_30d
FROM days JOIN seen ON seen_on BETWEEN day - 29 AND day GROUP BY day, report_count"""
