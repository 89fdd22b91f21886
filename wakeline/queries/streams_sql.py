"""DuckDB SQL batch equivalents of the final results of :mod:`wakeline.queries.streams`."""

from wakeline.queries.shared_sql import (
    BEST_REPORTS,
    DAY_AGGREGATES,
    DELIVERIES,
    MEASURES,
    ON_GLOBE,
    REPORTS,
)
from wakeline.queries.uploads_sql import READ_POSITION_FILES

UPSERT_POSITIONS = f"""WITH {BEST_REPORTS}, {DELIVERIES},
winners AS (
    SELECT mmsi, timestamp, {MEASURES}, delivery_id FROM deliveries WHERE mmsi IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mmsi, timestamp ORDER BY received_at DESC, delivery_id DESC) = 1)
SELECT *, 'inserted' AS origin FROM winners ANTI JOIN best USING (mmsi, timestamp)
UNION ALL SELECT *, 'replaced' FROM winners SEMI JOIN best USING (mmsi, timestamp)
UNION ALL SELECT mmsi, timestamp, {MEASURES}, NULL, 'archive' FROM best ANTI JOIN winners USING (mmsi, timestamp)"""

UPSERT_VESSEL_DAYS = f"""WITH {REPORTS}, {DELIVERIES}
SELECT mmsi, day, {DAY_AGGREGATES}, count(delivery_id) AS feed_count
FROM (SELECT * FROM reports UNION ALL BY NAME SELECT * FROM deliveries)
WHERE mmsi IS NOT NULL AND day IS NOT NULL GROUP BY mmsi, day"""

STREAM_RAW_FILES = f"""
SELECT file_path, count(*) AS loaded_rows, count(DISTINCT mmsi) AS vessel_count,
    min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM ({READ_POSITION_FILES}) GROUP BY file_path"""

STREAM_VESSEL_DAYS = f"""WITH {DELIVERIES}
SELECT mmsi, day, {DAY_AGGREGATES} FROM on_time
WHERE epoch(day) + 86400 + 7200 <= (SELECT max(timestamp) FROM on_time) GROUP BY mmsi, day"""

STREAM_QUALITY_MONITOR = f"""WITH {DELIVERIES},
judged AS (
    SELECT to_timestamp(floor(epoch_us(received_at) / 3600e6) * 3600) AS hour_start, delay,
        mmsi IS NULL OR timestamp IS NULL AS missing_key, list_count([speed, course, lat, lon]) < 4 AS incomplete,
        speed < 0 OR speed >= 102.3 OR course < 0 OR course >= 360 OR abs(lat) > 90 OR abs(lon) > 180 AS out_of_range
    FROM deliveries)
SELECT hour_start, count(*) AS delivery_count, count(*) FILTER (missing_key) AS missing_key_count,
    count(*) FILTER (incomplete) AS incomplete_count, count(*) FILTER (out_of_range) AS out_of_range_count,
    count(*) FILTER (missing_key OR incomplete OR out_of_range) AS bad_count,
    count(*) FILTER (delay > 7200) AS late_count, 10 * bad_count > delivery_count AS alert
FROM judged GROUP BY hour_start"""

STREAM_LATEST_POSITION = f"""WITH {DELIVERIES}
SELECT mmsi, delivery_id, timestamp, lat, lon, speed, course, count(*) OVER (PARTITION BY mmsi) AS usable_count
FROM deliveries WHERE mmsi IS NOT NULL AND delay >= 0 AND {ON_GLOBE}
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY timestamp DESC, received_at DESC, delivery_id DESC) = 1"""

STREAM_FIRST_DELIVERIES = f"""WITH {DELIVERIES}
SELECT mmsi, timestamp, delivery_id, received_at, {MEASURES} FROM on_time
QUALIFY row_number() OVER (PARTITION BY mmsi, timestamp ORDER BY received_at, delivery_id) = 1"""

STREAM_NEW_CELL_ALERTS = f"""WITH {REPORTS}, {DELIVERIES},
visited AS (SELECT DISTINCT mmsi, grid_lat, grid_lon FROM reports WHERE {ON_GLOBE}),
entered AS (
    SELECT mmsi, grid_lat, grid_lon, min(received_at) AS first_received_at
    FROM deliveries WHERE {ON_GLOBE} GROUP BY ALL)
SELECT * FROM entered ANTI JOIN visited USING (mmsi, grid_lat, grid_lon)
JOIN (SELECT mmsi, count(*) AS known_cells FROM visited GROUP BY mmsi) USING (mmsi)"""

STREAM_SILENCE_ALERTS = f"""WITH {DELIVERIES},
heard AS (
    SELECT mmsi, timestamp AS silent_since, lead(timestamp) OVER (PARTITION BY mmsi ORDER BY timestamp) AS resumed_at,
        max(timestamp) OVER () AS clock
    FROM on_time)
SELECT mmsi, silent_since, resumed_at, (coalesce(resumed_at, clock) - silent_since) / 3600 AS silent_hours
FROM heard WHERE coalesce(resumed_at, clock) - silent_since > 43200"""

# Exact counts used to validate the traffic map's approximate counts.
EXACT_TRAFFIC_MAP = f"""WITH {DELIVERIES}
SELECT day, grid_lat, grid_lon, count(*) AS report_count, count(DISTINCT mmsi) AS vessels
FROM on_time WHERE {ON_GLOBE} GROUP BY ALL"""
