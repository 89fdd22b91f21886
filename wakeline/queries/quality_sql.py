"""DuckDB SQL equivalents of the queries in :mod:`wakeline.queries.quality`."""

from wakeline.queries.shared_sql import BEST_REPORTS, DELIVERIES, MEASURES, REPORTS

CLEAN_POSITIONS = f"""WITH {REPORTS}
SELECT mmsi, timestamp, {MEASURES}, gear, to_timestamp(timestamp) AS event_time, day, epoch(day) AS date_float_ts,
    grid_lat, grid_lon
FROM keyed"""

DEDUPE_POSITIONS = f"""WITH {BEST_REPORTS},
counts AS (
    SELECT mmsi, timestamp, CAST(sum(copies) AS BIGINT) AS report_count, count(*) AS version_count
    FROM (SELECT mmsi, timestamp, {MEASURES}, count(*) AS copies FROM keyed GROUP BY ALL)
    GROUP BY ALL)
SELECT mmsi, timestamp, {MEASURES}, gear, report_count, version_count FROM best JOIN counts USING (mmsi, timestamp)"""

QUALITY_REPORT = f"""
WITH cells AS (
    SELECT * FROM (SELECT CAST(mmsi AS DOUBLE) AS mmsi, timestamp, {MEASURES} FROM ais_positions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (mmsi, timestamp, {MEASURES}))),
classed AS (
    SELECT *, CASE
        WHEN value IS NULL THEN 'null'
        WHEN NOT isfinite(value) THEN 'non_finite'
        WHEN column_name = 'is_fishing' AND value = -1 THEN 'no_data'
        WHEN CASE column_name
            WHEN 'mmsi' THEN value > 0
            WHEN 'timestamp' THEN value > 0 AND value < 253402300800
            WHEN 'speed' THEN value >= 0 AND value < 102.3
            WHEN 'course' THEN value >= 0 AND value < 360
            WHEN 'lat' THEN abs(value) <= 90
            WHEN 'lon' THEN abs(value) <= 180
            WHEN 'is_fishing' THEN value BETWEEN 0 AND 1
            ELSE value >= 0 END THEN 'valid'
        ELSE 'out_of_range' END AS class
    FROM cells)
SELECT column_name, count(*) AS row_count, count(*) FILTER (class = 'null') AS null_count,
    count(*) FILTER (class = 'non_finite') AS non_finite_count, count(*) FILTER (class = 'no_data') AS no_data_count,
    count(*) FILTER (class = 'out_of_range') AS out_of_range_count, count(*) FILTER (class = 'valid') AS valid_count,
    min(value) FILTER (class = 'valid') AS min_valid, max(value) FILTER (class = 'valid') AS max_valid
FROM classed GROUP BY column_name"""

DAILY_QUALITY_MONITOR = f"""WITH {REPORTS},
days AS (
    SELECT day FROM reports WHERE day IS NOT NULL UNION SELECT day + 1 FROM reports WHERE day < DATE '9999-12-31'),
counted AS (
    SELECT day, count(timestamp) AS report_count, count(DISTINCT mmsi) AS vessel_count,
        count(timestamp) - count(mmsi) AS missing_id_count,
        count(timestamp) FILTER (list_count([speed, course, lat, lon]) < 4) AS incomplete_count,
        count(mmsi) - count(DISTINCT (mmsi, timestamp)) FILTER (mmsi IS NOT NULL) AS repeat_count
    FROM days LEFT JOIN reports USING (day) GROUP BY day)
SELECT *,
    CAST(coalesce(sum(report_count) OVER (
        ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS BIGINT)
        AS previous_week_count,
    14 * report_count < previous_week_count AS volume_alert,
    10 * incomplete_count > report_count AS completeness_alert
FROM counted"""

LABEL_COVERAGE_BY_SOURCE = f"""WITH {REPORTS}
SELECT source, count(*) AS report_count, count(DISTINCT mmsi) AS vessel_count,
    count(*) FILTER (is_fishing = -1) AS no_data_count, count(*) FILTER (is_fishing = 0) AS not_fishing_count,
    count(*) FILTER (is_fishing > 0 AND is_fishing < 1) AS split_vote_count,
    count(*) FILTER (is_fishing = 1) AS agreed_fishing_count,
    report_count - no_data_count - not_fishing_count - split_vote_count - agreed_fishing_count AS invalid_count,
    avg(is_fishing) FILTER (is_fishing BETWEEN 0 AND 1) AS avg_label,
    count(*) FILTER (is_fishing BETWEEN 0 AND 1) / count(*) AS labelled_share
FROM reports GROUP BY source"""

FEED_DELAY_PROFILE = f"""WITH {DELIVERIES},
classed AS (
    SELECT mmsi, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_day,
        CASE WHEN day IS NULL THEN 'no_time' WHEN delay < 0 THEN 'early' WHEN delay <= 60 THEN 'minute'
             WHEN delay <= 7200 THEN 'two_hours' WHEN delay <= 86400 THEN 'day' WHEN delay <= 604800 THEN 'week'
             ELSE 'older' END AS delay_class
    FROM deliveries)
SELECT received_day, delay_class, count(*) AS delivery_count, count(DISTINCT mmsi) AS vessel_count,
    count(*) / sum(count(*)) OVER (PARTITION BY received_day) AS share_of_day
FROM classed GROUP BY received_day, delay_class"""
