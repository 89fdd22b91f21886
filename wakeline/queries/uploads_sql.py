"""DuckDB SQL equivalents of :mod:`wakeline.queries.uploads`."""

from wakeline.queries.shared_sql import DAY_AGGREGATES, UTC_DAY

_HEADER = "mmsi,timestamp,distance_from_shore,distance_from_port,speed,course,lat,lon,is_fishing"
_FIELD = """("([^"]|"")*"|[^",]*)"""
_NUMBERS = """try_cast(numbers[1] AS BIGINT) AS mmsi, numbers[2] AS timestamp, numbers[3] AS distance_from_shore,
    numbers[4] AS distance_from_port, numbers[5] AS speed, numbers[6] AS course, numbers[7] AS lat, numbers[8] AS lon,
    numbers[9] AS is_fishing"""


def _parse_fields(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line}, '{_FIELD}(,{_FIELD})*') THEN list_transform(
        regexp_extract_all({line} || ',', '{_FIELD},', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END) END"""


def _is_double(value: str) -> str:
    return f"""({value} = 'NaN' OR (regexp_full_match({value}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND coalesce(isfinite(try_cast({value} AS DOUBLE)), false)))"""


_LINES = f"""
trimmed AS (
    SELECT file_path, line_no, regexp_replace(
        CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_path) AND starts_with(line_text, chr(65279))
             THEN line_text[2:] ELSE line_text END, chr(13) || '$', '') AS line_text
    FROM ais_csv_lines),
lines AS (
    SELECT *, first(line_text) OVER in_file AS header, row_number() OVER in_file = 1 AS is_header,
        {_parse_fields("line_text")} AS fields
    FROM trimmed WHERE replace(line_text, ' ', '') != ''
    WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no))"""

_CHECKED = f"""{_LINES},
parsed AS (
    SELECT *, header IN ('{_HEADER}', '{_HEADER},source') AS accepted,
        list_transform(fields[1:9], lambda field: try_cast(nullif(field, 'NaN') AS DOUBLE)) AS numbers,
        list_position(list_transform(fields[1:9], lambda field: field = '' OR {_is_double("field")}), false) AS text_at
    FROM lines),
faulted AS (
    SELECT *, string_split('{_HEADER}', ',')[
        CASE WHEN numbers[1] != floor(numbers[1]) OR abs(numbers[1]) >= pow(2, 53) THEN 1 ELSE text_at END] AS fault
    FROM parsed),
checked AS (
    SELECT *, CASE WHEN NOT accepted THEN 'file_rejected'
                   WHEN is_header THEN 'header'
                   WHEN line_text = header THEN 'repeated_header'
                   WHEN len(fields) IS DISTINCT FROM len(string_split(header, ',')) THEN 'bad_shape'
                   WHEN fault IS NOT NULL THEN 'bad_value' END AS reason
    FROM faulted),
good AS (SELECT file_path, {_NUMBERS}, nullif(fields[10], '') AS source FROM checked WHERE reason IS NULL)"""

READ_POSITION_FILES = f"WITH {_CHECKED} SELECT * FROM good"

QUARANTINE_BAD_LINES = f"""WITH {_CHECKED}
SELECT file_path, line_text, reason, CASE WHEN reason = 'bad_value' THEN fault END AS bad_column
FROM checked WHERE reason != 'header'"""

RECOVER_REJECTED_FILES = f"""WITH {_LINES},
separated AS (
    SELECT *, CASE WHEN contains(header, ',') THEN ';,' ELSE ',;' END AS separators,
        translate(header, ';,', separators) AS comma_header, translate(line_text, ';,', separators) AS comma_line
    FROM lines WHERE header NOT IN ('{_HEADER}', '{_HEADER},source')),
split AS (SELECT *, {_parse_fields("comma_header")} AS names, {_parse_fields("comma_line")} AS given FROM separated),
realigned AS (
    SELECT file_path, translate(given[list_position(names, 'source')], ';,', separators) AS source,
        list_transform(string_split('{_HEADER}', ','), lambda name: given[list_position(names, name)]) AS texts,
        list_transform(texts, lambda field: try_cast(nullif(field, 'NaN') AS DOUBLE)) AS numbers
    FROM split
    WHERE len(names) = len(given) AND list_has_all(names, string_split('{_HEADER}', ','))
        AND len(list_filter(names, lambda name: list_contains(string_split('{_HEADER}', ','), name))) = 9)
SELECT file_path, {_NUMBERS}, nullif(source, '') AS source
FROM realigned
WHERE list_bool_and(list_transform(texts, lambda field: field = '' OR {_is_double("field")}))
    AND coalesce(numbers[1] = floor(numbers[1]) AND abs(numbers[1]) < pow(2, 53), true)"""

RAW_FILE_AUDIT = f"""WITH {_CHECKED}
SELECT file_path,
    CASE WHEN header IS NULL THEN 'empty'
         WHEN accepted THEN 'accepted'
         WHEN list_sort(string_split(header, ',')) IN (
             list_sort(string_split('{_HEADER}', ',')), list_sort(string_split('{_HEADER},source', ',')))
         THEN 'reordered' ELSE 'unknown_header' END AS status,
    coalesce(list_contains(string_split(header, ','), 'source'), false) AS has_source,
    count(*) FILTER (NOT is_header) AS data_lines,
    count(line_text) FILTER (reason IS NULL) AS good_lines,
    count(DISTINCT numbers[1]) FILTER (reason IS NULL) AS vessel_count
FROM (SELECT DISTINCT file_path FROM ais_csv_lines) LEFT JOIN checked USING (file_path)
GROUP BY file_path, header, accepted"""

INFER_COLUMN_TYPES = f"""WITH {_LINES},
names AS (
    SELECT file_path, len(fields) AS width, CAST(generate_subscripts(fields, 1) AS INTEGER) AS column_no,
        unnest(fields) AS column_name
    FROM lines WHERE is_header),
cells AS (
    SELECT file_path, len(fields) AS width, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS value
    FROM lines WHERE line_text != header),
counted AS (
    SELECT file_path, names.column_no, column_name, count(value) AS value_count,
        count(value) FILTER (regexp_full_match(value, '[+-]?[0-9]{{1,18}}')) AS whole_count,
        count(value) FILTER (NOT {_is_double("value")}) AS text_count
    FROM names LEFT JOIN (SELECT * FROM cells WHERE value != '') USING (file_path, width, column_no)
    GROUP BY ALL)
SELECT file_path, column_no, column_name,
    CASE WHEN value_count = 0 THEN 'empty' WHEN whole_count = value_count THEN 'bigint'
         WHEN text_count = 0 THEN 'double' ELSE 'string' END AS inferred_type,
    value_count, text_count
FROM counted"""

VESSEL_DAY_ETL = f"""WITH {_CHECKED}
SELECT mmsi, epoch({UTC_DAY}) AS date_float_ts, {DAY_AGGREGATES} FROM good GROUP BY 1, 2"""

CHECK_TRAINING_INPUTS = f"""
WITH manifests AS (
    SELECT *, json_extract(CASE WHEN json_valid(manifest_text) THEN manifest_text END, '$.aggregated_columns') AS listed
    FROM export_folders),
lists AS (
    SELECT *, CASE WHEN json_type(listed) = 'ARRAY' AND list_distinct(json_type(listed, '$[*]')) = ['VARCHAR']
                   THEN json_extract_string(listed, '$[*]') END AS from_manifest,
        coalesce(from_manifest, CASE WHEN csv_header = '' THEN [] ELSE {_parse_fields("csv_header")} END) AS names,
        list_filter(names, lambda name: name NOT IN (
            'mmsi', 'date_float_ts', 'first_timestamp_of_day', 'last_timestamp_of_day')) AS features
    FROM manifests)
SELECT folder,
    CASE WHEN csv_header IS NULL THEN 'no_data' WHEN len(names) = 0 THEN 'no_columns'
         WHEN len(features) = 0 THEN 'no_features' ELSE 'ready' END AS status,
    CASE WHEN status IN ('no_data', 'no_columns') THEN NULL
         WHEN from_manifest IS NULL THEN 'CSV Header' ELSE 'manifest' END AS column_source,
    CASE WHEN status = 'ready' THEN array_to_string(features, '|') END AS feature_columns,
    CAST(CASE WHEN status = 'ready' THEN len(features) ELSE 0 END AS INTEGER) AS feature_count
FROM lists"""
