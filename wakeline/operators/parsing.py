"""Parse raw CSV lines into typed reports, rejected lines and per-file statistics.

``lines`` come from :mod:`wakeline.sources.raw_files`, and ``checked`` lines from :func:`validate_lines`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from wakeline.functions.aggregates import build_aggregates
from wakeline.functions.csv_text import (
    parse_decimal,
    has_valid_quoting,
    count_leading_numeric_fields,
    split_fields,
    has_numeric_char_prefix,
)
from wakeline.functions.times import utc_day
from wakeline.functions.values import evaluate_once
from wakeline.schema import ACCEPTED_HEADERS, NUMERIC_TYPES, POSITION_TYPES

# Duplicate rejected lines are exploded in chunks of this size to keep the intermediate arrays small.
REPEATS_PER_LOT = 10_000

# IDs are often written as doubles, which cannot represent every integer beyond this limit.
ID_LIMIT = 2**53
_IS_UNFIT_ID = f"abs(mmsi) >= {ID_LIMIT}D OR mmsi != rint(mmsi)"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each line.

    Valid lines get the typed position columns. Invalid lines keep their ``line_text`` and get a ``reason`` and, for
    an invalid value, the ``bad_column``. Every header line of an accepted file, including the first, is marked
    ``repeated_header``.
    """
    line = col("line_text")
    split_expr = evaluate_once(
        fields=_parse_fields(line),
        is_plain=has_numeric_char_prefix(line, len(NUMERIC_TYPES)),
    )
    expected_field_count = when(
        col("header").endswith(",source"), len(POSITION_TYPES)
    ).otherwise(len(NUMERIC_TYPES))
    reason = (
        when(~_has_accepted_header(), "file_rejected")
        .when(line == col("header"), "repeated_header")
        .when(~array_size("fields").eqNullSafe(expected_field_count), "bad_shape")
        .when(isnotnull("fault"), "bad_value")
    )
    return (
        _with_parsed_values(lines.select("*", split_expr))
        .withColumn("reason", reason)
        .selectExpr(
            *[name for name in lines.columns if name != "line_text"],
            "reason",
            "IF(reason = 'bad_value', fault, NULL) AS bad_column",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
            *POSITION_TYPES,
        )
    )


def good_reports(checked: DataFrame) -> DataFrame:
    """Return ``file_path`` and the position columns of every valid line."""
    return checked.filter("reason IS NULL").selectExpr("file_path", *POSITION_TYPES)


def with_gear(reports: DataFrame) -> DataFrame:
    """Add ``gear``, which uploads carry only in their file name, as in ``trawlers.csv``."""
    return reports.withColumn(
        "gear", expr("substring_index(substring_index(file_path, '/', -1), '.', 1)")
    )


def rejected_lines(checked: DataFrame, repeats: str = "1") -> DataFrame:
    """Return every rejected line verbatim, with the rejection reason and the first invalid column.

    ``repeats`` is a SQL expression for the number of lines a row represents. Duplicates are counted before the
    shuffle. A file's header is identical to its duplicates, so it is excluded by subtracting one from their count.
    """
    output_columns = ["file_path", "line_text", "reason", "bad_column"]
    return (
        checked.filter("reason IS NOT NULL")
        .groupBy(*output_columns)
        .agg(expr(f"sum({repeats}) - int(reason = 'repeated_header') AS repeats"))
        .filter("repeats > 0")
        .withColumn("first", expr(f"explode(sequence(1, repeats, {REPEATS_PER_LOT}))"))
        .select(
            *output_columns,
            expr(
                f"explode(sequence(first, least(repeats, first + {REPEATS_PER_LOT} - 1)))"
            ),
        )
        .select(*output_columns)
    )


def roll_up_lines(checked: DataFrame) -> DataFrame:
    """Aggregate valid lines into vessel-days and deduplicate rejected lines, counting both in ``lines``.

    The ``rejected`` struct holds the columns that :func:`rejected_lines` needs, and is null for vessel-days. This
    produces both results in a single scan without materialising the parsed reports. ``source`` is dropped.
    """
    rejected = when(
        isnotnull("reason"), struct("file_path", "line_text", "reason", "bad_column")
    )
    grouped = checked.groupBy(
        "mmsi", utc_day().alias("day"), rejected.alias("rejected")
    )
    return grouped.agg(*build_aggregates(), count("*").alias("lines"))


def recover_reports(lines: DataFrame) -> DataFrame:
    """Recover valid reports from rejected files whose header still identifies every numeric column.

    These files have reordered columns, extra columns or semicolon delimiters. Fields are resolved by column name
    and validated with the same rules as in accepted files.
    """

    def swap_delimiters(text: Column) -> Column:
        uses_semicolons = ~col("header").contains(",")
        return when(uses_semicolons, translate(text, ";,", ",;")).otherwise(text)

    def get_field_by_name(name: Column) -> Column:
        return swap_delimiters(
            get("given", array_position("names", name).cast("int") - 1)
        )

    header_names, raw_fields = (
        _parse_fields(swap_delimiters(col(column)))
        for column in ("header", "line_text")
    )
    numeric_names = sort_array(
        F.filter("names", lambda name: name.isin(*NUMERIC_TYPES))
    )
    realigned = (
        lines.filter(~_has_accepted_header())
        .select(
            "file_path", "header", evaluate_once(names=header_names, given=raw_fields)
        )
        .filter(
            (numeric_names == lit(sorted(NUMERIC_TYPES)))
            & (array_size("given") == array_size("names"))
        )
        .select(
            "file_path",
            evaluate_once(
                fields=transform(lit(list(POSITION_TYPES)), get_field_by_name)
            ),
        )
        .withColumn("is_plain", lit(False))
    )
    return (
        _with_parsed_values(realigned)
        .filter("fault IS NULL")
        .select("file_path", *POSITION_TYPES)
    )


def audit_files(checked: DataFrame, file_paths: DataFrame) -> DataFrame:
    """Return the header status and the number of loadable lines and vessels for each file in ``file_paths``."""
    per_vessel = checked.groupBy(
        "file_path", "header", expr("IF(reason IS NULL, mmsi, NULL) AS vessel")
    ).agg(expr("count(*) AS lines"), expr("count_if(reason IS NULL) AS good"))
    per_file = per_vessel.groupBy("file_path", "header").agg(
        expr("sum(lines) - 1 AS data_lines"),
        expr("sum(good) AS good_lines"),
        expr("count(vessel) AS vessel_count"),
    )
    header_names = split("header", ",")
    sorted_headers = [
        ",".join(sorted(header.split(","))) for header in ACCEPTED_HEADERS
    ]
    status = (
        when(isnull("header"), "empty")
        .when(_has_accepted_header(), "accepted")
        .when(
            array_join(sort_array(header_names), ",").isin(sorted_headers), "reordered"
        )
        .otherwise("unknown_header")
    )
    return (
        file_paths.join(per_file, "file_path", "left")
        .select(
            "file_path",
            status.alias("status"),
            array_contains(header_names, "source").alias("has_source"),
            "data_lines",
            "good_lines",
            "vessel_count",
        )
        .fillna(
            {"has_source": False, "data_lines": 0, "good_lines": 0, "vessel_count": 0}
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values of each column in each file."""
    value = col("value")
    is_number = (value == "NaN") | coalesce(
        F.abs(parse_decimal(value)) < float("inf"), lit(False)
    )
    is_present = expr("NOT is_header AND value != ''")
    # Keep header lines but exclude them from the counts, so that header-only files still list their columns.
    counts = (
        lines.select(
            "file_path",
            expr("line_text = header AS is_header"),
            evaluate_once(
                names=_parse_fields(col("header")),
                fields=_parse_fields(col("line_text")),
            ),
        )
        .filter("array_size(names) = array_size(fields)")
        .selectExpr(
            "file_path", "is_header", "names", "posexplode(fields) AS (position, value)"
        )
        .groupBy(
            "file_path",
            expr("position + 1 AS column_no"),
            expr("names[position] AS column_name"),
        )
        .agg(
            count_if(is_present).alias("value_count"),
            count_if(is_present & value.rlike(r"\A[+-]?[0-9]{1,18}\z")).alias(
                "whole_count"
            ),
            count_if(is_present & ~is_number).alias("text_count"),
        )
    )
    return counts.selectExpr(
        "file_path",
        "column_no",
        "column_name",
        """CASE WHEN value_count = 0 THEN 'empty'
                WHEN whole_count = value_count THEN 'bigint'
                WHEN text_count = 0 THEN 'double'
                ELSE 'string' END AS inferred_type""",
        "value_count",
        "text_count",
    )


def _with_parsed_values(df: DataFrame) -> DataFrame:
    """Parse ``fields`` into the position columns and add ``fault``, the name of the first invalid column.

    A field that cannot be cast is parsed as infinity, which already fails validation. The per-field expressions are
    kept short because the JVM does not compile generated methods beyond a certain size.
    """
    numeric_exprs, error_cases = {}, []
    for index, name in enumerate(NUMERIC_TYPES):
        field = f"get(fields, {index})"
        numeric_exprs[name] = (
            f"IF({field} = '', NULL, nanvl(coalesce(try_cast({field} AS double), double('inf')), NULL))"
        )
        is_invalid = _IS_UNFIT_ID if name == "mmsi" else f"abs({name}) = double('inf')"
        error_cases.append(f"WHEN first_text = {index} OR {is_invalid} THEN '{name}'")
    first_text_index = when(
        ~col("is_plain"), count_leading_numeric_fields(col("fields"))
    )
    return (
        df.select("*", evaluate_once(first_text=first_text_index, **numeric_exprs))
        .select("*", evaluate_once(fault=f"CASE {' '.join(error_cases)} END"))
        .withColumn("mmsi", col("mmsi").try_cast("bigint"))
        .withColumn("source", nullif(get("fields", len(numeric_exprs)), lit("")))
    )


def _parse_fields(line: Column) -> Column:
    return when(has_valid_quoting(line), split_fields(line))


def _has_accepted_header() -> Column:
    return col("header").isin(*ACCEPTED_HEADERS)
