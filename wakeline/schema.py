"""Schema definitions for position reports and derived tables."""

from pyspark.sql import DataFrame

from wakeline.errors import InputError

# Position report columns, in the same order as in the raw CSV files.
MEASURES = (
    "distance_from_shore",
    "distance_from_port",
    "speed",
    "course",
    "lat",
    "lon",
    "is_fishing",
)
NUMERIC_TYPES = {
    "mmsi": "bigint",
    "timestamp": "double",
    **dict.fromkeys(MEASURES, "double"),
}
POSITION_TYPES = {**NUMERIC_TYPES, "source": "string"}

FEED_TYPES = {"delivery_id": "bigint", "received_at": "timestamp", **POSITION_TYPES}
REQUEST_TYPES = {
    "request_id": "bigint",
    "received_at": "timestamp",
    "payload": "string",
}

UNKNOWN_GEAR = "unknown"

REPORT_KEY = ("mmsi", "timestamp")
# REPORT_KEY reordered for grouping. Spark sorts fastest when the leading column has high cardinality.
REPORT_KEY_TIME_FIRST = ("timestamp", "mmsi")
DAY_KEY = ("mmsi", "day")
GRID_CELL_KEY = ("grid_lat", "grid_lon")

# ID and time columns of the vessel-day export, which do not describe vessel behaviour.
NON_FEATURE_COLUMNS = (
    "mmsi",
    "date_float_ts",
    "first_timestamp_of_day",
    "last_timestamp_of_day",
)


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


# A CSV upload must start with one of these headers to be loaded.
ACCEPTED_HEADERS = (",".join(NUMERIC_TYPES), ",".join(POSITION_TYPES))


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, expected_types: dict[str, str]) -> DataFrame:
    """Validate that ``df`` has the expected columns and types, and return it. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} must be {data_type} but is {actual_types.get(name, 'absent')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise InputError("unexpected schema: " + "; ".join(mismatches))
    return df


def require_position_schema(positions_df: DataFrame) -> DataFrame:
    """Validate that ``positions_df`` has the numeric report columns, and return it. ``source`` is optional."""
    return require_columns(positions_df, NUMERIC_TYPES)
