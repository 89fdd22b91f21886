"""Column expressions for handling null, non-finite and sentinel values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, inline, struct

# Speed over ground is a 10-bit field in tenths of a knot; the maximum value means "not available".
SPEED_NOT_AVAILABLE = 102.3
NO_FISHING_DATA = -1

VALID_MEASURE_CONDITIONS = {
    "distance_from_shore": "distance_from_shore >= 0",
    "distance_from_port": "distance_from_port >= 0",
    "speed": f"speed >= 0 AND speed < {SPEED_NOT_AVAILABLE}D",
    "course": "course >= 0 AND course < 360",
    "lat": "lat >= -90 AND lat <= 90",
    "lon": "lon >= -180 AND lon <= 180",
    "is_fishing": "is_fishing >= 0 AND is_fishing <= 1",
}


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return expr(f"CASE WHEN abs({value}) < double('inf') THEN {value} END")


def valid_or_null(measure: str) -> Column:
    """Return the measure, or null if it is a receiver sentinel value or otherwise out of range."""
    return expr(
        f"CASE WHEN {VALID_MEASURE_CONDITIONS[measure]} AND {measure} < double('inf') THEN {measure} END"
    )


def explode_records(records: Iterable[dict[str, Column | str]]) -> Column:
    """Build a generator that unpivots a wide row into one row per record. Strings are parsed as SQL expressions.

    Reports built from a global aggregate this way keep all their rows even when the input is empty.
    """

    def build_field(name: str, value: Column | str) -> Column:
        return (
            expr(f"{value} AS {name}") if isinstance(value, str) else value.alias(name)
        )

    return inline(
        array(
            *[
                struct(*[build_field(*item) for item in record.items()])
                for record in records
            ]
        )
    )


def evaluate_once(**columns: Column | str) -> Column:
    """Wrap expensive columns in a generator so they are evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, but never inlines generator output.
    """
    return explode_records([columns])
