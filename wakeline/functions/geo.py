"""Geospatial expressions for grid cells and distances."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from wakeline.errors import InputError
from wakeline.functions.values import VALID_MEASURE_CONDITIONS

EARTH_RADIUS_KM = 6371.0
KM_PER_NAUTICAL_MILE = 1.852


def has_valid_coordinates() -> Column:
    """Check that ``lat`` and ``lon`` are within their valid ranges."""
    return expr(
        f"{VALID_MEASURE_CONDITIONS['lat']} AND {VALID_MEASURE_CONDITIONS['lon']}"
    )


def has_finite_coordinates() -> Column:
    """Check that ``lat`` and ``lon`` are both finite. They may still be out of range."""
    return expr("abs(lat) < double('inf') AND abs(lon) < double('inf')")


def validate_grid_size(grid_size: float) -> None:
    """Raise ``InputError`` unless the grid size is positive and finite."""
    if not 0 < grid_size < math.inf:
        raise InputError(f"the grid size must be above 0, got {grid_size}")


def floor_to_grid(degrees: str, grid_size: float) -> Column:
    """Round the value down to a multiple of the grid size, normalising -0 to 0.

    ``floor`` returns a bigint, so doubles too large to have a fractional part are returned unchanged.
    """
    validate_grid_size(grid_size)
    size = f"{float(grid_size)!r}D"
    return expr(
        f"IF(abs({degrees} / {size}) < {2**52}, floor({degrees} / {size}) * {size}, {degrees})"
    )


def grid_cell(grid_size: float = 1.0) -> dict[str, Column]:
    """Return the cell's south-west corner as ``grid_lat`` and ``grid_lon``; null unless both coordinates are finite."""
    return {
        f"grid_{axis}": when(has_finite_coordinates(), floor_to_grid(axis, grid_size))
        for axis in ("lat", "lon")
    }


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine (great-circle) distance between two points in km, or null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    # Rounding error can push the haversine of antipodal points above 1, where asin returns NaN.
    return expr(f"{2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt({haversine})), pi() / 2)")


def to_ecef_km() -> dict[str, Column]:
    """Return Earth-centred (ECEF) ``x``, ``y`` and ``z`` in km, which are continuous at the antimeridian and poles."""
    return {
        "x": expr(f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * cos(radians(lon))"),
        "y": expr(f"{EARTH_RADIUS_KM}D * cos(radians(lat)) * sin(radians(lon))"),
        "z": expr(f"{EARTH_RADIUS_KM}D * sin(radians(lat))"),
    }
