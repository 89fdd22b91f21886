"""Detection of at-sea vessel encounters using a spatiotemporal join."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, floor, struct, xxhash64

from wakeline.functions.geo import distance_km, to_ecef_km, has_valid_coordinates
from wakeline.functions.times import utc_day
from wakeline.operators.cleaning import filter_valid_keys
from wakeline.partitioning import salted_join
from wakeline.sources.scratch import broadcast_if_small, materialise

CONTACT_KM = 0.5
CONTACT_SECONDS = 600
MIN_PORT_DISTANCE_METRES = 10_000

# Box size per axis, as a multiple of the contact tolerance. Smaller boxes need more lookups; larger hold more rows.
BOX_SIZE_FACTOR = 8
# Salting threshold: a box with more stays than this, or a stay with more reports, is split across tasks.
ROWS_PER_BUCKET = 500

STAY_KEY = ("box", "mmsi", "slot")


def find_encounters(
    reports: DataFrame,
    max_km: float = CONTACT_KM,
    max_seconds: float = CONTACT_SECONDS,
    min_port_metres: float = MIN_PORT_DISTANCE_METRES,
    rows_per_lot: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Aggregate contacts (reports within ``max_km`` and ``max_seconds`` of each other) per vessel pair and day.

    Reports are bucketed into space-time boxes and kept only if they share a box with another vessel. A vessel's
    reports in one box and one ``max_seconds`` time slot form a stay, represented by its min/max bounds. Stays of
    different vessels are joined on the boxes in range, and only reports from matching stays are compared. A vessel
    is therefore never paired with itself, however often it reports. No contact is missed, because the distance along
    any spatial axis never exceeds the great-circle distance.
    """
    contacts = (
        find_candidate_pairs(
            reports, max_km, max_seconds, min_port_metres, rows_per_lot
        )
        .filter(F.abs(col("a.timestamp") - col("b.timestamp")) <= max_seconds)
        .select(
            "mmsi_a",
            "mmsi_b",
            "a.timestamp",
            distance_km("a.lat", "a.lon", "b.lat", "b.lon").alias("km"),
        )
        .filter(col("km") <= max_km)
    )
    return contacts.groupBy("mmsi_a", "mmsi_b", utc_day().alias("day")).agg(
        count_distinct("timestamp").alias("contact_times"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.min("km").alias("min_distance_km"),
    )


def find_candidate_pairs(
    reports: DataFrame,
    max_km: float,
    max_seconds: float,
    min_port_metres: float,
    rows_per_lot: int,
) -> DataFrame:
    """Return candidate report pairs ``a`` and ``b``, a superset of all contacts.

    A report is paired only with reports from stays that match its own, and only if it is within tolerance of those
    stays' bounds.
    """
    # The margin covers rounding error on each axis; the exact limits are applied to the reports afterwards.
    tolerances = {
        **dict.fromkeys("xyz", max_km + 1e-6),
        "timestamp": max_seconds + 1e-3,
    }
    at_sea = (
        filter_valid_keys(reports)
        .filter(has_valid_coordinates())
        .filter(
            f"distance_from_port > {min_port_metres} AND distance_from_port < double('inf')"
        )
        .select("mmsi", "timestamp", "lat", "lon")
    )
    points = materialise(
        _filter_colocated_reports(at_sea, tolerances)
        .withColumns(to_ecef_km())
        .withColumn(
            "box",
            xxhash64(
                *[
                    expr(_box_index_sql(axis, tolerance))
                    for axis, tolerance in tolerances.items()
                ]
            ),
        )
        .withColumn("slot", floor(col("timestamp") / tolerances["timestamp"]))
    )

    def select_join_side(side: str) -> DataFrame:
        return points.select(
            *_stay_key(side), struct(*tolerances, "lat", "lon").alias(side)
        )

    stay_b_key = ["box_b", "mmsi_b", "slot_b"]
    candidates_a = (
        _match_stays(points, tolerances, rows_per_lot)
        .join(select_join_side("a"), ["box_a", "mmsi_a", "slot_a"])
        .filter(_is_near_bounds("a", "a", tolerances))
        .select("mmsi_a", "a", *stay_b_key)
    )
    return salted_join(candidates_a, select_join_side("b"), stay_b_key, rows_per_lot)


def _filter_colocated_reports(
    reports: DataFrame, tolerances: dict[str, float]
) -> DataFrame:
    """Return the distinct reports that share a box with another vessel. This prunes most open-sea reports.

    Each report is assigned to every box that overlaps ``[value, value + tolerance]`` on all axes. The intervals of
    two reports within tolerance overlap, so the reports have at least one box in common.
    """
    report_boxes = _explode_to_boxes(
        reports.withColumns(to_ecef_km()),
        {
            axis: (axis, f"{axis} + {tolerance}D")
            for axis, tolerance in tolerances.items()
        },
        tolerances,
    )
    shared_boxes = (
        report_boxes.groupBy("box")
        .agg((F.min("mmsi") < F.max("mmsi")).alias("is_shared"))
        .filter("is_shared")
    )
    return (
        report_boxes.join(broadcast_if_small(shared_boxes.select("box")), "box", "semi")
        .select(*reports.columns)
        .distinct()
    )


def _match_stays(
    points: DataFrame, tolerances: dict[str, float], rows_per_lot: int
) -> DataFrame:
    """Return pairs of stays whose bounds are within tolerance, with the second stay's ``low`` and ``high`` bounds."""
    stays = materialise(points.groupBy(*STAY_KEY).agg(*_bounds(tolerances)))
    stays_a = _explode_to_boxes(
        stays.select(
            *_stay_key("a"), col("low").alias("low_a"), col("high").alias("high_a")
        ),
        {
            axis: (f"low_a.{axis} - {tolerance}D", f"high_a.{axis} + {tolerance}D")
            for axis, tolerance in tolerances.items()
        },
        tolerances,
    )
    stays_b = stays.select(*_stay_key("b"), "low", "high")
    return (
        salted_join(
            stays_a.withColumnRenamed("box", "box_b"), stays_b, ["box_b"], rows_per_lot
        )
        .filter(
            (col("mmsi_a") < col("mmsi_b"))
            & _is_near_bounds("low_a", "high_a", tolerances)
        )
        .drop("low_a", "high_a")
    )


def _explode_to_boxes(
    df: DataFrame, extent: dict[str, tuple[str, str]], tolerances: dict[str, float]
) -> DataFrame:
    """Explode each row into one row per ``box`` that overlaps its per-axis (min, max) ``extent``."""
    index_cols = {axis: f"{axis}_no" for axis in tolerances}
    for axis, tolerance in tolerances.items():
        first_index, last_index = (
            _box_index_sql(f"({bound})", tolerance) for bound in extent[axis]
        )
        df = df.withColumn(
            index_cols[axis], expr(f"explode(sequence({first_index}, {last_index}))")
        )
    return df.withColumn("box", xxhash64(*index_cols.values())).drop(
        *index_cols.values()
    )


def _stay_key(side: str) -> list[Column]:
    return [col(name).alias(f"{name}_{side}") for name in STAY_KEY]


def _bounds(axes: Iterable[str]) -> list[Column]:
    agg_funcs = {"low": F.min, "high": F.max}
    return [
        struct(*[agg_func(axis).alias(axis) for axis in axes]).alias(name)
        for name, agg_func in agg_funcs.items()
    ]


def _box_index_sql(value: str, tolerance: float) -> str:
    return f"floor({value} / {BOX_SIZE_FACTOR * tolerance}D)"


def _is_near_bounds(
    low_col: str, high_col: str, tolerances: dict[str, float]
) -> Column:
    return expr(
        " AND ".join(
            f"{low_col}.{axis} <= high.{axis} + {tolerance}D AND {high_col}.{axis} >= low.{axis} - {tolerance}D"
            for axis, tolerance in tolerances.items()
        )
    )
