"""Queries on vessel tracks and encounters between vessels."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import grounds, hulls, tracks
from wakeline.operators.encounters import find_encounters
from wakeline.sources import tables


def transmission_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find transmission gaps longer than 12 hours, with the positions before and after each gap."""
    return tracks.transmission_gaps(tables.read_positions(spark, tables_dir))


def impossible_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs of over a kilometre at over 50 knots: bad fixes, false positions or two hulls under one id.

    No point is removed, so a single stray fix shows as two jumps.
    """
    return tracks.impossible_jumps(tables.read_positions(spark, tables_dir))


def daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute distance travelled and path straightness per vessel-day, which a plain rollup cannot provide."""
    return tracks.daily_distance(tables.read_positions(spark, tables_dir))


def daily_motion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive mean and maximum speed per vessel-day from positions, for comparison with reported speeds."""
    return tracks.daily_motion(tables.read_positions(spark, tables_dir))


def loitering_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find periods of at least two hours in which a vessel was nearly stationary far from shore."""
    return tracks.loitering_events(tables.read_positions(spark, tables_dir))


def cell_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per vessel visit to a one-degree grid cell, so dwell time excludes time between visits."""
    return tracks.cell_visits(tables.read_positions(spark, tables_dir))


def fishing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize fishing reports into events with a start time, an end time and the mean label as confidence.

    An event ends at any report not labelled as fishing, or at a gap longer than six hours.
    """
    return tracks.fishing_events(tables.read_positions(spark, tables_dir))


def fishing_effort_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate presence and fishing hours by month, gear and grid cell, independent of reporting frequency."""
    return tracks.fishing_effort(tables.read_positions(spark, tables_dir))


def port_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vessel's trips beyond 3 km from port, to identify unusually long or distant voyages.

    ``seen_leaving`` and ``seen_returning`` distinguish complete trips from those truncated by the archive's time range.
    """
    return tracks.port_trips(tables.read_positions(spark, tables_dir))


def vessel_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find vessel pairs that reported within 500 m and 10 minutes of each other at sea, grouped by day.

    "At sea" means more than 10 km from port. Timestamps come from the vessel with the lower MMSI.
    """
    return find_encounters(tables.read_positions(spark, tables_dir))


def fishing_grounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group quarter-degree cells with fishing activity into connected components to highlight isolated fishing.

    A cell needs at least three fishing points. Adjacency includes edges and corners and wraps at the antimeridian.
    """
    return grounds.fishing_grounds(tables.read_positions(spark, tables_dir))


def split_shared_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each report with a valid key to the most plausible hull among those sharing its MMSI."""
    return hulls.split_shared_ids(
        tables.read_positions(spark, tables_dir).drop("source")
    )


def hull_day_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily aggregates per hull instead of per MMSI, so shared MMSIs do not inflate the extents."""
    return hulls.aggregate_hull_days(split_shared_ids(spark, tables_dir))
