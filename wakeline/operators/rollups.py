"""Reports rolled up per vessel and day, per vessel, and per vessel and grid cell.

Each rollup is one hash aggregation. Partial aggregation before the shuffle limits skew: even a high-volume vessel
produces at most one partial row per task and group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, trunc, when

from wakeline.functions.aggregates import build_aggregates
from wakeline.functions.geo import (
    grid_cell,
    has_finite_coordinates,
    has_valid_coordinates,
)
from wakeline.functions.times import (
    hours_between,
    is_valid_epoch,
    epoch_to_timestamp,
    utc_day,
)
from wakeline.functions.values import valid_or_null
from wakeline.operators.cleaning import (
    filter_valid_keys,
    prepare_reports,
    with_finite_measures,
)
from wakeline.schema import GRID_CELL_KEY, DAY_KEY

# Non-key columns of the three exploration grains. All three include the common measures.
COMMON_MEASURES = ("position_count", "avg_speed", "speed_std", "avg_course")
DATE_MEASURES = (*COMMON_MEASURES, "avg_lat", "avg_lon")
VESSEL_MEASURES = (
    "position_count",
    "avg_speed",
    "speed_std",
    "min_speed",
    "max_speed",
    "avg_course",
    "avg_lat",
    "avg_lon",
    "min_lat",
    "max_lat",
    "min_lon",
    "max_lon",
)


def vessel_days(reports: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """Return one row per vessel and UTC day with the twenty daily aggregates.

    Reports without a vessel or day are dropped unless ``keep_null_keys`` is set, in which case they form their own
    groups.
    """
    filtered = reports if keep_null_keys else filter_valid_keys(reports)
    return (
        with_finite_measures(filtered)
        .groupBy("mmsi", utc_day().alias("day"))
        .agg(*build_aggregates())
    )


def vessels(reports: DataFrame) -> DataFrame:
    """Aggregate each vessel's full history into one row, including reports without a timestamp."""
    return (
        with_finite_measures(reports.filter("mmsi IS NOT NULL"))
        .groupBy("mmsi")
        .agg(*build_aggregates(VESSEL_MEASURES))
    )


def aggregate_vessel_dates(reports: DataFrame) -> DataFrame:
    """Compute a lightweight version of :func:`vessel_days` with six measures."""
    return (
        prepare_reports(reports)
        .groupBy("mmsi", expr("day AS date"))
        .agg(*build_aggregates(DATE_MEASURES))
    )


def aggregate_vessel_cells(reports: DataFrame, grid_size: float = 1.0) -> DataFrame:
    """Aggregate reports per vessel and grid cell. ``time_in_cell_hours`` includes any time between visits."""
    valid_timestamp = when(is_valid_epoch(), col("timestamp"))
    return (
        with_finite_measures(
            reports.filter("mmsi IS NOT NULL").filter(has_finite_coordinates())
        )
        .withColumns(grid_cell(grid_size))
        .groupBy("mmsi", *GRID_CELL_KEY)
        .agg(
            *build_aggregates(COMMON_MEASURES),
            F.min(valid_timestamp).alias("earliest"),
            F.max(valid_timestamp).alias("latest"),
        )
        .withColumns(
            {
                "first_seen": epoch_to_timestamp("earliest"),
                "last_seen": epoch_to_timestamp("latest"),
                "time_in_cell_hours": hours_between("earliest", "latest"),
            }
        )
        .drop("earliest", "latest")
    )


def cell_traffic(reports: DataFrame, grid_size: float = 1.0) -> DataFrame:
    """Aggregate fleet traffic per grid cell and identify the vessel with the largest share of its reports."""
    per_vessel = (
        prepare_reports(reports.filter(has_valid_coordinates()))
        .withColumns(grid_cell(grid_size))
        .groupBy(*GRID_CELL_KEY, "mmsi")
        .agg(
            expr("count(*) AS reports"),
            expr("count(DISTINCT day) AS days"),
            expr("sum(speed) AS speed_sum"),
            expr("count(speed) AS speed_count"),
        )
    )
    return per_vessel.groupBy(*GRID_CELL_KEY).agg(
        expr("sum(reports) AS position_count"),
        expr("count(*) AS vessel_count"),
        expr("sum(days) AS vessel_days"),
        expr("try_divide(sum(speed_sum), sum(speed_count)) AS avg_speed"),
        expr("min_by(mmsi, struct(-reports, mmsi)) AS top_mmsi"),
        expr("max(reports) / sum(reports) AS top_share"),
    )


def gear_month_profile(reports: DataFrame) -> DataFrame:
    """Summarise vessel behaviour per gear and month, with subtotals per gear and per month and a grand total."""
    reports_with_month = prepare_reports(reports).withColumn(
        "month", trunc("day", "month")
    )
    level = expr(
        "elt(int(grouping_id()) + 1, 'gear_month', 'gear', 'month', 'all') AS level"
    )
    measures = reports_with_month.cube("gear", "month").agg(
        level,
        *build_aggregates(
            [
                "position_count",
                "avg_speed",
                "speed_std",
                "avg_distance_from_shore",
                "avg_distance_from_port",
            ]
        ),
        avg(valid_or_null("is_fishing")).alias("avg_fishing"),
    )
    # Distinct aggregates expand their input rows, so deduplicate the reports to vessel-days first.
    distinct_counts = (
        reports_with_month.select("gear", "month", *DAY_KEY)
        .distinct()
        .cube("gear", "month")
        .agg(
            level,
            expr("count(DISTINCT mmsi) AS vessel_count"),
            expr("count(DISTINCT mmsi, day) AS vessel_days"),
        )
    )
    # A cube over empty input has no grand total row, so always supply one.
    grand_total = reports.sparkSession.sql("SELECT 'all' AS level")
    count_columns = ["position_count", "vessel_count", "vessel_days"]
    stat_columns = [
        "avg_speed",
        "speed_std",
        "avg_distance_from_shore",
        "avg_distance_from_port",
        "avg_fishing",
    ]
    return (
        measures.unionByName(distinct_counts, allowMissingColumns=True)
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy("level", "gear", "month")
        .agg(*[expr(f"max({name}) AS {name}") for name in count_columns + stat_columns])
        .fillna(0, count_columns)
    )


def most_common_gear(reports: DataFrame) -> DataFrame:
    """Return each vessel's most frequently reported gear, breaking ties by gear name in ascending order."""
    per_gear = (
        reports.filter("mmsi IS NOT NULL")
        .groupBy("mmsi", "gear")
        .agg(expr("count(*) AS reports"))
    )
    return per_gear.groupBy("mmsi").agg(
        expr("min_by(gear, struct(-reports, gear)) AS gear")
    )
