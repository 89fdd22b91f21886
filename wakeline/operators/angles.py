"""Daily metrics that use circular statistics for course and longitude and exclude the no-data fishing sentinel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, when

from wakeline.functions.times import utc_day
from wakeline.functions.values import valid_or_null
from wakeline.operators.cleaning import filter_valid_keys
from wakeline.schema import DAY_KEY
from wakeline.sources.scratch import materialise

# The circular mean is undefined below this resultant length, and snaps to the wraparound point within this tolerance.
MIN_RESULTANT_LENGTH = 1e-6
WRAPAROUND_TOLERANCE_DEGREES = 1e-7


def corrected_vessel_days(reports: DataFrame) -> DataFrame:
    """Compute the fishing mean of labelled reports, circular means and longitude span per vessel-day.

    The span is 360 degrees minus the largest gap between longitudes. To avoid sorting a day's reports, they are
    aggregated into at most 361 one-degree sectors, which preserves every gap of a degree or more. Only days with
    no such gap anywhere around the globe are rescanned for gaps within sectors.
    """
    angles = filter_valid_keys(reports).select(
        "mmsi",
        utc_day().alias("day"),
        *[valid_or_null(name).alias(name) for name in ("course", "lon", "is_fishing")],
    )
    angles = angles.withColumn("sector", floor("lon"))
    days = materialise(_aggregate_sectors(angles))
    full_span_days = days.filter("lon_span > 359").select(*DAY_KEY)
    if not full_span_days.isEmpty():
        inner_gaps = _max_gap_within_sectors(
            angles.join(full_span_days, list(DAY_KEY), "semi")
        )
        days = days.join(inner_gaps, list(DAY_KEY), "left").withColumn(
            "lon_span", F.expr("least(lon_span, 360 - gap)")
        )
    return days.select(
        *DAY_KEY,
        "labelled_count",
        F.expr("try_divide(label_sum, labelled_count) AS avg_fishing"),
        _circular_mean("course", lower_end=0).alias("mean_course"),
        _mean_resultant_length("course").alias("course_steadiness"),
        _circular_mean("lon", lower_end=-180).alias("mean_lon"),
        "lon_span",
    )


def _aggregate_sectors(angles: DataFrame) -> DataFrame:
    agg_exprs = {"labelled_count": "count(is_fishing)", "label_sum": "sum(is_fishing)"}
    for angle in ("course", "lon"):
        agg_exprs[f"{angle}_count"] = f"count({angle})"
        agg_exprs[f"{angle}_sin"] = f"sum(sin(radians({angle})))"
        agg_exprs[f"{angle}_cos"] = f"sum(cos(radians({angle})))"
    sectors = angles.groupBy(*DAY_KEY, "sector").agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()],
        F.expr("min(lon) AS west"),
        F.expr("max(lon) AS east"),
    )
    sector_window = Window.partitionBy(*DAY_KEY).orderBy("sector")
    return (
        sectors.withColumn("gap", col("west") - lag("east").over(sector_window))
        .groupBy(*DAY_KEY)
        .agg(
            *[F.expr(f"sum({name}) AS {name}") for name in agg_exprs],
            F.expr("least(max(east) - min(west), 360 - max(gap)) AS lon_span"),
        )
    )


def _max_gap_within_sectors(angles: DataFrame) -> DataFrame:
    lon_window = Window.partitionBy(*DAY_KEY, "sector").orderBy("lon")
    return (
        angles.select(*DAY_KEY, "sector", "lon")
        .distinct()
        .withColumn("gap", col("lon") - lag("lon").over(lon_window))
        .groupBy(*DAY_KEY)
        .agg(F.expr("max(gap) AS gap"))
    )


def _mean_resultant_length(angle: str) -> Column:
    length = F.expr(f"try_divide(hypot({angle}_sin, {angle}_cos), {angle}_count)")
    return (
        when(length < MIN_RESULTANT_LENGTH, 0.0).when(length > 1, 1.0).otherwise(length)
    )


def _circular_mean(angle: str, lower_end: int) -> Column:
    signed_degrees = F.expr(f"degrees(atan2({angle}_sin, {angle}_cos))")
    degrees = when(signed_degrees < lower_end, signed_degrees + 360).otherwise(
        signed_degrees
    )
    at_wraparound = (degrees <= lower_end + WRAPAROUND_TOLERANCE_DEGREES) | (
        degrees >= lower_end + 360 - WRAPAROUND_TOLERANCE_DEGREES
    )
    return when(
        _mean_resultant_length(angle) > 0,
        when(at_wraparound, float(lower_end)).otherwise(degrees),
    )
