"""Data-quality reports on the archive and the live feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, when

from wakeline.functions.times import (
    DAY,
    HOUR,
    START_OF_YEAR_10000,
    WEEK,
    timestamp_to_utc_date,
    delivery_delay,
    is_valid_epoch,
    utc_day,
)
from wakeline.functions.values import (
    NO_FISHING_DATA,
    VALID_MEASURE_CONDITIONS,
    explode_records,
    valid_or_null,
)
from wakeline.operators.cleaning import with_finite_measures
from wakeline.schema import REPORT_KEY_TIME_FIRST, require_position_schema

VALIDITY_RULES = {
    "mmsi": "mmsi > 0",
    "timestamp": f"timestamp > 0 AND timestamp < {START_OF_YEAR_10000}",
    **VALID_MEASURE_CONDITIONS,
}

# The measures a report needs to describe a vessel's movement.
MOVEMENT_COLUMNS = ("speed", "course", "lat", "lon")
IS_INCOMPLETE = " OR ".join(f"{name} IS NULL" for name in MOVEMENT_COLUMNS)
IS_OUT_OF_RANGE = " OR ".join(
    f"NOT ({VALID_MEASURE_CONDITIONS[name]})" for name in MOVEMENT_COLUMNS
)

# Daily aggregates over the total and incomplete report counts per vessel and timestamp.
DAILY_COUNTS = {
    "report_count": "sum(reports)",
    "vessel_count": "count(DISTINCT mmsi)",
    "missing_id_count": "sum(IF(mmsi IS NULL, reports, 0))",
    "incomplete_count": "sum(incomplete)",
    "repeat_count": "sum(IF(mmsi IS NULL, 0, reports - 1))",
}

# Inclusive upper bound of each delay bucket, in seconds.
DELAY_BUCKETS = {"minute": 60, "two_hours": 2 * HOUR, "day": DAY, "week": WEEK}


def column_quality(reports: DataFrame) -> DataFrame:
    """Count the null, non-finite, no-data sentinel, out-of-range and valid values in each numeric column."""

    def build_profile_exprs(name: str, in_range: str) -> dict[str, str]:
        is_finite = f"abs(double({name})) < double('inf')"
        is_valid = f"{is_finite} AND {in_range}"
        is_no_data = f"{name} = {NO_FISHING_DATA}" if name == "is_fishing" else "false"
        return {
            "column_name": f"'{name}'",
            "row_count": "count(*)",
            "null_count": f"count(*) - count({name})",
            "non_finite_count": f"count({name}) - count_if({is_finite})",
            "no_data_count": f"count_if({is_no_data})",
            "out_of_range_count": f"count_if({is_finite}) - count_if({is_no_data}) - count_if({is_valid})",
            "valid_count": f"count_if({is_valid})",
            "min_valid": f"double(min(IF({is_valid}, {name}, NULL)))",
            "max_valid": f"double(max(IF({is_valid}, {name}, NULL)))",
        }

    return require_position_schema(reports).select(
        explode_records(build_profile_exprs(*rule) for rule in VALIDITY_RULES.items())
    )


def daily_counts(reports: DataFrame) -> DataFrame:
    """Count reports, vessels, missing IDs, incomplete reports and duplicates for each day that has reports."""
    per_report_key = (
        with_finite_measures(reports.filter(is_valid_epoch()))
        .groupBy(*REPORT_KEY_TIME_FIRST)
        .agg(
            F.expr("count(*) AS reports"),
            F.expr(f"count_if({IS_INCOMPLETE}) AS incomplete"),
        )
    )
    agg_exprs = [F.expr(expr).alias(name) for name, expr in DAILY_COUNTS.items()]
    return per_report_key.groupBy(utc_day().alias("day")).agg(*agg_exprs)


def with_daily_alerts(counts: DataFrame) -> DataFrame:
    """Add alerts to :func:`daily_counts`, plus a zero-filled row for each empty day that follows a day with reports.

    ``volume_alert`` flags days with less than half the previous week's mean daily volume. ``completeness_alert``
    flags days on which more than 10% of reports are missing speed, course or position.
    """
    # Exploding each day into the following seven both computes the trailing week and generates the empty days.
    return (
        counts.withColumn("age", F.expr("explode(sequence(0, 7))"))
        .groupBy(F.expr("date_add(day, age) AS day"))
        .agg(
            *[
                F.expr(f"sum(IF(age = 0, {name}, 0)) AS {name}")
                for name in DAILY_COUNTS
            ],
            F.expr("sum(IF(age > 0, report_count, 0)) AS previous_week_count"),
            F.expr("min(age) AS days_since_reports"),
        )
        .filter("days_since_reports <= 1 AND year(day) <= 9999")
        .drop("days_since_reports")
        .withColumn("volume_alert", F.expr("14 * report_count < previous_week_count"))
        .withColumn(
            "completeness_alert", F.expr("10 * incomplete_count > report_count")
        )
    )


def label_coverage(reports: DataFrame) -> DataFrame:
    """Summarise fishing label coverage and annotator disagreement per labelling batch."""
    label = valid_or_null("is_fishing")
    no_data_count = F.expr(f"count_if(is_fishing = {NO_FISHING_DATA})")
    return reports.groupBy("source").agg(
        F.expr("count(*) AS report_count"),
        F.expr("count(DISTINCT mmsi) AS vessel_count"),
        no_data_count.alias("no_data_count"),
        F.expr("count_if(is_fishing = 0) AS not_fishing_count"),
        F.expr("count_if(is_fishing > 0 AND is_fishing < 1) AS split_vote_count"),
        F.expr("count_if(is_fishing = 1) AS agreed_fishing_count"),
        (count("*") - count(label) - no_data_count).alias("invalid_count"),
        avg(label).alias("avg_label"),
        (count(label) / count("*")).alias("labelled_share"),
    )


def delay_profile(feed: DataFrame) -> DataFrame:
    """Count deliveries and vessels per arrival date and delay bucket."""
    delay = delivery_delay()
    delay_class = when(isnull("timestamp") | ~is_valid_epoch(), "no_time").when(
        delay < 0, "early"
    )
    for name, upper_bound in DELAY_BUCKETS.items():
        delay_class = delay_class.when(delay <= upper_bound, name)
    day_total = F.sum("delivery_count").over(Window.partitionBy("received_day"))
    return (
        feed.withColumns(
            {
                "received_day": timestamp_to_utc_date("received_at"),
                "delay_class": delay_class.otherwise("older"),
            }
        )
        .groupBy("received_day", "delay_class")
        .agg(
            F.expr("count(*) AS delivery_count"),
            F.expr("count(DISTINCT mmsi) AS vessel_count"),
        )
        .withColumn("share_of_day", col("delivery_count") / day_total)
    )
