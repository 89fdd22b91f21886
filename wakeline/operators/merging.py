"""Merge a batch of deliveries into the stored position and vessel-day tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from wakeline.functions.aggregates import VESSEL_DAY_TYPES, build_aggregates
from wakeline.functions.times import utc_day
from wakeline.operators.cleaning import select_best_reports, prepare_reports
from wakeline.schema import (
    REPORT_KEY_TIME_FIRST,
    DAY_KEY,
    MEASURES,
    NUMERIC_TYPES,
    REPORT_KEY,
)

VERSIONED_POSITION_TYPES = {
    **NUMERIC_TYPES,
    "delivery_id": "bigint",
    "origin": "string",
    "received_at": "timestamp",
    "day": "date",
}

MEAN_COLUMNS = {
    name: "avg_fishing_indicator" if name == "is_fishing" else f"avg_{name}"
    for name in MEASURES
}

# Extra aggregation state needed to update a vessel-day incrementally, without rereading its earlier reports.
MERGE_STATE_AGGREGATES = {
    **{f"{name}_count": f"count({name})" for name in MEASURES},
    "min_course": "min(course)",
    "max_course": "max(course)",
}
MERGEABLE_DAY_TYPES = {
    **VESSEL_DAY_TYPES,
    "feed_count": "bigint",
    **{
        name: "bigint" if name.endswith("_count") else "double"
        for name in MERGE_STATE_AGGREGATES
    },
}


def archived_positions(reports: DataFrame) -> DataFrame:
    """Build the initial version of the position table from archived reports."""
    return select_best_reports(reports).select(
        *NUMERIC_TYPES,
        F.expr("bigint(NULL) AS delivery_id"),
        F.expr("'archive' AS origin"),
        F.expr("timestamp(NULL) AS received_at"),
        utc_day().alias("day"),
    )


def delivered_positions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per vessel and timestamp, ready to upsert into the position table."""
    return _get_latest_versions(
        prepare_reports(deliveries).withColumn("origin", lit("inserted"))
    )


def keep_latest_versions(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert delivered positions into the stored positions. Each input is read and shuffled once."""
    return _get_latest_versions(stored.unionByName(delivered)).select(*stored.columns)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per vessel and timestamp, ordered by ``received_at`` and then ``delivery_id``.

    Deliveries take precedence over the archive. Taking a maximum makes the merge idempotent and independent of
    batch order.
    """
    merged = versions.groupBy(*REPORT_KEY_TIME_FIRST, "day").agg(
        F.max(struct("received_at", "delivery_id", *MEASURES)).alias("latest"),
        bool_or(col("origin") != "inserted").alias("was_archived"),
    )
    origin = "CASE WHEN latest.delivery_id IS NULL THEN 'archive' WHEN was_archived THEN 'replaced' ELSE 'inserted' END"
    return merged.selectExpr(*REPORT_KEY, "day", "latest.*", f"{origin} AS origin")


def mergeable_vessel_days(reports: DataFrame, from_feed: bool) -> DataFrame:
    """Aggregate reports into vessel-days, including their merge state and ``feed_count``."""
    state_exprs = {
        "feed_count": "count(*)" if from_feed else "0L",
        **MERGE_STATE_AGGREGATES,
    }
    state_columns = [F.expr(f"{expr} AS {name}") for name, expr in state_exprs.items()]
    return (
        prepare_reports(reports)
        .groupBy(*DAY_KEY)
        .agg(*build_aggregates(), *state_columns)
    )


def add_vessel_days(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Merge two sets of vessel-day aggregates, as if their underlying reports had been aggregated together."""
    unmatched, matched = (
        stored.join(added, list(DAY_KEY), join_type) for join_type in ("anti", "semi")
    )
    count_columns = [name for name in MERGEABLE_DAY_TYPES if name.endswith("_count")]
    min_columns = [
        "first_timestamp_of_day",
        *(name for name in MERGEABLE_DAY_TYPES if name.startswith("min_")),
    ]
    max_columns = [
        "last_timestamp_of_day",
        *(name for name in MERGEABLE_DAY_TYPES if name.startswith("max_")),
    ]
    agg_exprs = {
        **{name: F.sum(name) for name in count_columns},
        **{name: F.min(name) for name in min_columns},
        **{name: F.max(name) for name in max_columns},
        **{MEAN_COLUMNS[measure]: _pooled_mean(measure) for measure in MEASURES},
        **{
            f"{measure}_std": _pooled_stddev(measure) for measure in ("speed", "course")
        },
        "time_span_seconds_in_day": F.max("last_timestamp_of_day")
        - F.min("first_timestamp_of_day"),
        "course_range": F.max("max_course") - F.min("min_course"),
    }
    merged = (
        matched.unionByName(added)
        .groupBy(*DAY_KEY)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    return unmatched.unionByName(merged)


def _pooled_mean(measure: str) -> Column:
    count = col(f"{measure}_count")
    return try_divide(F.sum(col(MEAN_COLUMNS[measure]) * count), F.sum(count))


def _pooled_stddev(measure: str) -> Column:
    """Combine the standard deviations of one or two rows using the numerically stable Chan-Golub-LeVeque formula."""
    mean = col(MEAN_COLUMNS[measure])
    count = col(f"{measure}_count")
    total_count = F.sum(count)
    max_count = F.max(count)
    ss_within = F.sum(coalesce(col(f"{measure}_std") ** 2 * (count - 1), lit(0.0)))
    ss_between = (
        (F.max(mean) - F.min(mean)) ** 2
        * max_count
        * (total_count - max_count)
        / total_count
    )
    return when(total_count > 1, sqrt((ss_within + ss_between) / (total_count - 1)))
