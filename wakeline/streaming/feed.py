"""Read the live feed as a Parquet file stream and filter it to on-time deliveries.

Files must arrive in ``received_at`` order, and deliveries with the same ``received_at`` must arrive together. The
reports within them may be in any order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnotnull, lit

from wakeline.functions.times import HOUR, delivery_delay
from wakeline.operators.cleaning import with_finite_measures
from wakeline.schema import FEED_TYPES, to_ddl
from wakeline.streaming.running import create_file_stream_reader

MAX_LATENESS_SECONDS = 2 * HOUR


def read_feed(
    spark: SparkSession, inbox: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream deliveries from ``inbox`` and its subfolders."""
    return read_parquet_stream(spark, inbox, FEED_TYPES, batch_bytes)


def read_parquet_stream(
    spark: SparkSession,
    inbox: str,
    column_types: dict[str, str],
    batch_bytes: int | None = None,
) -> DataFrame:
    return (
        create_file_stream_reader(spark, batch_bytes)
        .schema(to_ddl(column_types))
        .parquet(inbox, recursiveFileLookup=True)
    )


def is_on_time() -> Column:
    """Return whether a delivery has an MMSI and arrived between zero and two hours after its event time."""
    return coalesce(
        isnotnull("mmsi") & delivery_delay().between(0, MAX_LATENESS_SECONDS),
        lit(False),
    )


def filter_on_time_reports(feed: DataFrame, grace_seconds: int = 0) -> DataFrame:
    """Return on-time deliveries with finite measures and a watermarked ``event_time``.

    Lateness is checked per row before the watermark is applied. As a result, clock skew on a vessel cannot push the
    watermark ahead, no accepted row falls behind it, and results do not depend on micro-batch boundaries.
    """
    return (
        with_finite_measures(feed.filter(is_on_time()))
        .withColumn("event_time", expr("timestamp_seconds(floor(timestamp))"))
        .withWatermark("event_time", f"{MAX_LATENESS_SECONDS + grace_seconds} seconds")
    )
