"""Job that maintains the daily data quality history."""

import logging

from pyspark.sql import DataFrame

from wakeline.operators.quality import daily_counts, with_daily_alerts
from wakeline.plans.layout import QUALITY
from wakeline.sources.publishing import (
    is_published,
    publish_table,
    read_published_table,
)
from wakeline.sources.scratch import materialise
from wakeline.sources.storage import join_path

log = logging.getLogger(__name__)


def update_quality_history(reports: DataFrame, base_folder: str) -> DataFrame:
    """Upsert the daily counts from ``reports`` into the quality history by day and return the full history.

    Alerts are recomputed from the full history, so a daily run only needs the reports for days that have changed.
    """
    spark = reports.sparkSession
    folder = join_path(base_folder, QUALITY)
    counts = daily_counts(reports)
    if is_published(spark, folder):
        counts = materialise(counts)
        existing_counts = read_published_table(spark, folder, counts.schema).filter(
            "report_count > 0"
        )
        counts = existing_counts.join(counts, "day", "anti").unionByName(counts)
    history = publish_table(with_daily_alerts(counts), folder)
    if alert_count := history.filter("volume_alert OR completeness_alert").count():
        log.warning("%d days raise a volume or completeness alert", alert_count)
    return history
