"""SparkSession setup for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from wakeline.partitioning import SHUFFLE_PARTITIONS

# These settings do not affect results, so the library also works with an externally created session.
SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression takes longer than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``.

    In local mode, use one shuffle partition per core unless the partition count is already configured.
    """
    builder = SparkSession.builder.appName("wakeline").config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    ):
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark
