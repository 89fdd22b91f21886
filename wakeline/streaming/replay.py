"""Replay logged input through a streaming job to backfill its output or test it on historical data.

The log is split into a few chunks ("waves") that are moved into the stream's input folder one at a time. The job is
restarted for each wave and resumes from its checkpoint, as it would when run on a schedule.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_percentile, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from wakeline.sources.raw_files import restore_uploads
from wakeline.sources.scratch import new_scratch_path
from wakeline.sources.storage import Storage, join_path
from wakeline.streaming.feed import read_feed
from wakeline.streaming.running import await_all

WAVES = 3

Queries = Sequence[StreamingQuery]


def replay_log(
    log_df: DataFrame,
    start: Callable[[DataFrame], Queries],
    num_waves: int = WAVES,
    read: Callable[[SparkSession, str], DataFrame] = read_feed,
) -> None:
    """Replay rows in ``received_at`` order, keeping ties in one wave. ``start`` receives the stream from ``read``."""
    arrival_micros = unix_micros("received_at")
    quantiles = approx_percentile(
        arrival_micros, [i / num_waves for i in range(1, num_waves + 1)], 100
    )
    (upper_bounds,) = log_df.agg(quantiles).first()
    wave_id = sum(
        ((arrival_micros > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
        lit(0),
    )
    staging_path = new_scratch_path(log_df.sparkSession, "waves")
    log_df.withColumn("wave", wave_id).write.partitionBy("wave").parquet(staging_path)
    land_waves(
        log_df.sparkSession,
        staging_path,
        lambda inbox: start(read(log_df.sparkSession, inbox)),
    )


def replay_uploads(
    lines: DataFrame, start: Callable[[str], Queries], num_waves: int = WAVES
) -> None:
    """Replay archived uploads as complete CSV files. ``start`` receives the input folder."""
    staging_path = new_scratch_path(lines.sparkSession, "waves")
    restore_uploads(
        lines.withColumn("wave", expr(f"pmod(xxhash64(file_path), {num_waves})")),
        staging_path,
        ["wave"],
    )
    land_waves(lines.sparkSession, staging_path, start)


def land_waves(
    spark: SparkSession, staged: str, start: Callable[[str], Queries]
) -> None:
    """Move the ``wave=<number>`` partitions under ``staged`` into a new inbox in order, running the job after each."""
    storage = Storage(spark)
    inbox = new_scratch_path(spark, "inbox")
    for wave_id in sorted(
        int(name.removeprefix("wave=")) for name in storage.names(staged)
    ):
        storage.move(
            join_path(staged, f"wave={wave_id}"), join_path(inbox, f"wave-{wave_id}")
        )
        await_all(start(inbox))
