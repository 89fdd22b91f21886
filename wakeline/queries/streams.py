"""Queries that replay logged input through a streaming job and return its final output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wakeline.queries.anomalies import ArchiveRun
from wakeline.sources import tables
from wakeline.sources.scratch import new_scratch_path
from wakeline.streaming import (
    current_tables,
    first_sightings,
    serving,
    silence,
    uploads,
    vessel_days,
)
from wakeline.streaming.adaptive import AdaptiveForest
from wakeline.streaming.replay import replay_log, replay_uploads
from wakeline.streaming.upserts import FeedStore, PositionStore, VesselDayStore

FeedJob = Callable[[DataFrame, str], Sequence[StreamingQuery]]


def upsert_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert new, resent and corrected reports into the archived positions and return the resulting table.

    The latest delivery overwrites the row, even with nulls. ``origin`` is ``archive``, ``inserted`` or ``replaced``.
    """
    return _merge_feed_into_store(
        spark, tables_dir, PositionStore(spark, new_scratch_path(spark, "positions"))
    )


def upsert_vessel_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally merge each micro-batch of the feed into the vessel-day table and return the result.

    Deliveries are aggregated by event date, however late they arrive; ``feed_count`` is the number merged.
    """
    return _merge_feed_into_store(
        spark, tables_dir, VesselDayStore(spark, new_scratch_path(spark, "vessel-days"))
    )


def stream_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest each uploaded file exactly once as it arrives and return the per-file load summaries."""
    output_dir = new_scratch_path(spark, "loaded")
    replay_uploads(
        tables.read_upload_lines(spark, tables_dir),
        lambda input_dir: uploads.start_loading(spark, input_dir, output_dir),
    )
    return uploads.read_file_summaries(spark, output_dir)


def serve_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the deployed model's response to each CSV scoring request: JSON scores or a failure reason.

    ``status`` is ``ok``, ``empty`` or ``malformed``; the whole request is rejected if any line is malformed.
    """
    forest = ArchiveRun(spark, tables_dir).forest
    output_dir = new_scratch_path(spark, "responses")
    request_log = tables.read_score_requests(spark, tables_dir)
    replay_log(
        request_log,
        lambda requests: serving.start_serving(requests, forest, output_dir),
        read=serving.read_requests,
    )
    return serving.read_responses(spark, output_dir).drop("received_day")


def stream_vessel_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate on-time deliveries into vessel-days, emitting each once when its daily window closes."""
    return vessel_days.read_rollup(
        spark, _run_on_feed(spark, tables_dir, vessel_days.start_rollup)
    )


def stream_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and flag each finalised vessel-day in the stream with the model and threshold fitted on the archive."""
    forest = ArchiveRun(spark, tables_dir).calibrated_forest()
    output_dir = _run_on_feed(
        spark,
        tables_dir,
        lambda feed, sink_dir: vessel_days.start_scoring(feed, forest, sink_dir),
    )
    return vessel_days.read_scored_days(spark, output_dir).drop("model_name")


def stream_adaptive_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect anomalies with online learning: score each finalised day, then update the forest with it."""
    run = ArchiveRun(spark, tables_dir)
    adaptive_forest = AdaptiveForest(
        run.calibrated_forest(), new_scratch_path(spark, "adaptive")
    )
    adaptive_forest.start_from(run.vectors)
    replay_log(tables.feed(spark, tables_dir), adaptive_forest.start)
    return adaptive_forest.read_scores()


def stream_quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitor feed quality per arrival hour, alerting when more than 10% of deliveries are unusable."""
    output_dir = _run_on_feed(spark, tables_dir, current_tables.start_quality_monitor)
    return current_tables.read_hourly_quality(spark, output_dir)


def stream_latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vessel's latest position by event time; out-of-order reports never overwrite a newer one."""
    output_dir = _run_on_feed(spark, tables_dir, current_tables.start_latest_positions)
    return current_tables.read_latest_positions(spark, output_dir)


def stream_active_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the live traffic map: on-time report counts and approximate distinct vessels per day and cell."""
    return current_tables.read_traffic_map(
        spark, _run_on_feed(spark, tables_dir, current_tables.start_traffic_map)
    )


def stream_first_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first on-time delivery per vessel and timestamp."""
    output_dir = _run_on_feed(spark, tables_dir, first_sightings.start_first_deliveries)
    return first_sightings.read_first_deliveries(spark, output_dir)


def stream_new_cell_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit one alert for each cell that a known vessel reports from but never visited in the archive."""
    visited_cells = first_sightings.build_visited_cells(
        tables.read_positions(spark, tables_dir)
    )
    output_dir = _run_on_feed(
        spark,
        tables_dir,
        lambda feed, sink_dir: first_sightings.start_new_cell_alerts(
            feed, visited_cells, sink_dir
        ),
    )
    return first_sightings.read_new_cell_alerts(spark, output_dir)


def stream_silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect reporting gaps of more than 12 hours in the feed, including vessels that never resume reporting."""
    return silence.read_silence_alerts(
        spark, _run_on_feed(spark, tables_dir, silence.start_silence_alerts)
    )


def _run_on_feed(spark: SparkSession, tables_dir: str, start: FeedJob) -> str:
    """Replay the feed through a streaming job and return its output directory."""
    output_dir = new_scratch_path(spark, "stream")
    replay_log(tables.feed(spark, tables_dir), lambda feed: start(feed, output_dir))
    return output_dir


def _merge_feed_into_store(
    spark: SparkSession, tables_dir: str, store: FeedStore
) -> DataFrame:
    store.start_from(tables.read_positions(spark, tables_dir))
    replay_log(tables.feed(spark, tables_dir), store.start)
    return store.read()
