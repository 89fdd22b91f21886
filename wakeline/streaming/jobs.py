"""Registry of streaming jobs by name, each configured with its paths, model and archive."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wakeline.errors import InputError
from wakeline.forest.model import Forest
from wakeline.operators.features import feature_vectors
from wakeline.plans.etl import load_reports
from wakeline.plans.layout import AGGREGATED
from wakeline.plans.training import get_model_registry
from wakeline.sources.export import read_exported_days
from wakeline.sources.storage import join_path
from wakeline.streaming import (
    current_tables,
    first_sightings,
    serving,
    silence,
    uploads,
    vessel_days,
)
from wakeline.streaming.adaptive import AdaptiveForest
from wakeline.streaming.feed import read_feed
from wakeline.streaming.upserts import FeedStore, PositionStore, VesselDayStore


@dataclass(frozen=True)
class StreamJobConfig:
    """Input and output settings for a job. Only some jobs need a deployment's ``base_folder`` or an ``archive_path``."""

    spark: SparkSession
    inbox: str
    folder: str
    interval: str | None = None
    base_folder: str | None = None
    archive_path: str | None = None
    batch_bytes: int | None = None

    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.inbox, self.batch_bytes)

    def forest(self) -> Forest:
        if not self.base_folder:
            raise InputError(
                "this job needs the base folder of a deployment with a model"
            )
        return get_model_registry(self.spark, self.base_folder).current()

    def archive(self) -> DataFrame:
        if not self.archive_path:
            raise InputError("this job needs the archived reports to start from")
        return load_reports(self.spark, self.archive_path)


StreamJob = Callable[[StreamJobConfig], list[StreamingQuery]]


def _make_feed_job(
    start_queries: Callable[[DataFrame, str, str | None], list[StreamingQuery]],
) -> StreamJob:
    return lambda setup: start_queries(setup.feed(), setup.folder, setup.interval)


def _make_upsert_job(store_cls: type[FeedStore]) -> StreamJob:
    def start_job(setup: StreamJobConfig) -> list[StreamingQuery]:
        store = store_cls(setup.spark, setup.folder)
        if store.is_new():
            store.start_from(setup.archive())
        return store.start(setup.feed(), setup.interval)

    return start_job


def _start_upload_job(setup: StreamJobConfig) -> list[StreamingQuery]:
    return uploads.start_loading(
        setup.spark, setup.inbox, setup.folder, setup.interval, setup.batch_bytes
    )


def _start_serving_job(setup: StreamJobConfig) -> list[StreamingQuery]:
    requests_df = serving.read_requests(setup.spark, setup.inbox, setup.batch_bytes)
    return serving.start_serving(
        requests_df, setup.forest(), setup.folder, setup.interval
    )


def _start_scoring_job(setup: StreamJobConfig) -> list[StreamingQuery]:
    return vessel_days.start_scoring(
        setup.feed(), setup.forest(), setup.folder, setup.interval
    )


def _start_adaptive_scoring_job(setup: StreamJobConfig) -> list[StreamingQuery]:
    model = AdaptiveForest(setup.forest(), setup.folder)
    model.start_from(
        feature_vectors(
            read_exported_days(setup.spark, join_path(setup.base_folder, AGGREGATED))
        )
    )
    return model.start(setup.feed(), setup.interval)


def _start_new_cell_alert_job(setup: StreamJobConfig) -> list[StreamingQuery]:
    visited_cells_df = first_sightings.build_visited_cells(setup.archive())
    return first_sightings.start_new_cell_alerts(
        setup.feed(), visited_cells_df, setup.folder, setup.interval
    )


STREAM_JOBS: dict[str, StreamJob] = {
    "uploads": _start_upload_job,
    "serve": _start_serving_job,
    "vessel-days": _make_feed_job(vessel_days.start_rollup),
    "scores": _start_scoring_job,
    "adaptive-scores": _start_adaptive_scoring_job,
    "quality": _make_feed_job(current_tables.start_quality_monitor),
    "latest-positions": _make_feed_job(current_tables.start_latest_positions),
    "traffic": _make_feed_job(current_tables.start_traffic_map),
    "first-deliveries": _make_feed_job(first_sightings.start_first_deliveries),
    "new-cells": _start_new_cell_alert_job,
    "silences": _make_feed_job(silence.start_silence_alerts),
    "merge-positions": _make_upsert_job(PositionStore),
    "merge-vessel-days": _make_upsert_job(VesselDayStore),
}
