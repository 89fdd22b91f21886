"""Tests for streaming output between micro-batches and exactly-once results after a crash."""

import json
import os
import re
from datetime import date
from itertools import count
from pathlib import Path
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    DAY,
    FEED_SCHEMA,
    HOUR,
    BASE_TIMESTAMP,
    REQUESTS_SCHEMA,
    SMALL_FOREST_SETTINGS,
    make_arrival_time,
    assert_same_rows,
    to_csv_lines,
    make_delivery,
    make_fleet_reports,
    create_df,
    run_sql,
    settings,
    get_shuffle_row_counts,
    write_parquet,
    write_text,
)
from wakeline.forest.model import Forest
from wakeline.operators.features import feature_vectors
from wakeline.operators.rollups import vessel_days
from wakeline.plans.detection import calibrate_threshold
from wakeline.queries import streams, streams_sql
from wakeline.schema import DAY_KEY
from wakeline.sources import tables
from wakeline.sources.scratch import materialise
from wakeline.sources.storage import Storage
from wakeline.streaming import (
    first_sightings,
    replay,
    running,
    serving,
    silence,
    uploads,
)
from wakeline.streaming.adaptive import AdaptiveForest
from wakeline.streaming.current_tables import (
    read_hourly_quality,
    read_latest_positions,
    start_latest_positions,
    start_quality_monitor,
)
from wakeline.streaming.feed import read_feed
from wakeline.streaming.running import await_all
from wakeline.streaming.upserts import PositionStore
from wakeline.streaming.vessel_days import read_rollup, start_rollup, start_scoring


class StreamInputFolder:
    """Input directory for a streaming file source, populated one file at a time."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self._numbers = count()

    def land(self, *rows: dict, schema: pa.Schema = FEED_SCHEMA) -> str:
        write_parquet(self.folder / ".landing", rows, schema)
        (self.folder / ".landing").rename(
            self.folder / f"{next(self._numbers)}.parquet"
        )
        return str(self.folder)

    def feed_with(self, *deliveries: dict):
        return read_feed(self.spark, self.land(*deliveries))


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "inbox")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def training_vectors(spark):
    return materialise(
        feature_vectors(
            vessel_days(create_df(spark, make_fleet_reports(20, 10, first_day=-10)))
        )
    )


@pytest.fixture(scope="module")
def forest(training_vectors, tmp_path_factory):
    model = Forest.train(
        training_vectors,
        DAY_KEY,
        str(tmp_path_factory.mktemp("models") / "fleet"),
        SMALL_FOREST_SETTINGS,
    )
    calibrate_threshold(model.score(training_vectors, DAY_KEY), model)
    return model


@pytest.fixture
def crashes(monkeypatch) -> list[str]:
    """Crash a replay once, after a later batch writes its first directory but before it commits, then restart it."""
    original_move = Storage.move
    original_land_waves = replay.land_waves
    crash_paths = []

    def move_then_crash(storage: Storage, source: str, target: str) -> None:
        original_move(storage, source, target)
        if re.search("/(batch=|_applied/)[2-9]$", target) and not crash_paths:
            crash_paths.append(target)
            raise RuntimeError("stopped by the test")

    def replay_with_restart(session, staging_dir: str, start_queries) -> None:
        def start_with_retry(folder: str):
            try:
                await_all(start_queries(folder))
            except Exception as error:
                assert "stopped by the test" in str(error)
                return start_queries(folder)
            return []

        original_land_waves(session, staging_dir, start_with_retry)

    monkeypatch.setattr(Storage, "move", move_then_crash)
    monkeypatch.setattr(replay, "land_waves", replay_with_restart)
    return crash_paths


def count_stored_rows(folder: str) -> int:
    """Count the rows in all Parquet files under the folder, including replaced versions."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            streams.stream_raw_files, streams_sql.STREAM_RAW_FILES, id="uploads"
        ),
        pytest.param(
            streams.stream_first_deliveries,
            streams_sql.STREAM_FIRST_DELIVERIES,
            id="first deliveries",
        ),
        pytest.param(
            streams.stream_new_cell_alerts,
            streams_sql.STREAM_NEW_CELL_ALERTS,
            id="new cells",
        ),
        pytest.param(
            streams.stream_latest_position,
            streams_sql.STREAM_LATEST_POSITION,
            id="latest positions",
        ),
        pytest.param(
            streams.stream_quality_monitor,
            streams_sql.STREAM_QUALITY_MONITOR,
            id="quality",
        ),
        pytest.param(
            streams.stream_silence_alerts,
            streams_sql.STREAM_SILENCE_ALERTS,
            id="silences",
        ),
        pytest.param(
            streams.upsert_vessel_days, streams_sql.UPSERT_VESSEL_DAYS, id="vessel-days"
        ),
        pytest.param(
            streams.upsert_positions, streams_sql.UPSERT_POSITIONS, id="positions"
        ),
    ],
)
def test_recovers_from_crash_between_batch_write_and_commit(
    spark, odd_tables, crashes, query, statement
):
    assert_same_rows(
        query(spark, odd_tables), run_sql(statement, odd_tables), tolerance=1e-7
    )
    assert crashes


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_vessel_days,
        streams.stream_anomaly_scores,
        streams.stream_active_vessels,
        streams.serve_score_requests,
    ],
)
def test_reprocessing_uncommitted_batch_is_idempotent(
    spark, odd_tables, monkeypatch, query
):
    original_land_waves = replay.land_waves
    original_start = running._start
    checkpoints = set()
    deleted_commits = []

    def start_and_record_checkpoint(writer, folder: str, interval: str | None):
        checkpoints.add(Path(urlsplit(folder).path, running.CHECKPOINT))
        return original_start(writer, folder, interval)

    def replay_with_deleted_commits(session, staging_dir: str, start_queries) -> None:
        def start_twice(folder: str):
            await_all(start_queries(folder))
            for checkpoint in checkpoints:
                deleted_commits.append(
                    max(
                        checkpoint.glob("commits/[0-9]*"),
                        key=lambda commit: int(commit.name),
                    )
                )
                deleted_commits[-1].unlink()
                deleted_commits[-1].with_name(
                    f".{deleted_commits[-1].name}.crc"
                ).unlink(missing_ok=True)
            return start_queries(folder)

        original_land_waves(session, staging_dir, start_twice)

    expected = query(spark, odd_tables).toArrow()
    monkeypatch.setattr(running, "_start", start_and_record_checkpoint)
    monkeypatch.setattr(replay, "land_waves", replay_with_deleted_commits)
    assert_same_rows(query(spark, odd_tables), expected, tolerance=1e-7)
    assert deleted_commits and len(expected)


@pytest.mark.parametrize("waves", [1, 9])
def test_results_are_independent_of_batch_boundaries(
    spark, odd_tables, tmp_path, waves
):
    def start_queries(feed_df):
        return [
            *start_rollup(feed_df, rollup_dir),
            *silence.start_silence_alerts(feed_df, alerts_dir),
        ]

    rollup_dir = str(tmp_path / "days")
    alerts_dir = str(tmp_path / "alerts")
    replay.replay_log(tables.feed(spark, odd_tables), start_queries, waves)
    assert_same_rows(
        read_rollup(spark, rollup_dir),
        run_sql(streams_sql.STREAM_VESSEL_DAYS, odd_tables),
        tolerance=1e-7,
    )
    assert_same_rows(
        silence.read_silence_alerts(spark, alerts_dir),
        run_sql(streams_sql.STREAM_SILENCE_ALERTS, odd_tables),
    )


def test_replay_uses_session_shuffle_partitions_for_state(spark, odd_tables, tmp_path):
    num_partitions = spark.sparkContext.defaultParallelism + 3
    with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        replay.replay_log(
            tables.feed(spark, odd_tables),
            lambda feed_df: start_latest_positions(feed_df, str(tmp_path)),
        )
    assert len(list(tmp_path.glob("_checkpoint/state/0/[0-9]*"))) == num_partitions
    expected = run_sql(streams_sql.STREAM_LATEST_POSITION, odd_tables)
    assert_same_rows(read_latest_positions(spark, str(tmp_path)), expected)


def test_quality_monitor_counts_deliveries_after_far_future_delivery(
    spark, inbox, output
):
    for batch in (
        [make_delivery(1, at=60 * DAY)],
        [make_delivery(2)],
        [make_delivery(3), make_delivery(4, None)],
        [make_delivery(5, at=HOUR)],
    ):
        await_all(start_quality_monitor(inbox.feed_with(*batch), output))
    hourly_df = (
        read_hourly_quality(spark, output)
        .orderBy("hour_start")
        .select("delivery_count", "bad_count", "alert")
    )
    assert hourly_df.collect() == [(3, 1, True), (1, 0, False), (1, 0, False)]


def test_latest_positions_writes_only_updated_rows(spark, inbox, output):
    await_all(
        start_latest_positions(
            inbox.feed_with(*(make_delivery(n, n) for n in range(500))), output
        )
    )
    await_all(
        start_latest_positions(
            inbox.feed_with(*(make_delivery(500 + n, n, HOUR) for n in range(20))),
            output,
        )
    )
    assert count_stored_rows(output) == 500 + 20
    assert dict(
        read_latest_positions(spark, output).groupBy("usable_count").count().collect()
    ) == {1: 480, 2: 20}


def test_position_store_writes_only_updated_rows_until_compaction(spark, output):
    store = PositionStore(spark, output)
    store.start_from(create_df(spark, make_fleet_reports(100, 2)))
    store.apply(
        create_df(
            spark, [make_delivery(n, n, 3 * HOUR) for n in range(1, 21)], FEED_SCHEMA
        ),
        0,
    )
    assert count_stored_rows(output) == 600 + 20
    expected = store.read().toArrow()
    original_files = set(Path(output, "day=2024-03-11").iterdir())
    store.changes.compact()
    assert_same_rows(store.read(), expected)
    assert spark.read.parquet(output).where("origin = 'replaced'").count() == 20
    assert set(Path(output, "day=2024-03-11").iterdir()) == original_files


def test_position_store_read_shuffles_only_updated_days_once(spark, output):
    store = PositionStore(spark, output)
    store.start_from(create_df(spark, make_fleet_reports(20, 5)))
    store.apply(create_df(spark, [], FEED_SCHEMA), 0)
    assert store.read().count() == 300
    store.apply(
        create_df(
            spark,
            [
                make_delivery(1, 1, 3 * HOUR),
                make_delivery(2, 1, 4 * HOUR),
                make_delivery(3, 1, 9 * DAY),
            ],
            FEED_SCHEMA,
        ),
        1,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert 60 <= sum(get_shuffle_row_counts(store.read())) <= 60 + 3
    assert dict(store.read().groupBy("origin").count().collect()) == {
        "archive": 299,
        "replaced": 1,
        "inserted": 2,
    }


def test_new_cell_alert_state_contains_only_alerts(spark, inbox, output):
    visited_cells = first_sightings.build_visited_cells(
        create_df(spark, make_fleet_reports(30, 1))
    )
    known_vessel_rows = [make_delivery(n, n) for n in range(1, 31)]
    new_vessel_rows = [make_delivery(100 + n, 100 + n) for n in range(30)]
    feed_df = inbox.feed_with(
        *known_vessel_rows,
        *new_vessel_rows,
        make_delivery(200, 1, lat=50.0),
        make_delivery(201, 1, HOUR, lat=50.5),
    )
    (query,) = first_sightings.start_new_cell_alerts(feed_df, visited_cells, output)
    await_all([query])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert first_sightings.read_new_cell_alerts(spark, output).drop(
        "first_received_at"
    ).collect() == [(1, 50, 20, 1)]


def test_serving_reads_only_response_partitions_for_current_batch(
    spark, forest, inbox, output
):
    def serve_request(request_id: int) -> None:
        request = {
            "request_id": request_id,
            "received_at": make_arrival_time(request_id * DAY),
            "payload": "," * 17,
        }
        requests_df = serving.read_requests(
            spark, inbox.land(request, schema=REQUESTS_SCHEMA)
        )
        await_all(serving.start_serving(requests_df, forest, output))

    serve_request(0)
    # Corrupt the first day's responses so that any attempt to read them fails.
    for path in Path(output).glob("received_day=*/*/*.parquet"):
        path.write_bytes(b"junk")
    serve_request(1)
    assert pd.read_parquet(f"{output}/received_day=2024-03-11").status.tolist() == [
        "ok"
    ]


def test_query_with_trigger_interval_keeps_processing_new_files(spark, inbox, output):
    (query,) = start_latest_positions(
        inbox.feed_with(make_delivery(1, at=HOUR, lat=11.0)),
        output,
        interval="1 second",
    )
    try:
        query.processAllAvailable()
        inbox.land(make_delivery(2, delay=DAY, lat=12.0))
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_latest_positions(spark, output).select(
        "lat", "usable_count"
    ).collect() == [(11.0, 2)]


def test_upload_is_loaded_regardless_of_file_age(spark, tmp_path, output):
    for name, age in [("recent.csv", 0), ("found_again.csv", 400 * DAY)]:
        write_text(tmp_path / "raw" / name, *to_csv_lines(make_fleet_reports(1, 1)))
        os.utime(tmp_path / "raw" / name, (BASE_TIMESTAMP - age, BASE_TIMESTAMP - age))
        await_all(uploads.start_loading(spark, str(tmp_path / "raw"), output))
    file_summaries = (
        uploads.read_file_summaries(spark, output)
        .select("file_path", "loaded_rows")
        .collect()
    )
    assert dict(file_summaries) == {"raw/recent.csv": 3, "raw/found_again.csv": 3}


def test_daily_window_closes_two_hours_after_day_end_despite_clock_skew(
    spark, inbox, output
):
    future_delivery = make_delivery(3, at=400 * DAY, delay=-399 * DAY)
    late_delivery = make_delivery(6, at=HOUR, delay=2 * DAY)
    await_all(
        start_rollup(
            inbox.feed_with(
                make_delivery(1), future_delivery, make_delivery(2, 2, DAY + 7199.5)
            ),
            output,
        )
    )
    assert read_rollup(spark, output).isEmpty()

    on_time_delivery = make_delivery(4, at=DAY - 0.25, delay=7200)
    await_all(
        start_rollup(
            inbox.feed_with(
                on_time_delivery, make_delivery(5, 2, DAY + 7200), late_delivery
            ),
            output,
        )
    )
    assert read_rollup(spark, output).select(*DAY_KEY, "position_count").collect() == [
        (1, date(2024, 3, 10), 2)
    ]
    assert sorted(
        row.delivery_id for row in spark.read.parquet(f"{output}/not_on_time").collect()
    ) == [3, 6]


def test_only_flagged_days_are_written_to_anomalies_folder(forest, inbox, output):
    normal_deliveries = [
        make_delivery(i, at=report["timestamp"] - BASE_TIMESTAMP, **report)
        for i, report in enumerate(make_fleet_reports(3, 1))
    ]
    outlier = make_delivery(
        100, 99, 20 * HOUR, speed=40.0, distance_from_port=900_000.0
    )
    await_all(
        start_scoring(
            inbox.feed_with(
                *normal_deliveries, outlier, make_delivery(101, at=2 * DAY)
            ),
            forest,
            output,
        )
    )
    assert pd.read_parquet(f"{output}/anomalies").mmsi.tolist() == [99]
    assert sorted(pd.read_parquet(f"{output}/scores").mmsi) == [1, 2, 3, 99]


def test_silence_alert_opens_closes_and_is_retracted_when_late_data_fills_gap(
    spark, inbox, output
):
    def process_and_get_alerts(*deliveries: dict) -> list[tuple]:
        await_all(silence.start_silence_alerts(inbox.feed_with(*deliveries), output))
        return sorted(
            map(
                tuple,
                silence.read_silence_alerts(spark, output)
                .drop("silent_since")
                .collect(),
            )
        )

    assert process_and_get_alerts(
        make_delivery(1, 1), make_delivery(2, 2), make_delivery(3, 3, 13 * HOUR)
    ) == [(1, None, 13), (2, None, 13)]
    late_delivery = make_delivery(4, 2, 12 * HOUR, delay=2 * HOUR)
    assert process_and_get_alerts(late_delivery, make_delivery(5, 1, 15 * HOUR)) == [
        (1, BASE_TIMESTAMP + 15 * HOUR, 15)
    ]


def test_serving_handles_duplicate_out_of_order_and_invalid_requests(
    spark, forest, inbox, output
):
    def make_request(request_id: int, payload: str | None) -> dict:
        return {
            "request_id": request_id,
            "received_at": make_arrival_time(request_id * 100 * DAY),
            "payload": payload,
        }

    # Synthetic test payloads.
    zeros, blanks = ",".join(["0"] * 18), "," * 17
    valid_request = make_request(5, f"{zeros}\r\n  \n{blanks}\n1e308{blanks}")
    invalid_requests = [
        make_request(1, f"1e999{blanks}"),
        make_request(2, f"{zeros}\nNaN{blanks}"),
        make_request(3, None),
        make_request(4, "\r\n "),
    ]
    for batch in ([valid_request, valid_request], [valid_request, *invalid_requests]):
        requests_df = serving.read_requests(
            spark, inbox.land(*batch, schema=REQUESTS_SCHEMA)
        )
        await_all(serving.start_serving(requests_df, forest, output))
    *error_rows, scored_row = (
        serving.read_responses(spark, output).orderBy("request_id").collect()
    )
    assert [(row.status, row.line_count) for row in error_rows] == [
        ("malformed", 1),
        ("malformed", 2),
        ("empty", 0),
        ("empty", 0),
    ]
    zeros_score, blanks_score, extreme_score = (
        entry["score"] for entry in json.loads(scored_row.response)["scores"]
    )
    assert zeros_score == blanks_score < extreme_score


@pytest.mark.parametrize("batches_per_compaction", [2, 100])
def test_position_upserts_are_order_independent_and_idempotent(
    spark, odd_tables, output, batches_per_compaction
):
    store = PositionStore(spark, output, batches_per_compaction)
    feed_df = tables.feed(spark, odd_tables)
    store.start_from(tables.read_positions(spark, odd_tables))
    earlier_df = feed_df.where("received_at < '2024-03-13'")
    later_df = feed_df.where("received_at >= '2024-03-13'")
    for batch_id, batch_df in enumerate([later_df, earlier_df, earlier_df]):
        store.apply(batch_df, batch_id)
    assert_same_rows(store.read(), run_sql(streams_sql.UPSERT_POSITIONS, odd_tables))


def test_adaptive_threshold_uses_all_scores_in_rolling_window(
    spark, forest, training_vectors, tmp_path
):
    model = AdaptiveForest(forest, str(tmp_path / "adaptive"), renewal_days=2, k=2.0)
    model.start_from(training_vectors)
    model.learn(
        materialise(vessel_days(create_df(spark, make_fleet_reports(60, 4)))), 0
    )
    training_pdf = forest.score(training_vectors, DAY_KEY).toPandas()
    daily_pdfs = [pdf for _, pdf in model.read_scores().toPandas().groupby("day")]
    scores = [pdf.score for pdf in (training_pdf, *daily_pdfs)]
    score_windows = [pd.concat(pair) for pair in zip(scores, scores[1:])]
    saved_model = model.save_current(str(tmp_path / "saved"))
    thresholds = [
        *(pdf.threshold.max() for pdf in daily_pdfs[1:]),
        saved_model.load_threshold(),
    ]
    assert thresholds == pytest.approx(
        [window.mean() + 2 * window.std() for window in score_windows], rel=1e-9
    )


def test_adaptive_forest_adapts_to_drift_regardless_of_batching(
    spark, forest, training_vectors, tmp_path
):
    shifted_reports = [
        {**report, "distance_from_port": report["distance_from_port"] + 500_000}
        for report in make_fleet_reports(20, 3)
    ]
    vessel_days_df = materialise(vessel_days(create_df(spark, shifted_reports)))

    def train_on_batches(name: str, *batches: tuple[int, str]) -> AdaptiveForest:
        model = AdaptiveForest(forest, str(tmp_path / name), renewal_days=2)
        model.start_from(training_vectors)
        for batch_id, condition in batches:
            model.learn(vessel_days_df.where(condition), batch_id)
        return model

    single_batch_model = train_on_batches("at once", (0, "true"))
    replayed_model = train_on_batches(
        "with replay", (0, "day(day) = 10"), (0, "day(day) = 10"), (1, "day(day) > 10")
    )
    assert_same_rows(replayed_model.read_scores(), single_batch_model.read_scores())
    anomaly_counts = (
        single_batch_model.read_scores().toPandas().groupby("day").is_anomaly.sum()
    )
    assert anomaly_counts.iloc[0] == 20 and anomaly_counts.iloc[-1] <= 2

    first_threshold, *updated_thresholds = (
        single_batch_model.read_scores().toPandas().groupby("day").threshold.max()
    )
    assert (
        first_threshold == forest.load_threshold()
        and len({first_threshold, *updated_thresholds}) == 3
    )

    samples_pdf = single_batch_model.current_samples().toPandas()
    assert set(samples_pdf.groupby("tree").size()) == {32}
    assert set(samples_pdf.learned_on) == {date(2024, 3, 11), date(2024, 3, 12)}
    saved_model = single_batch_model.save_current(str(tmp_path / "saved"))
    assert (
        saved_model.score(training_vectors, DAY_KEY)
        .where(f"score <= {saved_model.load_threshold()}")
        .isEmpty()
    )
