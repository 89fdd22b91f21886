"""End-to-end tests for the CLI commands."""

import json
import re
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from tests.support import (
    DAY,
    FEED_SCHEMA,
    POSITIONS_SCHEMA,
    to_csv_lines,
    make_delivery,
    make_fleet_reports,
    make_report,
    write_parquet,
    write_text,
)
from wakeline import cli
from wakeline.queries.catalog import all_queries
from wakeline.sources.export import DATA_FILE, EXPORT_TYPES
from wakeline.streaming.jobs import STREAM_JOBS

REPORTS = [
    *make_fleet_reports(2, 30),
    make_report(99, speed=40.0, distance_from_port=900_000.0),
]
SMALL_FOREST_ARGS = ["--trees", "10", "--samples-per-tree", "32"]


@pytest.fixture(scope="module")
def run(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "get_session", lambda master: spark)
        yield lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def base(run, tmp_path_factory):
    """Run the pipeline from raw files to anomalies and return its base directory."""
    base_dir = tmp_path_factory.mktemp("deployment")
    write_text(base_dir / "raw" / "trawlers.csv", *to_csv_lines(REPORTS))
    write_parquet(base_dir / "archive.parquet", REPORTS, POSITIONS_SCHEMA)
    assert run("detect", base_dir, *SMALL_FOREST_ARGS) == 0
    return base_dir


def test_detect_publishes_anomalies(base):
    assert pd.read_parquet(base / "anomalies").mmsi.tolist() == [99]


def test_etl_can_write_single_csv_file(run, base, tmp_path):
    assert run("etl", base / "raw", tmp_path, "--single-file") == 0
    exported = pd.read_csv(tmp_path / DATA_FILE)
    assert (list(exported), len(exported)) == (list(EXPORT_TYPES), 61)


def test_unexpected_csv_layout_is_rejected_but_recoverable(run, tmp_path, caplog):
    write_text(
        tmp_path / "trollers.csv",
        *(";".join(line.split(",")[::-1]) for line in to_csv_lines(REPORTS)),
    )
    assert run("clean", tmp_path / "trollers.csv", tmp_path) == 1
    assert "must start with the header" in caplog.text
    assert run("recover", tmp_path / "trollers.csv", tmp_path / "saved.parquet") == 0
    recovered = pd.read_parquet(tmp_path / "saved.parquet")
    assert (sorted(recovered.speed), set(recovered.gear)) == (
        sorted(report["speed"] for report in REPORTS),
        {"trollers"},
    )


def test_explore_prints_grains_and_writes_previews(run, base, tmp_path, capsys):
    assert (
        run(
            "explore",
            base / "raw" / "trawlers.csv",
            tmp_path,
            "--grid-size",
            0.5,
            "--sample-size",
            100,
        )
        == 0
    )
    assert "vessel_cell" in capsys.readouterr().out
    assert pd.read_csv(tmp_path / "sample_vessel_agg.csv").position_count.sum() == 100
    assert pd.read_csv(tmp_path / "sample_time_agg.csv").date.is_monotonic_increasing
    assert set(pd.read_csv(tmp_path / "sample_spatial_agg.csv").grid_lat) == {10.5}


def test_batch_commands_process_archive_step_by_step(run, base, tmp_path, capsys):
    labels_path = tmp_path / "labels.parquet"
    write_parquet(
        labels_path,
        [
            {
                "mmsi": mmsi,
                "track_day": date(2024, 3, 10),
                "is_anomaly": int(mmsi == 99),
            }
            for mmsi in (1, 2, 99)
        ],
    )
    for command in ("clean", "monitor", "rollup"):
        assert run(command, base / "archive.parquet", tmp_path) == 0
    assert run("train", tmp_path, *SMALL_FOREST_ARGS, "--standardise") == 0
    assert run("score", tmp_path) == run("evaluate", tmp_path, labels_path) == 0
    assert "roc_auc" in capsys.readouterr().out
    assert pd.read_parquet(tmp_path / "anomalies").mmsi.tolist() == [99]

    assert run("retrain", tmp_path, *SMALL_FOREST_ARGS) == 0
    assert len(pd.read_parquet(tmp_path / "monthly_scores")) == 16
    assert run("tune", tmp_path, labels_path, "--deploy") == 0
    assert (
        json.loads((tmp_path / "models" / "model_info.json").read_text())["num_trees"]
        == 50
    )


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_job_completes_on_empty_inbox(run, base, tmp_path, job):
    (tmp_path / "inbox").mkdir()
    extra_args = ["--base", base, "--archive", base / "archive.parquet"]
    assert run("stream", job, tmp_path / "inbox", tmp_path / "out", *extra_args) == 0


def test_stream_job_processes_available_files(run, tmp_path):
    write_parquet(
        tmp_path / "inbox" / "first.parquet",
        [make_delivery(1), make_delivery(2, at=DAY, lat=11.0)],
        FEED_SCHEMA,
    )
    assert run("stream", "latest-positions", tmp_path / "inbox", tmp_path / "out") == 0
    assert pd.read_parquet(tmp_path / "out").lat.tolist() == [11.0]


def test_backlog_is_fully_processed_in_bounded_micro_batches(run, tmp_path):
    for delivery_id in range(3):
        write_parquet(
            tmp_path / "inbox" / f"{delivery_id}.parquet",
            [make_delivery(delivery_id, delay=DAY)],
            FEED_SCHEMA,
        )
    assert (
        run(
            "stream",
            "vessel-days",
            tmp_path / "inbox",
            tmp_path / "out",
            "--batch-bytes",
            1,
        )
        == 0
    )
    late_dir = tmp_path / "out" / "not_on_time"
    assert sorted(pd.read_parquet(late_dir).delivery_id) == [0, 1, 2]
    assert len(list(late_dir.glob("_checkpoint/commits/[0-9]"))) == 3


def test_query_writes_to_output_path(run, odd_tables, tmp_path):
    assert (
        run("query", "quality_report", odd_tables, "--output", tmp_path / "report") == 0
    )
    assert len(pd.read_parquet(tmp_path / "report")) == 9


def test_every_query_and_stream_job_is_documented():
    root = Path(__file__).parents[1]
    documented_queries = re.findall(
        r"^\| `([a-z_]+)` \| [A-Z]",
        (root / "docs" / "queries.md").read_text(),
        re.MULTILINE,
    )
    assert documented_queries == list(all_queries())
    assert all(f"`{job}`" in (root / "README.md").read_text() for job in STREAM_JOBS)


def test_failed_commands_exit_nonzero_and_log_reason(run, base, tmp_path, caplog):
    args_by_error = {
        "input not found": ["etl", tmp_path / "absent", tmp_path],
        "grid size must be above 0": [
            "explore",
            base / "raw",
            tmp_path,
            "--grid-size",
            0,
        ],
        "export not found": ["train", tmp_path],
        "needs the base folder": ["stream", "serve", tmp_path, tmp_path / "out"],
        "no model has been deployed": [
            "stream",
            "serve",
            tmp_path,
            tmp_path / "out",
            "--base",
            tmp_path,
        ],
    }
    for message, args in args_by_error.items():
        assert run(*args) == 1
        assert message in caplog.text


def test_merging_late_delivery_updates_published_vessel_day_score(run, base, tmp_path):
    def score_table(table_path: Path) -> pd.Series:
        assert run("score", tmp_path, "--table", table_path) == 0
        return (
            pd.read_parquet(tmp_path / "scores")
            .set_index(["mmsi", "day"])
            .score.sort_index()
        )

    archive_path = base / "archive.parquet"
    merged_path = tmp_path / "merged"
    assert run("rollup", archive_path, tmp_path) == 0
    assert (
        run("train", tmp_path, *SMALL_FOREST_ARGS, "--table", tmp_path / "vessel_days")
        == 0
    )
    original_scores = score_table(tmp_path / "vessel_days")
    write_parquet(
        tmp_path / "inbox" / "late.parquet",
        [make_delivery(1, 2, delay=40 * DAY, distance_from_port=1e6)],
        FEED_SCHEMA,
    )
    assert (
        run(
            "stream",
            "merge-vessel-days",
            tmp_path / "inbox",
            merged_path,
            "--archive",
            archive_path,
        )
        == 0
    )
    score_diff = score_table(merged_path) - original_scores
    assert (
        score_diff[score_diff.abs() > 1e-6].index.tolist() == [(2, date(2024, 3, 10))]
        and score_diff.max() > 0
    )


def test_model_records_store_evaluation_metrics(run, base, tmp_path):
    def write_labels(anomalous_mmsis: set[int]) -> Path:
        labels = [
            {
                "mmsi": mmsi,
                "track_day": date(2024, 3, 10),
                "is_anomaly": int(mmsi in anomalous_mmsis),
            }
            for mmsi in (1, 2, 99)
        ]
        write_parquet(tmp_path / f"{len(anomalous_mmsis)}.parquet", labels)
        return tmp_path / f"{len(anomalous_mmsis)}.parquet"

    def read_f1_scores() -> list[float]:
        record_paths = [
            tmp_path / "models" / "model_info.json",
            *tmp_path.glob("models/registry/*.json"),
        ]
        return [json.loads(path.read_text())["metrics"]["f1"] for path in record_paths]

    assert run("rollup", base / "archive.parquet", tmp_path) == 0
    assert (
        run("train", tmp_path, *SMALL_FOREST_ARGS, "--labels", write_labels({99})) == 0
    )
    assert read_f1_scores() == [1, 1]
    assert (
        run("score", tmp_path) == run("evaluate", tmp_path, write_labels({1, 99})) == 0
    )
    assert read_f1_scores() == pytest.approx([2 / 3, 2 / 3])
