"""Tests for batch job outputs, input validation and failure recovery. Corrupt lines and manifests are synthetic."""

import json
from datetime import date

import pandas as pd
import pytest

from tests.support import (
    DAY,
    CSV_HEADER,
    SMALL_FOREST_SETTINGS,
    assert_same_rows,
    to_csv_lines,
    make_fleet_reports,
    create_df,
    make_report,
    stopped_at_rename,
    write_text,
)
from wakeline.errors import InputError
from wakeline.forest.model import Forest
from wakeline.operators.anomalies import ScoreSpread
from wakeline.operators.features import feature_vectors
from wakeline.operators.rollups import vessel_days
from wakeline.plans import etl
from wakeline.plans.detection import read_flags, run_flagging, score_days
from wakeline.plans.end_to_end import run_detection
from wakeline.plans.etl import RowCounts
from wakeline.plans.monitoring import update_quality_history
from wakeline.plans.retraining import run_monthly_retraining
from wakeline.plans.training import get_model_registry, run_training
from wakeline.plans.tuning import run_tuning
from wakeline.schema import DAY_KEY
from wakeline.sources.export import (
    DATA_FILE,
    EXPORT_TYPES,
    MANIFEST_FILE,
    open_export,
    read_export,
)
from wakeline.sources.scratch import materialise

OUTLIER_REPORT = make_report(99, speed=40.0, distance_from_port=900_000.0)


def write_export(
    base_dir, header: str, *rows: str, manifest: str | None = None
) -> None:
    write_text(base_dir / "aggregated" / DATA_FILE, header, *rows)
    if manifest is not None:
        write_text(base_dir / "aggregated" / MANIFEST_FILE, manifest)


def test_export_has_row_counts_and_manifest_and_survives_failed_runs(spark, tmp_path):
    def run_etl(file_name: str) -> RowCounts:
        return etl.run_vessel_day_etl(
            spark, str(tmp_path / file_name), str(tmp_path / "out")
        )

    write_text(
        tmp_path / "good.csv", *to_csv_lines(make_fleet_reports(2, 3)), "1,2,cut short"
    )
    write_text(tmp_path / "larger.csv", *to_csv_lines(make_fleet_reports(4, 3)))
    write_text(tmp_path / "header_only.csv", CSV_HEADER)
    assert run_etl("good.csv") == RowCounts(read=19, left_out=1, written=6)
    assert json.loads((tmp_path / "out" / MANIFEST_FILE).read_text()) == {
        "aggregated_columns": list(EXPORT_TYPES)
    }
    assert pd.read_parquet(tmp_path / "out" / "quarantine").line_text.tolist() == [
        "1,2,cut short"
    ]
    published = read_export(spark, str(tmp_path / "out")).toArrow()

    with pytest.raises(InputError, match="no vessel-days"):
        run_etl("header_only.csv")
    with stopped_at_rename(lambda target: DATA_FILE in target):
        run_etl("larger.csv")
    assert_same_rows(read_export(spark, str(tmp_path / "out")), published, tolerance=0)
    assert (
        run_etl("larger.csv").written
        == read_export(spark, str(tmp_path / "out")).count()
        == 12
    )


def test_stored_tables_are_partitioned_by_day_and_fully_overwritten(spark, tmp_path):
    reports_df = create_df(
        spark,
        [*make_fleet_reports(2, 2), make_report(None), make_report(timestamp=None)],
    )
    etl.store_vessel_days(create_df(spark, make_fleet_reports(1, 5)), str(tmp_path))
    _, counts = etl.store_vessel_days(reports_df, str(tmp_path))
    assert counts == RowCounts(read=14, left_out=2, written=4)
    assert etl.read_vessel_days(spark, str(tmp_path)).count() == 4
    assert etl.store_clean_positions(reports_df.drop("source"), str(tmp_path))[
        1
    ] == RowCounts(14, 2, 12)
    for table_dir in (
        tmp_path / etl.VESSEL_DAY_TABLE,
        tmp_path / "processed" / etl.POSITION_TABLE,
    ):
        assert sorted(path.name for path in table_dir.glob("day=*")) == [
            "day=2024-03-10",
            "day=2024-03-11",
        ]
    with pytest.raises(InputError, match="empty"):
        etl.store_vessel_days(reports_df.limit(0), str(tmp_path))


def test_quality_history_upserts_by_day(spark, tmp_path):
    update_quality_history(create_df(spark, make_fleet_reports(1, 2)), str(tmp_path))
    history_df = update_quality_history(
        create_df(spark, make_fleet_reports(2, 2, first_day=1)), str(tmp_path)
    )
    actual = sorted(
        (row.day.day, row.report_count, row.previous_week_count)
        for row in history_df.collect()
    )
    assert actual == [(10, 3, 0), (11, 6, 3), (12, 6, 9), (13, 0, 15)]


@pytest.mark.parametrize(
    "manifest", [None, "", '{"aggregated_columns": ["mm', '{"aggregated_columns": []}']
)
def test_missing_or_invalid_manifest_falls_back_to_csv_header(
    spark, tmp_path, caplog, manifest
):
    write_export(tmp_path, "mmsi,avg_speed,max_lat", "1,2,3", manifest=manifest)
    export = open_export(spark, str(tmp_path / "aggregated"))
    assert (export.features, export.column_source) == (
        ("avg_speed", "max_lat"),
        "CSV Header",
    )
    assert "using the CSV header" in caplog.text


@pytest.mark.parametrize(
    ("lines", "manifest", "complaint"),
    [
        ([], None, "export not found"),
        (["mmsi,date_float_ts,avg_speed"], None, "one row to train on"),
        (["mmsi,date_float_ts", "1,0"], None, "no_features"),
        (
            ["mmsi,avg_speed", "1,2"],
            '{"aggregated_columns": ["max_lat"]}',
            "that the export lacks",
        ),
        (["avg_speed,AVG_SPEED", "1,2"], None, "twice"),
    ],
)
def test_training_rejects_invalid_export(spark, tmp_path, lines, manifest, complaint):
    if lines:
        write_export(tmp_path, *lines, manifest=manifest)
    with pytest.raises(InputError, match=complaint):
        run_training(spark, str(tmp_path), SMALL_FOREST_SETTINGS)
    assert not (tmp_path / "models" / "model_info.json").exists()


def test_training_on_custom_schema_keeps_earlier_model_records(spark, tmp_path):
    write_export(tmp_path, 'mmsi,"speed, mean",depth.max', "1,2,3", "1,2,3", "2,,5")
    first_model, second_model = (
        run_training(spark, str(tmp_path), SMALL_FOREST_SETTINGS) for _ in range(2)
    )
    registry = get_model_registry(spark, str(tmp_path))
    assert (second_model.features, second_model.training_rows) == (
        ("speed, mean", "depth.max"),
        3,
    )
    assert (
        registry.current().name
        == registry.current_record().first().model_name
        == second_model.name
    )
    assert {record.model_name for record in registry.records().collect()} == {
        first_model.name,
        second_model.name,
    }
    with pytest.raises(InputError, match="expects the features"):
        score_days(
            vessel_days(create_df(spark, make_fleet_reports(1, 1))), second_model
        )


def test_detection_pipeline_resumes_after_interruption(spark, tmp_path):
    interrupted_dir = tmp_path / "stopped"
    baseline_dir = tmp_path / "unbroken"
    for base_dir in (interrupted_dir, baseline_dir):
        write_text(
            base_dir / "raw" / "trawlers.csv",
            *to_csv_lines([*make_fleet_reports(10, 5), OUTLIER_REPORT]),
        )
    with stopped_at_rename(lambda target: target.endswith("scores.ready")):
        run_detection(spark, str(interrupted_dir), SMALL_FOREST_SETTINGS)
    assert not (interrupted_dir / "anomalies").exists()

    assert_same_rows(
        *(
            run_detection(spark, str(base_dir), SMALL_FOREST_SETTINGS)
            for base_dir in (interrupted_dir, baseline_dir)
        )
    )
    assert len(get_model_registry(spark, str(interrupted_dir)).names()) == 1
    assert pd.read_parquet(interrupted_dir / "anomalies").mmsi.tolist() == [
        OUTLIER_REPORT["mmsi"]
    ]
    assert run_flagging(spark, str(interrupted_dir), k=20).isEmpty()

    write_text(
        interrupted_dir / "raw" / "trollers.csv", *to_csv_lines([make_report(50, DAY)])
    )
    assert (
        run_detection(spark, str(interrupted_dir), SMALL_FOREST_SETTINGS).count() == 52
    )
    run_training(spark, str(interrupted_dir), SMALL_FOREST_SETTINGS)
    with pytest.raises(InputError, match="score with it first"):
        read_flags(spark, str(interrupted_dir))


def test_monthly_retraining_reuses_completed_models_and_ignores_later_months(
    spark, tmp_path
):
    vectors_df = materialise(
        feature_vectors(vessel_days(create_df(spark, make_fleet_reports(2, 70))))
    )
    before_may_df = vectors_df.where("day < '2024-05-01'")
    registry = get_model_registry(spark, str(tmp_path))
    with stopped_at_rename(lambda target: "registry" in target and "2024-04" in target):
        run_monthly_retraining(before_may_df, "fleet", registry, SMALL_FOREST_SETTINGS)
    node_files = set(tmp_path.glob("models/forest-*/nodes/*"))
    april_scores = run_monthly_retraining(
        before_may_df, "fleet", registry, SMALL_FOREST_SETTINGS
    ).toArrow()
    assert (
        set(tmp_path.glob("models/forest-*/nodes/*")) == node_files
        and len(april_scores) == 60
    )

    monthly_scores_df = run_monthly_retraining(
        vectors_df, "fleet", registry, SMALL_FOREST_SETTINGS
    )
    assert_same_rows(
        monthly_scores_df.where("day < '2024-05-01'"), april_scores, tolerance=0
    )
    march_record, *later_records = registry.records().orderBy("model_month").collect()
    assert [record.model_month for record in later_records] == [
        date(2024, 4, 1),
        date(2024, 5, 1),
    ]
    scores_df = Forest.load(spark, registry.folder_of(march_record.model_name)).score(
        vectors_df, DAY_KEY
    )
    assert march_record.threshold == pytest.approx(
        ScoreSpread.of(scores_df.where("month(day) = 3")).threshold()
    )


@pytest.mark.parametrize("label", ["int(mmsi = 99)", "0"])
def test_tuning_saves_simplest_model_when_scores_tie(spark, tmp_path, label):
    vectors_df = materialise(
        feature_vectors(
            vessel_days(create_df(spark, [*make_fleet_reports(10, 5), OUTLIER_REPORT]))
        )
    )
    labels_df = vectors_df.selectExpr(*DAY_KEY, f"{label} AS label")
    trials_df = run_tuning(
        vectors_df,
        labels_df,
        str(tmp_path / "best"),
        tree_counts=(5, 10),
        sample_sizes=(16, 32),
    )
    assert trials_df.where("is_best").drop("roc_auc", "is_best").collect() == [
        (5, 16, "none", 51)
    ]
    saved_model = Forest.load(spark, str(tmp_path / "best"))
    standalone_model = Forest.train(
        vectors_df, DAY_KEY, str(tmp_path / "alone"), saved_model.settings
    )
    assert_same_rows(
        saved_model.describe_nodes(), standalone_model.describe_nodes(), tolerance=0
    )
