"""Tests for physical plan properties that matter at scale but have no visible effect on small inputs."""

import re

import pytest

from tests.support import CSV_HEADER, get_executed_plan, settings, write_text
from wakeline.operators.parsing import (
    validate_lines,
    good_reports,
    rejected_lines,
    roll_up_lines,
)
from wakeline.queries.catalog import all_queries
from wakeline.sources import raw_files
from wakeline.sources.raw_files import read_raw_lines
from wakeline.sources.scratch import broadcast_if_small

# The JVM interprets larger methods instead of JIT-compiling them, which makes a scan several times slower.
MAX_JIT_METHOD_BYTES = 8000

REPORT_SCAN_PATTERN = "FileScan .*ais_(?:positions|feed)"
ROLLUP_QUERIES = [
    "vessel_rollup",
    "vessel_date_rollup",
    "vessel_cell_rollup",
    "feature_vectors",
]
TRACK_QUERIES = [
    "dedupe_positions",
    "transmission_gaps",
    "impossible_jumps",
    "daily_distance",
    "fishing_effort_grid",
]


@pytest.fixture(scope="module")
def plan(spark, odd_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return lambda name: get_executed_plan(all_queries()[name](session, odd_tables))


@pytest.mark.parametrize("name", ROLLUP_QUERIES)
def test_rollup_uses_one_pruned_scan_and_one_shuffle(plan, name):
    plan_text = plan(name)
    assert (
        plan_text.count("FileScan") == plan_text.count("Exchange") == 1
        and "Sort" not in plan_text
    )
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(mmsi\)", plan_text)
    assert not re.search("ReadSchema: .*(source|gear)", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        *ROLLUP_QUERIES,
        *TRACK_QUERIES,
        "cell_traffic",
        "gear_month_profile",
        "feed_delay_profile",
    ],
)
def test_reports_are_partially_aggregated_in_jvm_before_first_shuffle(plan, name):
    plan_text = plan(name)
    scan_stages = [
        part.rpartition("Exchange")[2]
        for part in re.split(REPORT_SCAN_PATTERN, plan_text)[:-1]
    ]
    assert scan_stages and all("Aggregate" in stage for stage in scan_stages)
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan_text)


def test_parsing_codegen_stays_under_jit_method_size_limit(spark, tmp_path, capsys):
    write_text(tmp_path / "trawlers.csv", CSV_HEADER)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        validated_df = validate_lines(read_raw_lines(spark, str(tmp_path)))
        for transform in (good_reports, rejected_lines, roll_up_lines):
            transform(validated_df).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_JIT_METHOD_BYTES
    )


def test_accepted_files_reach_partial_aggregate_without_join_when_broadcast_is_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        raw_files, "broadcast_if_small", lambda df: broadcast_if_small(df, 0)
    )
    for name, header in {
        "nine": CSV_HEADER,
        "ten": f"{CSV_HEADER},source",
        "rejected": "lat,lon",
    }.items():
        write_text(tmp_path / f"{name}.csv", header)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan_text = get_executed_plan(
            roll_up_lines(validate_lines(read_raw_lines(spark, str(tmp_path))))
        )
    aggregate_input_plan = plan_text.rpartition("Aggregate")[2]
    accepted_files_plan = aggregate_input_plan[
        : max(map(aggregate_input_plan.index, ("nine.csv", "ten.csv")))
    ]
    assert plan_text.count("FileScan text") == 3 and "SortMergeJoin" in plan_text
    assert not re.search("Exchange|Join|Sort", accepted_files_plan)


def test_top_anomaly_tracks_pushes_down_mmsi_and_timestamp_filters(plan):
    (pushed_filters,) = re.findall(
        f"{REPORT_SCAN_PATTERN}.*PushedFilters: (.*)ReadSchema",
        plan("top_anomaly_tracks"),
    )
    assert "In(mmsi" in pushed_filters and "LessThanOrEqual(timestamp" in pushed_filters


def test_vessel_encounters_uses_only_equi_joins(plan):
    assert not re.search("Cartesian|NestedLoop", plan("vessel_encounters"))
