"""Tests for per-track and cross-track operators, covering handcrafted cases and partition boundaries."""

import math
import random
from itertools import groupby
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import (
    DAY,
    HOUR,
    BASE_TIMESTAMP,
    POSITIONS_SCHEMA,
    assert_same_rows,
    create_df,
    make_report,
    run_sql,
    write_parquet,
)
from wakeline.operators import chaining
from wakeline.operators.encounters import find_encounters, find_candidate_pairs
from wakeline.operators.grounds import fishing_grounds
from wakeline.operators.hulls import aggregate_hull_days, split_shared_ids
from wakeline.operators.sequences import (
    with_time_blocks,
    find_runs,
    with_next,
    with_previous,
)
from wakeline.operators.tracks import impossible_jumps
from wakeline.queries import rollups_sql, tracks, tracks_sql
from wakeline.sources import tables
from wakeline.sources.scratch import new_scratch_path, scratch_scope


@pytest.fixture(scope="module")
def timelines() -> dict[int, list[tuple[float, bool]]]:
    rng = random.Random(3)
    times_by_mmsi = {
        1: sorted(rng.sample(range(-300, 300), 200)),
        2: [0],
        3: [-1000, 5, 6, 7, 1000],
    }
    return {
        mmsi: [(float(time), rng.random() < 0.7) for time in times]
        for mmsi, times in times_by_mmsi.items()
    }


@pytest.fixture(scope="module", params=[1, 17, 1e9])
def points(spark, timelines, request):
    rows = [
        (mmsi, *point) for mmsi, timeline in timelines.items() for point in timeline
    ]
    points_df = spark.createDataFrame(
        rows[::-1], "mmsi bigint, timestamp double, state boolean"
    )
    return points_df.selectExpr("*", f"floor(timestamp / {request.param}) AS block")


def test_only_high_volume_vessels_are_split_into_blocks(spark):
    reports_df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 50000) AS mmsi", "double(id) AS timestamp"
    )
    block_counts = (
        with_time_blocks(reports_df, reports_df)
        .groupBy("mmsi", "block")
        .count()
        .toPandas()
    )
    assert block_counts["count"].max() < 1300
    assert set(block_counts.mmsi[block_counts.mmsi.duplicated()]) == {0}


def test_burst_within_one_hour_is_split_by_row_count_in_time_order(spark):
    reports_df = spark.range(300_000).selectExpr(
        "1L AS mmsi", "IF(id < 1000, id * 10D, 3600 + 1 / id) AS timestamp"
    )
    blocks = (
        with_time_blocks(reports_df, reports_df)
        .toPandas()
        .sort_values("timestamp")
        .block
    )
    assert blocks.is_monotonic_increasing and blocks.value_counts().max() < 2000


def test_finds_previous_and_next_rows_across_blocks_of_any_size(points, timelines):
    expected = set()
    for mmsi, timeline in timelines.items():
        times = [None, *(time for time, _ in timeline), None]
        expected |= {(mmsi, *window) for window in zip(times, times[1:], times[2:])}
    neighbours_df = with_next(with_previous(points, ["timestamp"]), ["timestamp"])
    actual = neighbours_df.select(
        "mmsi", "previous.timestamp", "timestamp", "next.timestamp"
    ).collect()
    assert len(actual) == len(expected) and set(map(tuple, actual)) == expected


def test_merges_runs_across_blocks_of_any_size(points, timelines):
    expected = []
    for mmsi, timeline in timelines.items():
        runs = [
            [time for time, _ in run]
            for _, run in groupby(timeline, key=lambda point: point[1])
        ]
        expected += [
            (mmsi, run_no, run_no == len(runs), run[0], run[-1], len(run))
            for run_no, run in enumerate(runs, start=1)
        ]
    actual = find_runs(points, ["state"]).drop("state").collect()
    assert sorted(map(tuple, actual)) == expected


def test_jump_detection_ignores_antimeridian_crossing_and_flags_outlier_twice(spark):
    longitudes = [179.9, -179.9, 20.0, -179.7]
    reports_df = create_df(
        spark,
        [make_report(at=hour * HOUR, lon=lon) for hour, lon in enumerate(longitudes)],
    )
    assert sorted(jump.lon for jump in impossible_jumps(reports_df).collect()) == [
        -179.7,
        20.0,
    ]


def test_finds_encounters_across_midnight_antimeridian_and_pole(spark):
    reports = [
        *[
            make_report(1, -300, lon=179.999),
            make_report(2, 300, lon=-179.999),
            make_report(3, 901, lon=-179.999),
        ],
        *[make_report(4, lat=89.999, lon=0.0), make_report(5, lat=89.999, lon=180.0)],
        *[
            make_report(6),
            make_report(7, distance_from_port=10_000.0),
            make_report(8, lat=10.505),
        ],
    ]
    actual = (
        find_encounters(create_df(spark, reports))
        .select("mmsi_a", "mmsi_b", "first_timestamp")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (1, 2, BASE_TIMESTAMP - 300),
        (4, 5, BASE_TIMESTAMP),
    ]


def test_splitting_skewed_groups_preserves_all_encounters(spark, odd_tables):
    encounters_df = find_encounters(
        tables.read_positions(spark, odd_tables), rows_per_lot=1
    )
    assert_same_rows(encounters_df, run_sql(tracks_sql.VESSEL_ENCOUNTERS, odd_tables))


def test_candidate_pairs_are_limited_to_adjacent_time_buckets(spark):
    reports_df = create_df(
        spark,
        [make_report(mmsi, 60 * minute) for mmsi in (1, 2) for minute in range(360)],
    )
    pairs_df = find_candidate_pairs(
        reports_df,
        max_km=0.5,
        max_seconds=600,
        min_port_metres=10_000,
        rows_per_lot=500,
    )
    time_diffs = pairs_df.selectExpr(
        "abs(a.timestamp - b.timestamp) AS seconds"
    ).toPandas()
    assert time_diffs.seconds.max() <= 1200
    assert (time_diffs.seconds <= 600).sum() == 360 * 21 - 2 * sum(range(11))


def test_isolated_vessels_are_not_materialised(spark):
    isolated_reports = [
        make_report(mmsi, hour * HOUR, lat=float(mmsi))
        for mmsi in range(20, 60)
        for hour in range(10)
    ]
    with scratch_scope(spark):
        assert (
            find_encounters(
                create_df(spark, [*isolated_reports, make_report(1), make_report(2)])
            ).count()
            == 1
        )
        scratch_dir = Path(urlparse(new_scratch_path(spark, "unused")).path).parent
        row_counts = [
            pq.read_table(folder).num_rows for folder in scratch_dir.glob("table-*")
        ]
    assert row_counts and max(row_counts) < 20


def test_finds_encounters_across_grid_cells_with_duplicate_and_invalid_reports(
    spark, tmp_path
):
    rng = random.Random(5)
    reports = [
        make_report(
            rng.randrange(40),
            300 * rng.randrange(-20, 20),
            lat=rng.uniform(40, 40.1),
            lon=rng.uniform(9, 9.1),
        )
        for _ in range(1500)
    ]
    # Add synthetic reports that each have one deliberately invalid field.
    fields = ("timestamp", "lat", "lon", "distance_from_port")
    invalid_overrides = [
        {"mmsi": None},
        *({name: value} for name in fields for value in (None, math.nan, math.inf)),
    ]
    reports += reports[:200] + [
        {**reports[0], "mmsi": 99, **override} for override in invalid_overrides
    ]
    write_parquet(tmp_path / "ais_positions.parquet", reports, POSITIONS_SCHEMA)
    expected = run_sql(tracks_sql.VESSEL_ENCOUNTERS, str(tmp_path))
    assert len(expected) > 500
    assert_same_rows(tracks.vessel_encounters(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("tile_cells", [3, 64])
def test_zigzag_fishing_ground_across_antimeridian_is_one_component(spark, tile_cells):
    zigzag_cells = [
        (abs(step % 20 - 10) / 4, (160 + step / 4 + 180) % 360 - 180)
        for step in range(200)
    ]
    cells = [*zigzag_cells, (89.75, 0.0), (89.75, -180.0)]
    reports = [
        make_report(mmsi, lat=lat, lon=lon, is_fishing=1.0)
        for lat, lon in cells
        for mmsi in (1, 2, 3)
    ]
    grounds_df = fishing_grounds(create_df(spark, reports), tile_cells=tile_cells)
    actual = (
        grounds_df.groupBy("ground_lat", "ground_lon", "ground_cells").count().collect()
    )
    assert sorted(map(tuple, actual)) == [
        (0.0, -177.5, 200, 200),
        (89.75, -180.0, 1, 1),
        (89.75, 0.0, 1, 1),
    ]


def test_distinguishes_hulls_from_outliers_and_false_positions(spark):
    def make_track(
        mmsi: int,
        label: str,
        hours: range,
        lat: float,
        start_lon: float,
        offset: float = 0,
    ) -> list[dict]:
        hourly_lons = (
            (hour, (start_lon + hour * 0.05 + 180) % 360 - 180) for hour in hours
        )
        return [
            make_report(mmsi, hour * HOUR + offset, lat=lat, lon=lon, source=label)
            for hour, lon in hourly_lons
        ]

    reports = [
        *make_track(1, "first hull", range(500), 10.0, 170.0),
        *make_track(1, "second hull", range(50, 200, 2), -30.0, 20.0, offset=600),
        *make_track(1, "second hull", range(400, 480, 2), -30.0, 20.0, offset=600),
        *make_track(1, "third hull", range(100, 130, 3), 14.0, 170.0),
        make_report(1, 300.5 * HOUR, lat=60.0, lon=-40.0, source="stray fix"),
        make_report(1, 3 * DAY, lat=None, source="no position"),
        *make_track(2, "honest", range(40), 10.0, 20.0),
        *make_track(2, "false positions", range(40, 50), 25.0, 20.0),
        *make_track(2, "honest", range(50, 400), 10.0, 20.0),
        *make_track(2, "false positions", range(400, 410), 25.0, 20.0),
        *make_track(2, "honest", range(410, 420), 10.0, 20.0),
        *[
            make_report(2, (hour + 0.5) * HOUR, lat=0.0, lon=0.0, source="no fix")
            for hour in range(5)
        ],
    ]
    hull_reports = split_shared_ids(create_df(spark, reports)).toArrow()
    assert len(hull_reports) == len(reports)
    assert {
        (row["source"], row["hull_no"], row["hull_count"])
        for row in hull_reports.to_pylist()
    } == {
        *[("first hull", 1, 3), ("second hull", 2, 3), ("third hull", 3, 3)],
        *[("stray fix", None, 3), ("no position", None, 3)],
        *[("honest", 1, 1), ("false positions", 1, 1), ("no fix", 1, 1)],
    }
    assert (
        aggregate_hull_days(spark.createDataFrame(hull_reports))
        .where("mmsi = 1 AND max_lat > min_lat")
        .isEmpty()
    )


def test_distinguishes_hulls_regardless_of_reporting_interval(spark):
    reports = [
        make_report(
            hours,
            (2 * step + hull) * hours * HOUR / 2,
            lat=lat,
            lon=lon + step * lon_delta,
            source=f"hull {hull}",
        )
        for hours, lon_delta in [(5, 0.0), (7, 0.0), (24, 0.7), (100, 0.0)]
        for hull, (lat, lon) in enumerate([(10.0, 20.0), (-30.0, 100.0)])
        for step in range(100)
    ]
    actual = (
        split_shared_ids(create_df(spark, reports))
        .groupBy("source", "hull_no", "hull_count")
        .count()
        .collect()
    )
    assert sorted(actual) == [("hull 0", 1, 2, 400), ("hull 1", 2, 2, 400)]


def test_chaining_skewed_mmsi_in_small_chunks_finds_same_hulls(spark, monkeypatch):
    monkeypatch.setattr(chaining, "PIECES_PER_LOT", 40)
    reports = [
        make_report(
            1, 600 * step + 60 * hull, lat=10.0 * hull, lon=step / 50, source=str(hull)
        )
        for hull in range(1, 7)
        for step in range(300 - hull)
    ]
    actual = (
        split_shared_ids(create_df(spark, reports))
        .groupBy("source", "hull_no", "hull_count")
        .count()
        .collect()
    )
    assert sorted(actual) == [(str(hull), hull, 6, 300 - hull) for hull in range(1, 7)]


def test_splitting_shared_ids_removes_most_impossible_jumps(spark, fleet_tables):
    shared_df = spark.createDataFrame(
        tracks.split_shared_ids(spark, fleet_tables).where("hull_count > 1").toArrow()
    )
    rekeyed_df = shared_df.withColumn("mmsi", shared_df.mmsi * 10 + shared_df.hull_no)
    assert (
        impossible_jumps(rekeyed_df).count() < impossible_jumps(shared_df).count() / 20
    )


def test_hull_day_counts_sum_to_vessel_day_counts(spark, odd_tables):
    hull_days_pdf = tracks.hull_day_rollup(spark, odd_tables).toArrow().to_pandas()
    vessel_days_pdf = run_sql(rollups_sql.VESSEL_DAY_TABLE, odd_tables).to_pandas()
    actual, expected = (
        pdf.groupby(["mmsi", "day"]).position_count.sum()
        for pdf in (hull_days_pdf, vessel_days_pdf)
    )
    assert actual.equals(expected)
