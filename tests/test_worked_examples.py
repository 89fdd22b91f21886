"""Query tests against hand-computed results, with reports on both sides of every threshold."""

import math
from datetime import date

import pytest

from tests.support import (
    DAY,
    FEED_SCHEMA,
    HOUR,
    BASE_TIMESTAMP,
    POSITIONS_SCHEMA,
    make_delivery,
    make_report,
    write_parquet,
)
from wakeline.queries import features, tracks

DEGREE_KM = 6371 * math.pi / 180
DEGREE_MILES = DEGREE_KM / 1.852


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query, reports: list[dict], *columns: str) -> list[tuple]:
        write_parquet(tmp_path / "ais_positions.parquet", reports, POSITIONS_SCHEMA)
        return sorted(
            map(tuple, query(spark, str(tmp_path)).selectExpr(*columns).collect())
        )

    return run_query


def test_transmission_gap_requires_over_twelve_hours_between_valid_positions(result):
    reports = [
        make_report(at=0, lat=0.0),
        *[make_report(at=12 * HOUR, lat=lat) for lat in (5.0, 1.0)],
        make_report(at=18 * HOUR, lat=91.0),
        make_report(at=24 * HOUR + 36, lat=3.0),
        make_report(2, at=40 * DAY),
    ]
    (gap,) = result(
        tracks.transmission_gaps,
        reports,
        "start_timestamp",
        "gap_hours",
        "start_lat",
        "distance_km",
    )
    assert gap == pytest.approx(
        (BASE_TIMESTAMP + 12 * HOUR, 12.01, 1.0, 2 * DEGREE_KM), rel=1e-12
    )


def test_port_trip_starts_beyond_3000_metres_and_spans_transmission_gaps(result):
    hours_and_metres = [
        (0, 9000),
        (1, 3000),
        (2, 3000.5),
        (500, 8000),
        (501, -1),
        (502, 7000),
        (502, 10),
        (503, 4000),
    ]
    reports = [
        make_report(at=hour * HOUR, distance_from_port=metres)
        for hour, metres in hours_and_metres
    ]
    columns = (
        "duration_hours",
        "point_count",
        "max_distance_from_port",
        "seen_leaving",
        "seen_returning",
    )
    assert result(tracks.port_trips, reports, *columns) == [
        (0, 1, 4000, True, False),
        (0, 1, 9000, False, True),
        (498, 2, 8000, True, True),
    ]


def test_fishing_event_ends_at_gap_over_six_hours_or_non_fishing_point(result):
    labels = [(-HOUR, 0.5), (5 * HOUR, 0), (5 * HOUR, 1), (11 * HOUR + 1, 0.25)]
    labels += [(12 * HOUR, -1), (13 * HOUR, 1), (14 * HOUR, 2)]
    reports = [make_report(at=offset, is_fishing=label) for offset, label in labels]
    events = result(
        tracks.fishing_events,
        reports,
        f"start_timestamp - {BASE_TIMESTAMP}",
        "duration_hours",
        "avg_label",
    )
    assert events == [(-HOUR, 6, 0.75), (11 * HOUR + 1, 0, 0.25), (13 * HOUR, 0, 1)]


def test_fishing_effort_is_attributed_to_month_and_cell_of_leg_start(result):
    april_offset = 22 * DAY
    points = [(-2 * HOUR, -0.5, 0.2), (4 * HOUR, 0.0, 0), (5 * HOUR, 0.9, -1)]
    points += [(8 * HOUR, 0.9, 1), (14 * HOUR + 1, 1.0, 1)]
    reports = [
        make_report(at=april_offset + offset, lat=lat, is_fishing=label)
        for offset, lat, label in points
    ]
    columns = "month", "grid_lat", "present_hours", "labelled_hours", "fishing_hours"
    assert result(tracks.fishing_effort_grid, reports, *columns) == [
        (date(2024, 3, 1), -1, 6, 6, 6),
        (date(2024, 4, 1), 0, 4, 1, 0),
        (date(2024, 4, 1), 1, 0, 0, 0),
    ]


def test_loitering_requires_two_hours_under_two_knots_at_least_twenty_miles_offshore(
    result,
):
    def make_track(
        mmsi: int, seconds: float, speed: float = 1.9, metres: float = 37_040
    ) -> list[dict]:
        return [
            make_report(mmsi, offset, speed=knots, distance_from_shore=metres)
            for offset, knots in [(0, 0.1), (seconds, speed)]
        ]

    reports = [
        *make_track(1, 2 * HOUR),
        *make_track(2, 6 * HOUR),
        *make_track(3, 2 * HOUR - 1),
        *make_track(4, 6 * HOUR + 1),
    ]
    reports += [
        *make_track(5, 3 * HOUR, speed=2.0),
        *make_track(6, 3 * HOUR, metres=37_039),
    ]
    assert result(
        tracks.loitering_events, reports, "mmsi", "duration_hours", "avg_speed"
    ) == [(1, 2, 1), (2, 6, 1)]


def test_daily_motion_skips_legs_across_midnight_and_excludes_gps_errors_from_top_speed(
    result,
):
    points = [
        (-HOUR, -9.0),
        (0, 0.0),
        (4 * HOUR, 1.0),
        (4 * HOUR + 1, 1.005),
        (12 * HOUR, 1.5),
    ]
    reports = [make_report(at=offset, lat=lat) for offset, lat in points]
    (day,) = result(
        tracks.daily_motion,
        reports,
        "leg_count",
        "path_km",
        "avg_implied_knots",
        "top_implied_knots",
    )
    assert day == pytest.approx(
        (3, 1.5 * DEGREE_KM, 1.5 * DEGREE_MILES / 12, DEGREE_MILES / 4)
    )


def test_feature_drift_assigns_boundary_value_to_upper_bin(result, tmp_path):
    # The baseline speeds have mean 4 and standard deviation 2, so the bin edges are 0, 2, 3, 4, 5, 6 and 8.
    baseline = [
        make_report(mmsi, speed=speed) for mmsi, speed in enumerate([2.0, 4.0, 6.0])
    ]
    write_parquet(
        tmp_path / "ais_feed.parquet",
        [make_delivery(i, i, speed=speed) for i, speed in enumerate([2.9, 4.0, 8.0])],
        FEED_SCHEMA,
    )
    psi = dict(result(features.feature_drift, baseline, "feature", "psi"))
    assert (
        psi["avg_speed"] == pytest.approx(2 * math.log(3) / 7)
        and psi["avg_lat"] is None
    )
