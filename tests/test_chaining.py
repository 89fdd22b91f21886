"""Compare chaining of heavily shared MMSIs with a brute-force all-pairs reference. All tracks are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.support import DAY, HOUR
from wakeline.functions.geo import EARTH_RADIUS_KM
from wakeline.operators.chaining import StepLimits, chain_segments

CRUISING_LIMITS = StepLimits(20.0, 100.0)
HIGH_CONFIDENCE_LIMITS = StepLimits(50.0, 5.0, 6 * HOUR, 100.0)


def make_track_segments(
    num_vessels: int, num_legs: int, leg_seconds: float, leg_km: float, coverage: float
) -> pa.Table:
    """Generate great-circle tracks, varying speed to avoid ties. Each segment spans the `coverage` fraction of its leg."""
    rng = np.random.default_rng(1)
    start_point = rng.normal(size=(num_vessels, 3))
    heading = np.cross(start_point, rng.normal(size=(num_vessels, 3)))
    start_point, heading = (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        for vectors in (start_point, heading)
    )
    vessel, leg = np.divmod(np.arange(num_vessels * num_legs), num_legs)

    def compute_positions(progress: np.ndarray) -> list:
        angle = (
            (progress + 0.2 * np.sin(progress + vessel))[:, None]
            * leg_km
            / EARTH_RADIUS_KM
        )
        return (
            EARTH_RADIUS_KM
            * (start_point[vessel] * np.cos(angle) + heading[vessel] * np.sin(angle))
        ).tolist()

    start = (leg + rng.random(num_vessels)[vessel] * (1 - coverage)) * leg_seconds
    columns = {
        "mmsi": np.ones_like(vessel),
        "piece": vessel * num_legs + leg,
        "start": start,
        "end": start + coverage * leg_seconds,
    }
    return pa.table(
        columns
        | {
            "origin": compute_positions(leg),
            "destination": compute_positions(leg + coverage),
        }
    )


def compute_reference_chains(segments: pa.Table, limits: StepLimits) -> dict[int, int]:
    columns = segments.sort_by(
        [("start", "ascending"), ("piece", "ascending")]
    ).to_pydict()
    start, end, origin, destination = (
        np.array(columns[name]) for name in ("start", "end", "origin", "destination")
    )
    predecessors = np.arange(len(start))
    link_km = np.zeros(len(start))
    chain_tails = [0]
    longest_links = [0]
    for segment in range(1, len(start)):
        km = EARTH_RADIUS_KM * np.arccos(
            np.clip(destination @ origin[segment] / EARTH_RADIUS_KM**2, -1, 1)
        )
        km[~limits.allow(km, start[segment] - end)] = np.inf
        chain = km[chain_tails].argmin()
        if km[chain_tails[chain]] < np.inf:
            predecessors[segment], link_km[segment], chain_tails[chain] = (
                chain_tails[chain],
                km[chain_tails[chain]],
                segment,
            )
            longest_links[chain] = max(longest_links[chain], segment, key=link_km.item)
            continue
        gain = link_km[longest_links] / 2 - km[predecessors[longest_links]]
        if gain.max() > 0:
            mislinked = longest_links[gain.argmax()]
            predecessors[segment], link_km[segment] = (
                predecessors[mislinked],
                km[predecessors[mislinked]],
            )
            predecessors[mislinked], link_km[mislinked] = mislinked, 0
        chain_tails.append(segment)
        longest_links.append(segment)
    chains = {}
    for segment, predecessor in zip(columns["piece"], predecessors):
        chains[segment] = chains.get(columns["piece"][predecessor], segment)
    return chains


def compute_spark_chains(
    spark, segments: pa.Table, limits: StepLimits
) -> dict[int, int]:
    rows = (
        chain_segments(spark.createDataFrame(segments), math.inf, limits)
        .select("piece", "chain")
        .collect()
    )
    assert len(rows) == len(segments)
    return dict(rows)


def test_reconstructs_tracks_of_1000_vessels_sharing_one_mmsi(spark):
    segments = make_track_segments(1000, 13, 7 * DAY, 500.0, 0.999)
    actual = compute_spark_chains(spark, segments, CRUISING_LIMITS)
    expected = compute_reference_chains(segments, CRUISING_LIMITS)
    mismatch_count = sum(
        chain != segment - segment % 13 for segment, chain in actual.items()
    )
    assert mismatch_count == 0
    assert actual == expected


@pytest.mark.parametrize(
    "limits, km, covered",
    [
        (HIGH_CONFIDENCE_LIMITS, 60.0, 0.0),
        (HIGH_CONFIDENCE_LIMITS, 400.0, 0.8),
        (CRUISING_LIMITS, 60.0, 0.0),
    ],
)
def test_dense_period_with_gaps_matches_unpartitioned_reference(
    spark, limits, km, covered
):
    segments = make_track_segments(2000, 5, (5 if covered else 2) * HOUR, km, covered)
    segments = segments.filter(np.random.default_rng(2).random(len(segments)) < 0.7)
    actual = compute_spark_chains(spark, segments, limits)
    expected = compute_reference_chains(segments, limits)
    mismatch_count = sum(
        actual[segment] != chain for segment, chain in expected.items()
    )
    assert mismatch_count == 0
