"""Telling apart the hulls that report under one vessel id.

Ids that keep jumping are found first, and only their reports are tracked. Reports are reduced to sightings, which
are chained in three steps: into close-knit stretches within a day, those into tracks within a week, and those
into whole tracks. A track is a hull if the id keeps returning to it and its points hang together, however seldom
it reports. Only the last step gathers an id in one task, and by then just the ends of each weekly track.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    lit,
    struct,
    when,
    xxhash64,
)

from wakeline.functions.aggregates import build_aggregates
from wakeline.functions.geo import (
    distance_km,
    to_ecef_km,
    floor_to_grid,
    has_valid_coordinates,
)
from wakeline.functions.times import DAY, HOUR, WEEK, utc_day
from wakeline.operators.chaining import StepLimits, chain_segments, collapse_chains
from wakeline.operators.cleaning import filter_valid_keys, with_finite_measures
from wakeline.operators.ordering import with_group_running_total
from wakeline.operators.tracks import MAX_SPEED_KNOTS, impossible_jumps
from wakeline.sources.scratch import broadcast_if_small, materialise

# One stray fix makes two jumps, so an id is suspect from three.
MIN_SUSPECT_JUMPS = 3

# A sighting is all reports of an id in one minute and one small cell; the slack covers that rounding.
SIGHTING_SECONDS = 60
SIGHTING_DEGREES = 0.01
DISTANCE_TOLERANCE_KM = 5.0

# A step this short in time and distance is taken to be made by one hull. Stray fixes make hardly any.
CONFIDENT_STEP_SECONDS = 6 * HOUR
CONFIDENT_STEP_KM = 100.0
MIN_CONFIDENT_STEPS = 2
# Longer steps must be possible at a speed that a vessel can keep up; at top speed, a week would reach anywhere.
CRUISING_KNOTS = 20.0
# A lone jump to a track within a week is a spell of false positions, which detection should still see.
MIN_WEEKLY_JUMPS_TO_HULL = 2
# A hull that reports too seldom for sure steps shows as a track that the id jumps to again and again, after a few
# sightings at most, and whose own steps are a small share of those jumps. Stray fixes lie about as far from each
# other as from the vessel.
MIN_RETURNS = 5
MAX_SIGHTINGS_PER_RETURN = 3
MAX_STEP_TO_JUMP_RATIO = 0.2


def split_shared_ids(
    reports: DataFrame, max_knots: float = MAX_SPEED_KNOTS
) -> DataFrame:
    """All keyed reports with ``hull_count``, the hulls found under their id, and ``hull_no``, from 1 by activity.

    Every report of an id with one hull is on hull 1. Under a shared id, stray fixes and reports without a position
    cannot be placed and get a null ``hull_no``.
    """
    sighted = with_finite_measures(filter_valid_keys(reports)).withColumn(
        "piece", _sighting_id()
    )
    suspect = sighted.join(
        broadcast_if_small(_find_suspect_ids(reports, max_knots)), "mmsi", "semi"
    )
    sightings = _aggregate_sightings(
        suspect, StepLimits(max_knots, DISTANCE_TOLERANCE_KM)
    )

    sure = StepLimits(
        max_knots, DISTANCE_TOLERANCE_KM, CONFIDENT_STEP_SECONDS, CONFIDENT_STEP_KM
    )
    cruising = StepLimits(min(max_knots, CRUISING_KNOTS), CONFIDENT_STEP_KM)
    totals = {
        name: F.sum(name)
        for name in ("points", "sightings", "jumps", "jump_km", "sure_steps")
    }
    totals["path_km"] = F.sum(col("path_km") + col("step_km"))
    by_day = chain_segments(sightings, DAY, sure)
    by_week = chain_segments(
        collapse_chains(by_day, {**totals, "sure_steps": count("*") - 1}),
        WEEK,
        cruising,
    )
    overall = chain_segments(collapse_chains(by_week, totals), math.inf, cruising)

    hulls = _identify_hulls(
        collapse_chains(overall, {**totals, "weekly_jumps": F.max("jumps")})
    )
    placed = hulls
    for chained in (overall, by_week, by_day):
        chains = placed.select("mmsi", col("piece").alias("chain"), "hull_no")
        placed = chained.join(chains, ["mmsi", "chain"]).select(
            "mmsi", "piece", "hull_no"
        )
    return (
        sighted.join(
            broadcast_if_small(
                hulls.filter("hull_no = 1").select("mmsi", "hull_count")
            ),
            "mmsi",
            "left",
        )
        .join(broadcast_if_small(placed), ["mmsi", "piece"], "left")
        .selectExpr(
            *reports.columns,
            "IF(hull_count IS NULL, 1, hull_no) AS hull_no",
            "coalesce(hull_count, 1) AS hull_count",
        )
    )


def aggregate_hull_days(split_reports: DataFrame) -> DataFrame:
    """The daily aggregates per id and hull. Reports that could not be placed form a row with a null ``hull_no``."""
    return split_reports.groupBy("mmsi", "hull_no", utc_day().alias("day")).agg(
        *build_aggregates()
    )


def _find_suspect_ids(reports: DataFrame, max_knots: float) -> DataFrame:
    jumps = impossible_jumps(reports, max_knots).groupBy("mmsi").count()
    return jumps.filter(col("count") >= MIN_SUSPECT_JUMPS).select("mmsi")


def _sighting_key_columns() -> dict[str, Column]:
    return {
        "start": floor(col("timestamp") / SIGHTING_SECONDS) * SIGHTING_SECONDS,
        "lat": floor_to_grid("lat", SIGHTING_DEGREES),
        "lon": floor_to_grid("lon", SIGHTING_DEGREES),
    }


def _sighting_id() -> Column:
    """Null without a real position. Exactly (0, 0) is what a receiver sends while it has no fix."""
    return when(
        has_valid_coordinates() & expr("lat != 0 OR lon != 0"),
        xxhash64(*_sighting_key_columns().values()),
    )


def _aggregate_sightings(sighted: DataFrame, possible: StepLimits) -> DataFrame:
    """Sightings as pieces, with their ``points``; ``jumps`` is 1 if the id's sighting before is out of reach."""
    sightings = materialise(
        sighted.filter("piece IS NOT NULL")
        .withColumns(_sighting_key_columns())
        .groupBy("mmsi", "piece", *_sighting_key_columns())
        .agg(count_distinct("timestamp").alias("points"))
    )
    in_turn = materialise(
        with_group_running_total(
            sightings, ["mmsi"], ["start", "piece"], lit(1), "turn"
        )
    )
    earlier = in_turn.select(
        "mmsi",
        (col("turn") + 1).alias("turn"),
        struct(*_sighting_key_columns()).alias("before"),
    )
    km = distance_km("before.lat", "before.lon", "lat", "lon")
    is_jump = km > possible.reach_km(expr("start - before.start"))
    origin = array(*to_ecef_km().values())
    facts = {
        "end": col("start"),
        "origin": origin,
        "destination": origin,
        "sightings": lit(1),
    }
    facts |= {
        "jumps": is_jump.cast("int"),
        "jump_km": when(is_jump, km),
        "path_km": lit(0.0),
    }
    described = in_turn.join(earlier, ["mmsi", "turn"], "left").withColumns(facts)
    return described.select("mmsi", "piece", "start", "points", *facts)


def _identify_hulls(tracks: DataFrame) -> DataFrame:
    """An id's busiest solid track is a hull, and so is every other one that the id keeps jumping to."""
    is_steady = expr(
        f"""jumps >= {MIN_RETURNS} AND sightings <= {MAX_SIGHTINGS_PER_RETURN} * jumps
        AND path_km * jumps <= {MAX_STEP_TO_JUMP_RATIO} * jump_km * (sightings - 1)"""
    )

    def by_activity(some: DataFrame) -> DataFrame:
        return materialise(
            with_group_running_total(
                some, ["mmsi"], [desc("points"), "start", "piece"], lit(1), "hull_no"
            )
        )

    solid = by_activity(
        materialise(
            tracks.filter((col("sure_steps") >= MIN_CONFIDENT_STEPS) | is_steady)
        )
    )
    hulls = by_activity(
        solid.filter(
            expr(f"hull_no = 1 OR weekly_jumps >= {MIN_WEEKLY_JUMPS_TO_HULL}")
            | is_steady
        )
    )
    shared = (
        hulls.groupBy("mmsi")
        .agg(expr("int(count(*)) AS hull_count"))
        .filter("hull_count > 1")
    )
    return hulls.join(broadcast_if_small(shared), "mmsi").selectExpr(
        "mmsi", "piece", "int(hull_no)", "hull_count"
    )
