"""Link track segments into chains that a single physical vessel could have sailed.

A segment has an ID ``piece`` within its ``mmsi``, a ``start`` and an ``end`` in seconds, and an ``origin`` and a
``destination`` as Earth-centred points in km. A chain can itself be used as a segment, so long tracks are built up
from short periods. Every reachable chain tail is a candidate for each segment, so the result is independent of
partitioning: a skewed period is split across tasks only along boundaries that no step can cross.
"""

import math
import sys
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, max_by, min_by, struct, transform

from wakeline.functions.geo import EARTH_RADIUS_KM, KM_PER_NAUTICAL_MILE
from wakeline.functions.times import HOUR
from wakeline.partitioning import repartition_by_keys
from wakeline.sources.scratch import broadcast_if_small, materialise

# Pickle this module by value with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target segments per batch (``lot``) when packing a skewed period's connected components. Components are never split.
PIECES_PER_LOT = 768

# Search chain tails within this radius first; fall back to a full scan only if none match.
_NEARBY_KM = 250.0
_ROUNDING_KM = 0.01
_PERIOD = ["mmsi", "period"]


@dataclass(frozen=True)
class StepLimits:
    """Speed, time and distance limits for a step from the end of one segment to the start of the next."""

    knots: float
    slack_km: float
    seconds: float = math.inf
    km: float = math.inf

    def reach_km(self, seconds: np.ndarray | Column) -> np.ndarray | Column:
        """Return the maximum distance a vessel can travel in ``seconds``, including slack."""
        return self.slack_km + seconds * (self.knots * KM_PER_NAUTICAL_MILE / HOUR)

    def allow(self, km: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        return (
            (seconds >= 0)
            & (seconds <= self.seconds)
            & (km <= np.minimum(self.reach_km(seconds), self.km))
        )


def chain_segments(
    segments: DataFrame, period_seconds: float, limits: StepLimits
) -> DataFrame:
    """Link segments within each MMSI and period, adding ``chain`` (the chain's first segment ID) and ``step_km``.

    All segments of a period that steps could connect go to one task; without a km limit, that is the whole period.
    """

    def link_batch(batch: pa.Table) -> pa.Table:
        ordered = batch.sort_by([("start", "ascending"), ("piece", "ascending")])
        roots, step_km = _find_predecessors(ordered, limits)
        for segment in range(len(roots)):
            roots[segment] = roots[roots[segment]]
        return ordered.append_column(
            "chain", ordered["piece"].take(roots)
        ).append_column("step_km", [step_km])

    batched = _with_component_ids(
        materialise(
            segments.withColumn("period", floor(col("start") / period_seconds))
        ),
        limits,
    )
    schema = batched.withColumns({"chain": col("piece"), "step_km": lit(0.0)}).schema
    linked = (
        repartition_by_keys(batched, *_PERIOD, "lot")
        .groupBy(*_PERIOD, "lot")
        .applyInArrow(link_batch, schema)
    )
    return materialise(linked.drop("lot"))


def collapse_chains(chained: DataFrame, agg_exprs: Mapping[str, Column]) -> DataFrame:
    """Collapse each chain into one segment with its endpoints and the given aggregates."""
    return chained.groupBy("mmsi", col("chain").alias("piece")).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        min_by("origin", struct("start", "piece")).alias("origin"),
        max_by("destination", struct("end", "piece")).alias("destination"),
        *[expr.alias(name) for name, expr in agg_exprs.items()],
    )


def _with_component_ids(segments: DataFrame, limits: StepLimits) -> DataFrame:
    """Add a batch ID, ``lot``, to materialised segments so that no valid step crosses batches within a period."""
    single_batch = segments.withColumn("lot", lit(0))
    batch_size = PIECES_PER_LOT
    if math.isinf(limits.km):
        return single_batch
    skewed_periods = broadcast_if_small(
        segments.groupBy(*_PERIOD).count().filter(col("count") > batch_size)
    )
    if skewed_periods.isEmpty():
        return single_batch

    def point_to_tile(point: str) -> Column:
        return transform(point, lambda coord: floor(coord / (limits.km + _ROUNDING_KM)))

    def assign_batches(routes: pa.Table) -> pa.Table:
        components = _label_connected_tiles(
            *(
                list(map(tuple, routes[name].to_pylist()))
                for name in ("from_tile", "to_tile")
            )
        )
        sizes = Counter()
        for component, count in zip(components, routes["count"].to_pylist()):
            sizes[component] += count
        offsets = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
        return routes.append_column(
            "lot",
            pa.array(
                [offsets[component] // batch_size for component in components],
                pa.int32(),
            ),
        )

    tiled = segments.withColumns(
        {"from_tile": point_to_tile("origin"), "to_tile": point_to_tile("destination")}
    )
    route_key = [*_PERIOD, "from_tile", "to_tile"]
    routes = tiled.join(skewed_periods, _PERIOD, "semi").groupBy(*route_key).count()
    batch_ids = (
        repartition_by_keys(routes, *_PERIOD)
        .groupBy(*_PERIOD)
        .applyInArrow(assign_batches, routes.withColumn("lot", lit(0)).schema)
    )
    return (
        tiled.join(broadcast_if_small(batch_ids), route_key, "left")
        .select(*segments.columns, "lot")
        .fillna(0, "lot")
    )


def _label_connected_tiles(
    from_tiles: list[tuple], to_tiles: list[tuple]
) -> list[tuple]:
    """Label each tile-to-tile route with the root tile of its connected component, using union-find."""
    parent = {tile: tile for tile in from_tiles}

    def find_root(tile: tuple) -> tuple:
        while parent[tile] != tile:
            parent[tile] = parent[parent[tile]]
            tile = parent[tile]
        return tile

    for from_tile, to_tile in zip(from_tiles, to_tiles):
        for neighbour in product(*((coord - 1, coord, coord + 1) for coord in to_tile)):
            if neighbour in parent:
                parent[find_root(neighbour)] = find_root(from_tile)
    return [find_root(tile) for tile in from_tiles]


class _ChainSpatialIndex:
    """Grid index mapping each tile to the chains with a segment ending within ``radius_km`` of it."""

    def __init__(self, radius_km: float):
        self._km = radius_km + _ROUNDING_KM
        self._tiles = defaultdict(set)
        self.count = 0

    def add(self, chain: int, point: np.ndarray) -> None:
        self.count = max(self.count, chain + 1)
        for tile in product(
            *((coord, coord + 1) for coord in self._tile(point - self._km))
        ):
            self._tiles[tile].add(chain)

    def around(self, point: np.ndarray) -> np.ndarray:
        """Return candidate chains that may have a segment ending within the radius of ``point``, oldest first."""
        return np.sort(np.fromiter(self._tiles.get(self._tile(point), ()), int))

    def _tile(self, point: np.ndarray) -> tuple[int, ...]:
        return tuple(math.floor(coord / (2 * self._km)) for coord in point.tolist())


def _find_predecessors(
    segments: pa.Table, limits: StepLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's predecessor index (its own if it starts a chain) and the step distance in km.

    Segments must be sorted by time. Each is linked to the nearest chain tail within the limits, which can mistake a
    new vessel for one that has paused reporting. To correct this, a segment that matches no tail takes over a chain's
    history before its longest step, provided it can be linked there at less than half that step's distance.
    """
    start = segments["start"].to_numpy()
    end = segments["end"].to_numpy()
    origin, destination = (
        segments[name].combine_chunks().flatten().to_numpy().reshape(-1, 3)
        for name in ("origin", "destination")
    )
    unit_origin = origin / EARTH_RADIUS_KM
    unit_destination = destination / EARTH_RADIUS_KM

    def compute_step_km(segment: int, prior_segments: np.ndarray) -> np.ndarray:
        cosines = np.einsum(
            "k,jk->j",
            unit_origin[segment],
            unit_destination.take(prior_segments, axis=0),
        )
        km = EARTH_RADIUS_KM * np.arccos(cosines.clip(-1, 1))
        return np.where(
            limits.allow(km, start[segment] - end[prior_segments]), km, np.inf
        )

    predecessor = np.arange(len(segments))
    step_km = np.zeros(len(segments))
    chain_tail = np.zeros(len(segments), int)
    after_longest_step = np.zeros(len(segments), int)
    spatial_index = _ChainSpatialIndex(min(limits.km, _NEARBY_KM))
    for segment in range(len(segments)):
        candidates = spatial_index.around(origin[segment])
        km = compute_step_km(segment, chain_tail[candidates])
        if km.min(initial=limits.km) > _NEARBY_KM:
            candidates, km = np.arange(spatial_index.count), compute_step_km(
                segment, chain_tail[: spatial_index.count]
            )
        if (min_km := km.min(initial=np.inf)) < np.inf:
            chain = int(candidates[km.argmin()])
            predecessor[segment], step_km[segment] = chain_tail[chain], min_km
            if min_km > step_km[after_longest_step[chain]]:
                after_longest_step[chain] = segment
        else:
            chain = spatial_index.count
            split_points = after_longest_step[candidates]
            km = compute_step_km(segment, predecessor[split_points])
            gain = step_km[split_points] / 2 - km
            if gain.max(initial=0) > 0:
                split_at = split_points[gain.argmax()]
                predecessor[segment], predecessor[split_at], step_km[split_at] = (
                    predecessor[split_at],
                    split_at,
                    0,
                )
                step_km[segment] = km[gain.argmax()]
            after_longest_step[chain] = segment
        chain_tail[chain] = segment
        spatial_index.add(chain, destination[segment])
    return predecessor, step_km
