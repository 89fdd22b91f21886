"""Find near-duplicate embeddings with an exact metric range join.

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance r. Each vector is assigned to the cell
of its nearest pivot (its home cell). By the triangle inequality, it can have a neighbour in another cell only if that
cell's pivot is at most 2r farther than its own, so it is replicated only to such cells, as in ClusterJoin (Das Sarma,
He and Chaudhuri, VLDB 2014). Cells are then joined independently. Pivots affect only the cost: vectors in tight, well
separated clusters are rarely replicated, while vectors spread evenly over many dimensions are near every boundary, and
the work approaches that of a full blocked matrix product. In that case more pivots only add replication, so the pivot
count is chosen by estimating the cost on a sample.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    first,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    unhex,
    when,
    xxhash64,
)

from wakeline.errors import InputError
from wakeline.llm.components import LINK_STATS_SCHEMA, LinkAccumulator, merge_link_stats
from wakeline.llm.frames import hash_sample, prepare_lookup, materialise_with_cleanup
from wakeline.llm.workers import prepare_workers
from wakeline.partitioning import repartition_by_keys
from wakeline.sources.scratch import materialise

# Maximum number of matrix elements in the broadcast pivots and in each side of a comparison task.
MAX_MATRIX_ELEMENTS = 2**22
DOT_PRODUCTS_PER_BATCH = 2**20
TILES_PER_BATCH = 2
COST_SAMPLE_ROWS = 256
# Approximate cost of replicating a vector to another cell, measured in vector comparisons.
REPLICATION_COST = 2000
# Well above the rounding error of a distance, so rounding never excludes a required candidate cell.
DISTANCE_TOLERANCE = 1e-6
FLOAT32_EPSILON = float(np.finfo(np.float32).eps)


@dataclass(frozen=True)
class RangeJoinSettings:
    """Settings for the range join. Vectors are linked if their cosine similarity is at least ``min_cosine``.

    ``cell_rows`` (minimum rows per cell) and ``tile_rows`` (maximum rows per tile) affect only partitioning.
    """

    min_cosine: float = 0.9
    cell_rows: int = 2048
    tile_rows: int = 16_384

    def __post_init__(self) -> None:
        if not -1 <= self.min_cosine <= 1 or min(self.cell_rows, self.tile_rows) < 1:
            raise InputError(
                f"min_cosine must be from -1 to 1, and the row counts positive: {self}"
            )


def find_embedding_groups(
    vectors: DataFrame, settings: RangeJoinSettings = RangeJoinSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Cosine similarity on ``embedding`` is computed in double precision, and the threshold is inclusive. ``n_links`` is
    the number of other directly linked rows, ``component_id`` is the smallest id in the connected component, and
    ``kept`` is true if that is the row's own id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are vectors of
    different dimensions. Identical vectors, including duplicate rows, are linked and are deduplicated before
    comparison. A row with a null id is linked as usual, but never supplies the component id and is not kept. Other
    columns are ignored. Empty input produces an empty result.
    """
    prepare_workers(vectors.sparkSession)
    embedding = col("embedding").cast("array<double>")
    is_valid = forall(embedding, lambda x: F.abs(x) < math.inf) & exists(
        embedding, lambda x: x != 0
    )
    digest = when(is_valid, unhex(sha2(col("embedding").cast("string"), 256)))

    def build_groups() -> DataFrame:
        rows = materialise(
            vectors.select(
                col("vec_id").cast("long"), "embedding", digest.alias("digest")
            )
        )
        nodes = materialise(
            rows.filter(col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                first("embedding").alias("embedding"),
                F.count("*").alias("weight"),
                F.min("vec_id").alias("first"),
            )
            .withColumns(
                {"node": monotonically_increasing_id(), "dims": F.size("embedding")}
            )
        )
        groups = merge_link_stats(
            _join_cells(_assign_cells(nodes, settings), settings), nodes
        )
        link_stats = nodes.join(groups, "node", "left").select(
            "digest",
            (col("weight") - 1 + coalesce("reach", lit(0))).alias("n_links"),
            coalesce("group_first", "first").alias("group_first"),
        )
        component_id = coalesce("group_first", "vec_id")
        return rows.join(
            materialise(link_stats.filter("n_links > 0")), "digest", "left"
        ).select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (col("vec_id") == component_id).eqNullSafe(True).alias("kept"),
        )

    return materialise_with_cleanup(vectors.sparkSession, build_groups)


def find_candidate_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Return each vector's home cell, then the higher-indexed cells that may contain a neighbour within ``radius``.

    Replicating only to higher-indexed cells ensures that each cross-cell pair is compared exactly once. Cells that pass
    the triangle inequality are still pruned if the hyperplane bisecting the two pivots is farther than ``radius``.
    """
    distances = _pairwise_distances(unit_vectors, pivots)
    home_cells = distances.argmin(axis=1)
    home_distances = distances.min(axis=1, keepdims=True)
    is_candidate = distances - home_distances <= 2 * radius + DISTANCE_TOLERANCE
    is_candidate &= (
        distances**2 - home_distances**2
        <= 2 * radius * _pairwise_distances(pivots[home_cells], pivots)
        + DISTANCE_TOLERANCE
    )
    return [
        home_cell + np.flatnonzero(mask[home_cell:])
        for home_cell, mask in zip(home_cells, is_candidate)
    ]


def select_min_cost_pivots(
    pivots: np.ndarray, sample: np.ndarray, radius: float, count: int, fewest: int
) -> np.ndarray:
    """Return the prefix of ``pivots`` with the lowest estimated join cost, halving its length down to ``fewest``.

    The home and replicated vector counts per cell are extrapolated from ``sample`` to ``count`` vectors.
    """

    def estimate_cost(subset: np.ndarray) -> float:
        assignments = [
            cells
            for batch in _split_into_batches(np.arange(len(sample)), len(subset))
            for cells in find_candidate_cells(sample[batch], subset, radius)
        ]
        home_counts = np.bincount(
            [cells[0] for cells in assignments], minlength=len(subset)
        )
        assigned_cells = np.concatenate(assignments)
        n_comparisons = (
            (home_counts[assigned_cells].sum() - len(sample)) * count / len(sample)
        )
        return n_comparisons + len(assigned_cells) * REPLICATION_COST

    sizes = sorted(
        {
            max(len(pivots) >> halvings, fewest)
            for halvings in range(len(pivots).bit_length())
        }
    )
    return min((pivots[:size] for size in sizes), key=estimate_cost)


def _compute_pivots(
    nodes: DataFrame, radius: float, settings: RangeJoinSettings
) -> dict[int, np.ndarray]:
    """Return normalised pivots for each embedding dimension found in a bounded sample."""
    count, dims = nodes.agg(F.count("*"), F.max("dims")).first()
    max_vectors = max(MAX_MATRIX_ELEMENTS // (dims or 1), 1)
    max_pivots = max(min(math.ceil(count / settings.cell_rows), max_vectors), 1)
    min_pivots = max(
        math.ceil(count / settings.tile_rows),
        2 * nodes.sparkSession.sparkContext.defaultParallelism,
    )
    sample = hash_sample(
        nodes, max_pivots + min(COST_SAMPLE_ROWS, max_vectors), col("digest")
    ).select("digest", "embedding")
    sample = sample.toArrow().sort_by("digest")["embedding"].combine_chunks()
    candidate_pivots, cost_samples = (
        {
            dims: _l2_normalise(split.take(rows))
            for dims, rows in _group_by_dimension(split).items()
        }
        for split in (sample[:max_pivots], sample[max_pivots:])
    )
    return {
        dims: (
            select_min_cost_pivots(
                pivots, cost_samples[dims], radius, count, min_pivots
            )
            if dims in cost_samples
            else pivots
        )
        for dims, pivots in candidate_pivots.items()
    }


def _assign_cells(nodes: DataFrame, settings: RangeJoinSettings) -> DataFrame:
    """Return one row per distinct vector and ``cell``, covering its home cell and every cell it is replicated to."""
    radius = math.sqrt(2 - 2 * settings.min_cosine)
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(
        _compute_pivots(nodes, radius, settings)
    )

    @arrow_udf("array<long>")
    def find_cells(vectors: pa.Array) -> pa.Array:
        assignments = [np.zeros(1, np.int64)] * len(vectors)
        for dims, rows in _group_by_dimension(vectors).items():
            if (pivots := broadcast_pivots.value.get(dims)) is not None:
                for batch in _split_into_batches(rows, max(len(pivots), dims)):
                    for row, cells in zip(
                        batch,
                        find_candidate_cells(
                            _l2_normalise(vectors.take(batch)), pivots, radius
                        ),
                    ):
                        assignments[row] = cells
        return pa.array(assignments, pa.list_(pa.int64()))

    assigned_nodes = materialise(
        nodes.select(
            "node",
            "weight",
            "dims",
            "embedding",
            find_cells("embedding").alias("cells"),
        )
    )
    assigned_nodes = assigned_nodes.select(
        "*", posexplode("cells").alias("place", "cell")
    )
    return assigned_nodes.withColumn("is_home", col("place") == 0).drop(
        "cells", "place"
    )


def _join_cells(assigned_nodes: DataFrame, settings: RangeJoinSettings) -> DataFrame:
    """Compute link statistics for all cells.

    Each task compares one tile of a cell's home vectors with one batch of all the vectors assigned to that cell.
    """

    def count_splits(n_rows: Column, max_rows: int) -> Column:
        return ceil(
            greatest(n_rows / max_rows, n_rows * col("dims") / MAX_MATRIX_ELEMENTS)
        )

    def assign_bucket(count: str) -> Column:
        return pmod(xxhash64("node"), count)

    def explode_buckets(count: str) -> Column:
        return explode(sequence(lit(0), col(count) - 1))

    split_counts = assigned_nodes.groupBy("dims", "cell").agg(
        count_splits(count_if("is_home"), settings.tile_rows).alias("tiles"),
        count_splits(F.count("*"), settings.tile_rows * TILES_PER_BATCH).alias("lots"),
    )
    joined = assigned_nodes.join(
        prepare_lookup(split_counts.filter("tiles > 0")), ["dims", "cell"]
    )
    home_nodes = joined.filter("is_home").withColumns(
        {
            "tile": assign_bucket("tiles"),
            "lot": explode_buckets("lots"),
            "in_tile": lit(True),
        }
    )
    probes = joined.withColumns(
        {
            "tile": explode_buckets("tiles"),
            "lot": assign_bucket("lots"),
            "in_tile": lit(False),
        }
    )
    group_keys = ["dims", "cell", "tile", "lot"]

    def compare(rows: pa.Table) -> pa.Table:
        return _compare_vectors(rows.sort_by("node"), settings.min_cosine)

    operands = home_nodes.unionByName(probes).drop("tiles", "lots")
    return (
        repartition_by_keys(operands, *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(compare, LINK_STATS_SCHEMA)
    )


def _compare_vectors(rows: pa.Table, min_cosine: float) -> pa.Table:
    """Compute link statistics, prefiltering in float32 with a worst-case error margin and verifying in float64."""
    nodes, in_tile, is_home = (
        rows[name].to_numpy() for name in ("node", "in_tile", "is_home")
    )
    unit_vectors = _l2_normalise(rows["embedding"].combine_chunks())
    accumulator = LinkAccumulator(rows)
    vectors_f32 = unit_vectors.astype(np.float32)
    min_cosine_f32 = min_cosine - (unit_vectors.shape[1] + 2) * FLOAT32_EPSILON
    block_size = math.isqrt(DOT_PRODUCTS_PER_BATCH)
    for probes, targets in product(
        _split_into_batches(np.flatnonzero(~in_tile), block_size),
        _split_into_batches(np.flatnonzero(in_tile), block_size),
    ):
        candidates = probes[
            (vectors_f32[probes] @ vectors_f32[targets].T).max(axis=1) >= min_cosine_f32
        ]
        matches = np.flatnonzero(
            unit_vectors[candidates] @ unit_vectors[targets].T >= min_cosine
        )
        probe_idx = candidates[matches // len(targets)]
        target_idx = targets[matches % len(targets)]
        # Home vectors appear on both sides, so drop self-pairs and mirrored duplicates.
        is_unique_pair = ~is_home[probe_idx] | (nodes[probe_idx] > nodes[target_idx])
        accumulator.add(probe_idx[is_unique_pair], target_idx[is_unique_pair])
    return accumulator.table()


def _group_by_dimension(vectors: pa.ListArray) -> dict[int, np.ndarray]:
    lengths = vectors.value_lengths().to_numpy()
    return {
        int(length): np.flatnonzero(lengths == length) for length in np.unique(lengths)
    }


def _split_into_batches(rows: np.ndarray, products_per_row: int) -> list[np.ndarray]:
    batch_size = max(DOT_PRODUCTS_PER_BATCH // max(products_per_row, 1), 1)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def _l2_normalise(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise vectors of equal dimension, scaling by a power of two first to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pairwise_distances(
    unit_vectors: np.ndarray, other_vectors: np.ndarray
) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (unit_vectors @ other_vectors.T), 0))
