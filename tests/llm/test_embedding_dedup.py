import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    to_sorted_tuples,
    brute_force_components,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql, write_parquet
from wakeline.llm import queries, queries_sql
from wakeline.llm.embedding_dedup import (
    RangeJoinSettings,
    find_candidate_cells,
    select_min_cost_pivots,
    find_embedding_groups,
)

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 6,
    *([invalid, 1, 1, 1, 1, 1] for invalid in (None, math.nan, math.inf)),
] * 2


def make_embedding_rows(vectors: list) -> list[dict]:
    return [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]


def make_clustered_vectors(count: int, cluster_std: float, dims: int = 6) -> np.ndarray:
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(25, dims))
    return centres[
        np.maximum(rng.integers(-12, 25, count), 0)
    ] + cluster_std * rng.normal(size=(count, dims))


def brute_force_groups(rows: list[dict]) -> list[tuple]:
    def normalise(vector: list | None) -> list | None:
        is_valid = (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )
        return [x / math.hypot(*vector) for x in vector] if is_valid else None

    def are_linked(i: int, j: int) -> bool:
        a, b = unit_vectors[i], unit_vectors[j]
        return (
            bool(a and b)
            and len(a) == len(b)
            and math.fsum(x * y for x, y in zip(a, b)) >= 0.9
        )

    unit_vectors = [normalise(row["embedding"]) for row in rows]
    ids = [row["vec_id"] for row in rows]
    groups = brute_force_components(ids, are_linked)
    return to_sorted_tuples(
        (vec_id, degree, min_id, vec_id is not None and vec_id == min_id)
        for vec_id, (degree, min_id) in zip(ids, groups)
    )


@pytest.mark.parametrize(
    "settings", [RangeJoinSettings(), RangeJoinSettings(cell_rows=20, tile_rows=6)]
)
def test_links_and_components_match_brute_force(spark, settings):
    vectors = make_clustered_vectors(400, 0.25).tolist()
    arc = [[math.cos(0.4 * step), math.sin(0.4 * step)] for step in range(10)]
    scaled = [[x * factor for x in vectors[5]] for factor in (1, 1, 1e-300, 1e300, -1)]
    rows = make_embedding_rows([*INVALID_VECTORS, *vectors, *arc, *scaled])
    rows += [
        rows[20],
        rows[0],
        {"vec_id": None, "embedding": vectors[9]},
        {"vec_id": None, "embedding": None},
    ]
    actual = find_embedding_groups(
        add_conflicting_columns(table(spark, rows, EMBEDDINGS_SCHEMA)), settings
    ).collect()
    assert to_sorted_tuples(actual) == brute_force_groups(rows)


def test_query_matches_reference_sql_in_single_precision(spark, tmp_path):
    schema = EMBEDDINGS_SCHEMA.set(1, pa.field("embedding", pa.list_(pa.float32())))
    write_parquet(
        tmp_path / "embeddings.parquet",
        make_embedding_rows(
            [*make_clustered_vectors(300, 0.3, 64).tolist(), *INVALID_VECTORS]
        ),
        schema,
    )
    expected = run_sql(queries_sql.EMBEDDING_DUPLICATES, str(tmp_path))
    assert_same_rows(queries.embedding_duplicates(spark, str(tmp_path)), expected)


def test_well_separated_clusters_are_not_replicated_across_cells():
    vectors = make_clustered_vectors(2000, 0.05, 64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    pivots = vectors[
        [row for row in range(2000) if not (vectors[:row] @ vectors[row] > 0.9).any()]
    ]
    assert (
        len(pivots) == 25
        and max(map(len, find_candidate_cells(vectors, pivots, math.sqrt(0.2)))) == 1
    )


@pytest.mark.parametrize(("dims", "are_kept"), [(3, True), (64, False)])
def test_extra_pivots_are_kept_only_if_they_improve_pruning(dims, are_kept):
    vectors = np.random.default_rng(dims).normal(size=(512, dims))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    pivots = select_min_cost_pivots(
        vectors[:256], vectors[256:], math.sqrt(0.2), count=500_000, fewest=4
    )
    assert len(pivots) >= 16 if are_kept else len(pivots) < 32


def test_cosines_near_threshold_are_compared_in_double_precision(spark):
    cosines = [0.9 + 1e-12, 0.9 - 1e-12] * 10
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))[0].reshape(
        20, 2, 40
    )
    pairs = [
        (x, cosine * x + math.sqrt(1 - cosine**2) * y)
        for cosine, (x, y) in zip(cosines, axes)
    ]
    actual = find_embedding_groups(
        table(
            spark,
            make_embedding_rows(np.concatenate(pairs).tolist()),
            EMBEDDINGS_SCHEMA,
        )
    ).collect()
    assert [row.n_links for row in sorted(actual)] == [1, 1, 0, 0] * 10


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS])
def test_handles_tables_without_valid_vectors(spark, vectors):
    actual = find_embedding_groups(
        table(spark, make_embedding_rows(vectors), EMBEDDINGS_SCHEMA)
    ).collect()
    assert sorted(actual) == [
        (vec_id, 0, vec_id, True) for vec_id in range(len(vectors))
    ]
