"""Tests for tree construction and scoring against recursive and Monte Carlo reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from wakeline.forest.trees import TreeArrays, grow_tree

POINTS_STRATEGY = arrays(
    np.float64,
    array_shapes(min_dims=2, max_dims=2, max_side=12),
    elements=st.floats(allow_nan=False, allow_infinity=False)
    | st.sampled_from([0.0, 1.0, np.nextafter(1.0, 2.0)]),
)


def build_forest(points: np.ndarray, trees: int = 1) -> TreeArrays:
    node_tables = [
        grow_tree(points, np.random.default_rng(tree_id)) for tree_id in range(trees)
    ]
    tables_with_ids = [
        nodes.append_column("tree", pa.repeat(tree_id, len(nodes)))
        for tree_id, nodes in enumerate(node_tables)
    ]
    return TreeArrays.from_nodes(pa.concat_tables(tables_with_ids))


def depth_after_insertion(
    nodes: dict, points: np.ndarray, row: np.ndarray, rng: np.random.Generator
) -> float:
    """Return the row's depth after a simulated insertion, drawing a new cut at each visited node as in the paper."""
    path = "T"
    while True:
        low, high = points.min(axis=0), points.max(axis=0)
        expanded_low = np.minimum(low, row)
        expanded_high = np.maximum(high, row)
        if (ranges := expanded_high - expanded_low).any():
            axis = rng.choice(len(row), p=ranges / ranges.sum())
            if (
                not low[axis]
                <= rng.uniform(expanded_low[axis], expanded_high[axis])
                <= high[axis]
            ):
                return len(path)
        axis = nodes[path]["cut_dimension"]
        cut = nodes[path]["cut_value"]
        if axis is None:
            return len(path) - 1 + np.log2(len(points) + 1)
        points = points[(points[:, axis] > cut) == (row[axis] > cut)]
        path += "R" if row[axis] > cut else "L"


@given(POINTS_STRATEGY.map(lambda points: np.clip(points, -1e300, 1e300)))
@settings(deadline=None, database=None)
def test_node_statistics_match_subtree_points(points):
    nodes = {
        node["node_path"]: node
        for node in grow_tree(points, np.random.default_rng(1)).to_pylist()
    }

    def check_subtree(path: str, node_points: np.ndarray) -> None:
        node = nodes.pop(path)
        assert node["mass"] == len(node_points) > 0
        assert node["box_size"] == pytest.approx(np.ptp(node_points, axis=0).sum())
        if (node_points == node_points[0]).all():
            assert (node["cut_dimension"], node["cut_value"], node["point"]) == (
                None,
                None,
                node_points[0].tolist(),
            )
            return
        assert [nodes[path + side]["node"] for side in "LR"] == [
            node["left_child"],
            node["left_child"] + 1,
        ]
        left_mask = node_points[:, node["cut_dimension"]] <= node["cut_value"]
        check_subtree(path + "L", node_points[left_mask])
        check_subtree(path + "R", node_points[~left_mask])

    check_subtree("T", points)
    assert not nodes


def test_cut_dimensions_are_weighted_by_range_and_cut_values_are_uniform():
    corners = np.array([[0.0, 0.0, 5.0], [1.0, 3.0, 5.0]])
    roots = pa.concat_tables(
        grow_tree(corners, np.random.default_rng(seed))[:1] for seed in range(2000)
    ).to_pandas()
    assert roots.cut_dimension.value_counts(normalize=True).to_dict() == pytest.approx(
        {0: 0.25, 1: 0.75}, abs=0.04
    )
    quartiles = roots.cut_value[roots.cut_dimension == 1].quantile([0.25, 0.5, 0.75])
    assert quartiles.tolist() == pytest.approx([0.75, 1.5, 2.25], abs=0.15)


@pytest.mark.parametrize(
    "row", [[0.1, -0.2, 0.3], [4.0, 0.0, 0.0], [-30.0, 25.0, 1.0], [1.0, 1.0, 1.0]]
)
def test_score_matches_mean_of_simulated_insertions(row):
    rng = np.random.default_rng(5)
    points = np.vstack([rng.normal(size=(12, 3)), np.ones((3, 3))])
    nodes = {
        node["node_path"]: node
        for node in grow_tree(points, np.random.default_rng(0)).to_pylist()
    }
    mean_inverse_depth = np.mean(
        [
            1 / depth_after_insertion(nodes, points, np.array(row), rng)
            for _ in range(3000)
        ]
    )
    assert build_forest(points).score(np.array([row]))[0] == pytest.approx(
        mean_inverse_depth * np.log2(len(points) + 1), rel=0.03
    )


def test_deviation_in_constant_feature_increases_score():
    points = np.column_stack([np.random.default_rng(2).normal(size=64), np.zeros(64)])
    scores = build_forest(points, trees=10).score(
        np.array([[0.0, 0.0], [0.0, 1.0], [0.0, 100.0]])
    )
    assert scores[0] < scores[1] < scores[2]


def test_score_is_independent_of_other_rows_in_batch():
    rows = np.random.default_rng(3).normal(size=(5000, 18)) * np.logspace(0, 6, 18)
    forest = build_forest(rows[:64], trees=3)
    full_batch_scores = forest.score(rows)
    for start, stop in [(0, 1), (7, 10), (4090, 4107)]:
        assert (
            forest.score(rows[start:stop]).tolist()
            == full_batch_scores[start:stop].tolist()
        )


@given(POINTS_STRATEGY)
@settings(deadline=None, database=None)
def test_scores_are_finite_and_positive_for_any_finite_values(points):
    scores = build_forest(points[: len(points) // 2 + 1], trees=2).score(
        np.vstack([points, -points])
    )
    assert np.isfinite(scores).all() and (scores > 0).all()
