"""NumPy routines that run on executors to build a random cut tree and score batches of vectors.

Based on Guha, Mishra, Roy and Schrijvers, "Robust Random Cut Forest Based Anomaly Detection on Streams"
(ICML 2016). A vector's anomaly score is the expected inverse depth at which it would be isolated if inserted
into a tree, averaged over all trees and normalised so that the depth of a balanced tree scores about 1. The
expectation has a closed form, so scoring is deterministic and does not modify the trees.
"""

import sys
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialise this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_COLUMNS = (
    "node int, node_path string, depth int, mass int, box_size double, "
    "cut_dimension int, cut_value double, left_child int, point array<double>"
)
SCORING_COLUMNS = (
    "tree",
    "node",
    "depth",
    "mass",
    "cut_dimension",
    "cut_value",
    "left_child",
    "point",
)

# Values are clipped to these bounds so that sums of ranges do not overflow in double or single precision.
_DOUBLE_BOUND = 1e300
_SINGLE_BOUND = 1e30
# Bits retained when rounding, out of the 53 significant bits of a double.
_MANTISSA_BITS = 42
# Scoring batch size, small enough for the working arrays to fit in the CPU cache.
_ROWS_PER_BATCH = 4096


class _TreeLevel(NamedTuple):
    """The nodes at one depth of a tree under construction."""

    path: list[str]
    depth: np.ndarray
    mass: np.ndarray
    box_size: np.ndarray
    dimension: np.ndarray
    cut: np.ndarray
    leaf_points: np.ndarray


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to matrix rows, rounded to about twelve significant digits.

    The last digits of a floating-point mean depend on row order, which must not affect point equality.
    """
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    mantissa, exponent = np.frexp(
        np.clip(lists.flatten().to_numpy(), -_DOUBLE_BOUND, _DOUBLE_BOUND)
    )
    return np.ldexp(
        np.rint(np.ldexp(mantissa, _MANTISSA_BITS)), exponent - _MANTISSA_BITS
    ).reshape(len(lists), -1)


def grow_tree(points: np.ndarray, rng: np.random.Generator) -> pa.Table:
    """Build one tree and return its nodes in breadth-first order. A node's right child is ``left_child + 1``.

    A node whose points are all equal is a leaf and stores that ``point``. Splits are vectorised per level:
    ``active_indices`` indexes the points that are still being split, grouped by node.
    """
    points = np.clip(points, -_DOUBLE_BOUND, _DOUBLE_BOUND)
    active_indices, mass, paths = np.arange(len(points)), np.array([len(points)]), ["T"]
    levels: list[_TreeLevel] = []
    while len(active_indices):
        starts = np.cumsum(mass) - mass
        active_points = points[active_indices]
        low = np.minimum.reduceat(active_points, starts)
        high = np.maximum.reduceat(active_points, starts)
        # Index random draws by each node's first point, so a change in one branch does not affect the others.
        size, dimension, cut = _choose_cuts(
            low, high, *rng.random((2, len(points)))[:, active_indices[starts]]
        )
        levels.append(
            _TreeLevel(
                paths,
                np.full(len(mass), len(levels)),
                mass,
                size,
                dimension,
                cut,
                low[size == 0],
            )
        )

        node = np.repeat(np.arange(len(mass)), mass)
        child = 2 * node + (
            active_points[np.arange(len(active_points)), dimension[node]] > cut[node]
        )
        is_split = size[node] > 0
        active_indices = active_indices[is_split][
            np.argsort(child[is_split], kind="stable")
        ]
        child_mass = np.bincount(child[is_split])
        children = np.flatnonzero(child_mass)
        mass, paths = child_mass[children], [
            paths[index // 2] + "LR"[index % 2] for index in children.tolist()
        ]
    return _build_node_table(
        _TreeLevel(*(np.concatenate(column) for column in zip(*levels)))
    )


def _choose_cuts(
    low: np.ndarray,
    high: np.ndarray,
    dimension_draw: np.ndarray,
    value_draw: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each bounding box's sum of ranges, a range-weighted random dimension and a uniform cut value in it.

    Both samples are clamped below their upper bound, so rounding never leaves one side of a cut empty.
    """
    cum_ranges = np.cumsum(high - low, axis=1)
    size = cum_ranges[:, -1]
    box_indices = np.arange(len(low))
    dimension = np.argmax(
        cum_ranges > np.minimum(dimension_draw * size, np.nextafter(size, 0))[:, None],
        axis=1,
    )
    lower = low[box_indices, dimension]
    upper = high[box_indices, dimension]
    return (
        size,
        dimension,
        np.minimum(lower + value_draw * (upper - lower), np.nextafter(upper, -np.inf)),
    )


def _build_node_table(nodes: _TreeLevel) -> pa.Table:
    is_leaf = nodes.box_size == 0
    point_offsets = np.append(0, np.cumsum(is_leaf)) * nodes.leaf_points.shape[1]
    return pa.table(
        {
            "node": pa.array(np.arange(len(is_leaf)), pa.int32()),
            "node_path": pa.array(nodes.path, pa.string()),
            "depth": pa.array(nodes.depth, pa.int32()),
            "mass": pa.array(nodes.mass, pa.int32()),
            "box_size": nodes.box_size,
            "cut_dimension": pa.array(nodes.dimension, pa.int32(), mask=is_leaf),
            "cut_value": pa.array(nodes.cut, mask=is_leaf),
            "left_child": pa.array(
                2 * np.cumsum(~is_leaf) - 1, pa.int32(), mask=is_leaf
            ),
            "point": pa.ListArray.from_arrays(
                point_offsets, nodes.leaf_points.ravel(), mask=pa.array(~is_leaf)
            ),
        }
    )


@dataclass(frozen=True)
class TreeArrays:
    """A forest's nodes as flat arrays for scoring. A leaf is its own child, and a root is its own parent."""

    roots: np.ndarray
    heights: np.ndarray
    left: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    mass: np.ndarray
    dimension: np.ndarray
    cut: np.ndarray
    origin: np.ndarray
    box: np.ndarray
    box_size: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> "TreeArrays":
        """Load one forest from its ``SCORING_COLUMNS``, rebuilding the bounding boxes bottom-up."""
        nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])

        def get_column(
            name: str, fill_value: float = 0, dtype: type = np.intp
        ) -> np.ndarray:
            return nodes[name].fill_null(fill_value).to_numpy().astype(dtype)

        indices = np.arange(len(nodes))
        depth = get_column("depth")
        mass = get_column("mass")
        is_internal = get_column("left_child") > 0
        left = np.where(
            is_internal,
            indices - get_column("node") + get_column("left_child"),
            indices,
        )
        parent = indices.copy()
        parent[left[is_internal]] = parent[left[is_internal] + 1] = indices[is_internal]

        leaf_points = to_matrix(nodes["point"].drop_null())
        origin = np.median(leaf_points[: mass[0]], axis=0)
        box = np.empty((len(nodes), 2 * len(origin)), np.float32)
        box[~is_internal] = _to_bounding_boxes(leaf_points, origin)
        for level in range(depth.max() - 1, -1, -1):
            internal_nodes = np.flatnonzero(is_internal & (depth == level))
            box[internal_nodes] = np.maximum(
                box[left[internal_nodes]], box[left[internal_nodes] + 1]
            )
        box_size = np.maximum(
            np.add(*np.hsplit(box, 2)).sum(axis=1, dtype=np.float64), 1 / _DOUBLE_BOUND
        )

        roots = np.flatnonzero(depth == 0)
        heights = np.maximum.reduceat(depth, roots)
        dimension = get_column("cut_dimension")
        cut = get_column("cut_value", np.inf, np.float64)
        return cls(
            roots,
            heights,
            left,
            parent,
            depth,
            mass,
            dimension,
            cut,
            origin,
            box,
            box_size,
        )

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """Return one anomaly score per row. Each score depends only on that row and the forest."""
        totals = np.zeros(len(vectors))
        for start in range(0, len(vectors), _ROWS_PER_BATCH):
            batch = np.ascontiguousarray(vectors[start : start + _ROWS_PER_BATCH])
            boxes = _to_bounding_boxes(batch, self.origin)
            for root, height in zip(self.roots, self.heights):
                totals[start : start + len(batch)] += self._inverse_depth(
                    self._leaves(root, height, batch), boxes
                )
        return totals / len(self.roots) * np.log2(self.mass[0] + 1)

    def _leaves(self, root: int, height: int, rows: np.ndarray) -> np.ndarray:
        """Traverse one tree and return the leaf index for each row."""
        node = np.full(len(rows), root)
        values = rows.ravel()
        row_starts = np.arange(len(rows)) * rows.shape[1]
        for _ in range(height):
            node = self.left[node] + (
                values[row_starts + self.dimension[node]] > self.cut[node]
            )
        return node

    def _inverse_depth(self, leaves: np.ndarray, boxes: np.ndarray) -> np.ndarray:
        """Compute each row's expected inverse depth, working from its leaf up to the root.

        A random cut through a node's bounding box, expanded to include the row, fails to isolate the row with
        probability size / expanded size; otherwise the row is isolated one level below that node. Reaching a leaf
        counts as descending among its duplicate points, so a single-point leaf gives the same depth either way
        and is skipped.
        """
        start_nodes = np.where(self.mass[leaves] == 1, self.parent[leaves], leaves)
        # Sort by descending depth so the active rows at each level form a slice and need no copying.
        order = np.argsort(-self.depth[start_nodes])
        rows_at_level = np.cumsum(np.bincount(self.depth[start_nodes])[::-1])[::-1]
        node = start_nodes[order]
        leaves = leaves[order]
        boxes = boxes.take(order, axis=0)
        expected = 1 / (self.depth[leaves] + np.log2(self.mass[leaves] + 1))
        for level, count in reversed(list(enumerate(rows_at_level))):
            box = self.box.take(node[:count], axis=0)
            size = self.box_size[node[:count]]
            expansion = np.subtract(
                boxes[:count], np.minimum(box, boxes[:count], out=box), out=box
            )
            descend_prob = size / (size + np.einsum("ij->i", expansion))
            expected[:count] = descend_prob * expected[:count] + (1 - descend_prob) / (
                level + 1
            )
            node[:count] = self.parent[node[:count]]
        inverse_depths = np.empty(len(order))
        inverse_depths[order] = expected
        return inverse_depths


def _to_bounding_boxes(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """Encode points as ``[upper, -lower]`` bounding boxes, so an element-wise maximum merges two boxes.

    Centring on a typical point keeps float32 precise enough, which halves the memory traffic.
    """
    centred = np.clip(points, -_DOUBLE_BOUND, _DOUBLE_BOUND) - origin
    corner = np.clip(centred, -_SINGLE_BOUND, _SINGLE_BOUND).astype(np.float32)
    return np.hstack([corner, -corner])
