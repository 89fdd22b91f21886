"""Fishing grounds: connected components of grid cells with fishing activity."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from wakeline.functions.geo import has_valid_coordinates
from wakeline.operators.cleaning import filter_valid_keys
from wakeline.sources.scratch import materialise

CELLS_PER_DEGREE = 4
GRID_COLUMNS = 360 * CELLS_PER_DEGREE
MIN_FISHING_POINTS = 3
TILE_CELLS = 64

# (row, column) offsets to four of a cell's eight neighbours; edges are undirected, so symmetry covers the rest.
NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def fishing_grounds(
    reports: DataFrame,
    min_points: int = MIN_FISHING_POINTS,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Return each fished quarter-degree cell with the south-west cell and size of its fishing ground.

    Connected components are first computed in parallel within square tiles. A second pass merges them along
    cross-tile edges, whose count is bounded by the grid rather than the data volume. Unlike label propagation,
    this takes two passes regardless of component diameter.
    """
    cells = materialise(_find_fished_cells(reports, min_points))
    tiled_cells = cells.withColumn(
        "tile",
        expr(
            f"(row_no div {tile_cells}) * {GRID_COLUMNS} + column_no div {tile_cells}"
        ),
    )
    neighbours_sql = ", ".join(
        f"(row_no + {row_offset}) * {GRID_COLUMNS} + pmod(column_no + {col_offset}, {GRID_COLUMNS})"
        for row_offset, col_offset in NEIGHBOUR_OFFSETS
    )
    edges = tiled_cells.selectExpr(
        "cell AS a", "tile", f"explode(array({neighbours_sql})) AS b"
    ).join(tiled_cells.selectExpr("cell AS b", "tile AS tile_b"), "b")
    tile_components = materialise(
        _find_connected_components(
            edges.filter("tile = tile_b").select("tile", "a", "b")
        )
    )

    cross_tile_edges = _relabel_components(
        _relabel_components(edges.filter("tile != tile_b"), "a", tile_components),
        "b",
        tile_components,
    )
    global_components = _find_connected_components(
        cross_tile_edges.selectExpr("0L AS tile", "a", "b").distinct()
    )

    labelled = _relabel_components(
        cells.withColumn("ground", col("cell")), "ground", tile_components
    )
    labelled = materialise(_relabel_components(labelled, "ground", global_components))
    return labelled.join(labelled.groupBy("ground").count(), "ground").selectExpr(
        f"row_no / {CELLS_PER_DEGREE} - 90 AS grid_lat",
        f"column_no / {CELLS_PER_DEGREE} - 180 AS grid_lon",
        "fishing_points",
        f"(ground div {GRID_COLUMNS}) / {CELLS_PER_DEGREE} - 90 AS ground_lat",
        f"(ground % {GRID_COLUMNS}) / {CELLS_PER_DEGREE} - 180 AS ground_lon",
        "count AS ground_cells",
    )


def _find_fished_cells(reports: DataFrame, min_points: int) -> DataFrame:
    """Return the grid cells with at least ``min_points`` distinct fishing reports.

    Cell IDs are assigned in row-major order from the south-west; a ground is identified by its lowest cell ID.
    """
    return (
        filter_valid_keys(reports)
        .filter(has_valid_coordinates())
        .filter("is_fishing > 0 AND is_fishing <= 1")
        .groupBy(
            expr(
                f"floor(lat * {CELLS_PER_DEGREE}) + {90 * CELLS_PER_DEGREE} AS row_no"
            ),
            expr(
                f"(floor(lon * {CELLS_PER_DEGREE}) + {180 * CELLS_PER_DEGREE}) % {GRID_COLUMNS} AS column_no"
            ),
        )
        .agg(expr("count(DISTINCT mmsi, timestamp) AS fishing_points"))
        .filter(col("fishing_points") >= min_points)
        .withColumn("cell", expr(f"row_no * {GRID_COLUMNS} + column_no"))
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (``member``) in a tile's edges to the smallest ID (``lowest``) in its component in that tile."""

    def union_find(tile_edges: pa.Table) -> pa.Table:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for a, b in zip(tile_edges["a"].to_pylist(), tile_edges["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
        return pa.table(
            {"member": list(parent), "lowest": [find_root(node) for node in parent]}
        )

    return edges.groupBy("tile").applyInArrow(
        union_find, "member bigint, lowest bigint"
    )


def _relabel_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    root_lookup = components.selectExpr(f"member AS {column}", "lowest")
    return (
        df.join(root_lookup, column, "left")
        .withColumn(column, coalesce("lowest", column))
        .drop("lowest")
    )
