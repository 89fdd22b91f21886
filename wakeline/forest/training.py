"""Per-tree sampling and parallel tree training for tables of any size.

Rows are keyed by a ``forest`` column, so one pass can train a single model or one per gear type, month or setting.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, floor, greatest, lit, row_number

from wakeline.errors import InputError
from wakeline.forest.trees import NODE_COLUMNS, to_matrix, grow_tree
from wakeline.operators.sampling import DEFAULT_SEED
from wakeline.partitioning import repartition_by_keys
from wakeline.schema import quoted

NODE_SCHEMA = f"{NODE_COLUMNS}, tree int, forest string"

# A whole forest must fit in the memory of a single scoring task.
MAX_FOREST_BYTES = 512 * 2**20


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters and random seed. The defaults match the deployed vessel-day model."""

    num_trees: int = 100
    num_samples_per_tree: int = 256
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.num_trees < 1 or self.num_samples_per_tree < 1 or self.seed < 0:
            raise InputError(
                f"a forest needs a tree, a sample row and a seed that is not negative, got {self}"
            )

    def size_bound(self, feature_count: int) -> int:
        """Return an upper bound on a loaded forest's size in bytes, independent of the training table's size."""
        return self.num_trees * 2 * self.num_samples_per_tree * (8 * feature_count + 48)


def assemble_vector(features: Sequence[str]) -> Column:
    """Combine the feature columns, which must be non-null doubles, into a single array column."""
    return expr(f"array({', '.join(map(quoted, features))})")


def draw_samples(
    df: DataFrame, keys: Sequence[str], row_count: Column, settings: ForestSettings
) -> DataFrame:
    """Draw a uniform sample without replacement for each ``forest`` and ``tree``, with rows numbered by ``draw_no``.

    ``keys`` uniquely identify a row and ``row_count`` is the number of input rows for its forest. Sampling uses key
    hashes instead of random numbers, so it is deterministic regardless of row order or task retries.

    Rows are hashed into as many buckets (``lanes``) as possible while keeping the expected bucket size at least
    twice the sample size plus a margin; the probability of a bucket falling short of the sample size is below 1e-21.
    Each tree samples from one bucket, and unused buckets are dropped before the shuffle, so the rows shuffled per
    tree stay within a small multiple of the sample size however large the table is.
    """
    sample_size = settings.num_samples_per_tree
    max_tree_id = settings.num_trees - 1
    keys_sql = ", ".join(map(quoted, keys))
    sort_key = expr(f"xxhash64({settings.seed}, 'draw', tree, {keys_sql})")
    return (
        df.withColumn(
            "lanes", greatest(lit(1), floor(row_count / (2 * sample_size + 100)))
        )
        .withColumn(
            "lane", expr(f"pmod(xxhash64({settings.seed}, 'lane', {keys_sql}), lanes)")
        )
        .withColumn(
            "tree",
            expr(
                f"explode(IF(lane <= {max_tree_id}, sequence(lane, {max_tree_id}L, lanes), NULL))"
            ),
        )
        .withColumn("tree", expr("int(tree)"))
        .withColumn(
            "draw_no",
            row_number().over(
                Window.partitionBy("forest", "tree").orderBy(sort_key, *keys)
            ),
        )
        .filter(f"draw_no <= {sample_size}")
        .drop("lanes", "lane")
    )


def train_trees(
    samples: DataFrame, features: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Train the trees and return their node table. Each group is one tree's sample, so group size is bounded."""
    if settings.size_bound(len(features)) > MAX_FOREST_BYTES:
        raise InputError(
            f"{settings} with {len(features)} features gives a forest too large for one task to hold"
        )
    seed = settings.seed

    def fit_tree(key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
        forest, tree = key
        nodes = grow_tree(
            to_matrix(sample.sort_by("draw_no")["vector"]),
            np.random.default_rng([seed, tree.as_py()]),
        )
        return nodes.append_column("tree", pa.repeat(tree, len(nodes))).append_column(
            "forest", pa.repeat(forest, len(nodes))
        )

    vectors = samples.select(
        "forest", "tree", "draw_no", assemble_vector(features).alias("vector")
    )
    return (
        repartition_by_keys(vectors, "forest", "tree")
        .groupBy("forest", "tree")
        .applyInArrow(fit_tree, NODE_SCHEMA)
    )
