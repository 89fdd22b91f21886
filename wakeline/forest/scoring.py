"""Scoring strategies: broadcast a single small forest, or shuffle any number of forests to sharded input rows."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, pmod
from pyspark.sql.types import DoubleType, StructType

from wakeline.forest.training import assemble_vector
from wakeline.forest.trees import SCORING_COLUMNS, TreeArrays, to_matrix
from wakeline.partitioning import task_count
from wakeline.sources.scratch import broadcast_if_small

# Smaller shards don't amortise the cost of replicating the forest; larger ones cause long tasks and large Arrow tables.
MIN_SHARD_ROWS = 5_000
MAX_SHARD_ROWS = 200_000
TASKS_PER_CORE = 2
# Capped because each task sorts the rows and forest nodes of all its shards together.
MAX_SHARDS_PER_TASK = 2


def make_broadcast_scorer(nodes: DataFrame) -> Callable[[Column], Column]:
    """Return a UDF that scores a vector column. The caller must check that the forest is small enough to broadcast."""
    forest = TreeArrays.from_nodes(nodes.select(*SCORING_COLUMNS).toArrow())
    broadcast_arrays = nodes.sparkSession.sparkContext.broadcast(vars(forest))

    @arrow_udf(DoubleType())
    def anomaly_score(vectors: pa.Array) -> pa.Array:
        return pa.array(TreeArrays(**broadcast_arrays.value).score(to_matrix(vectors)))

    return anomaly_score


def score_in_shards(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    nodes: DataFrame,
    largest_shard: int = MAX_SHARD_ROWS,
) -> DataFrame:
    """Add a ``score`` to each row using the forest named in its ``forest`` column, which must exist in ``nodes``.

    Each forest's rows are hash-partitioned by ``keys`` into shards, and the forest is replicated to each shard.
    The shard count scales with the row count to handle skew, so forests with more rows get more tasks. Nothing is
    collected to the driver.
    """

    def score_shard(shard: pa.Table, forest_nodes: pa.Table) -> pa.Table:
        scores = TreeArrays.from_nodes(forest_nodes).score(to_matrix(shard["vector"]))
        return shard.drop_columns(["vector", "shard"]).append_column(
            "score", pa.array(scores)
        )

    shard_plan, num_partitions = _plan_shards(df, largest_shard)
    sharded_df = (
        df.join(shard_plan, "forest")
        .withColumn("shard", col("first_shard") + pmod(F.hash(*keys), "shard_count"))
        .drop("first_shard", "shard_count")
        .repartitionById(num_partitions, "shard")
        .withColumn("vector", assemble_vector(features))
    )
    replicated_nodes = _replicate_to_shards(nodes, shard_plan, num_partitions)
    schema = StructType(list(sharded_df.drop("vector", "shard").schema)).add(
        "score", DoubleType()
    )
    return (
        sharded_df.groupBy("shard")
        .cogroup(replicated_nodes.groupBy("shard"))
        .applyInArrow(score_shard, schema)
    )


def _replicate_to_shards(
    nodes: DataFrame, shard_plan: DataFrame, num_partitions: int
) -> DataFrame:
    """Replicate each forest's nodes to all of its shards, partitioned by ``shard``.

    Only a few tasks read the node table, and each buffers its shuffle output, so the fan-out takes two stages.
    The readers copy a forest to ``ceil(sqrt(shard_count))`` relays, and each relay copies it to a subset of the shards.
    """
    return (
        nodes.join(shard_plan, "forest")
        .withColumn("relays", expr("int(ceil(sqrt(shard_count)))"))
        .withColumn(
            "relay", expr("explode(sequence(first_shard, first_shard + relays - 1))")
        )
        .repartitionById(num_partitions, "relay")
        .selectExpr(
            "explode(sequence(relay, first_shard + shard_count - 1, relays)) AS shard",
            *SCORING_COLUMNS,
        )
        .repartitionById(num_partitions, "shard")
    )


def _plan_shards(df: DataFrame, largest_shard: int) -> tuple[DataFrame, int]:
    """Return each forest's ``first_shard`` and ``shard_count``, and the number of partitions to use.

    Shards get sequential IDs for round-robin assignment, because a hash collision between two shards would double
    that task's runtime. The unpartitioned windows that assign the IDs only process one row per forest.
    """
    target_tasks = TASKS_PER_CORE * task_count(df.sparkSession)
    observation = Observation()
    shard_size_expr = f"least(greatest(sum(count) OVER () / {target_tasks}, {MIN_SHARD_ROWS}), {largest_shard})"
    shard_plan = broadcast_if_small(
        df.groupBy("forest")
        .count()
        .selectExpr("forest", f"int(ceil(count / {shard_size_expr})) AS shard_count")
        .selectExpr(
            "*",
            "int(sum(shard_count) OVER (ORDER BY forest) - shard_count) AS first_shard",
        )
        .observe(observation, F.sum("shard_count").alias("shards"))
    )
    total_shards = observation.get["shards"] or 1
    return shard_plan, max(
        min(total_shards, 2 * target_tasks),
        math.ceil(total_shards / MAX_SHARDS_PER_TASK),
    )
