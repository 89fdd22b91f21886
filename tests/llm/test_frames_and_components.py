import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tests.support import settings
from wakeline.llm.components import LinkAccumulator, connected_components
from wakeline.llm.frames import hash_sample
from wakeline.operators.ordering import with_group_running_total

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_skewed_group_is_numbered_consecutively_across_partitions(spark):
    df = spark.range(3000).withColumn("key", when(col("id") % 10 == 0, col("id") % 7))
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = with_group_running_total(
            df, ["key"], [desc("id")], lit(1), "number"
        )
        result = numbered_df.withColumn("task", spark_partition_id()).toPandas()
    for _, group in result.groupby("key", dropna=False):
        assert list(group.sort_values("id", ascending=False).number) == list(
            range(1, len(group) + 1)
        )
    assert result[result.key.isna()].task.value_counts().max() < 0.5 * 2700


def test_hash_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    sample_a, sample_b = (
        hash_sample(spark.range(0, 5000, 1, partitions), 50, col("id")).collect()
        for partitions in (2, 7)
    )
    assert len(sample_a) == 50 and sorted(sample_a) == sorted(sample_b)


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (2000, 2000),
        (501, 999),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, parent long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_link_accumulator_sums_weights_and_merges_components_across_calls():
    accumulator = LinkAccumulator(
        pa.table({"node": [10, 20, 30, 40, 50], "weight": [1, 2, 4, 8, 16]})
    )
    accumulator.add(np.array([3, 1]), np.array([2, 0]))
    accumulator.add(np.array([3]), np.array([1]))
    assert accumulator.table().to_pydict() == {
        "node": [10, 20, 30, 40],
        "reach": [2, 9, 8, 6],
        "root": [10] * 4,
    }
