"""Repartitioning and skew-handling helpers for workloads that Spark's size-based partitioning handles poorly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wakeline.sources.scratch import broadcast_if_small
from wakeline.sources.storage import count_input_files

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# A key is hot if its row count exceeds either this fraction of the average rows per task or the absolute threshold.
HOT_KEY_TASK_FRACTION = 0.25
HOT_KEY_ROW_THRESHOLD = 1_000_000

ROWS_PER_TRAINING_TASK = 25_000
MAX_TRAINING_TASKS = 50_000


def task_count(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into a fixed number of partitions.

    Adaptive query execution coalesces small partitions, which would leave too few tasks for slow work on small
    inputs, such as training trees or creating files.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer input files than there are cores; otherwise return it unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if count_input_files(df) < num_cores else df


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return a lookup table of the key values with too many rows for one task, flagged with ``is_busy``."""
    avg_rows_per_task = df.agg(count("*")).scalar() / task_count(df.sparkSession)
    threshold = least(
        avg_rows_per_task * HOT_KEY_TASK_FRACTION, lit(HOT_KEY_ROW_THRESHOLD)
    )
    hot_keys = df.groupBy(key).count().filter(col("count") > threshold)
    return broadcast_if_small(hot_keys.select(key, lit(True).alias("is_busy")))


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_bucket: int
) -> DataFrame:
    """Inner join with salting, so each ``left`` row matches at most roughly ``rows_per_bucket`` rows per task.

    Spark's skew handling only splits inputs that are large in bytes, but many-to-many join cost grows with the product
    of both sides. Hot keys in ``right``, which must be materialised, are therefore split into salt buckets, and the
    matching ``left`` rows are replicated to each bucket.
    """
    hot_keys = (
        right.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_bucket).alias("lots"))
        .filter("lots > 1")
    )
    hot_keys = broadcast_if_small(hot_keys)
    num_buckets = coalesce("lots", lit(1))
    replicated_left = left.join(hot_keys, list(keys), "left").withColumn(
        "lot", explode(sequence(lit(0), num_buckets - 1))
    )
    salted_right = right.join(hot_keys, list(keys), "left").withColumn(
        "lot", pmod(xxhash64(*right.columns), num_buckets)
    )
    salted_keys = [*keys, "lot"]
    return (
        repartition_by_keys(replicated_left.drop("lots"), *salted_keys)
        .join(salted_right.drop("lots"), salted_keys)
        .drop("lot")
    )


def repartition_deterministically(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort a materialised DataFrame so its layout depends only on its keys and row count.

    MLlib seeds its RNG per partition, so a seed only reproduces a model given the same partitioning and row order.
    """
    num_partitions = min(df.count() // ROWS_PER_TRAINING_TASK + 1, MAX_TRAINING_TASKS)
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
