"""DataFrame helpers shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from wakeline.sources.scratch import (
    broadcast_if_small,
    materialise,
    new_scratch_path,
    scratch_scope,
)

LOOKUP_BROADCAST_BYTES = 32 * 2**20


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Prepare a lookup table with unique keys for a broadcast join if it is small, or a shuffle join otherwise.

    It is always materialised, because Spark splits skewed join partitions only if neither side ends in an aggregate.
    """
    return broadcast_if_small(rows, LOOKUP_BROADCAST_BYTES)


def materialise_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build`` and clean up its intermediate scratch tables."""
    result_path = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        result = build()
        result.write.parquet(result_path)
    return spark.read.schema(result.schema).parquet(result_path)


def hash_sample(rows: DataFrame, size: int, key: Column) -> DataFrame:
    """Sample up to ``size`` rows from a materialised table, taking those whose unique ``key`` has the lowest hash.

    Rows whose hash is almost certainly too high are filtered out first, so only about twice ``size`` rows are sorted.
    """
    key_hash = xxhash64(key)
    fraction = min(1.0, (2 * size + 100) / max(rows.count(), 1))
    return materialise(
        rows.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key)
        .limit(size)
    )


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fields of the ``row`` struct followed by ``extra_cols``, which replace any fields of the same name."""
    extra_names = {name.lower() for name in extra_cols}
    field_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_names
    ]
    return rows.select(
        *(col("row").getField(name).alias(name) for name in field_names), *extra_cols
    )
