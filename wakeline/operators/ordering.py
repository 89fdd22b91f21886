"""Global ranks and running totals that avoid moving the table to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from wakeline.sources.scratch import materialise


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add the running total of an integer ``amount``, including the current row. ``order_by`` must have no ties.

    The table is range-partitioned and summed in parallel, with each partition offset by the total of the preceding
    ones. Only one total per partition is collected. Range boundaries are sampled, so the partitioned data is
    materialised to keep them consistent across both reads.
    """
    partitioned = materialise(
        df.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id())
    )
    totals = dict(partitioned.groupBy("range_no").agg(F.sum(amount)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    offset = expr(f"array({', '.join(f'{total}L' for total in offsets)})[range_no]")
    window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.withColumn(output_col, offset + F.sum(amount).over(window)).drop(
        "range_no"
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number in the given order."""
    return with_running_total(df, order_by, lit(1), output_col)


def with_group_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``amount`` per group, including the current row. Null is a valid grouping key.

    The table is range-partitioned evenly, so a large group is summed by many tasks. Only a group that continues from
    an earlier partition needs an offset, so the broadcast holds at most one row per partition.
    """
    partitioned = materialise(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "range_no", spark_partition_id()
        )
    )
    range_keys = [*keys, "range_no"]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum(amount).alias("range_total"))
        .select(
            struct(*range_keys).alias("range_key"),
            F.sum("range_total").over(offset_window).alias("carried"),
        )
        .filter(col("carried").isNotNull())
    )
    window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(
            broadcast(offsets), struct(*range_keys) == col("range_key"), "left"
        )
        .withColumn(
            output_col, coalesce("carried", lit(0)) + F.sum(amount).over(window)
        )
        .drop("range_no", "range_key", "carried")
    )
