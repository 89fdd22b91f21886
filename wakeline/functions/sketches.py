"""Mergeable sketches for approximate distinct counts.

Theta sketches retain the smallest hashes seen. They are exact while the cardinality is below the sketch size, and
an estimate depends only on the set of values: duplicates and merge order do not affect it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

# Base-2 logarithms of the sketch size, for relative standard errors of 0.8% and 1.6%.
FINE_PRECISION = 14
COARSE_PRECISION = 12


def build_distinct_sketch(*columns: str, precision: int = FINE_PRECISION) -> Column:
    """Aggregate the distinct combinations of the columns into a sketch, skipping rows where any of them is null."""
    all_not_null = expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
    return theta_sketch_agg(when(all_not_null, xxhash64(*columns)), lit(precision))


def estimate_union_cardinality(
    sketch: Column | str, precision: int = FINE_PRECISION
) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return theta_sketch_estimate(theta_union_agg(sketch, lit(precision)))
