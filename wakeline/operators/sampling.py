"""Deterministic uniform sampling with an exact sample size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expm1,
    expr,
    first,
    lit,
    log1p,
    when,
    xxhash64,
)

from wakeline.errors import InputError
from wakeline.partitioning import repartition_by_keys
from wakeline.schema import quoted
from wakeline.sources.scratch import broadcast_if_small, materialise

# Default seed for all random operations, and default sample size for exploration.
DEFAULT_SEED = 42
EXPLORATION_ROWS = 1_000_000

COPIES_PER_TASK = 100_000

# A row with this expected count in the pilot sample falls below a quarter of it with probability under 1e-19.
PILOT_COPIES = 100

# Two 64-bit hashes identify a row's content; a single hash would collide among trillions of rows.
CONTENT_KEY = ("content_hash", "second_hash")
COPY_KEY = (*CONTENT_KEY, "copy_no")


def exact_sample(
    rows: DataFrame,
    size: int = EXPLORATION_ROWS,
    seed: int = DEFAULT_SEED,
    margin_deviations: float = 6.0,
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are at most ``size``.

    Each copy of a row gets a uniform random key (``ticket``) by hashing the seed, its content and its copy number.
    The lowest keys are selected, regardless of input order or partitioning. Most rows that cannot be selected are
    filtered out during the scan. ``margin_deviations`` affects performance but not the result.
    """
    if size < 1:
        raise InputError(f"the sample size must be at least 1, got {size}")
    row_count = rows.count()
    if row_count <= size:
        return rows
    return _take_lowest_random_keys(
        rows, size, row_count, seed, margin_deviations
    ).select(*map(quoted, rows.columns))


def with_copy_key(rows: DataFrame, copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Add the ``COPY_KEY`` columns, which uniquely identify each row regardless of input order."""
    return _explode_copies(_count_copies(_with_content_key(rows)), copies_per_task)


def _take_lowest_random_keys(
    rows: DataFrame, size: int, row_count: int, seed: int, margin_deviations: float
) -> DataFrame:
    """Return the rows with the ``size`` lowest of ``row_count`` uniform random keys, without a full sort.

    As in Meng, "Scalable Simple Random Sampling and Stratified Sampling" (ICML 2013), keys well below the expected
    cutoff are accepted and those well above are rejected immediately. Only the waitlist in between, on the order of
    ``sqrt(size)`` rows, is sorted. In the rare case that the cutoff falls outside it, retry with a wider margin.
    """
    margin = margin_deviations * (math.sqrt(size) + margin_deviations)
    is_accepted = col("ticket") < (size - margin) / row_count
    candidates = materialise(
        _filter_by_random_key(rows, (size + margin) / row_count, seed)
    )
    accepted_count, candidate_count = candidates.agg(
        count_if(is_accepted), count("*")
    ).first()
    if not accepted_count <= size <= candidate_count:
        return _take_lowest_random_keys(
            rows, size, row_count, seed, 2 * margin_deviations + 1
        )
    waitlist_sample = (
        candidates.filter(~is_accepted)
        .orderBy("ticket", *COPY_KEY)
        .limit(size - accepted_count)
    )
    return candidates.filter(is_accepted).unionByName(waitlist_sample)


def _filter_by_random_key(rows: DataFrame, cutoff: float, seed: int) -> DataFrame:
    """Return the row copies whose random key (``ticket``) is at most ``cutoff``.

    For a row with m copies, the first copy's key is distributed as the minimum of m uniform values. The remaining
    keys are uniform between that minimum and 1.
    """
    min_key = -expm1(log1p(-_uniform_hash(seed, CONTENT_KEY)) / col("copies"))
    groups = _count_copies(_prefilter_candidates(rows, cutoff, seed)).withColumn(
        "ticket", min_key
    )
    random_key = col("ticket")
    key_offset = when(
        col("copy_no") > 1, (1 - random_key) * _uniform_hash(seed, COPY_KEY)
    ).otherwise(0)
    copies = _explode_copies(
        materialise(groups.filter(random_key <= cutoff)), COPIES_PER_TASK
    )
    return copies.withColumn("ticket", random_key + key_offset).filter(
        random_key <= cutoff
    )


def _prefilter_candidates(rows: DataFrame, cutoff: float, seed: int) -> DataFrame:
    """Return all copies of the rows whose random key could be at most ``cutoff``, with their ``CONTENT_KEY``.

    A row with m copies can only qualify if its hash is at most ``m * cutoff``. A row is therefore a candidate if its
    hash qualifies for ``copy_threshold`` copies, or if a pilot sample shows that it may have more. Each step shuffles
    a fraction ``10 * sqrt(cutoff)`` of the table: 1% when sampling one row in a million.
    """
    hashed = _with_content_key(rows)
    copy_threshold = math.sqrt(PILOT_COPIES / cutoff)
    fraction = copy_threshold * cutoff
    if 2 * fraction >= 1:
        return hashed
    pilot = (
        hashed.sample(fraction, seed)
        .groupBy(*CONTENT_KEY)
        .count()
        .filter(col("count") >= PILOT_COPIES / 4)
    )
    frequent_keys = broadcast_if_small(
        pilot.select(*CONTENT_KEY, lit(True).alias("is_frequent"))
    )
    is_candidate = col("is_frequent") | (_uniform_hash(seed, CONTENT_KEY) <= fraction)
    return (
        hashed.join(frequent_keys, list(CONTENT_KEY), "left")
        .filter(is_candidate)
        .drop("is_frequent")
    )


def _uniform_hash(seed: int, key: Sequence[str]) -> Column:
    return xxhash64(lit(seed), *key) / 2.0**64 + 0.5


def _count_copies(hashed: DataFrame) -> DataFrame:
    first_values = [
        first(quoted(name)).alias(name)
        for name in hashed.columns
        if name not in CONTENT_KEY
    ]
    return hashed.groupBy(*CONTENT_KEY).agg(*first_values, count("*").alias("copies"))


def _with_content_key(rows: DataFrame) -> DataFrame:
    def build_marker(name: str, data_type: str) -> Column:
        # Spark's hash skips nulls and treats -0.0 as 0.0, so hash a marker with each value to distinguish them.
        is_negative_zero = (
            f"{name} = 0 AND string({name}) = '-0.0'"
            if data_type in ("double", "float")
            else "false"
        )
        return expr(
            f"CASE WHEN {name} IS NULL THEN 0 WHEN {is_negative_zero} THEN 1 ELSE 2 END"
        )

    hash_inputs = [
        part
        for name, data_type in rows.dtypes
        for part in (build_marker(quoted(name), data_type), quoted(name))
    ]
    return rows.withColumns(
        {key: xxhash64(lit(key), *hash_inputs) for key in CONTENT_KEY}
    )


def _explode_copies(groups: DataFrame, copies_per_task: int) -> DataFrame:
    """Repeat each row ``copies`` times with a 1-based ``copy_no``. Large groups are split across tasks."""
    extra_chunks = groups.filter(col("copies") > copies_per_task).withColumn(
        "dealt",
        expr(f"explode(sequence({copies_per_task}L, copies - 1, {copies_per_task}L))"),
    )
    return (
        groups.withColumn("dealt", expr("0L"))
        .unionByName(repartition_by_keys(extra_chunks, "dealt", *CONTENT_KEY))
        .withColumn(
            "copy_no",
            expr(
                f"explode(sequence(dealt + 1, least(copies, dealt + {copies_per_task})))"
            ),
        )
        .drop("copies", "dealt")
    )
