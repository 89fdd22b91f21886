"""Mix sources in target proportions, using subset sum to meet each source's token budget.

Each source's target is met by full passes over the source plus a subset of its documents for the remainder. The
subset is planned from counts only: a task receives one row per distinct document length, so at most
sqrt(2 * source tokens) rows. Within each length, the documents with the lowest seeded hashes are selected, which
reduces the plan to one hash cutoff per source and length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from wakeline.errors import InputError
from wakeline.llm.corpus import sanitise_text
from wakeline.llm.frames import prepare_lookup, pack_row, unpack_row
from wakeline.llm.knapsack import allocate_token_budget
from wakeline.llm.workers import prepare_workers
from wakeline.operators.ordering import with_group_running_total, with_rank
from wakeline.sources.scratch import materialise

PLAN_COLUMNS = ("size", "source_size", "target", "taken", "copies")


@dataclass(frozen=True)
class MixSettings:
    """Mix settings: the token budget is ``share`` times the corpus, and ``max_passes`` caps copies per document."""

    share: float = 1.0
    max_passes: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.share >= 0 or self.max_passes < 1 or self.seed < 0:
            raise InputError(
                f"share and seed must not be negative, and max_passes must be positive: {self}"
            )


def count_words() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace."""

    @arrow_udf("long")
    def word_count_udf(texts: pa.Array) -> pa.Array:
        return pa.array([len(text.as_py().split()) for text in texts], pa.int64())

    return word_count_udf(sanitise_text().cast("binary"))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return each ``source`` with a ``weight`` assigned round-robin in code point order, nulls last."""
    ranked = with_rank(
        docs.select("source").distinct(), [col("source").asc_nulls_last()], "rank"
    )
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_index).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> DataFrame:
    """Add per-document ``size``, ``copies`` and ``taken`` tokens, and per-source ``source_size`` and ``target``.

    ``weights`` has ``source`` and ``weight`` columns. ``size`` is a document's token count and defaults to its word
    count. The budget is allocated by weight, with each target capped at ``max_passes`` times the source's size and
    the excess redistributed. A source's selected tokens equal its rounded target if the knapsack solver finds an
    exact fit, and otherwise differ by at most the size of its longest document. The result is deterministic
    regardless of input partitioning and order.

    A null source is treated as a regular source, and a source without a positive weight contributes nothing. Null or
    empty text has size 0 and no copies; long text is never truncated. Duplicate rows and rows without an id count as
    separate documents. Ties in length are broken by the seeded hash. Existing columns with the output names are
    overwritten and all others are preserved. Empty input produces empty output.
    """
    return unpack_row(_build_mix_plan(docs, weights, settings, size), *PLAN_COLUMNS)


def mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by the number of copies that ``plan_mix`` assigns to it."""
    plan = _build_mix_plan(docs, weights, settings, size)
    return unpack_row(
        plan.select(explode(array_repeat("row", col("copies"))).alias("row"))
    )


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, settings: MixSettings, size: Column | None
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    rows = docs.select(
        pack_row(),
        _source_key(),
        coalesce(count_words() if size is None else size, lit(0))
        .cast("long")
        .alias("size"),
        xxhash64(lit(settings.seed), "doc_id", "text").alias("draw"),
    )
    hash_counts = materialise(
        rows.groupBy("source", "size", "draw").agg(count("*").alias("ties"))
    )
    targets = prepare_lookup(_compute_source_targets(hash_counts, weights, settings))
    cutoffs = prepare_lookup(
        _compute_hash_cutoffs(hash_counts.filter("size > 0"), targets, settings.seed)
    )
    joined = rows.join(cutoffs, ["source", "size"], "left").join(
        targets, "source", "left"
    )

    # Duplicate rows share a hash. If a cutoff falls within such a group, number its rows to select only some of them.
    splits_ties = expr("ties_taken > 0 AND ties_taken < ties")
    if cutoffs.filter(splits_ties).isEmpty():
        joined = joined.withColumn("tie_no", lit(1))
    else:
        is_split = (expr("draw = cutoff") & splits_ties).eqNullSafe(True)
        numbered_ties = with_group_running_total(
            joined.filter(is_split), ["source", "size"], ["draw"], lit(1), "tie_no"
        )
        joined = (
            joined.filter(~is_split)
            .withColumn("tie_no", lit(1))
            .unionByName(numbered_ties)
        )
    has_extra_copy = expr(
        "draw < cutoff OR draw = cutoff AND tie_no <= ties_taken"
    ).cast("int")
    copies = coalesce(col("passes") + has_extra_copy, lit(0)).cast("int")
    return joined.withColumns({"copies": copies, "taken": copies * col("size")})


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("name")).alias("source")


def _compute_source_targets(
    hash_counts: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute ``source_size`` and ``target`` per source, iteratively capping targets and redistributing the excess."""
    sizes = hash_counts.groupBy("source").agg(
        F.sum(col("size") * col("ties")).alias("source_size")
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources = materialise(sizes.join(weights, "source", "left").fillna({"weight": 0.0}))
    cap = col("source_size").cast("double") * settings.max_passes
    allocation, prev_capped_count = lit(0.0), -1
    while True:
        is_capped = allocation > cap
        capped_count, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * settings.share
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.select(
                "source", "source_size", least(allocation, cap).alias("target")
            )
        allocation = col("weight") * remaining_budget / uncapped_weight
        prev_capped_count = capped_count


def _compute_hash_cutoffs(
    hash_counts: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute the number of full ``passes`` and the hash cutoff for an extra copy, per source and size."""
    ranked = materialise(
        with_group_running_total(
            hash_counts, ["source", "size"], ["draw"], col("ties"), "through"
        )
    )
    size_counts = (
        hash_counts.groupBy("source", "size")
        .agg(F.sum("ties").alias("count"))
        .join(targets, "source")
    )

    def allocate_source_budget(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        passes, budget = divmod(
            round(group["target"][0].as_py()), group["source_size"][0].as_py()
        )
        extra = allocate_token_budget(
            group["size"].to_numpy(), group["count"].to_numpy(), budget, seed
        )
        return pa.table(
            {
                "source": group["source"],
                "size": group["size"],
                "passes": [passes] * len(group),
                "extra": extra,
            }
        )

    schema = "source struct<name:string>, size long, passes long, extra long"
    allocations = size_counts.groupBy("source").applyInArrow(
        allocate_source_budget, schema
    )
    preceding_count = col("through") - col("ties")
    at_cutoff = ranked.join(materialise(allocations), ["source", "size"]).filter(
        greatest("extra", lit(1)).between(preceding_count + 1, col("through"))
    )
    ties_taken = (col("extra") - preceding_count).alias("ties_taken")
    return at_cutoff.select(
        "source", "size", "passes", col("draw").alias("cutoff"), "ties", ties_taken
    )
