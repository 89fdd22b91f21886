"""Balanced sharding that co-locates linked documents, using label propagation in native Spark operators.

The method follows Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (WSDM 2013).
Documents are linked if they share a link key. A key represents all the edges among its documents, and neighbours are
counted per key and shard, so document pairs are never generated. Linked documents start evenly distributed. Each pass
proposes moving documents to shards that hold more of their neighbours. Opposing moves are paired as swaps, and the
rest are accepted in order of gain while the target has capacity. Unlinked documents then fill the remaining slots.

An oversized key, one with more documents than fit in a shard, cannot be co-located by individual moves because other
documents would block them. Its documents start in dedicated shards, plus one more shard for the remainder.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
)

from wakeline.errors import InputError
from wakeline.llm.frames import (
    prepare_lookup,
    pack_row,
    materialise_with_cleanup,
    unpack_row,
)
from wakeline.operators.ordering import with_group_running_total, with_rank
from wakeline.sources.scratch import materialise

MAX_PASSES_WITHOUT_IMPROVEMENT = 2


@dataclass(frozen=True)
class _Placement:
    """A shard assignment: ``pins`` has a row per linked document and key; ``tally`` counts them by key and shard."""

    pins: DataFrame
    tally: DataFrame
    cut_edges: int

    @classmethod
    def of(cls, pins: DataFrame) -> "_Placement":
        pins = materialise(pins)
        member_counts = materialise(
            pins.groupBy("link", "shard").agg(F.count("*").alias("members"))
        )
        members = col("members").cast("decimal(18, 0)")
        cut_endpoints = member_counts.groupBy("link").agg(
            (F.sum(members) * F.sum(members) - F.sum(members * members)).alias("ends")
        )
        return cls(
            pins,
            member_counts,
            int(cut_endpoints.agg(F.sum("ends")).first()[0] or 0) // 2,
        )

    @property
    def nodes(self) -> DataFrame:
        return self.pins.select("node", "shard").distinct()

    def loads(self, num_shards: int) -> list[int]:
        counts = dict(self.nodes.groupBy("shard").count().collect())
        return [counts.get(shard, 0) for shard in range(num_shards)]


def exact_duplicate_link_keys() -> Column:
    """Return the link key shared by identical texts. A null text has no key."""
    return array(sha2("text", 256))


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    link_keys: Column | None = None,
    max_passes: int = 10,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns. Slots are contiguous per shard; shard sizes differ by at most one.

    ``link_keys`` is an array of keys per document, such as its text digest (the default), its host, or its hyperlink
    ids. A pass is accepted only if it reduces the edge cut. Results are deterministic regardless of input partitioning.

    Every row gets its own slot, including duplicates and rows with a null ``doc_id``. Null keys are ignored, and empty
    and long texts get no special handling. Ties are broken by hash. Existing ``shard`` and ``slot`` columns are
    replaced and all other columns are preserved. Empty input produces empty output.
    """
    if num_shards < 1:
        raise InputError(f"shards must be positive, not {num_shards}")
    keys = array_compact(
        exact_duplicate_link_keys() if link_keys is None else link_keys
    )
    keys = array_distinct(transform(keys, lambda key: xxhash64(key)))
    rows = docs.select(pack_row(), keys.alias("links"))
    rows = materialise(
        rows.withColumns(
            {
                "draw": xxhash64("row.doc_id", "links"),
                "node": monotonically_increasing_id(),
            }
        )
    )
    base_size, remainder = divmod(rows.count(), num_shards)
    capacities = [base_size + (shard < remainder) for shard in range(num_shards)]
    linked_nodes = materialise_with_cleanup(
        docs.sparkSession,
        lambda: _run_label_propagation(rows, capacities, max_passes).nodes,
    )
    return unpack_row(_assign_slots(rows, linked_nodes, capacities), "shard", "slot")


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _run_label_propagation(
    rows: DataFrame, capacities: list[int], max_passes: int
) -> _Placement:
    pins = rows.select("node", "draw", explode("links").alias("link"))
    shared_keys = prepare_lookup(pins.groupBy("link").count().filter("count > 1"))
    pins = materialise(pins.join(shared_keys, "link"))
    oversized_counts = [
        size
        for (size,) in shared_keys.filter(col("count") > min(capacities))
        .select("count")
        .collect()
    ]
    initial_shards = (
        _assign_initial_shards(pins, capacities)
        if oversized_counts
        else _assign_round_robin(pins.select("node", "draw").distinct(), capacities)
    )
    cut_lower_bound = sum(_min_cut_edges(size, capacities) for size in oversized_counts)
    best, stalled_passes = (
        _Placement.of(pins.drop("count").join(initial_shards, "node")),
        0,
    )
    for pass_number in range(max_passes):
        if (
            best.cut_edges == cut_lower_bound
            or stalled_passes == MAX_PASSES_WITHOUT_IMPROVEMENT
        ):
            break
        free_capacity = [
            capacity - load
            for capacity, load in zip(capacities, best.loads(len(capacities)))
        ]
        moves = _select_feasible_moves(
            _propose_moves(best, free_capacity, pass_number), free_capacity
        )
        updated_pins = best.pins.join(moves, "node", "left").withColumn(
            "shard", coalesce("target", "shard")
        )
        candidate = _Placement.of(updated_pins.drop("target"))
        best, stalled_passes = (
            (candidate, 0)
            if candidate.cut_edges < best.cut_edges
            else (best, stalled_passes + 1)
        )
    return best


def _min_cut_edges(num_docs: int, capacities: list[int]) -> int:
    """Return a lower bound on a key's cut edges, reached when its documents fill the largest shards."""
    cut_edges = 0
    for capacity in sorted(capacities, reverse=True):
        if num_docs <= capacity:
            break
        num_docs -= capacity
        cut_edges += capacity * num_docs
    return cut_edges


def _assign_initial_shards(pins: DataFrame, capacities: list[int]) -> DataFrame:
    """Assign each ``node`` a ``shard``: by rank within its largest key if that is oversized, otherwise round-robin."""
    largest_key = F.max(when(col("count") > min(capacities), struct("count", "link")))
    nodes = materialise(
        pins.groupBy("node", "draw").agg(largest_key["link"].alias("link"))
    )
    oversized_key_nodes = nodes.filter("link IS NOT NULL")
    unassigned = Counter(
        dict(sorted(oversized_key_nodes.groupBy("link").count().collect()))
    )
    free_capacity = list(capacities)
    allocations = []
    while unassigned.total():
        ((link, size),), shard = unassigned.most_common(1), free_capacity.index(
            max(free_capacity)
        )
        num_assigned = min(size, free_capacity[shard])
        allocations.append(f"({link}L, {size - num_assigned + 1}L, {size}L, {shard})")
        unassigned[link] -= num_assigned
        free_capacity[shard] -= num_assigned
    rank_ranges = pins.sparkSession.sql(
        f"VALUES {', '.join(allocations)} AS lots(link, first_turn, last_turn, shard)"
    )
    ranked = with_group_running_total(
        oversized_key_nodes, ["link"], ["draw", "node"], lit(1), "turn"
    )
    assigned = ranked.join(broadcast(rank_ranges), "link").filter(
        "turn BETWEEN first_turn AND last_turn"
    )
    return assigned.select("node", "shard").union(
        _assign_round_robin(nodes.filter("link IS NULL"), free_capacity)
    )


def _assign_round_robin(nodes: DataFrame, free_capacity: list[int]) -> DataFrame:
    """Assign each ``node`` a ``shard``, round-robin over the shards that still have capacity."""
    position = col("turn") - 1
    num_assigned = 0
    cases = []
    for low, high in pairwise(sorted({0, *free_capacity})):
        shards = [
            shard for shard, capacity in enumerate(free_capacity) if capacity >= high
        ]
        next_shard = get(
            _array_literal(shards),
            ((position - num_assigned) % len(shards)).cast("int"),
        )
        num_assigned += (high - low) * len(shards)
        cases.append(when(position < num_assigned, next_shard))
    shard = coalesce(*cases, lit(None)).cast("int")
    return with_rank(nodes, ["draw", "node"], "turn").select(
        "node", shard.alias("shard")
    )


def _propose_moves(
    placement: _Placement, free_capacity: list[int], pass_number: int
) -> DataFrame:
    """Return the documents that would cut fewer edges in another shard, with that ``target`` and the ``gain`` in edges.

    All documents of a key share one candidate shard, so that they do not simply swap places. Alternate passes consider
    only shards with free capacity, which lets a key rejected by a full shard be co-located elsewhere.
    """
    is_eligible = (
        _lookup_by_shard(free_capacity, "shard") > 0
        if pass_number % 2 and any(free_capacity)
        else lit(True)
    )
    shard_score = struct(
        "members", xxhash64("link", "shard", lit(pass_number)).alias("luck"), "shard"
    )
    best_shards = placement.tally.withColumn(
        "best", F.max(when(is_eligible, shard_score)).over(Window.partitionBy("link"))
    )
    neighbour_counts = (
        placement.pins.join(materialise(best_shards), ["link", "shard"])
        .groupBy("node", "draw", "shard", col("best.shard").alias("target"))
        .agg(
            F.sum("best.members").alias("pull"),
            F.max("best.luck").alias("luck"),
            F.sum(col("members") - 1).alias("hold"),
        )
    )
    candidate_move = when(
        col("target") != col("shard"), struct("pull", "luck", "target")
    )
    return (
        neighbour_counts.groupBy("node", "draw", "shard")
        .agg(F.max(candidate_move).alias("offer"), F.sum("hold").alias("hold"))
        .select(
            "node",
            "draw",
            "shard",
            "offer.*",
            (col("offer.pull") - col("hold")).alias("gain"),
        )
        .filter("gain > 0")
    )


def _select_feasible_moves(moves: DataFrame, free_capacity: list[int]) -> DataFrame:
    """Return the ``node`` and ``target`` of the proposed moves that keep every shard within capacity."""
    moves = materialise(moves)
    if all(
        count <= free_capacity[target]
        for target, count in moves.groupBy("target").count().collect()
    ):
        return moves.select("node", "target")
    priority = [desc("gain"), "luck", "draw", "node"]
    reverse_counts = moves.groupBy(
        col("target").alias("shard"), col("shard").alias("target")
    ).count()
    ranked = with_group_running_total(
        moves, ["shard", "target"], priority, lit(1), "turn"
    )
    ranked = ranked.join(prepare_lookup(reverse_counts), ["shard", "target"], "left")
    ranked = materialise(
        ranked.withColumn("is_swap", col("turn") <= coalesce("count", lit(0)))
    )
    ranked = with_group_running_total(
        ranked, ["target", "is_swap"], priority, lit(1), "turn"
    )
    return ranked.filter(
        col("is_swap") | (col("turn") <= _lookup_by_shard(free_capacity, "target"))
    ).select("node", "target")


def _assign_slots(
    rows: DataFrame, linked_nodes: DataFrame, capacities: list[int]
) -> DataFrame:
    """Number the linked documents in each shard, then fill the free slots with unlinked documents in shard order."""
    loads = dict(linked_nodes.groupBy("shard").count().collect())
    cumulative_free, total_free = [], 0
    for shard, capacity in enumerate(capacities):
        total_free += capacity - loads.get(shard, 0)
        cumulative_free.append(total_free)
    ranked = with_group_running_total(
        rows.join(linked_nodes, "node", "left"),
        ["shard"],
        ["draw", "node"],
        lit(1),
        "turn",
    )
    rank = col("turn")
    free_shard = F.size(
        F.filter(_array_literal(cumulative_free), lambda last_rank: last_rank < rank)
    )
    free_slot = (
        _lookup_by_shard(capacities, "shard")
        - 1
        - (_lookup_by_shard(cumulative_free, "shard") - rank)
    )
    return (
        ranked.withColumn("slot", when(col("shard").isNotNull(), rank - 1))
        .withColumn("shard", coalesce("shard", free_shard))
        .withColumn("slot", coalesce("slot", free_slot))
    )


def _array_literal(values: list[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _lookup_by_shard(values: list[int], shard_col: str) -> Column:
    return get(_array_literal(values), col(shard_col))
