"""Executor-side helpers for allocating a token budget across document lengths."""

from collections.abc import Iterator

import numpy as np

# Final portion of the budget, filled by dynamic programming. The DP table grows with this and the longest document.
SUBSET_SUM_TOKENS = 2**16


def allocate_token_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each positive length to select from the available ``counts``.

    All but the last ``SUBSET_SUM_TOKENS`` of the budget are allocated proportionally, which preserves the length
    distribution. A bounded knapsack over the remaining documents then gets as close to the budget as possible.
    """
    selected_counts = _allocate_proportionally(
        lengths, counts, max(budget - SUBSET_SUM_TOKENS, 0)
    )
    return selected_counts + solve_nearest_subset_sum(
        lengths, counts - selected_counts, budget - int(selected_counts @ lengths), seed
    )


def solve_nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return counts, bounded by ``counts``, whose total length is closest to the budget. Ties go to the lower total."""
    bundles = list(_split_into_binary_bundles(lengths, counts, 2 * budget, seed))
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(len(reachable), np.int32)
    for bundle_idx, (length_idx, count) in enumerate(bundles):
        if reachable[budget]:
            break
        bundle_tokens = count * lengths[length_idx]
        new_totals = (
            np.flatnonzero(reachable[:-bundle_tokens] > reachable[bundle_tokens:])
            + bundle_tokens
        )
        reachable[new_totals], last_bundle[new_totals] = True, bundle_idx

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected_counts = np.zeros(len(lengths), np.int64)
    while total:
        length_idx, count = bundles[last_bundle[total]]
        selected_counts[length_idx] += count
        total -= count * lengths[length_idx]
    return selected_counts


def _split_into_binary_bundles(
    lengths: np.ndarray, counts: np.ndarray, max_tokens: int, seed: int
) -> Iterator[tuple[int, int]]:
    """Split the documents of each length into bundles of 1, 2, 4 and so on, from which any count can be formed.

    Smaller bundles are yielded first and lengths are shuffled using ``seed``, so early stopping favours no length.
    """
    order = np.random.default_rng(seed).permutation(len(lengths))
    remaining = np.minimum(counts, max_tokens // lengths)[order]
    bundle_size = 1
    while remaining.any():
        bundle_counts = np.minimum(remaining, bundle_size)
        yield from zip(
            order[bundle_counts > 0].tolist(), bundle_counts[bundle_counts > 0].tolist()
        )
        remaining = remaining - bundle_counts
        bundle_size = 2 * bundle_size


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of documents per length, rounding down and carrying unused budget to shorter lengths."""
    total_tokens = int(lengths @ counts)
    selected_counts = np.zeros(len(lengths), np.int64)
    cumulative_tokens = allocated_tokens = 0
    for length_idx in np.argsort(-lengths):
        length = int(lengths[length_idx])
        count = int(counts[length_idx])
        cumulative_tokens += length * count
        selected_counts[length_idx] = min(
            count,
            (cumulative_tokens * budget // total_tokens - allocated_tokens) // length,
        )
        allocated_tokens += length * int(selected_counts[length_idx])
    return selected_counts
