"""Detect benchmark contamination in documents using sliding-window SimHash.

For each distinct item size, a window slides over every document with a stride of one word. Its fingerprint is looked up
among items of that size, and candidates within the Hamming radius are verified by exact weighted Jaccard similarity.
Shingles are weighted by letter count, which downweights runs of short function words. A window is pruned only if too
little of its weight occurs anywhere in the benchmark for any item to pass verification.

A copy that differs only in case, punctuation or spacing has the same fingerprint as the item, and an exact match skips
further verification of that text-item pair. An edited copy can fall outside any radius, so the remaining items also use
prefix filtering: every window containing one of an item's rarest shingles is verified. A window cannot meet the
similarity threshold without such a shingle, so there are no false negatives.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    floor,
    length,
    lit,
    struct,
)

from wakeline.errors import InputError
from wakeline.llm.characters import (
    Characters,
    Pieces,
    iter_batch_slices,
    caseless_alphabet,
    lengths_to_offsets,
    concat_ranges,
)
from wakeline.llm.corpus import text_digest, sanitise_text
from wakeline.llm.frames import prepare_lookup, pack_row, unpack_row
from wakeline.llm.simhash import BITS, HammingIndex, compute_fingerprints
from wakeline.llm.workers import prepare_workers
from wakeline.operators.ordering import with_running_total
from wakeline.sources.scratch import materialise

# Index overhead per item, in characters, used when splitting the benchmark into broadcast chunks.
ITEM_OVERHEAD = 128
WINDOWS_PER_BATCH = 2**14
ROUNDING_TOLERANCE = 1e-3

_MATCH_ARROW_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "distance": pa.int32(),
        "similarity": pa.float64(),
    }
)
MATCH_SCHEMA = "doc_id long, digest binary, item_id long, start long, end long, distance int, similarity double"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the benchmark contamination search.

    ``lot_characters`` limits the size of each broadcast benchmark chunk; each chunk requires one scan of the corpus.
    ``radius`` controls which windows are verified first and does not affect which matches are found.
    """

    shingle_words: int = 3
    radius: int = 17
    min_similarity: float = 0.6
    lot_characters: int = 2**22

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.lot_characters) < 1
            or not 0 <= self.radius <= BITS
        ):
            raise InputError(
                f"sizes must be positive, and the radius from 0 to {BITS}: {self}"
            )
        if not 0 < self.min_similarity <= 1:
            raise InputError(f"min_similarity must be above 0 and at most 1: {self}")


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the best window for each matching pair of ``docs`` row and benchmark item, without shuffling the texts.

    Each match contains the row's ``doc_id`` and text ``digest``, the ``item_id``, the window's ``start`` and exclusive
    ``end`` in code points, its Hamming ``distance`` and its ``similarity``. Words are case-insensitive runs of letters
    and digits.

    Texts and items that are null or contain no words never match. Long texts are not truncated, a text shorter than an
    item is treated as one window, and an item shorter than a shingle only matches a text with exactly the same words.
    Ties go to the earliest window. Duplicate rows get the same matches, items are deduplicated, and ids may be null.
    Other columns are ignored. The result is empty if either input is empty.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long"),
        text_digest().alias("digest"),
        sanitise_text().alias("text"),
    )
    items = benchmark.select(
        col("item_id").cast("long"), sanitise_text().alias("text")
    ).distinct()
    items = with_running_total(
        items, ["item_id", "text"], length("text") + ITEM_OVERHEAD, "through"
    )
    items = materialise(
        items.withColumn("lot", floor(col("through") / settings.lot_characters))
    )
    chunk_ids = [
        chunk_id for (chunk_id,) in items.select("lot").distinct().collect()
    ] or [0]
    return reduce(
        DataFrame.union,
        (
            _scan_for_matches(texts, items.filter(col("lot") == chunk_id), settings)
            for chunk_id in chunk_ids
        ),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest ``similarity`` for each row of ``docs``.

    ``item_id``, ``start`` and ``end`` describe the best match, with ties going to the earliest. For unmatched rows they
    are null and ``similarity`` is 0. See ``find_benchmark_matches`` for edge cases.
    """
    best_match = F.min(
        struct(-col("similarity"), "start", "item_id", "end", "similarity")
    ).alias("best")
    match_summary = (
        find_benchmark_matches(docs, benchmark, settings)
        .groupBy("digest")
        .agg(count_distinct(struct("item_id")).alias("n_items"), best_match)
    )
    joined = docs.select("doc_id", text_digest().alias("digest")).join(
        prepare_lookup(match_summary), "digest", "left"
    )
    return joined.select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("best.similarity", lit(0.0)).alias("similarity"),
        "best.item_id",
        "best.start",
        "best.end",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Drop rows matched by ``find_benchmark_matches``, preserving all input columns regardless of their names."""
    matched_digests = prepare_lookup(
        find_benchmark_matches(docs, benchmark, settings).select("digest").distinct()
    )
    return unpack_row(
        docs.select(pack_row(), text_digest().alias("digest")).join(
            matched_digests, "digest", "left_anti"
        )
    )


def _scan_for_matches(
    texts: DataFrame, items: DataFrame, settings: SearchSettings
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(
        tuple(map(tuple, items.select("item_id", "text").collect()))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _build_item_index(broadcast_items.value, settings)
        for rows in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        ):
            if best_matches := index.best_windows(rows["text"].to_pylist()):
                doc_keys = rows.select(["doc_id", "digest"]).take(
                    [row for row, _ in best_matches]
                )
                matches = pa.RecordBatch.from_pylist(
                    list(best_matches.values()), _MATCH_ARROW_SCHEMA
                )
                yield pa.record_batch(
                    doc_keys.columns + matches.columns,
                    doc_keys.column_names + matches.column_names,
                )

    matches = materialise(texts.mapInArrow(search_partition, MATCH_SCHEMA))
    broadcast_items.destroy()
    return matches


class _ItemIndex:
    """Executor-side search index for one benchmark chunk. Sizes are measured in shingles."""

    def __init__(
        self, items: tuple[tuple[int | None, str], ...], settings: SearchSettings
    ):
        self._settings = settings
        self._ids = [item_id for item_id, _ in items]
        self._items = shingles = self._shingles([text for _, text in items])
        self._sizes = np.unique(shingles.counts[shingles.counts > 0])
        self._is_known = np.zeros(64 << len(shingles.hashes).bit_length(), bool)
        self._is_known[self._slots(shingles.hashes)] = True
        fingerprints = [
            compute_fingerprints(
                shingles.hashes, shingles.letters, np.array([start]), np.array([stop])
            )[0]
            for start, stop in pairwise(shingles.offsets)
        ]
        self._prints = np.array(fingerprints, np.uint64)
        self._index = HammingIndex(self._prints, shingles.counts, settings.radius)
        self._rare_hashes, self._rare_owners = _select_prefix_shingles(
            shingles, settings.min_similarity
        )

    def best_windows(self, texts: list[str]) -> dict[tuple[int, int], dict]:
        """Return the best verified matches, keyed by (text index, item index)."""
        shingles, best_matches = self._shingles(texts), {}
        for rows, starts, stops, sizes in self._windows(shingles):
            fingerprints = compute_fingerprints(
                shingles.hashes, shingles.letters, starts, stops
            )
            for window, item in self._candidates(
                shingles, starts, stops, sizes, fingerprints
            ):
                key = (int(rows[window]), item)
                start = starts[window]
                stop = stops[window]
                best_score = (
                    (best_matches[key]["similarity"], -best_matches[key]["start"])
                    if key in best_matches
                    else (0.0, 0)
                )
                similarity = (
                    self._similarity(_sum_shingle_weights(shingles, start, stop), item)
                    if best_score[0] < 1
                    else 0.0
                )
                if (
                    similarity >= self._settings.min_similarity
                    and (similarity, -shingles.starts[start]) > best_score
                ):
                    distance = int(
                        fingerprints[window] ^ self._prints[item]
                    ).bit_count()
                    values = (
                        self._ids[item],
                        shingles.starts[start],
                        shingles.ends[stop - 1],
                        distance,
                        similarity,
                    )
                    best_matches[key] = dict(zip(_MATCH_ARROW_SCHEMA.names, values))
        return best_matches

    def _candidates(
        self,
        shingles: Pieces,
        starts: np.ndarray,
        stops: np.ndarray,
        sizes: np.ndarray,
        fingerprints: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield size-matched (window, item) pairs: those within the Hamming radius, then other prefix filter hits."""
        windows, items, _ = self._index.within_radius(fingerprints, sizes)
        yield from zip(windows.tolist(), items.tolist())
        windows, items = self._with_rare_shingles(shingles, starts, stops, sizes)
        outside_radius = (
            np.bitwise_count(fingerprints[windows] ^ self._prints[items])
            > self._settings.radius
        )
        yield from zip(windows[outside_radius].tolist(), items[outside_radius].tolist())

    def _with_rare_shingles(
        self, shingles: Pieces, starts: np.ndarray, stops: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct size-matched (window, item) pairs where the window contains a prefix shingle of the item."""
        positions = starts.min() + np.flatnonzero(
            self._is_known[self._slots(shingles.hashes[starts.min() : stops.max()])]
        )
        lower_bounds = np.searchsorted(self._rare_hashes, shingles.hashes[positions])
        counts = (
            np.searchsorted(self._rare_hashes, shingles.hashes[positions], side="right")
            - lower_bounds
        )
        n_shingles = len(shingles.hashes)
        hits = np.sort(
            self._rare_owners[concat_ranges(lower_bounds, counts)] * n_shingles
            + np.repeat(positions, counts)
        )
        items, positions = np.divmod(hits, n_shingles)

        # To avoid duplicate pairs, each hit selects only the covering windows that start after the item's previous hit.
        item_sizes = self._items.counts[items]
        min_starts = np.maximum(
            positions + 1 - np.minimum(item_sizes, np.diff(hits, prepend=-1)), 0
        )
        keys = sizes * n_shingles + starts
        order = np.argsort(keys)
        lower_bounds = np.searchsorted(
            keys[order], item_sizes * n_shingles + min_starts
        )
        counts = (
            np.searchsorted(
                keys[order], item_sizes * n_shingles + positions, side="right"
            )
            - lower_bounds
        )
        return order[concat_ranges(lower_bounds, counts)], np.repeat(items, counts)

    def _windows(self, shingles: Pieces) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (text index, start, stop, item size) for windows that could meet the similarity threshold.

        ``surplus`` is the cumulative weight of shingles found in the benchmark minus the weight required by the
        threshold, so its net change over a qualifying window is non-negative.
        """
        if not len(self._sizes):
            return
        gains = shingles.letters * (
            self._is_known[self._slots(shingles.hashes)] - self._settings.min_similarity
        )
        surplus = np.concatenate([[0.0], np.cumsum(gains)])
        min_surplus = surplus[:-1] - ROUNDING_TOLERANCE
        text_indices = np.repeat(np.arange(len(shingles.counts)), shingles.counts)
        min_stops = np.minimum(
            np.arange(len(gains)) + self._sizes[0], shingles.offsets[text_indices + 1]
        )
        candidate_starts = np.flatnonzero(
            np.maximum.accumulate(surplus[::-1])[::-1][min_stops] >= min_surplus
        )

        batch_size = max(WINDOWS_PER_BATCH // len(self._sizes), 1)
        for starts in (
            candidate_starts[i : i + batch_size, None]
            for i in range(0, len(candidate_starts), batch_size)
        ):
            rows = text_indices[starts]
            stops = np.minimum(starts + self._sizes, shingles.offsets[rows + 1])
            is_valid = (stops - starts == self._sizes) | (
                starts == shingles.offsets[rows]
            )
            start_idx, size_idx = np.nonzero(
                is_valid & (surplus[stops] >= min_surplus[starts])
            )
            if len(start_idx):
                yield rows[start_idx, 0], starts[start_idx, 0], stops[
                    start_idx, size_idx
                ], self._sizes[size_idx]

    def _similarity(self, window_weights: Counter, item: int) -> float:
        item_weights = _sum_shingle_weights(
            self._items, *self._items.offsets[item : item + 2]
        )
        intersection = (window_weights & item_weights).total()
        return intersection / (
            window_weights.total() + item_weights.total() - intersection
        )

    def _shingles(self, texts: list[str]) -> Pieces:
        return (
            Characters.of(texts)
            .words(caseless_alphabet())
            .shingles(self._settings.shingle_words)
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32).view(np.int64) & (len(self._is_known) - 1)


@lru_cache(maxsize=1)
def _build_item_index(
    items: tuple[tuple[int | None, str], ...], settings: SearchSettings
) -> _ItemIndex:
    return _ItemIndex(items, settings)


def _select_prefix_shingles(
    items: Pieces, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of all prefix shingles and their item indices.

    An item's prefix contains just enough of its rarest shingles that the remaining weight alone cannot produce a match.
    """
    _, inverse, frequencies = np.unique(
        items.hashes, return_inverse=True, return_counts=True
    )
    item_indices = np.repeat(np.arange(len(items.counts)), items.counts)
    order = np.lexsort((frequencies[inverse], item_indices))
    cum_weights = lengths_to_offsets(items.letters[order])
    start_weights = cum_weights[items.offsets[item_indices]]
    end_weights = cum_weights[items.offsets[item_indices + 1]]
    prefix_indices = order[
        end_weights - cum_weights[:-1]
        >= min_similarity * (end_weights - start_weights) - ROUNDING_TOLERANCE
    ]
    prefix_indices = prefix_indices[np.argsort(items.hashes[prefix_indices])]
    return items.hashes[prefix_indices], item_indices[prefix_indices]


def _sum_shingle_weights(shingles: Pieces, start: int, stop: int) -> Counter:
    """Return the total weight of each distinct shingle in a window."""
    weights = Counter()
    for shingle, weight in zip(
        shingles.hashes[start:stop].tolist(), shingles.letters[start:stop].tolist()
    ):
        weights[shingle] += weight
    return weights
