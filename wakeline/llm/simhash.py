"""SimHash fingerprints of windows (Charikar, STOC 2002), and exact search for those within a Hamming radius."""

from itertools import pairwise

import numpy as np

from wakeline.llm.characters import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64_finalise,
)

BITS = 64
BLOCKS = 6

_BLOCK_BOUNDS = list(pairwise(BITS * block // BLOCKS for block in range(BLOCKS + 1)))


def compute_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the SimHash of each feature window, setting each bit by a strict weighted majority vote.

    Votes are prefix-summed once over the features covered by any window, so the cost per window is constant.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    min_start = starts.min()
    span = stops.max() - starts.min() + 1
    coverage = np.cumsum(
        np.bincount(starts - min_start, minlength=span)
        - np.bincount(stops - min_start, minlength=span)
    )
    covered = min_start + np.flatnonzero(coverage)
    offsets = lengths_to_offsets(coverage > 0)
    bits = (
        np.unpackbits(splitmix64_finalise(hashes[covered]).view(np.uint8))
        .reshape(-1, BITS)
        .view(np.int8)
    )
    votes = np.zeros((len(covered) + 1, BITS), np.int32)
    np.cumsum(
        (2 * bits - 1) * weights[covered, None].astype(np.int32), axis=0, out=votes[1:]
    )
    return np.packbits(
        votes[offsets[stops - min_start]] - votes[offsets[starts - min_start]] > 0
    ).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012) over fingerprints that each belong to a class.

    Two fingerprints within the radius differ by at most ``radius // BLOCKS`` bits in at least one block. Every
    block value within that distance of a stored value is indexed, so one lookup per block finds all matches.
    """

    def __init__(self, fingerprints: np.ndarray, classes: np.ndarray, radius: int):
        self._prints = fingerprints
        self._radius = radius
        self._tables = []
        for low, high in _BLOCK_BOUNDS:
            flip_masks = np.flatnonzero(
                np.bitwise_count(np.arange(1 << (high - low))) <= radius // BLOCKS
            )
            keys = (
                _keys(fingerprints, classes, low, high)[:, None] ^ flip_masks
            ).ravel()
            order = np.argsort(keys)
            self._tables.append(
                (keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    def within_radius(
        self, fingerprints: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, stored index and Hamming distance of every same-class pair within the radius."""
        pairs = []
        for (low, high), (keys, fingerprint_idx) in zip(_BLOCK_BOUNDS, self._tables):
            query_keys = _keys(fingerprints, classes, low, high)
            match_starts = np.searchsorted(keys, query_keys)
            counts = np.searchsorted(keys, query_keys, side="right") - match_starts
            query_idx = np.repeat(np.arange(len(fingerprints)), counts)
            stored_idx = fingerprint_idx[concat_ranges(match_starts, counts)]
            is_match = (
                np.bitwise_count(fingerprints[query_idx] ^ self._prints[stored_idx])
                <= self._radius
            )
            pairs.append(query_idx[is_match] * len(self._prints) + stored_idx[is_match])
        query_idx, stored_idx = np.divmod(
            np.unique(np.concatenate(pairs)), len(self._prints)
        )
        return (
            query_idx,
            stored_idx,
            np.bitwise_count(fingerprints[query_idx] ^ self._prints[stored_idx]),
        )


def _keys(
    fingerprints: np.ndarray, classes: np.ndarray, low: int, high: int
) -> np.ndarray:
    width = high - low
    return classes.astype(np.int64) << width | (
        (fingerprints >> low) & ((1 << width) - 1)
    ).astype(np.int64)
