"""Executor-side tokenisation and shingling over flat arrays of code points.

Each task processes about ``BATCH_BYTES`` of text at a time. A longer text gets its own batch, so memory usage scales
with the longest text rather than the partition size.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2**17
ASCII_WHITESPACE = " \t\n\v\f\r"
SEQUENCE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices that split the texts into consecutive batches of about ``batch_bytes`` bytes."""
    batch_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64) // batch_bytes
    )
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on all 64 input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@cache
def spaced_alphabet() -> np.ndarray:
    """Build a code point lookup table that splits words on ASCII whitespace and lowercases A to Z."""
    alphabet = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    alphabet[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    alphabet[[ord(space) for space in ASCII_WHITESPACE]] = 0
    return alphabet


@cache
def caseless_alphabet() -> np.ndarray:
    """Build a case-folding lookup table that treats Unicode letters, marks and numbers as word characters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.casefold()[0]) if category(c)[0] in "LMN" else 0 for c in characters),
        np.uint32,
    )


@dataclass(frozen=True)
class Pieces:
    """Words or shingles with 64-bit hashes. The entries for text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    letters: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def shingles(self, size: int) -> "Pieces":
        """Return all shingles (n-grams) of ``size`` words. A shorter text with at least one word yields one shingle."""
        counts = np.where(
            self.counts >= size, self.counts - size + 1, np.minimum(self.counts, 1)
        )
        starts = concat_ranges(self.offsets[:-1], counts)
        lengths = np.repeat(np.minimum(self.counts, size), counts)
        hashes = np.zeros(len(starts), np.uint64)
        for i in range(size):
            hashes = hashes * SEQUENCE_MULTIPLIER + self.hashes.take(
                starts + i, mode="clip"
            ) * (i < lengths)
        cum_chars = lengths_to_offsets(self.letters)
        stops = starts + lengths
        return Pieces(
            hashes,
            self.starts[starts],
            self.ends[stops - 1],
            cum_chars[stops] - cum_chars[starts],
            lengths_to_offsets(counts),
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes, sorted and deduplicated within each text, and the per-text offsets into them."""
        hashes = self.hashes.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            hashes[start:stop].sort()
        is_run_start = np.zeros(len(hashes) + 1, bool)
        is_run_start[find_run_starts(hashes)] = is_run_start[self.offsets] = True
        unique_indices = np.flatnonzero(is_run_start[:-1])
        return hashes[unique_indices], np.searchsorted(unique_indices, self.offsets)


@dataclass(frozen=True)
class Characters:
    """The code points of a batch of texts. Text ``i`` starts at ``offsets[i]`` and is followed by a line feed."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Characters":
        code_points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.dtype("<u4")
        )
        return cls(code_points, lengths_to_offsets([len(text) + 1 for text in texts]))

    def words(self, alphabet: np.ndarray) -> Pieces:
        """Tokenise into hashed words. ``alphabet`` maps each code point to a normalised value, or 0 for a separator."""
        normalised = alphabet.take(self.codes)
        is_word_char = normalised != 0
        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        lengths = ends - starts
        positional_codes = (concat_ranges(0, lengths) << 21).view(
            np.uint64
        ) | normalised[is_word_char]
        hashes = splitmix64_finalise(
            np.add.reduceat(
                splitmix64_finalise(positional_codes), lengths_to_offsets(lengths)[:-1]
            )
        )
        return Pieces(
            hashes, starts, ends, lengths, np.searchsorted(starts, self.offsets)
        )
