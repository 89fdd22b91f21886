"""Shingle sets (rows of the document-by-shingle incidence matrix) and a cheap count of shingles unique to one text."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wakeline.llm.characters import (
    Characters,
    iter_batch_slices,
    find_run_starts,
    spaced_alphabet,
)

ENTRIES_PER_BLOCK = 2**20
MIN_BLOCKS = 64
_MULTIPLE_OWNERS = 0


def shingle_set(text: Column, shingle_words: int) -> Column:
    """Return the 64-bit hashes of the text's distinct shingles."""

    @arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            _distinct_shingles(texts[batch_slice], shingle_words)
            for batch_slice in iter_batch_slices(texts)
        )
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
                for hashes, offsets in shingle_sets
            ]
        )

    return hash_shingles(text)


def shingle_count(text: Column, shingle_words: int) -> Column:
    """Return the number of distinct shingles in the text."""

    @arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.diff(_distinct_shingles(texts[batch_slice], shingle_words)[1])
                    for batch_slice in iter_batch_slices(texts)
                ]
            )
        )

    return count_shingles(text)


def private_shingle_counts(
    texts: DataFrame, shingle_words: int, sample_fraction: float, num_entries: int
) -> DataFrame:
    """Return ``n_private`` for each ``owner`` of a ``text``: a lower bound on the shingles unique to that owner.

    The bound is the exact count, over all texts, within a ``sample_fraction`` of the matrix's columns; ``num_entries``
    is the size of the whole matrix. Columns are shuffled in packed blocks of about ``ENTRIES_PER_BLOCK`` entries and
    keyed within a block by 32 bits of their hash, so a collision can only lower the bound. Each task pre-aggregates
    its entries by column before the shuffle, so a shingle that appears in every text causes no skew.
    """
    num_blocks = max(
        MIN_BLOCKS, math.ceil(num_entries * sample_fraction / ENTRIES_PER_BLOCK)
    )

    def partition_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns, owners in _iter_entry_blocks(
            batches, shingle_words, sample_fraction
        ):
            columns, owners = _resolve_column_owners(
                columns % np.uint64(num_blocks << 32), owners
            )
            block_starts = find_run_starts(columns >> 32)
            yield pa.record_batch(
                {
                    "block": (columns[block_starts] >> 32).astype(np.int64),
                    "columns": [
                        chunk.tobytes()
                        for chunk in np.split(
                            columns.astype(np.uint32), block_starts[1:]
                        )
                    ],
                    "owners": [
                        chunk.tobytes() for chunk in np.split(owners, block_starts[1:])
                    ],
                }
            )

    def count_private_shingles(block: pa.Table) -> pa.Table:
        columns = np.frombuffer(b"".join(block["columns"].to_pylist()), np.uint32)
        _, owners = _resolve_column_owners(
            columns, np.frombuffer(b"".join(block["owners"].to_pylist()), np.int64)
        )
        owners, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        return pa.table({"owner": owners, "n_private": counts})

    blocks = texts.select("owner", "text").mapInArrow(
        partition_into_blocks, "block long, columns binary, owners binary"
    )
    counts = blocks.groupBy("block").applyInArrow(
        count_private_shingles, "owner long, n_private long"
    )
    return counts.groupBy("owner").agg(F.sum("n_private").alias("n_private"))


def _distinct_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    return (
        Characters.of(texts.to_pylist())
        .words(spaced_alphabet())
        .shingles(shingle_words)
        .distinct()
    )


def _iter_entry_blocks(
    batches: Iterator[pa.RecordBatch], shingle_words: int, sample_fraction: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the columns and owners in the lowest ``sample_fraction`` of the hash range, about one block at a time."""
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))
    columns, owners, num_buffered = [], [], 0
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"]):
            hashes, offsets = _distinct_shingles(
                batch["text"][batch_slice], shingle_words
            )
            is_sampled = hashes <= max_hash
            columns.append(hashes[is_sampled])
            owners.append(
                np.repeat(batch["owner"][batch_slice].to_numpy(), np.diff(offsets))[
                    is_sampled
                ]
            )
            num_buffered += len(columns[-1])
            if num_buffered >= ENTRIES_PER_BLOCK:
                yield np.concatenate(columns), np.concatenate(owners)
                columns, owners, num_buffered = [], [], 0
    if num_buffered:
        yield np.concatenate(columns), np.concatenate(owners)


def _resolve_column_owners(
    columns: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns in ascending order, each with its sole owner or ``_MULTIPLE_OWNERS``."""
    order = np.argsort(columns)
    columns, owners = columns[order], owners[order]
    run_starts = find_run_starts(columns)
    min_owners = np.minimum.reduceat(owners, run_starts)
    max_owners = np.maximum.reduceat(owners, run_starts)
    return columns[run_starts], np.where(
        min_owners == max_owners, min_owners, _MULTIPLE_OWNERS
    )
