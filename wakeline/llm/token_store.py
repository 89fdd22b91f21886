"""Store a corpus as a single stream of token ids in patched frame-of-reference (PFOR) blocks.

A store is a directory with ``segments/`` and ``manifest.json``. A segment holds the ids of about 0.5 MB of consecutive
documents in the binary format of ``pfor``, with each document's id and length. Segments are rows of uncompressed
Parquet files, so Spark's committer makes failed and retried tasks safe on any file system. The manifest is written
last and records each file's start offset in the stream; a directory without one is not a valid store.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id, xxhash64

from wakeline.errors import InputError
from wakeline.llm import pfor
from wakeline.llm.characters import iter_batch_slices, lengths_to_offsets
from wakeline.llm.corpus import sanitise_text
from wakeline.llm.tokenising import BatchEncoder
from wakeline.llm.workers import prepare_workers
from wakeline.sources.storage import Storage, join_path

SEGMENTS = "segments"
MANIFEST = "manifest.json"
PART_TEXT_BYTES = 2**28
SEGMENT_TEXT_BYTES = 2**19
SEGMENTS_PER_ROW_GROUP = 32
SEGMENT_SCHEMA = "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, blocks binary"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: Path | str,
    end_id: int,
    percentile: float = pfor.DEFAULT_PERCENTILE,
    parts: int | None = None,
) -> None:
    """Tokenise each ``text``, append ``end_id``, and write the ids to a new directory in ascending ``doc_id`` order.

    ``tokenizer_path`` is a definition file for the tokenizers library. No special tokens are added, but any that appear
    literally in a text get their ids, as in that library. The texts are shuffled once, into ``parts`` range partitions:
    by default one per 256 MB of text, so that most words repeat often within a task, and at least one per core.

    A null or empty text is stored as the end id alone, and long texts are not truncated. Rows are not deduplicated:
    rows with the same id are ordered by text hash, and rows with a null id come last.
    Other columns are ignored, and empty input produces a store with no documents.
    """
    if not 0 <= end_id < 2**32 or not 0 < percentile <= 100:
        raise InputError(
            "end_id must fit 32 bits without a sign, and percentile must be above 0 and at most 100"
        )
    spark = docs.sparkSession
    segments_dir = join_path(store_dir, SEGMENTS)
    prepare_workers(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(definition.value)
        offset = 0
        for rows in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"], SEGMENT_TEXT_BYTES)
        ):
            ids, offsets = encoder.encode(rows["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "part": rows["part"][:1],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
                    "lengths": [np.diff(offsets).astype(np.int64) + 1],
                    "blocks": [pfor.encode(ids, percentile)],
                }
            )
            offset += len(ids)

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    sorted_texts = texts.repartitionByRange(
        parts or _estimate_part_count(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    writer = (
        sorted_texts.withColumn("part", spark_partition_id())
        .mapInArrow(encode_segments, SEGMENT_SCHEMA)
        .write
    )
    writer.option("parquet.block.row.count.limit", SEGMENTS_PER_ROW_GROUP).parquet(
        segments_dir, compression="none"
    )

    tokens_per_part = dict(
        _read_segments(spark, store_dir).groupBy("part").sum("n_tokens").collect()
    )
    *part_starts, n_tokens = lengths_to_offsets(
        [
            tokens_per_part.get(part, 0)
            for part in range(max(tokens_per_part, default=0) + 1)
        ]
    ).tolist()
    manifest = {
        "tokenizer": Path(tokenizer_path).name,
        "end_id": end_id,
        "n_tokens": n_tokens,
        "part_starts": part_starts,
    }
    Storage(spark).create_json(join_path(store_dir, MANIFEST), manifest)


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read a token store as one row per document, without a shuffle.

    ``start`` is the document's offset in the token stream and ``n_tokens`` its length, including the end id. ``ids``
    holds its token ids as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    storage = Storage(spark)
    manifest_path = join_path(store_dir, MANIFEST)
    if not storage.exists(manifest_path):
        raise InputError(f"not a finished token store: {store_dir}")
    prepare_workers(spark)
    part_starts = storage.read_json(manifest_path)["part_starts"]

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (
            segment for batch in batches for segment in batch.to_struct_array()
        ):
            offsets = lengths_to_offsets(segment["lengths"].values.to_numpy())
            ids = pfor.decode(segment["blocks"].as_py()).astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": part_starts[segment["part"].as_py()]
                    + segment["offset"].as_py()
                    + offsets[:-1],
                    "n_tokens": segment["lengths"].values,
                    "ids": [
                        doc_tokens.tobytes()
                        for doc_tokens in np.split(ids, offsets[1:-1])
                    ],
                }
            )

    return _read_segments(spark, store_dir).mapInArrow(decode_segments, DOCUMENT_SCHEMA)


def _estimate_part_count(docs: DataFrame) -> int:
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(text_bytes / PART_TEXT_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def _read_segments(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(SEGMENT_SCHEMA).parquet(join_path(store_dir, SEGMENTS))
