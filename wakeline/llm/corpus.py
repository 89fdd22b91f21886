"""Corpus table readers and ``text`` column expressions shared by all operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, sha2, unhex

from wakeline.errors import InputError
from wakeline.sources.storage import join_path
from wakeline.sources.tables import read_parquet

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the documents, one per row: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _table(spark, tables_dir, "documents")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the binary (0 or 1) labels for a subset of documents: ``doc_id``, ``quality`` and ``toxic``."""
    return _table(spark, tables_dir, "labels")


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from the training data: ``item_id`` and ``text``."""
    return _table(spark, tables_dir, "benchmark")


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the embeddings, one vector per row: ``vec_id`` and ``embedding``."""
    return _table(spark, tables_dir, "embeddings")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``). Executors do not need the file."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise InputError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return Path(tokenizer_dir, filename)


def sanitise_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of ``text`` as a join and grouping key, since IDs may be null or duplicated."""
    return unhex(sha2(coalesce(col("text"), lit("")), 256))


def _table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    return read_parquet(spark, join_path(str(tables_dir), f"{table_name}.parquet"))
