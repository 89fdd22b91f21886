"""Atomic output writes.

Each output is fully written under ``_staging`` and then renamed into place, so an interrupted run never corrupts
the previous version. Nothing is deleted: the previous version is archived under ``_replaced``.
"""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.errors import InputError
from wakeline.schema import quoted
from wakeline.sources.storage import Storage, join_path

STAGING_DIR = "_staging"
REPLACED_DIR = "_replaced"

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def generate_version_id() -> str:
    """Return a unique version ID that sorts chronologically."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid4().hex[:8]}"


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path whose contents replace ``path`` if the block succeeds."""
    storage = Storage(spark)
    _finish_replacement(storage, path)
    staging_path = _build_sibling_path(
        storage, path, STAGING_DIR, generate_version_id()
    )
    yield staging_path
    storage.move(staging_path, _build_sibling_path(storage, path, STAGING_DIR, "ready"))
    _finish_replacement(storage, path)


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether the output exists, first completing any replacement interrupted between its two renames."""
    storage = Storage(spark)
    if not storage.exists(path):
        _finish_replacement(storage, path)
    return storage.exists(path)


def publish_table(df: DataFrame, folder: str, *partition_columns: str) -> DataFrame:
    """Atomically replace the Parquet table in ``folder`` and return a DataFrame that reads from it."""
    with replacing(df.sparkSession, folder) as staging_path:
        df.write.parquet(staging_path, partitionBy=list(partition_columns))
    return read_table_or_empty(df.sparkSession, folder, df.schema)


def publish_json(spark: SparkSession, content: Any, path: str) -> None:
    """Atomically replace a small JSON file."""
    with replacing(spark, path) as staging_path:
        Storage(spark).create_json(staging_path, content)


def read_published_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`publish_json`, or return None if it does not exist."""
    return Storage(spark).read_json(path) if is_published(spark, path) else None


def read_published_table(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a table written by :func:`publish_table`, raising ``InputError`` if it does not exist."""
    if not is_published(spark, folder):
        raise InputError(f"table not found: {folder}")
    return read_table_or_empty(spark, folder, schema)


def write_csv_file(df: DataFrame, path: str) -> None:
    """Write a single CSV file with a header. The write runs in one task, so use it only for small results."""
    storage = Storage(df.sparkSession)
    parts_dir = f"{path}.parts"
    df.coalesce(1).write.options(**CSV_OPTIONS).csv(parts_dir)
    storage.move(join_path(parts_dir, storage.names(parts_dir)[0]), path)


def append_batch_once(df: DataFrame, folder: str, batch_id: int | str) -> DataFrame:
    """Idempotently commit a batch to an append-only table with a single rename and return the stored batch.

    The DataFrame is evaluated even if the batch exists, because a stateful stream commits its state only when its
    batch is consumed.
    """
    storage = Storage(df.sparkSession)
    staging_path = join_path(folder, STAGING_DIR, generate_version_id())
    batch_path = join_path(folder, f"batch={batch_id}")
    df.write.parquet(staging_path)
    if not storage.exists(batch_path):
        storage.move(staging_path, batch_path)
    return read_table_or_empty(df.sparkSession, batch_path, df.schema)


def read_table_or_empty(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a table with exactly the columns of ``schema``, in order, or return an empty DataFrame if it is missing."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not Storage(spark).exists(folder):
        return spark.createDataFrame([], struct_type).limit(0)
    return (
        spark.read.schema(struct_type)
        .parquet(folder)
        .selectExpr(*map(quoted, struct_type.names))
    )


def _finish_replacement(storage: Storage, path: str) -> None:
    """Promote a fully staged version to ``path``, if there is one, and archive the previous version."""
    ready_path = _build_sibling_path(storage, path, STAGING_DIR, "ready")
    if storage.exists(ready_path):
        if storage.exists(path):
            storage.move(
                path,
                _build_sibling_path(storage, path, REPLACED_DIR, generate_version_id()),
            )
        storage.move(ready_path, path)


def _build_sibling_path(
    storage: Storage, path: str, subfolder: str, suffix: str
) -> str:
    parent, _, name = storage.qualified(path).rpartition("/")
    return f"{parent}/{subfolder}/{name}.{suffix}"
