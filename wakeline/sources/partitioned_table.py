"""Partitioned Parquet tables with incremental batch updates."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from wakeline.sources.publishing import (
    REPLACED_DIR,
    STAGING_DIR,
    append_batch_once,
    read_table_or_empty,
    generate_version_id,
)
from wakeline.sources.scratch import materialise
from wakeline.sources.storage import Storage, join_path

PENDING_DIR = "_pending"
APPLIED_DIR = "_applied"
CHANGES_DIR = "_changes"
BATCHES_PER_COMPACTION = 200

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class PartitionedTable:
    """A plain Parquet table in which each batch overwrites the affected partitions exactly once.

    Spark's dynamic partition overwrite is not atomic, and retrying a merge on a partially updated table would
    double-count the batch. New partitions are therefore fully staged, then renamed to ``_pending/<batch_id>``.
    The rest of the commit is only renames, which resume on the next check for applied batches if interrupted. The
    emptied directory moves to ``_applied/<batch_id>`` as a commit marker. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition_column: str,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_column = partition_column
        self._storage = Storage(spark)

    def read(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.folder, self.schema)

    def read_partitions(self, partition_values: Sequence[str]) -> DataFrame:
        """Read the given partitions without listing files in any other partition."""
        partition_paths = (
            join_path(self.folder, f"{self.partition_column}={value}")
            for value in partition_values
        )
        existing_paths = [
            path for path in partition_paths if self._storage.exists(path)
        ]
        if not existing_paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.folder)
            .parquet(*existing_paths)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df`` as strings."""
        return [
            value
            for (value,) in df.selectExpr(f"string({self.partition_column})")
            .distinct()
            .collect()
        ]

    def applied_batches(self) -> list[str]:
        self._finish_pending()
        return self._storage.names(join_path(self.folder, APPLIED_DIR))

    def has_applied(self, batch_id: int | str) -> bool:
        self._finish_pending()
        return self._storage.exists(join_path(self.folder, APPLIED_DIR, str(batch_id)))

    def replace_partitions(self, df: DataFrame, batch_id: int | str) -> None:
        """Overwrite the partitions present in ``df``, unless the batch has already been applied."""
        if self.has_applied(batch_id):
            return
        self._storage.move(
            self._staged(df), join_path(self.folder, PENDING_DIR, str(batch_id))
        )
        self._finish_pending()

    def merge(
        self, changes_df: DataFrame, batch_id: int | str, combine: MergeFunction
    ) -> None:
        """Overwrite the affected partitions with ``combine(existing rows, changes_df)``.

        Changes are materialised even if the batch has already been applied, because a stateful stream commits its
        state only when the batch is consumed. Only the affected partition values are collected to the driver.
        """
        changes_df = materialise(changes_df)
        affected_partitions = self.partitions_of(changes_df)
        if affected_partitions and not self.has_applied(batch_id):
            self.replace_partitions(
                combine(self.read_partitions(affected_partitions), changes_df), batch_id
            )

    def upsert(self, df: DataFrame, batch_id: int | str, keys: Sequence[str]) -> None:
        """Insert the rows of ``df``, replacing existing rows with matching keys."""
        self.merge(
            df,
            batch_id,
            lambda target, source: target.join(source, list(keys), "anti").unionByName(
                source
            ),
        )

    def append(self, df: DataFrame, batch_id: int | str) -> None:
        """Append a batch as a subdirectory of each affected partition, skipping those that already contain it."""
        staging_path = self._staged(df)
        for partition in self._storage.names(staging_path):
            target_path = join_path(self.folder, partition, f"batch={batch_id}")
            if not self._storage.exists(target_path):
                self._storage.move(join_path(staging_path, partition), target_path)

    def _staged(self, df: DataFrame) -> str:
        staging_path = join_path(self.folder, STAGING_DIR, generate_version_id())
        # Rebalance to avoid small files while still splitting partitions that are too large for one task.
        rebalanced_df = df.selectExpr(*self.schema.names).hint(
            "rebalance", self.partition_column
        )
        rebalanced_df.write.parquet(staging_path, partitionBy=self.partition_column)
        return staging_path

    def _finish_pending(self) -> None:
        for batch_id in self._storage.names(join_path(self.folder, PENDING_DIR)):
            pending_path = join_path(self.folder, PENDING_DIR, batch_id)
            for partition in self._storage.names(pending_path):
                target_path = join_path(self.folder, partition)
                if self._storage.exists(target_path):
                    self._storage.move(
                        target_path,
                        join_path(self.folder, REPLACED_DIR, batch_id, partition),
                    )
                self._storage.move(join_path(pending_path, partition), target_path)
            self._storage.move(
                pending_path, join_path(self.folder, APPLIED_DIR, batch_id)
            )


class MergeOnReadTable:
    """A table that stores each batch as change files alongside a base table instead of rewriting partitions.

    Reads merge the base table with the change files, which are compacted into it every ``batches_per_compaction``
    batches. ``combine`` must be idempotent (for example, keeping the latest version of each row) so that replayed
    batches and interrupted compactions are safe.
    """

    def __init__(
        self,
        table: PartitionedTable,
        combine: MergeFunction,
        batches_per_compaction: int = BATCHES_PER_COMPACTION,
    ):
        self._table = table
        self._combine = combine
        self._batches_per_compaction = batches_per_compaction
        self._storage = Storage(table.spark)
        self._folder = join_path(table.folder, CHANGES_DIR)

    def add(self, changes_df: DataFrame, batch_id: int | str) -> None:
        """Write a batch. A new table's first batch needs no rewrite, so it goes directly to the base table."""
        if not self._table.applied_batches():
            self._table.merge(
                changes_df.selectExpr(*self._table.schema.names),
                batch_id,
                self._combine,
            )
            return
        append_batch_once(
            changes_df.selectExpr(*self._table.schema.names), self._folder, batch_id
        )
        if len(self._storage.names(self._folder)) >= self._batches_per_compaction:
            self.compact()

    def read(self) -> DataFrame:
        """Read the current snapshot. Partitions with no uncompacted changes are read without a shuffle."""
        uncompacted_batches = self._storage.names(self._folder)
        base_df = self._table.read()
        if not uncompacted_batches:
            return base_df
        changes_df = self._changes(uncompacted_batches)
        partition_value = col(self._table.partition_column).cast("string")
        is_affected = coalesce(
            partition_value.isin(self._table.partitions_of(changes_df)), lit(True)
        )
        return base_df.filter(~is_affected).unionByName(
            self._combine(base_df.filter(is_affected), changes_df)
        )

    def compact(self) -> None:
        """Merge uncompacted changes into the base table so any Parquet reader sees the current snapshot."""
        uncompacted_batches = self._storage.names(self._folder)
        compaction_id = generate_version_id()
        if uncompacted_batches:
            self._table.merge(
                self._changes(uncompacted_batches), compaction_id, self._combine
            )
            self._storage.move(
                self._folder,
                join_path(self._table.folder, REPLACED_DIR, compaction_id, CHANGES_DIR),
            )

    def _changes(self, batch_dirs: Sequence[str]) -> DataFrame:
        reader = self._table.spark.read.schema(self._table.schema)
        return reader.parquet(
            *(join_path(self._folder, batch_dir) for batch_dir in batch_dirs)
        )
