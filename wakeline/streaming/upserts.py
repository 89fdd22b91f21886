"""Upsert feed micro-batches into the position and vessel-day tables, rewriting only the affected day partitions."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wakeline.operators import merging
from wakeline.schema import to_ddl
from wakeline.sources.partitioned_table import (
    BATCHES_PER_COMPACTION,
    MergeOnReadTable,
    PartitionedTable,
)
from wakeline.streaming.running import start_foreach_batch

ARCHIVE_BATCH = "archive"


class FeedStore(ABC):
    """A table partitioned by day that is bootstrapped from the archive and applies each feed batch exactly once."""

    column_types: ClassVar[dict[str, str]]
    bookkeeping_columns: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        self.table = PartitionedTable(spark, folder, to_ddl(self.column_types), "day")

    def is_new(self) -> bool:
        return not self.table.applied_batches()

    def start_from(self, archive_df: DataFrame) -> None:
        """Bootstrap a new table from the archive. Do nothing if the table is already initialised."""
        if self.is_new():
            self.table.replace_partitions(self._archive_rows(archive_df), ARCHIVE_BATCH)

    def start(
        self, feed: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        return [start_foreach_batch(feed, self.apply, self.table.folder, interval)]

    def read(self) -> DataFrame:
        return self.table.read().drop(*self.bookkeeping_columns)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int | str) -> None:
        """Upsert a batch of feed records. Must be idempotent: reapplying a batch has no effect."""

    @abstractmethod
    def _archive_rows(self, archive_df: DataFrame) -> DataFrame:
        """Build the table's initial rows from the archive."""


class PositionStore(FeedStore):
    """Stores the latest report version for each vessel and timestamp, regardless of batch order.

    A batch changes only a small fraction of a day's positions, so batches are staged in ``changes`` and compacted
    periodically.
    """

    column_types = merging.VERSIONED_POSITION_TYPES
    bookkeeping_columns = ("received_at", "day")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batches_per_compaction: int = BATCHES_PER_COMPACTION,
    ):
        super().__init__(spark, folder)
        self.changes = MergeOnReadTable(
            self.table, merging.keep_latest_versions, batches_per_compaction
        )

    def read(self) -> DataFrame:
        return (
            self.changes.read()
            .select(*self.column_types)
            .drop(*self.bookkeeping_columns)
        )

    def apply(self, batch_df: DataFrame, batch_id: int | str) -> None:
        self.changes.add(merging.delivered_positions(batch_df), batch_id)

    def _archive_rows(self, archive_df: DataFrame) -> DataFrame:
        return merging.archived_positions(archive_df)


class VesselDayStore(FeedStore):
    """Stores one row per vessel and day, equivalent to a full rollup of the archive and all applied batches."""

    column_types = merging.MERGEABLE_DAY_TYPES
    bookkeeping_columns = tuple(merging.MERGE_STATE_AGGREGATES)

    def apply(self, batch_df: DataFrame, batch_id: int | str) -> None:
        self.table.merge(
            merging.mergeable_vessel_days(batch_df, from_feed=True),
            batch_id,
            merging.add_vessel_days,
        )

    def _archive_rows(self, archive_df: DataFrame) -> DataFrame:
        return merging.mergeable_vessel_days(archive_df, from_feed=False)
