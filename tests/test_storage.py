"""Tests that writes are crash-safe and scratch data is stored in a location shared by all executors."""

from itertools import count
from pathlib import Path
from unittest import mock

import pytest

from tests.support import get_executed_plan, stopped_at_rename
from wakeline.errors import InputError
from wakeline.sources.partitioned_table import PartitionedTable
from wakeline.sources.publishing import (
    append_batch_once,
    publish_table,
    read_published_table,
    read_table_or_empty,
)
from wakeline.sources.scratch import (
    broadcast_if_small,
    materialise,
    new_scratch_path,
    scratch_scope,
)
from wakeline.sources.storage import Storage

TOTALS_SCHEMA = "part string, total bigint"


def match_nth_rename(n: int):
    rename_counter = count(1)
    return lambda target: next(rename_counter) == n


def add_totals(stored, changes):
    return (
        stored.unionByName(changes).groupBy("part").sum("total").toDF("part", "total")
    )


@pytest.mark.parametrize(("rename", "rows_left"), [(1, 3), (2, 3), (3, 5)])
def test_interrupted_overwrite_leaves_one_complete_version(
    spark, tmp_path, rename, rows_left
):
    table_path = str(tmp_path / "table")
    publish_table(spark.range(3), table_path)
    with stopped_at_rename(match_nth_rename(rename)):
        publish_table(spark.range(5), table_path)
    assert read_published_table(spark, table_path, "id bigint").count() == rows_left
    assert publish_table(spark.range(7), table_path).count() == 7


def test_overwrite_backs_up_previous_version(spark, tmp_path):
    for row_count in (3, 5):
        publish_table(spark.range(row_count), str(tmp_path / "table"))
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 3


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(InputError, match="table not found"):
        read_published_table(spark, str(tmp_path / "absent"), "id bigint")


def test_batch_append_is_idempotent(spark, tmp_path):
    for batch_id in (0, 1, 1):
        append_batch_once(spark.range(4), str(tmp_path), batch_id)
    assert read_table_or_empty(spark, str(tmp_path), "id bigint").count() == 8


@pytest.mark.parametrize("rename", range(1, 6))
def test_retried_merge_applies_once_and_preserves_other_partitions(
    spark, tmp_path, rename
):
    table = PartitionedTable(spark, str(tmp_path), TOTALS_SCHEMA, "part")
    table.replace_partitions(
        spark.sql("VALUES ('a', 1L), ('b', 2L) AS rows(part, total)"), "first"
    )
    original_files = sorted((tmp_path / "part=a").iterdir())
    changes = spark.sql("VALUES ('b', 10L), ('c', 20L) AS rows(part, total)")
    with stopped_at_rename(match_nth_rename(rename)):
        table.merge(changes, "second", add_totals)
    table.merge(changes, "second", add_totals)
    assert dict(table.read().collect()) == {"a": 1, "b": 12, "c": 20}
    assert table.applied_batches() == ["first", "second"]
    assert sorted((tmp_path / "part=a").iterdir()) == original_files


def test_join_side_is_broadcast_only_within_size_limit(spark):
    def get_join_plan(limit_bytes: int) -> str:
        return get_executed_plan(
            spark.range(10).join(
                broadcast_if_small(spark.range(1000), limit_bytes), "id"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(10**6)
    assert "SortMergeJoin" in get_join_plan(100)


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    def input_files_exist(df) -> bool:
        return all(map(Storage(spark).exists, df.inputFiles()))

    unscoped_df = materialise(spark.range(3))
    with scratch_scope(spark):
        scoped_df = materialise(spark.range(3))
        assert input_files_exist(scoped_df)
    assert input_files_exist(unscoped_df) and not input_files_exist(scoped_df)


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, tmp_path):
    def mock_cluster_session(shared_dir: str | None):
        context = mock.Mock(
            master="yarn", applicationId="made-up", getCheckpointDir=lambda: None
        )
        return mock.Mock(
            sparkContext=context,
            conf={"spark.checkpoint.dir": shared_dir},
            _jvm=spark._jvm,
            _jsc=spark._jsc,
        )

    assert Path(
        new_scratch_path(mock_cluster_session(str(tmp_path)), "table")
    ).is_relative_to(tmp_path)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session(None), "table")
