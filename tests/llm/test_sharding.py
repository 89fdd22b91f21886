import random
import re
import zlib
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    to_sorted_tuples,
    make_documents,
    make_edge_case_documents,
    table,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, write_parquet
from wakeline.llm import corpus, queries
from wakeline.llm.sharding import assign_shards, write_shards


def assert_balanced_and_contiguous(assignments: pd.DataFrame, num_shards: int) -> None:
    counts = assignments.shard.value_counts().reindex(range(num_shards), fill_value=0)
    assert counts.sum() == len(assignments) and counts.max() - counts.min() <= 1
    assert all(
        sorted(shard.slot) == list(range(len(shard)))
        for _, shard in assignments.groupby("shard")
    )


def test_balanced_shards_colocates_duplicate_texts(spark, fleet_tables, tmp_path):
    rows = (
        corpus.read_documents(spark, fleet_tables).toArrow().to_pylist()
        + make_edge_case_documents()
    )
    write_parquet(tmp_path / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    result_df = queries.balanced_shards(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    contents = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    assert to_sorted_tuples(
        result_df.drop("shard", "slot").collect()
    ) == to_sorted_tuples(
        (doc_id, len(content) + 16, zlib.crc32(content), "rows", None)
        for doc_id, content in contents
    )
    assignments = result_df.toPandas()
    assert_balanced_and_contiguous(assignments, 40)
    assert (
        assignments[assignments["size"] > 16]
        .groupby("text_crc32")
        .shard.nunique()
        .max()
        == 1
    )


def test_hot_key_spans_minimum_shards_regardless_of_partitioning(spark):
    rows = make_documents(
        ["hot"] * 400
        + [f"pair {i // 2}" for i in range(100)]
        + list(map(str, range(703)))
    )
    first, second = (
        assign_shards(table(spark, rows, partitions=n), 12).orderBy("doc_id").toPandas()
        for n in (2, 5)
    )
    assert first.equals(second)
    assert_balanced_and_contiguous(first, 12)
    shards_per_text = first.groupby("text").shard.nunique()
    assert shards_per_text["hot"] == 4 and shards_per_text.drop("hot").max() == 1


def test_oversized_duplicate_groups_span_minimum_shards(spark):
    texts = (
        ["hot"] * 400
        + ["warm"] * 61
        + ["mild"] * 60
        + [f"trio {i // 3}" for i in range(90)]
    )
    assignments = assign_shards(
        table(spark, make_documents([*texts, *map(str, range(589))])), 40
    ).toPandas()
    assert_balanced_and_contiguous(assignments, 40)
    shards_per_text = assignments.groupby("text").shard.nunique()
    assert shards_per_text[shards_per_text > 1].to_dict() == {
        "hot": 14,
        "warm": 3,
        "mild": 2,
    }
    assert_balanced_and_contiguous(
        assign_shards(table(spark, make_documents(["hot"] * 10)), 3).toPandas(), 3
    )


def test_swaps_reduce_edge_cut_when_every_document_is_linked(spark):
    rng = random.Random(5)
    edge_ids_by_node = defaultdict(list)
    edges = [
        (node, node // 10 * 10 + (node + rng.randrange(1, 10)) % 10)
        for node in range(240)
        for _ in range(3)
    ]
    for edge_id, endpoints in enumerate(edges):
        for node in endpoints:
            edge_ids_by_node[node].append(edge_id)
    docs_df = spark.createDataFrame(
        list(edge_ids_by_node.items()), "doc_id long, edges array<long>"
    )

    def count_cut_edges(passes: int) -> int:
        assignments = (
            assign_shards(docs_df, 4, col("edges"), passes)
            .toPandas()
            .set_index("doc_id")
        )
        assert_balanced_and_contiguous(assignments, 4)
        return sum(
            assignments.shard[src] != assignments.shard[dst] for src, dst in edges
        )

    assert count_cut_edges(5) < 0.4 * count_cut_edges(0)


def test_handles_fewer_rows_than_shards_conflicting_columns_and_empty_input(spark):
    docs_df = add_conflicting_columns(
        table(spark, make_documents(["same", "same", None]))
    )
    assignments = assign_shards(docs_df, 5).toPandas()
    assert list(assignments.columns) == [
        *(name for name in docs_df.columns if name not in ("Shard", "slot")),
        "shard",
        "slot",
    ]
    assert set(assignments["row"]) == {"own row"}
    assert_balanced_and_contiguous(assignments, 5)
    assert assign_shards(table(spark, []), 5).collect() == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(table(spark, make_documents(map(str, range(30)))), 3),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        assert pq.read_table(tmp_path / "shards" / f"shard={shard}")[
            "slot"
        ].to_pylist() == list(range(10))
