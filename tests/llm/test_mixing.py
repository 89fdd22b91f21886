import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_document,
    to_sorted_tuples,
    make_edge_case_documents,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql, write_parquet
from wakeline.llm import corpus, queries, queries_sql
from wakeline.llm.knapsack import allocate_token_budget, solve_nearest_subset_sum
from wakeline.llm.mixing import MixSettings, mix, plan_mix, assign_round_robin_weights


def weights(spark, **weight_by_source):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight long"
    )


def make_source_documents(**count_by_source) -> list[dict]:
    rng = random.Random(6)
    sources = [
        source for source, count in count_by_source.items() for _ in range(count)
    ]
    return [
        make_document(doc_id, "word " * rng.randint(1, 40), source)
        for doc_id, source in enumerate(sources)
    ]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), min_size=1, max_size=4),
    st.integers(0, 300),
)
def test_nearest_subset_sum_matches_brute_force(count_by_length, budget):
    lengths = np.array(list(count_by_length))
    counts = np.array(list(count_by_length.values()))
    allocation = solve_nearest_subset_sum(lengths, counts, budget, seed=0)
    totals = {
        int(lengths @ choice)
        for choice in product(*(range(count + 1) for count in counts))
    }
    assert ((0 <= allocation) & (allocation <= counts)).all()
    assert allocation @ lengths == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_trillion_token_budget_is_allocated_exactly_and_proportionally():
    lengths = np.arange(1, 5001)
    counts = 10**9 // lengths
    budget = int(lengths @ counts) // 3 + 7
    allocation = allocate_token_budget(lengths, counts, budget, seed=0)
    assert allocation @ lengths == budget and np.allclose(
        allocation / counts, 1 / 3, atol=1e-3
    )


@pytest.mark.parametrize("with_odd_rows", [False, True])
def test_query_matches_reference_sql_and_meets_targets(
    spark, fleet_tables, tmp_path, with_odd_rows
):
    rows = corpus.read_documents(spark, fleet_tables).toArrow().to_pylist()
    rows += [
        *make_edge_case_documents(),
        make_document(9100, "", "only empty"),
        make_document(9101, "a b", "É"),
    ] * with_odd_rows
    write_parquet(tmp_path / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    result = queries.source_mix(spark, str(tmp_path)).toArrow()
    assert_same_rows(
        result.drop_columns(["taken", "copies"]),
        run_sql(queries_sql.SOURCE_TARGETS, str(tmp_path)),
    )
    actual = result.to_pandas()
    assert (
        actual.taken == actual.copies * actual["size"]
    ).all() and actual.copies.between(0, 2).all()
    for (_, target), group in actual.groupby(["source_size", "target"]):
        assert abs(group.taken.sum() - target) <= (
            0.5 if len(group) > 20 else group["size"].max() / 2
        )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sources = ["a"] + ["b"] * 25 + ["c"] * 74 + ["unweighted"] * 20
    rows = [
        make_document(doc_id, "w " * 10, source)
        for doc_id, source in enumerate(sources)
    ]
    plan = plan_mix(
        table(spark, rows), weights(spark, a=5, b=2, c=1), MixSettings(share=1.5)
    )
    actual = sorted(plan.groupBy("source", "target").sum("taken").collect())
    assert actual == [
        ("a", 20, 20),
        ("b", 500, 500),
        ("c", 1280, 1280),
        ("unweighted", 0, 0),
    ]


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    def sample_doc_ids(partitions: int, seed: int) -> list[tuple]:
        docs = table(spark, make_source_documents(a=300, b=200), partitions=partitions)
        return to_sorted_tuples(
            mix(docs, weights(spark, a=1, b=1), MixSettings(0.5, seed=seed))
            .select("doc_id")
            .collect()
        )

    assert (
        sample_doc_ids(2, seed=0)
        == sample_doc_ids(5, seed=0)
        != sample_doc_ids(2, seed=1)
    )


def test_upsamples_duplicate_rows_individually_and_preserves_columns(spark):
    docs = add_conflicting_columns(
        table(spark, [make_document(None, "the same row", None)] * 100)
    )
    mixed_df = mix(docs, assign_round_robin_weights(docs, [1]), MixSettings(share=1.37))
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(mixed_df.collect()) == {docs.first(): 137}


@pytest.mark.parametrize("rows", [[], [make_document(1, None), make_document(2, " ")]])
def test_corpus_without_words_has_zero_allocation(spark, rows):
    docs = table(spark, rows)
    plan = plan_mix(docs, assign_round_robin_weights(docs, [5, 2, 1]))
    assert plan.select(
        "size", "source_size", "target", "taken", "copies"
    ).collect() == [(0, 0, 0, 0, 0)] * len(rows)
