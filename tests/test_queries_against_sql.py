"""Compare every query expressible in SQL with its DuckDB reference, on both fleet and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from tests.support import assert_same_rows, run_sql
from wakeline.operators.feature_profiles import QUANTILES
from wakeline.queries import (
    features_sql,
    quality_sql,
    rollups_sql,
    streams_sql,
    tracks_sql,
    uploads_sql,
)
from wakeline.queries.catalog import all_queries

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (
        uploads_sql,
        quality_sql,
        rollups_sql,
        tracks_sql,
        features_sql,
        streams_sql,
    )
    for name in all_queries()
    if hasattr(module, name.upper())
}
EXACT_COUNT_SQL = {
    "approx_grain_counts": rollups_sql.EXACT_GRAIN_COUNTS,
    "rolling_active_vessels": rollups_sql.EXACT_ACTIVE_VESSELS,
    "stream_active_vessels": streams_sql.EXACT_TRAFFIC_MAP,
}


@pytest.fixture(scope="module", params=["fleet_tables", "odd_tables"])
def tables_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result(spark, tables_dir, request):
    """Yield a result lookup for the selected queries, run concurrently because one small query leaves most cores idle."""

    def run_query(name: str):
        return all_queries()[name](spark, tables_dir).toArrow()

    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(run_query, name)
            for name in dict.fromkeys(params["name"] for params in test_params)
        }
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(result, tables_dir, name):
    expected = run_sql(REFERENCE_SQL[name], tables_dir)
    assert len(expected), "an empty result would prove nothing"
    assert_same_rows(result(name), expected, tolerance=1e-7)


@pytest.mark.parametrize("name", EXACT_COUNT_SQL)
def test_approx_distinct_counts_are_exact_at_low_cardinality(result, tables_dir, name):
    assert_same_rows(result(name), run_sql(EXACT_COUNT_SQL[name], tables_dir))


@pytest.mark.parametrize("name", ["feature_quantiles"])
def test_approx_quantiles_are_within_rank_error_bound(result, tables_dir, name):
    vectors = run_sql(features_sql.FEATURE_VECTORS, tables_dir)
    rows_by_feature = {row["feature"]: row for row in result(name).to_pylist()}
    assert list(rows_by_feature) == vectors.column_names[2:]
    for feature, row in rows_by_feature.items():
        values = np.sort(vectors[feature])
        assert row["row_count"] == len(values)
        for column, probability in QUANTILES.items():
            ranks = np.flatnonzero(np.isclose(values, row[column], rtol=1e-12)) + 1
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= 0.001 * len(values) + 1
            )
