"""Tests that sampling is exact in size, uniform and deterministic."""

import math
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc

from tests.support import assert_same_rows
from wakeline.errors import InputError
from wakeline.operators import sampling
from wakeline.operators.sampling import COPY_KEY, exact_sample, with_copy_key
from wakeline.queries import rollups
from wakeline.sources import tables


def to_row_counter(df: DataFrame) -> Counter:
    """Count rows by their repr, so that -0.0 differs from 0.0 and NaN values compare equal."""
    return Counter(map(repr, df.toArrow().to_pylist()))


def test_returns_all_rows_when_table_fits_in_sample_size(spark, odd_tables):
    assert to_row_counter(
        rollups.sample_positions(spark, odd_tables)
    ) == to_row_counter(tables.read_positions(spark, odd_tables))


def test_samples_unmodified_rows_without_replacement(spark, odd_tables):
    sample_counts = to_row_counter(rollups.spot_check_sample(spark, odd_tables))
    assert sample_counts.total() == rollups.SPOT_CHECK_ROWS
    assert sample_counts <= to_row_counter(tables.read_positions(spark, odd_tables))


def test_groups_are_sampled_proportionally(spark, fleet_tables):
    reports_df = tables.read_positions(spark, fleet_tables)
    population = reports_df.toPandas()
    sample = exact_sample(reports_df, 10_000).toPandas()
    assert len(sample) == 10_000
    for key_fn in (
        lambda pdf: pdf.gear,
        lambda pdf: pdf.mmsi,
        lambda pdf: pdf.timestamp // 86400,
    ):
        expected = (
            key_fn(population).value_counts() * len(sample) / len(population)
        ).loc[lambda counts: counts >= 100]
        assert (
            (key_fn(sample).value_counts()[expected.index] - expected).abs()
            < 6 * expected**0.5
        ).all()


def test_sample_depends_only_on_seed(spark, odd_tables):
    reports_df = tables.read_positions(spark, odd_tables)
    baseline = to_row_counter(exact_sample(reports_df, 300))
    assert (
        to_row_counter(
            exact_sample(reports_df.orderBy(desc("lat")).repartition(5), 300)
        )
        == baseline
    )
    assert (
        to_row_counter(exact_sample(reports_df, 300, margin_deviations=0)) == baseline
    )
    assert to_row_counter(exact_sample(reports_df, 300, seed=7)) != baseline


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(750_000).selectExpr("IF(id % 3 = 0, -1, id) AS value")
    total, duplicate_count = (
        exact_sample(df, 3000).agg(count("*"), count_if(col("value") == -1)).first()
    )
    assert total == 3000 and abs(duplicate_count - 1000) < 6 * math.sqrt(1000)


def test_prefilter_reduces_shuffle_without_changing_sample(spark, monkeypatch):
    df = spark.range(1_000_000).selectExpr(
        "CASE id % 20 WHEN 0 THEN -1 WHEN 1 THEN id % 800 ELSE id END AS value"
    )
    assert sampling._prefilter_candidates(df, 1e-4, seed=1).count() < 250_000
    baseline = to_row_counter(exact_sample(df, 100))
    monkeypatch.setattr(sampling, "PILOT_COPIES", 10**9)
    assert to_row_counter(exact_sample(df, 100)) == baseline


def test_copy_key_distinguishes_nulls_and_signed_zeros(spark):
    rows = [(None, 1.0), (1.0, None), (0.0, math.nan), *[(-0.0, math.nan)] * 7]
    df = spark.createDataFrame(rows, "a double, `odd.name` double")
    keyed_df = with_copy_key(df, copies_per_task=3)
    assert to_row_counter(keyed_df.drop(*COPY_KEY)) == to_row_counter(df)
    assert_same_rows(keyed_df.select(*COPY_KEY).distinct(), keyed_df.select(*COPY_KEY))


def test_zero_sample_size_raises(spark):
    with pytest.raises(InputError, match="at least 1"):
        exact_sample(spark.range(5), 0)
