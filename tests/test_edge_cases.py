"""Edge cases with hand-computed expected results: calendar and grid boundaries, angles, ties and empty tables."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, lit, unix_micros

from tests.support import DAY, create_df, pairwise_auc, make_report, settings
from wakeline.errors import InputError
from wakeline.operators import grains, rollups
from wakeline.operators.angles import corrected_vessel_days
from wakeline.operators.anomalies import ScoreSpread, rank_vessels, with_anomaly_flags
from wakeline.operators.cleaning import clean_positions
from wakeline.operators.evaluation import roc_auc
from wakeline.operators.features import Scaling, select_feature_columns
from wakeline.operators.ordering import with_rank
from wakeline.operators.quality import column_quality
from wakeline.queries.catalog import all_queries

# Without this, AQE would coalesce a small table into one range partition and leave the cross-partition logic untested.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

EMPTY_INPUT_ROW_COUNTS = {
    "quality_report": 9,
    "grain_comparison": 3,
    "grid_size_comparison": 5,
    "approx_grain_counts": 1,
    "gear_month_profile": 1,
    "feature_statistics": 18,
    "feature_quantiles": 18,
    "feature_correlations": 153,
    "feature_drift": 18,
    "sigma_rule_evaluation": 5,
    "daily_quality_monitor": 0,
    "vessel_encounters": 0,
    "fishing_grounds": 0,
    "split_shared_ids": 0,
    "vessel_day_clusters": 0,
    "score_vessels": 0,
    "score_days_by_gear": 0,
    "monthly_retraining": 0,
    "upsert_vessel_days": 0,
    "stream_silence_alerts": 0,
}


@pytest.mark.parametrize("name", EMPTY_INPUT_ROW_COUNTS)
def test_queries_return_expected_row_count_on_empty_tables(spark, empty_tables, name):
    assert (
        len(all_queries()[name](spark, empty_tables).collect())
        == EMPTY_INPUT_ROW_COUNTS[name]
    )


def test_days_are_exact_around_midnight_before_1970_and_after_2038(spark):
    timestamps = [-0.001, 0.0, 86_399.999, 86_400.0, 2_147_644_800.5]
    cleaned_df = clean_positions(
        create_df(spark, [make_report(timestamp=ts) for ts in timestamps])
    ).orderBy("timestamp")
    assert [
        tuple(row)
        for row in cleaned_df.select(
            "day", "date_float_ts", unix_micros("event_time")
        ).collect()
    ] == [
        (date(1969, 12, 31), -86_400.0, -1_000),
        (date(1970, 1, 1), 0.0, 0),
        (date(1970, 1, 1), 0.0, 86_399_999_000),
        (date(1970, 1, 2), 86_400.0, 86_400_000_000),
        (date(2038, 1, 21), 2_147_644_800.0, 2_147_644_800_500_000),
    ]


def test_grid_cells_round_down_and_require_both_coordinates(spark):
    reports_df = create_df(
        spark,
        [
            make_report(mmsi, lat=lat)
            for mmsi, lat in enumerate([-0.5, -0.0, 91.0, math.nan])
        ],
    )
    cells = (
        clean_positions(reports_df)
        .orderBy("mmsi")
        .select("grid_lat", "grid_lon")
        .collect()
    )
    assert [repr(tuple(cell)) for cell in cells] == [
        "(-1.0, 20.0)",
        "(0.0, 20.0)",
        "(91.0, 20.0)",
        "(None, None)",
    ]


def test_plain_rollup_uses_linear_stats_and_corrected_rollup_uses_circular_stats(spark):
    first_report = make_report(course=359.0, lon=179.0, is_fishing=-1.0, speed=math.nan)
    reports_df = create_df(
        spark,
        [first_report, make_report(at=60, course=1.0, lon=-179.0, is_fishing=1.0)],
    )
    plain = rollups.vessel_days(reports_df).first()
    corrected = corrected_vessel_days(reports_df).first()
    assert (
        plain.avg_course,
        plain.course_range,
        plain.avg_lon,
        plain.avg_fishing_indicator,
    ) == (180, 358, 0, 0)
    assert (plain.position_count, plain.avg_speed, plain.speed_std) == (2, 5, None)
    assert (
        corrected.mean_course,
        corrected.mean_lon,
        corrected.lon_span,
        corrected.avg_fishing,
    ) == (0, -180, 2, 1)


@pytest.mark.parametrize("grid_size", [0, -1, math.nan, math.inf])
def test_grid_size_must_be_positive_and_finite(spark, grid_size):
    with pytest.raises(InputError, match="grid size"):
        rollups.aggregate_vessel_cells(create_df(spark, [make_report()]), grid_size)


def test_invalid_schema_is_rejected_but_source_column_is_optional(spark):
    reports_df = create_df(spark, [make_report()])
    column_quality(reports_df.drop("source"))
    with pytest.raises(
        InputError,
        match="speed must be double but is string; lat must be double but is absent",
    ):
        column_quality(reports_df.drop("lat").withColumn("speed", lit("5")))
    with pytest.raises(InputError, match="no feature remains"):
        select_feature_columns(["mmsi", "date_float_ts"])


def test_approx_distinct_counts_stay_accurate_at_high_cardinality(spark):
    reports_df = spark.range(400_000).selectExpr(
        "id % 200000 AS mmsi",
        f"double(id div 200000 * {DAY}) AS timestamp",
        "0D AS lat",
        "0D AS lon",
        "'nets' AS gear",
    )
    totals = grains.estimate_grain_counts(reports_df).where("gear IS NULL").first()
    assert (totals.vessels, totals.vessel_days, totals.cells) == pytest.approx(
        (200_000, 400_000, 1), rel=0.05
    )
    totals_with_duplicates = (
        grains.estimate_grain_counts(reports_df.union(reports_df).repartition(3))
        .where("gear IS NULL")
        .first()
    )
    assert (totals_with_duplicates.vessels, totals_with_duplicates.vessel_days) == (
        totals.vessels,
        totals.vessel_days,
    )


def test_constant_values_scale_to_zero_and_are_not_flagged(spark):
    df = spark.range(1000).selectExpr("0.1D AS score")
    assert Scaling.fit(df, ["score"]).apply(df).distinct().collect() == [(0.0,)]
    assert (
        with_anomaly_flags(df, ScoreSpread.of(df).threshold(0))
        .where("is_anomaly")
        .isEmpty()
    )
    assert ScoreSpread.of(df.limit(1)).threshold() is None


def test_missing_date_ends_run_of_consecutive_flagged_days(spark):
    flagged_rows = [(1, date(2024, 1, day), 5.0, True) for day in (1, 2, 4, 5, 6, 9)]
    unflagged_rows = [(mmsi, date(2024, 1, 7), 1.0, False) for mmsi in (3, 2, 1)]
    flags_df = spark.createDataFrame(
        flagged_rows + unflagged_rows,
        "mmsi bigint, day date, score double, is_anomaly boolean",
    )
    ranked_df = rank_vessels(flags_df).selectExpr(
        "vessel_rank", "mmsi", "longest_run", "day(worst_day)"
    )
    assert sorted(map(tuple, ranked_df.collect())) == [
        (1, 1, 3, 1),
        (2, 2, 0, 7),
        (3, 3, 0, 7),
    ]


def test_ranks_are_consecutive_across_range_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        assert (
            with_rank(spark.range(1000), [desc("id")], "rank")
            .where("rank = 1000 - id")
            .count()
            == 1000
        )


def test_roc_auc_counts_ties_as_half_in_every_group(spark):
    rng = np.random.default_rng(4)
    predictions = pd.DataFrame(
        {"model": rng.choice(["a", "b", "c"], 900), "label": rng.integers(2, size=900)}
    )
    predictions["score"] = (predictions.label + rng.integers(20, size=900)).astype(
        float
    )
    with settings(spark, NO_COALESCE_CONF):
        actual = {
            row.model: row.roc_auc
            for row in roc_auc(spark.createDataFrame(predictions), ["model"]).collect()
        }
    assert actual == pytest.approx(
        {
            name: pairwise_auc(group.score, group.label)
            for name, group in predictions.groupby("model")
        }
    )
