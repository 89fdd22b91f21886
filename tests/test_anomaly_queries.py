"""Tests that compare the forest-score queries with pandas reference implementations using the same scores."""

import json
import re
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.support import assert_outliers_score_high, pairwise_auc, run_sql, standardise
from wakeline.forest.trees import TreeArrays
from wakeline.operators.evaluation import IS_HELD_OUT, build_day_labels
from wakeline.operators.features import DAY_FEATURES
from wakeline.queries import features_sql, quality_sql, rollups_sql, streams_sql
from wakeline.queries.anomalies import CELL_FEATURES, ArchiveRun
from wakeline.queries.catalog import all_queries
from wakeline.sources import tables

KEY = ["mmsi", "day"]
FEATURES = list(DAY_FEATURES)


@pytest.fixture(scope="module")
def result(spark, fleet_tables):
    return cache(
        lambda name: all_queries()[name](spark, fleet_tables).toArrow().to_pandas()
    )


@pytest.fixture(scope="module")
def stated(fleet_tables):
    return lambda statement: run_sql(statement, fleet_tables).to_pandas()


@pytest.fixture(scope="module")
def days(result, stated, fleet_tables) -> pd.DataFrame:
    """Return every vessel-day with its features, score, anomaly flag and label, if any."""
    reviews = pd.read_parquet(Path(fleet_tables) / "day_reviews.parquet").rename(
        columns={"track_day": "day"}
    )
    labels = reviews.groupby(KEY).is_anomaly.max().rename("label").reset_index()
    scored_days = stated(features_sql.FEATURE_VECTORS).merge(
        result("score_vessel_days")[[*KEY, "score"]], "outer"
    )
    scored_days["flagged"] = scored_days.score > compute_threshold(scored_days.score)
    return scored_days.merge(labels, "left").sort_values(KEY, ignore_index=True)


@pytest.fixture(scope="module")
def score(spark, fleet_tables):
    """Return a function that scores vectors locally with the forest trained on the archive."""
    forest = TreeArrays.from_nodes(
        ArchiveRun(spark, fleet_tables).forest.nodes.toArrow()
    )
    return lambda vectors: forest.score(np.array(vectors, dtype=float))


def compute_threshold(scores: pd.Series, k: float = 3) -> float:
    return scores.mean() + k * scores.std()


def f1_score(predicted: pd.Series, label: pd.Series) -> float:
    return (
        2
        * (predicted & (label == 1)).sum()
        / ((predicted & label.notna()).sum() + (label == 1).sum())
    )


def assert_frames_match(
    actual: pd.DataFrame, expected: pd.DataFrame, sort_keys: list[str]
) -> None:
    actual, expected = (
        df[list(actual)].sort_values(sort_keys, ignore_index=True)
        for df in (actual, expected)
    )
    assert len(expected)
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False, rtol=1e-6)


def assert_flags_match_scores(df: pd.DataFrame) -> None:
    assert df.is_anomaly.equals(df.score > compute_threshold(df.score))
    if "threshold" in df:
        assert df.threshold.to_numpy() == pytest.approx(compute_threshold(df.score))


def test_scores_match_saved_forest(days, score):
    assert days.score.to_numpy() == pytest.approx(score(days[FEATURES]))
    assert_outliers_score_high(days[FEATURES], days.score)


def test_training_record_samples_and_nodes_are_consistent(result, days):
    (record,), nodes = result("train_anomaly_forest").to_dict("records"), result(
        "forest_nodes"
    )
    assert (
        record["num_trees"],
        record["num_samples_per_tree"],
        record["rows_per_tree"],
    ) == (100, 256, 256)
    assert (record["training_rows"], record["node_count"]) == (len(days), len(nodes))
    assert record["feature_columns_used"] == ",".join(FEATURES)
    assert record["etl_metadata_source"].endswith("columns_daily.json")

    nodes_by_path = nodes.set_index(["tree", "node_path"]).sort_index()
    for tree, sample in result("tree_samples").merge(days).groupby("tree"):
        root = nodes_by_path.loc[(tree, "T")]
        assert root.mass == len(sample) == 256
        assert root.box_size == pytest.approx(
            (sample[FEATURES].max() - sample[FEATURES].min()).sum()
        )
        assert (
            nodes_by_path.loc[(tree, "TL")].mass
            == (sample[root.cut_feature] <= root.cut_value).sum()
        )


def test_feature_usage_counts_cuts_per_feature(result):
    cuts = (
        result("forest_nodes")
        .groupby("cut_feature")
        .mass.agg(["size", "sum"])
        .reindex(FEATURES, fill_value=0)
    )
    shares = cuts / cuts.sum()
    expected = pd.DataFrame(
        {
            "cut_count": cuts["size"],
            "cut_share": shares["size"],
            "weighted_share": shares["sum"],
        }
    )
    assert_frames_match(
        result("forest_feature_usage"),
        expected.reset_index(names="feature"),
        ["feature"],
    )


def test_flags_days_above_threshold(result, stated, days):
    flagged = days.loc[days.flagged, [*KEY, "score"]].assign(
        threshold=compute_threshold(days.score)
    )
    assert_frames_match(
        result("flag_anomalous_days"),
        flagged.merge(stated(rollups_sql.VESSEL_DAY_TABLE)),
        KEY,
    )


def test_episodes_and_vessel_ranks(result, days):
    def get_max_score_day(scores: pd.Series):
        return days.day[scores.idxmax()]

    flagged = days[days.flagged]
    is_episode_start = (flagged.mmsi != flagged.mmsi.shift()) | (
        pd.to_datetime(flagged.day).diff() != pd.Timedelta(days=1)
    )
    common_aggs = {
        "day_count": ("day", "size"),
        "max_score": ("score", "max"),
        "worst_day": ("score", get_max_score_day),
    }
    episode_aggs = {
        "mmsi": ("mmsi", "first"),
        "first_day": ("day", "first"),
        "last_day": ("day", "last"),
    }
    episodes = flagged.groupby(is_episode_start.cumsum()).agg(
        **episode_aggs, **common_aggs
    )
    assert_frames_match(result("anomaly_episodes"), episodes, ["mmsi", "first_day"])

    vessels = days.groupby("mmsi").agg(
        flagged_days=("flagged", "sum"), avg_score=("score", "mean"), **common_aggs
    )
    vessels["longest_run"] = (
        episodes.groupby("mmsi").day_count.max().reindex(vessels.index, fill_value=0)
    )
    ranked = vessels.sort_values(
        ["flagged_days", "max_score", "mmsi"], ascending=[False, False, True]
    ).reset_index()
    assert_frames_match(
        result("rank_anomalous_vessels"),
        ranked.assign(vessel_rank=ranked.index + 1),
        ["mmsi"],
    )


def test_top_tracks_include_all_reports_for_highest_scoring_days(result, stated, days):
    top_days = days.nlargest(100, "score")[[*KEY, "score"]].assign(
        day_rank=range(1, 101)
    )
    expected = top_days.merge(stated(quality_sql.CLEAN_POSITIONS), on=KEY)
    sort_keys = ["day_rank", "timestamp", "lat", "lon", "speed", "course"]
    assert_frames_match(result("top_anomaly_tracks"), expected, sort_keys)


def test_explanations_rescore_each_day_with_one_feature_set_to_its_mean(
    result, days, score
):
    flagged = days[days.flagged]
    expected = pd.concat(
        flagged.assign(
            feature=name,
            feature_value=flagged[name],
            typical_value=mean_value,
            score_if_typical=score(flagged[FEATURES].assign(**{name: mean_value})),
        )
        for name, mean_value in days[FEATURES].mean().items()
    ).reset_index()
    expected["feature_rank"] = expected.groupby(KEY).score_if_typical.rank(
        method="first"
    )
    assert_frames_match(result("explain_anomalies"), expected, [*KEY, "feature"])


def test_hotspots_count_each_vessel_day_once_per_cell(result, stated, days):
    cell_key = ["grid_lat", "grid_lon"]
    reports = stated(quality_sql.CLEAN_POSITIONS).query(
        "abs(lat) <= 90 and abs(lon) <= 180"
    )
    visits = reports[KEY + cell_key].drop_duplicates().merge(days)
    visits["flagged_mmsi"] = visits.mmsi.where(visits.flagged)
    expected = visits.groupby(cell_key, as_index=False).agg(
        vessel_days=("day", "size"),
        vessel_count=("mmsi", "nunique"),
        flagged_days=("flagged", "sum"),
        flagged_vessels=("flagged_mmsi", "nunique"),
        flagged_share=("flagged", "mean"),
        max_score=("score", "max"),
    )
    assert_frames_match(result("anomaly_hotspots"), expected, cell_key)


def test_evaluation_metrics_match_reference(result, days):
    labelled = days.dropna(subset="label")
    (tn, fp), (fn, tp) = pd.crosstab(labelled.label, labelled.flagged).to_numpy()
    assert result("evaluate_forest").iloc[0].to_dict() == pytest.approx(
        {
            **{
                "labelled_days": len(labelled),
                "anomalous_days": tp + fn,
                "tp": tp,
                "fp": fp,
                "fn": fn,
                "tn": tn,
            },
            **{
                "accuracy": (tp + tn) / len(labelled),
                "precision": tp / (tp + fp),
                "recall": tp / (tp + fn),
            },
            **{
                "f1": f1_score(days.flagged, days.label),
                "roc_auc": pairwise_auc(days.score, days.label),
            },
        }
    )


def test_threshold_is_tuned_on_training_vessels_only(result, days):
    train_labels = days.label.where(days.mmsi % 5 != 0)
    test_labels = days.label.where(days.mmsi % 5 == 0)
    trials = pd.DataFrame(
        {
            "k": np.arange(11) / 2,
            "train_days": train_labels.count(),
            "test_days": test_labels.count(),
        }
    )
    trials["threshold"] = compute_threshold(days.score, trials.k)
    flags = [days.score > threshold for threshold in trials.threshold]
    trials[["flagged_days", "train_f1", "test_f1"]] = [
        (flag.sum(), f1_score(flag, train_labels), f1_score(flag, test_labels))
        for flag in flags
    ]
    trials["is_chosen"] = trials.index == trials.train_f1[::-1].idxmax()
    assert_frames_match(result("tune_threshold"), trials, ["k"])


def test_tuning_matches_separately_trained_forests_and_selects_best_auc(result, days):
    trials = result("tune_forest").set_index(
        ["num_trees", "num_samples_per_tree", "scaling"]
    )
    scaled = result("score_standardised_days").merge(days[[*KEY, "label"]])
    assert len(trials) == 12 and set(trials.labelled_days) == {days.label.count()}
    assert trials.roc_auc[100, 256, "none"] == pytest.approx(
        pairwise_auc(days.score, days.label)
    )
    assert trials.roc_auc[100, 256, "standard"] == pytest.approx(
        pairwise_auc(scaled.score, scaled.label)
    )
    assert trials.roc_auc[trials.is_best].tolist() == [trials.roc_auc.max()]
    assert (
        trials.roc_auc.max()
        >= pairwise_auc(standardise(days[FEATURES]).abs().max(axis=1), days.label)
        - 0.05
    )


def test_standardised_scores(result, days):
    actual = result("score_standardised_days").sort_values(KEY, ignore_index=True)
    vectors = standardise(days[FEATURES])
    assert actual.distance_from_mean.to_numpy() == pytest.approx(
        np.linalg.norm(vectors, axis=1)
    )
    assert_outliers_score_high(vectors, actual.score)
    assert_flags_match_scores(actual)


def test_motion_features_improve_f1(result, days):
    with_motion = result("score_days_with_motion").sort_values(KEY, ignore_index=True)
    baseline = result("score_standardised_days").sort_values(KEY, ignore_index=True)
    assert with_motion[KEY].equals(days[KEY])
    assert_flags_match_scores(with_motion)
    assert f1_score(with_motion.is_anomaly, days.label) > f1_score(
        baseline.is_anomaly, days.label
    )


def test_motion_features_do_not_degrade_f1_on_held_out_vessels(
    spark, large_fleet_tables
):
    """Motion features improve F1 only on the training vessels; on the held-out 20%, the scores are about equal."""
    labels = build_day_labels(
        tables.read_day_reviews(spark, large_fleet_tables)
    ).withColumn("held_out", expr(IS_HELD_OUT))
    with_motion, baseline = (
        all_queries()[name](spark, large_fleet_tables)
        .join(labels, KEY)
        .toPandas()
        .groupby("held_out")
        for name in ("score_days_with_motion", "score_standardised_days")
    )
    train_gain, held_out_gain = (
        f1_score(a.is_anomaly, a.label) - f1_score(b.is_anomaly, b.label)
        for (_, a), (_, b) in zip(with_motion, baseline)
    )
    assert train_gain > 0 and held_out_gain > -0.02


def test_vessel_scores(result, stated):
    actual = result("score_vessels").set_index("mmsi").sort_index()
    vessels = stated(rollups_sql.VESSEL_ROLLUP).set_index("mmsi").sort_index()
    assert actual.position_count.equals(vessels.position_count)
    assert_outliers_score_high(vessels.fillna(0), actual.score)
    assert_flags_match_scores(actual)


def test_vessel_cell_scores(result, stated):
    key = ["mmsi", "grid_lat", "grid_lon"]
    actual = result("score_vessel_cells").set_index(key).sort_index()
    cells = stated(rollups_sql.VESSEL_CELL_ROLLUP).set_index(key).sort_index()
    assert actual.position_count.equals(cells.position_count)
    assert_outliers_score_high(
        standardise(cells[list(CELL_FEATURES)].fillna(0)), actual.score
    )
    assert_flags_match_scores(actual)


def test_each_gear_type_is_scored_independently(result, days, fleet_tables):
    reports = pd.read_parquet(Path(fleet_tables) / "ais_positions.parquet")
    actual = result("score_days_by_gear").merge(days[KEY + FEATURES], "outer")
    assert actual.gear.equals(
        actual.mmsi.map(
            reports.groupby("mmsi").gear.agg(lambda gears: gears.mode().min())
        )
    )
    for _, gear_days in actual.groupby("gear"):
        assert set(gear_days.gear_days) == {len(gear_days)}
        assert_outliers_score_high(standardise(gear_days[FEATURES]), gear_days.score)
        assert_flags_match_scores(gear_days)


def test_each_month_is_scored_with_previous_month_model(result, days):
    month = pd.to_datetime(days.day).dt.to_period("M")
    monthly_counts = month.dt.start_time.dt.date.value_counts().loc[
        lambda counts: counts >= 30
    ]
    registry = result("model_registry").set_index("model_month")
    assert registry.training_rows.to_dict() == monthly_counts.to_dict()

    expected = days.assign(model_month=(month - 1).dt.start_time.dt.date).merge(
        registry.reset_index()
    )
    actual = result("monthly_retraining")
    assert_frames_match(actual.drop(columns=["score", "is_anomaly"]), expected, KEY)
    assert actual.is_anomaly.equals(actual.score > actual.threshold)
    for model_month, scored_days in actual.merge(days[KEY + FEATURES]).groupby(
        "model_month"
    ):
        centroid = days.loc[month.dt.start_time.dt.date == model_month, FEATURES].mean()
        assert_outliers_score_high(scored_days[FEATURES], scored_days.score, centroid)


def test_streaming_scores_use_archive_model_and_threshold(result, stated, days, score):
    closed_days = stated(streams_sql.STREAM_VESSEL_DAYS)
    closed_days = closed_days.assign(
        score=score(closed_days[FEATURES].fillna(0)),
        threshold=compute_threshold(days.score),
    )
    assert_frames_match(
        result("stream_anomaly_scores"),
        closed_days.assign(is_anomaly=closed_days.score > closed_days.threshold),
        KEY,
    )


def test_adaptive_forest_matches_deployed_model_on_first_day_then_diverges(result):
    joined = result("stream_adaptive_forest").merge(
        result("stream_anomaly_scores"), "outer", [*KEY, "position_count"]
    )
    is_unchanged = np.isclose(joined.score_x, joined.score_y, rtol=1e-9)
    assert is_unchanged.tolist() == (joined.day == joined.day.min()).tolist()
    assert joined.notna().all(axis=None) and joined.score_x.corr(joined.score_y) > 0.9


def test_each_logged_request_is_served_exactly_once(result, score, fleet_tables):
    def is_finite_number(field: str) -> bool:
        return bool(
            re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", field)
        ) and np.isfinite(float(field))

    requests = pd.read_parquet(
        Path(fleet_tables) / "score_requests.parquet"
    ).drop_duplicates()
    served_requests = result("serve_score_requests").merge(
        requests, "outer", validate="1:1"
    )
    vectors = []
    scores = []
    for request in served_requests.itertuples():
        lines = [
            line.removesuffix("\r") for line in (request.payload or "").split("\n")
        ]
        rows = [
            [field or "0" for field in line.split(",")]
            for line in lines
            if line.strip(" ")
        ]
        is_valid = all(
            len(row) == len(FEATURES) and all(map(is_finite_number, row))
            for row in rows
        )
        status = "empty" if not rows else "ok" if is_valid else "malformed"
        assert (request.status, request.line_count, request.response is None) == (
            status,
            len(rows),
            status != "ok",
        )
        if status == "ok":
            vectors += rows
            scores += [
                entry["score"] for entry in json.loads(request.response)["scores"]
            ]
    assert scores == pytest.approx(score(vectors).tolist())
