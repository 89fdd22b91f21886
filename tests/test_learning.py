"""Compare clustering with a reference k-means, and the classifiers with simple baselines on held-out vessels."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    assert_same_rows,
    create_df,
    pairwise_auc,
    make_report,
    run_sql,
)
from wakeline.operators.classifiers import predict_fishing_probabilities, predict_gears
from wakeline.operators.clusters import cluster_days
from wakeline.operators.features import DAY_FEATURES
from wakeline.queries import features_sql, learning, quality_sql
from wakeline.sources import tables


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def converged_k_means_cost(points: np.ndarray, rng: np.random.Generator) -> float:
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < 8:
        weights = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=weights / weights.sum())]
        )
    while True:
        assignments = squared_distances(points, centroids).argmin(axis=1)
        new_centroids = pd.DataFrame(points).groupby(assignments).mean().to_numpy()
        if np.array_equal(new_centroids, centroids):
            return squared_distances(points, centroids).min(axis=1).sum()
        centroids = new_centroids


def test_clustering_cost_is_close_to_converged_k_means(spark, fleet_tables):
    scaled_features = run_sql(
        features_sql.STANDARDISED_FEATURES, fleet_tables
    ).to_pandas()
    clustered = (
        learning.vessel_day_clusters(spark, fleet_tables)
        .toPandas()
        .merge(scaled_features, "outer")
    )
    points = clustered[list(DAY_FEATURES)].to_numpy()
    clusters = clustered.groupby("cluster_id")
    assert list(clusters.groups) == list(range(8))
    assert clustered.cluster_size.tolist() == clusters.mmsi.transform("size").tolist()

    sq_distances = squared_distances(
        points, clusters[list(DAY_FEATURES)].mean().to_numpy()
    )
    assert clustered.distance_to_centre.to_numpy() == pytest.approx(
        np.sqrt(sq_distances[clustered.index, clustered.cluster_id])
    )
    assert (sq_distances.argmin(axis=1) == clustered.cluster_id).mean() >= 0.95
    reference_costs = [
        converged_k_means_cost(points, np.random.default_rng(seed)) for seed in range(7)
    ]
    assert (clustered.distance_to_centre**2).sum() <= 1.25 * np.median(reference_costs)


@pytest.mark.parametrize("distinct", [1, 3, 9])
def test_no_cluster_is_empty_while_distinct_vectors_remain(spark, distinct):
    df = spark.range(400).selectExpr(
        "id AS mmsi", "DATE '2024-01-01' AS day", f"IF(id < {distinct}, id, 0D) AS x"
    )
    clustered = cluster_days(df, ["x"]).join(df, "mmsi").toPandas()
    assert clustered.cluster_id.nunique() == min(distinct, 8)
    assert set(clustered.groupby("x").cluster_id.nunique()) == {1}


def test_fishing_model_beats_speed_baseline_on_held_out_vessels(spark, fleet_tables):
    reports = run_sql(quality_sql.DEDUPE_POSITIONS, fleet_tables).to_pandas()
    preds = (
        learning.fishing_classifier(spark, fleet_tables)
        .toPandas()
        .merge(reports, "outer")
    )
    assert len(preds) == len(reports) and preds.fishing_probability.between(0, 1).all()
    assert preds.label.equals(
        np.sign(preds.is_fishing.where(preds.is_fishing.between(0, 1)))
    )
    assert (
        preds.split
        == np.select(
            [preds.label.isna(), preds.mmsi % 5 == 0], ["unlabelled", "test"], "train"
        )
    ).all()

    preds["knots"] = np.floor(preds.speed).fillna(-99)
    train = preds[preds.split == "train"]
    test = preds[preds.split == "test"]
    baseline_preds = test.knots.map(train.groupby("knots").label.mean()).fillna(
        train.label.mean()
    )
    assert pairwise_auc(test.fishing_probability, test.label) > pairwise_auc(
        baseline_preds, test.label
    )


def test_held_out_labels_do_not_leak_into_probabilities(spark, odd_tables):
    reports_df = tables.read_positions(spark, odd_tables).where(
        "is_fishing IS NOT NULL AND abs(is_fishing) <= 2"
    )
    flipped_df = reports_df.withColumn(
        "is_fishing", expr("IF(mmsi % 5 = 0, 1 - is_fishing, is_fishing)")
    ).repartition(3)
    assert_same_rows(
        *(
            predict_fishing_probabilities(df).drop("split", "label")
            for df in (reports_df, flipped_df)
        )
    )


def test_gear_model_beats_port_distance_baseline_on_held_out_vessels(
    spark, large_fleet_tables
):
    reports = pd.read_parquet(Path(large_fleet_tables) / "ais_positions.parquet")
    preds = (
        learning.gear_classifier(spark, large_fleet_tables).toPandas().set_index("mmsi")
    )
    known_gears = (
        reports[reports.gear != "unknown"]
        .groupby("mmsi")
        .gear.agg(lambda gears: gears.mode().min())
    )
    assert (
        len(preds) == reports.mmsi.nunique()
        and preds.known_gear.dropna().to_dict() == known_gears.to_dict()
    )

    preds["distance"] = reports.groupby("mmsi").distance_from_port.mean().fillna(0)
    train = preds[preds.split == "train"]
    test = preds[preds.split == "test"]
    medians = train.groupby("known_gear").distance.median()
    baseline_preds = test.distance.map(
        lambda distance: (medians - distance).abs().idxmin()
    )
    assert set(preds.predicted_gear) <= set(train.known_gear)
    assert (test.predicted_gear == test.known_gear).mean() > (
        baseline_preds == test.known_gear
    ).mean()


def test_held_out_gears_do_not_leak_into_predictions(spark, fleet_tables):
    reports_df = tables.read_positions(spark, fleet_tables)
    relabelled_df = reports_df.withColumn(
        "gear", expr("IF(mmsi % 5 = 0, 'dredges', gear)")
    ).repartition(3)
    assert_same_rows(
        *(
            predict_gears(df).select("mmsi", "predicted_gear")
            for df in (reports_df, relabelled_df)
        )
    )


@pytest.mark.parametrize("gears", [["trawlers"], ["trawlers", "trollers"]])
def test_gear_model_handles_one_or_two_classes(spark, gears):
    reports = [
        make_report(mmsi, speed=mmsi % len(gears) * 5.0, gear=gears[mmsi % len(gears)])
        for mmsi in range(1, 40)
    ]
    assert (
        predict_gears(create_df(spark, reports))
        .where("NOT predicted_gear <=> known_gear")
        .isEmpty()
    )


def test_models_return_defaults_without_training_rows(spark):
    reports_df = create_df(
        spark, [make_report(5), make_report(6, is_fishing=-1.0, gear="unknown")]
    )
    assert [
        row.fishing_probability
        for row in predict_fishing_probabilities(reports_df).collect()
    ] == [0.5, 0.5]
    assert [row.predicted_gear for row in predict_gears(reports_df).collect()] == [
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("speeds", "is_fishing"),
    [
        pytest.param(range(20, 30), lambda speed: speed >= 25, id="high speeds"),
        pytest.param(
            [102.3, None, -1],
            lambda speed: speed is not None,
            id="receiver codes against null",
        ),
        pytest.param(range(100), lambda speed: speed % 2, id="alternating by knot"),
    ],
)
def test_fishing_model_learns_arbitrary_speed_patterns(spark, speeds, is_fishing):
    reports = [
        make_report(
            mmsi, offset_seconds, speed=speed, is_fishing=float(is_fishing(speed))
        )
        for mmsi in range(1, 21)
        for offset_seconds, speed in enumerate(speeds)
    ]
    held_out = (
        predict_fishing_probabilities(create_df(spark, reports))
        .where("split = 'test'")
        .toPandas()
    )
    assert pairwise_auc(held_out.fishing_probability, held_out.label) >= 0.98
