"""Tests for isolation forest training, persistence and scoring on Spark."""

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from tests.support import (
    SMALL_FOREST_SETTINGS,
    assert_same_rows,
    get_shuffle_row_counts,
)
from wakeline.errors import InputError
from wakeline.forest import model
from wakeline.forest.grouped import GroupForests
from wakeline.forest.model import Forest
from wakeline.forest.scoring import score_in_shards
from wakeline.forest.training import ForestSettings, draw_samples

KEYS = ["id"]
FEATURES = ["a", "b", "c", "d"]
OUTLIERS = 10


@pytest.fixture(scope="module")
def vectors(spark):
    """Return normally distributed feature vectors whose first `OUTLIERS` rows are shifted to be outliers."""
    rng = np.random.default_rng(0)
    values = rng.normal(size=(2000, len(FEATURES)))
    values[:OUTLIERS] += rng.choice([-7, 7], size=(OUTLIERS, len(FEATURES)))
    return spark.createDataFrame(
        pd.DataFrame(values, columns=FEATURES).reset_index(names="id")
    )


@pytest.fixture(scope="module")
def forest(vectors, tmp_path_factory):
    return Forest.train(
        vectors,
        KEYS,
        str(tmp_path_factory.mktemp("models") / "cloud"),
        SMALL_FOREST_SETTINGS,
    )


@pytest.fixture(scope="module")
def scores(forest, vectors):
    return forest.score(vectors, KEYS).select("id", "score").toArrow()


def collect_samples(
    spark, row_count: int, settings: ForestSettings, num_partitions: int = 4
) -> pd.DataFrame:
    df = (
        spark.range(row_count)
        .repartition(num_partitions)
        .withColumn("forest", lit("only"))
    )
    return draw_samples(df, KEYS, lit(row_count), settings).toPandas()


@pytest.mark.parametrize("row_count", [1, 100, 300, 5_000, 200_000])
def test_each_tree_draws_its_own_uniform_sample_of_exact_size(spark, row_count):
    samples = collect_samples(spark, row_count, ForestSettings())
    ids_by_tree = samples.groupby("tree").id.agg(frozenset)
    assert ids_by_tree.index.tolist() == list(range(100))
    assert (
        set(ids_by_tree.map(len)) == {min(256, row_count)}
        and len(samples) == ids_by_tree.map(len).sum()
    )
    if row_count >= 300:
        assert ids_by_tree.is_unique
        decile_counts = np.bincount(samples.id * 10 // row_count)
        assert np.abs(decile_counts - 2560).max() < 6 * np.sqrt(2560)


def test_samples_depend_on_seed_but_not_on_partitioning(spark):
    def sample_pairs(seed: int, num_partitions: int) -> set:
        samples = collect_samples(
            spark, 3000, ForestSettings(5, 16, seed), num_partitions
        )
        return set(zip(samples.tree, samples.id))

    assert sample_pairs(1, 2) == sample_pairs(1, 7) != sample_pairs(2, 2)


def test_injected_outliers_score_highest(scores):
    assert set(scores.to_pandas().nlargest(OUTLIERS, "score").id) == set(
        range(OUTLIERS)
    )


def test_model_is_independent_of_row_order_and_task_retries(forest, vectors, tmp_path):
    def fail_once(batches):
        for batch in batches:
            yield batch
            if (
                TaskContext.get().partitionId() == 1
                and TaskContext.get().attemptNumber() == 0
            ):
                raise OSError("made-up loss of an executor")

    flaky_df = (
        vectors.orderBy(desc("b")).repartition(3).mapInArrow(fail_once, vectors.schema)
    )
    retrained_forest = Forest.train(
        flaky_df, KEYS, str(tmp_path / "again"), SMALL_FOREST_SETTINGS
    )
    assert_same_rows(
        retrained_forest.describe_nodes(), forest.describe_nodes(), tolerance=0
    )


def test_floating_point_error_does_not_split_equal_rows(spark, tmp_path):
    df = spark.range(20).selectExpr("id", "IF(id % 2 = 0, 0.1D + 0.2D, 0.3D) AS a")
    nodes_df = Forest.train(
        df, KEYS, str(tmp_path / "equal"), SMALL_FOREST_SETTINGS
    ).describe_nodes()
    assert nodes_df.select("node_path", "mass").distinct().collect() == [("T", 20)]


def test_model_loaded_in_new_session_gives_same_scores(spark, forest, vectors, scores):
    session = spark.newSession()
    scored_df = Forest.load(session, forest.folder).score(
        session.createDataFrame(vectors.toArrow()), KEYS
    )
    assert_same_rows(scored_df.select("id", "score"), scores, tolerance=0)


def test_forest_over_broadcast_limit_gives_same_scores(
    forest, vectors, scores, monkeypatch
):
    monkeypatch.setattr(model, "BROADCAST_LIMIT_BYTES", 0)
    assert_same_rows(
        forest.score(vectors, KEYS).select("id", "score"), scores, tolerance=0
    )


def test_shard_count_does_not_affect_scores(forest, vectors, scores):
    input_df = vectors.withColumn("forest", lit(forest.name))
    scored_df = score_in_shards(
        input_df, KEYS, FEATURES, forest.nodes, largest_shard=300
    )
    assert_same_rows(scored_df.select("id", "score"), scores, tolerance=0)


def test_scan_stage_replicates_nodes_only_10_times_for_100_shards(forest, vectors):
    input_df = vectors.withColumn("forest", lit(forest.name))
    *_, shuffled_node_count = get_shuffle_row_counts(
        score_in_shards(input_df, KEYS, FEATURES, forest.nodes, largest_shard=20)
    )
    assert shuffled_node_count == pytest.approx(10 * forest.nodes.count(), rel=0.01)


def test_each_task_scores_at_most_two_shards(forest, vectors, scores):
    input_df = vectors.withColumn("forest", lit(forest.name))
    scored_in_100_shards_df = score_in_shards(
        input_df, KEYS, FEATURES, forest.nodes, largest_shard=20
    )
    actual = scored_in_100_shards_df.select(
        "id", "score", spark_partition_id().alias("task")
    ).toArrow()
    assert len(actual["task"].unique()) >= 50
    assert_same_rows(actual.drop_columns("task"), scores, tolerance=0)


def test_standardised_scores_do_not_depend_on_units(vectors, tmp_path):
    def train_and_score(df, name: str):
        trained_forest = Forest.train(
            df, KEYS, str(tmp_path / name), SMALL_FOREST_SETTINGS, standardise=True
        )
        return (
            Forest.load(df.sparkSession, trained_forest.folder)
            .score(df, KEYS)
            .select("id", "score")
        )

    metres_df = vectors.withColumn("a", col("a") * 1000 + 5)
    assert_same_rows(
        train_and_score(metres_df, "metres"),
        train_and_score(vectors, "kilometres"),
        tolerance=1e-7,
    )


def test_group_scores_are_independent_of_other_groups(spark, vectors, tmp_path):
    def train_and_score(df, name: str):
        GroupForests.train(
            df, KEYS, "gear", str(tmp_path / name), SMALL_FOREST_SETTINGS
        )
        return GroupForests.load(spark, str(tmp_path / name)).score(df, KEYS)

    input_df = vectors.withColumn(
        "gear",
        expr("CASE WHEN id = 0 THEN '' WHEN id < 500 THEN 'nets' ELSE 'lines' END"),
    )
    all_scores = train_and_score(input_df, "all").toArrow()
    assert len(all_scores) == 2000
    nets_scores_df = train_and_score(input_df.where("gear = 'nets'"), "nets")
    assert_same_rows(
        spark.createDataFrame(all_scores).where("gear = 'nets'"),
        nets_scores_df,
        tolerance=1e-7,
    )


def test_invalid_inputs_are_rejected(spark, forest, vectors, tmp_path):
    with pytest.raises(InputError, match="lacks features"):
        forest.score(vectors.drop("c"), KEYS)
    with pytest.raises(InputError, match="no threshold yet"):
        forest.load_threshold()
    with pytest.raises(InputError, match="no complete model"):
        Forest.load(spark, str(tmp_path))
    with pytest.raises(InputError, match="one row to train on"):
        Forest.train(vectors.limit(0), KEYS, str(tmp_path / "empty"))
    with pytest.raises(InputError, match="too large"):
        Forest.train(
            vectors, KEYS, str(tmp_path / "huge"), ForestSettings(10_000, 10_000)
        )
    with pytest.raises(InputError, match="needs a tree"):
        ForestSettings(num_trees=0)
