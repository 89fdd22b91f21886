"""Grid search over the forest's tree count, sample size and feature scaling, evaluated on labelled vessel-days."""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr, lit

from wakeline.errors import InputError
from wakeline.forest.model import Forest
from wakeline.forest.scoring import score_in_shards
from wakeline.forest.training import ForestSettings, draw_samples, train_trees
from wakeline.functions.values import explode_records
from wakeline.operators.evaluation import mark_best, roc_auc
from wakeline.operators.features import Scaling, select_feature_columns
from wakeline.operators.sampling import DEFAULT_SEED
from wakeline.schema import DAY_KEY
from wakeline.sources.scratch import materialise

TREE_COUNTS = (50, 100)
SAMPLE_SIZES = (128, 256, 512)


def run_tuning(
    vectors: DataFrame,
    labels: DataFrame,
    model_folder: str,
    tree_counts: Sequence[int] = TREE_COUNTS,
    sample_sizes: Sequence[int] = SAMPLE_SIZES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each hyperparameter combination's ROC AUC on the labelled days; save the best model to ``model_folder``.

    Training is unsupervised and uses all of ``vectors``, which should be materialised. Each tree is independent of the
    forest size, so smaller forests reuse the first trees of the largest instead of being retrained. One job trains all
    trees and another scores all combinations.
    """
    spark = vectors.sparkSession
    features = select_feature_columns(vectors.columns, DAY_KEY)
    scaling = Scaling.fit(vectors, features)
    if not scaling.row_count:
        raise InputError("there are no vessel-days to tune on")

    # Forest names are built incrementally in the format "<sample size>/<scaling>/<tree count>".
    def expand_by_scaling(df: DataFrame) -> DataFrame:
        unscaled = df.withColumn("forest", expr("concat(forest, '/none')"))
        return unscaled.unionByName(
            scaling.apply(df).withColumn("forest", expr("concat(forest, '/standard')"))
        )

    def expand_by_tree_count(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("num_trees", explode(lit(list(tree_counts))))
        return exploded.withColumn("forest", expr("concat(forest, '/', num_trees)"))

    def draw_training_samples(size: int) -> DataFrame:
        forest_vectors = vectors.withColumn("forest", lit(str(size)))
        return draw_samples(
            forest_vectors,
            DAY_KEY,
            lit(scaling.row_count),
            ForestSettings(max(tree_counts), size, seed),
        )

    samples = expand_by_scaling(
        materialise(
            reduce(DataFrame.unionByName, map(draw_training_samples, sample_sizes))
        )
    )
    trained_nodes = materialise(
        train_trees(
            samples, features, ForestSettings(max(tree_counts), max(sample_sizes), seed)
        )
    )
    nodes = (
        expand_by_tree_count(trained_nodes).filter("tree < num_trees").drop("num_trees")
    )

    sample_size_col = explode(lit([str(size) for size in sample_sizes]))
    labelled_vectors = materialise(vectors.join(labels, list(DAY_KEY))).withColumn(
        "forest", sample_size_col
    )
    scores = score_in_shards(
        expand_by_tree_count(expand_by_scaling(labelled_vectors)),
        DAY_KEY,
        features,
        nodes,
    )

    param_grid = explode_records(
        {
            "forest": f"'{size}/{scaling_method}/{num_trees}'",
            "num_trees": str(num_trees),
            "num_samples_per_tree": str(size),
            "scaling": f"'{scaling_method}'",
        }
        for num_trees, size, scaling_method in product(
            tree_counts, sample_sizes, ("none", "standard")
        )
    )
    metrics = (
        spark.range(1)
        .select(param_grid)
        .join(roc_auc(scores, by=["forest"]), "forest", "left")
    )
    sort_order = [desc("roc_auc"), "num_trees", "num_samples_per_tree", "scaling"]
    results = materialise(
        mark_best(metrics.fillna(0, ["labelled_days"]), sort_order, "is_best")
    )

    best_trial = results.filter("is_best").first()
    settings = ForestSettings(
        best_trial.num_trees, best_trial.num_samples_per_tree, seed
    )
    best_scaling = scaling if best_trial.scaling == "standard" else None
    forest = Forest(
        spark, model_folder, settings, features, scaling.row_count, best_scaling
    )
    forest.save(nodes.filter(col("forest") == best_trial.forest))
    return results.drop("forest")
