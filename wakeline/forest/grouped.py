"""Per-group forests (e.g. one per gear type) trained on standardised features.

Trees and scaling statistics stay in DataFrames from training to scoring, so the number of groups is not limited.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.errors import InputError
from wakeline.forest.model import NODES
from wakeline.forest.scoring import score_in_shards
from wakeline.forest.training import (
    NODE_SCHEMA,
    ForestSettings,
    draw_samples,
    train_trees,
)
from wakeline.operators.features import scaling_statistics, standardise_within_groups
from wakeline.sources.scratch import broadcast_if_small
from wakeline.sources.storage import Storage, join_path

METADATA_FILE = "forests.json"
SCALINGS_DIR = "scalings"
SCALING_SCHEMA = (
    "forest string, row_count bigint, means array<double>, deviations array<double>"
)


@dataclass(frozen=True)
class GroupForests:
    """A set of saved forests, keyed by the value of the string column ``group``."""

    spark: SparkSession
    folder: str
    group: str
    features: tuple[str, ...]

    @classmethod
    def train(
        cls,
        features_df: DataFrame,
        keys: Sequence[str],
        group_col: str,
        folder: str,
        settings: ForestSettings = ForestSettings(),
    ) -> "GroupForests":
        """Train on all columns except the unique ``keys`` and ``group_col``, and save the forests to a new folder."""
        features = tuple(
            name for name in features_df.columns if name not in (*keys, group_col)
        )
        forests = cls(features_df.sparkSession, folder, group_col, features)
        keyed_df = features_df.withColumn("forest", col(group_col))
        scaling_statistics(keyed_df, features, by=["forest"]).write.parquet(
            join_path(folder, SCALINGS_DIR)
        )
        samples = draw_samples(
            forests._scaled(features_df), keys, col("row_count"), settings
        )
        train_trees(samples, features, settings).write.parquet(join_path(folder, NODES))
        metadata = {
            "group": group_col,
            "features": features,
            "settings": asdict(settings),
        }
        Storage(forests.spark).create_json(join_path(folder, METADATA_FILE), metadata)
        return forests

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "GroupForests":
        storage = Storage(spark)
        path = join_path(folder, METADATA_FILE)
        if not storage.exists(path):
            raise InputError(f"no complete models in {folder}")
        metadata = storage.read_json(path)
        return cls(spark, folder, metadata["group"], tuple(metadata["features"]))

    def score(self, features_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the keys, group, ``training_rows`` and ``score`` for each row whose group has a trained forest."""
        nodes = self.spark.read.schema(NODE_SCHEMA).parquet(
            join_path(self.folder, NODES)
        )
        scored_df = score_in_shards(
            self._scaled(features_df), keys, self.features, nodes
        )
        return scored_df.selectExpr(
            *keys, self.group, "row_count AS training_rows", "score"
        )

    def _scaled(self, features_df: DataFrame) -> DataFrame:
        scaling_stats = self.spark.read.schema(SCALING_SCHEMA).parquet(
            join_path(self.folder, SCALINGS_DIR)
        )
        keyed_df = features_df.withColumn("forest", col(self.group))
        return standardise_within_groups(
            keyed_df.join(broadcast_if_small(scaling_stats), "forest"), self.features
        )
