"""A trained forest on shared storage, with its node table in ``nodes/`` and its metadata in ``forest.json``."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from wakeline.errors import InputError
from wakeline.forest.scoring import make_broadcast_scorer, score_in_shards
from wakeline.forest.training import (
    NODE_SCHEMA,
    ForestSettings,
    assemble_vector,
    draw_samples,
    train_trees,
)
from wakeline.functions.values import explode_records
from wakeline.operators.features import Scaling
from wakeline.partitioning import ensure_min_partitions
from wakeline.sources.publishing import (
    STAGING_DIR,
    publish_json,
    read_published_json,
    generate_version_id,
)
from wakeline.sources.storage import Storage, join_path

NODES = "nodes"
DESCRIPTION = "forest.json"
THRESHOLD = "threshold.json"

BROADCAST_LIMIT_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Forest:
    """A saved random cut forest model, named after its folder."""

    spark: SparkSession
    folder: str
    settings: ForestSettings
    features: tuple[str, ...]
    training_rows: int
    scaling: Scaling | None = None

    @classmethod
    def train(
        cls,
        features_df: DataFrame,
        keys: Sequence[str],
        folder: str,
        settings: ForestSettings = ForestSettings(),
        standardise: bool = False,
    ) -> "Forest":
        """Train on all columns except the unique ``keys`` and save the model to a new folder.

        ``features_df`` is scanned more than once, so it should be materialised first.
        """
        features = tuple(name for name in features_df.columns if name not in keys)
        training_rows = features_df.count()
        if not features or not training_rows:
            raise InputError(
                "a forest needs at least one feature and one row to train on"
            )
        scaling = Scaling.fit(features_df, features) if standardise else None
        forest = cls(
            features_df.sparkSession, folder, settings, features, training_rows, scaling
        )
        keyed_df = forest.scaled(features_df).withColumn("forest", lit(forest.name))
        forest.save(
            train_trees(
                draw_samples(keyed_df, keys, lit(training_rows), settings),
                features,
                settings,
            )
        )
        return forest

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forest":
        storage = Storage(spark)
        path = join_path(folder, DESCRIPTION)
        if not storage.exists(path):
            raise InputError(f"no complete model in {folder}")
        metadata = storage.read_json(path)
        scaling = Scaling(**metadata["scaling"]) if metadata["scaling"] else None
        settings = ForestSettings(**metadata["settings"])
        return cls(
            spark,
            folder,
            settings,
            tuple(metadata["features"]),
            metadata["training_rows"],
            scaling,
        )

    def save(self, nodes: DataFrame) -> None:
        """Write the node table, then the metadata file, which acts as the commit marker."""
        nodes.withColumn("forest", lit(self.name)).write.parquet(
            join_path(self.folder, NODES)
        )
        self.save_description()

    def save_description(self) -> None:
        metadata = {
            "settings": asdict(self.settings),
            "features": self.features,
            "training_rows": self.training_rows,
            "scaling": self.scaling and asdict(self.scaling),
        }
        Storage(self.spark).create_json(join_path(self.folder, DESCRIPTION), metadata)

    def save_threshold(self, threshold: float | None) -> None:
        """Save the score threshold above which streaming detection flags an anomaly."""
        publish_json(
            self.spark, {"threshold": threshold}, join_path(self.folder, THRESHOLD)
        )

    def load_threshold(self) -> float | None:
        payload = read_published_json(self.spark, join_path(self.folder, THRESHOLD))
        if payload is None:
            raise InputError(
                f"model {self.name} has no threshold yet; flag the archive with it first"
            )
        return payload["threshold"]

    @property
    def name(self) -> str:
        return self.folder.rstrip("/").rpartition("/")[2]

    @cached_property
    def nodes(self) -> DataFrame:
        return read_nodes([self])

    def is_complete(self) -> bool:
        return Storage(self.spark).exists(join_path(self.folder, DESCRIPTION))

    def describe_nodes(self) -> DataFrame:
        """Return each node's tree, path from the root ``T``, mass, cut feature and value, and bounding box size."""
        cut_feature = get(lit(list(self.features)), "cut_dimension").alias(
            "cut_feature"
        )
        return self.nodes.select(
            "tree", "node_path", "mass", cut_feature, "cut_value", "box_size"
        )

    def describe_cuts(self) -> DataFrame:
        """Return each feature's cut count and share of all cuts, both unweighted and weighted by node mass.

        A feature with a share near 0 has almost no influence on the model.
        """
        internal_nodes = self.nodes.filter("cut_dimension IS NOT NULL")
        cut_stats = (
            {
                "feature": lit(name),
                "cut_count": f"count_if(cut_dimension = {index})",
                "cut_share": f"try_divide(count_if(cut_dimension = {index}), count(*))",
                "weighted_share": f"try_divide(sum(IF(cut_dimension = {index}, mass, 0)), sum(mass))",
            }
            for index, name in enumerate(self.features)
        )
        return internal_nodes.select(explode_records(cut_stats))

    def score(self, features_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a ``score`` column. Input features must be unscaled, as any saved scaling is applied first."""
        missing_features = [
            name for name in self.features if name not in features_df.columns
        ]
        if missing_features:
            raise InputError(
                f"the input lacks features of model {self.name}: {missing_features}"
            )
        scaled_df = self.scaled(features_df)
        if self.settings.size_bound(len(self.features)) <= BROADCAST_LIMIT_BYTES:
            return ensure_min_partitions(scaled_df).withColumn(
                "score", self._scorer(assemble_vector(self.features))
            )
        keyed_df = scaled_df.withColumn("forest", lit(self.name))
        return score_in_shards(keyed_df, keys, self.features, self.nodes).drop("forest")

    @cached_property
    def _scorer(self) -> Callable[[Column], Column]:
        return make_broadcast_scorer(self.nodes)

    def scaled(self, features_df: DataFrame) -> DataFrame:
        """Apply the model's feature scaling, if any."""
        return self.scaling.apply(features_df) if self.scaling else features_df


def read_nodes(forests: Sequence[Forest]) -> DataFrame:
    """Read the node tables of one or more saved forests into a single DataFrame."""
    return (
        forests[0]
        .spark.read.schema(NODE_SCHEMA)
        .parquet(*[join_path(forest.folder, NODES) for forest in forests])
    )


def save_forests(
    forests: Sequence[Forest], nodes: DataFrame, parent_folder: str
) -> None:
    """Save forests trained in one job to separate folders under ``parent_folder``, using one partitioned write."""
    storage = Storage(nodes.sparkSession)
    staging_path = join_path(parent_folder, STAGING_DIR, generate_version_id())
    nodes.withColumn("model", col("forest")).write.partitionBy("model").parquet(
        staging_path
    )
    for forest in forests:
        if not storage.exists(join_path(forest.folder, NODES)):
            storage.move(
                join_path(staging_path, f"model={forest.name}"),
                join_path(forest.folder, NODES),
            )
        forest.save_description()
