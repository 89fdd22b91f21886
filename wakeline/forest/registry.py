"""Model registry for a deployment: a folder and metadata record per model, plus a pointer to the current model."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wakeline.errors import InputError
from wakeline.forest.model import Forest
from wakeline.sources.publishing import (
    publish_json,
    read_published_json,
    generate_version_id,
)
from wakeline.sources.storage import Storage, join_path

CURRENT_MODEL_FILE = "model_info.json"
REGISTRY_DIR = "registry"
RECORD_SCHEMA = (
    "model_name string, num_trees int, num_samples_per_tree int, training_rows bigint, rows_per_tree int, "
    "node_count bigint, feature_columns_used array<string>, input_data_source string, etl_metadata_source string, "
    "model_month date, threshold double, metrics map<string, double>"
)


class ModelRegistry:
    """One JSON record per model, of which only the metrics ever change; ``model_info.json`` repeats the current one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def folder_of(self, model_name: str) -> str:
        return join_path(self.folder, model_name)

    def new_model_folder(self) -> str:
        return self.folder_of(f"forest-{generate_version_id()}")

    def names(self) -> set[str]:
        return {
            name.removesuffix(".json")
            for name in Storage(self.spark).names(join_path(self.folder, REGISTRY_DIR))
        }

    def add(self, forest: Forest, **extra_fields: Any) -> dict[str, Any]:
        """Register a saved model, with any extra ``RECORD_SCHEMA`` fields, and return its record."""
        record = {
            "model_name": forest.name,
            "num_trees": forest.settings.num_trees,
            "num_samples_per_tree": forest.settings.num_samples_per_tree,
            "training_rows": forest.training_rows,
            "feature_columns_used": forest.features,
            **extra_fields,
        }
        publish_json(
            self.spark,
            record,
            join_path(self.folder, REGISTRY_DIR, f"{forest.name}.json"),
        )
        return record

    def deploy(self, model_folder: str, **extra_fields: Any) -> Forest:
        """Register a model saved under this registry's folder and make it the current model.

        The model is reloaded and its node statistics are computed first, so ``model_info.json`` never points to an
        incomplete model.
        """
        forest = Forest.load(self.spark, model_folder)
        rows_per_tree, node_count = forest.nodes.agg(F.max("mass"), count("*")).first()
        record = self.add(
            forest, rows_per_tree=rows_per_tree, node_count=node_count, **extra_fields
        )
        publish_json(self.spark, record, join_path(self.folder, CURRENT_MODEL_FILE))
        return forest

    def current(self) -> Forest:
        """Load the most recently deployed model."""
        return Forest.load(
            self.spark, self.folder_of(self._current_details()["model_name"])
        )

    def record_metrics(self, metrics: dict[str, float | None]) -> None:
        """Save evaluation metrics to the current model's record, replacing any previous metrics."""
        record = self._current_details() | {"metrics": metrics}
        publish_json(
            self.spark,
            record,
            join_path(self.folder, REGISTRY_DIR, f"{record['model_name']}.json"),
        )
        publish_json(self.spark, record, join_path(self.folder, CURRENT_MODEL_FILE))

    def current_record(self) -> DataFrame:
        return self._read(CURRENT_MODEL_FILE)

    def records(self) -> DataFrame:
        return (
            self._read(REGISTRY_DIR)
            if self.names()
            else self.spark.createDataFrame([], RECORD_SCHEMA)
        )

    def _current_details(self) -> dict[str, Any]:
        record = read_published_json(
            self.spark, join_path(self.folder, CURRENT_MODEL_FILE)
        )
        if record is None:
            raise InputError(f"no model has been deployed in {self.folder}")
        return record

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.json(
            join_path(self.folder, name),
            schema=RECORD_SCHEMA,
            multiLine=True,
            mode="FAILFAST",
        )
