"""Queries that cluster vessel-days and predict missing labels."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.classifiers import predict_fishing_probabilities, predict_gears
from wakeline.operators.clusters import cluster_days
from wakeline.queries.features import standardised_features
from wakeline.sources import tables


def vessel_day_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each vessel-day to one of eight behaviour clusters and compute its distance to the centroid."""
    return cluster_days(standardised_features(spark, tables_dir))


def fishing_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a classifier on labelled reports to predict the fishing probability of unlabelled ones.

    One in five vessels is held out of training, so the ``test`` rows can be used to evaluate the model.
    """
    return predict_fishing_probabilities(tables.read_positions(spark, tables_dir))


def gear_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each vessel's gear type from its movement, to suggest a label where the gear is unknown.

    One in five vessels is held out of training, so the ``test`` rows can be used to evaluate the model.
    """
    return predict_gears(tables.read_positions(spark, tables_dir))
