"""Resumable end-to-end pipeline: export raw uploads, train a model, score and flag anomalies."""

import logging
from dataclasses import asdict
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wakeline.errors import InputError
from wakeline.forest.training import ForestSettings
from wakeline.operators.deviation_rules import Z_SCORE_THRESHOLD
from wakeline.plans.detection import read_flags, run_flagging, run_scoring
from wakeline.plans.etl import run_vessel_day_etl
from wakeline.plans.layout import AGGREGATED, RAW
from wakeline.plans.training import open_vessel_days, run_training
from wakeline.sources.publishing import publish_json, read_published_json
from wakeline.sources.storage import Storage, join_path

log = logging.getLogger(__name__)

PROGRESS_FILE = "progress.json"


def run_detection(
    spark: SparkSession,
    base_folder: str,
    settings: ForestSettings = ForestSettings(),
    standardise: bool = False,
    k: float = Z_SCORE_THRESHOLD,
) -> DataFrame:
    """Run the pipeline from ``raw/`` to ``anomalies/`` and return every vessel-day with its anomaly flag.

    Each stage reads the previous stage's output and is recorded in ``progress.json`` on completion. Errors propagate,
    and the next run resumes from the failed stage unless the raw files or settings have changed.
    """
    raw_folder = join_path(base_folder, RAW)
    progress_path = join_path(base_folder, PROGRESS_FILE)
    get_export = cache(lambda: open_vessel_days(spark, base_folder))
    stages = {
        "export": lambda: run_vessel_day_etl(
            spark, raw_folder, join_path(base_folder, AGGREGATED)
        ),
        "train": lambda: run_training(
            spark, base_folder, settings, standardise, get_export()
        ),
        "score": lambda: run_scoring(spark, base_folder, get_export().rows),
        "flag": lambda: run_flagging(spark, base_folder, k, get_export().rows),
    }
    inputs = {
        **_fingerprint_files(spark, raw_folder),
        **asdict(settings),
        "standardise": standardise,
        "k": k,
    }
    progress = read_published_json(spark, progress_path)
    completed_stages = (
        progress["finished"] if progress and progress["inputs"] == inputs else []
    )
    for name, run_stage in stages.items():
        if name in completed_stages:
            log.info("stage %s is already finished", name)
            continue
        run_stage()
        completed_stages.append(name)
        publish_json(
            spark, {"inputs": inputs, "finished": completed_stages}, progress_path
        )
    return read_flags(spark, base_folder).drop("model_name")


def _fingerprint_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the file count and a hash of file paths, sizes and modification times, without reading contents."""
    if not Storage(spark).exists(folder):
        raise InputError(f"input not found: {folder}")
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    digest = expr("bit_xor(xxhash64(path, length, modificationTime)) AS raw_digest")
    return files.agg(expr("count(*) AS raw_files"), digest).first().asDict()
