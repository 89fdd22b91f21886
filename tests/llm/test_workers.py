"""Tests for the Python worker memory settings applied by ``prepare_workers``."""

import os

import pyarrow as pa

from wakeline.llm.workers import prepare_workers


def test_workers_use_system_allocator_and_disable_tokenizer_parallelism(spark):
    def get_worker_settings(batches):
        pool = pa.default_memory_pool().backend_name
        parallelism = os.environ.get("TOKENIZERS_PARALLELISM", "")
        return (
            pa.record_batch({"pool": [pool], "threads": [parallelism]}) for _ in batches
        )

    prepare_workers(spark)
    settings_df = spark.range(1, numPartitions=1).mapInArrow(
        get_worker_settings, "pool string, threads string"
    )
    assert settings_df.collect() == [("system", "false")]


def test_preserves_existing_session_environment_variable(spark, monkeypatch):
    monkeypatch.setitem(
        spark.sparkContext.environment, "TOKENIZERS_PARALLELISM", "true"
    )
    prepare_workers(spark)
    assert spark.sparkContext.environment["TOKENIZERS_PARALLELISM"] == "true"
