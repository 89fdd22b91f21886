"""Session and Python worker setup for text processing. None of these settings affect results."""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

import wakeline

# Spark's default batch size suits short rows. Document batches reach tens of MB, and the JVM and the worker each
# hold several copies.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4 * 2**20

# Workers are reused, so memory retained by one step adds to the footprint of all later steps.
WORKER_ENVIRONMENT = {
    # Arrow's default allocator retains freed memory, making it unavailable to NumPy and the tokenizer.
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    # By default, glibc raises both thresholds whenever a large array is freed, then retains such arrays' memory.
    "MALLOC_MMAP_THRESHOLD_": str(4 * 2**20),
    "MALLOC_TRIM_THRESHOLD_": str(16 * 2**20),
    # A task has one core, but the tokenizer would start a thread per machine core, each with its own heap and cache.
    "TOKENIZERS_PARALLELISM": "false",
}


def prepare_workers(spark: SparkSession) -> None:
    """Limit Arrow batch size and worker memory retention, and add the library to ``PYTHONPATH`` in local mode.

    Existing session settings, including ``spark.executorEnv``, are preserved. On a cluster, workers get the library
    from ``--py-files`` instead.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)
    sc = spark.sparkContext
    import_root = str(Path(wakeline.__file__).parents[1])
    for name, value in WORKER_ENVIRONMENT.items():
        sc.environment.setdefault(name, value)
    python_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and import_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*python_paths, import_root])
        )


def release_free_memory() -> None:
    """Release this process's unused memory to the operating system. Intended for use inside tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
