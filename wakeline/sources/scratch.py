"""Scratch storage in the cluster's shared checkpoint directory.

Reused intermediate results are written there as Parquet. Unlike cached blocks, they survive executor loss and give
downstream steps column pruning and accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from wakeline.errors import InputError
from wakeline.sources.storage import Storage, join_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_LIMIT_BYTES = 128 * 2**20

_roots: dict[tuple[str, str | None], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors. It is cleaned up when the scratch scope or application ends."""
    return join_path(
        _scope.get() or _get_application_root(spark), f"{prefix}-{uuid4().hex[:12]}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in a long-running stream."""
    with Storage(spark).temporary_folder(new_scratch_path(spark, "scope")) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialise(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, computing it once and truncating its lineage."""
    folder = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialise one side of a join and hint a broadcast join if it fits the limit, otherwise a sort-merge join."""
    observation = Observation()
    materialised_df = materialise(
        df.observe(observation, expr("sum(octet_length(to_json(struct(*)))) AS bytes"))
    )
    return materialised_df.hint(
        "broadcast" if (observation.get["bytes"] or 0) <= limit_bytes else "merge"
    )


def _get_application_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    cache_key = (sc.applicationId, checkpoint_dir)
    if cache_key not in _roots:
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise InputError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = join_path(
            checkpoint_dir or tempfile.gettempdir(), f"wakeline-{uuid4().hex}"
        )
        Storage(spark).make_application_folder(root)
        _roots[cache_key] = root
    return _roots[cache_key]
