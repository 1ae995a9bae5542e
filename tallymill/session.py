"""SparkSession helpers for configuration, parallelism and checkpointing."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@contextmanager
def default_settings(
    spark: SparkSession, defaults: dict[str, object]
) -> Iterator[None]:
    """Temporarily apply defaults for the config keys that the user has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for work that Spark cannot partition by input size.

    Uses the number of shuffle partitions, with a minimum of one task per core. A local session
    with no explicit partition setting gets one task per core.
    """
    configured = spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get(
        SHUFFLE_PARTITIONS, None
    )
    fallback = 1 if _is_local(spark) else spark.conf.get(SHUFFLE_PARTITIONS)
    return max(int(configured or fallback), spark.sparkContext.defaultParallelism)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    The directory must be accessible to all executors and survive executor loss. Only a local
    session falls back to a temporary directory when none is configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallymill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitions."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
