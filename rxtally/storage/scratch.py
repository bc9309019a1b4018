"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss, and gives the optimizer accurate size
statistics and column pruning for downstream reads.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rxtally.session import is_local
from rxtally.storage import filesystem

_RUN_FOLDER = f"rxtally-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is accessible to all executors."""
    return f"{_shared_root(spark)}/{_RUN_FOLDER}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Compute ``df`` once, and return a DataFrame that reads the stored copy."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return filesystem.read_parquet(spark, df.schema, path)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the given aggregate metrics over all rows in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return materialize(observed_df, label), observation.get


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folder. Results that were not written elsewhere are lost."""
    filesystem.remove(spark, f"{_shared_root(spark)}/{_RUN_FOLDER}")


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if is_local(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")
