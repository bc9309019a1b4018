"""SparkSession defaults and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# These settings do not affect results. They enable skew join handling, avoid a sort by using a shuffled
# hash join when one side's partitions are small, and keep streaming state off-heap.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    _CHANGELOG_CHECKPOINTING_KEY: "true",
}


def start_session(app_name: str = "rxtally") -> SparkSession:
    """Get or create a session, applying defaults for any settings the cluster has not configured."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    _apply_default_conf(spark)
    return spark


@contextmanager
def defaults_in_force(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the defaults to an existing session. Streams started in this context retain them."""
    applied_keys = _apply_default_conf(spark)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def settings_in_force(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started in this context retain the overrides."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stream_join_settings(spark: SparkSession, stops_soon: bool) -> dict[str, str]:
    """Return settings that speed up checkpointing and recovery of stream-stream join state (RocksDB only)."""
    if (
        spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        != _ROCKSDB_PROVIDER
    ):
        return {}
    # Use one state store per partition instead of four.
    settings = {"spark.sql.streaming.join.stateFormatVersion": "3"}
    if stops_soon:
        # With changelog checkpointing, Spark only saves snapshots in the background of a running stream. Short
        # runs usually stop before that, so each would start by replaying the changelogs of previous runs.
        settings[_CHANGELOG_CHECKPOINTING_KEY] = "false"
    return settings


def _apply_default_conf(spark: SparkSession) -> list[str]:
    defaults = dict(DEFAULT_SPARK_CONF)
    if is_local(spark):
        # Streaming state partitions are never coalesced, and Spark's default of 200 is too high for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run actions concurrently so small jobs do not leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item using ``run_concurrently``. Intended for small collections."""
    return run_concurrently(spark, *[partial(action, item) for item in items])
