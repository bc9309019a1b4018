"""File operations missing from the DataFrame API, for any file system that Spark is configured to use."""

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MAX_CONCURRENT_REQUESTS = 16


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read literal paths with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as file scans report it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def find_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the files matching a glob pattern relative to ``folder``. A missing folder returns an empty list."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = fs.globStatus(hadoop_path) or []
    return sorted(match.getPath().toString() for match in matches if match.isFile())


def get_mtime_millis(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def copy(spark: SparkSession, source: str, target: str) -> None:
    source_fs, source_path = _resolve_hadoop_path(spark, source)
    target_fs, target_path = _resolve_hadoop_path(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        source_fs, source_path, target_fs, target_path, False, source_fs.getConf()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def transfer_concurrently(
    spark: SparkSession,
    transfer_fn: Callable[[SparkSession, str, str], None],
    source_to_target: Mapping[str, str],
) -> None:
    """``copy`` or ``move`` each source to its target concurrently, since object store requests are I/O-bound."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        list(
            pool.map(
                partial(transfer_fn, spark),
                source_to_target.keys(),
                source_to_target.values(),
            )
        )


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Use only on folders that the caller created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
