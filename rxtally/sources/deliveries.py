"""Input file sources, backed by folders or by an archive table with one row per file.

In both cases, *input files* are direct children of a folder, have the dataset's extension (case-sensitive)
and do not start with a dot. A missing or empty folder yields no files and is not an error.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    substring_index,
    timestamp_millis,
    try_validate_utf8,
)
from pyspark.sql.types import StructField, StructType

from rxtally.datasets import INPUT_DATASETS, TEXT, TIME, Dataset
from rxtally.frames import empty_frame, union_all
from rxtally.sources.records import DEFAULT_READ_OPTIONS, Load, ReadOptions, parse_files
from rxtally.storage import filesystem
from rxtally.storage.scratch import new_scratch_path

# By default, a file stream silently skips files modified more than a week before the newest file.
FILE_RETENTION_OPTIONS = {"maxFileAge": "36500d"}

BATCH_BYTES_PER_CORE = 256 * 2**20

FILES_SCHEMA = StructType(
    [
        StructField("file_path", TEXT),
        StructField("received_at", TIME),
        StructField("body", TEXT),
    ]
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class FileSource(Protocol):
    """A source of input files for each dataset."""

    spark: SparkSession

    def files(self, dataset: Dataset) -> DataFrame:
        """Return one row per input file, with its ``file_path``, ``received_at`` and ``body``."""

    def load(self, dataset: Dataset) -> Load:
        """Parse and validate the records in the dataset's input files."""


def standard_folders(*roots: str) -> dict[str, list[str]]:
    """Return the standard folder layout: ``pharmacies``, ``claims`` and ``reverts`` under each root."""
    return {
        dataset.name: [f"{root.rstrip('/')}/{dataset.name}" for root in roots]
        for dataset in INPUT_DATASETS
    }


def is_input_file(path: Column, folders: Sequence[str], dataset: Dataset) -> Column:
    """Return a predicate that is true if ``path`` is an input file in one of ``folders``."""
    file_name = substring_index(path, "/", -1)
    parent = left(path, length(path) - length(file_name) - 1)
    return (
        parent.isin([folder.rstrip("/") for folder in folders])
        & path.endswith(f".{dataset.file_format}")
        & ~file_name.startswith(".")
    )


@dataclass(frozen=True)
class ArchiveSource:
    """A source for files stored as (file_path, received_at, body) rows, avoiding the small files problem.

    ``tables`` and ``folders`` are keyed by dataset name; the folders are matched against ``file_path``.
    """

    spark: SparkSession
    tables: Mapping[str, DataFrame]
    folders: Mapping[str, Sequence[str]]
    options: ReadOptions = DEFAULT_READ_OPTIONS

    def files(self, dataset: Dataset) -> DataFrame:
        folders = self.folders.get(dataset.name, [])
        return self.tables[dataset.name].filter(
            is_input_file(col("file_path"), folders, dataset)
        )

    def load(self, dataset: Dataset) -> Load:
        return parse_files(
            ensure_min_partitions(self.files(dataset)), dataset, self.options
        )


@dataclass(frozen=True)
class FolderSource:
    """A source for files on any file system Spark supports; ``folders`` is keyed by dataset name.

    ``received_at`` is the file's modification time in the session time zone.
    """

    spark: SparkSession
    folders: Mapping[str, Sequence[str]]
    options: ReadOptions = DEFAULT_READ_OPTIONS

    def files(self, dataset: Dataset) -> DataFrame:
        return self._scan(dataset)[0]

    def load(self, dataset: Dataset) -> Load:
        """Parse the files eagerly, which is required to detect listed files that the scan skipped."""
        files, listed_paths = self._scan(dataset)
        return (
            parse_files(files, dataset, self.options)
            .stored()
            .accounting_for(listed_paths)
        )

    def listed(self, dataset: Dataset) -> DataFrame:
        """Return the ``file_path`` of every current input file, including unreadable ones."""
        return self._scan(dataset)[1]

    def named(self, paths: Sequence[str], dataset: Dataset) -> DataFrame:
        """Read a small set of paths from ``listed``, skipping files that are empty or cannot be opened."""
        file_dfs = [empty_frame(self.spark, FILES_SCHEMA)]
        for folder in self._qualified_folders(dataset):
            paths_in_folder = {
                path for path in paths if path.rpartition("/")[0] == folder
            }
            if hidden_paths := {
                path for path in paths_in_folder if path.startswith(f"{folder}/_")
            }:
                file_dfs.append(
                    self._read_hidden(folder, sorted(hidden_paths), dataset)
                )
            if visible_paths := [
                filesystem.escape_glob(path)
                for path in paths_in_folder - hidden_paths
                if filesystem.exists(self.spark, path)
            ]:
                binary_files = self.spark.read.load(
                    visible_paths, "binaryFile", **_scan_options(dataset)
                )
                file_dfs.append(_decode_input_files(binary_files, folder, dataset))
        return union_all(file_dfs)

    def stream(self, dataset: Dataset) -> DataFrame:
        """Stream input files as they arrive, regardless of age, oldest first and in size-limited micro-batches.

        The folders must exist. Spark's file streams skip files that are empty, cannot be opened or
        have a name starting with ``_``; compare with ``listed`` to find them.
        """
        folders = self._qualified_folders(dataset)
        if not folders:
            raise ValueError(f"no folder was given for {dataset.name}")
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.options(
            **_scan_options(dataset),
            **FILE_RETENTION_OPTIONS,
            **rate_limit_options(self.spark),
        )
        return union_all(
            _decode_input_files(
                reader.load(filesystem.escape_glob(path)), path, dataset
            )
            for path in folders
        )

    def _qualified_folders(self, dataset: Dataset) -> list[str]:
        folders = self.folders.get(dataset.name, [])
        return sorted(
            {filesystem.qualify_path(self.spark, folder) for folder in folders}
        )

    def _scan(self, dataset: Dataset) -> tuple[DataFrame, DataFrame]:
        """Return the files Spark can open and the paths of all listed input files."""
        file_dfs, listed_paths = [empty_frame(self.spark, FILES_SCHEMA)], []
        for folder in self._qualified_folders(dataset):
            if not filesystem.exists(self.spark, folder):
                continue
            binary_files = self._read_binary(folder, dataset)
            file_dfs.append(_decode_input_files(binary_files, folder, dataset))
            listed_paths += [_normalize_uri(uri) for uri in binary_files.inputFiles()]
            if hidden_paths := filesystem.find_files(
                self.spark, folder, f"_*.{dataset.file_format}"
            ):
                file_dfs.append(self._read_hidden(folder, hidden_paths, dataset))
                listed_paths += hidden_paths
        paths_df = self.spark.createDataFrame(
            [(path,) for path in set(listed_paths)], "file_path string"
        )
        is_input = is_input_file(
            col("file_path"), self._qualified_folders(dataset), dataset
        )
        return union_all(file_dfs), paths_df.filter(is_input)

    def _read_binary(self, folder: str, dataset: Dataset) -> DataFrame:
        return self.spark.read.load(
            filesystem.escape_glob(folder), "binaryFile", **_scan_options(dataset)
        )

    def _read_hidden(
        self, folder: str, paths: Sequence[str], dataset: Dataset
    ) -> DataFrame:
        """Read files starting with ``_``, which Spark ignores, via copies prefixed with their modification time."""
        staging_dir = filesystem.qualify_path(
            self.spark, new_scratch_path(self.spark, "renamed")
        )
        filesystem.transfer_concurrently(
            self.spark, _copy_with_mtime_prefix, dict.fromkeys(paths, staging_dir)
        )
        mtime_millis, file_name = (
            regexp_extract("file_path", r"/(-?\d+)(_[^/]*)\z", group)
            for group in (1, 2)
        )
        original_metadata = {
            "file_path": concat(lit(f"{folder}/"), file_name),
            "received_at": timestamp_millis(mtime_millis.cast("long")).cast(TIME),
        }
        return _decode_input_files(
            self._read_binary(staging_dir, dataset), staging_dir, dataset
        ).withColumns(original_metadata)


def rate_limit_options(spark: SparkSession) -> dict[str, str]:
    """Return options that rate-limit a file stream. Excess files are deferred to the next micro-batch."""
    return {
        "maxBytesPerTrigger": str(
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    }


def ensure_min_partitions(files: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores; parsing is expensive enough to justify the shuffle."""
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files
        if files.rdd.getNumPartitions() >= num_cores
        else files.repartition(num_cores, "file_path")
    )


def _copy_with_mtime_prefix(spark: SparkSession, path: str, folder: str) -> None:
    filesystem.copy(
        spark,
        path,
        f"{folder}/{filesystem.get_mtime_millis(spark, path)}{path.rpartition('/')[2]}",
    )


def _scan_options(dataset: Dataset) -> dict[str, str]:
    """Return file scan options. Recursive lookup disables partition discovery for ``key=value`` subfolders."""
    return {
        "pathGlobFilter": f"*.{dataset.file_format}",
        "recursiveFileLookup": "true",
        "ignoreCorruptFiles": "true",
        "ignoreMissingFiles": "true",
    }


def _decode_input_files(
    binary_files: DataFrame, folder: str, dataset: Dataset
) -> DataFrame:
    return binary_files.filter(is_input_file(col("path"), [folder], dataset)).select(
        col("path").alias("file_path"),
        col("modificationTime").cast(TIME).alias("received_at"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
    )


def _normalize_uri(uri: str) -> str:
    """Normalize a listed URI to match the format of the scan's ``path`` column."""
    parts = urlsplit(uri)
    host = f"//{parts.netloc}" if parts.netloc else ""
    return f"{parts.scheme}:{host}{unquote(parts.path)}"
