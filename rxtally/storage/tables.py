"""Parquet tables that apply versioned batches of changes exactly once.

Each batch is written to its own folder and is committed once Spark's ``_SUCCESS`` marker exists.
Write cost is therefore proportional to the changes, an interrupted write cannot corrupt the table, and a
replayed batch is ignored. Folders are merged on read. A table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from rxtally.datasets import NUMBER
from rxtally.frames import empty_frame
from rxtally.functions.money import money_sum
from rxtally.storage import filesystem

# Unless this option is disabled, Spark interprets the location of a catalog table as a glob pattern.
_GLOB_PATHS_OPTION = "__globPaths__"
_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<path>.*/batch-(?P<last>-?\d+)-from(?P<first>-?\d+)-\w+)/_SUCCESS"
)


@dataclass(frozen=True)
class _BatchFolder:
    """A folder covering batches ``first`` to ``last``. It supersedes any narrower folder in that range."""

    first: int
    last: int
    path: str


class AppendTable:
    """A table to which every batch appends its rows.

    Once ``compact_after`` uncompacted batches have accumulated, the next write first compacts them into one folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        compact_after: int = 50,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.compact_after = compact_after
        self._written_here: list[_BatchFolder] = []

    def version(self) -> int | None:
        """Return the version of the last committed batch, or None for a new table."""
        return max((folder.last for folder in self._folders()), default=None)

    def has(self, version: int) -> bool:
        """Return whether the table is at or past batch ``version``. Batches arrive in ascending order."""
        latest_version = self.version()
        return latest_version is not None and version <= latest_version

    def merge(self, changes_df: DataFrame, version: int) -> None:
        """Apply batch ``version``, unless it is already committed."""
        if self.has(version):
            return
        to_compact = self._to_compact(self._live_folders())
        if len(to_compact) >= max(self.compact_after, 2):
            self._write(
                self._combine(to_compact), to_compact[0].first, to_compact[-1].last
            )
        self._write(changes_df, version, version)

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with ``df`` as of batch ``version``, unless that batch is already committed."""
        if not self.has(version):
            self._write(
                df,
                min((folder.first for folder in self._folders()), default=version),
                version,
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the previous one if ``before`` is set to the latest batch version."""
        folders = self._live_folders(before)
        df = self._combine(folders) if len(folders) > 1 else self._scan(folders)
        return df.select(*self.schema.names)

    def last_changes(self) -> DataFrame:
        """Return the rows written by the latest batch."""
        return self._scan(self._live_folders()[-1:]).select(*self.schema.names)

    def superseded_folders(self) -> list[str]:
        """List the folders that new reads no longer need. A writer deletes only those that it wrote itself."""
        live_folders = self._live_folders()
        return [folder.path for folder in self._folders() if folder not in live_folders]

    def _to_compact(self, live_folders: list[_BatchFolder]) -> list[_BatchFolder]:
        return [folder for folder in live_folders[1:] if folder.first == folder.last]

    def _combine(self, folders: Sequence[_BatchFolder]) -> DataFrame:
        return self._scan(folders)

    def _scan(self, folders: Sequence[_BatchFolder]) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField("_version", LongType())])
        if not folders:
            return empty_frame(self.spark, schema)
        return filesystem.read_parquet(
            self.spark, schema, *[folder.path for folder in folders]
        )

    def _folders(self) -> list[_BatchFolder]:
        markers = map(
            _SUCCESS_MARKER_PATTERN.fullmatch,
            filesystem.find_files(self.spark, self.path, "*/_SUCCESS"),
        )
        folders = [
            _BatchFolder(int(m["first"]), int(m["last"]), m["path"])
            for m in markers
            if m
        ]
        return sorted(folders, key=lambda folder: (folder.last, -folder.first))

    def _live_folders(self, before: int | None = None) -> list[_BatchFolder]:
        live_folders = []
        for folder in reversed(self._folders()):
            if before is None or folder.last < before:
                live_folders.insert(0, folder)
                before = folder.first
        return live_folders

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        if first < last:
            self._clear_own_superseded()
        path = filesystem.qualify_path(
            self.spark, f"{self.path}/batch-{last}-from{first}-{uuid.uuid4().hex[:12]}"
        )
        self._save(
            df.select(*self.schema.names, lit(last).cast("long").alias("_version")),
            path,
        )
        self._written_here.append(_BatchFolder(first, last, path))

    def _save(self, df: DataFrame, path: str) -> None:
        _writer_with_success_marker(df).parquet(path)

    def _clear_own_superseded(self) -> None:
        """Delete the superseded folders that this instance wrote.

        Runs before more folders are superseded, so those that readers may still be using get a grace period.
        """
        live_folders = self._live_folders()
        for folder in [
            folder for folder in self._written_here if folder not in live_folders
        ]:
            filesystem.remove(self.spark, folder.path)
            self._written_here.remove(folder)


class BucketedTable(AppendTable):
    """An ``AppendTable`` in Spark's bucketed layout, so that joins and aggregations on ``key`` avoid a shuffle.

    The bucket count is encoded in the folder name. An existing table keeps its count; a new one uses ``buckets``,
    which defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        buckets: int | None = None,
        compact_after: int = 50,
    ):
        markers = filesystem.find_files(spark, path, "*-buckets/*/_SUCCESS")
        existing_buckets = markers and markers[0].split("/")[-3].removesuffix(
            "-buckets"
        )
        self.key = key
        self.buckets = int(
            existing_buckets
            or buckets
            or spark.conf.get("spark.sql.shuffle.partitions")
        )
        super().__init__(
            spark,
            filesystem.qualify_path(spark, f"{path}/{self.buckets}-buckets"),
            schema,
            compact_after,
        )

    @contextmanager
    def in_buckets(self) -> Iterator[DataFrame]:
        """Yield the data as a bucketed table, with a ``batch`` column holding the last batch of each row's folder."""
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema.toDDL()}, batch long) USING parquet "
                f"PARTITIONED BY (batch) CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS "
                f"LOCATION {_quote_sql_string(self.path)} OPTIONS ({_GLOB_PATHS_OPTION} false)"
            )
            partition_specs = [
                f"PARTITION (batch = {folder.last}) LOCATION {_quote_sql_string(folder.path)}"
                for folder in self._live_folders()
            ]
            if partition_specs:
                self.spark.sql(
                    f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}"
                )
            yield self.spark.table(table_name)

    def _save(self, df: DataFrame, path: str) -> None:
        with self._catalog_name() as table_name:
            writer = _writer_with_success_marker(
                df.repartition(self.buckets, self.key)
            ).bucketBy(self.buckets, self.key)
            writer.option(_GLOB_PATHS_OPTION, "false").saveAsTable(
                table_name, "parquet", path=path
            )

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary catalog table name, and drop the table on exit.

        Spark supports bucketing only through its catalog. The table is external, so dropping it keeps the files.
        """
        table_name = f"rxtally_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class _KeyedTable(AppendTable):
    """A table with one row per key. Keys must also be unique within each batch.

    Compaction rewrites the whole table in order to drop outdated rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = 50,
    ):
        super().__init__(spark, path, schema, compact_after)
        self.keys = list(keys)
        self.values = [name for name in self.schema.names if name not in self.keys]

    def _to_compact(self, live_folders: list[_BatchFolder]) -> list[_BatchFolder]:
        return live_folders


class UpsertTable(_KeyedTable):
    """A table that upserts each batch, replacing existing rows with the same key."""

    def _combine(self, folders: Sequence[_BatchFolder]) -> DataFrame:
        changes_df = self._scan(folders[1:])
        # The oldest folder holds most of the data. It is not shuffled as long as the changes are small.
        unchanged_df = self._scan(folders[:1]).join(changes_df, self.keys, "left_anti")
        if len(folders) > 2:
            latest = max_by(struct(*self.values, "_version"), "_version")
            changes_df = (
                changes_df.groupBy(*self.keys)
                .agg(latest.alias("latest"))
                .select(*self.keys, "latest.*")
            )
        return unchanged_df.unionByName(changes_df)


class TotalsTable(_KeyedTable):
    """A table that adds each batch's values to the running totals for their key."""

    def _combine(self, folders: Sequence[_BatchFolder]) -> DataFrame:
        sum_fns = {
            name: money_sum if self.schema[name].dataType == NUMBER else F.sum
            for name in self.values
        }
        return (
            self._scan(folders)
            .groupBy(*self.keys)
            .agg(*[fn(name).alias(name) for name, fn in sum_fns.items()])
        )


def _writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"
