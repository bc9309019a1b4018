"""Parquet source tables for the named queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxtally.datasets import CLAIMS, PHARMACIES, PHARMACY_UPDATES, REVERTS, Dataset
from rxtally.operators.validation import filter_valid_rows
from rxtally.sources.deliveries import FILES_SCHEMA, ArchiveSource, standard_folders

_ARCHIVE_TABLES = {
    "pharmacies": "pharmacy_files",
    "claims": "claim_files",
    "reverts": "revert_files",
}


@dataclass(frozen=True)
class Warehouse:
    """A folder with one ``<name>.parquet`` file or folder per table.

    ``claims``, ``reverts``, ``pharmacies`` and ``pharmacy_updates`` contain typed but unvalidated
    rows. ``claim_files``, ``revert_files`` and ``pharmacy_files`` archive the raw input files.
    """

    spark: SparkSession
    path: str

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read all rows of a dataset's table without validation."""
        return self._table(
            dataset.name,
            dataset.schema if dataset == PHARMACIES else dataset.event_schema,
        )

    def claims(self) -> DataFrame:
        return filter_valid_rows(self.raw(CLAIMS), CLAIMS)

    def reverts(self) -> DataFrame:
        return filter_valid_rows(self.raw(REVERTS), REVERTS)

    def pharmacies(self) -> DataFrame:
        return filter_valid_rows(self.raw(PHARMACIES), PHARMACIES)

    def pharmacy_updates(self) -> DataFrame:
        return filter_valid_rows(self.raw(PHARMACY_UPDATES), PHARMACY_UPDATES)

    def archive(
        self, *datasets: Dataset, roots: tuple[str, ...] = ("input",)
    ) -> ArchiveSource:
        """Return a source for the given datasets' archived files that were delivered to ``<root>/<dataset>``."""
        tables = {
            d.name: self._table(_ARCHIVE_TABLES[d.name], FILES_SCHEMA) for d in datasets
        }
        return ArchiveSource(self.spark, tables, standard_folders(*roots))

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")
