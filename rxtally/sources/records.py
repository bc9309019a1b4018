"""Parse input files into typed records, and report rejected records and unreadable files.

The format modules parse files into *raw records*:

- ``file_path``, and ``problem`` if the whole file is unreadable;
- ``row_index`` and the ``record`` text, both null in the placeholder row for a file with no records;
- ``texts``, a struct with the string value of each required field, and the ``field_names`` present in the input.

``validate_records`` converts these to *validated records*, from which a ``Load`` derives valid rows and reports.
"""

from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)
from pyspark.sql.types import StructType

from rxtally.datasets import NUMBER, TEXT, TIME, Dataset, Field
from rxtally.frames import union_all, with_columns_once
from rxtally.functions.conversion import strip_leading_zeros, to_number, to_time
from rxtally.sources.csv_files import parse_csv_records
from rxtally.sources.json_files import parse_array_records, parse_object_records
from rxtally.storage.scratch import materialize

_CODE_COLUMNS = ("npi", "ndc")


@dataclass(frozen=True)
class ReadOptions:
    """Parsing options for feeds that deviate from the standard format.

    Attributes:
        time_formats: Spark datetime patterns to accept in addition to ISO 8601.
        null_tokens: Strings to treat as null, such as ``NA``.
        strip_leading_zeros: Strip leading zeros from all-digit ``npi`` and ``ndc`` values, for feeds that
            mix strings and numbers.
    """

    time_formats: tuple[str, ...] = ()
    null_tokens: tuple[str, ...] = ()
    strip_leading_zeros: bool = False


DEFAULT_READ_OPTIONS = ReadOptions()


def validated_schema(dataset: Dataset) -> StructType:
    """Return the output schema of ``validate_records``."""
    lineage_fields = StructType.fromDDL("file_path string, row_index long")
    validation_fields = StructType.fromDDL(
        "status string, problem string, bad_columns array<string>, record string, absent_columns array<string>"
    )
    return StructType([*lineage_fields, *dataset.schema, *validation_fields])


def validate_records(
    raw_df: DataFrame, dataset: Dataset, options: ReadOptions = DEFAULT_READ_OPTIONS
) -> DataFrame:
    """Cast raw records and assign each row a ``status``: valid, rejected, unreadable or no_records.

    Rejected rows keep their ``record`` text and list their ``bad_columns``. ``absent_columns`` lists the
    required fields that are missing from a row entirely. Supports batch and streaming DataFrames.
    """
    required = lit(dataset.names_in_files)
    # List field names only for records with a null field, since for JSON this requires a second parse.
    has_null = reduce(
        or_, [col("texts")[name].isNull() for name in dataset.names_in_files]
    )
    absent = when(
        col("problem").isNull() & has_null,
        coalesce(array_except(required, "field_names"), required),
    )
    typed_columns = {
        field.column: _cast_field(field, options) for field in dataset.fields
    }
    typed_df = with_columns_once(
        raw_df.withColumn("absent_columns", absent), typed_columns
    )

    invalid_fields = [
        when(col(field.column).isNull(), field.name_in_files)
        for field in dataset.fields
    ]
    status = (
        when(col("problem").isNotNull(), "unreadable")
        .when(col("row_index").isNull(), "no_records")
        .when(coalesce(*invalid_fields).isNotNull(), "rejected")
        .otherwise("valid")
    )
    is_rejected = col("status") == "rejected"
    return typed_df.withColumn("status", status).select(
        "file_path",
        col("row_index").cast("long"),
        *dataset.columns,
        "status",
        "problem",
        when(is_rejected, array_compact(array(*invalid_fields))).alias("bad_columns"),
        when(is_rejected, coalesce("record", lit("null"))).alias("record"),
        "absent_columns",
    )


def _cast_field(field: Field, options: ReadOptions) -> Column:
    text = col("texts")[field.name_in_files]
    if options.null_tokens:
        text = when(~text.isin(*options.null_tokens), text)
    if field.type == NUMBER:
        return to_number(text)
    if field.type == TIME:
        return to_time(text, options.time_formats)
    if options.strip_leading_zeros and field.column in _CODE_COLUMNS:
        return strip_leading_zeros(text)
    return text


@dataclass(frozen=True)
class Load:
    """The validated records from one dataset's files."""

    dataset: Dataset
    records: DataFrame
    is_stored: bool = False

    def stored(self) -> "Load":
        """Materialize the records so that all views and reports share a single parse of the files."""
        if self.is_stored:
            return self
        return replace(
            self, records=materialize(self.records, self.dataset.name), is_stored=True
        )

    def passed_over(self, listing_df: DataFrame) -> DataFrame:
        """Return each listed ``file_path`` that the scan silently skipped."""
        return listing_df.join(
            self.records.select("file_path").distinct(), "file_path", "left_anti"
        )

    def accounting_for(self, listing_df: DataFrame) -> "Load":
        """Add the silently skipped files (see ``passed_over``) as unreadable."""
        skipped_df = self.passed_over(listing_df).select(
            "file_path",
            lit("unreadable").alias("status"),
            lit("the file is empty or could not be opened").alias("problem"),
        )
        return replace(self, records=union_all([self.records, skipped_df]))

    def valid(self) -> DataFrame:
        """Return the typed valid records, including duplicates, with their file path and row index."""
        return self._with_status("valid").select(
            "file_path", "row_index", *self.dataset.columns
        )

    def rejected(self) -> DataFrame:
        """Return the records with a required field that is missing, null or cannot be cast."""
        return self._with_status("rejected").select(
            "file_path", "row_index", "bad_columns", "record"
        )

    def unreadable(self) -> DataFrame:
        """Return each unreadable file and the reason. The filter on ``problem`` avoids parsing any records."""
        unreadable_df = self._with_status("unreadable").filter(
            col("problem").isNotNull()
        )
        return unreadable_df.select("file_path", col("problem").alias("reason"))

    def file_report(self) -> DataFrame:
        """Return each file's record counts and missing columns, and the ``reason`` if it is unreadable."""
        missing_columns = [
            when(count_if(array_contains("absent_columns", name)) == count("*"), name)
            for name in self.dataset.names_in_files
        ]
        return self.records.groupBy("file_path", col("problem").alias("reason")).agg(
            count("row_index").alias("total_rows"),
            count_if(col("status") == "valid").alias("valid_rows"),
            count_if(col("status") == "rejected").alias("invalid_rows"),
            array_compact(array(*missing_columns)).alias("missing_columns"),
        )

    def file_quality(self) -> DataFrame:
        """Return the total, valid and invalid record counts for each readable file."""
        return (
            self.file_report()
            .filter(col("reason").isNull())
            .drop("reason", "missing_columns")
        )

    def missing_columns(self) -> DataFrame:
        """Return each required column missing from an entire readable file, with the number of rejected records."""
        return self.file_report().select(
            "file_path",
            explode("missing_columns").alias("column_name"),
            col("total_rows").alias("lost_rows"),
        )

    def _with_status(self, status: str) -> DataFrame:
        return self.records.filter(col("status") == status)


def parse_raw_records(files_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse (file_path, body) rows into raw records according to the dataset's file format."""
    if dataset.file_format == "csv":
        return parse_csv_records(files_df, dataset.names_in_files)
    return parse_array_records(
        files_df, dataset.names_in_files, _text_field_names(dataset)
    )


def parse_files(
    files_df: DataFrame, dataset: Dataset, options: ReadOptions = DEFAULT_READ_OPTIONS
) -> Load:
    """Parse and validate (file_path, body) rows. A null body means the file could not be opened."""
    return Load(
        dataset,
        validate_records(parse_raw_records(files_df, dataset), dataset, options),
    )


def recover_files(
    files_df: DataFrame, dataset: Dataset, options: ReadOptions = DEFAULT_READ_OPTIONS
) -> Load:
    """Parse the single-object and JSON Lines files that ``parse_files`` skips."""
    raw_df = parse_object_records(
        files_df, dataset.names_in_files, _text_field_names(dataset)
    )
    return Load(dataset, validate_records(raw_df, dataset, options))


def _text_field_names(dataset: Dataset) -> list[str]:
    return [field.name_in_files for field in dataset.fields if field.type == TEXT]
