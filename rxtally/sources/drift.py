"""Detect feed issues that do not cause load failures: duplicate files and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    explode_outer,
    lit,
    lower,
    min_by,
    regexp_replace,
    sha2,
    struct,
    when,
)

from rxtally.datasets import Dataset
from rxtally.operators.joins import lookup_join
from rxtally.sources.records import parse_raw_records
from rxtally.storage.scratch import materialize


def copied_files(files: DataFrame) -> DataFrame:
    """Find (dataset, file_path, received_at, body) rows whose non-empty body duplicates an earlier file's.

    Files are compared by digest to avoid shuffling their contents.
    """
    join_keys = ["dataset", "digest"]
    hashed_files = files.filter(col("body") != "").withColumn(
        "digest", sha2("body", 256)
    )
    digests = materialize(hashed_files.drop("body"), "file-digests")
    earliest_path = min_by("file_path", struct("received_at", "file_path"))
    original_files = digests.groupBy(*join_keys).agg(earliest_path.alias("copy_of"))
    return (
        lookup_join(digests, original_files, join_keys)
        .filter(col("file_path") != col("copy_of"))
        .drop("digest")
    )


def unexpected_fields(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Find input fields that are not in the schema, with counts of the ``files`` and ``records`` containing each.

    ``resembles`` is the required field that matches when case, spaces, hyphens and underscores are ignored.
    """
    counts_per_file = (
        parse_raw_records(files, dataset)
        .withColumn(
            "field_name",
            explode_outer(array_except("field_names", lit(dataset.names_in_files))),
        )
        .filter(col("field_name").isNotNull())
        .groupBy("field_name", "file_path")
        .agg(count("row_index").alias("records"))
    )
    normalized_name = regexp_replace(lower("field_name"), r"[\s_-]", "")
    candidate_matches = [
        when(normalized_name == name.replace("_", ""), name)
        for name in dataset.names_in_files
    ]
    return (
        counts_per_file.groupBy("field_name")
        .agg(count("*").alias("files"), F.sum("records").alias("records"))
        .withColumn("resembles", coalesce(*candidate_matches))
    )
