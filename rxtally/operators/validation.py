"""Validation of typed rows in batch and streaming DataFrames."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, when

from rxtally.datasets import NUMBER, Dataset, Field
from rxtally.functions.conversion import is_finite


def is_present(field: Field) -> Column:
    """Check that a field is not null, NaN or infinite. Empty strings, zero and negative numbers are accepted."""
    value = col(field.column)
    return (
        value.isNotNull() & is_finite(value)
        if field.type == NUMBER
        else value.isNotNull()
    )


def is_valid(dataset: Dataset) -> Column:
    """Check that every required field is present."""
    return reduce(and_, map(is_present, dataset.fields))


def filter_valid_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the rows in which every required field is present."""
    return df.filter(is_valid(dataset))


def filter_invalid_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the rows that fail validation, with the failing columns listed in ``bad_columns``."""
    bad_columns = [when(~is_present(field), field.column) for field in dataset.fields]
    return df.filter(~is_valid(dataset)).withColumn(
        "bad_columns", array_compact(array(*bad_columns))
    )
