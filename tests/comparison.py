"""Helpers for comparing results as plain Python rows, ignoring row order."""

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rxtally.queries.sql import prepend_shared_ctes
from tests.warehouses import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def select(data_dir: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query that may reference the shared CTEs, such as ``valid_claims``."""
    return connect_duckdb(data_dir).sql(prepend_shared_ctes(query)).df()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return _sort_rows(df.collect())


def assert_same_rows(actual, expected) -> None:
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    mismatches = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert (
        not mismatches
    ), f"{len(actual)} rows against {len(expected)}; first difference: {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(prepend_shared_ctes(query)).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(df.collect(), expected.to_pylist())


def _sort_rows(rows) -> list[tuple]:
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (tuple, list)):
        return (list if isinstance(value, list) else tuple)(
            map(_normalize_value, value)
        )
    return value


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, (tuple, list)):
        return (1, [_sort_key(item) for item in value])
    return (1, float(f"{value:.9g}") if isinstance(value, float) else value)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right
