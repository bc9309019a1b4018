"""Parse CSV files into records.

Spark's CSV source maps columns by position across all files, so it misassigns values when a file's header
has a different order. It also cannot index records or detect truncated files. Files are therefore read as
text and parsed with regular expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    concat,
    exists,
    get,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)

from rxtally.frames import with_columns_once

_BYTE_ORDER_MARK = r"\A\x{FEFF}"

# A quote is special only at the start of a field. Quantifiers are possessive, so matching takes linear time.
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")){_UNQUOTED_TEXT}'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_WELL_FORMED_CSV = rf"\A{_RECORD}(?:\r?\n{_RECORD})*+\z"


def parse_csv_records(files: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse (file_path, body) rows, one per CSV file, into raw records; see ``sources.records``."""
    text = col("text")
    lines = col("lines")
    header = col("header")
    parse_error = (
        when(text.isNull(), "the file could not be opened as text")
        .when(~text.rlike(_WELL_FORMED_CSV), "a quote is never closed")
        .when(size(lines) == 0, "the file has no header")
        .when(
            exists(lines, lambda line: size(_split_fields(line)) > size(header)),
            "a record has more fields than the header",
        )
    )
    records = when(col("problem").isNull(), F.slice(lines, 2, size(lines)))
    raw_columns = [
        nullif(get("values", _column_index(header, name)), lit("")).alias(name)
        for name in column_names
    ]
    return (
        files.select(
            "file_path", regexp_replace("body", _BYTE_ORDER_MARK, "").alias("text")
        )
        .withColumn("lines", _split_records(text))
        .withColumn("header", _values(get(lines, 0)))
        .select("file_path", parse_error.alias("problem"), "header", "lines")
        .select(
            "file_path",
            "problem",
            "header",
            posexplode_outer(records).alias("row_index", "record"),
        )
        .transform(with_columns_once, {"values": _values(col("record"))})
        .withColumns({"texts": struct(*raw_columns), "field_names": header})
        .drop("header", "values")
    )


def _split_records(text: Column) -> Column:
    """Split CSV text into the header and records, skipping empty lines. Quoted fields may span lines."""
    return array_remove(
        regexp_extract_all(text, lit(rf"\G({_RECORD})(?:\r?\n|\z)"), 1), ""
    )


def _split_fields(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(rf"\G,({_FIELD})"), 1)


def _values(line: Column) -> Column:
    return transform(_split_fields(line), _unquote)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)


def _column_index(header: Column, name: str) -> Column:
    return (array_position(header, name) - 1).cast("int")
