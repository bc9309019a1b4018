"""Strict parsing of input strings into typed values. Invalid values become null."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    regexp_extract,
    regexp_replace,
    struct,
    to_json,
    when,
)

# A plain cast is too lenient: it accepts "2f", "0x1p3" and "NaN" as numbers and "2025" as a timestamp.
_DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?"
_ZONE = r"Z|[+-]\d\d(?::?\d\d)?"
_ISO_TIME = rf"\A({_DATE}(?:\z|[T ]{_TIME_OF_DAY}))(?:{_ZONE})?\z"


def is_finite(number: Column) -> Column:
    """Return false for infinities and NaN, which Spark orders above infinity. Supports Parquet predicate pushdown."""
    return (number > -math.inf) & (number < math.inf)


def to_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < math.inf), number)


def to_time(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO 8601 date or datetime as ``timestamp_ntz``. Any zone offset is dropped, not applied.

    ``extra_formats`` are fallback Spark datetime patterns, such as ``MM/dd/yyyy HH:mm``.
    """
    iso_timestamp = regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    return coalesce(
        iso_timestamp, *[_parse_time(text, pattern) for pattern in extra_formats]
    )


def _parse_time(text: Column, pattern: str) -> Column:
    """Parse a timestamp with ``from_json``, because ``to_timestamp_ntz`` raises on a mismatch in ANSI mode."""
    json_text = to_json(struct(text.alias("value")))
    return from_json(json_text, "value timestamp_ntz", {"timestampNTZFormat": pattern})[
        "value"
    ]


def strip_leading_zeros(code: Column) -> Column:
    """Strip leading zeros from an all-digit code, keeping at least one digit. Other strings are unchanged."""
    return regexp_replace(code, r"\A(?=\d++\z)0+(?=\d)", "")
