"""Parse JSON files into raw records.

Spark's JSON source cannot index records within a file, drops the whole file if one element is not an
object, and silently reads only the first line of JSON Lines. Files are therefore read as text and parsed
with ``from_json``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StringType, StructField, StructType

from rxtally.frames import with_columns_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_OPENING_WITH_BRACE = r'"(?:\{|\\u007[bB])'
_ESCAPED_BRACE = r"\u007"

# Unicode noncharacters, reserved for internal use. They delimit a number that is temporarily encoded as a string.
_NUMBER_SENTINEL = "\ufdd0\ufdef\ufdd0"
_UP_TO_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
_NUMBER_VALUE = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"


def parse_array_records(
    files_df: DataFrame, names: Sequence[str], text_fields: Sequence[str]
) -> DataFrame:
    """Parse (file_path, body) rows that each contain a JSON array into raw records; see ``sources.records``.

    Numbers in ``text_fields`` keep their original formatting.
    """
    body, elements = col("body"), col("elements")
    error_reason = (
        when(elements.isNotNull(), None)
        .when(body.isNull(), "the file could not be opened as text")
        .when(~body.rlike(r"\S"), "the file is empty")
        .when(
            _starts_with_bracket(body, "{"),
            "the file holds a single object or JSON Lines, not an array",
        )
        .when(
            _starts_with_bracket(body, "["),
            "the array is cut off, malformed or followed by other text",
        )
        .otherwise("the file is not a JSON array")
    )
    return (
        files_df.withColumn("body", _add_number_sentinels(body, text_fields))
        .withColumn("elements", _parse_array_elements(body))
        .select("file_path", error_reason.alias("problem"), "elements")
        .select(
            "file_path",
            "problem",
            posexplode_outer(elements).alias("row_index", "record"),
        )
        .transform(_extract_fields, names)
    )


def parse_object_records(
    files_df: DataFrame, names: Sequence[str], text_fields: Sequence[str]
) -> DataFrame:
    """Parse raw records from files that contain a single JSON object or JSON Lines instead of an array.

    ``row_index`` is the line number. Lines that are not exactly one complete object are skipped.
    """
    body = col("body")
    lines = when(_parse_single_object(body).isNotNull(), array(body)).otherwise(
        split(body, "\n")
    )
    lines = transform(lines, lambda line: _add_number_sentinels(line, text_fields))
    return (
        files_df.filter(body.isNotNull() & _parse_array_elements(body).isNull())
        .select(
            "file_path",
            posexplode(transform(lines, _parse_single_object)).alias(
                "row_index", "record"
            ),
        )
        .filter(col("record").isNotNull())
        .withColumn("problem", lit(None).cast("string"))
        .transform(_extract_fields, names)
    )


def _extract_fields(records: DataFrame, names: Sequence[str]) -> DataFrame:
    string_schema = StructType([StructField(name, StringType()) for name in names])
    json_object = when(col("record").startswith("{"), col("record"))
    parsed_df = with_columns_once(
        records, {"texts": from_json(json_object, string_schema, _STRICT_JSON_OPTIONS)}
    )
    stripped_texts = struct(
        *[_strip_number_sentinels(col("texts")[name]).alias(name) for name in names]
    )
    return parsed_df.withColumns(
        {
            "field_names": json_object_keys(json_object),
            "texts": when(
                col("record").contains(_NUMBER_SENTINEL), stripped_texts
            ).otherwise(col("texts")),
            "record": _strip_number_sentinels(col("record")),
        }
    )


def _add_number_sentinels(text: Column, text_fields: Sequence[str]) -> Column:
    """Encode all numbers as sentinel-delimited strings if a text field may contain one.

    This stops ``from_json`` from normalizing them, for example 1.50 to 1.5.
    """
    field_pattern = "|".join(text_fields)
    lossy_pattern = rf'"(?:{field_pattern})"\s*+:\s*+(?:[\[{{]|-0|-?\d++[.eE])'
    may_have_escaped_name = (
        text.contains(r"\u006") | text.contains(r"\u007") | text.contains(r"\u005")
    )
    encoded = regexp_replace(
        text,
        _UP_TO_NEXT_NUMBER + _NUMBER_VALUE,
        f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"',
    )
    return when(
        text.rlike(lossy_pattern) | (text.contains("\\") & may_have_escaped_name),
        encoded,
    ).otherwise(text)


def _strip_number_sentinels(text: Column) -> Column:
    return regexp_replace(text, f'"?{_NUMBER_SENTINEL}"?', "")


def _starts_with_bracket(text: Column, bracket: str) -> Column:
    return text.rlike(rf"\A\s*+\{bracket}")


def _parse_single_value(text: Column, value_type: str) -> Column:
    """Parse ``text`` as exactly one JSON value, or return null.

    ``from_json`` ignores trailing content after the first value. Parsing ``[text, [checksum]]`` instead
    verifies that the value spans the entire text.
    """
    end_marker = concat(lit("["), xxhash64(text), lit("]"))
    wrapped = concat(lit("["), text, lit(","), end_marker, lit("]"))

    def unwrap_value(pair: Column) -> Column:
        return when(
            (size(pair) == 2) & (get(pair, 1).cast("string") == end_marker),
            get(pair, 0),
        )

    # Bind the result to a lambda argument so that the text is parsed only once.
    return transform(
        array(from_json(wrapped, f"array<{value_type}>", _STRICT_JSON_OPTIONS)),
        unwrap_value,
    )[0]


def _parse_single_object(text: Column) -> Column:
    return when(_starts_with_bracket(text, "{"), _parse_single_value(text, "string"))


def _parse_array_elements(body: Column) -> Column:
    """Return the text of each element, or null if the body is not exactly one JSON array.

    ``from_json`` unquotes string elements, so a string containing a JSON object looks like a real object.
    The rare file with such a string is parsed again with the string's opening brace masked to distinguish them.
    """
    elements = _parse_single_value(body, "array<string>")
    masked = from_json(
        regexp_replace(body, _STRING_OPENING_WITH_BRACE, '"_'),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )

    def restore_quotes(text: Column, masked_text: Column) -> Column:
        is_string = text.startswith("{") & ~masked_text.startswith("{")
        return when(is_string, concat(lit('"'), text, lit('"'))).otherwise(text)

    return (
        when(~_starts_with_bracket(body, "["), None)
        .when(
            body.contains('"{') | body.contains(_ESCAPED_BRACE),
            zip_with(elements, masked, restore_quotes),
        )
        .otherwise(elements)
    )
