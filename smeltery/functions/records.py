"""Strict parsing of line-delimited CSV and JSON records.

Spark's built-in readers are permissive: they close unterminated quotes, ignore text after an object
and coerce numbers to strings. These expressions flag such lines as malformed instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, TimestampNTZType

from smeltery.functions.time import parse_timestamp

# Possessive quantifiers prevent backtracking on long or malformed fields.
_CSV_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)("|\\?\z)'
# Prepended to every JSON string before parsing, to distinguish "1" from 1 afterwards.
_STRING_TAG = "s"
_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into raw fields, or return null if its quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD}),"))
    return F.when(terminated_line.rlike(rf"\A(?:(?:{_CSV_FIELD}),)++\z"), fields)


def csv_text(field: Column) -> Column:
    """Unquote a field from ``split_csv_fields``, or return null if it is empty."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_json_object(line: Column) -> Column:
    """Parse a line's top-level fields; return null unless it is exactly one standard JSON object.

    Read the result with ``get_json_keys`` and ``get_json_field``.
    """
    tagged = F.regexp_replace(line, _JSON_STRING, f'"{_STRING_TAG}$1$2')
    # The parser reaches the sentinel object only if nothing but whitespace follows the line's
    # object. Input cannot spoof the sentinel, because the sentinel's key is untagged.
    wrapped = F.concat(F.lit("["), tagged, F.lit(',{"end":0}]'))
    objects = F.from_json(wrapped, "array<map<string, string>>", _STANDARD_JSON)

    def extract_single_object(parsed: Column) -> Column:
        return F.when(F.map_contains_key(F.get(parsed, 1), "end"), F.get(parsed, 0))

    # Bind the parsed result to a lambda variable to avoid re-parsing it on every reference.
    return F.transform(F.array(objects), extract_single_object)[0]


def get_json_keys(json_map: Column) -> Column:
    """Return the distinct keys of a ``parse_json_object`` result."""
    return F.transform(F.array_distinct(F.map_keys(json_map)), json_text)


def get_json_field(json_map: Column, key: Column) -> Column:
    """Return a key's last value, for use with ``json_type`` and ``json_text``; null if absent."""
    tagged_key = F.concat(F.lit(_STRING_TAG), key)
    position_from_end = F.array_position(
        F.reverse(F.map_keys(json_map)), tagged_key
    ).cast("int")
    return F.get(F.map_values(json_map), F.size(json_map) - position_from_end)


def json_type(value: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def json_text(value: Column) -> Column:
    """Return the unescaped text of a string, or the literal text of a number or boolean."""
    return F.when(value.startswith(_STRING_TAG), F.substr(value, F.lit(2))).otherwise(
        value
    )


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, or return null if it is not in the type's standard format."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast(data_type))
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text)
    return text.try_cast(data_type)
