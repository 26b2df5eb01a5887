"""Strict JSON parsing and normalization of short string codes."""

import string
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, from_json, get, lit, map_keys, when

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
JSON_STRING_ARRAY_PATTERN = (
    rf"\A\s*\[\s*(?:{JSON_STRING_PATTERN}(?:\s*,\s*{JSON_STRING_PATTERN})*+)?\s*\]\s*\z"
)
DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def parse_strict_json(col_name: str, schema: str) -> Column:
    """Parse a string column as exactly one JSON value matching ``schema``, or return null.

    Plain ``from_json`` returns partial results for truncated input, ignores trailing content and accepts an
    object as a single-element array. To reject these cases, the input is wrapped as the first entry of a map whose
    field name and last key are a random sentinel. Trailing content either adds an entry or closes the map early.
    """
    sentinel_key = f"key_{uuid.uuid4().hex}"
    wrapped = expr(
        f"""concat('{{"{sentinel_key}":{{"value":', {col_name}, ',"{sentinel_key}":null}}}}')"""
    )
    parsed = from_json(
        wrapped,
        f"{sentinel_key} map<string, {schema}>, damage string",
        STRICT_JSON_OPTIONS,
    )

    def is_valid(result: Column) -> Column:
        return result["damage"].isNull() & (
            map_keys(result[sentinel_key]) == lit(["value", sentinel_key])
        )

    return get(F.filter(array(parsed), is_valid), 0)[sentinel_key]["value"]


def parse_string_array(col_name: str) -> Column:
    """Parse a JSON array of strings. Return null for anything else, such as an array containing a number."""
    return when(
        col(col_name).rlike(JSON_STRING_ARRAY_PATTERN),
        from_json(col_name, "array<string>"),
    )


def parse_decimal(col_name: str) -> Column:
    """Parse decimal or scientific notation as a double. Return null for anything else, such as 'NaN' or 'n/a'."""
    return when(col(col_name).rlike(DECIMAL_PATTERN), col(col_name).cast("double"))


def normalize_code(col_name: str) -> Column:
    """Trim spaces from a flag or category code and uppercase its ASCII letters. Return null if it is empty."""
    return expr(
        f"nullif(translate(trim({col_name}), '{string.ascii_lowercase}', '{string.ascii_uppercase}'), '')"
    )
