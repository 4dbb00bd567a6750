"""Strict JSON parsing. By default, Spark ignores trailing text and coerces numbers to strings."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized per process so that a payload cannot spoof it.
_SENTINEL_FIELD = f"end_{secrets.token_hex(16)}"

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_OR_NULL_PATTERN = (
    rf'{_WHITESPACE_PATTERN}(?:"(?:[^"\\]++|\\.)*+"|null){_WHITESPACE_PATTERN}'
)
_STRING_LIST_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[(?:{_STRING_OR_NULL_PATTERN}(?:,{_STRING_OR_NULL_PATTERN})*+|{_WHITESPACE_PATTERN})\]{_WHITESPACE_PATTERN}\z"


def parse_object(text: Column, fields: str) -> Column:
    """Parse text into a struct with the given ``fields``, or null unless it is exactly one JSON object.

    The text is parsed as the first element of an array that ends with a sentinel. The sentinel is
    the second element only if exactly one complete value precedes it.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL_FIELD}":true}}]'))
    parsed = F.from_json(
        wrapped,
        f"ARRAY<STRUCT<{fields}, {_SENTINEL_FIELD}: BOOLEAN>>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(values: Column) -> Column:
        return F.when(
            (F.size(values) == 2) & F.get(values, 1)[_SENTINEL_FIELD], F.get(values, 0)
        )

    # Bind the parsed array to a lambda variable so that Spark does not re-parse it for each reference.
    return F.transform(F.array(parsed), unwrap)[0]


def parse_string_list(text: Column) -> Column:
    """Parse a JSON array of strings and nulls, returning null for any other text."""
    return F.when(
        text.rlike(_STRING_LIST_PATTERN),
        F.from_json(text, "ARRAY<STRING>", _STRICT_JSON_OPTIONS),
    )


def is_json_null(text: Column) -> Column:
    """Check whether the entire text is the JSON literal ``null``."""
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}null{_WHITESPACE_PATTERN}\z")
