"""Parse JSON string columns whose values may be truncated or have trailing content."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# NaN and Infinity stay allowed: Python tools write them into otherwise valid JSON.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def is_json(text: Column) -> Column:
    """Return whether the entire text is exactly one JSON value.

    Spark stops parsing after the first value, so newline-separated numbers would pass as JSON. The
    text is therefore wrapped in an array, followed by a sentinel it cannot contain: its own digest.
    """
    sentinel = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    items = F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    return F.array_position(items, sentinel).eqNullSafe(2)


def parse_json_fields(text: Column, schema: str) -> Column:
    """Parse the top-level fields in `schema` into a struct; return null for invalid JSON."""
    return F.when(is_json(text), F.from_json(text, schema, _STRICT_JSON_OPTIONS))


def extract_json_string(text: Column, name: str) -> Column:
    """Extract a top-level string field from valid JSON; return null for any other type.

    Only the requested field is parsed, so the values of other fields cannot affect the result.
    """
    value = F.from_json(text, f"`{name}` variant", _STRICT_JSON_OPTIONS)[name]
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def extract_json_array(text: Column, name: str) -> Column:
    """Extract a top-level array from valid JSON as JSON text per element; null if there is none.

    String elements are replaced with empty strings, so that `"1.5"` is not mistaken for a number.
    """
    is_array = F.from_json(text, f"`{name}` array<string>", _STRICT_JSON_OPTIONS)[
        name
    ].isNotNull()
    array_json = F.from_json(text, f"`{name}` string", _STRICT_JSON_OPTIONS)[name]
    masked_json = F.regexp_replace(array_json, r'"(?:[^"\\]++|\\.)*+"', '""')
    return F.when(
        is_array, F.from_json(masked_json, "array<string>", _STRICT_JSON_OPTIONS)
    )
