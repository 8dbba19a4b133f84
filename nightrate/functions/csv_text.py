"""Parse CSV text stored in a column into records and fields.

Spark's CSV reader requires files with a single schema, and `from_csv` a single record with a known
field count. Neither suits uploads: each has its own header, and field counts must be validated.

The dialect is RFC 4180 with LF or CRLF. A quote only opens a field at the field's start, and a
backslash is an ordinary character. Every repeated group below is possessive, which keeps matching
linear and avoids stack overflows on long fields. The character quantifiers inside those groups
therefore never backtrack either, and are left greedy because Java matches that form in a tighter
loop.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in an export.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_QUOTED_PATTERN = r'"(?:[^"]+|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]+|\r(?!\n))*+"
_FIELDS_PATTERN = (
    rf'(?:{_QUOTED_PATTERN})?+(?:[^"\r\n]+|(?<=,){_QUOTED_PATTERN}|"|\r(?!\n))*+'
)
_RECORD_PATTERN = rf"(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_FIELDS_PATTERN})"


def split_csv_records(text: Column) -> Column:
    """Split CSV text into records, skipping a leading byte order mark and empty lines."""
    return F.regexp_extract_all(text, F.lit(rf"\G{_RECORD_PATTERN}"), 1)


def csv_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def csv_values(record: Column) -> Column:
    """Return `csv_fields` with missing-value markers replaced by null."""
    return F.transform(csv_fields(record), null_if_missing)


def csv_header(text: Column) -> Column:
    """Return the first record's fields, or an empty array if the text is null or has no records."""
    header = F.regexp_extract(text, rf"\A{_RECORD_PATTERN}", 1)
    return F.when(header != "", csv_fields(header)).otherwise(F.array())


def null_if_missing(field: Column) -> Column:
    """Return the field's text, or null if it is a missing-value marker."""
    # A single call is cheap inside `transform`, which Spark interprets, and keeps codegen small.
    return F.when(F.find_in_set(field, F.lit(",".join(MISSING_MARKERS))) == 0, field)


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
