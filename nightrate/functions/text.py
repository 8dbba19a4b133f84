"""Tokenize listing titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two or more Unicode letters, numbers or underscores; Java's \w would only match ASCII.
_TERM_PATTERN = r"[\p{L}\p{N}_]{2,}+"


def terms(text: Column) -> Column:
    """Tokenize text into lowercase terms, keeping order and duplicates. Null yields no terms."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_TERM_PATTERN), 0
    )
