"""Parse numbers from strings and handle null and non-finite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType

# Stricter than a cast, which also accepts whitespace, "1d", "Infinity" and hexadecimal.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def finite_or_null(value: Column) -> Column:
    """Return the value as a double, or null if it is NaN or infinite."""
    number = value.cast("double")
    return F.when(F.abs(number) < math.inf, number)


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false, so that its negation counts as a violation."""
    return F.coalesce(condition, F.lit(False))


def is_decimal(text: Column) -> Column:
    """Return whether the text is digits with an optional sign, decimal point and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_number(text: Column, data_type: DataType = DoubleType()) -> Column:
    """Parse the text as `data_type`; return null if it is not numeric or doesn't fit the type."""
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    return F.when(is_decimal(text), finite_or_null(text.try_cast(data_type)))
