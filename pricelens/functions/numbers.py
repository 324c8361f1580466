"""Safe casts and arithmetic that return null for invalid input or undefined results."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rlike, try_divide, when

from pricelens.functions import ColumnOrName, as_column

# Standard format for each type. Stricter than Spark's casts, which also accept 'NaN', '45d', '0x1p3' and '2019-03'.
_CAST_PATTERNS = {
    "int": r"\A *[+-]?\d++ *\z",
    "double": r"\A-?\d{1,300}+(?:\.\d*+)?\z",
    "date": r"\A *(?!0000)\d{4}-\d\d-\d\d *\z",
}
# All accepted double formats: allows surrounding spaces, a sign and an exponent.
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def is_finite(col: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(col) < math.inf


def safe_cast(text: ColumnOrName, sql_type: str) -> Column:
    """Cast a string to an 'int', a finite 'double' or a valid yyyy-MM-dd 'date', returning null for invalid input."""
    value = as_column(text).try_cast(sql_type)
    standard_cast = when(rlike(text, lit(_CAST_PATTERNS[sql_type])), value)
    if sql_type != "double":
        return standard_cast
    # The standard format cannot overflow, so only the rarer formats need a second cast to check they are finite.
    return standard_cast.when(
        rlike(text, lit(_DECIMAL_PATTERN)) & is_finite(value), value
    )


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: float = 1.0
) -> Column:
    """Return `numerator / denominator * scale`, or null when the denominator is 0."""
    return try_divide(numerator, denominator) * scale


def percent_change(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the percentage change from `old` to `new`, or null when `old` is 0."""
    return (try_divide(new, old) - 1) * 100
