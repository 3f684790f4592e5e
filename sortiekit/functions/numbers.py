"""Reading numbers from text columns.

The record tables keep counts and weights as text, as a header-only CSV load
leaves them.  A value is a number only when the whole text is an optional
sign, digits with an optional fraction, and an optional exponent; anything
else ('unk', 'n/a', '', ' 5', '2d', 'NaN') reads as NULL and never fails the
job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortiekit.functions._cols import as_column

# Whole-text pattern of a decimal number: sign, digits, fraction, exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def is_decimal_number(c: str | Column) -> Column:
    """True when the text is a decimal number; NULL for NULL input."""
    return as_column(c).rlike(DECIMAL_NUMBER_PATTERN)


def decimal_number(c: str | Column) -> Column:
    """The text read as a double, or NULL when it is not a decimal number."""
    col = as_column(c)
    return F.when(col.rlike(DECIMAL_NUMBER_PATTERN), col.try_cast("double"))


def raw_weight(count: str | Column, unit_weight: str | Column) -> Column:
    """Delivered weight of a record: count of weapons times unit weight.

    NULL when either factor is NULL or not a number; zero and negative values
    stay as they are.
    """
    return decimal_number(count) * decimal_number(unit_weight)
