"""Target coordinates stored as text.

Two notions of "having coordinates" exist:

* *present* - non-NULL and not the empty string.  This is what the point
  extracts test; the text is never parsed, so ' ', 'n/a' and '999' pass.
* *usable* - the text is an optional sign, digits and an optional fraction,
  and lies within the column's range.  The heat-map grids need this, and they
  place a point in a tenth-of-a-degree cell computed on the exact decimal
  value of the text, never on a rounded double.

Exactness: the text is read as a decimal with 30 fraction digits, cut (not
rounded) after the 30th; a separate flag records whether any non-zero digit
was cut.  With the flag, range bounds and the floor of ten times the value
are decided exactly for any number of digits.  The parse is done once per
row in a projection of its own (``with_coordinate_parts``), and the cell and
class expressions read its columns, so no part of it is evaluated twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit.functions._cols import as_column
from sortiekit.functions.text import is_blank

# Whole-text pattern of a coordinate: sign, integer digits, optional fraction.
COORDINATE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
LATITUDE_RANGE = 90
LONGITUDE_RANGE = 180

_FRACTION_DIGITS = 30
_LEADING_PART = r"^[+-]?[0-9]+(\.[0-9]{1,30})?"
_CUT_PART = r"\.[0-9]{30}([0-9]*)\z"
_VALUE_TYPE = f"decimal({_FRACTION_DIGITS + 3},{_FRACTION_DIGITS})"


def is_present(c: str | Column) -> Column:
    """Non-NULL and not the empty string (always true or false)."""
    col = as_column(c)
    return col.isNotNull() & (col != F.lit(""))


def has_coordinates(lat: str | Column, lon: str | Column) -> Column:
    """Both coordinates present; the text is not parsed or range-checked."""
    return is_present(lat) & is_present(lon)


def coordinate_value(c: str | Column) -> Column:
    """The coordinate cut after 30 fraction digits, as decimal(33,30).

    NULL when the text is not a coordinate or its magnitude is 1000 or more
    (then it lies outside any coordinate range).
    """
    col = as_column(c)
    return F.when(col.rlike(COORDINATE_PATTERN),
                  F.regexp_extract(col, _LEADING_PART, 0).try_cast(_VALUE_TYPE))


def coordinate_cut(c: str | Column) -> Column:
    """True when a non-zero digit follows the 30th fraction digit."""
    col = as_column(c)
    beyond = F.regexp_extract(col, _CUT_PART, 1)
    return F.coalesce(F.length(col) > _FRACTION_DIGITS + 1, F.lit(False)) & (F.translate(beyond, "0", "") != F.lit(""))


def _in_range(value: Column, cut: Column, limit: int) -> Column:
    magnitude = F.abs(value)
    inside = (magnitude < F.lit(limit)) | ((magnitude == F.lit(limit)) & ~cut)
    return F.coalesce(inside, F.lit(False))


def _cell(value: Column, cut: Column, limit: int) -> Column:
    tenfold = value * F.lit(Decimal(10))
    down = F.floor(tenfold)
    # A cut tail makes a negative value slightly smaller than its cut form.
    step = F.when(cut & (value < 0) & (tenfold == down), F.lit(1)).otherwise(F.lit(0))
    return F.when(_in_range(value, cut, limit), (down - step).cast("bigint"))


def with_coordinate_parts(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Append ``<prefix>_value`` and ``<prefix>_cut`` for a coordinate column."""
    return df.withColumns({f"{prefix}_value": coordinate_value(column), f"{prefix}_cut": coordinate_cut(column)})


def with_coordinate_cells(df: DataFrame, lat: str, lon: str, lat_out: str = "cell_lat",
                          lon_out: str = "cell_lon") -> DataFrame:
    """Append tenth-of-a-degree cells: floor(10 * value) of usable coordinates, else NULL."""
    parts = with_coordinate_parts(with_coordinate_parts(df, lat, "_lat"), lon, "_lon")
    cells = parts.withColumns({
        lat_out: _cell(F.col("_lat_value"), F.col("_lat_cut"), LATITUDE_RANGE),
        lon_out: _cell(F.col("_lon_value"), F.col("_lon_cut"), LONGITUDE_RANGE),
    })
    return cells.drop("_lat_value", "_lat_cut", "_lon_value", "_lon_cut")


def coordinate_in_range(c: str | Column, limit: int) -> Column:
    """The text is a coordinate within [-limit, limit], bounds included."""
    return _in_range(coordinate_value(c), coordinate_cut(c), limit)


def coordinate_cell(c: str | Column, limit: int) -> Column:
    """floor(10 * value) as a bigint for a usable coordinate, else NULL.

    A single-expression form; on DataFrames prefer ``with_coordinate_cells``,
    which parses each value once.
    """
    return _cell(coordinate_value(c), coordinate_cut(c), limit)


def _quality(col: Column, value: Column, cut: Column, limit: int) -> Column:
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(col == F.lit(""), F.lit("empty"))
        .when(is_blank(col), F.lit("blank"))
        .when(~col.rlike(COORDINATE_PATTERN), F.lit("not_a_number"))
        .when(_in_range(value, cut, limit), F.lit("valid"))
        .otherwise(F.lit("out_of_range"))
    )


def coordinate_quality(c: str | Column, limit: int) -> Column:
    """Class of a coordinate text, tested in order.

    'null', 'empty' (''), 'blank' (only white space), 'not_a_number',
    'out_of_range' (outside [-limit, limit]) or 'valid'.
    """
    col = as_column(c)
    return _quality(col, coordinate_value(col), coordinate_cut(col), limit)


def with_coordinate_quality(df: DataFrame, column: str, limit: int, out: str) -> DataFrame:
    """Append the class of a coordinate column, parsing each value once."""
    parts = with_coordinate_parts(df, column, "_q")
    return parts.withColumn(out, _quality(F.col(column), F.col("_q_value"), F.col("_q_cut"), limit)).drop(
        "_q_value", "_q_cut")
