"""Row filters and projections of the point extracts.

The filters compare bare columns with literals, so Catalyst pushes them into
the Parquet scan (``PushedFilters``) and prunes every column the projection
does not name (``ReadSchema``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit import columns as C
from sortiekit.functions.coordinates import has_coordinates


def equals_value(column: str | Column, value) -> Column:
    """Exact match of a column with a value bound as a literal.

    The value is never spliced into query text, so quotes and commas in it
    are just characters.  Text compares case- and space-sensitively, and NULL
    never matches.  Pass text for a text column: a numeric literal would make
    Spark cast the column instead.
    """
    col = F.col(column) if isinstance(column, str) else column
    return col == F.lit(value)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly."""
    return df.where(equals_value(column, value))


def filter_has_coordinates(df: DataFrame, lat: str = C.LATITUDE, lon: str = C.LONGITUDE) -> DataFrame:
    """Rows whose two coordinates are non-NULL and not the empty string."""
    return df.where(has_coordinates(lat, lon))


def complete_case_condition(columns: Sequence[str]) -> Column:
    cond = None
    for name in columns:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def filter_complete_cases(df: DataFrame, columns: Sequence[str] = C.MODEL_COLUMNS) -> DataFrame:
    """Rows with no NULL in any of ``columns``.

    A conjunction of ``IS NOT NULL`` tests, which reaches the scan as pushed
    filters; the empty string and spaces count as values.
    """
    return df.where(complete_case_condition(columns))


def project_points(df: DataFrame, payload: Sequence[str | Column], lat: str = C.LATITUDE,
                   lon: str = C.LONGITUDE) -> DataFrame:
    """Latitude, longitude, then the payload columns; duplicates stay."""
    return df.select(F.col(lat), F.col(lon), *payload)
