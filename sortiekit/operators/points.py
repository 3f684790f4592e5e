"""Point extracts: where records of interest were delivered.

* attribute points - coordinates and value of records whose chosen column
  equals a value;
* weighted points - coordinates, delivered weight and weapon code of one
  weapon type's records;
* the one-pass variants that produce every value's points at once, for
  writing one map layer per value.

Extracts are narrow: filter and projection only, no shuffle.  Repeated rows
stay repeated; nothing is summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit import columns as C
from sortiekit.functions.coordinates import has_coordinates
from sortiekit.functions.numbers import raw_weight
from sortiekit.operators.filters import equals_value, project_points


def with_raw_weight(df: DataFrame, name: str = "raw_weight", count: str = C.WEAPON_COUNT,
                    unit_weight: str = C.WEAPON_UNIT_WEIGHT) -> DataFrame:
    """Append the delivered weight (count x unit weight, NULL when unreadable)."""
    return df.withColumn(name, raw_weight(count, unit_weight))


def attribute_points(df: DataFrame, column: str, value: str, lat: str = C.LATITUDE,
                     lon: str = C.LONGITUDE) -> DataFrame:
    """(lat, lon, column) of rows where ``column`` equals ``value`` and both
    coordinates are present."""
    return project_points(df.where(equals_value(column, value) & has_coordinates(lat, lon)),
                          [F.col(column)], lat, lon)


def attribute_points_by(df: DataFrame, attribute: Column, value: str, lat: str = C.LATITUDE,
                        lon: str = C.LONGITUDE) -> DataFrame:
    """(lat, lon, attribute) of located rows for which a computed value equals ``value``."""
    rows = df.where((attribute.cast("string") == F.lit(value)) & has_coordinates(lat, lon))
    return project_points(rows, [attribute.cast("string").alias("attribute")], lat, lon)


def weighted_points(df: DataFrame, weapon_type: str, lat: str = C.LATITUDE, lon: str = C.LONGITUDE,
                    weapon_col: str = C.WEAPON_TYPE, count: str = C.WEAPON_COUNT,
                    unit_weight: str = C.WEAPON_UNIT_WEIGHT) -> DataFrame:
    """(lat, lon, raw_weight, weapon code) of one weapon type's located rows."""
    rows = df.where(equals_value(weapon_col, weapon_type) & has_coordinates(lat, lon))
    return project_points(rows, [raw_weight(count, unit_weight).alias("raw_weight"), F.col(weapon_col)], lat, lon)


def record_raw_weight(df: DataFrame) -> DataFrame:
    """Every record with its delivered weight; no row is dropped."""
    return df.select(C.RECORD_ID, C.LOADED_AT, C.WEAPON_TYPE,
                     raw_weight(C.WEAPON_COUNT, C.WEAPON_UNIT_WEIGHT).alias("raw_weight"))


def records_matching_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """record_id, loaded_at and ``column`` of rows where it equals ``value``."""
    return df.where(equals_value(column, value)).select(C.RECORD_ID, C.LOADED_AT, column)


def records_with_coordinates(df: DataFrame, lat: str = C.LATITUDE, lon: str = C.LONGITUDE) -> DataFrame:
    """record_id, loaded_at and both coordinates of rows with coordinates present."""
    return df.where(has_coordinates(lat, lon)).select(C.RECORD_ID, C.LOADED_AT, lat, lon)


def weighted_points_all_weapons(df: DataFrame, lat: str = C.LATITUDE, lon: str = C.LONGITUDE,
                                weapon_col: str = C.WEAPON_TYPE) -> DataFrame:
    """Weighted points of every weapon code in one pass."""
    rows = df.where(F.col(weapon_col).isNotNull() & has_coordinates(lat, lon))
    return rows.select(weapon_col, lat, lon, raw_weight(C.WEAPON_COUNT, C.WEAPON_UNIT_WEIGHT).alias("raw_weight"))


def attribute_points_all_values(df: DataFrame, column: str, lat: str = C.LATITUDE,
                                lon: str = C.LONGITUDE) -> DataFrame:
    """Attribute points of every non-NULL value of ``column`` in one pass."""
    rows = df.where(F.col(column).isNotNull() & has_coordinates(lat, lon))
    return rows.select(column, lat, lon)
