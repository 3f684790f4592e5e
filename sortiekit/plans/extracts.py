"""Point-extract jobs: filter, project and write headerless CSV.

Both jobs take the column and value as parameters - never as query text -
and write into a caller-given folder that must not exist yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortiekit import columns as C
from sortiekit.operators.points import (
    attribute_points,
    attribute_points_all_values,
    attribute_points_by,
    weighted_points,
    weighted_points_all_weapons,
)
from sortiekit.sources.csv import read_csv_layers, read_csv_text, write_csv, write_csv_layers


def attribute_points_job(records: DataFrame, column: str, value: str, out_path: str,
                         single_file: bool = False) -> DataFrame:
    """Write the attribute points of ``column`` = ``value`` and return what was written."""
    points = attribute_points(records, column, value)
    write_csv(points, out_path, single_file=single_file)
    schema = f"`{C.LATITUDE}` string, `{C.LONGITUDE}` string, `{column}` string"
    return read_csv_text(records.sparkSession, out_path, header=False, schema=schema, keep_empty=True)


def attribute_points_by_job(records: DataFrame, attribute: Column, value: str, out_path: str,
                            single_file: bool = False) -> DataFrame:
    """Write the points of records whose computed ``attribute`` is ``value`` and return what was written."""
    write_csv(attribute_points_by(records, attribute, value), out_path, single_file=single_file)
    schema = f"`{C.LATITUDE}` string, `{C.LONGITUDE}` string, attribute string"
    return read_csv_text(records.sparkSession, out_path, header=False, schema=schema, keep_empty=True)


def weighted_points_job(records: DataFrame, weapon_type: str, out_path: str,
                        single_file: bool = False) -> DataFrame:
    """Write the weighted points of one weapon type and return what was written."""
    points = weighted_points(records, weapon_type)
    write_csv(points, out_path, single_file=single_file)
    schema = f"`{C.LATITUDE}` string, `{C.LONGITUDE}` string, raw_weight double, `{C.WEAPON_TYPE}` string"
    return read_csv_text(records.sparkSession, out_path, header=False, schema=schema, keep_empty=True)


def weighted_points_export(records: DataFrame, weapon_type: str, out_path: str,
                           single_file: bool = False) -> DataFrame:
    """Write one weapon type's weighted points, then read them back as text.

    The read-back keeps the weight as text (``raw_weight_text``), so a caller
    can check that no value changed on the way through the file.
    """
    write_csv(weighted_points(records, weapon_type), out_path, single_file=single_file)
    schema = (f"`{C.LATITUDE}` string, `{C.LONGITUDE}` string, raw_weight_text string, "
              f"`{C.WEAPON_TYPE}` string")
    return read_csv_text(records.sparkSession, out_path, header=False, schema=schema, keep_empty=True)


def weighted_point_layers_job(records: DataFrame, out_path: str) -> DataFrame:
    """Weighted points of every weapon code, one folder per code."""
    points = weighted_points_all_weapons(records)
    write_csv_layers(points, C.WEAPON_TYPE, out_path)
    schema = f"`{C.WEAPON_TYPE}` string, `{C.LATITUDE}` string, `{C.LONGITUDE}` string, raw_weight double"
    return read_csv_layers(records.sparkSession, out_path, schema).drop("layer")


def layer_manifest(spark: SparkSession, path: str, value_col: str = C.WEAPON_TYPE) -> DataFrame:
    """Index of a written weighted-point layer folder: per layer, its value, rows and weight.

    Read from the files themselves, so it describes what was written.
    """
    schema = f"`{value_col}` string, `{C.LATITUDE}` string, `{C.LONGITUDE}` string, raw_weight double"
    layers = read_csv_layers(spark, path, schema)
    return layers.groupBy("layer", value_col).agg(
        F.count(F.lit(1)).alias("n_points"), F.count("raw_weight").alias("n_weighted"),
        F.sum("raw_weight").alias("total_weight"))


def attribute_point_layers_job(records: DataFrame, column: str, out_path: str) -> DataFrame:
    """Attribute points of every value of ``column``, one folder per value."""
    points = attribute_points_all_values(records, column)
    write_csv_layers(points, column, out_path)
    schema = f"`{column}` string, `{C.LATITUDE}` string, `{C.LONGITUDE}` string"
    return read_csv_layers(records.sparkSession, out_path, schema).drop("layer")


def read_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read mission records from Parquet or from header CSV (all text)."""
    if fmt == "csv":
        return read_csv_text(spark, path)
    return spark.read.format(fmt).load(path)
