"""Named queries of the point extracts, over a folder of tables.

Each takes ``(spark, folder)``, reads ``sorties`` from the folder and runs a
job with its preset parameters, writing into a fresh folder under the
session's shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortiekit import columns as C
from sortiekit.operators import points
from sortiekit.plans import extracts
from sortiekit.plans.sql_text import COMPLETE, HAS_COORDINATES, RAW_WEIGHT, quote
from sortiekit.runtime import new_folder
from sortiekit.sources.tables import read_table

HOT_WEAPON = "GP BOMB 500 LB (M1)"

# Reference SQL: what each extract returns with its preset parameters.
WEIGHTED_POINTS_SQL = f"""
SELECT TGTLATDD_DDD_WGS84, TGTLONDDD_DDD_WGS84, {RAW_WEIGHT} AS raw_weight, WEAPONTYPE
FROM sorties WHERE WEAPONTYPE = {quote(HOT_WEAPON)} AND {HAS_COORDINATES}
"""

ATTRIBUTE_POINTS_SQL = f"""
SELECT TGTLATDD_DDD_WGS84, TGTLONDDD_DDD_WGS84, PERIODOFDAY
FROM sorties WHERE PERIODOFDAY = 'N' AND {HAS_COORDINATES}
"""

WEIGHTED_POINTS_ALL_WEAPONS_SQL = f"""
SELECT WEAPONTYPE, TGTLATDD_DDD_WGS84, TGTLONDDD_DDD_WGS84, {RAW_WEIGHT} AS raw_weight
FROM sorties WHERE WEAPONTYPE IS NOT NULL AND {HAS_COORDINATES}
"""

ATTRIBUTE_POINTS_ALL_VALUES_SQL = f"""
SELECT TGTTYPE, TGTLATDD_DDD_WGS84, TGTLONDDD_DDD_WGS84
FROM sorties WHERE TGTTYPE IS NOT NULL AND {HAS_COORDINATES}
"""

RECORD_RAW_WEIGHT_SQL = f"""
SELECT record_id, loaded_at, WEAPONTYPE, {RAW_WEIGHT} AS raw_weight FROM sorties
"""

RECORDS_MATCHING_VALUE_SQL = f"""
SELECT record_id, loaded_at, WEAPONTYPE FROM sorties WHERE WEAPONTYPE = {quote(HOT_WEAPON)}
"""

RECORDS_WITH_COORDINATES_SQL = f"""
SELECT record_id, loaded_at, TGTLATDD_DDD_WGS84, TGTLONDDD_DDD_WGS84 FROM sorties WHERE {HAS_COORDINATES}
"""

WEAPON_LAYER_MANIFEST_SQL = f"""
SELECT substr(regexp_replace(WEAPONTYPE, '[^A-Za-z0-9]+', '_', 'g'), 1, 48) || '-' || substr(sha256(WEAPONTYPE), 1, 16)
         AS layer,
       WEAPONTYPE, count(*) AS n_points, count(w) AS n_weighted, sum(w) AS total_weight
FROM (SELECT WEAPONTYPE, {RAW_WEIGHT} AS w FROM sorties WHERE WEAPONTYPE IS NOT NULL AND {HAS_COORDINATES})
GROUP BY WEAPONTYPE
"""

COMPLETE_CASES_SQL = f"""
SELECT record_id, loaded_at, VALID_AIRCRAFT_ROOT, COUNTRYFLYINGMISSION, TGTTYPE, WEAPONTYPE, FLTHOURS,
       PERIODOFDAY, WEAPONSLOADEDWEIGHT
FROM sorties WHERE {COMPLETE}
"""


def weighted_points(spark: SparkSession, folder: str, weapon_type: str = HOT_WEAPON) -> DataFrame:
    """Coordinates, weight and code of one weapon type's located records, written as CSV."""
    return extracts.weighted_points_job(read_table(spark, folder, "sorties"), weapon_type,
                                        new_folder(spark, "weighted-points"))


def attribute_points(spark: SparkSession, folder: str, column: str = C.PERIOD_OF_DAY,
                     value: str = "N") -> DataFrame:
    """Coordinates and value of located records with ``column`` = ``value``, written as CSV."""
    return extracts.attribute_points_job(read_table(spark, folder, "sorties"), column, value,
                                         new_folder(spark, "attribute-points"))


ATTRIBUTE_POINTS_BY_EXPRESSION_SQL = f"""
SELECT TGTLATDD_DDD_WGS84, TGTLONDDD_DDD_WGS84, substr(MSNDATE, 1, 4) AS attribute
FROM sorties WHERE substr(MSNDATE, 1, 4) = '1968' AND {HAS_COORDINATES}
"""


def attribute_points_by_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of located records of one mission year, written as CSV."""
    year = F.substring(C.MISSION_DATE, 1, 4)
    return extracts.attribute_points_by_job(read_table(spark, folder, "sorties"), year, "1968",
                                            new_folder(spark, "attribute-points"))


def weighted_points_csv_export(spark: SparkSession, folder: str,
                               weapon_type: str = "RKT LCHR, 19 TUBE (Q7)") -> DataFrame:
    """Round trip of one weapon type's weighted points through headerless CSV."""
    return extracts.weighted_points_export(read_table(spark, folder, "sorties"), weapon_type,
                                           new_folder(spark, "weighted-points-export"))


def weighted_points_all_weapons(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted points of every weapon code, one CSV folder per code."""
    return extracts.weighted_point_layers_job(read_table(spark, folder, "sorties"),
                                              new_folder(spark, "weapon-layers"))


def weapon_layer_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write every weapon code's weighted points as layers, then index the layers."""
    path = new_folder(spark, "weapon-layers")
    extracts.weighted_point_layers_job(read_table(spark, folder, "sorties"), path)
    return extracts.layer_manifest(spark, path)


def attribute_points_all_values(spark: SparkSession, folder: str, column: str = C.TARGET_TYPE) -> DataFrame:
    """Attribute points of every value of ``column``, one CSV folder per value."""
    return extracts.attribute_point_layers_job(read_table(spark, folder, "sorties"), column,
                                               new_folder(spark, "attribute-layers"))


def record_raw_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered weight of every mission record."""
    return points.record_raw_weight(read_table(spark, folder, "sorties"))


def records_matching_value(spark: SparkSession, folder: str, column: str = C.WEAPON_TYPE,
                           value: str = HOT_WEAPON) -> DataFrame:
    """Records whose ``column`` equals ``value`` exactly."""
    return points.records_matching_value(read_table(spark, folder, "sorties"), column, value)


def records_with_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Records with both target coordinates present."""
    return points.records_with_coordinates(read_table(spark, folder, "sorties"))


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Records usable by the aircraft model: label and six features present."""
    from sortiekit.operators.filters import filter_complete_cases
    df = filter_complete_cases(read_table(spark, folder, "sorties"), C.MODEL_COLUMNS)
    return df.select(C.RECORD_ID, C.LOADED_AT, *C.MODEL_COLUMNS)

