"""Named report queries over a folder of tables: summaries, grids, profiles,
glossary checks and repeated deliveries."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sortiekit import columns as C
from sortiekit.operators import duplicates, glossary, lateness, places, profiling, summaries
from sortiekit.plans.missions import missions_job
from sortiekit.plans.sql_text import (
    CELL_LAT, CELL_LON, HAS_COORDINATES, LATITUDE, LONGITUDE, MISSION_DATE, RAW_WEIGHT, number, plain_code, quote,
)
from sortiekit.runtime import new_folder
from sortiekit.sources.tables import read_table

HOT_WEAPON = "GP BOMB 500 LB (M1)"

SORTIES_COLUMNS = ["record_id", "MSNDATE", "COUNTRYFLYINGMISSION", "TAKEOFFLOCATION", "VALID_AIRCRAFT_ROOT",
                   "MFUNC_DESC", "WEAPONTYPE", "NUMWEAPONSDELIVERED", "WEAPONTYPEWEIGHT", "WEAPONSLOADEDWEIGHT",
                   "TGTLATDD_DDD_WGS84", "TGTLONDDD_DDD_WGS84", "TGTTYPE", "FLTHOURS", "PERIODOFDAY", "loaded_at"]
_TEXT_COLUMNS = [c for c in SORTIES_COLUMNS if c not in ("record_id", "loaded_at")]

# Reference SQL: what each report returns with its preset parameters.
WEIGHT_BY_WEAPON_TYPE_SQL = f"""
SELECT WEAPONTYPE, count(*) AS n_rows, count(w) AS n_weighted, sum(w) AS total_weight
FROM (SELECT WEAPONTYPE, {RAW_WEIGHT} AS w FROM sorties) GROUP BY WEAPONTYPE
"""

TOP_WEAPON_TYPES_BY_WEIGHT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_weight DESC, WEAPONTYPE) AS INT) AS rank, WEAPONTYPE, total_weight
FROM (SELECT WEAPONTYPE, sum({RAW_WEIGHT}) AS total_weight FROM sorties GROUP BY WEAPONTYPE)
WHERE WEAPONTYPE IS NOT NULL AND total_weight IS NOT NULL
QUALIFY rank <= 10
"""

WEIGHT_BY_COUNTRY_AND_YEAR_SQL = f"""
SELECT COUNTRYFLYINGMISSION, mission_year, count(*) AS n_rows, sum(w) AS total_weight
FROM (SELECT COUNTRYFLYINGMISSION,
             CASE WHEN {MISSION_DATE} IS NOT NULL THEN CAST(substr(MSNDATE, 1, 4) AS INT) END AS mission_year,
             {RAW_WEIGHT} AS w FROM sorties)
GROUP BY COUNTRYFLYINGMISSION, mission_year
"""

WEIGHT_BY_TARGET_TYPE_SQL = f"""
SELECT TGTTYPE, count(*) AS n_rows, count(*) FILTER (WHERE {HAS_COORDINATES}) AS n_located,
       sum({RAW_WEIGHT}) AS total_weight
FROM sorties GROUP BY TGTTYPE
"""

WEIGHT_BY_WEAPON_CLASS_SQL = f"""
SELECT g.weapon_class, count(*) AS n_rows, count(w) AS n_weighted, sum(w) AS total_weight
FROM (SELECT WEAPONTYPE, {RAW_WEIGHT} AS w FROM sorties) s
LEFT JOIN weapon_glossary g ON s.WEAPONTYPE = g.WEAPONTYPE
GROUP BY g.weapon_class
"""

AIRCRAFT_ROLE_SUMMARY_SQL = f"""
SELECT g.role, count(*) AS n_rows, count(DISTINCT s.VALID_AIRCRAFT_ROOT) AS n_aircraft, sum(w) AS total_weight
FROM (SELECT VALID_AIRCRAFT_ROOT, {RAW_WEIGHT} AS w FROM sorties) s
LEFT JOIN aircraft_glossary g ON s.VALID_AIRCRAFT_ROOT = g.VALID_AIRCRAFT_ROOT
GROUP BY g.role
"""

UNKNOWN_WEAPON_CODES_SQL = f"""
WITH codes AS (SELECT WEAPONTYPE, count(*) AS n_rows FROM sorties WHERE WEAPONTYPE IS NOT NULL GROUP BY WEAPONTYPE),
unknown AS (SELECT * FROM codes WHERE WEAPONTYPE NOT IN (SELECT WEAPONTYPE FROM weapon_glossary)),
candidates AS (SELECT {plain_code("WEAPONTYPE")} AS norm, count(*) AS n, min(WEAPONTYPE) AS code
               FROM weapon_glossary GROUP BY norm)
SELECT u.WEAPONTYPE, u.n_rows, CASE WHEN c.n = 1 THEN c.code END AS suggested_code
FROM unknown u LEFT JOIN candidates c ON {plain_code("u.WEAPONTYPE")} = c.norm
"""

WEAPON_UNIT_WEIGHT_CHECK_SQL = f"""
WITH r AS (SELECT WEAPONTYPE, w FROM (SELECT WEAPONTYPE,
               CASE WHEN regexp_full_match(WEAPONTYPEWEIGHT, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(WEAPONTYPEWEIGHT AS DOUBLE) END AS w FROM sorties)
           WHERE WEAPONTYPE IS NOT NULL AND w IS NOT NULL)
SELECT r.WEAPONTYPE, count(*) AS n_rows, count(DISTINCT w) AS n_values, min(w) AS min_weight, max(w) AS max_weight,
       max(g.nominal_unit_weight_lb) AS nominal,
       CASE WHEN max(g.nominal_unit_weight_lb) IS NOT NULL
            THEN count(*) FILTER (WHERE w <> g.nominal_unit_weight_lb) END AS n_off_nominal
FROM r LEFT JOIN weapon_glossary g ON r.WEAPONTYPE = g.WEAPONTYPE
GROUP BY r.WEAPONTYPE
"""

WEIGHTED_POINT_GRID_SQL = f"""
SELECT cell_lat, cell_lon, count(*) AS n_points, count(w) AS n_weighted, sum(w) AS total_weight
FROM (SELECT {CELL_LAT} AS cell_lat, {CELL_LON} AS cell_lon, {RAW_WEIGHT} AS w FROM sorties
      WHERE WEAPONTYPE = {quote(HOT_WEAPON)} AND {HAS_COORDINATES})
WHERE cell_lat IS NOT NULL AND cell_lon IS NOT NULL
GROUP BY cell_lat, cell_lon
"""

ATTRIBUTE_POINT_GRID_COUNTS_SQL = f"""
SELECT cell_lat, cell_lon, count(*) AS n_points
FROM (SELECT {CELL_LAT} AS cell_lat, {CELL_LON} AS cell_lon FROM sorties
      WHERE PERIODOFDAY = 'N' AND {HAS_COORDINATES})
WHERE cell_lat IS NOT NULL AND cell_lon IS NOT NULL
GROUP BY cell_lat, cell_lon
"""

TOP_TARGET_CELLS_BY_WEIGHT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_weight DESC, cell_lat, cell_lon) AS INT) AS rank,
       cell_lat, cell_lon, n_points, total_weight
FROM (SELECT cell_lat, cell_lon, count(*) AS n_points, sum(w) AS total_weight
      FROM (SELECT {CELL_LAT} AS cell_lat, {CELL_LON} AS cell_lon, {RAW_WEIGHT} AS w FROM sorties)
      WHERE cell_lat IS NOT NULL AND cell_lon IS NOT NULL GROUP BY cell_lat, cell_lon)
WHERE total_weight IS NOT NULL
QUALIFY rank <= 20
"""

MONTHLY_DELIVERY_SERIES_SQL = f"""
SELECT mission_month, count(*) AS n_rows, count(w) AS n_weighted, sum(w) AS total_weight
FROM (SELECT CAST(date_trunc('month', {MISSION_DATE}) AS DATE) AS mission_month, {RAW_WEIGHT} AS w FROM sorties)
GROUP BY mission_month
"""

AIRCRAFT_WEAPON_MIX_SQL = f"""
SELECT VALID_AIRCRAFT_ROOT, WEAPONTYPE, n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY VALID_AIRCRAFT_ROOT) AS share, total_weight
FROM (SELECT VALID_AIRCRAFT_ROOT, WEAPONTYPE, count(*) AS n_rows, sum({RAW_WEIGHT}) AS total_weight FROM sorties
      WHERE VALID_AIRCRAFT_ROOT IS NOT NULL AND WEAPONTYPE IS NOT NULL GROUP BY VALID_AIRCRAFT_ROOT, WEAPONTYPE)
"""

WEAPON_CLASS_GRID_SQL = f"""
SELECT g.weapon_class, cell_lat, cell_lon, count(*) AS n_points, sum(w) AS total_weight
FROM (SELECT WEAPONTYPE, {CELL_LAT} AS cell_lat, {CELL_LON} AS cell_lon, {RAW_WEIGHT} AS w FROM sorties) s
LEFT JOIN weapon_glossary g ON s.WEAPONTYPE = g.WEAPONTYPE
WHERE cell_lat IS NOT NULL AND cell_lon IS NOT NULL
GROUP BY g.weapon_class, cell_lat, cell_lon
"""

AIRCRAFT_MISSION_FUNCTION_MIX_SQL = f"""
SELECT VALID_AIRCRAFT_ROOT, MFUNC_DESC, n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY VALID_AIRCRAFT_ROOT) AS share, total_weight
FROM (SELECT VALID_AIRCRAFT_ROOT, MFUNC_DESC, count(*) AS n_rows, sum({RAW_WEIGHT}) AS total_weight FROM sorties
      WHERE VALID_AIRCRAFT_ROOT IS NOT NULL AND MFUNC_DESC IS NOT NULL GROUP BY VALID_AIRCRAFT_ROOT, MFUNC_DESC)
"""

TAKEOFF_BASE_SUMMARY_SQL = f"""
SELECT TAKEOFFLOCATION, count(*) AS n_rows, count(DISTINCT VALID_AIRCRAFT_ROOT) AS n_aircraft,
       sum({RAW_WEIGHT}) AS total_weight
FROM sorties GROUP BY TAKEOFFLOCATION
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (SELECT date_diff('day', DATE '1970-01-01', {MISSION_DATE}) AS day,
                  CAST(floor(epoch(loaded_at) / 3600) AS BIGINT) AS slot, {RAW_WEIGHT} AS w
           FROM sorties WHERE {MISSION_DATE} IS NOT NULL),
l AS (SELECT slot, max(day) AS latest FROM r GROUP BY slot),
m AS (SELECT slot, max(latest) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30
             AS watermark FROM l)
SELECT CAST(DATE '1970-01-01' + CAST(day AS INT) AS DATE) AS mission_day, count(*) AS n_rows,
       count(*) FILTER (WHERE day + 1 <= watermark) AS n_late, sum(w) FILTER (WHERE day + 1 <= watermark) AS late_weight
FROM r JOIN m USING (slot) GROUP BY day
"""


def _usable(x: str, limit: int) -> str:
    return (f"(regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"AND abs(TRY_CAST({x} AS DECIMAL(38,12))) <= {limit})")


_BOTH_USABLE = f"({_usable('TGTLATDD_DDD_WGS84', 90)} AND {_usable('TGTLONDDD_DDD_WGS84', 180)})"
WEAPON_LAYER_BOUNDS_SQL = f"""
SELECT WEAPONTYPE, count(*) AS n_located, count(*) FILTER (WHERE {_BOTH_USABLE}) AS n_usable,
       CAST(min(CASE WHEN {_BOTH_USABLE} THEN TRY_CAST(TGTLATDD_DDD_WGS84 AS DECIMAL(38,12)) END) AS DOUBLE) AS min_lat,
       CAST(max(CASE WHEN {_BOTH_USABLE} THEN TRY_CAST(TGTLATDD_DDD_WGS84 AS DECIMAL(38,12)) END) AS DOUBLE) AS max_lat,
       CAST(min(CASE WHEN {_BOTH_USABLE} THEN TRY_CAST(TGTLONDDD_DDD_WGS84 AS DECIMAL(38,12)) END) AS DOUBLE) AS min_lon,
       CAST(max(CASE WHEN {_BOTH_USABLE} THEN TRY_CAST(TGTLONDDD_DDD_WGS84 AS DECIMAL(38,12)) END) AS DOUBLE) AS max_lon
FROM sorties WHERE WEAPONTYPE IS NOT NULL AND {HAS_COORDINATES}
GROUP BY WEAPONTYPE
"""


TARGET_CELL_WEAPON_MIX_SQL = f"""
WITH top AS (SELECT rank, cell_lat, cell_lon, total_weight AS cell_weight FROM ({TOP_TARGET_CELLS_BY_WEIGHT_SQL})),
classes AS ({WEAPON_CLASS_GRID_SQL})
SELECT top.rank, classes.cell_lat, classes.cell_lon, classes.weapon_class, classes.n_points, classes.total_weight,
       classes.total_weight / top.cell_weight AS share
FROM classes JOIN top ON classes.cell_lat = top.cell_lat AND classes.cell_lon = top.cell_lon
"""


MISSION_FUNCTION_BY_YEAR_SQL = f"""
SELECT MFUNC_DESC, mission_year, count(*) AS n_rows, count(w) AS n_weighted, sum(w) AS total_weight
FROM (SELECT MFUNC_DESC,
             CASE WHEN {MISSION_DATE} IS NOT NULL THEN CAST(substr(MSNDATE, 1, 4) AS INT) END AS mission_year,
             {RAW_WEIGHT} AS w FROM sorties)
GROUP BY MFUNC_DESC, mission_year
"""


COUNTRY_WEAPON_CLASS_BY_YEAR_SQL = f"""
SELECT COUNTRYFLYINGMISSION, g.weapon_class, mission_year, count(*) AS n_rows, sum(w) AS total_weight
FROM (SELECT COUNTRYFLYINGMISSION, WEAPONTYPE,
             CASE WHEN {MISSION_DATE} IS NOT NULL THEN CAST(substr(MSNDATE, 1, 4) AS INT) END AS mission_year,
             {RAW_WEIGHT} AS w FROM sorties) s
LEFT JOIN weapon_glossary g ON s.WEAPONTYPE = g.WEAPONTYPE
GROUP BY COUNTRYFLYINGMISSION, g.weapon_class, mission_year
"""


def _profile_select(c: str) -> str:
    if c in _TEXT_COLUMNS:
        empty = f"count(*) FILTER (WHERE {c} = '')"
        blank = f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s+'))"
    else:
        empty = blank = "CAST(0 AS BIGINT)"
    return (f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
            f"{empty} AS n_empty, {blank} AS n_blank, count(DISTINCT {c}) AS n_distinct FROM sorties")


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(_profile_select(c) for c in SORTIES_COLUMNS)


def _coordinate_class(x: str, limit: int) -> str:
    return (f"CASE WHEN {x} IS NULL THEN 'null' WHEN {x} = '' THEN 'empty' "
            f"WHEN regexp_full_match({x}, '\\s+') THEN 'blank' "
            f"WHEN NOT regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN 'not_a_number' "
            f"WHEN abs(TRY_CAST({x} AS DECIMAL(38,12))) <= {limit} THEN 'valid' ELSE 'out_of_range' END")


COORDINATE_QUALITY_REPORT_SQL = f"""
WITH classes AS (SELECT * FROM (VALUES ('null'), ('empty'), ('blank'), ('not_a_number'), ('out_of_range'), ('valid'))
                 t(quality)),
cols AS (SELECT * FROM (VALUES ('TGTLATDD_DDD_WGS84'), ('TGTLONDDD_DDD_WGS84')) t(column_name)),
counted AS (
  SELECT 'TGTLATDD_DDD_WGS84' AS column_name, {_coordinate_class('TGTLATDD_DDD_WGS84', 90)} AS quality, count(*) AS n
  FROM sorties GROUP BY quality
  UNION ALL
  SELECT 'TGTLONDDD_DDD_WGS84', {_coordinate_class('TGTLONDDD_DDD_WGS84', 180)} AS quality, count(*) FROM sorties
  GROUP BY quality)
SELECT c.column_name, k.quality, coalesce(n, 0) AS n_rows
FROM cols c CROSS JOIN classes k LEFT JOIN counted USING (column_name, quality)
"""

MISSION_DATE_QUALITY_SQL = f"""
WITH classes AS (SELECT * FROM (VALUES ('null'), ('malformed'), ('invalid'), ('valid')) t(quality)),
classified AS (
  SELECT CASE WHEN MSNDATE IS NULL THEN 'null'
              WHEN NOT regexp_full_match(MSNDATE, '[0-9]{{8}}') THEN 'malformed'
              WHEN {MISSION_DATE} IS NULL THEN 'invalid' ELSE 'valid' END AS quality,
         {MISSION_DATE} AS d FROM sorties),
counted AS (SELECT quality, count(*) AS n, min(d) AS min_date, max(d) AS max_date FROM classified GROUP BY quality)
SELECT k.quality, coalesce(n, 0) AS n_rows,
       CASE WHEN k.quality = 'valid' THEN min_date END AS min_date,
       CASE WHEN k.quality = 'valid' THEN max_date END AS max_date
FROM classes k LEFT JOIN counted USING (quality)
"""

EXACT_DUPLICATE_RECORDS_SQL = f"""
SELECT record_id, loaded_at, count(*) AS copies FROM sorties
GROUP BY {", ".join(SORTIES_COLUMNS)} HAVING count(*) >= 2
"""

RESENT_RECORDS_SQL = f"""
SELECT record_id, count(DISTINCT loaded_at) AS n_loads, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at,
       count(DISTINCT row({", ".join(c for c in SORTIES_COLUMNS if c not in ("record_id", "loaded_at"))})) > 1
         AS payload_differs
FROM sorties GROUP BY record_id HAVING count(DISTINCT loaded_at) >= 2
"""


def _sorties(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sorties")


def weight_by_weapon_type(spark: SparkSession, folder: str) -> DataFrame:
    """Records and delivered weight per weapon code."""
    return summaries.weight_by_weapon_type(_sorties(spark, folder))


def top_weapon_types_by_weight(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` weapon codes with the largest delivered weight."""
    return summaries.top_weapon_types_by_weight(_sorties(spark, folder), k)


def weight_by_country_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Records and delivered weight per flying country and mission year."""
    return summaries.weight_by_country_and_year(_sorties(spark, folder))


def weight_by_target_type(spark: SparkSession, folder: str) -> DataFrame:
    """Records, located records and weight per target type."""
    return summaries.weight_by_target_type(_sorties(spark, folder))


def weight_by_weapon_class(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered weight per glossary weapon class."""
    return glossary.weight_by_weapon_class(_sorties(spark, folder), read_table(spark, folder, "weapon_glossary"))


def aircraft_role_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records and weight per glossary aircraft role."""
    return glossary.aircraft_role_summary(_sorties(spark, folder), read_table(spark, folder, "aircraft_glossary"))


def unknown_weapon_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Weapon codes missing from the glossary, with a suggested listed code."""
    return glossary.unknown_weapon_codes(_sorties(spark, folder), read_table(spark, folder, "weapon_glossary"))


def weapon_unit_weight_check(spark: SparkSession, folder: str) -> DataFrame:
    """Unit weights per weapon code against the glossary's nominal weight."""
    return glossary.weapon_unit_weight_check(_sorties(spark, folder), read_table(spark, folder, "weapon_glossary"))


def weighted_point_grid(spark: SparkSession, folder: str, weapon_type: str = HOT_WEAPON) -> DataFrame:
    """One weapon type's points and weight per tenth-of-a-degree cell."""
    return summaries.weighted_point_grid(_sorties(spark, folder), weapon_type)


def attribute_point_grid_counts(spark: SparkSession, folder: str, column: str = C.PERIOD_OF_DAY,
                                value: str = "N") -> DataFrame:
    """Points per tenth-of-a-degree cell of records with ``column`` = ``value``."""
    return summaries.attribute_point_grid_counts(_sorties(spark, folder), column, value)


def top_target_cells_by_weight(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` target cells that received the most delivered weight."""
    return summaries.top_target_cells_by_weight(_sorties(spark, folder), k)


def monthly_delivery_series(spark: SparkSession, folder: str) -> DataFrame:
    """Records and delivered weight per mission month."""
    return summaries.monthly_delivery_series(_sorties(spark, folder))


def aircraft_weapon_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per aircraft type, rows, share and weight per weapon code."""
    return summaries.aircraft_weapon_mix(_sorties(spark, folder))


def approx_weight_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate weight percentiles per weapon code."""
    return summaries.approx_weight_quantiles(_sorties(spark, folder))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, empties, blanks and distinct values of every sorties column."""
    return profiling.column_null_profile(_sorties(spark, folder))


def approx_category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct values of every sorties column."""
    return profiling.approx_category_cardinality(_sorties(spark, folder))


def coordinate_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dirt classes of the two target coordinates."""
    return profiling.coordinate_quality_report(_sorties(spark, folder))


def mission_date_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Dirt classes of mission dates and the span of the valid ones."""
    return profiling.mission_date_quality_report(_sorties(spark, folder))


def exact_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Rows delivered more than once as exact copies.

    The sorties table guarantees that rows equal in record_id and loaded_at
    are copies, so those two columns identify a copy group.
    """
    return duplicates.exact_duplicate_records(_sorties(spark, folder), identity=[C.RECORD_ID, C.LOADED_AT])


def resent_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered again later, with first and last load and whether content changed."""
    return duplicates.resent_records(_sorties(spark, folder))


def weapon_class_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Points and delivered weight per weapon class and tenth-of-a-degree cell."""
    return glossary.weapon_class_grid(_sorties(spark, folder), read_table(spark, folder, "weapon_glossary"))


def aircraft_mission_function_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per aircraft type, rows, share and weight per mission function."""
    return summaries.aircraft_mission_function_mix(_sorties(spark, folder))


def takeoff_base_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records, aircraft types and delivered weight per takeoff location."""
    return summaries.takeoff_base_summary(_sorties(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str, lateness_days: int = 30) -> DataFrame:
    """Per mission day, rows that arrived after a lateness allowance had closed the day."""
    return lateness.late_arrival_report(_sorties(spark, folder), lateness_days)


def weapon_layer_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per weapon code, the bounding box of its usable target coordinates."""
    return summaries.weapon_layer_bounds(_sorties(spark, folder))


def target_cell_weapon_mix(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """For the most-hit target cells, each weapon class's share of their delivered weight."""
    return glossary.target_cell_weapon_mix(_sorties(spark, folder), read_table(spark, folder, "weapon_glossary"), k)


def mission_function_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Records and delivered weight per mission function and mission year."""
    return summaries.mission_function_by_year(_sorties(spark, folder))


AIRCRAFT_ROLE_BY_YEAR_SQL = f"""
SELECT g.role, mission_year, count(*) AS n_rows, sum(w) AS total_weight
FROM (SELECT VALID_AIRCRAFT_ROOT, CASE WHEN {MISSION_DATE} IS NOT NULL THEN CAST(substr(MSNDATE, 1, 4) AS INT) END AS mission_year,
             {RAW_WEIGHT} AS w FROM sorties) s
LEFT JOIN aircraft_glossary g ON s.VALID_AIRCRAFT_ROOT = g.VALID_AIRCRAFT_ROOT
GROUP BY g.role, mission_year
"""


def aircraft_role_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Records and delivered weight per aircraft role and mission year."""
    return glossary.aircraft_role_by_year(_sorties(spark, folder), read_table(spark, folder, "aircraft_glossary"))


def country_weapon_class_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Records and delivered weight per flying country, weapon class and mission year."""
    return glossary.country_weapon_class_by_year(_sorties(spark, folder), read_table(spark, folder, "weapon_glossary"))


CURRENT_MISSIONS_SQL = f"""
SELECT record_id, loaded_at, {MISSION_DATE} AS mission_date, COUNTRYFLYINGMISSION, TAKEOFFLOCATION, VALID_AIRCRAFT_ROOT,
       MFUNC_DESC, WEAPONTYPE, {number("NUMWEAPONSDELIVERED")} AS weapons_delivered,
       {number("WEAPONTYPEWEIGHT")} AS unit_weight, {RAW_WEIGHT} AS raw_weight, WEAPONSLOADEDWEIGHT,
       {LATITUDE} AS latitude, {LONGITUDE} AS longitude, TGTTYPE, FLTHOURS, PERIODOFDAY
FROM sorties
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC,
                           {", ".join(f"{c} DESC NULLS LAST" for c in _TEXT_COLUMNS)}) = 1
"""


def current_missions(spark: SparkSession, folder: str) -> DataFrame:
    """Each mission record once, as last delivered, with typed dates, numbers and coordinates."""
    return missions_job(_sorties(spark, folder), new_folder(spark, "missions"), new_folder(spark, "unreadable"))


PLACES = [("A", 13.12345, 103.81235), ("B", 17.92345, 106.51235), ("C", 16.51235, 106.52345)]

WEAPONS_NEAR_PLACES_SQL = f"""
WITH places(place, lat, lon) AS (VALUES {", ".join(f"('{p}', {lat}::DOUBLE, {lon}::DOUBLE)" for p, lat, lon in PLACES)}),
points AS (SELECT WEAPONTYPE, {RAW_WEIGHT} AS w, {LATITUDE} AS y, {LONGITUDE} AS x FROM sorties),
near AS (SELECT place, WEAPONTYPE, w,
                2 * 6371 * asin(sqrt(least(1, pow(sin(radians(y - lat) / 2), 2)
                    + cos(radians(lat)) * cos(radians(y)) * pow(sin(radians(x - lon) / 2), 2)))) AS km
         FROM points CROSS JOIN places WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT place, WEAPONTYPE, count(*) AS n_rows, sum(w) AS total_weight, min(km) AS nearest_km
FROM near WHERE km <= 25 GROUP BY place, WEAPONTYPE
"""


def weapons_near_places(spark: SparkSession, folder: str, radius_km: float = 25.0) -> DataFrame:
    """Per place of interest and weapon code, what was delivered within the radius and how close."""
    # as an Arrow table, the list's size is known to Spark, which then leaves the records in place
    of_interest = spark.createDataFrame(pa.table(dict(zip(("place", "latitude", "longitude"), map(list, zip(*PLACES))))))
    return places.weapons_near_places(_sorties(spark, folder), of_interest, radius_km)
