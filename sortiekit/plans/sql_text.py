"""Fragments of reference SQL (DuckDB dialect) shared by the query modules.

Each query module states, next to its queries, the SQL that says what a
query returns over the same tables registered as views under their names.
The fragments below spell out the shared rules once: reading a number from
text, delivered weight, present coordinates, tenth-degree cells, mission
dates and complete cases.
"""

from __future__ import annotations

NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
COORDINATE_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"


def number(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{NUMBER_PATTERN}') THEN TRY_CAST({x} AS DOUBLE) END)"


RAW_WEIGHT = f"({number('NUMWEAPONSDELIVERED')} * {number('WEAPONTYPEWEIGHT')})"


def present(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} <> '')"


HAS_COORDINATES = f"({present('TGTLATDD_DDD_WGS84')} AND {present('TGTLONDDD_DDD_WGS84')})"


def cell(x: str, limit: int) -> str:
    value = f"TRY_CAST({x} AS DECIMAL(38,12))"
    return (f"(CASE WHEN regexp_full_match({x}, '{COORDINATE_PATTERN}') AND abs({value}) <= {limit} "
            f"THEN CAST(floor({value} * 10) AS BIGINT) END)")


def coordinate(x: str, limit: int) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{COORDINATE_PATTERN}') AND abs(TRY_CAST({x} AS DOUBLE)) <= {limit} "
            f"THEN TRY_CAST({x} AS DOUBLE) END)")


LATITUDE = coordinate("TGTLATDD_DDD_WGS84", 90)
LONGITUDE = coordinate("TGTLONDDD_DDD_WGS84", 180)

CELL_LAT = cell("TGTLATDD_DDD_WGS84", 90)
CELL_LON = cell("TGTLONDDD_DDD_WGS84", 180)


def valid_date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') "
            f"AND strftime(try_strptime({x}, '%Y%m%d'), '%Y%m%d') = {x} "
            f"THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END)")


MISSION_DATE = valid_date("MSNDATE")


def plain_code(x: str) -> str:
    return f"upper(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"


MODEL_COLUMNS = ["VALID_AIRCRAFT_ROOT", "COUNTRYFLYINGMISSION", "TGTTYPE", "WEAPONTYPE", "FLTHOURS",
                 "PERIODOFDAY", "WEAPONSLOADEDWEIGHT"]
AIRCRAFT_FEATURES = ["COUNTRYFLYINGMISSION", "TGTTYPE", "WEAPONTYPE", "FLTHOURS", "PERIODOFDAY",
                     "WEAPONSLOADEDWEIGHT"]
COMPLETE = "(" + " AND ".join(f"{c} IS NOT NULL" for c in MODEL_COLUMNS) + ")"


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
