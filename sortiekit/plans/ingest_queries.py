"""Named queries of CSV ingestion, over a folder holding ``sortie_csv_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortiekit import columns as C
from sortiekit.functions.coordinates import has_coordinates
from sortiekit.functions.numbers import raw_weight
from sortiekit.operators.filters import equals_value
from sortiekit.plans.sql_text import HAS_COORDINATES, RAW_WEIGHT
from sortiekit.runtime import new_folder
from sortiekit.sources.csv import read_csv_text, write_csv
from sortiekit.sources.csv_lines import malformed_line_report, parse_csv_lines
from sortiekit.sources.tables import read_table


CSV_COLUMNS = list(C.CSV_RECORD_COLUMNS)

# Reference SQL.  A field is a double-quoted run or a run without commas
# and quotes, each followed by a comma once the line has one appended.
_PARSED_LINES = """
WITH l AS (SELECT file_name, line_no, line,
                  regexp_extract_all(line || ',', '("[^"]*"|[^,"]*),', 1) AS f FROM sortie_csv_lines),
h AS (SELECT file_name, list_transform(f, lambda x: regexp_replace(x, '^"(.*)"$', '\\1')) AS hdr FROM l WHERE line_no = 1)
"""


def _field(name: str) -> str:
    pos = f"coalesce(list_position(hdr, '{name}'), 0)"
    return f"nullif(regexp_replace(CASE WHEN {pos} > 0 THEN f[{pos}] END, '^\"(.*)\"$', '\\1'), '') AS {name}"


INGEST_SORTIE_CSV_SQL = _PARSED_LINES + f"""
SELECT l.file_name, l.line_no, {", ".join(_field(c) for c in CSV_COLUMNS)}
FROM l JOIN h USING (file_name) WHERE l.line_no > 1 AND l.line <> ''
"""

CSV_MALFORMED_LINES_SQL = _PARSED_LINES + """
SELECT l.file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE l.line_no > 1 AND l.line = '') AS n_blank,
       count(*) FILTER (WHERE l.line_no > 1 AND l.line <> '') AS n_records,
       count(*) FILTER (WHERE l.line_no > 1 AND l.line <> '' AND len(f) < len(hdr)) AS n_short,
       count(*) FILTER (WHERE l.line_no > 1 AND l.line <> '' AND len(f) > len(hdr)) AS n_long,
       CAST(max(len(hdr)) AS INT) AS n_header_fields
FROM l JOIN h USING (file_name) GROUP BY l.file_name
"""

CSV_WEIGHTED_POINTS_SQL = f"""
SELECT record_id, TGTLATDD_DDD_WGS84, TGTLONDDD_DDD_WGS84, {RAW_WEIGHT} AS raw_weight, WEAPONTYPE
FROM ({INGEST_SORTIE_CSV_SQL})
WHERE WEAPONTYPE = 'CLUSTER, ANTI-PERS 750 LB (C4)' AND {HAS_COORDINATES}
"""


def ingest_job(lines: DataFrame, out_path: str) -> DataFrame:
    """Parse delivered CSV lines by each file's header and write them as a Parquet table."""
    parse_csv_lines(lines).write.mode("errorifexists").parquet(out_path)
    return lines.sparkSession.read.parquet(out_path)


def csv_weighted_points_job(lines: DataFrame, weapon_type: str, out_path: str, single_file: bool = False) -> DataFrame:
    """Weighted points of one weapon type straight from delivered CSV lines, written as CSV."""
    records = parse_csv_lines(lines)
    rows = records.where(equals_value(C.WEAPON_TYPE, weapon_type) & has_coordinates(C.LATITUDE, C.LONGITUDE))
    points = rows.select(C.RECORD_ID, C.LATITUDE, C.LONGITUDE,
                         raw_weight(C.WEAPON_COUNT, C.WEAPON_UNIT_WEIGHT).alias("raw_weight"), C.WEAPON_TYPE)
    write_csv(points, out_path, single_file=single_file)
    schema = (f"`{C.RECORD_ID}` string, `{C.LATITUDE}` string, `{C.LONGITUDE}` string, raw_weight double, "
              f"`{C.WEAPON_TYPE}` string")
    return read_csv_text(lines.sparkSession, out_path, header=False, schema=schema, keep_empty=True)


def ingest_sortie_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered CSV files parsed into one table of text-valued mission records."""
    return ingest_job(read_table(spark, folder, "sortie_csv_lines"), new_folder(spark, "ingested-records"))


def csv_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: records, short and long rows and blank lines."""
    return malformed_line_report(read_table(spark, folder, "sortie_csv_lines"))


def csv_weighted_points(spark: SparkSession, folder: str,
                        weapon_type: str = "CLUSTER, ANTI-PERS 750 LB (C4)") -> DataFrame:
    """Weighted points of one weapon type from delivered CSV lines to the written extract."""
    return csv_weighted_points_job(read_table(spark, folder, "sortie_csv_lines"), weapon_type,
                                   new_folder(spark, "csv-weighted-points"))
