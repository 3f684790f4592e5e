"""Parsing delivered CSV files stored as a table of text lines.

A delivery table holds one row per line: (file_name, line_no, line).  Line 1
of each file is its header, and files order their columns differently, so
every file is mapped by its own header:

* a line splits at commas outside double-quoted fields, and the wrapping
  quotes of a field are removed;
* the n-th field fills the column the header names n-th; columns the
  caller does not ask for are ignored;
* missing trailing fields are NULL, fields beyond the header are dropped,
  and empty or quoted-empty fields are NULL;
* lines equal to the empty string are skipped;
* all other text is kept exactly - no trimming, case change or typing.

Parsing is a join of each line with its file's header positions (one small
row per file) and a projection of
JVM string functions; no Python runs per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit import columns as C

# A field is a double-quoted run that ends before a comma, or a run without
# commas, which may hold quotes; with a comma appended to the line, every field
# is followed by one, so one left-to-right scan finds them all (empty fields
# included).
FIELD_PATTERN = r'("(?:[^"]++|"")*+"(?=,)|[^,]*),'
QUOTED_FIELD = r'(?s)^"((?:[^"]++|"")*+)"\z'


def split_fields(line: Column) -> Column:
    """The raw fields of a CSV line, quotes still on, trailing empties kept."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)


def unwrap(field: Column) -> Column:
    """The text of a field: without wrapping double quotes, doubled quotes inside them read as one."""
    inside = F.regexp_replace(F.regexp_extract(field, QUOTED_FIELD, 1), '""', '"')
    return F.when(field.startswith('"') & field.rlike(QUOTED_FIELD), inside).otherwise(field)


def field_value(field: Column) -> Column:
    """A field's text: unwrapped, with empty and quoted-empty fields as NULL."""
    return F.nullif(unwrap(field), F.lit(""))


def header_positions(lines: DataFrame, columns: Sequence[str], file_col: str = "file_name",
                     line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Per file: the 1-based field position of each wanted column (0 if absent)
    and the number of header fields."""
    headers = lines.where(F.col(line_no_col) == 1).select(
        file_col, F.transform(split_fields(F.col(line_col)), unwrap).alias("header"))
    return headers.select(
        file_col, F.size("header").cast("int").alias("n_header_fields"),
        *[F.array_position("header", F.lit(c)).cast("int").alias(f"pos_{i}") for i, c in enumerate(columns)])


def parse_csv_lines(lines: DataFrame, columns: Sequence[str] = C.CSV_RECORD_COLUMNS, file_col: str = "file_name",
                    line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """One text-valued record per non-empty line after each file's header.

    Output: file_name, line_no, then ``columns`` as nullable strings.
    """
    positions = header_positions(lines, columns, file_col, line_no_col, line_col)
    body = lines.where((F.col(line_no_col) > 1) & (F.col(line_col) != F.lit(""))).select(
        file_col, line_no_col, split_fields(F.col(line_col)).alias("fields"))
    joined = body.join(positions, file_col, "inner")
    values = []
    for i, c in enumerate(columns):
        pos = F.col(f"pos_{i}")
        values.append(F.when(pos > 0, field_value(F.try_element_at("fields", pos))).alias(c))
    return joined.select(file_col, line_no_col, *values)


def malformed_line_report(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
                          line_col: str = "line") -> DataFrame:
    """Per file: lines, blank lines, records, short and long records, header width.

    One aggregation per file with map-side partial aggregation; a file
    holding most lines is still folded by every task in parallel.
    """
    positions = header_positions(lines, [], file_col, line_no_col, line_col)
    counted = lines.select(file_col, line_no_col, line_col, F.size(split_fields(F.col(line_col))).alias("n_fields"))
    joined = counted.join(positions, file_col, "inner")
    after_header = F.col(line_no_col) > 1
    blank = after_header & (F.col(line_col) == F.lit(""))
    record = after_header & (F.col(line_col) != F.lit(""))
    h = F.col("n_header_fields")
    return joined.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(blank, 1)).alias("n_blank"),
        F.count(F.when(record, 1)).alias("n_records"),
        F.count(F.when(record & (F.col("n_fields") < h), 1)).alias("n_short"),
        F.count(F.when(record & (F.col("n_fields") > h), 1)).alias("n_long"),
        F.max(h).cast("int").alias("n_header_fields"))
