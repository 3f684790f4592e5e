"""CSV in and out, keeping text exactly.

Reading follows the header-only convention of record deliveries: every
column is nullable text and no schema is inferred, so '30' and '30.0' stay
different values and a dirty row never fails the read.  Empty fields and
quoted empty fields read as NULL.

Writing is headerless by default and refuses an existing folder.  Leading
and trailing spaces are kept (Spark trims them by default when writing), and
quotes are doubled (RFC 4180), so every value reads back unchanged.  Output
is written by all tasks in parallel; a single file is opt-in.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Options that make a CSV round trip lossless for text.
_TEXT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Values may hold line breaks, so a file is read back by one task: files stay moderate.
MAX_RECORDS_PER_FILE = 1_000_000

# Marks an unquoted empty field when reading back our own output, so that
# a quoted empty field ("") stays the empty string instead of becoming NULL.
_UNQUOTED_EMPTY = "\u0000"


def read_csv_text(spark: SparkSession, path: str, header: bool = True, schema: StructType | str | None = None,
                  keep_empty: bool = False, **options) -> DataFrame:
    """Read CSV with every column as nullable text (or the given schema).

    By default empty and quoted empty fields both read as NULL, as in record
    deliveries.  ``keep_empty`` reads a quoted empty field as the empty
    string and line breaks inside quotes as text, which makes reading back files
    written by ``write_csv`` exact.
    """
    reader = spark.read.options(**_TEXT_OPTIONS).option("header", str(header).lower())
    if keep_empty:
        reader = reader.option("nullValue", _UNQUOTED_EMPTY).options(multiLine="true", lineSep="\n")
    reader = reader.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, header: bool = False, single_file: bool = False,
              mode: str = "errorifexists", **options) -> None:
    """Write ``df`` as CSV into a new folder ``path``.

    ``single_file`` repartitions to one task just before the write, so the
    upstream plan still runs in parallel.  ``mode`` defaults to failing when
    the folder exists.
    """
    out = df.repartition(1) if single_file else df
    if not single_file:
        options = {"maxRecordsPerFile": MAX_RECORDS_PER_FILE, **options}
    (out.write.mode(mode).options(**_TEXT_OPTIONS).option("header", str(header).lower())
        .options(**options).csv(path))


def layer_key(value: Column) -> Column:
    """A short, file-system-safe folder key for a text value.

    Readable characters of the value followed by 16 hex digits of its SHA-256,
    so values differing only in case, spaces or accents get different folders
    and long values never exceed file-name limits.  The value itself is kept
    inside the files, where it is recovered exactly.
    """
    readable = F.substring(F.regexp_replace(value, r"[^A-Za-z0-9]+", "_"), 1, 48)
    return F.concat(readable, F.lit("-"), F.substring(F.sha2(value, 256), 1, 16))


def layer_key_of(value: str) -> str:
    """The folder key ``layer_key`` gives a value, computed in Python."""
    readable = re.sub(r"[^A-Za-z0-9]+", "_", value)[:48]
    return f"{readable}-{hashlib.sha256(value.encode('utf-8')).hexdigest()[:16]}"


def write_csv_layers(df: DataFrame, value_col: str, path: str, mode: str = "errorifexists",
                     max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Write one folder ``layer=<key>`` per distinct value of ``value_col``.

    Rows are first gathered by layer, so the number of files follows the data and
    not tasks times values; Spark splits a layer with very many rows over several
    tasks.  Files are capped at ``max_records_per_file`` rows.
    """
    keyed = df.withColumn("layer", layer_key(F.col(value_col))).hint("rebalance", "layer")
    (keyed.write.mode(mode).options(**_TEXT_OPTIONS).option("header", "false")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("layer").csv(path))


def read_csv_layers(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read back a layered CSV output with the given schema of its data columns."""
    return (spark.read.options(**_TEXT_OPTIONS).option("header", "false").option("nullValue", _UNQUOTED_EMPTY).options(multiLine="true", lineSep="\n")
            .schema(schema).option("basePath", path).csv(path))


def write_prediction_text(df: DataFrame, path: str, label_col: str, feature_cols: list[str],
                          single_file: bool = False, mode: str = "errorifexists") -> None:
    """One text line per row: the label, a tab, then the features as a JSON array."""
    line = F.concat_ws("\t", F.col(label_col), F.to_json(F.array(*[F.col(c).cast("double") for c in feature_cols])))
    out = df.select(line.alias("value"))
    if single_file:
        out = out.repartition(1)
    out.write.mode(mode).text(path)
