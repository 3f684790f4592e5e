"""Validation profiles of a delivery: nulls, blanks, distinct counts, dirt classes.

Per-column counters are computed in one scan as conditional counts of one
global aggregate and then unpivoted; only the exact distinct counts need a
shuffle, of (column, value) pairs that each task has already de-duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, TimestampType

from sortiekit import columns as C
from sortiekit.functions.coordinates import LATITUDE_RANGE, LONGITUDE_RANGE, with_coordinate_quality
from sortiekit.functions.dates import mission_date, mission_date_quality
from sortiekit.functions.text import is_blank

COORDINATE_CLASSES = ["null", "empty", "blank", "not_a_number", "out_of_range", "valid"]
DATE_CLASSES = ["null", "malformed", "invalid", "valid"]


def stacked_values(df: DataFrame, columns: Sequence[str], carried: Sequence[str] = ()) -> DataFrame:
    """One (column_name, value) row per input row and column, value as text, after the ``carried`` columns.

    Text keeps its exact form; numbers and timestamps (as microseconds) are
    rendered as text, which is one-to-one for them.
    """
    value = lambda c: F.unix_micros(c) if isinstance(df.schema[c].dataType, TimestampType) else F.col(c)
    pairs = [F.struct(F.lit(c).alias("column_name"), value(c).cast("string").alias("value")) for c in columns]
    return df.select(*carried, F.inline(F.array(*pairs)))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact number of distinct non-NULL values per column: (column_name, n_distinct)."""
    pairs = stacked_values(df, columns).where(F.col("value").isNotNull()).distinct()
    return pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, empty strings, blank strings and distinct values.

    One plain aggregate counts rows, NULLs and blanks.  Distinct ids and times
    are counted in their own types; only text columns are stacked, as (column,
    value) pairs that each task has de-duplicated before the shuffle.
    """
    names = df.columns
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    count = lambda condition: F.count(F.when(condition, 1))
    never = F.lit(0).cast("bigint")
    counters = df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.struct(
        count(F.col(c).isNull()).alias("n_null"), (count(F.col(c) == "") if c in text else never).alias("n_empty"),
        (count(is_blank(F.col(c))) if c in text else never).alias("n_blank")).alias(f"c{i}") for i, c in enumerate(names)])
    per_column = counters.select("n_rows", F.inline(F.array(*[F.struct(
        F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n")) for i, c in enumerate(names)])))
    distinct = [df.select(c).distinct().agg(F.lit(c).alias("column_name"), F.count(c).alias("n_distinct"))
                for c in names if c not in text]
    if text:
        distinct.append(distinct_counts(df, text))
    return (per_column.join(reduce(DataFrame.union, distinct), "column_name", "left").orderBy("position")
            .select("column_name", "n_rows", "n.n_null", "n.n_empty", "n.n_blank", F.coalesce("n_distinct", never).alias("n_distinct")))


def _sketch_input(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, StringType):
        return F.concat(F.lit("="), F.col(name))  # sketches leave out empty text
    if isinstance(dtype, (IntegerType, LongType, BinaryType)):
        return F.col(name)
    if isinstance(dtype, TimestampType):
        return F.unix_micros(F.col(name))
    return F.col(name).cast("string")


def approx_category_cardinality(df: DataFrame, lg_config_k: int = 14, merge_buckets: int = 64) -> DataFrame:
    """Approximate distinct values of every column, cheap enough to run before indexing.

    Each task builds one HLL sketch per column (relative error about
    ``1.04 / sqrt(2**lg_config_k)``, 0.8% by default).  Sketches merge in two
    levels - first within ``merge_buckets`` groups, then once - so no single
    task receives one sketch per input partition.
    """
    names = df.columns
    bucket = F.pmod(F.spark_partition_id(), F.lit(merge_buckets)).alias("bucket")
    partial = (df.select(bucket, *[_sketch_input(df, c).alias(f"c{i}") for i, c in enumerate(names)])
               .groupBy("bucket")
               .agg(*[F.hll_sketch_agg(f"c{i}", lg_config_k).alias(f"s{i}") for i in range(len(names))]))
    merged = partial.agg(*[F.hll_sketch_estimate(F.hll_union_agg(f"s{i}")).alias(f"e{i}")
                           for i in range(len(names))])
    return merged.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"e{i}").alias("approx_distinct")) for i, c in enumerate(names)])))


def coordinate_quality_report(df: DataFrame, lat: str = C.LATITUDE, lon: str = C.LONGITUDE) -> DataFrame:
    """Rows per coordinate column and dirt class; all twelve pairs present.

    Each row's two classes are computed once in a projection; the counting
    is one global aggregate of conditional counts over those classes.
    """
    classes = with_coordinate_quality(with_coordinate_quality(df.select(lat, lon), lat, LATITUDE_RANGE, "q_lat"),
                                      lon, LONGITUDE_RANGE, "q_lon")
    aggs = [F.count(F.when(F.col(f"q_{tag}") == F.lit(k), 1)).alias(f"{tag}_{k}")
            for tag in ("lat", "lon") for k in COORDINATE_CLASSES]
    counters = classes.agg(*aggs)
    structs = [F.struct(F.lit(name).alias("column_name"), F.lit(k).alias("quality"), F.col(f"{tag}_{k}").alias("n_rows"))
               for tag, name in (("lat", lat), ("lon", lon)) for k in COORDINATE_CLASSES]
    return counters.select(F.inline(F.array(*structs)))


def mission_date_quality_report(df: DataFrame, column: str = C.MISSION_DATE) -> DataFrame:
    """Rows per mission-date class, with the span of the valid dates."""
    q = mission_date_quality(column)
    d = mission_date(column)
    counters = df.agg(*[F.count(F.when(q == F.lit(k), 1)).alias(k) for k in DATE_CLASSES],
                      F.min(d).alias("min_date"), F.max(d).alias("max_date"))
    no_date = F.lit(None).cast("date")
    structs = [F.struct(F.lit(k).alias("quality"), F.col(k).alias("n_rows"),
                        (F.col("min_date") if k == "valid" else no_date).alias("min_date"),
                        (F.col("max_date") if k == "valid" else no_date).alias("max_date"))
               for k in DATE_CLASSES]
    return counters.select(F.inline(F.array(*structs)))
