"""Repeated deliveries: exact copies and records sent again later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortiekit import columns as C


def exact_duplicate_records(df: DataFrame, identity: Sequence[str] | None = None,
                            report: Sequence[str] = (C.RECORD_ID, C.LOADED_AT)) -> DataFrame:
    """Copy groups of two or more rows, with their number of copies.

    A copy group is a set of rows equal in every column (NULLs equal).  When
    the table guarantees that rows equal in a few ``identity`` columns are
    copies, pass them: the grouping then shuffles only those columns instead
    of whole rows.  Partial aggregation folds each task's copies before the
    shuffle.
    """
    keys = list(identity) if identity else df.columns
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return groups.select(*report, "copies")


def payload_fingerprints(columns: Sequence[str]) -> tuple[F.Column, F.Column]:
    """Two independent 64-bit fingerprints of a row's values.

    Both hash the JSON form of the values, which keeps NULL apart from the
    empty string and every value apart from its neighbours.  Rows with equal
    values always get equal fingerprints; rows that differ get equal ones
    only if both 64-bit hashes collide at once.
    """
    text = F.to_json(F.struct(*[F.col(c) for c in columns]))
    return F.xxhash64(text), F.xxhash64(F.lit("second"), text)


def resent_records(df: DataFrame, key: str = C.RECORD_ID, load_time: str = C.LOADED_AT) -> DataFrame:
    """Records delivered at two or more load times: first and last load, and
    whether the content changed.

    Each row is reduced to (key, load time, two payload fingerprints) before
    any shuffle, so only narrow rows move.  The first level folds copies of
    one delivery; the second compares the smallest and largest fingerprints
    per record, which differ exactly when some payloads differ.  Both levels
    aggregate partially on the map side, so a record delivered very often is
    still folded in parallel.
    """
    payload_cols = [c for c in df.columns if c not in (key, load_time)]
    fp1, fp2 = payload_fingerprints(payload_cols)
    narrow = df.select(key, load_time, fp1.alias("fp1"), fp2.alias("fp2"))
    deliveries = narrow.groupBy(key, load_time).agg(
        F.min("fp1").alias("lo1"), F.max("fp1").alias("hi1"), F.min("fp2").alias("lo2"), F.max("fp2").alias("hi2"))
    per_record = deliveries.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_loads"), F.min(load_time).alias("first_loaded_at"),
        F.max(load_time).alias("last_loaded_at"), F.min("lo1").alias("lo1"), F.max("hi1").alias("hi1"),
        F.min("lo2").alias("lo2"), F.max("hi2").alias("hi2"))
    differs = (F.col("lo1") != F.col("hi1")) | (F.col("lo2") != F.col("hi2"))
    return per_record.where(F.col("n_loads") >= 2).select(
        key, "n_loads", "first_loaded_at", "last_loaded_at", differs.alias("payload_differs"))
