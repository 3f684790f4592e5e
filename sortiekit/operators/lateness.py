"""How late record deliveries arrive, measured against a lateness allowance.

A stream closes a mission day once the latest mission date seen so far,
minus the allowance, passes the day's end; rows for a closed day are then
dropped.  This batch report replays that rule over the loaded records: load
time is cut into intervals (one interval = one micro-batch), each interval's
watermark is the latest mission date of all earlier intervals minus the
allowance, and a row is late when its day ended at or before the watermark
of its interval.

Only one row per interval is ever ordered (a running maximum over the
intervals); rows are never sorted, and they meet the interval watermarks in
a join with a table whose size depends on the time span, not on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortiekit import columns as C
from sortiekit.functions.dates import mission_date
from sortiekit.functions.numbers import raw_weight


def late_arrival_report(records: DataFrame, lateness_days: int = 30, interval_seconds: int = 3600,
                        load_time: str = C.LOADED_AT) -> DataFrame:
    """Per mission day: rows, rows arriving after the day had closed, and their weight."""
    rows = records.select(
        F.unix_date(mission_date(C.MISSION_DATE)).alias("day"),
        F.floor(F.unix_seconds(F.col(load_time)) / F.lit(interval_seconds)).alias("interval"),
        raw_weight(C.WEAPON_COUNT, C.WEAPON_UNIT_WEIGHT).alias("raw_weight"),
    ).where(F.col("day").isNotNull())
    rows = rows.groupBy("day", "interval").agg(F.count(F.lit(1)).alias("n"), F.sum("raw_weight").alias("weight"))
    latest = rows.groupBy("interval").agg(F.max("day").alias("latest_day"))
    earlier = Window.orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)
    marks = latest.select("interval", (F.max("latest_day").over(earlier) - F.lit(lateness_days)).alias("watermark"))
    judged = rows.join(marks, "interval", "inner")
    late = F.coalesce(F.col("day") + F.lit(1) <= F.col("watermark"), F.lit(False))
    out = judged.groupBy("day").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("n_late"),
        F.sum(F.when(late, F.col("weight"))).alias("late_weight"))
    return out.select(F.date_from_unix_date("day").alias("mission_day"), "n_rows", "n_late", "late_weight")
