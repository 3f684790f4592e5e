"""The streaming jobs: extracts, running totals, daily weight, CSV ingestion, scoring.

Each ``*_stream`` function turns a streaming DataFrame into the job's
streaming result with the same operators the batch jobs use; each ``run_*``
function starts it against a sink and a checkpoint.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortiekit import columns as C
from sortiekit.functions.coordinates import has_coordinates
from sortiekit.functions.dates import mission_date
from sortiekit.functions.numbers import raw_weight
from sortiekit.operators import classify
from sortiekit.operators.classify import ModelSpec
from sortiekit.operators.filters import equals_value
from sortiekit.operators.summaries import weight_measures
from sortiekit.sources.csv_lines import malformed_line_report, parse_csv_lines
from sortiekit.streaming import sinks


def weighted_points_stream(records: DataFrame, weapon_type: str) -> DataFrame:
    """record_id, loaded_at, coordinates, raw_weight and code of one weapon type's located rows."""
    rows = records.where(equals_value(C.WEAPON_TYPE, weapon_type) & has_coordinates(C.LATITUDE, C.LONGITUDE))
    return rows.select(C.RECORD_ID, C.LOADED_AT, C.LATITUDE, C.LONGITUDE,
                       raw_weight(C.WEAPON_COUNT, C.WEAPON_UNIT_WEIGHT).alias("raw_weight"), C.WEAPON_TYPE)


def attribute_points_stream(records: DataFrame, column: str, value: str) -> DataFrame:
    """record_id, loaded_at, coordinates and ``column`` of located rows with ``column`` = ``value``."""
    rows = records.where(equals_value(column, value) & has_coordinates(C.LATITUDE, C.LONGITUDE))
    return rows.select(C.RECORD_ID, C.LOADED_AT, C.LATITUDE, C.LONGITUDE, column)


def running_weight_by_weapon_type(records: DataFrame) -> DataFrame:
    """Running n_rows, n_weighted and total_weight per weapon code (NULL code its own group).

    The groups live in the state store; nothing is dropped for lateness.
    """
    weighted = records.select(C.WEAPON_TYPE, raw_weight(C.WEAPON_COUNT, C.WEAPON_UNIT_WEIGHT).alias("raw_weight"))
    return weighted.groupBy(C.WEAPON_TYPE).agg(*weight_measures())


# Spark's watermark starts at 1970-01-01 and never moves back, so event
# times before 1970 would all count as late.  Mission dates are moved forward
# by this whole number of days on the event-time axis (and back for output),
# which keeps day boundaries and lateness unchanged.
EVENT_TIME_SHIFT_DAYS = 36525


def daily_weight_with_watermark(records: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Delivered weight per mission day, each day closed once the watermark passes it.

    Event time is the mission date.  The watermark trails the latest mission
    date seen by ``lateness``; a day is emitted once, when the watermark
    passes its end, and a row for a day that closed in an earlier batch is
    dropped.  Rows without a valid mission date have no day and are left out.
    """
    day_number = F.unix_date(mission_date(C.MISSION_DATE)) + F.lit(EVENT_TIME_SHIFT_DAYS)
    # UTC midnight of the shifted day, independent of the session time zone.
    shifted = F.timestamp_seconds(day_number.cast("bigint") * F.lit(86400))
    dated = records.select(shifted.alias("event_time"),
                           raw_weight(C.WEAPON_COUNT, C.WEAPON_UNIT_WEIGHT).alias("raw_weight"))
    dated = dated.where(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
    days = dated.groupBy(F.window("event_time", "1 day").alias("day")).agg(*weight_measures())
    start_day = (F.unix_seconds(F.col("day.start")) / F.lit(86400)).cast("int") - F.lit(EVENT_TIME_SHIFT_DAYS)
    day = F.date_from_unix_date(start_day)
    return days.select(day.alias("mission_day"), "n_rows", "n_weighted", "total_weight")


def run_append(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start an append-only job into a Parquet folder."""
    return sinks.append_to_folder(stream, out_path, checkpoint, available_now)


def run_snapshots(totals: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Publish the complete current totals after every batch, one folder per batch id."""
    return sinks.per_batch(totals, lambda df, batch_id: sinks.write_batch(df, out_root, batch_id), checkpoint,
                           output_mode="complete", available_now=available_now)


def run_csv_ingest(lines: DataFrame, out_root: str, report_root: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Parse each arriving batch of whole CSV files by their own headers.

    Appends the parsed records to ``out_root`` and the per-file line report
    (short, long and blank lines) to ``report_root``.  A batch replayed after
    a failure overwrites its own folders, so each file is ingested once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            sinks.write_batch(parse_csv_lines(batch), out_root, batch_id)
            sinks.write_batch(malformed_line_report(batch), report_root, batch_id)
        finally:
            batch.unpersist()

    return sinks.per_batch(lines, handle, checkpoint, available_now=available_now)


def run_scoring(requests: DataFrame, model: PipelineModel, spec: ModelSpec, out_root: str, quarantine_root: str,
                checkpoint: str, key: str = "request_id", available_now: bool = True) -> StreamingQuery:
    """Score arriving requests with a model loaded once for the run.

    Scorable requests go to ``out_root`` with f0..f5 and the prediction; the
    others to ``quarantine_root`` with the faulty column.  Each batch writes
    its own folders, replaced if the batch is replayed, so every request is
    scored exactly once across restarts.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            scored = classify.score(model, spec, batch).select(key, *classify.plain_indices(spec), spec.prediction)
            sinks.write_batch(scored, out_root, batch_id)
            sinks.write_batch(classify.quarantine(model, spec, batch, key), quarantine_root, batch_id)
        finally:
            batch.unpersist()

    return sinks.per_batch(requests, handle, checkpoint, available_now=available_now)


def read_output(spark: SparkSession, out_root: str) -> DataFrame:
    """Everything a per-batch job has written, without the batch id."""
    return spark.read.parquet(out_root).drop("batch_id")
