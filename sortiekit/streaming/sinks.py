"""Exactly-once sinks for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def append_to_folder(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                     interval: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream's rows to a Parquet folder through the file sink."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def per_batch(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
              output_mode: str = "append", available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for every micro-batch."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handle))
    return _trigger(writer, available_now, interval).start()


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``root/batch_id=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All rows written by ``write_batch`` under ``root`` (without the batch id)."""
    return spark.read.schema(schema).parquet(root)


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the highest batch id under ``root``: the current snapshot."""
    every = spark.read.parquet(root)
    newest = every.agg({"batch_id": "max"}).first()[0]
    return every.where(every["batch_id"] == newest).drop("batch_id")
