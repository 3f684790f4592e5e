"""Job that turns raw mission records into a typed table and a report of unreadable values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sortiekit.operators.missions import latest_deliveries, typed_missions, unreadable_values


def missions_job(records: DataFrame, out_path: str, unreadable_path: str) -> DataFrame:
    """Write each record once, typed, to ``out_path`` and the texts that typing lost to ``unreadable_path``.

    Both are Parquet folders that must not exist yet.  Returns the typed table as written.
    """
    latest = latest_deliveries(records).persist()
    try:
        typed = typed_missions(latest)
        typed.write.parquet(out_path)
        unreadable_values(latest).write.parquet(unreadable_path)
    finally:
        latest.unpersist()
    return records.sparkSession.read.schema(typed.schema).parquet(out_path)
