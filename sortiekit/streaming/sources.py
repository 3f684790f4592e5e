"""Reading landed record files as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def landed_stream(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int = 1,
                  fmt: str = "parquet") -> DataFrame:
    """Stream the files landing in ``folder``, oldest first.

    The schema is given, never inferred, so a stream's columns cannot drift
    with the files that happen to arrive first.
    """
    return (spark.readStream.format(fmt).schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger).load(folder))
