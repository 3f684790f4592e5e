"""Every version of each record, kept up to date as deliveries arrive.

The history is a folder with one sub-folder for each batch.  A batch writes only
the versions that it starts, confirms or ends; reading takes each version as the
last batch left it.  So the work of a batch grows with its own records, and a batch
replayed after a failure finds the same earlier batches and replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from sortiekit import columns as C
from sortiekit.operators.repeats import repeated_keys, split_by_keys
from sortiekit.streaming import sinks
from sortiekit.workspace import Workspace

VERSION = ["version", "valid_from", "valid_to", "n_deliveries"]


def _history_schema(records: StructType) -> StructType:
    own = [StructField("version", IntegerType()), StructField("valid_from", TimestampType()), StructField("valid_to", TimestampType()),
           StructField("n_deliveries", LongType()), StructField("confirmed_at", TimestampType()), StructField("batch_id", IntegerType())]
    return StructType([records[C.RECORD_ID], *own, *(f for f in records.fields if f.name not in (C.RECORD_ID, C.LOADED_AT))])


def _latest_state(log: DataFrame, *keys: str) -> DataFrame:
    """The row of the last batch, and within it of the last version, for each key."""
    rest = [c for c in log.columns if c not in (*keys, "batch_id", "version")]
    order = ["batch_id", *([] if "version" in keys else ["version"])]
    latest = log.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("latest"))
    return latest.select(*keys, "latest.*").select(*log.columns)


def changed_versions(before: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The versions that new deliveries start, confirm or end.

    A record's only delivery so far is its first version; the others are compared.

    ``before`` is the log of earlier batches.  Deliveries come in the order of their
    load time; one with an id and load time seen before is a copy and changes nothing.
    """
    content = [c for c in deliveries.columns if c not in (C.RECORD_ID, C.LOADED_AT)]
    ids = deliveries.select(C.RECORD_ID, F.lit(1).alias("is_new")).unionByName(before.select(C.RECORD_ID, F.lit(0).alias("is_new")))
    counted = ids.groupBy(C.RECORD_ID).agg(F.count(F.lit(1)).alias("n_rows"), F.max("is_new").alias("is_new"))
    known = Workspace(deliveries.sparkSession, "known-records").save(counted.where("n_rows > 1 and is_new = 1").select(C.RECORD_ID))
    only, repeated = split_by_keys(deliveries, known)
    loaded = F.col(C.LOADED_AT)
    first = only.select(C.RECORD_ID, F.lit(1).alias("version"), loaded.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
                        F.lit(1).cast("long").alias("n_deliveries"), loaded.alias("confirmed_at"), *content)

    new = repeated.dropDuplicates([C.RECORD_ID, C.LOADED_AT]).select(
        C.RECORD_ID, F.col(C.LOADED_AT).alias("confirmed_at"), F.lit(None).cast("int").alias("version"),
        F.lit(None).cast("timestamp").alias("valid_from"), F.lit(1).cast("long").alias("n_deliveries"), *content)
    current = _latest_state(split_by_keys(before, known)[1], C.RECORD_ID).select(new.columns)

    order = Window.partitionBy(C.RECORD_ID).orderBy("confirmed_at", F.col("version").desc_nulls_last())
    seen = F.max(F.when(F.col("version").isNotNull(), F.col("confirmed_at"))).over(Window.partitionBy(C.RECORD_ID))
    rows = new.unionByName(current).withColumn("seen", seen).where("version is not null or seen is null or confirmed_at > seen")
    differs = ~F.struct(*content).eqNullSafe(F.lag(F.struct(*content)).over(order))
    begins = F.when(F.row_number().over(order) == 1, F.coalesce("version", F.lit(1))).otherwise(differs.cast("int"))
    numbered = rows.withColumn("begins", begins).withColumn("number", F.sum("begins").over(order).cast("int"))
    versions = numbered.groupBy(C.RECORD_ID, F.col("number").alias("version")).agg(
        F.min(F.coalesce("valid_from", "confirmed_at")).alias("valid_from"), F.sum("n_deliveries").alias("n_deliveries"),
        F.max("confirmed_at").alias("confirmed_at"), F.first(F.struct(*content)).alias("content"))
    following = F.lead("valid_from").over(Window.partitionBy(C.RECORD_ID).orderBy("version"))
    compared = versions.select(C.RECORD_ID, "version", "valid_from", following.alias("valid_to"), "n_deliveries", "confirmed_at", "content.*")
    return first.unionByName(compared)


def run_history(records: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the history of ``records``, a stream in the order of load time, under ``out_root``."""
    spark, schema = records.sparkSession, _history_schema(records.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = [sinks.batch_folder(out_root, i) for i in range(batch_id)]
        reader = spark.read.schema(schema).option("basePath", out_root).option("ignoreMissingFiles", True)
        before = reader.parquet(*earlier) if earlier else spark.createDataFrame([], schema)
        sinks.write_batch(changed_versions(before, batch), out_root, batch_id)

    return sinks.per_batch(records, handle, checkpoint, available_now=available_now)


def read_history(spark: SparkSession, out_root: str) -> DataFrame:
    """Each version of each record: its number, from when to when it held (null: still) and its deliveries."""
    log = spark.read.parquet(out_root)
    once, again = split_by_keys(log, repeated_keys(log, C.RECORD_ID, "version"))
    history = once.unionByName(_latest_state(again, C.RECORD_ID, "version"))
    rest = [c for c in history.columns if c not in (C.RECORD_ID, *VERSION, "confirmed_at", "batch_id")]
    return history.select(C.RECORD_ID, *VERSION, *rest)


def records_at(history: DataFrame, moment) -> DataFrame:
    """The records as they stood at a moment, each once."""
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
