"""Structured Streaming versions of the record jobs.

Record deliveries land as files in a folder; a stream reads the folder with
Spark's file source, oldest file first, ``max_files_per_trigger`` files per
micro-batch.  Every job keeps its progress in a checkpoint folder, so a
restart after a stop neither loses nor repeats input:

* point extracts append to a Parquet folder through the file sink, whose
  commit log makes each batch's output visible exactly once;
* running totals keep their groups in the state store and publish the
  complete current table after each batch;
* CSV ingestion and model scoring write each batch's output to a folder
  named by the batch id, overwriting it, so a batch replayed after a failure
  replaces its own earlier attempt instead of adding to it.
"""
