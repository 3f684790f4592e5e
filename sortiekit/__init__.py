"""sortiekit: Spark-native analysis of geolocated air-mission records.

The library is a set of plain functions over Spark DataFrames:

* ``sortiekit.functions`` - column expressions (number parsing, delivered
  weight, coordinate cells, mission dates) that stay inside whole-stage codegen;
* ``sortiekit.sources`` - readers and writers (Parquet tables, all-text CSV,
  raw CSV line tables, prediction text files);
* ``sortiekit.operators`` - filters, extracts, summaries, profiles, feature
  preparation and classifiers built from DataFrame and MLlib primitives;
* ``sortiekit.plans`` - end-to-end jobs and named report queries over a folder
  of tables;
* ``sortiekit.streaming`` - Structured Streaming versions of the extracts,
  running totals, CSV ingestion and model scoring.

No function creates a SparkSession or changes its settings; callers pass one.
"""

__version__ = "0.1.0"
