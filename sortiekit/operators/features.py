"""Feature preparation for the category classifiers.

* complete cases - rows with the label and every feature present;
* vocabularies - each column's values numbered 0, 1, ... from most to least
  frequent among complete cases, ties by ascending code point, fitted on all
  complete cases before any split (so no held-out value is unseen);
* a width check that refuses to index a column with too many values, before
  any vocabulary reaches the driver;
* a repeatable holdout split that is a function of the record key and a
  seed only, so copies and re-deliveries of a record share a side on any
  partitioning.

Counting is one aggregation over (column, value) pairs with map-side partial
aggregation; only the distinct values reach the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortiekit import columns as C
from sortiekit.operators.filters import filter_complete_cases
from sortiekit.operators.profiling import stacked_values
from sortiekit.runtime import new_folder

# Most distinct values a column may have and still be indexed.
DEFAULT_CATEGORY_LIMIT = 10_000


class TooManyCategories(ValueError):
    """A column has more distinct values than may be indexed."""


def category_counts(df: DataFrame, columns: Sequence[str], number: str | None = None) -> DataFrame:
    """(column_name, value, n_rows) for every non-NULL value of every column.

    ``number`` names a column that says how many equal rows a row stands for.
    """
    carried, n_rows = ([number], F.sum(number)) if number else ([], F.count(F.lit(1)))
    return (stacked_values(df, columns, carried).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(n_rows.alias("n_rows")))


def frequency_rank(counts: DataFrame, group: str = "column_name", value: str = "value", count: str = "n_rows",
                   slices: int | None = None) -> DataFrame:
    """Append ``idx``: the 0-based rank within ``group`` by descending count, ties by ascending value.

    No window ever holds a whole group, so a column with millions of
    distinct values is ranked by many tasks:

    * values with a larger count are counted by a running sum over the
      group's distinct counts (at most about sqrt(2 x rows) of them);
    * values with the same count and a smaller value: the values are
      range-partitioned in rank order into ``slices``, ranked within each
      slice, and offset by the sizes of the earlier slices.  The slices are
      written once to the shared folder, since sampled bounds may differ from
      one evaluation to the next.

    Spark orders text by its UTF-8 bytes, which is code point order.
    """
    slices = slices or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_count = counts.groupBy(group, count).agg(F.count(F.lit(1)).alias("_k"))
    larger = Window.partitionBy(group).orderBy(F.col(count).desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = per_count.select(group, count, F.coalesce(F.sum("_k").over(larger), F.lit(0)).alias("_above"))
    spark, folder = counts.sparkSession, new_folder(counts.sparkSession, "ranked-values")
    ranged = (counts.repartitionByRange(slices, F.col(group), F.col(count).desc(), F.col(value))
              .withColumn("_slice", F.spark_partition_id()))
    ranged.write.parquet(folder)
    ranged = spark.read.schema(ranged.schema).parquet(folder)
    within = Window.partitionBy("_slice", group, count).orderBy(F.col(value).asc())
    local = ranged.withColumn("_local", F.row_number().over(within))
    sizes = local.groupBy("_slice", group, count).agg(F.max("_local").alias("_n"))
    earlier = Window.partitionBy(group, count).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", group, count, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    ranked = local.join(offsets, ["_slice", group, count]).join(above, [group, count])
    idx = (F.col("_above") + F.col("_offset") + F.col("_local") - 1).cast("int")
    return ranked.select(*[c for c in counts.columns], idx.alias("idx"))


def category_vocabulary(df: DataFrame, columns: Sequence[str] = C.MODEL_COLUMNS) -> DataFrame:
    """Each column's values with their index among complete cases.

    idx is 0 for the commonest value, then by descending count, ties by
    ascending code point.
    """
    counts = category_counts(filter_complete_cases(df, columns), columns)
    return frequency_rank(counts).select("column_name", "value", "idx", "n_rows")


def encode_by_rank(df: DataFrame, vocabulary: DataFrame, columns: Sequence[str], output_cols: Sequence[str]) -> DataFrame:
    """Append the index of each column's value in ``vocabulary`` as a double, whatever the number of values.

    Rows with a value that the vocabulary lacks are dropped.
    """
    for column, output in zip(columns, output_cols):
        own = vocabulary.where(F.col("column_name") == column)
        df = df.join(own.select(F.col("value").alias(column), F.col("idx").cast("double").alias(output)), column)
    return df


def feature_cardinality_check(df: DataFrame, columns: Sequence[str] = C.MODEL_COLUMNS,
                              limit: int = DEFAULT_CATEGORY_LIMIT) -> DataFrame:
    """Distinct values per model column among complete cases, flagged above ``limit``."""
    counts = category_counts(filter_complete_cases(df, columns), columns)
    widths = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    return widths.select("column_name", "n_distinct", (F.col("n_distinct") > F.lit(limit)).alias("over_limit"))


def fit_vocabularies(complete: DataFrame, columns: Sequence[str], limit: int = DEFAULT_CATEGORY_LIMIT,
                     number: str | None = None) -> dict[str, list[str]]:
    """Vocabularies of ``columns`` over rows that are already complete cases, or counted ones with their ``number``.

    The widths are checked on the executors first; only when every column is
    within ``limit`` do the (bounded) vocabularies come to the driver.
    """
    counts = category_counts(complete, columns, number).persist()
    try:
        widths = {r["column_name"]: r["n"] for r in
                  counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
        wide = {c: n for c, n in widths.items() if n > limit}
        if wide:
            raise TooManyCategories(f"columns too wide to index (limit {limit}): {wide}")
        ranked: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
        for r in counts.collect():
            ranked[r["column_name"]].append((-r["n_rows"], r["value"]))
    finally:
        counts.unpersist()
    # Python orders str by code point, the same order Spark uses for text.
    return {c: [v for _, v in sorted(ranked[c])] for c in columns}


def indexer(vocabularies: dict[str, list[str]], columns: Sequence[str], output_cols: Sequence[str],
            handle_invalid: str = "error") -> StringIndexerModel:
    """A fitted ``StringIndexerModel`` for ``columns`` from given vocabularies.

    ``keep`` gives a NULL or unseen value the index equal to the vocabulary
    size, so a scoring job can set such rows aside instead of failing;
    ``error`` raises once the index is evaluated; ``skip`` drops the row.
    """
    return StringIndexerModel.from_arrays_of_labels(
        [vocabularies[c] for c in columns], inputCols=list(columns), outputCols=list(output_cols),
        handleInvalid=handle_invalid)


def holdout_bucket(key: str | Column, seed: int = 1234) -> Column:
    """A number 0..99 that depends on the key and the seed only.

    The first 32 bits of MD5("<seed>:<key>"), modulo 100: the same in any
    engine with MD5, on any partitioning, for every copy of a record.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))


def holdout_side(key: str | Column, seed: int = 1234, train_percent: int = 70) -> Column:
    """'train' for about ``train_percent`` percent of keys, else 'test'."""
    return F.when(holdout_bucket(key, seed) < F.lit(train_percent), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, key: str = C.RECORD_ID, seed: int = 1234,
                     train_percent: int = 70) -> tuple[DataFrame, DataFrame]:
    """Split rows into (train, test) by key: every copy of a key on one side."""
    side = holdout_side(key, seed, train_percent)
    return df.where(side == "train"), df.where(side == "test")


def holdout_split(df: DataFrame, key: str = C.RECORD_ID, columns: Sequence[str] = C.MODEL_COLUMNS,
                  seed: int = 1234, train_percent: int = 70) -> DataFrame:
    """(key, side) for every distinct key among complete cases."""
    keys = filter_complete_cases(df, columns).select(key).distinct()
    return keys.select(key, holdout_side(key, seed, train_percent).alias("side"))


def label_class_distribution(df: DataFrame, label: str = C.AIRCRAFT,
                             columns: Sequence[str] = C.MODEL_COLUMNS) -> DataFrame:
    """Rows, share and class index of each label among complete cases."""
    counts = (filter_complete_cases(df, columns).groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
              .withColumn("_all", F.lit(0)))
    total = counts.groupBy("_all").agg(F.sum("n_rows").alias("_total"))
    ranked = frequency_rank(counts, group="_all", value=label).join(total, "_all")
    return ranked.select(label, "n_rows", (F.col("n_rows") / F.col("_total")).alias("share"),
                         F.col("idx").alias("label"))


def majority_class_baseline(df: DataFrame, labels: dict[str, str],
                            columns: Sequence[str] = C.MODEL_COLUMNS) -> DataFrame:
    """Per model, the commonest label among complete cases and its share.

    ``labels`` maps a model name to its label column.  One scan counts every
    label column at once.
    """
    complete = filter_complete_cases(df, columns)
    counts = category_counts(complete, list(labels.values()))
    totals = counts.groupBy("column_name").agg(F.sum("n_rows").alias("n_complete"))
    top = frequency_rank(counts).where(F.col("idx") == 0).join(totals, "column_name")
    models = complete.sparkSession.createDataFrame(list(labels.items()), "model string, column_name string")
    out = models.join(top, "column_name", "left")
    n = F.coalesce(F.col("n_complete"), F.lit(0).cast("bigint"))
    return out.select("model", n.alias("n_complete"), F.col("value").alias("majority_label"),
                      (F.col("n_rows") / F.col("n_complete")).alias("share"))
