"""How much a category model relies on each of its features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortiekit.operators import classify
from sortiekit.operators.classify import ModelSpec

ROWS_PER_GROUP = 10_000
"""Rows that swap values with each other, so that no sort holds all rows."""

IMPORTANCE_SCHEMA = "column_name string, n_test bigint, accuracy double, shuffled_accuracy double, importance double"


def with_shuffled(df: DataFrame, columns: Sequence[str], seed: int = 1234) -> DataFrame:
    """Append ``shuffled_<column>``: the column's values dealt anew over all rows, each used exactly once.

    Rows are dealt to groups at random, however often a row is repeated.  In a
    group each row takes the value of the next one in a random order of the
    column's own, and the last row takes the first one's.
    """
    groups = df.count() // ROWS_PER_GROUP + 1
    orders = [F.rand(seed + i).alias(f"order_{c}") for i, c in enumerate(columns, 1)]
    dealt = df.select("*", F.floor(F.rand(seed) * groups).alias("dealt_to"), *orders)
    for c in columns:
        in_order = Window.partitionBy("dealt_to").orderBy(f"order_{c}")
        last = F.lead(F.lit(True)).over(in_order).isNull()
        dealt = dealt.withColumn(f"shuffled_{c}", F.when(last, F.first(c).over(in_order)).otherwise(F.lead(c).over(in_order)))
    return dealt.drop("dealt_to", *[f"order_{c}" for c in columns])


def feature_importance(model: PipelineModel, spec: ModelSpec, test: DataFrame) -> DataFrame:
    """Accuracy on ``test`` that the model loses when one feature's values are shuffled.

    One row per feature.  All variants of a row are scored in one pass.  Without
    test rows the accuracies are NULL.
    """
    indexed = classify.index_features(model, spec, test).select(spec.label, *classify.plain_indices(spec))
    shuffled = with_shuffled(indexed, spec.index_cols, spec.seed)
    variants = [F.struct(F.lit(name).cast("string").alias("column_name"),
                         *[F.col(f"shuffled_{c}" if c == changed else c).alias(c) for c in spec.index_cols])
                for name, changed in [(None, None), *zip(spec.features, spec.index_cols)]]
    rows = shuffled.select(spec.label, F.explode(F.array(*variants)).alias("variant")).select(spec.label, "variant.*")
    scored = classify.scoring_stages(model, spec).transform(rows)
    measured = scored.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), classify.accuracy(scored, spec.label, spec.prediction).alias("accuracy"))
    found = {row["column_name"]: (row["n"], row["accuracy"]) for row in measured.collect()}
    n_test, accuracy = found.get(None, (0, None))
    result = []
    for name in spec.features:
        after = found.get(name, (0, None))[1]
        result.append((name, n_test, accuracy, after, accuracy - after if n_test else None))
    return test.sparkSession.createDataFrame(result, IMPORTANCE_SCHEMA)
