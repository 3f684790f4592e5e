"""How far a category model's predictions can be trusted.

The network's own probabilities are too sure of themselves.  On records that it
was not trained on, an isotonic regression learns how often it is right at each
probability; that share is the confidence of later predictions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit.operators import classify
from sortiekit.operators.classify import ModelSpec

PROBABILITY_STEPS = 1_000
"""Predictions are counted by probability in this many steps, so the regression's input never grows with the records."""


def _own_probability(model: PipelineModel) -> Column:
    """The network's probability of the label that the decoder picks: the highest among real classes."""
    classes = len(classify.decoder_of(model).getLabels())
    return F.array_max(F.slice(vector_to_array("network_probability"), 1, classes))


def fit_confidence(model: PipelineModel, spec: ModelSpec, unseen: DataFrame) -> IsotonicRegressionModel | None:
    """Learn from labelled records that the model wasn't trained on; None if there are none to score."""
    scored = classify.score(model, spec, unseen.where(F.col(spec.label).isNotNull()))
    step = F.round(_own_probability(model) * PROBABILITY_STEPS) / PROBABILITY_STEPS
    right = (F.col(spec.label) == F.col(spec.prediction)).cast("double")
    counted = scored.groupBy(step.alias("probability")).agg(F.avg(right).alias("right"), F.count(F.lit(1)).cast("double").alias("records"))
    counted = counted.coalesce(1).persist()
    try:
        if counted.isEmpty():
            return None
        return IsotonicRegression(featuresCol="probability", labelCol="right", weightCol="records", predictionCol="confidence").fit(counted)
    finally:
        counted.unpersist()


def predict_with_confidence(model: PipelineModel, confidence: IsotonicRegressionModel | None, spec: ModelSpec, requests: DataFrame,
                            threshold: float = 0.8) -> DataFrame:
    """Scorable requests with ``best_guess``, its ``confidence``, and the prediction where that is at least ``threshold``.

    Without a fitted confidence, the network's own probability stands in for it.
    """
    scored = classify.score(model, spec, requests).withColumn("probability", _own_probability(model))
    scored = confidence.transform(scored) if confidence else scored.withColumn("confidence", F.col("probability"))
    sure = F.when(F.col("confidence") >= threshold, F.col(spec.prediction))
    return scored.select(*requests.columns, F.col(spec.prediction).alias("best_guess"), "confidence", sure.alias("sure")).drop(spec.prediction).withColumnRenamed("sure", spec.prediction)
