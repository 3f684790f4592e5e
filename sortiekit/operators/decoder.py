"""Turning a perceptron's raw outputs into a class label.

The perceptron may have more output units than classes (the output layer
has a minimum width).  ``LabelDecoder`` takes the largest of the first K
units only - ties to the smaller index - so the prediction is always one of
the K training labels, and decodes it to text.  It is a pipeline stage made
of Spark column expressions and is saved and loaded with the pipeline.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LabelDecoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Append the class index (double) and its label from a raw output vector."""

    rawCol = Param(Params._dummy(), "rawCol", "raw output vector column", TypeConverters.toString)
    indexCol = Param(Params._dummy(), "indexCol", "output column of the class index", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "output column of the decoded label", TypeConverters.toString)
    labels = Param(Params._dummy(), "labels", "class labels in index order", TypeConverters.toListString)

    @keyword_only
    def __init__(self, rawCol: str = "rawPrediction", indexCol: str = "prediction",
                 labelCol: str = "predicted_label", labels: list[str] | None = None):
        super().__init__()
        self._setDefault(rawCol="rawPrediction", indexCol="prediction", labelCol="predicted_label", labels=[])
        self._set(**self._input_kwargs)

    def getLabels(self) -> list[str]:
        return self.getOrDefault(self.labels)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        labels = self.getLabels()
        outputs = F.slice(vector_to_array(F.col(self.getOrDefault(self.rawCol))), 1, len(labels))
        index = F.array_position(outputs, F.array_max(outputs)) - 1
        decoded = F.element_at(F.array(*[F.lit(v) for v in labels]), (index + 1).cast("int"))
        return dataset.withColumn(self.getOrDefault(self.indexCol), index.cast("double")).withColumn(
            self.getOrDefault(self.labelCol), decoded)
