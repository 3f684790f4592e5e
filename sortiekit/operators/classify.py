"""Category classifiers: a multilayer perceptron over frequency-ranked indices.

A model learns one categorical column (the label) from six others.  Each
feature is the index of its value in a vocabulary fitted on all complete
cases, fed to the network as a number; the network has sigmoid hidden layers
and a softmax output with at least ``min_outputs`` units.  The indices are
standardised (zero mean, unit variance over the training side) on their way
into the network: raw ranks of up to a few dozen saturate the sigmoid units,
and a 100-iteration fit then stalls far below what the data allows.  The
fitted model is an MLlib ``PipelineModel``:

    label indexer -> feature indexer -> assembler -> scaler -> perceptron -> decoder

so it is saved, loaded and applied - to batch or streaming input - with the
standard pipeline API.

Training runs on Spark: vocabularies are one aggregation, the split is a
column expression, and equal cases are counted before the fit, which makes one
distributed pass over the counted training cases per loss evaluation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, StandardScalerModel, StringIndexerModel, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortiekit import columns as C
from sortiekit.operators.decoder import LabelDecoder
from sortiekit.operators.features import DEFAULT_CATEGORY_LIMIT, fit_vocabularies, holdout_side, indexer
from sortiekit.operators.filters import filter_complete_cases
from sortiekit.operators.perceptron import fit_weights


@dataclass(frozen=True)
class ModelSpec:
    """What a category model learns and how it is trained."""

    label: str
    features: Sequence[str]
    prediction: str
    hidden: Sequence[int] = (30, 30)
    min_outputs: int = 50
    seed: int = 1234
    max_iter: int = 100
    tol: float = 1e-6
    split_seed: int = 1234
    train_percent: int = 70
    key: str = C.RECORD_ID
    carry: Sequence[str] = (C.RECORD_ID, C.LOADED_AT)
    max_categories: int = DEFAULT_CATEGORY_LIMIT
    index_cols: Sequence[str] = field(default=("f0", "f1", "f2", "f3", "f4", "f5"))

    @property
    def model_columns(self) -> list[str]:
        return [self.label, *self.features]

    def with_params(self, **kwargs) -> "ModelSpec":
        return replace(self, **kwargs)

    def __post_init__(self):
        for name in ("features", "hidden", "carry", "index_cols"):
            object.__setattr__(self, name, tuple(getattr(self, name)))


AIRCRAFT_MODEL = ModelSpec(label=C.AIRCRAFT, features=tuple(C.AIRCRAFT_FEATURES), prediction="PREDICTED_AIRCRAFT")
TARGET_TYPE_MODEL = ModelSpec(label=C.TARGET_TYPE, features=tuple(C.TARGET_TYPE_FEATURES), prediction="PREDICTED_TARGET")

LABEL_INDEX = "label"
FEATURES = "features"
NETWORK_INPUT = "scaled_features"


@dataclass
class TrainedModel:
    """A fitted pipeline with its encoded complete cases and their two sides.

    After ``fit_model`` the cases are cached and counted: equal ones are one row
    with their number, ``n_rows``.  ``objective`` is the loss before and after each iteration.
    """

    model: PipelineModel
    spec: ModelSpec
    complete: DataFrame
    train: DataFrame
    test: DataFrame
    objective: Sequence[float] = ()

    def release(self) -> None:
        self.complete.unpersist()


def carried(records: DataFrame, spec: ModelSpec) -> list[str]:
    """The carried columns that the records have: a plain delivery may have the model's columns only."""
    return [c for c in spec.carry if c in records.columns]


def split_key(records: DataFrame, spec: ModelSpec) -> Column:
    """What decides a record's side: its key or, without one, its values, so that copies stay together."""
    return F.col(spec.key) if spec.key in records.columns else F.xxhash64(*spec.model_columns)


def complete_cases_for(records: DataFrame, spec: ModelSpec) -> DataFrame:
    cols = list(dict.fromkeys([*carried(records, spec), *spec.model_columns]))
    return filter_complete_cases(records, spec.model_columns).select(*cols)


def equal_cases(records: DataFrame, spec: ModelSpec) -> DataFrame:
    """Records by the model's columns, with their number ``n_equal``: equal ones get the same prediction, so one is scored for all."""
    return records.groupBy(*spec.model_columns).agg(F.count(F.lit(1)).alias("n_equal"))


def _encoders(spec: ModelSpec, vocab: dict[str, list[str]]) -> list:
    """Label indexer, feature indexer and assembler."""
    return [indexer(vocab, [spec.label], [LABEL_INDEX], handle_invalid="keep"),
            indexer(vocab, spec.features, spec.index_cols, handle_invalid="keep"),
            VectorAssembler(inputCols=list(spec.index_cols), outputCol=FEATURES)]


def _counted_cases(complete: DataFrame, spec: ModelSpec) -> DataFrame:
    """Complete cases by their values and side, with their number."""
    is_train = holdout_side(split_key(complete, spec), spec.split_seed, spec.train_percent) == "train"
    counted = complete.groupBy(*spec.model_columns).agg(F.count(F.lit(1)).alias("n"), F.count_if(is_train).alias("n_train"))
    sides = [F.struct(F.lit(side).alias("side"), n.alias("n_rows"))
             for side, n in (("train", F.col("n_train")), ("test", F.col("n") - F.col("n_train")))]
    return counted.select(*spec.model_columns, F.inline(F.array(*sides))).where(F.col("n_rows") > 0)


def _fit_scaler(train: DataFrame, spec: ModelSpec) -> StandardScalerModel:
    """The scaler for counted cases.

    MLlib's scaler takes no counts.  So the moments are summed here, exactly, and it
    is fitted on two rows that have the same mean and deviation.
    """
    index = {c: F.col(c).cast("decimal(10,0)") for c in spec.index_cols}
    sums = train.agg(F.sum("n_rows").alias("n"), *[F.sum(F.col("n_rows") * v).alias(f"sum_{c}") for c, v in index.items()],
                     *[F.sum(F.col("n_rows") * v * v).alias(f"squares_{c}") for c, v in index.items()]).first()
    n = sums["n"]
    if not n:
        raise ValueError("there are no complete cases to learn from")
    totals = [(int(sums[f"sum_{c}"]), int(sums[f"squares_{c}"])) for c in spec.index_cols]
    means = [total / n for total, _ in totals]
    apart = [math.sqrt((n * squares - total * total) / (n * max(n - 1, 1)) / 2) for total, squares in totals]
    rows = [(Vectors.dense([m + sign * d for m, d in zip(means, apart)]),) for sign in (-1, 1)]
    return StandardScaler(inputCol=FEATURES, outputCol=NETWORK_INPUT, withMean=True, withStd=True).fit(
        train.sparkSession.createDataFrame(rows, [FEATURES]))


def _network(spark: SparkSession, layers: Sequence[int], inputs: str, **params) -> MultilayerPerceptronClassificationModel:
    """An unfitted perceptron: MLlib returns its initial weights unchanged when asked for no solver iterations."""
    one_row = spark.createDataFrame([(0.0, Vectors.dense([0.0] * layers[0]))], [LABEL_INDEX, inputs])
    return MultilayerPerceptronClassifier(
        layers=list(layers), maxIter=0, labelCol=LABEL_INDEX, featuresCol=inputs, predictionCol="network_prediction",
        probabilityCol="network_probability", rawPredictionCol="rawPrediction", **params).fit(one_row)


def fit_model(records: DataFrame, spec: ModelSpec = AIRCRAFT_MODEL) -> TrainedModel:
    """Fit a category model on the complete cases of ``records``.

    Steps: drop incomplete rows; split them by key and count equal cases, the
    only pass over the records; fit vocabularies on all counted cases (refusing
    columns wider than ``spec.max_categories``) and encode them; fit the scaler and
    the perceptron on the training side.  The counted cases stay cached until ``release``.
    """
    spark, complete = records.sparkSession, complete_cases_for(records, spec)
    counted = _counted_cases(complete, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vocab = fit_vocabularies(counted, spec.model_columns, spec.max_categories, number="n_rows")
        labels, encoders = vocab[spec.label], _encoders(spec, vocab)
        encoded = PipelineModel(stages=encoders).transform(counted).select(
            LABEL_INDEX, *plain_indices(spec), FEATURES, "side", "n_rows").persist(StorageLevel.MEMORY_AND_DISK)
        train = encoded.where(F.col("side") == "train")
        test = encoded.where(F.col("side") == "test")
        scaler = _fit_scaler(train, spec)
    finally:
        counted.unpersist()
    scaled = [(F.col(c) - F.lit(float(mean))) / F.lit(float(std) or 1.0) for c, mean, std in zip(spec.index_cols, scaler.mean, scaler.std)]
    layers = [len(spec.features), *spec.hidden, max(spec.min_outputs, len(labels))]
    start = _network(spark, layers, NETWORK_INPUT, seed=spec.seed).weights
    cases = train.select(F.col("n_rows").cast("double"), LABEL_INDEX, *[value.alias(c) for c, value in zip(spec.index_cols, scaled)])
    weights, objective = fit_weights(cases, layers, start, spec.max_iter, spec.tol)
    perceptron = _network(spark, layers, NETWORK_INPUT, seed=spec.seed, initialWeights=weights)
    decoder = LabelDecoder(rawCol="rawPrediction", indexCol="prediction", labelCol=spec.prediction, labels=labels)
    model = PipelineModel(stages=[*encoders, scaler, perceptron, decoder])
    return TrainedModel(model=model, spec=spec, complete=encoded, train=train, test=test, objective=objective)


def network_stages(model: PipelineModel) -> PipelineModel:
    """The stages after feature assembly, which score an already encoded table."""
    stages = model.stages
    start = next(i for i, s in enumerate(stages) if isinstance(s, VectorAssembler)) + 1
    return PipelineModel(stages=stages[start:])


def assemble_features(df: DataFrame, index_cols: Sequence[str], output: str = FEATURES) -> DataFrame:
    """Pack the feature indices, in order, into one vector column."""
    return VectorAssembler(inputCols=list(index_cols), outputCol=output).transform(df)


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted model - vocabularies, scaler, network and decoder - overwriting ``path``."""
    model.write().overwrite().save(path)


def accuracy(scored: DataFrame, label: str, prediction: str) -> Column:
    """Share of rows whose prediction equals the label; NULL for no rows."""
    return F.avg(F.when(F.col(label) == F.col(prediction), 1.0).otherwise(0.0))


def training_metrics(trained: TrainedModel) -> DataFrame:
    """One row: n_complete, n_train, n_test, n_classes and holdout accuracy.

    Two passes over the cached counted cases; accuracy compares class indices
    on the test side only and is NULL without test rows.
    """
    rows_of = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col("n_rows"))), F.lit(0).cast("bigint"))
    n_classes = len(decoder_of(trained.model).getLabels())
    counts = trained.complete.agg(F.coalesce(F.sum("n_rows"), F.lit(0).cast("bigint")).alias("n_complete"), rows_of("train").alias("n_train"),
                                  rows_of("test").alias("n_test"), F.lit(n_classes).cast("int").alias("n_classes"))
    right = F.when(F.col(LABEL_INDEX) == F.col("prediction"), F.col("n_rows")).otherwise(0)
    scored = network_stages(trained.model).transform(trained.test)
    return counts.crossJoin(scored.agg((F.sum(right) / F.sum("n_rows")).alias("accuracy")))


def network_of(model: PipelineModel):
    """The fitted perceptron stage of a model."""
    return next(s for s in model.stages if isinstance(s, MultilayerPerceptronClassificationModel))


def decoder_of(model: PipelineModel) -> LabelDecoder:
    return next(s for s in model.stages if isinstance(s, LabelDecoder))


def feature_indexer_of(model: PipelineModel, spec: ModelSpec) -> StringIndexerModel:
    return next(s for s in model.stages if isinstance(s, StringIndexerModel)
                and list(s.getInputCols()) == list(spec.features))


def scoring_stages(model: PipelineModel, spec: ModelSpec) -> PipelineModel:
    """The stages after feature indexing: assembler, scaler, perceptron, decoder."""
    stages = model.stages
    start = stages.index(feature_indexer_of(model, spec)) + 1
    return PipelineModel(stages=stages[start:])


def index_features(model: PipelineModel, spec: ModelSpec, requests: DataFrame) -> DataFrame:
    """Append f0..f5; a NULL or unseen value gets its column's vocabulary size."""
    return feature_indexer_of(model, spec).transform(requests)


def plain_indices(spec: ModelSpec) -> list[Column]:
    """f0..f5 without the ML attribute metadata the indexer attaches.

    The metadata lists every vocabulary value per column; results that are
    written out or returned carry the plain numbers only.
    """
    return [F.col(c).alias(c, metadata={}) for c in spec.index_cols]


def scorable_condition(model: PipelineModel, spec: ModelSpec) -> Column:
    sizes = [len(v) for v in feature_indexer_of(model, spec).labelsArray]
    cond = None
    for col, size in zip(spec.index_cols, sizes):
        c = F.col(col) < F.lit(float(size))
        cond = c if cond is None else cond & c
    return cond


def score(model: PipelineModel, spec: ModelSpec, requests: DataFrame, keep_unseen: bool = False) -> DataFrame:
    """Predict the label of every scorable request (every request with ``keep_unseen``).

    A request is scorable when its six feature values are non-NULL and known
    to the vocabularies.  With ``keep_unseen`` a NULL or unknown value takes
    its column's reserved index instead and the request is scored anyway.
    """
    indexed = index_features(model, spec, requests)
    if not keep_unseen:
        indexed = indexed.where(scorable_condition(model, spec))
    return scoring_stages(model, spec).transform(indexed)


def fill_missing_labels(model: PipelineModel, spec: ModelSpec, records: DataFrame, output: str) -> DataFrame:
    """Records with ``output``: their recorded label or, where that is NULL, the predicted one.

    ``source`` says which it is: 'recorded', 'predicted', or 'missing' where the
    record has no label and can't be scored either.  The prediction stands
    beside it for every scorable record.  Copies of a record are returned once.
    """
    kept = carried(records, spec)
    encoded = index_features(model, spec, records).select(*kept, spec.label, *plain_indices(spec)).distinct()
    scored = scoring_stages(model, spec).transform(encoded)
    predicted = F.when(scorable_condition(model, spec), F.col(spec.prediction))
    source = (F.when(F.col(spec.label).isNotNull(), "recorded").when(predicted.isNotNull(), "predicted")
              .otherwise("missing"))
    return scored.select(*kept, F.coalesce(F.col(spec.label), predicted).alias(output), source.alias("source"),
                         predicted.alias(spec.prediction))


def quarantine(model: PipelineModel, spec: ModelSpec, requests: DataFrame, key: str) -> DataFrame:
    """Requests that cannot be scored: (key, first faulty feature column, 'null' or 'unseen').

    Requests without the key column are told by their feature values instead.
    """
    indexed = index_features(model, spec, requests)
    sizes = [len(v) for v in feature_indexer_of(model, spec).labelsArray]
    faults = [F.when(F.col(i) >= F.lit(float(s)), F.lit(n)) for n, (i, s) in enumerate(zip(spec.index_cols, sizes))]
    first = F.coalesce(*faults)
    names = F.array(*[F.lit(c) for c in spec.features])
    values = F.array(*[F.col(c) for c in spec.features])
    faulty = indexed.withColumn("fault", first).where(F.col("fault").isNotNull())
    told_by = [key] if key in requests.columns else list(spec.features)
    return faulty.select(
        *told_by, F.element_at(names, F.col("fault") + 1).alias("column_name"),
        F.when(F.element_at(values, F.col("fault") + 1).isNull(), F.lit("null")).otherwise(F.lit("unseen"))
        .alias("problem"))


def fixed_weights(layers: Sequence[int]) -> list[float]:
    """Weights given by formula: w[i] = ((i*i*70 + i) mod 101 - 50) / 10."""
    n = sum(a * b + b for a, b in zip(layers[:-1], layers[1:]))
    return [((i * i * 70 + i) % 101 - 50) / 10 for i in range(n)]


def fixed_network(records: DataFrame, spec: ModelSpec = AIRCRAFT_MODEL, hidden: Sequence[int] = (4, 4)) -> TrainedModel:
    """A perceptron with formula weights, to check the scoring path without training.

    The output layer has exactly one unit per class, and the inputs are the raw
    indices.  ``complete`` holds the encoded complete cases, not cached.  Without
    complete cases there are no classes, and the model has no network.
    """
    complete = complete_cases_for(records, spec)
    vocab = fit_vocabularies(complete, spec.model_columns, spec.max_categories)
    labels, encoders = vocab[spec.label], _encoders(spec, vocab)
    encoded = PipelineModel(stages=encoders).transform(complete).select(*carried(records, spec), LABEL_INDEX, FEATURES)
    if not labels:
        return TrainedModel(model=PipelineModel(stages=encoders), spec=spec, complete=encoded, train=encoded, test=encoded)
    layers = [len(spec.features), *hidden, len(labels)]
    perceptron = _network(records.sparkSession, layers, FEATURES, initialWeights=fixed_weights(layers))
    decoder = LabelDecoder(rawCol="rawPrediction", indexCol="prediction", labelCol=spec.prediction, labels=labels)
    model = PipelineModel(stages=[*encoders, perceptron, decoder])
    return TrainedModel(model=model, spec=spec, complete=encoded, train=encoded, test=encoded)
