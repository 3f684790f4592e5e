"""Model jobs: train and save a category model; load it and score new records.

``train_job`` mirrors a ``create`` run: read records, fit, measure holdout
accuracy and save the whole pipeline (vocabularies, scaler, network and
label decoder) to a caller-given path, overwriting.  ``predict_job`` mirrors
a ``use`` run: read requests, load the model, score every scorable request,
set the others aside with the offending column, and write one text line per
prediction.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortiekit import columns as C
from sortiekit.operators import classify
from sortiekit.operators.classify import ModelSpec
from sortiekit.operators.filters import filter_complete_cases
from sortiekit.runtime import new_folder
from sortiekit.sources.csv import write_prediction_text
from sortiekit.workspace import Workspace

METRICS_SCHEMA = "n_complete bigint, n_train bigint, n_test bigint, n_classes int, accuracy double"


def train_and_save(records: DataFrame, model_path: str, spec: ModelSpec = classify.AIRCRAFT_MODEL):
    """Fit, save and measure.

    Returns (metrics row, training loss per solver iteration, fitted model).
    """
    trained = classify.fit_model(records, spec)
    try:
        classify.save_model(trained.model, model_path)
        row = classify.training_metrics(trained).first()
    finally:
        trained.release()
    return row, list(trained.objective), trained.model


def train_job(records: DataFrame, model_path: str, spec: ModelSpec = classify.AIRCRAFT_MODEL) -> DataFrame:
    """Fit ``spec`` on ``records``, save it to ``model_path`` and return its metrics row."""
    row, _, _ = train_and_save(records, model_path, spec)
    return records.sparkSession.createDataFrame([tuple(row)], METRICS_SCHEMA)


def refresh_job(records: DataFrame, model_path: str, fit_before, test_from, spec: ModelSpec = classify.AIRCRAFT_MODEL) -> DataFrame:
    """Refit the model in use on newer records and replace it if the new one is better.

    The new model learns from all complete cases loaded before ``fit_before``.  Both
    are then tested on the complete cases loaded from ``test_from`` on whose record
    was never delivered before; a value that a model doesn't know makes it wrong.
    ``model_path`` is overwritten only if the new model is right more often.  Returns
    ``n_new``, ``n_test``, ``old_accuracy``, ``new_accuracy`` (null without test
    rows) and ``replaced``.
    """
    loaded = F.col(C.LOADED_AT)
    newer = records.where(loaded < fit_before)
    complete = filter_complete_cases(records, spec.model_columns)
    known = records.where(loaded < test_from).select(spec.key).distinct()
    unseen = complete.where(loaded >= test_from).join(known, spec.key, "left_anti")
    test = Workspace(records.sparkSession, "test-cases").save(classify.equal_cases(unseen, spec))
    number = lambda cases: cases.agg(F.coalesce(F.sum("n_equal"), F.lit(0))).first()[0]

    def right(model: PipelineModel) -> int:
        return number(classify.score(model, spec, test).where(F.col(spec.label) == F.col(spec.prediction)))

    n_test, n_new = number(test), filter_complete_cases(newer, spec.model_columns).count()
    old_right, new_right = right(load_model(model_path)), 0
    if n_new:
        trained = classify.fit_model(newer, spec.with_params(train_percent=100))
        try:
            new_right = right(trained.model)
            if new_right > old_right:
                classify.save_model(trained.model, model_path)
        finally:
            trained.release()
    share = lambda count: count / n_test if n_test else None
    return records.sparkSession.createDataFrame(
        [(n_new, n_test, share(old_right), share(new_right), new_right > old_right)],
        "n_new bigint, n_test bigint, old_accuracy double, new_accuracy double, replaced boolean")


def load_model(model_path: str) -> PipelineModel:
    """Load a saved category model."""
    return PipelineModel.load(model_path)


def predictions(model: PipelineModel, spec: ModelSpec, requests: DataFrame, key: str = "request_id",
                keep_unseen: bool = False) -> DataFrame:
    """(key, f0..f5, predicted label) for every scorable request; no key where the requests have none."""
    scored = classify.score(model, spec, requests, keep_unseen=keep_unseen)
    return scored.select(*[c for c in [key] if c in requests.columns], *classify.plain_indices(spec), spec.prediction)


def predict_job(spark: SparkSession, requests: DataFrame, output_path: str, model_path: str,
                spec: ModelSpec = classify.AIRCRAFT_MODEL, quarantine_path: str | None = None,
                key: str = "request_id", single_file: bool = False) -> DataFrame:
    """Score ``requests`` with the model saved at ``model_path``.

    Writes ``label<TAB>[f0,...,f5]`` lines to ``output_path`` and, when
    ``quarantine_path`` is given, the unscorable requests with their faulty
    column as Parquet.  ``single_file`` gathers the lines in one file.  The
    requests are scored once, into the shared folder; returns these predictions.
    """
    model = load_model(model_path)
    scored = predictions(model, spec, requests, key)
    folder = new_folder(spark, "scored")
    scored.write.parquet(folder)
    scored = spark.read.schema(scored.schema).parquet(folder)
    write_prediction_text(scored, output_path, spec.prediction, list(spec.index_cols), single_file=single_file)
    if quarantine_path is not None:
        classify.quarantine(model, spec, requests, key).write.mode("errorifexists").parquet(quarantine_path)
    return scored
