import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from support import data_folder
from sortiekit import columns as C
from sortiekit.operators import classify
from sortiekit.operators.decoder import LabelDecoder
from sortiekit.plans import model_queries as M


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


def test_training_reaches_accuracy_and_split_shares(spark, folder):
    row = M.train_aircraft_model(spark, folder).first()
    assert row["n_train"] + row["n_test"] == row["n_complete"]
    assert abs(row["n_train"] / row["n_complete"] - 0.7) <= 0.02
    assert row["n_classes"] == M.label_class_distribution(spark, folder).count()
    assert row["accuracy"] >= 0.60


def test_predictions_are_labels_and_functions_of_features(spark, folder):
    preds = M.predict_aircraft(spark, folder)
    labels = {r[0] for r in M.label_class_distribution(spark, folder).select(C.AIRCRAFT).collect()}
    got = preds.select("PREDICTED_AIRCRAFT").distinct().collect()
    assert {r[0] for r in got} <= labels
    per_features = preds.groupBy("f0", "f1", "f2", "f3", "f4", "f5").agg(F.countDistinct("PREDICTED_AIRCRAFT").alias("n"))
    assert per_features.where("n > 1").count() == 0
    requests = spark.read.parquet(f"{folder}/scoring_requests.parquet")
    quarantined = M.scoring_quarantine(spark, folder)
    assert preds.count() + quarantined.count() == requests.count()
    assert preds.join(quarantined, "request_id").count() == 0
    known = requests.join(preds, "request_id").where(F.col(C.AIRCRAFT).isNotNull())
    right = known.where(F.col(C.AIRCRAFT) == F.col("PREDICTED_AIRCRAFT")).count()
    assert right / known.count() >= 0.60


def test_keep_unseen_agrees_on_scorable_requests(spark, folder):
    kept = M.predict_aircraft_keep_unseen(spark, folder)
    scored = M.predict_aircraft(spark, folder)
    requests = spark.read.parquet(f"{folder}/scoring_requests.parquet")
    assert kept.count() == requests.count()
    joined = kept.alias("k").join(scored.alias("s"), "request_id")
    assert joined.where(F.col("k.PREDICTED_AIRCRAFT") != F.col("s.PREDICTED_AIRCRAFT")).count() == 0


def test_saved_model_scores_like_the_fitted_one(spark, folder):
    row = M.aircraft_model_round_trip(spark, folder).first()
    assert row["n_different"] == 0 and row["n_scored"] > 0
    assert row["n_classes"] == M.label_class_distribution(spark, folder).count()


def test_holdout_reports_are_consistent(spark, folder):
    holdout = M.aircraft_holdout_predictions(spark, folder)
    complete = M.encoded_labels(spark, folder).count()
    assert 0.27 <= holdout.count() / complete <= 0.33
    matrix = M.aircraft_confusion_matrix(spark, folder)
    metrics = M.aircraft_per_class_metrics(spark, folder)
    n_test = matrix.agg(F.sum("n_rows")).first()[0]
    assert metrics.agg(F.sum("support")).first()[0] == n_test
    acc = metrics.agg(F.sum(F.coalesce(F.col("recall"), F.lit(0.0)) * F.col("support"))).first()[0] / n_test
    diag = matrix.where(F.col(C.AIRCRAFT) == F.col("PREDICTED_AIRCRAFT")).agg(F.sum("n_rows")).first()[0]
    assert abs(acc - diag / n_test) < 1e-9 and acc >= 0.60


def test_target_type_model(spark, folder):
    row = M.train_target_type_model(spark, folder).first()
    assert row["accuracy"] >= 0.45
    preds = M.target_type_holdout_predictions(spark, folder)
    assert preds.where(F.col(C.TARGET_TYPE) == F.col("PREDICTED_TARGET")).count() / preds.count() >= 0.45


def test_training_trace_decreases(spark, folder):
    trace = [r["objective"] for r in M.aircraft_training_trace(spark, folder).orderBy("iteration").collect()]
    assert 1 < len(trace) <= 101 and trace[-1] < trace[0]


def test_decoder_only_picks_real_classes(spark):
    # Made-up raw outputs: the largest unit lies beyond the three classes.
    df = spark.createDataFrame([(Vectors.dense([0.1, 0.7, 0.7, 9.0, 5.0]),), (Vectors.dense([2.0, 1.0, 0.0, 0.0, 0.0]),)],
                               ["rawPrediction"])
    out = LabelDecoder(labels=["a", "b", "c"], labelCol="label").transform(df).collect()
    assert [(r["prediction"], r["label"]) for r in out] == [(1.0, "b"), (0.0, "a")]


def test_fixed_weights_formula():
    w = classify.fixed_weights([6, 4, 4, 3])
    assert len(w) == 6 * 4 + 4 + 4 * 4 + 4 + 4 * 3 + 3
    assert w[:3] == [-5.0, 2.1, 3.0]


def test_accuracy_of_no_rows_is_null(spark):
    empty = spark.createDataFrame([], "label string, predicted string")
    assert empty.agg(classify.accuracy(empty, "label", "predicted")).first()[0] is None


def test_predicted_target_types_match_often_enough(spark, folder):
    preds = M.predict_target_type(spark, folder)
    requests = spark.read.parquet(f"{folder}/scoring_requests.parquet").select("request_id", C.TARGET_TYPE)
    known = preds.join(requests, "request_id").where(F.col(C.TARGET_TYPE).isNotNull())
    assert known.where(F.col(C.TARGET_TYPE) == F.col("PREDICTED_TARGET")).count() / known.count() >= 0.45


def test_assembled_features_keep_order(spark):
    df = spark.createDataFrame([(1.0, 0.0, 2.0)], "f0 double, f1 double, f2 double")
    row = classify.assemble_features(df, ["f2", "f0", "f1"]).first()
    assert list(row["features"].toArray()) == [2.0, 1.0, 0.0]


def test_target_type_per_class_metrics_laws(spark, folder):
    metrics = M.target_type_per_class_metrics(spark, folder)
    matrix = M.target_type_confusion_matrix(spark, folder)
    n_test = matrix.agg(F.sum("n_rows")).first()[0]
    assert metrics.agg(F.sum("support")).first()[0] == n_test
    assert metrics.agg(F.sum("n_predicted")).first()[0] == n_test


def test_scoring_accuracy_on_labelled_requests(spark, folder):
    row = M.scoring_accuracy_on_labelled_requests(spark, folder).first()
    assert row["n_labelled"] > 0 and row["accuracy"] == row["n_correct"] / row["n_labelled"]
    assert row["accuracy"] >= 0.60 and row["accuracy"] > row["baseline"]


def test_confidence_matches_how_often_the_model_is_right(spark):
    from sortiekit.plans import model_queries as M

    folder = data_folder("sf0.01")
    known = spark.read.parquet(f"{folder}/scoring_requests.parquet").select("request_id", "VALID_AIRCRAFT_ROOT")
    found = M.predict_aircraft_with_confidence(spark, folder).join(known, "request_id").toPandas()
    assert found.confidence.between(0, 1).all() and (found.PREDICTED_AIRCRAFT.notna() == (found.confidence >= 0.8)).all()
    labelled = found.dropna(subset=["VALID_AIRCRAFT_ROOT"])
    right = labelled.best_guess == labelled.VALID_AIRCRAFT_ROOT
    for _, own in labelled.groupby((labelled.confidence * 10).clip(upper=9).astype(int)):
        assert len(own) < 300 or abs(own.confidence.mean() - right[own.index].mean()) <= 0.1
    sure = labelled.PREDICTED_AIRCRAFT.notna()
    assert right[sure].mean() >= 0.8 and sure.mean() >= 0.1


def test_only_a_better_model_replaces_the_one_in_use(spark, scratch_dir):
    from pyspark.sql import functions as F

    from sortiekit.operators import classify
    from sortiekit.plans import models

    records = spark.read.parquet(f"{data_folder('sf0.001')}/sorties.parquet").cache()
    spec = classify.AIRCRAFT_MODEL.with_params(max_iter=30)
    midnight = lambda day: F.lit(f"{day} 00:00:00").cast("timestamp")
    path = f"{scratch_dir}/in-use"
    # made up: a model that has learned every aircraft wrong, so any honest one is better
    wrong = records.where("loaded_at < '2026-11-01'").withColumn("VALID_AIRCRAFT_ROOT", F.lit("NONE"))
    models.train_job(wrong, path, spec)
    first = models.refresh_job(records, path, midnight("2026-11-15"), midnight("2026-11-15"), spec).first()
    second = models.refresh_job(records, path, midnight("2026-11-15"), midnight("2026-11-15"), spec).first()
    assert first.replaced and first.old_accuracy == 0 < first.new_accuracy
    assert not second.replaced and second.old_accuracy == second.new_accuracy == first.new_accuracy
    none = models.refresh_job(records, path, midnight("2020-01-01"), midnight("2030-01-01"), spec).first()
    assert tuple(none) == (0, 0, None, None, False)
    records.unpersist()  # later tests read the same table and look at its plan
