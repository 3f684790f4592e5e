"""Named queries of the category models, over a folder of tables.

The aircraft and target-type models are fitted on the folder's ``sorties``
and saved under the session's shared folder.  Within one session a model is
fitted once per folder and specification; every report that needs "the
saved model" loads it from where it was saved, exactly as a separate
scoring job would.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortiekit import columns as C
from sortiekit.operators import classify, features
from sortiekit.operators.classify import AIRCRAFT_MODEL, TARGET_TYPE_MODEL, ModelSpec
from sortiekit.operators.confidence import fit_confidence, predict_with_confidence
from sortiekit.operators.filters import filter_complete_cases
from sortiekit.operators.importance import feature_importance
from sortiekit.operators.profiling import stacked_values
from sortiekit.plans import models
from sortiekit.plans.sql_text import AIRCRAFT_FEATURES, COMPLETE, MODEL_COLUMNS
from sortiekit.runtime import new_folder
from sortiekit.sources.csv_lines import parse_csv_lines
from sortiekit.sources.tables import read_table, table_path
from sortiekit.workspace import Workspace

# Reference SQL.  Complete cases and the vocabulary of the seven model
# columns: index 0 for the commonest value, ties by code point.
_COMPLETE_CTE = f"c AS (SELECT * FROM sorties WHERE {COMPLETE})"
_STACKED = " UNION ALL ".join(f"SELECT '{col}' AS column_name, {col} AS value FROM c" for col in MODEL_COLUMNS)
_VOCABULARY_CTE = f"""{_COMPLETE_CTE},
v AS (SELECT column_name, value,
             CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS INT) AS idx,
             count(*) AS n_rows
      FROM ({_STACKED}) GROUP BY column_name, value)"""

CATEGORY_VOCABULARY_SQL = f"WITH {_VOCABULARY_CTE} SELECT column_name, value, idx, n_rows FROM v"

FEATURE_CARDINALITY_CHECK_SQL = f"""
WITH {_COMPLETE_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{col}' AS column_name, count(DISTINCT {col}) AS n_distinct, count(DISTINCT {col}) > 10000 AS over_limit "
    f"FROM c" for col in MODEL_COLUMNS)

_FEATURE_JOINS = " ".join(
    f"JOIN v v{i} ON v{i}.column_name = '{col}' AND v{i}.value = c.{col}" for i, col in enumerate(AIRCRAFT_FEATURES))

ENCODED_FEATURES_SQL = f"""
WITH {_VOCABULARY_CTE}
SELECT DISTINCT c.record_id, c.loaded_at, {", ".join(f"CAST(v{i}.idx AS DOUBLE) AS f{i}" for i in range(6))},
       [{", ".join(f"CAST(v{i}.idx AS DOUBLE)" for i in range(6))}] AS features
FROM c {_FEATURE_JOINS}
"""

ENCODED_LABELS_SQL = f"""
WITH {_VOCABULARY_CTE}
SELECT DISTINCT c.record_id, c.loaded_at, c.VALID_AIRCRAFT_ROOT, CAST(v.idx AS DOUBLE) AS label, v.value AS decoded
FROM c JOIN v ON v.column_name = 'VALID_AIRCRAFT_ROOT' AND v.value = c.VALID_AIRCRAFT_ROOT
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT DISTINCT record_id,
       CASE WHEN ('0x' || substr(md5('1234:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70
            THEN 'train' ELSE 'test' END AS side
FROM sorties WHERE {COMPLETE}
"""

LABEL_CLASS_DISTRIBUTION_SQL = f"""
WITH {_COMPLETE_CTE}
SELECT VALID_AIRCRAFT_ROOT, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, VALID_AIRCRAFT_ROOT) - 1 AS INT) AS label
FROM c GROUP BY VALID_AIRCRAFT_ROOT
"""

MAJORITY_CLASS_BASELINE_SQL = f"""
WITH {_COMPLETE_CTE},
a AS (SELECT VALID_AIRCRAFT_ROOT AS value, count(*) AS n FROM c GROUP BY 1 ORDER BY n DESC, value LIMIT 1),
t AS (SELECT TGTTYPE AS value, count(*) AS n FROM c GROUP BY 1 ORDER BY n DESC, value LIMIT 1),
total AS (SELECT count(*) AS n_complete FROM c)
SELECT 'aircraft' AS model, n_complete, a.value AS majority_label, a.n / n_complete AS share
FROM total LEFT JOIN a ON true
UNION ALL
SELECT 'target_type', n_complete, t.value, t.n / n_complete FROM total LEFT JOIN t ON true
"""

_KNOWN = {col: f"(SELECT DISTINCT {col} FROM c)" for col in AIRCRAFT_FEATURES}
_FAULT_COLUMN = "CASE " + " ".join(
    f"WHEN {col} IS NULL OR {col} NOT IN {_KNOWN[col]} THEN '{col}'" for col in AIRCRAFT_FEATURES) + " END"
_FAULT_PROBLEM = "CASE " + " ".join(
    f"WHEN {col} IS NULL THEN 'null' WHEN {col} NOT IN {_KNOWN[col]} THEN 'unseen'" for col in AIRCRAFT_FEATURES) + " END"

SCORING_QUARANTINE_SQL = f"""
WITH {_COMPLETE_CTE}
SELECT * FROM (SELECT request_id, {_FAULT_COLUMN} AS column_name, {_FAULT_PROBLEM} AS problem FROM scoring_requests)
WHERE column_name IS NOT NULL
"""

UNSEEN_SCORING_VALUES_SQL = f"""
WITH {_COMPLETE_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{col}' AS column_name, {col} AS value, count(*) AS n_requests FROM scoring_requests "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN {_KNOWN[col]} GROUP BY {col}" for col in AIRCRAFT_FEATURES)


def _fixed_weight(i: str) -> str:
    """The formula weight w[i] = ((i*i*70 + i) mod 101 - 50) / 10 as SQL."""
    return f"(((({i}) * ({i}) * 70 + ({i})) % 101 - 50) / 10.0)"


def _fixed_layer(inputs: list[str], width: int, offset: int, names: str) -> str:
    cols = []
    for q in range(width):
        terms = " + ".join(f"{x} * {_fixed_weight(str(offset + p * width + q))}" for p, x in enumerate(inputs))
        bias = _fixed_weight(str(offset + len(inputs) * width + q))
        cols.append(f"1 / (1 + exp(-({terms} + {bias}))) AS {names}{q}")
    return ", ".join(cols)


# Forward pass of the formula-weight network 6-4-4-K in SQL: two sigmoid
# layers, then K linear outputs; the largest output wins, ties to the
# smaller index.
SCORE_FIXED_NETWORK_SQL = f"""
WITH {_VOCABULARY_CTE},
e AS (SELECT DISTINCT c.record_id, c.loaded_at, {", ".join(f"CAST(v{i}.idx AS DOUBLE) AS f{i}" for i in range(6))}
      FROM c {_FEATURE_JOINS}),
k AS (SELECT count(*) AS n FROM v WHERE column_name = 'VALID_AIRCRAFT_ROOT'),
h1 AS (SELECT record_id, loaded_at, {_fixed_layer([f"f{i}" for i in range(6)], 4, 0, "a")} FROM e),
h2 AS (SELECT record_id, loaded_at, {_fixed_layer([f"a{i}" for i in range(4)], 4, 28, "b")} FROM h1),
o AS (SELECT record_id, loaded_at, q,
             {" + ".join(f"b{p} * {_fixed_weight(f'48 + {p} * n + q')}" for p in range(4))}
             + {_fixed_weight('48 + 4 * n + q')} AS logit
      FROM h2 CROSS JOIN k CROSS JOIN (SELECT unnest(range(0, (SELECT n FROM k))) AS q)),
best AS (SELECT record_id, loaded_at, q FROM o
         QUALIFY row_number() OVER (PARTITION BY record_id, loaded_at ORDER BY logit DESC, q) = 1)
SELECT best.record_id, best.loaded_at, CAST(best.q AS DOUBLE) AS prediction, v.value AS PREDICTED_AIRCRAFT
FROM best JOIN v ON v.column_name = 'VALID_AIRCRAFT_ROOT' AND v.idx = best.q
"""

FIXED_NETWORK_ACCURACY_SQL = f"""
WITH {_COMPLETE_CTE}, s AS ({SCORE_FIXED_NETWORK_SQL})
SELECT count(*) AS n_rows, count(*) FILTER (WHERE s.PREDICTED_AIRCRAFT = c.VALID_AIRCRAFT_ROOT) AS n_correct,
       CASE WHEN count(*) > 0 THEN
            count(*) FILTER (WHERE s.PREDICTED_AIRCRAFT = c.VALID_AIRCRAFT_ROOT) / count(*) END AS accuracy
FROM c LEFT JOIN s ON s.record_id = c.record_id AND s.loaded_at = c.loaded_at
"""

# (session, folder, spec) -> (saved model path, training loss per iteration, fitted model)
_saved: dict[tuple, tuple] = {}
_lock = threading.Lock()

# Stages of a pipeline that has no network: label indexer, feature indexer, assembler.
FEATURE_STAGES = 3


def _saved_key(spark: SparkSession, folder: str, spec: ModelSpec) -> tuple:
    """Names a model by session, records and settings; changed files of the records make it another one."""
    files = spark.read.format("binaryFile").load(table_path(folder, "sorties")).select("path", "length", "modificationTime")
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return (spark.sparkContext.applicationId, folder, tuple(state), spec)


def _fit_and_register(spark: SparkSession, folder: str, spec: ModelSpec):
    path = new_folder(spark, f"model-{spec.label.lower()}")
    row, history, model = models.train_and_save(read_table(spark, folder, "sorties"), path, spec)
    _saved[_saved_key(spark, folder, spec)] = (path, history, model)
    return row


def _saved_entry(spark: SparkSession, folder: str, spec: ModelSpec) -> tuple:
    key = _saved_key(spark, folder, spec)
    with _lock:
        if key not in _saved:
            _fit_and_register(spark, folder, spec)
        return _saved[key]


def saved_model_path(spark: SparkSession, folder: str, spec: ModelSpec) -> str:
    """Path of ``spec`` fitted on ``folder``'s sorties, fitting and saving it on first use."""
    return _saved_entry(spark, folder, spec)[0]


def _train(spark: SparkSession, folder: str, spec: ModelSpec) -> DataFrame:
    with _lock:
        row = _fit_and_register(spark, folder, spec)
    return spark.createDataFrame([tuple(row)], models.METRICS_SCHEMA)


def train_aircraft_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the aircraft model, save it and report holdout accuracy."""
    return _train(spark, folder, AIRCRAFT_MODEL)


def train_target_type_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the target-type model, save it and report holdout accuracy."""
    return _train(spark, folder, TARGET_TYPE_MODEL)


def _predict(spark: SparkSession, folder: str, spec: ModelSpec) -> DataFrame:
    model_path = saved_model_path(spark, folder, spec)
    requests = read_table(spark, folder, "scoring_requests")
    return models.predict_job(spark, requests, new_folder(spark, "predictions"), model_path, spec,
                              quarantine_path=new_folder(spark, "quarantine"))


def predict_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted aircraft of every scorable scoring request."""
    return _predict(spark, folder, AIRCRAFT_MODEL)


def csv_train_aircraft_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and measure the aircraft model on delivered CSV files, from its seven columns alone."""
    records = parse_csv_lines(read_table(spark, folder, "sortie_csv_lines"), AIRCRAFT_MODEL.model_columns)
    return models.train_job(records.select(*AIRCRAFT_MODEL.model_columns), new_folder(spark, "model-from-csv"))


def csv_predict_aircraft(spark: SparkSession, folder: str, single_file: bool = False) -> DataFrame:
    """Predicted aircraft of every scorable record of delivered CSV files, also written as text, in one file if asked."""
    lines = read_table(spark, folder, "sortie_csv_lines")
    # saved, because each condition and output of the scoring would parse the lines again
    records = Workspace(spark, "csv-records").save(parse_csv_lines(lines, AIRCRAFT_MODEL.features).select(*AIRCRAFT_MODEL.features))
    return models.predict_job(spark, records, new_folder(spark, "predictions"),
                              saved_model_path(spark, folder, AIRCRAFT_MODEL),
                              quarantine_path=new_folder(spark, "quarantine"), single_file=single_file)


def predict_target_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted target type of every scorable scoring request."""
    return _predict(spark, folder, TARGET_TYPE_MODEL)


def predict_aircraft_keep_unseen(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted aircraft of every request, unseen values taking a reserved index."""
    model = models.load_model(saved_model_path(spark, folder, AIRCRAFT_MODEL))
    return models.predictions(model, AIRCRAFT_MODEL, read_table(spark, folder, "scoring_requests"),
                              keep_unseen=True)


def predict_aircraft_with_confidence(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Best guess of every scorable request and how likely it is right; the prediction stays open below ``threshold``."""
    model = models.load_model(saved_model_path(spark, folder, AIRCRAFT_MODEL))
    trusted = fit_confidence(model, AIRCRAFT_MODEL, _test_side(spark, folder, AIRCRAFT_MODEL))
    requests = read_table(spark, folder, "scoring_requests").select("request_id", *AIRCRAFT_MODEL.features)
    return predict_with_confidence(model, trusted, AIRCRAFT_MODEL, requests, threshold).select(
        "request_id", "best_guess", "confidence", AIRCRAFT_MODEL.prediction)


def refresh_aircraft_model(spark: SparkSession, folder: str, before: str = "2026-11-01", now: str = "2026-11-15") -> DataFrame:
    """Replace the aircraft model fitted on records up to ``before`` if one fitted up to ``now`` does better on later ones.

    Both are midnights in UTC.
    """
    midnight = lambda day: F.timestamp_seconds(F.unix_date(F.lit(day).cast("date")).cast("long") * 86_400)
    records = read_table(spark, folder, "sorties")
    older = records.where(F.col(C.LOADED_AT) < midnight(before))
    n_old = filter_complete_cases(older, AIRCRAFT_MODEL.model_columns).count()
    in_use = new_folder(spark, "model-in-use")
    trained = classify.fit_model(older, AIRCRAFT_MODEL.with_params(train_percent=100))
    classify.save_model(trained.model, in_use)
    trained.release()
    outcome = models.refresh_job(records, in_use, midnight(now), midnight(now), AIRCRAFT_MODEL)
    return outcome.select(F.lit(n_old).cast("bigint").alias("n_old"), "*")


def fill_missing_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Mission records with their aircraft: the recorded one or, where there is none, the predicted one."""
    model = models.load_model(saved_model_path(spark, folder, AIRCRAFT_MODEL))
    return classify.fill_missing_labels(model, AIRCRAFT_MODEL, read_table(spark, folder, "sorties"), "aircraft")


def scoring_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring requests the aircraft model cannot score, with the faulty column."""
    model = models.load_model(saved_model_path(spark, folder, AIRCRAFT_MODEL))
    return classify.quarantine(model, AIRCRAFT_MODEL, read_table(spark, folder, "scoring_requests"), "request_id")


def aircraft_model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Save, reload and compare: both models must score every request alike.

    The fitted aircraft model still in memory is saved to a new path and
    loaded back by a fresh reader; both score every scoring request.
    """
    fitted = _saved_entry(spark, folder, AIRCRAFT_MODEL)[2]
    path = new_folder(spark, "model-round-trip")
    classify.save_model(fitted, path)
    loaded = models.load_model(path)
    requests = read_table(spark, folder, "scoring_requests")
    spec = AIRCRAFT_MODEL
    compared = [*spec.index_cols, spec.prediction]
    before = models.predictions(fitted, spec, requests)
    after = models.predictions(loaded, spec, requests).select(
        "request_id", *[F.col(c).alias(f"loaded_{c}") for c in compared])
    both = before.join(after, "request_id", "full_outer")
    differs = None
    for c in compared:
        d = ~F.col(c).eqNullSafe(F.col(f"loaded_{c}"))
        differs = d if differs is None else differs | d
    row = both.agg(F.count(F.col(spec.prediction)).alias("n_scored"),
                   F.count(F.when(differs, 1)).alias("n_different")).first()
    n_classes = len(classify.decoder_of(loaded).getLabels())
    return spark.createDataFrame([(row["n_scored"], row["n_different"], n_classes)],
                                 "n_scored bigint, n_different bigint, n_classes int")


def _test_side(spark: SparkSession, folder: str, spec: ModelSpec, once: bool = False) -> DataFrame:
    """The test side of ``spec``'s split; with ``once``, copies of a record come once."""
    complete = classify.complete_cases_for(read_table(spark, folder, "sorties"), spec)
    complete = complete.distinct() if once else complete
    return complete.where(features.holdout_side(spec.key, spec.split_seed, spec.train_percent) == "test")


def _holdout(spark: SparkSession, folder: str, spec: ModelSpec) -> DataFrame:
    """The test side, each record once, scored."""
    return models.load_model(saved_model_path(spark, folder, spec)).transform(_test_side(spark, folder, spec, once=True))


def aircraft_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy that the aircraft model loses when one feature's values are shuffled."""
    model = models.load_model(saved_model_path(spark, folder, AIRCRAFT_MODEL))
    return feature_importance(model, AIRCRAFT_MODEL, _test_side(spark, folder, AIRCRAFT_MODEL))


def aircraft_holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out complete records with recorded and predicted aircraft."""
    return _holdout(spark, folder, AIRCRAFT_MODEL).select(C.RECORD_ID, C.LOADED_AT, C.AIRCRAFT, "PREDICTED_AIRCRAFT")


def target_type_holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out complete records with recorded and predicted target type."""
    return _holdout(spark, folder, TARGET_TYPE_MODEL).select(C.RECORD_ID, C.LOADED_AT, C.TARGET_TYPE, "PREDICTED_TARGET")


def _confusion(spark: SparkSession, folder: str, spec: ModelSpec) -> DataFrame:
    """Held-out rows by recorded and predicted label; equal ones are counted first and scored once."""
    counted = classify.equal_cases(_test_side(spark, folder, spec), spec)
    scored = models.load_model(saved_model_path(spark, folder, spec)).transform(counted)
    return scored.groupBy(spec.label, spec.prediction).agg(F.sum("n_equal").alias("n_rows"))


def aircraft_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows by recorded and predicted aircraft."""
    return _confusion(spark, folder, AIRCRAFT_MODEL)


def target_type_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows by recorded and predicted target type."""
    return _confusion(spark, folder, TARGET_TYPE_MODEL)


def per_class_metrics(pairs: DataFrame, labels: list[str], label: str, predicted: str) -> DataFrame:
    """Support, predictions, precision, recall and F1 per class from confusion counts.

    ``pairs`` holds (label, predicted, n_rows); every class in ``labels``
    gets a row, NULL where a ratio has no denominator.
    """
    spark = pairs.sparkSession
    classes = spark.createDataFrame([(v,) for v in labels], f"`{label}` string")
    support = pairs.groupBy(label).agg(
        F.sum("n_rows").alias("support"),
        F.sum(F.when(F.col(label) == F.col(predicted), F.col("n_rows")).otherwise(0)).alias("correct"))
    made = pairs.groupBy(F.col(predicted).alias(label)).agg(F.sum("n_rows").alias("n_predicted"))
    out = classes.join(support, label, "left").join(made, label, "left")
    zero = F.lit(0).cast("bigint")
    sup, pred, cor = (F.coalesce(F.col(c), zero) for c in ("support", "n_predicted", "correct"))
    precision = F.when(pred > 0, cor / pred)
    recall = F.when(sup > 0, cor / sup)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall))
    return out.select(label, sup.alias("support"), pred.alias("n_predicted"), precision.alias("precision"),
                      recall.alias("recall"), f1.alias("f1"))


def aircraft_per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 per aircraft class on held-out rows."""
    labels = classify.decoder_of(models.load_model(saved_model_path(spark, folder, AIRCRAFT_MODEL))).getLabels()
    return per_class_metrics(aircraft_confusion_matrix(spark, folder), labels, C.AIRCRAFT, "PREDICTED_AIRCRAFT")


def target_type_per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 per target type on held-out rows."""
    labels = classify.decoder_of(models.load_model(saved_model_path(spark, folder, TARGET_TYPE_MODEL))).getLabels()
    return per_class_metrics(target_type_confusion_matrix(spark, folder), labels, C.TARGET_TYPE, "PREDICTED_TARGET")


def scoring_accuracy_on_labelled_requests(spark: SparkSession, folder: str) -> DataFrame:
    """How often the saved aircraft model is right on requests with a known aircraft."""
    model = models.load_model(saved_model_path(spark, folder, AIRCRAFT_MODEL))
    scored = classify.score(model, AIRCRAFT_MODEL, read_table(spark, folder, "scoring_requests"))
    majority = classify.decoder_of(model).getLabels()[0]
    labelled = scored.where(F.col(C.AIRCRAFT).isNotNull())
    return labelled.agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count(F.when(F.col(C.AIRCRAFT) == F.col("PREDICTED_AIRCRAFT"), 1)).alias("n_correct"),
        classify.accuracy(labelled, C.AIRCRAFT, "PREDICTED_AIRCRAFT").alias("accuracy"),
        F.avg(F.when(F.col(C.AIRCRAFT) == F.lit(majority), 1.0).otherwise(0.0)).alias("baseline"))


def aircraft_training_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Training loss of the aircraft perceptron after each solver iteration.

    The loss history of the fit that produced the saved aircraft model.
    """
    history = _saved_entry(spark, folder, AIRCRAFT_MODEL)[1]
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, objective double")


def unseen_scoring_values(spark: SparkSession, folder: str) -> DataFrame:
    """Request feature values the aircraft model never saw, with their request counts.

    Both sides are folded to distinct (column, value) pairs before the
    anti-join, so only distinct values meet.
    """
    spec = AIRCRAFT_MODEL
    complete = filter_complete_cases(read_table(spark, folder, "sorties"), spec.model_columns)
    known = stacked_values(complete, spec.features).distinct()
    asked = (stacked_values(read_table(spark, folder, "scoring_requests"), spec.features)
             .where(F.col("value").isNotNull()).groupBy("column_name", "value")
             .agg(F.count(F.lit(1)).alias("n_requests")))
    return asked.join(known, ["column_name", "value"], "left_anti")


def score_fixed_network(spark: SparkSession, folder: str) -> DataFrame:
    """Complete records scored by a perceptron with formula weights."""
    fixed = classify.fixed_network(read_table(spark, folder, "sorties"), AIRCRAFT_MODEL)
    cases = fixed.complete.select(C.RECORD_ID, C.LOADED_AT, classify.FEATURES)
    if len(fixed.model.stages) == FEATURE_STAGES:  # no complete case, so nothing to predict
        return cases.select(C.RECORD_ID, C.LOADED_AT, F.lit(0.0).alias("prediction"), F.lit("").alias("PREDICTED_AIRCRAFT"))
    return classify.network_stages(fixed.model).transform(cases).select(
        C.RECORD_ID, C.LOADED_AT, "prediction", "PREDICTED_AIRCRAFT").distinct()


def fixed_network_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of complete rows whose fixed-network prediction is their aircraft."""
    fixed = classify.fixed_network(read_table(spark, folder, "sorties"), AIRCRAFT_MODEL)
    scored = fixed.complete.withColumn("prediction", F.lit(None).cast("double"))
    if len(fixed.model.stages) > FEATURE_STAGES:
        scored = classify.network_stages(fixed.model).transform(fixed.complete)
    right = F.count(F.when(F.col(classify.LABEL_INDEX) == F.col("prediction"), 1))
    counted = scored.agg(F.count(F.lit(1)).alias("n_rows"), right.alias("n_correct"))
    return counted.withColumn("accuracy", F.when(F.col("n_rows") > 0, F.col("n_correct") / F.col("n_rows")))


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The seven model columns' values numbered by frequency among complete cases."""
    return features.category_vocabulary(read_table(spark, folder, "sorties"), C.MODEL_COLUMNS)


def feature_cardinality_check(spark: SparkSession, folder: str, limit: int = features.DEFAULT_CATEGORY_LIMIT) -> DataFrame:
    """Distinct values of the model columns among complete cases, flagged above ``limit``."""
    return features.feature_cardinality_check(read_table(spark, folder, "sorties"), C.MODEL_COLUMNS, limit)


def _encoded(spark: SparkSession, folder: str, columns: list[str], outputs: list[str]) -> DataFrame:
    """Complete records once each, with the given columns' vocabulary indices."""
    records = read_table(spark, folder, "sorties")
    complete = classify.complete_cases_for(records, AIRCRAFT_MODEL)
    path = new_folder(spark, "vocabulary")
    features.category_vocabulary(records, AIRCRAFT_MODEL.model_columns).write.parquet(path)
    encoded = features.encode_by_rank(complete, spark.read.parquet(path), columns, outputs)
    return encoded.select(C.RECORD_ID, C.LOADED_AT, C.AIRCRAFT, *outputs)


def encoded_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete record's six aircraft-model features as vocabulary indices."""
    spec = AIRCRAFT_MODEL
    encoded = _encoded(spark, folder, list(spec.features), list(spec.index_cols)).drop(C.AIRCRAFT).distinct()
    return encoded.withColumn("features", F.array(*spec.index_cols))


def encoded_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete record's aircraft class index and its decoding."""
    encoded = _encoded(spark, folder, [C.AIRCRAFT], ["label"]).distinct()
    return encoded.withColumn("decoded", F.col(C.AIRCRAFT))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train or test side of every complete record, by record_id and seed."""
    return features.holdout_split(read_table(spark, folder, "sorties"), C.RECORD_ID, C.MODEL_COLUMNS)


def label_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft labels of complete records: rows, share and class index."""
    return features.label_class_distribution(read_table(spark, folder, "sorties"), C.AIRCRAFT, C.MODEL_COLUMNS)


def majority_class_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of always guessing the commonest label, for both models."""
    return features.majority_class_baseline(read_table(spark, folder, "sorties"),
                                            {"aircraft": C.AIRCRAFT, "target_type": C.TARGET_TYPE})
