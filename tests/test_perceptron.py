import numpy as np
import pytest
from pyspark.sql import functions as F

from support import data_folder
from sortiekit import columns as C
from sortiekit.operators import classify, perceptron

LAYERS = (2, 4, 3)


def _cases(n):
    """Made-up counted cases: count, label and two inputs."""
    random = np.random.default_rng(7)
    return np.column_stack([random.integers(1, 5, n), random.integers(0, 3, n), random.normal(size=(n, 2))]).astype(float)


def test_a_counted_case_weighs_like_its_copies():
    weights, rows = np.random.default_rng(1).normal(size=27), _cases(20)
    copies = np.repeat(rows, rows[:, 0].astype(int), axis=0)
    copies[:, 0] = 1
    assert np.allclose(perceptron.loss_and_gradient(weights, LAYERS, rows), perceptron.loss_and_gradient(weights, LAYERS, copies))


def test_gradient_is_the_slope_of_the_loss():
    weights, rows = np.random.default_rng(1).normal(size=27), _cases(20)
    loss = lambda w: perceptron.loss_and_gradient(w, LAYERS, rows)[0]
    slopes = [(loss(weights + step) - loss(weights - step)) / 2e-5 for step in np.eye(27) * 1e-5]
    assert np.allclose(perceptron.loss_and_gradient(weights, LAYERS, rows)[1:], slopes, atol=1e-5)


def test_training_passes_over_equal_cases_once(spark):
    records = spark.read.parquet(f"{data_folder('sf0.001')}/sorties.parquet")
    # made up: every record ten times, under ids of its own
    records = records.withColumn(C.RECORD_ID, F.explode(F.array(*[F.col(C.RECORD_ID) + F.lit(i * 10**9) for i in range(10)])))
    spec = classify.AIRCRAFT_MODEL.with_params(max_iter=5)
    trained = classify.fit_model(records, spec)
    try:
        n_complete = classify.complete_cases_for(records, spec).count()
        assert trained.complete.agg(F.sum("n_rows")).first()[0] == n_complete
        assert trained.complete.count() < n_complete / 4
        # the saved network computes what the fit minimised
        scored = classify.network_stages(trained.model).transform(trained.train).select(classify.LABEL_INDEX, "network_probability", "n_rows").toPandas()
        own = np.array([p[int(i)] for i, p in zip(scored[classify.LABEL_INDEX], scored.network_probability)])
        assert -(np.log(own) * scored.n_rows).sum() / scored.n_rows.sum() == pytest.approx(trained.objective[-1])
    finally:
        trained.release()
