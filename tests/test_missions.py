"""Typed missions, deliveries near places, filled labels and feature importance."""

import math

import pytest
from pyspark.sql import functions as F

from support import data_folder
from sortiekit import columns as C
from sortiekit.operators.importance import with_shuffled
from sortiekit.plans import model_queries as M


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


def _km(lat1, lon1, lat2, lon2):
    a, b, d = math.radians(lat1), math.radians(lat2), math.radians(lon2 - lon1)
    y = math.hypot(math.cos(b) * math.sin(d), math.cos(a) * math.sin(b) - math.sin(a) * math.cos(b) * math.cos(d))
    return 6371 * math.atan2(y, math.sin(a) * math.sin(b) + math.cos(a) * math.cos(b) * math.cos(d))


def test_shuffled_values_are_all_used_once(spark):
    df = spark.range(25_000).select(F.col("id").alias("a"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("b"))
    out = with_shuffled(df, ["a", "b"]).toPandas()
    assert sorted(out["shuffled_a"]) == sorted(out["a"])
    assert sorted(out["shuffled_b"].dropna()) == sorted(out["b"].dropna())
    assert (out["shuffled_a"] == out["a"]).mean() < 0.01


def test_filled_aircraft(spark, folder):
    filled = M.fill_missing_aircraft(spark, folder).toPandas()
    records = spark.read.parquet(f"{folder}/sorties.parquet")
    assert len(filled) == records.select("record_id", "loaded_at").distinct().count()
    assert not filled.duplicated(["record_id", "loaded_at"]).any()
    recorded = filled[filled["source"] == "recorded"]
    assert len(recorded) == records.where(F.col(C.AIRCRAFT).isNotNull()).select("record_id", "loaded_at").distinct().count()
    scorable = recorded.dropna(subset=["PREDICTED_AIRCRAFT"])
    assert (scorable["aircraft"] == scorable["PREDICTED_AIRCRAFT"]).mean() >= 0.6
    predicted = filled[filled["source"] == "predicted"]
    assert len(predicted) and (predicted["aircraft"] == predicted["PREDICTED_AIRCRAFT"]).all()
    assert filled[filled["source"] == "missing"][["aircraft", "PREDICTED_AIRCRAFT"]].isna().all(axis=None)


def test_aircraft_depends_on_country_hours_and_period(spark, folder):
    rows = {r["column_name"]: r for r in M.aircraft_feature_importance(spark, folder).collect()}
    assert set(rows) == set(C.AIRCRAFT_FEATURES)
    assert all(r["accuracy"] >= 0.6 for r in rows.values())
    for name, row in rows.items():
        strong = name in (C.COUNTRY, C.FLIGHT_HOURS, C.PERIOD_OF_DAY)
        assert row["importance"] >= 0.15 if strong else abs(row["importance"]) <= 0.05
