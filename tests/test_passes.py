"""Costly steps of the category models see each record, line or equal case once."""

import pytest
from pyspark.sql import functions as F

from support import data_folder
from sortiekit import columns as C
from sortiekit.operators import classify
from sortiekit.operators.features import category_counts
from sortiekit.plans import model_queries, models

SPEC = classify.AIRCRAFT_MODEL.with_params(max_iter=2)


def _counting(df, seen):
    """``df``, adding to ``seen`` the rows of each pass over it."""
    def rows(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(rows, df.schema)


def _records(spark):
    return spark.read.parquet(f"{data_folder('sf0.001')}/sorties.parquet")


@pytest.fixture()
def scored(monkeypatch):
    """The tables given to ``classify.score``."""
    tables, score = [], classify.score
    monkeypatch.setattr(classify, "score", lambda model, spec, df, **options: tables.append(df) or score(model, spec, df, **options))
    return tables


def test_a_model_is_fitted_in_one_pass_over_the_records(spark):
    seen, records = spark.sparkContext.accumulator(0), _records(spark)
    classify.fit_model(_counting(records, seen), SPEC).release()
    assert seen.value == records.count()


def test_counted_rows_give_the_counts_of_all_rows(spark):
    records = _records(spark).select(C.AIRCRAFT, C.WEAPON_TYPE)
    counted = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("n"))
    plain, weighed = category_counts(records, records.columns), category_counts(counted, records.columns, "n")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, weighed.collect()))


def test_delivered_lines_are_parsed_once_for_all_outputs(spark, monkeypatch):
    seen, parse, folder = spark.sparkContext.accumulator(0), model_queries.parse_csv_lines, data_folder("sf0.001")
    monkeypatch.setattr(model_queries, "parse_csv_lines", lambda *args: _counting(parse(*args), seen))
    model_queries.csv_predict_aircraft(spark, folder).count()
    lines = spark.read.parquet(f"{folder}/sortie_csv_lines.parquet")
    assert seen.value == parse(lines).count()


def test_equal_cases_are_scored_once(spark, scored, scratch_dir):
    # made up: every record three times, under ids of its own
    records = _records(spark).withColumn(C.RECORD_ID, F.explode(F.array(*[F.col(C.RECORD_ID) + F.lit(i * 10**9) for i in range(3)])))
    midnight = F.lit("2026-11-15 00:00:00").cast("timestamp")
    models.train_job(records, f"{scratch_dir}/in-use", SPEC)
    outcome = models.refresh_job(records, f"{scratch_dir}/in-use", midnight, midnight, SPEC).first()
    assert len(scored) == 2 and outcome.n_test > 0
    for table in scored:
        assert table.count() <= outcome.n_test / 3 and table.agg(F.sum("n_equal")).first()[0] == outcome.n_test
