"""Text that must survive parsing and writing; all values are made up for the tests."""

import glob

import pytest
from pyspark.sql import functions as F

from sortiekit import columns as C
from sortiekit.operators import features
from sortiekit.plans import extracts, model_queries, models
from sortiekit.sources.csv import write_csv_layers
from sortiekit.sources.csv_lines import parse_csv_lines


def sorties(spark, rows):
    """Complete records with the given (record_id, weapon code, loaded weight)."""
    names = [*C.MODEL_COLUMNS]
    made = spark.createDataFrame(rows, "record_id long, weapon string, loaded string")
    values = {n: F.concat(F.lit(n[:2]), (F.col("record_id") % 3).cast("string")) for n in names}
    values |= {C.WEAPON_TYPE: F.col("weapon"), "WEAPONSLOADEDWEIGHT": F.col("loaded")}
    return made.select("record_id", F.timestamp_seconds("record_id").alias("loaded_at"), *[values[n].alias(n) for n in names])


def test_quotes_inside_csv_fields_stay(spark):
    lines = spark.createDataFrame([("f", 1, "WEAPONTYPE,TGTTYPE,MSNDATE"), ("f", 2, '5" RKT,"a ""b"", c",x'), ("f", 3, '"ab"c,"",')],
                                  "file_name string, line_no long, line string")
    got = parse_csv_lines(lines, ["WEAPONTYPE", "TGTTYPE", "MSNDATE"]).orderBy("line_no").collect()
    assert [tuple(r)[2:] for r in got] == [('5" RKT', 'a "b", c', "x"), ('"ab"c', None, None)]


def test_line_breaks_survive_written_layers_and_extracts(spark, scratch_dir):
    rows = [("1", "2", "BOMB\nA"), ("3\r\n", "4", "BOMB, \"B\"")]
    records = spark.createDataFrame(rows, f"{C.LATITUDE} string, {C.LONGITUDE} string, {C.WEAPON_TYPE} string")
    layers = extracts.attribute_point_layers_job(records, C.WEAPON_TYPE, f"{scratch_dir}/layers")
    assert sorted(tuple(r) for r in layers.select(C.LATITUDE, C.LONGITUDE, C.WEAPON_TYPE).collect()) == sorted(rows)
    one = extracts.attribute_points_job(records, C.WEAPON_TYPE, "BOMB\nA", f"{scratch_dir}/one")
    assert [tuple(r) for r in one.collect()] == [rows[0]]


def test_layer_files_follow_the_data_not_the_tasks(spark, scratch_dir):
    points = spark.range(4000).select((F.col("id") % 50).cast("string").alias("code"), F.col("id").cast("string").alias("x"))
    write_csv_layers(points.repartition(16), "code", f"{scratch_dir}/layers")
    assert len(glob.glob(f"{scratch_dir}/layers/*/*.csv")) < 100


def test_encoding_has_no_limit_but_models_do(spark, scratch_dir):
    sorties(spark, [(i, "B", str(i)) for i in range(12_000)]).write.parquet(f"{scratch_dir}/sorties.parquet")
    encoded = model_queries.encoded_features(spark, scratch_dir)
    assert encoded.count() == 12_000 == encoded.select(F.explode("features")).distinct().count()
    assert model_queries.encoded_labels(spark, scratch_dir).count() == 12_000
    with pytest.raises(features.TooManyCategories):
        models.train_job(spark.read.parquet(f"{scratch_dir}/sorties.parquet"), f"{scratch_dir}/model")


def test_no_complete_case_has_no_accuracy(spark, scratch_dir):
    sorties(spark, [(1, None, "5")]).write.parquet(f"{scratch_dir}/sorties.parquet")
    assert tuple(model_queries.fixed_network_accuracy(spark, scratch_dir).first()) == (0, 0, None)
    assert model_queries.score_fixed_network(spark, scratch_dir).count() == 0


def test_training_and_scoring_need_only_the_model_columns(spark, scratch_dir):
    plain = sorties(spark, [(i, "AB"[i % 2], str(i % 4)) for i in range(200)]).drop("record_id", "loaded_at")
    plain.write.option("header", "true").csv(f"{scratch_dir}/in")
    records = extracts.read_records(spark, f"{scratch_dir}/in", "csv")
    metrics = models.train_job(records, f"{scratch_dir}/model", model_queries.AIRCRAFT_MODEL.with_params(max_iter=2)).first()
    assert metrics["n_complete"] == 200 and metrics["n_train"] + metrics["n_test"] == 200
    scored = models.predict_job(spark, records, f"{scratch_dir}/out", f"{scratch_dir}/model", single_file=True,
                                quarantine_path=f"{scratch_dir}/aside")
    assert scored.count() == 200 and len(glob.glob(f"{scratch_dir}/out/part-*")) == 1


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    counts = spark.range(100_000).select(F.lit("c").alias("column_name"), F.sha2(F.col("id").cast("string"), 256).alias("value"),
                                         F.lit(1).cast("long").alias("n_rows"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert features.frequency_rank(counts).select("idx").distinct().count() == 100_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
