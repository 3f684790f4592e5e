import pytest
from pyspark.sql import functions as F

from sortiekit.operators import features


def test_vocabulary_orders_by_count_then_code_point(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "z", "z", "9000", "19000", "É", "E", "e"]], "c string")
    vocab = features.fit_vocabularies(df, ["c"])
    assert vocab["c"] == ["z", "19000", "9000", "E", "a", "b", "e", "É"]
    ranked = features.category_vocabulary(df, ["c"]).orderBy("idx").collect()
    assert [r["value"] for r in ranked] == vocab["c"] and [r["idx"] for r in ranked] == list(range(8))


def test_encoding_modes(spark):
    vocab = {"c": ["z", "19000", "9000", "a", "b"]}
    df = spark.createDataFrame([("new",), (None,), ("z",)], "c string")
    keep = features.indexer(vocab, ["c"], ["i"], "keep").transform(df).select("i").collect()
    assert [r[0] for r in keep] == [5.0, 5.0, 0.0]
    skip = features.indexer(vocab, ["c"], ["i"], "skip").transform(df).select("i").collect()
    assert [r[0] for r in skip] == [0.0]
    with pytest.raises(Exception):
        features.indexer(vocab, ["c"], ["i"], "error").transform(df).select("i").collect()


def test_too_wide_columns_are_refused_before_collecting(spark):
    df = spark.range(50).select(F.col("id").cast("string").alias("c"))
    with pytest.raises(features.TooManyCategories):
        features.fit_vocabularies(df, ["c"], limit=10)
    assert len(features.fit_vocabularies(df, ["c"], limit=50)["c"]) == 50


def test_split_is_a_function_of_key_and_seed(spark):
    df = spark.range(20000).select((F.col("id") % 5000).alias("record_id"))
    a = df.repartition(7).select("record_id", features.holdout_side("record_id").alias("s")).distinct()
    b = df.repartition(3, "record_id").select("record_id", features.holdout_side("record_id").alias("s")).distinct()
    assert a.count() == 5000 and a.exceptAll(b).count() == 0
    share = a.agg(F.avg((F.col("s") == "train").cast("double"))).first()[0]
    assert 0.68 <= share <= 0.72
    other = a.join(df.select("record_id").distinct().select("record_id", features.holdout_side("record_id", 99).alias("t")),
                   "record_id")
    assert other.where("s <> t").count() > 0


def test_cardinality_check_flags_wide_columns(spark):
    rows = [(f"a{i % 3}", f"b{i}") for i in range(30)]
    df = spark.createDataFrame(rows, "x string, y string")
    got = {r["column_name"]: (r["n_distinct"], r["over_limit"])
           for r in features.feature_cardinality_check(df, ["x", "y"], limit=10).collect()}
    assert got == {"x": (3, False), "y": (30, True)}


def test_train_test_split_is_disjoint_and_complete(spark):
    df = spark.range(3000).select((F.col("id") % 1000).alias("record_id"), F.col("id").alias("row"))
    train, test = features.train_test_split(df)
    assert train.count() + test.count() == 3000
    assert train.select("record_id").intersect(test.select("record_id")).count() == 0


def test_sql_view_binds_values(spark):
    from sortiekit.sources.views import sql_view
    # Made-up weapon codes, one with a quote and a comma.
    df = spark.createDataFrame([("O'X, LARGE", "1"), ("W1", "2")], "WEAPONTYPE string, n string")
    got = sql_view(df, "raw", "SELECT n FROM raw WHERE WEAPONTYPE = :w", {"w": "O'X, LARGE"}).collect()
    assert [r[0] for r in got] == ["1"]
    again = sql_view(df, "raw", "SELECT count(*) FROM global_temp.raw", global_view=True).first()[0]
    assert again == 2


def test_frequency_rank_spans_many_slices(spark):
    import random
    rng = random.Random(7)
    # Made-up values: many share a count, so ties span several slices.
    rows = [("a" if i % 3 else "b", f"v{rng.randint(0, 10**9):09d}-{i}", rng.choice([1, 2, 2, 3, 50]))
            for i in range(5000)]
    counts = spark.createDataFrame(rows, "column_name string, value string, n_rows bigint")
    got = {(r["column_name"], r["value"]): r["idx"] for r in features.frequency_rank(counts, slices=7).collect()}
    expected = {}
    for group in ("a", "b"):
        ranked = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[2], r[1]))
        expected.update({(group, r[1]): i for i, r in enumerate(ranked)})
    assert got == expected
