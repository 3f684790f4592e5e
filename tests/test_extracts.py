import os

from pyspark.sql import functions as F

from sortiekit.operators import points
from sortiekit.plans import extracts
from sortiekit.sources.csv import layer_key_of, read_csv_text, write_csv

# A small delivery with the dirt the extracts must handle (made up for the test).
EDGE_CSV = """ID,TGTLATDD_DDD_WGS84,TGTLONDDD_DDD_WGS84,WEAPONTYPE,NUMWEAPONSDELIVERED,WEAPONTYPEWEIGHT
1,16.50,106.10,W1,4,500
2,16.50,106.10,W1,4,500
3,,106.10,W1,1,500
4,16.50,"",W1,1,500
5,n/a,999,W1,2,250
6,17.00,107.00,W1,unk,500
7,17.00,107.00,W1,0,500
8,17.00,107.00,w1,1,500
9,17.00,107.00,"O'X, LARGE",1,750
10,17.00,107.00,W1
11, ,107.00,W1,-1,500
"""


def _edge_records(spark, scratch_dir):
    path = os.path.join(scratch_dir, "edge.csv")
    with open(path, "w") as f:
        f.write(EDGE_CSV)
    return read_csv_text(spark, path)


def test_weighted_points_edge_rows(spark, scratch_dir):
    records = _edge_records(spark, scratch_dir)
    assert all(t == "string" for _, t in records.dtypes)
    got = points.weighted_points(records.withColumnRenamed("ID", "record_id"), "W1")
    ids = records.where(F.col("WEAPONTYPE") == "W1")
    def key(r):
        return (r[0], r[1], r[2] is None, r[2] or 0)

    rows = sorted(((r["TGTLATDD_DDD_WGS84"], r["TGTLONDDD_DDD_WGS84"], r["raw_weight"]) for r in got.collect()),
                  key=key)
    assert rows == sorted([("16.50", "106.10", 2000.0), ("16.50", "106.10", 2000.0), ("n/a", "999", 500.0),
                           ("17.00", "107.00", None), ("17.00", "107.00", 0.0), ("17.00", "107.00", None),
                           (" ", "107.00", -500.0)], key=key)
    assert ids.count() == 9
    quoted = points.weighted_points(records, "O'X, LARGE").collect()
    assert len(quoted) == 1 and quoted[0]["raw_weight"] == 750.0


def test_attribute_points_bind_value_as_literal(spark, scratch_dir):
    records = _edge_records(spark, scratch_dir)
    got = points.attribute_points(records, "WEAPONTYPE", "O'X, LARGE").collect()
    assert [tuple(r) for r in got] == [("17.00", "107.00", "O'X, LARGE")]
    assert points.attribute_points(records, "WEAPONTYPE", "x' OR '1'='1").count() == 0


def test_weighted_points_job_writes_headerless_csv_and_refuses_existing(spark, scratch_dir):
    records = _edge_records(spark, scratch_dir)
    out = os.path.join(scratch_dir, "out")
    back = extracts.weighted_points_job(records, "W1", out)
    assert back.count() == 7
    first = sorted(f for f in os.listdir(out) if f.startswith("part"))
    text = "".join(open(os.path.join(out, f)).read() for f in first)
    assert "TGTLATDD" not in text and " ,107.00,-500.0" in text
    try:
        extracts.weighted_points_job(records, "W1", out)
        raise AssertionError("an existing folder must be refused")
    except Exception as e:
        assert "already exists" in str(e) or "PATH_ALREADY_EXISTS" in str(e)


def test_csv_round_trip_is_exact(spark, scratch_dir):
    # Made-up values with spaces, commas, quotes and an empty string.
    rows = [(" lead", "trail ", "a,b"), ('say "hi"', "", None), ("x" * 500, "  ", "back\\slash")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    out = os.path.join(scratch_dir, "round")
    write_csv(df, out, single_file=True)
    assert len([f for f in os.listdir(out) if f.startswith("part")]) == 1
    back = read_csv_text(spark, out, header=False, schema="a string, b string, c string", keep_empty=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_layers_keep_values_apart_and_exact(spark, scratch_dir):
    # Made-up codes differing only in case, spaces and length.
    codes = ["GP BOMB", "gp bomb", "GP BOMB ", "CLUSTER, A/B=C%", "L" * 400]
    rows = [(c, "1.0", "2.0", "3", "10") for c in codes for _ in range(2)]
    df = spark.createDataFrame(rows, "WEAPONTYPE string, TGTLATDD_DDD_WGS84 string, TGTLONDDD_DDD_WGS84 string, "
                                     "NUMWEAPONSDELIVERED string, WEAPONTYPEWEIGHT string")
    out = os.path.join(scratch_dir, "layers")
    back = extracts.weighted_point_layers_job(df, out)
    got = sorted(r["WEAPONTYPE"] for r in back.collect())
    assert got == sorted(c for c in codes for _ in range(2))
    folders = sorted(f for f in os.listdir(out) if f.startswith("layer="))
    assert folders == sorted(f"layer={layer_key_of(c)}" for c in codes)
    assert all(len(f) < 100 for f in folders)


def test_extract_plan_pushes_filters_and_prunes(spark):
    from support import data_folder
    df = spark.read.parquet(os.path.join(data_folder("sf0.001"), "sorties.parquet"))
    plan = points.weighted_points(df, "GP BOMB 500 LB (M1)")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(WEAPONTYPE), EqualTo(WEAPONTYPE,GP BOMB 500 LB (M1))" in plan
    read = plan[plan.index("ReadSchema: struct<") + len("ReadSchema: struct<"):].split(">")[0]
    assert read.startswith("WEAPONTYPE:string,NUMWEAPONSDELIVERED:string,WEAPONTYPEWEIGHT:string,TGTLATDD_DDD_WGS84")
    assert "MSNDATE" not in plan and "TGTTYPE" not in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_export_round_trip_loses_no_value(spark):
    from support import data_folder
    from sortiekit.plans import extract_queries as X
    folder = data_folder("sf0.01")
    weapon = "RKT LCHR, 19 TUBE (Q7)"
    back = X.weighted_points_csv_export(spark, folder, weapon)
    assert back.columns == ["TGTLATDD_DDD_WGS84", "TGTLONDDD_DDD_WGS84", "raw_weight_text", "WEAPONTYPE"]
    direct = points.weighted_points(spark.read.parquet(f"{folder}/sorties.parquet"), weapon)
    parsed = back.select("TGTLATDD_DDD_WGS84", "TGTLONDDD_DDD_WGS84",
                         F.col("raw_weight_text").cast("double").alias("raw_weight"), "WEAPONTYPE")
    assert back.count() == direct.count() > 0
    assert parsed.exceptAll(direct).count() == 0 and direct.exceptAll(parsed).count() == 0
    assert back.where(F.col("raw_weight_text").isNull()).count() == direct.where(F.col("raw_weight").isNull()).count()
