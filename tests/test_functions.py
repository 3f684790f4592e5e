from decimal import Decimal, localcontext
import math

from pyspark.sql import functions as F

from sortiekit.functions import coordinates as coords
from sortiekit.functions.numbers import decimal_number, raw_weight


def test_decimal_number_reads_only_whole_numbers(spark):
    values = ["4", "-1", "2.5", "0", "1e3", "+7", "2E-2", "unk", "n/a", "", " 5", "5 ", "2d", "NaN", "1_000", ".5", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = dict(df.select("v", decimal_number("v").alias("x")).collect())
    assert got["4"] == 4.0 and got["-1"] == -1.0 and got["2.5"] == 2.5 and got["0"] == 0.0
    assert got["1e3"] == 1000.0 and got["+7"] == 7.0 and got["2E-2"] == 0.02
    for bad in ["unk", "n/a", "", " 5", "5 ", "2d", "NaN", "1_000", ".5", None]:
        assert got[bad] is None, bad


def test_raw_weight_keeps_zero_and_negative(spark):
    # Made-up counts and unit weights.
    rows = [("4", "500"), ("0", "500"), ("-1", "500"), ("unk", "500"), ("2", None), (None, "250"), ("2.5", "100")]
    df = spark.createDataFrame(rows, "n string, w string")
    got = [r[0] for r in df.select(raw_weight("n", "w")).collect()]
    assert got == [2000.0, 0.0, -500.0, None, None, None, 250.0]


def _brute_cell(text: str, limit: int):
    """Reference: exact decimal arithmetic in Python."""
    import re
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    with localcontext() as ctx:
        ctx.prec = 500
        value = Decimal(text)
        if abs(value) > limit:
            return None
        return math.floor(value * 10)


def test_coordinate_cells_are_exact(spark):
    texts = ["16.50", "-0.05", "-0.1", "0", "90", "90.0000", "90.0001", "-90", "-180", "180.000000000000000000000000000000001",
             "-12.3" + "0" * 40 + "1", "12.3" + "0" * 40 + "1", "-12.30", "0099.5", "999", "n/a", " 1", "1.", "+45.55",
             "-89.999999999999999999999999999999999999", "89.99", "-0.0", "1234567890123.5", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = coords.with_coordinate_cells(df.withColumn("u", F.col("t")), "t", "u").collect()
    for row in got:
        assert row["cell_lat"] == _brute_cell(row["t"], 90), row["t"]
        assert row["cell_lon"] == _brute_cell(row["t"], 180), row["t"]
    single = df.select("t", coords.coordinate_cell("t", 90).alias("c")).collect()
    assert all(r["c"] == _brute_cell(r["t"], 90) for r in single)


def test_coordinate_quality_classes(spark):
    cases = {None: "null", "": "empty", " ": "blank", "\t ": "blank", "n/a": "not_a_number", " 12.5": "not_a_number",
             "999": "out_of_range", "-90.5": "out_of_range", "90": "valid", "-90.000": "valid", "0": "valid",
             "12.3456": "valid"}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["q"] for r in coords.with_coordinate_quality(df, "t", 90, "q").collect()}
    assert got == cases


def test_has_coordinates_never_parses(spark):
    rows = [(" ", "1"), ("n/a", "999"), ("", "1"), (None, "1"), ("0", "0")]
    df = spark.createDataFrame(rows, "a string, b string")
    assert [r[0] for r in df.select(coords.has_coordinates("a", "b")).collect()] == [True, True, False, False, True]
