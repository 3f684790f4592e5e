"""Property tests: Spark expressions against plain-Python definitions."""

import math
import re
from decimal import Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sortiekit.functions import coordinates as coords
from sortiekit.functions.numbers import decimal_number

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
COORDINATE = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")

number_like = st.text(alphabet="0123456789+-.eE x", min_size=0, max_size=8)
coordinate_like = st.one_of(
    st.builds(lambda s, i, f: f"{s}{i}.{f}" if f else f"{s}{i}",
              st.sampled_from(["", "-", "+"]), st.integers(0, 200).map(str),
              st.text(alphabet="0123456789", max_size=40)),
    st.text(alphabet="0123456789-. n/a", max_size=6))

SETTINGS = dict(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(**SETTINGS)
@given(st.lists(number_like, min_size=1, max_size=60))
def test_numbers_read_as_their_definition(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", decimal_number("t").alias("x")).collect():
        text = row["t"]
        if NUMBER.fullmatch(text):
            assert row["x"] == float(text) or (math.isinf(float(text)) and row["x"] in (None, float(text)))
        else:
            assert row["x"] is None, text


def _cell(text, limit):
    if not COORDINATE.fullmatch(text):
        return None
    with localcontext() as ctx:
        ctx.prec = 500
        value = Decimal(text)
        return math.floor(value * 10) if abs(value) <= limit else None


@settings(**SETTINGS)
@given(st.lists(coordinate_like, min_size=1, max_size=60))
def test_cells_follow_exact_decimal_arithmetic(spark, texts):
    df = spark.createDataFrame([(t, t) for t in texts], "a string, b string")
    for row in coords.with_coordinate_cells(df, "a", "b").collect():
        assert row["cell_lat"] == _cell(row["a"], 90), row["a"]
        assert row["cell_lon"] == _cell(row["b"], 180), row["b"]
