import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from support import data_folder
from sortiekit.operators import duplicates, profiling, summaries
from sortiekit.plans import extract_queries as X


def _sorties(spark, scale):
    return spark.read.parquet(f"{data_folder(scale)}/sorties.parquet")


def test_approx_cardinality_bounds(spark):
    df = _sorties(spark, "odd")
    approx = {r["column_name"]: r["approx_distinct"] for r in profiling.approx_category_cardinality(df).collect()}
    pdf = df.toPandas()
    assert set(approx) == set(df.columns)
    for c in df.columns:
        exact = pdf[c].dropna().nunique()
        if exact <= 100:
            assert approx[c] == exact, c
        else:
            assert abs(approx[c] - exact) <= 0.05 * exact, c


def test_weight_quantiles_rank_error(spark):
    df = _sorties(spark, "sf0.01")
    got = summaries.approx_weight_quantiles(df).collect()
    weights = X.record_raw_weight(spark, data_folder("sf0.01")).where(F.col("raw_weight").isNotNull()).toPandas()
    by_code = {k: np.sort(g["raw_weight"].to_numpy()) for k, g in weights.dropna(subset=["WEAPONTYPE"]).groupby("WEAPONTYPE")}
    assert len(got) == len(by_code)
    for row in got:
        values = by_code[row["WEAPONTYPE"]]
        n = len(values)
        assert row["n_weights"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
            positions = np.nonzero(values == row[col])[0]
            assert len(positions) and positions.min() <= hi and positions.max() >= lo - 1, (row["WEAPONTYPE"], col)


def test_duplicates_match_brute_force(spark):
    df = _sorties(spark, "odd")
    pdf = df.toPandas()
    counts = pdf.fillna("<null>").groupby(list(pdf.columns), dropna=False).size()
    expected_extra = int((counts - 1).sum())
    got = duplicates.exact_duplicate_records(df).collect()
    assert sum(r["copies"] - 1 for r in got) == expected_extra
    by_key = duplicates.exact_duplicate_records(df, identity=["record_id", "loaded_at"]).collect()
    assert sorted(map(tuple, by_key)) == sorted(map(tuple, got))


def test_resent_records_match_brute_force(spark):
    df = _sorties(spark, "odd")
    pdf = df.toPandas()
    payload = [c for c in pdf.columns if c not in ("record_id", "loaded_at")]
    expected = {}
    for rid, g in pdf.groupby("record_id"):
        loads = g["loaded_at"].nunique()
        if loads >= 2:
            differs = len(g[payload].fillna("<null>").drop_duplicates()) > 1
            expected[rid] = (loads, differs)
    got = {r["record_id"]: (r["n_loads"], r["payload_differs"]) for r in duplicates.resent_records(df).collect()}
    assert got == expected


def test_null_profile_laws(spark):
    rows = profiling.column_null_profile(_sorties(spark, "odd")).collect()
    n = _sorties(spark, "odd").count()
    assert len(rows) == 16 and all(r["n_rows"] == n for r in rows)
    assert all(r["n_null"] + r["n_empty"] + r["n_blank"] <= n for r in rows)
    assert {r["column_name"]: r["n_null"] for r in rows}["record_id"] == 0
    assert isinstance(pd.DataFrame([r.asDict() for r in rows]), pd.DataFrame)
