import numpy as np
import pandas as pd

from support import data_folder
from sortiekit.operators.lateness import late_arrival_report


def _brute_force(pdf: pd.DataFrame, lateness: int, interval: int) -> dict:
    """Replay the rule row by row in pandas."""
    dates = pd.to_datetime(pdf["MSNDATE"], format="%Y%m%d", errors="coerce")
    ok = pdf["MSNDATE"].fillna("").str.fullmatch(r"[0-9]{8}") & dates.notna()
    ok &= dates.dt.strftime("%Y%m%d").eq(pdf["MSNDATE"])
    df = pdf[ok].copy()
    df["day"] = (dates[ok] - pd.Timestamp("1970-01-01")).dt.days
    df["interval"] = np.floor(df["loaded_at"] / 10**6 / interval).astype("int64")
    latest = df.groupby("interval")["day"].max().sort_index()
    mark = latest.cummax().shift(1) - lateness
    df["watermark"] = df["interval"].map(mark)
    df["late"] = (df["day"] + 1 <= df["watermark"]).fillna(False)
    out = df.groupby("day").agg(n_rows=("day", "size"), n_late=("late", "sum"))
    return {int(k): (int(r.n_rows), int(r.n_late)) for k, r in out.iterrows()}


def test_late_arrivals_match_row_by_row_replay(spark):
    records = spark.read.parquet(f"{data_folder('sf0.001')}/sorties.parquet")
    got = late_arrival_report(records, lateness_days=30).collect()
    pdf = records.select("MSNDATE", "loaded_at").toPandas()
    pdf["loaded_at"] = pd.to_datetime(pdf["loaded_at"]).astype("datetime64[us]").astype("int64")
    expected = _brute_force(pdf, 30, 3600)
    epoch = pd.Timestamp("1970-01-01").date()
    assert {(r["mission_day"] - epoch).days: (r["n_rows"], r["n_late"]) for r in got} == expected
    assert sum(r["n_late"] for r in got) > 0
