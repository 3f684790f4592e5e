import os

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from support import data_folder
from sortiekit.operators import points, summaries
from sortiekit.sources.csv_lines import parse_csv_lines
from sortiekit.streaming import jobs, sinks
from sortiekit.streaming.sources import landed_stream


def _land(df, folder, parts, start=0):
    """Write ``df`` into ``parts`` files, in loaded_at order, one after another."""
    ordered = df.withColumn("_n", F.ntile(parts).over(Window.orderBy("loaded_at", "record_id")))
    for i in range(1, parts + 1):
        ordered.where(F.col("_n") == i).drop("_n").coalesce(1).write.parquet(
            os.path.join(folder, f"chunk={start + i:03d}"))


def _records(spark):
    return spark.read.parquet(f"{data_folder('odd')}/sorties.parquet").limit(4000).cache()


def test_weighted_points_stream_survives_restart(spark, scratch_dir):
    records = _records(spark)
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ck"))
    _land(records.where(F.col("loaded_at") < F.lit("2026-10-20").cast("timestamp")), landing, 2)
    stream = jobs.weighted_points_stream(landed_stream(spark, landing, records.schema), "GP BOMB 500 LB (M1)")
    jobs.run_append(stream, out, ck).awaitTermination()
    first = spark.read.parquet(out).count()
    _land(records.where(F.col("loaded_at") >= F.lit("2026-10-20").cast("timestamp")), landing, 3, start=2)
    stream = jobs.weighted_points_stream(landed_stream(spark, landing, records.schema), "GP BOMB 500 LB (M1)")
    jobs.run_append(stream, out, ck).awaitTermination()
    got = spark.read.parquet(out)
    expected = points.weighted_points(records, "GP BOMB 500 LB (M1)")
    cols = ["TGTLATDD_DDD_WGS84", "TGTLONDDD_DDD_WGS84", "raw_weight", "WEAPONTYPE"]
    assert 0 < first < got.count()
    assert got.select(cols).exceptAll(expected).count() == 0 and expected.exceptAll(got.select(cols)).count() == 0


def test_running_totals_equal_batch_totals(spark, scratch_dir):
    records = _records(spark)
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ck"))
    _land(records, landing, 4)
    totals = jobs.running_weight_by_weapon_type(landed_stream(spark, landing, records.schema))
    jobs.run_snapshots(totals, out, ck).awaitTermination()
    got = sinks.latest_batch(spark, out)
    expected = summaries.weight_by_weapon_type(records)
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 4
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_watermark_closes_days_and_drops_late_rows(spark, scratch_dir, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _watermark_case(spark, scratch_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _watermark_case(spark, scratch_dir):
    # Made-up deliveries: days 1 and 2, then a jump ahead that closes them,
    # then a late day-1 row, then a jump that closes everything before June.
    def rows(pairs):
        return spark.createDataFrame([(d, "2", "500") for d in pairs], "MSNDATE string, NUMWEAPONSDELIVERED string, "
                                                                        "WEAPONTYPEWEIGHT string")
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ck"))
    schema = rows(["19650101"]).schema
    for i, batch in enumerate([["19650101", "19650101", "19650102"], ["19650301"], ["19650302"], ["19650101"],
                              ["19650601"]]):
        rows(batch).coalesce(1).write.parquet(os.path.join(landing, f"chunk={i}"))
    days = jobs.daily_weight_with_watermark(landed_stream(spark, landing, schema), lateness="10 days")
    jobs.run_append(days, out, ck).awaitTermination()
    got = {str(r["mission_day"]): (r["n_rows"], r["total_weight"]) for r in spark.read.parquet(out).collect()}
    assert got["1965-01-01"] == (2, 2000.0)
    assert got["1965-01-02"] == (1, 1000.0)
    assert got["1965-03-01"] == (1, 1000.0) and "1965-06-01" not in got


def test_csv_ingest_stream_processes_each_file_once(spark, scratch_dir):
    lines = spark.read.parquet(f"{data_folder('sf0.001')}/sortie_csv_lines.parquet")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    landing, out, report, ck = (os.path.join(scratch_dir, d) for d in ("landing", "out", "report", "ck"))
    for i, name in enumerate(files[:1]):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(os.path.join(landing, f"f={i}"))
    jobs.run_csv_ingest(landed_stream(spark, landing, lines.schema), out, report, ck).awaitTermination()
    for i, name in enumerate(files[1:], start=1):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(os.path.join(landing, f"f={i}"))
    jobs.run_csv_ingest(landed_stream(spark, landing, lines.schema), out, report, ck).awaitTermination()
    got = jobs.read_output(spark, out)
    expected = parse_csv_lines(lines)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    assert jobs.read_output(spark, report).count() == len(files)
