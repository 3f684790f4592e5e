import os

from support import data_folder
from sortiekit import cli


def test_create_then_use(spark, scratch_dir, capsys):
    folder = data_folder("sf0.001")
    model = os.path.join(scratch_dir, "model")
    cli.main(["create", "--input", f"{folder}/sorties.parquet", "--model", model])
    assert '"accuracy"' in capsys.readouterr().out
    out, quarantine = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "q")
    cli.main(["use", "--input", f"{folder}/scoring_requests.parquet", "--output", out, "--model", model,
              "--quarantine", quarantine])
    lines = spark.read.text(out).collect()
    label, features = lines[0]["value"].split("\t")
    assert label and features.startswith("[") and len(features.strip("[]").split(",")) == 6
    total = spark.read.parquet(f"{folder}/scoring_requests.parquet").count()
    assert len(lines) + spark.read.parquet(quarantine).count() == total


def test_point_extract_commands(spark, scratch_dir):
    folder = data_folder("sf0.001")
    out = os.path.join(scratch_dir, "wp")
    cli.main(["weighted-points", "--input", f"{folder}/sorties.parquet", "--weapon", "GP BOMB 500 LB (M1)",
              "--output", out, "--single-file"])
    assert len([f for f in os.listdir(out) if f.startswith("part")]) == 1
    out2 = os.path.join(scratch_dir, "ap")
    cli.main(["attribute-points", "--input", f"{folder}/sorties.parquet", "--column", "PERIODOFDAY", "--value", "N",
              "--output", out2])
    assert spark.read.csv(out2).count() > 0
    out3 = os.path.join(scratch_dir, "by-year")
    cli.main(["attribute-points", "--input", f"{folder}/sorties.parquet", "--expression", "left(MSNDATE, 4)", "--value", "1968",
              "--output", out3])
    assert {r[2] for r in spark.read.csv(out3).collect()} == {"1968"}
