"""Command-line entry points.

    python -m sortiekit.cli create  --input RECORDS --model MODEL [--target aircraft|target_type]
    python -m sortiekit.cli use     --input REQUESTS --output OUT --model MODEL [--quarantine Q] [--single-file]
    python -m sortiekit.cli weighted-points  --input RECORDS --weapon CODE --output OUT [--single-file]
    python -m sortiekit.cli attribute-points --input RECORDS --column COL --value VALUE --output OUT
    python -m sortiekit.cli attribute-points --input RECORDS --expression SQL --value VALUE --output OUT

Inputs are Parquet by default; ``--format csv`` reads header CSV with every
column as text.  Every path is given by the caller; outputs refuse existing
folders, except the model, which is overwritten.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sortiekit.operators.classify import AIRCRAFT_MODEL, TARGET_TYPE_MODEL
from sortiekit.plans import extracts, models

MODELS = {"aircraft": AIRCRAFT_MODEL, "target_type": TARGET_TYPE_MODEL}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sortiekit")
    sub = p.add_subparsers(dest="mode", required=True)
    create = sub.add_parser("create", help="train a model and save it")
    create.add_argument("--input", required=True)
    create.add_argument("--model", required=True)
    create.add_argument("--target", choices=sorted(MODELS), default="aircraft")
    use = sub.add_parser("use", help="score requests with a saved model")
    use.add_argument("--input", required=True)
    use.add_argument("--output", required=True)
    use.add_argument("--model", required=True)
    use.add_argument("--quarantine")
    use.add_argument("--single-file", action="store_true")
    use.add_argument("--target", choices=sorted(MODELS), default="aircraft")
    wp = sub.add_parser("weighted-points", help="extract one weapon type's weighted points")
    wp.add_argument("--input", required=True)
    wp.add_argument("--weapon", required=True)
    wp.add_argument("--output", required=True)
    wp.add_argument("--single-file", action="store_true")
    ap = sub.add_parser("attribute-points", help="extract the points of records with column = value")
    ap.add_argument("--input", required=True)
    what = ap.add_mutually_exclusive_group(required=True)
    what.add_argument("--column")
    what.add_argument("--expression", help="SQL over the record's columns, such as left(MSNDATE, 4)")
    ap.add_argument("--value", required=True)
    ap.add_argument("--output", required=True)
    ap.add_argument("--single-file", action="store_true")
    for s in (create, use, wp, ap):
        s.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"sortiekit-{args.mode}").getOrCreate()
    records = extracts.read_records(spark, args.input, args.format)
    if args.mode == "create":
        row = models.train_job(records, args.model, MODELS[args.target]).first()
        print(json.dumps(row.asDict()))
    elif args.mode == "use":
        models.predict_job(spark, records, args.output, args.model, MODELS[args.target], args.quarantine,
                           single_file=args.single_file)
    elif args.mode == "weighted-points":
        extracts.weighted_points_job(records, args.weapon, args.output, args.single_file)
    elif args.expression:
        extracts.attribute_points_by_job(records, F.expr(args.expression), args.value, args.output, args.single_file)
    else:
        extracts.attribute_points_job(records, args.column, args.value, args.output, args.single_file)


if __name__ == "__main__":
    main()
