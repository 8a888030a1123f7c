"""Command line: ``python -m pricewise predict ...`` or ``python -m pricewise run ...``.

predict: the pricing job over CSV files -- train on a labeled file (or folder), price every row
of an unlabeled one, write one ``Id,SalePrice`` file under ``OUT/run_id=<UTC run id>``.
run: any job of ``pricewise.plans`` over a folder of the Parquet tables, result saved as
Parquet (or shown).
"""

from __future__ import annotations

import argparse
import importlib

from .housing import housing_spec
from .session import spark_session

PLAN_MODULES = ("preparation", "profiles", "grading", "ingest", "exports", "modeling", "streams", "validation", "listings")


def _job(name: str):
    for m in PLAN_MODULES:
        fn = getattr(importlib.import_module(f"pricewise.plans.{m}"), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricewise")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("predict", help="train on labeled CSV, price unlabeled CSV, write one file")
    p.add_argument("train"), p.add_argument("test"), p.add_argument("out")
    p.add_argument("--model", default="tree", choices=["tree", "forest", "boosted", "linear"])
    p.add_argument("--drop-unlabeled", action="store_true", help="drop training rows without a label")
    r = sub.add_parser("run", help="run one job over a folder of Parquet tables")
    r.add_argument("job"), r.add_argument("data")
    r.add_argument("--out", help="save the result as Parquet here (default: show it)")
    args = parser.parse_args(argv)

    spark = spark_session(app_name=f"pricewise-{args.command}")
    if args.command == "predict":
        from .sources.csv_files import predict_from_files
        path = predict_from_files(spark, args.train, args.test, args.out, housing_spec(), args.model,
                                  fill_label=not args.drop_unlabeled)
        print(path)
    else:
        df = _job(args.job)(spark, args.data)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
            print(args.out)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
