"""The command line runs the pricing flow over CSV files and any job over a data folder."""

import glob
import os

from pricewise.__main__ import main


def test_predict_over_csv_files(spark, data_dir, scratch, capsys):
    sf = os.path.join(data_dir, "sf0.001")
    for name, out in (("sold_homes", "train"), ("unsold_homes", "test")):
        (spark.read.parquet(f"{sf}/{name}.parquet").drop("source_file", "loaded_at").coalesce(1)
         .write.option("header", True).option("nullValue", "NA").csv(f"{scratch}/{out}"))
    main(["predict", f"{scratch}/train", f"{scratch}/test", f"{scratch}/out"])
    path = capsys.readouterr().out.strip().splitlines()[-1]
    assert os.path.basename(path).startswith("run_id=run-")
    parts = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    rows = spark.read.parquet(f"{sf}/unsold_homes.parquet").count()
    assert lines[0] == "Id,SalePrice" and len(lines) - 1 == rows
    ids = [int(ln.split(",")[0]) for ln in lines[1:]]
    assert ids == sorted(ids)


def test_run_job(spark, data_dir, scratch):
    main(["run", "label_profile", os.path.join(data_dir, "sf0.001"), "--out", f"{scratch}/lp"])
    assert spark.read.parquet(f"{scratch}/lp").count() == 1
