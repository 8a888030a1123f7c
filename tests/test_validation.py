"""Validation jobs keep their laws on a small made-up market; the upload job on a made-up upload."""

import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from pricewise.housing import housing_spec
from pricewise.plans import ingest
from pricewise.sources.tables import table
from pricewise.spec import catalog_frame

SPEC = housing_spec()


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """Made-up homes whose price follows their quality; every fifth was delivered twice, first without a price."""
    root = str(tmp_path_factory.mktemp("market"))

    def homes(first, n, labeled):
        made = {"Id": F.col("id") + first, "OverallQual": F.col("id") % 10 + 1, "YrSold": F.col("id") % 3 + 2020,
                "GrLivArea": F.when(F.col("id") % 7 > 0, 50 * (F.col("id") % 11))}
        made["SalePrice"] = made["OverallQual"] * 10_000 + F.col("id") % 3
        rows = spark.range(0, n, 1, 2).select("id", *[
            made.get(c, F.lit(None)).cast(t).alias(f"_{c}") for c, t in SPEC.columns if labeled or c != "SalePrice"])
        rows = rows.select(*[F.col(c).alias(c[1:]) for c in rows.columns if c != "id"], F.lit("made-up").alias("source_file"),
                           F.timestamp_seconds(F.lit(1_700_000_000)).alias("loaded_at"))
        early = rows.where("Id % 5 = 0").withColumn("loaded_at", F.timestamp_seconds(F.lit(1_600_000_000)))
        return rows.union(early.withColumn("SalePrice", F.lit(None).cast("int")) if labeled else early)

    homes(0, 300, True).write.parquet(f"{root}/sold_homes.parquet")
    homes(1000, 40, False).write.parquet(f"{root}/unsold_homes.parquet")
    catalog_frame(spark, SPEC).write.parquet(f"{root}/home_columns.parquet")
    # Id 1001 is corrected, 1002 loses its price, 5000 is in no listing.
    (spark.createDataFrame([(1001, 5, 1), (1001, 22_000, 2), (1002, 9, 1), (1002, None, 2), (5000, 10 ** 9, 1)], "Id bigint, SalePrice int, t int")
     .select("Id", "SalePrice", F.timestamp_seconds("t").alias("recorded_at")).write.parquet(f"{root}/sale_outcomes.parquet"))
    return root


def test_upload_job(spark, scratch):
    """Made-up upload: quality decides the price; id 7 is on three lines, one line has no id."""
    def line(**values):
        return ",".join(str(values.get(c, "NA")) for c in SPEC.names if c != "SalePrice" or "SalePrice" in values)

    sold = [line(Id=i, OverallQual=q, SalePrice=q * 100) for i, q in enumerate([1, 1, 9, 9])]
    files = {"sold/a.csv": [",".join(SPEC.names), *sold],
             "listed/a.csv": [",".join(SPEC.unlabeled_names), line(Id=7, OverallQual=1), line(Id=7, OverallQual=1), line(OverallQual=9)],
             "listed/b.csv": [",".join(SPEC.unlabeled_names), line(Id=7, OverallQual=9), line(Id=3, OverallQual="abc")]}
    rows = [(name, n, text) for name, lines in files.items() for n, text in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(f"{scratch}/home_csv_lines.parquet")
    catalog_frame(spark, SPEC).write.parquet(f"{scratch}/home_columns.parquet")
    run = dict(out_root=f"{scratch}/out", run_id="run-20240101T000000Z")
    found = ingest.predict_job(spark, scratch, **run)
    assert [tuple(r) for r in found.collect()] == [(3, 100.0), (7, 900.0)]
    part, = glob.glob(f"{scratch}/out/run_id={run['run_id']}/part-*.csv")
    stamp = os.stat(part).st_mtime_ns
    with pytest.raises(Exception, match="exist"):
        ingest.predict_job(spark, scratch, **run)
    assert os.stat(part).st_mtime_ns == stamp
