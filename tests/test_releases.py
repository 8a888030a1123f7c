"""New prices are released only where revealed sales show that they are better."""

import math

import pytest
from pyspark.sql import functions as F

from pricewise.housing import housing_spec
from pricewise.operators import models
from pricewise.plans import releases
from pricewise.plans.modeling import predict_sale_prices
from pricewise.spec import catalog_frame

SPEC = housing_spec()
TRUE_PRICE = "CAST(id % 10 * 10000 + 50000 AS INT)"


@pytest.fixture()
def market(spark, tmp_path):
    """Made-up homes priced by their quality, and two earlier runs given as (run, id, price)."""
    def make(runs):
        def homes(first, n, labeled):
            made = {"Id": F.col("id") + first, "OverallQual": F.col("id") % 10, "SalePrice": F.expr(TRUE_PRICE)}
            return spark.range(n).select(*[made.get(c, F.lit(None)).cast(t).alias(c) for c, t in SPEC.columns if labeled or c != "SalePrice"],
                                         F.lit("made-up").alias("source_file"), F.timestamp_seconds(F.lit(1_700_000_000)).alias("loaded_at"))

        homes(0, 400, True).write.parquet(f"{tmp_path}/sold_homes.parquet")
        sales = homes(1000, 20, False)
        sales.union(sales.where("Id = 1003")).write.parquet(f"{tmp_path}/unsold_homes.parquet")
        catalog_frame(spark, SPEC).write.parquet(f"{tmp_path}/home_columns.parquet")
        (spark.range(10).select((F.col("id") + 1000).alias("Id"), F.expr(TRUE_PRICE).alias("SalePrice"), F.timestamp_seconds(F.lit(1)).alias("recorded_at"))
         .union(spark.sql("SELECT 1009L, CAST(NULL AS INT), timestamp_seconds(2)")).write.parquet(f"{tmp_path}/sale_outcomes.parquet"))
        spark.createDataFrame(runs, "run_id string, Id bigint, SalePrice double").write.parquet(f"{tmp_path}/price_submissions.parquet")
        return str(tmp_path)
    return make


def test_an_earlier_run_that_is_as_good_keeps_its_prices(spark, market):
    root = market([("r1", 1001, 1.0), ("r2", 1001, 60_000.0), ("r2", 1015, 7.0), ("r2", 5000, 8.0)])
    new = {r.Id: r.SalePrice for r in predict_sale_prices(spark, root).collect()}
    found = {r.Id: (r.SalePrice, r.run_id) for r in releases.release_prices(spark, root).collect()}
    assert found == {i: (p, None) for i, p in new.items()} | {1001: (60_000.0, "r2"), 1015: (7.0, "r2")}


def test_without_an_earlier_run_new_prices_are_released(spark, market, scratch):
    release = releases.write_release(spark, market([]), scratch)
    assert (release.kept_run, release.graded, release.new_rmse) == (None, 0, None)


def test_a_model_does_not_depend_on_how_its_rows_lie(spark):
    rows = spark.range(60_000).select(F.col("id").alias("Id"), *[
        (F.xxhash64("id", F.lit(f)) % 1000).cast("int").alias(f) for f in SPEC.features]).withColumn("SalePrice", F.col("GrLivArea") * 50 + F.col("LotArea"))
    fitted = [models.fit(r, SPEC, "forest", numTrees=3) for r in (rows.coalesce(1), rows.repartition(7).sort("GrLivArea"))]
    assert models.debug_text(fitted[0]).split("\n", 1)[1] == models.debug_text(fitted[1]).split("\n", 1)[1]
    assert models.dealt(rows).rdd.getNumPartitions() == 7
