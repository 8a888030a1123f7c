"""Fits from stored sums against full fits, and the price index against a plain least-squares solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.housing import housing_spec
from pricewise.operators.moments import SUMS, linear_fit, matrix, moments
from pricewise.plans import market
from pricewise.spec import catalog_frame

SPEC = housing_spec()


def test_sums_can_be_added_and_withdrawn(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(2000, 30, (600, 3))
    y = x @ [3.0, -2.0, 0.5] + 7 + draw.normal(0, 1, 600)
    rows = spark.createDataFrame([(*map(float, r), float(t), f"file {i % 3}") for i, (r, t) in enumerate(zip(x, y))], "a double, b double, c double, y double, f string")
    parts = {r.f: matrix(r[SUMS]) for r in moments(rows.repartition(5), [F.col(c) for c in "abcy"], ["f"]).collect()}
    full = lambda keep: np.linalg.lstsq(np.c_[np.ones(keep.sum()), x[keep]], y[keep], rcond=None)[0]
    every, without = np.ones(600, bool), np.arange(600) % 3 != 1
    assert linear_fit(sum(parts.values())) == pytest.approx(full(every), rel=1e-6)
    assert linear_fit(sum(parts.values()) - parts["file 1"]) == pytest.approx(full(without), rel=1e-6)


@pytest.fixture(scope="module")
def sales(spark, tmp_path_factory):
    """Made-up sales over seven months, some delivered twice or without a price; the last file's prices are too high."""
    def save(factor=1):
        root = str(tmp_path_factory.mktemp("market"))
        made = {"Id": F.col("id"), "OverallQual": F.col("id") % 10 + 1, "GrLivArea": F.when(F.col("id") % 7 > 0, 40 * (F.col("id") % 11)),
                "TotRmsAbvGrd": 2 * (F.col("id") % 10 + 1), "YrSold": F.when(F.col("id") % 60 > 0, F.lit(2020) + F.col("id") % 7 % 2), "MoSold": F.col("id") % 7 + 1}
        price = F.exp(11 + made["OverallQual"] / 10 + F.col("id") % 7 / 20 + F.xxhash64("id") % 100 / 1000) * F.when(made["MoSold"] == 5, factor).otherwise(1)
        made["SalePrice"] = F.when(F.col("id") % 45 > 0, F.when(F.col("id") >= 560, 3 * price).otherwise(price))
        rows = spark.range(0, 600, 1, 3).select("id", *[made.get(c, F.lit(None)).cast(t).alias(f"_{c}") for c, t in SPEC.columns])
        rows = rows.select(*[F.col(c).alias(c[1:]) for c in rows.columns if c != "id"], F.concat(F.col("id"), F.lit("/file "), F.floor(F.col("id") / 80)).alias("source_file"),
                           F.timestamp_seconds(F.lit(1_700_000_000)).alias("loaded_at"))
        rows.union(rows.where("Id % 5 = 0")).write.parquet(f"{root}/sold_homes.parquet")
        rows.drop("SalePrice").where("Id < 50").write.parquet(f"{root}/unsold_homes.parquet")
        catalog_frame(spark, SPEC).write.parquet(f"{root}/home_columns.parquet")
        return root
    return save


def test_index_equals_plain_least_squares_and_follows_one_month(spark, sales):
    root = sales()
    found = {(r.YrSold, r.MoSold): r for r in market.house_price_index(spark, root).collect()}
    homes = spark.read.parquet(f"{root}/sold_homes.parquet").distinct().where("SalePrice > 0 AND YrSold IS NOT NULL").toPandas()
    months = sorted(set(zip(homes.YrSold, homes.MoSold)))
    features = homes[[f for f in SPEC.features if f not in market.MONTH]].fillna(0).to_numpy(float)
    levels = np.array([[m == month for month in months] for m in zip(homes.YrSold, homes.MoSold)], float)
    level = np.linalg.lstsq(np.c_[levels, features / 1000], np.log(homes.SalePrice.to_numpy(float)), rcond=None)[0][:len(months)]
    assert sorted(found) == months and sum(r.homes for r in found.values()) == len(homes)
    assert [found[m].price_index for m in months] == pytest.approx(100 * np.exp(level - level[0]), rel=1e-6)
    dearer = {(r.YrSold, r.MoSold): r.price_index for r in market.house_price_index(spark, sales(2)).collect()}
    for month, r in found.items():
        assert dearer[month] == pytest.approx(r.price_index * (2 if month[1] == 5 else 1), rel=1e-4)


def test_a_bad_feed_stands_out(spark, sales):
    rows = {r.feed: r for r in market.feed_influence(spark, sales()).collect()}
    assert sum(r.n for r in rows.values()) == 720
    assert max(rows, key=lambda f: abs(rows[f].mean_change)) == "file 7"
