"""Releasing new prices only where revealed sales show that they are better."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.predicates import squared_error, valid_prediction
from ..operators import models
from ..operators.evaluate import TRUTH, latest_run, truth_prices
from ..session import fresh_dir
from ..sources.sinks import read_predictions, write_run
from ..sources.tables import OUTCOMES, SUBMISSIONS, table
from .modeling import _inputs, price_listings


class Release(NamedTuple):
    """A release: where its prices were written, and what decided between new and earlier ones.

    ``kept_run`` is the earlier run whose prices stay, or None if the new ones were released.  Both
    errors are over the same ``graded`` homes, and None where there is no such home.
    """

    path: str
    kept_run: str | None
    new_rmse: float | None
    old_rmse: float | None
    graded: int
    candidates: str


def write_release(spark: SparkSession, root: str, out_root: str, run_id: str | None = None) -> Release:
    """Retrain the regression tree and write its prices as a new run, unless the latest run's are as good.

    Both are graded on the homes that both priced and whose sale price is known, each counting once.
    If the latest run is at least as close, its prices are written again, and only homes that it
    did not price get a new one.  An existing run is refused and left as it is.
    """
    spec, sold, listed = _inputs(spark, root)
    runs = table(spark, root, SUBMISSIONS)
    last = latest_run(runs)
    old = (runs.where((F.col("run_id") == F.lit(last)) & valid_prediction())
           .groupBy("Id").agg(F.avg("SalePrice").alias("old_price")))
    new = price_listings(models.fit(models.training_rows(sold, spec), spec, "tree"), listed, spec)
    # Written once: the grades and the release read the same prices.
    candidates = fresh_dir(spark, "candidate_prices")
    (new.withColumnRenamed(spec.label, "new_price").join(old, "Id", "left").join(truth_prices(table(spark, root, OUTCOMES)), "Id", "left")
     .write.parquet(candidates))
    prices = spark.read.parquet(candidates)
    error = lambda price: F.sqrt(F.avg(squared_error(price, TRUTH)))
    graded, new_rmse, old_rmse = prices.where(f"old_price IS NOT NULL AND {TRUTH} IS NOT NULL").agg(
        F.count(F.lit(1)), error("new_price"), error("old_price")).first()
    kept = last if graded and not new_rmse < old_rmse else None
    price = F.coalesce("old_price", "new_price") if kept is not None else F.col("new_price")
    path = write_run(prices.select("Id", price.alias("SalePrice")), out_root, "Id", run_id)
    return Release(path, kept, new_rmse, old_rmse, graded, candidates)


def release_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every listing's released price, and the earlier run that it was kept from (null for a new price)."""
    release = write_release(spark, root, fresh_dir(spark, "predictions"))
    kept = spark.read.parquet(release.candidates).where("old_price IS NOT NULL").select("Id", F.lit(release.kept_run).cast("string").alias("run_id"))
    return read_predictions(spark, release.path).join(kept, "Id", "left")
