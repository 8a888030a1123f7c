"""Jobs that tell how far prices and runs can be trusted: price ranges, explanations, and the luck in a run's error."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.predicates import squared_error, valid_prediction
from ..housing import LOADED_AT
from ..operators import models
from ..operators.bootstrap import compare_runs
from ..operators.evaluate import TRUTH, truth_prices
from ..operators.intervals import learn_bands
from ..operators.shapley import contributions
from ..operators.versions import latest_rows
from ..session import fresh_dir
from ..sources.tables import OUTCOMES, SUBMISSIONS, table
from .modeling import _inputs, current_listings, price_listings
from .validation import FOLDS, _assembled


def price_intervals(spark: SparkSession, root: str, share: float = 0.9, seed: int = 42) -> DataFrame:
    """Every listing's price with a range (low, high) that holds its true price nine times out of ten.

    The tree is fitted once for each fifth of the homes, on all others, and prices that fifth's current records.  The
    errors found there give the range around the price of the pricing job's own tree.  All trees are fitted on the same kept
    rows; of the current records only price and error are kept.
    """
    spec, sold, listed = _inputs(spark, root)
    fold = F.pmod(F.xxhash64(F.lit(seed), spec.key), F.lit(FOLDS))
    with _assembled(sold, spec) as rows:
        tree, fitted = models.estimator("tree", spec.label), {}
        for i in range(FOLDS):
            others = rows.where(fold != i)
            if not others.isEmpty():
                fitted[i] = tree.fit(others)
        if not fitted:
            raise ValueError("cannot learn price ranges: all rows belong to homes of one fold")
        stages, _ = models.preparation_stages(spec.features)
        pricing = PipelineModel([*stages, tree.fit(rows)])
    current = latest_rows(sold, spec.key, LOADED_AT, [spec.label, *spec.features], wide=True).where(F.col(spec.label).isNotNull())
    unseen = PipelineModel(stages).transform(current).select(spec.label, models.FEATURES, fold.alias("fold"))
    for i, model in fitted.items():
        unseen = model.setPredictionCol(f"by_{i}").transform(unseen)
    own = F.coalesce(*[F.when(F.col("fold") == i, F.col(f"by_{i}")) for i in fitted])
    unseen = unseen.select(own.alias(models.PREDICTION), spec.label).where(F.col("fold").isin(*fitted)).persist()
    try:
        bands = learn_bands(unseen, models.PREDICTION, spec.label, share)
    finally:
        unseen.unpersist()
    prices = price_listings(pricing, listed, spec)
    low, high = bands.range(F.col(spec.label))
    return prices.select(spec.key, spec.label, low.alias("low"), high.alias("high"))


def explain_prices(spark: SparkSession, root: str) -> DataFrame:
    """How many dollars each feature adds to the average price, or takes from it, for every listing.

    One row for each listing and feature that the pricing job's tree uses; a listing's contributions and the average
    (base_price) add up to its price.
    """
    spec, sold, listed = _inputs(spark, root)
    model = models.fit(models.training_rows(sold, spec), spec, "tree")
    nodes = models.tree_nodes(spark, model, fresh_dir(spark, "models") + "/explained", spec.features).collect()
    base, parts = contributions(nodes)
    scored = models.score(model, current_listings(listed, spec))
    each = [F.struct(F.lit(feature).alias("feature"), part.alias("contribution")) for feature, part in parts.items()]
    none = F.array().cast("array<struct<feature:string,contribution:double>>")
    return scored.select(spec.key, F.inline(F.array(*each) if each else none), F.lit(base).alias("base_price"),
                         F.col(models.PREDICTION).alias(spec.label))


def run_difference_confidence(spark: SparkSession, root: str) -> DataFrame:
    """How much each run's error differs from that of the run before, and the range in which luck alone may put it.

    Both errors are taken over the listings that both runs priced and whose true price is known.  A range (low, high) that
    holds 0 means that the difference may be due to which homes were sold.
    """
    runs = table(spark, root, SUBMISSIONS)
    named = runs.select("run_id").distinct().withColumn("next_run_id", F.lead("run_id").over(Window.orderBy("run_id")))
    prices = runs.where(valid_prediction()).groupBy("run_id", "Id").agg(F.avg("SalePrice").alias("price"))
    truth = truth_prices(table(spark, root, OUTCOMES))
    errors = prices.join(truth, "Id").join(named, "run_id").withColumn("error", squared_error("price", TRUTH))
    # Each price counts for its own run and, as the price before, for the next one.
    roles = F.inline(F.array(F.struct(F.col("run_id").alias("run_id"), F.col("error").alias("now"), F.lit(None).cast("double").alias("before")),
                             F.struct(F.col("next_run_id").alias("run_id"), F.lit(None).cast("double").alias("now"), F.col("error").alias("before"))))
    pairs = (errors.select("Id", roles).where("run_id IS NOT NULL").groupBy("run_id", "Id")
             .agg(F.max("now").alias("now"), F.max("before").alias("before")).where("now IS NOT NULL AND before IS NOT NULL"))
    compared = named.where("next_run_id IS NOT NULL").select(F.col("next_run_id").alias("run_id"), F.col("run_id").alias("previous_run_id"))
    return compared.join(compare_runs(pairs, "Id"), "run_id", "left").select(
        "run_id", "previous_run_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "rmse_difference", "low", "high")
