"""Grading of prediction runs on small made-up runs with known answers."""

import math

from pricewise.operators.evaluate import grade_runs, run_rmse, truth_prices
from pyspark.sql import functions as F


def _outcomes(spark):
    # Made-up revealed prices: id 1 corrected later, id 4's latest price is null (no truth).
    rows = [(1, 100, "2024-01-01"), (1, 110, "2024-02-01"), (2, 200, "2024-01-01"),
            (3, 300, "2024-01-01"), (4, 400, "2024-01-01"), (4, None, "2024-03-01"), (2, 200, "2024-01-01")]
    return (spark.createDataFrame(rows, "Id bigint, SalePrice int, t string")
            .select("Id", "SalePrice", F.to_timestamp("t").alias("recorded_at")))


def test_truth_is_latest_and_null_means_none(spark):
    truth = {r.Id: r.truth for r in truth_prices(_outcomes(spark)).collect()}
    assert truth == {1: 110.0, 2: 200.0, 3: 300.0}


def test_one_missing_one_extra_one_repeated(spark):
    # Made-up run: id 3 missing, id 9 extra, id 1 repeated, one NaN and one null id.
    subs = spark.createDataFrame(
        [("r", 1, 120.0), ("r", 1, 100.0), ("r", 2, 200.0), ("r", 9, 5.0), ("r", 2, float("nan")),
         ("r", None, 1.0)], "run_id string, Id bigint, SalePrice double")
    g = grade_runs(subs, truth_prices(_outcomes(spark))).first()
    assert (g.matched, g.missing, g.extra, g.duplicate, g.invalid, g.null_ids) == (2, 1, 1, 2, 1, 1)
    assert math.isclose(g.rmse, math.sqrt((10 ** 2 + 10 ** 2 + 0) / 3))
    e = run_rmse(subs, truth_prices(_outcomes(spark))).first()
    assert e.n == 3 and math.isclose(e.rmse, g.rmse)


def test_run_without_scored_rows(spark):
    subs = spark.createDataFrame([("empty", 77, 1.0), ("empty", None, None)],
                                 "run_id string, Id bigint, SalePrice double")
    g = grade_runs(subs, truth_prices(_outcomes(spark))).first()
    assert (g.matched, g.missing, g.extra, g.rmse) == (0, 3, 1, None)
    e = run_rmse(subs, truth_prices(_outcomes(spark))).first()
    assert e.n == 0 and e.rmse is None


def test_rmse_equals_the_stock_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator
    from pricewise.operators.evaluate import rmse
    rows = [(float(i), float(i % 7) * 3.5 + (i % 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = rmse(df, "label").first().rmse
    stock = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse").evaluate(df)
    assert math.isclose(ours, stock, rel_tol=1e-12)
    by = {r.g: r.n for r in rmse(df.withColumn("g", F.col("label") % 2), "label", by=["g"]).collect()}
    assert by == {0.0: 100, 1.0: 100}
