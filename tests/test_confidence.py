"""Price ranges, explanations and run comparisons against plain versions of their definitions."""

import math
import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.housing import housing_spec
from pricewise.operators import models
from pricewise.operators.bootstrap import compare_runs
from pricewise.operators.intervals import learn_bands
from pricewise.operators.shapley import contributions, product_contributions
from pricewise.plans import confidence
from pricewise.plans.modeling import predict_sale_prices
from pricewise.spec import catalog_frame

FEATURES = ("a", "b", "c", "d")


def known(nodes, tree, row, features, at=""):
    """A tree's mean answer for a row of which only ``features`` are known."""
    node = nodes[tree, at]
    if node.feature is None:
        return node.prediction * node.weight
    if node.feature in features:
        return known(nodes, tree, row, features, at + ("L" if (row[node.feature] or 0) <= node.threshold else "R"))
    return sum(nodes[tree, at + side].n / node.n * known(nodes, tree, row, features, at + side) for side in "LR")


@pytest.mark.parametrize("kind", ["tree", "boosted"])
def test_contributions_equal_the_mean_over_all_orders(spark, scratch, kind):
    draw = random.Random(4)
    rows = [tuple(draw.choice([None, *range(8)]) for _ in FEATURES) for _ in range(400)]
    rows = [(*r, sum((x or 0) * w for x, w in zip(r, (9, 5, 2, 1))) + (r[0] or 0) * (r[1] or 0) % 7) for r in rows]
    train = spark.createDataFrame(rows, "a int, b int, c int, d int, y int")
    stages, vector = models.preparation_stages(FEATURES)
    fitted = models.Pipeline(stages=[*stages, models.estimator(kind, "y", vector, **({"maxIter": 3} if kind == "boosted" else {}))]).fit(train)
    table = models.tree_nodes(spark, fitted, f"{scratch}/model", FEATURES).collect()
    nodes = {(n.tree, n.node): n for n in table}
    base, parts = contributions(table)
    trees = {n.tree for n in table}
    value = lambda row, features: sum(known(nodes, t, row, features) for t in trees)
    orders = list(permutations(parts))
    for row in fitted.transform(train.limit(25)).select(*FEATURES, "prediction", *[p.alias(f"_{f}") for f, p in parts.items()]).collect():
        assert base + sum(row[f"_{f}"] for f in parts) == pytest.approx(row.prediction)
        for f in parts:
            gains = [value(row, {*o[:o.index(f)], f}) - value(row, set(o[:o.index(f)])) for o in orders]
            assert row[f"_{f}"] == pytest.approx(sum(gains) / len(gains), abs=1e-9)
    assert base == pytest.approx(value({}, set()))


def test_a_factor_that_is_certain_adds_nothing():
    assert product_contributions(8.0, [1.0, 0.25], [True, True]) == [0.0, 6.0]
    assert product_contributions(8.0, [0.5], [False]) == [-4.0]


def test_ranges_hold_their_share_in_every_band(spark):
    draw = np.random.default_rng(2)
    price = draw.uniform(100, 1000, 20_000)
    truth = price + draw.normal(0, price / 5)  # errors grow with the price
    rows = spark.createDataFrame([(float(p), float(t)) for p, t in zip(price, truth)], "p double, t double")
    seen, new = rows.where(F.xxhash64("p") % 2 == 0), rows.where(F.xxhash64("p") % 2 != 0)
    bands = learn_bands(seen, "p", "t")
    assert len(bands.errors) == 10
    low, high = bands.range(F.col("p"))
    held = F.avg(F.col("t").between(low, high).cast("int"))
    for r in new.groupBy((F.col("p") > 500).alias("dear")).agg(held.alias("held"), F.min(F.least(low, F.col("p") - low, high - F.col("p"))).alias("least")).collect():
        assert 0.87 < r.held < 0.93 and r.least >= 0
    same = learn_bands(rows.limit(500).withColumn("p", F.lit(5.0)), "p", "t")
    assert len(same.errors) == 1
    with pytest.raises(ValueError, match="known price"):
        learn_bands(rows.limit(0), "p", "t")


def test_luck_in_a_difference_equals_draws_of_single_keys(spark):
    draw = np.random.default_rng(8)
    now, before = draw.exponential(4, 3000), draw.exponential(5, 3000)
    pairs = spark.createDataFrame([("r", i, float(a), float(b)) for i, (a, b) in enumerate(zip(now, before))], "run_id string, Id bigint, now double, before double")
    found = compare_runs(pairs, "Id").first()
    drawn = draw.integers(0, 3000, (5000, 3000))
    low, high = np.quantile(np.sqrt(now[drawn].mean(axis=1)) - np.sqrt(before[drawn].mean(axis=1)), (0.025, 0.975))
    assert found.n == 3000 and found.rmse_difference == pytest.approx(math.sqrt(now.mean()) - math.sqrt(before.mean()))
    assert abs(found.low - low) < (high - low) / 10 and abs(found.high - high) < (high - low) / 10
    again = compare_runs(pairs.repartition(7), "Id").first()
    assert again.low == pytest.approx(found.low) and again.high == pytest.approx(found.high)


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """Made-up homes whose price follows their quality, listings with repeats, and three runs of prices."""
    root, spec = str(tmp_path_factory.mktemp("confidence")), housing_spec()

    def homes(first, n, labeled):
        made = {"Id": F.col("id") + first, "OverallQual": F.col("id") % 10 + 1, "GrLivArea": F.when(F.col("id") % 7 > 0, 50 * (F.col("id") % 11))}
        made["SalePrice"] = F.when(F.col("id") % 50 > 0, made["OverallQual"] * 10_000 + F.col("id") % 997)
        rows = spark.range(0, n, 1, 2).select("id", *[made.get(c, F.lit(None)).cast(t).alias(f"_{c}") for c, t in spec.columns if labeled or c != "SalePrice"])
        rows = rows.select(*[F.col(c).alias(c[1:]) for c in rows.columns if c != "id"], F.lit("made-up").alias("source_file"),
                           F.timestamp_seconds(F.lit(1_700_000_000)).alias("loaded_at"))
        return rows.union(rows.where("Id % 5 = 0"))

    homes(0, 2000, True).write.parquet(f"{root}/sold_homes.parquet")
    homes(10_000, 60, False).write.parquet(f"{root}/unsold_homes.parquet")
    catalog_frame(spark, spec).write.parquet(f"{root}/home_columns.parquet")
    spark.createDataFrame([(1, 10, 1), (1, 20, 2), (2, 10, 1), (3, 5, 1), (3, None, 2)], "Id bigint, SalePrice int, t int").select(
        "Id", "SalePrice", F.timestamp_seconds("t").alias("recorded_at")).write.parquet(f"{root}/sale_outcomes.parquet")
    runs = [("r1", 1, 21.0), ("r1", 2, 13.0), ("r1", 3, 5.0), ("r2", 1, 20.0), ("r2", 1, 24.0), ("r2", 2, math.nan), ("r2", None, 1.0), ("r3", 2, 10.0)]
    spark.createDataFrame(runs, "run_id string, Id bigint, SalePrice double").write.parquet(f"{root}/price_submissions.parquet")
    return root


def test_ranges_and_explanations_fit_the_prices_of_the_pricing_job(spark, market):
    prices = {r.Id: r.SalePrice for r in predict_sale_prices(spark, market).collect()}
    ranges = confidence.price_intervals(spark, market).collect()
    assert {r.Id: r.SalePrice for r in ranges} == prices and len(ranges) == len(prices) == 60
    assert all(0 <= r.low <= r.SalePrice <= r.high for r in ranges)
    explained = confidence.explain_prices(spark, market).collect()
    assert len({(r.Id, r.feature) for r in explained}) == len(explained) and len({r.base_price for r in explained}) == 1
    for key, price in prices.items():
        mine = [r for r in explained if r.Id == key]
        assert sum(r.contribution for r in mine) + mine[0].base_price == pytest.approx(price) and mine[0].SalePrice == price


def test_all_trees_of_the_ranges_are_fitted_on_rows_that_are_dealt_once(spark, market, monkeypatch):
    deal, dealt = models.dealt, []
    monkeypatch.setattr(models, "dealt", lambda rows: dealt.append(rows.columns) or deal(rows))
    assert confidence.price_intervals(spark, market).count() == 60
    assert len(dealt) == 1


def test_runs_are_compared_over_shared_homes(spark, market):
    second, third = sorted(confidence.run_difference_confidence(spark, market).collect())
    # r1 and r2 share home 1 (truth 20): errors 1 and 2.  r2 and r3 share none.
    assert tuple(second) == ("r2", "r1", 1, 1.0, 1.0, 1.0)
    assert tuple(third) == ("r3", "r2", 0, None, None, None)
