"""Model jobs: exact trees against brute force, and the laws every fitted model must keep."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from exact_trees import boosted, grow, midpoints, predict, predict_boosted
from pricewise.housing import COARSE_FEATURES
from pricewise.operators import models
from pricewise.operators.evaluate import truth_prices
from pricewise.operators.versions import latest_rows
from pricewise.plans import grading, modeling
from pricewise.spec import TableSpec


def _coarse_inputs(spark, root):
    sold = spark.read.parquet(f"{root}/sold_homes.parquet")
    filled = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in COARSE_FEATURES]
    agg = (sold.select(*filled, F.coalesce("SalePrice", F.lit(0)).cast("double").alias("y"))
           .groupBy(*COARSE_FEATURES).agg(F.sum("y").alias("s"), F.count(F.lit(1)).alias("n")).collect())
    x = np.array([[r[c] for c in COARSE_FEATURES] for r in agg], dtype=float)
    s = np.array([r.s for r in agg])
    n = np.array([r.n for r in agg], dtype=float)
    cands = [midpoints(x[:, j]) for j in range(x.shape[1])]
    listed = latest_rows(spark.read.parquet(f"{root}/unsold_homes.parquet"), "Id", "loaded_at",
                         list(COARSE_FEATURES)).collect()
    rows = {r.Id: [float(r[c] or 0) for c in COARSE_FEATURES] for r in listed}
    return x, s, n, cands, rows


def _close(got, want, rel=1e-9):
    assert got.keys() == want.keys()
    worst = max(abs(got[k] - want[k]) / max(1.0, abs(want[k])) for k in want)
    assert worst <= rel, worst


def test_coarse_tree_matches_exact_rule(spark, sf01):
    x, s, n, cands, rows = _coarse_inputs(spark, sf01)
    tree = grow(x, s, n, cands)
    want = {k: predict(tree, v) for k, v in rows.items()}
    got = {r.Id: r.SalePrice for r in modeling.fit_tree_on_coarse_features(spark, sf01).collect()}
    _close(got, want)


def test_coarse_boosting_matches_exact_rule(spark, sf01):
    x, s, n, cands, rows = _coarse_inputs(spark, sf01)
    trees = boosted(x, s, n, cands)
    want = {k: predict_boosted(trees, v) for k, v in rows.items()}
    got = {r.Id: r.SalePrice for r in modeling.boosted_trees_on_coarse_features(spark, sf01).collect()}
    _close(got, want, rel=1e-7)


@pytest.fixture(scope="module")
def quality(spark, sf01):
    truth = truth_prices(spark.read.parquet(f"{sf01}/sale_outcomes.parquet"))
    base = grading.baseline_grade(spark, sf01).first().rmse

    def ratio(pred):
        r = pred.join(truth, "Id").agg(F.sqrt(F.avg((F.col("SalePrice") - F.col("truth")) ** 2))).first()[0]
        return r / base
    return ratio


@pytest.fixture(scope="module")
def label_range(spark, sf01):
    r = spark.read.parquet(f"{sf01}/sold_homes.parquet").agg(
        F.min(F.coalesce("SalePrice", F.lit(0))), F.max(F.coalesce("SalePrice", F.lit(0)))).first()
    return r[0], r[1]


@pytest.mark.parametrize("job", ["predict_sale_prices", "predict_with_mean_fill", "predict_with_indexed_features",
                                 "fit_chained_model"])
def test_single_tree_jobs(spark, sf01, quality, label_range, job):
    out = getattr(modeling, job)(spark, sf01)
    rows = out.collect()
    listed = spark.read.parquet(f"{sf01}/unsold_homes.parquet").select("Id").distinct().count()
    assert len(rows) == len({r.Id for r in rows}) == listed
    prices = {r.SalePrice for r in rows}
    assert len(prices) <= 32
    assert all(label_range[0] <= p <= label_range[1] for p in prices)
    assert quality(out) <= 0.8


@pytest.mark.parametrize("job", ["fit_random_forest", "fit_boosted_trees", "fit_linear"])
def test_other_models(spark, sf01, quality, label_range, job):
    out = getattr(modeling, job)(spark, sf01)
    assert out.count() == out.select("Id").distinct().count()
    if job == "fit_random_forest":
        lo, hi = out.agg(F.min("SalePrice"), F.max("SalePrice")).first()
        assert label_range[0] <= lo and hi <= label_range[1]
    assert quality(out) <= 0.8


def test_linear_agrees_with_least_squares(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3))
    y = 3.0 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.1, size=400)
    rows = [(i, float(y[i]), *map(float, x[i])) for i in range(400)]
    spec = TableSpec(columns=(("Id", "int"), ("y", "double"), ("a", "double"), ("b", "double"), ("c", "double")),
                     key="Id", label="y", features=("a", "b", "c"))
    df = spark.createDataFrame(rows, spec.schema())
    pred = {r.Id: r.prediction for r in models.score(models.fit(df, spec, "linear"), df).collect()}
    design = np.column_stack([np.ones(400), x])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    want = design @ coef
    assert max(abs(pred[i] - want[i]) / abs(want[i]) for i in range(400)) < 1e-3


def test_leaf_table_laws(spark, sf01, label_range):
    leaves = modeling.fit_decision_tree(spark, sf01).collect()
    rows = spark.read.parquet(f"{sf01}/sold_homes.parquet").count()
    paths = [r.leaf for r in leaves]
    assert len(leaves) <= 32
    assert sum(r.n for r in leaves) == rows and min(r.n for r in leaves) >= 1
    assert not any(a != b and b.startswith(a) for a in paths for b in paths)
    assert all(r.depth == len(r.leaf) for r in leaves)
    assert all(label_range[0] <= r.prediction <= label_range[1] for r in leaves)


def test_boosted_model_description_laws(spark, sf01):
    nodes = modeling.describe_model(spark, sf01).collect()
    rows = spark.read.parquet(f"{sf01}/sold_homes.parquet").count()
    by = {(r.tree, r.node): r for r in nodes}
    assert {r.tree for r in nodes} == set(range(10))
    for r in nodes:
        assert r.weight == (1.0 if r.tree == 0 else 0.1)
        assert len(r.node) <= 5
        if r.node == "":
            assert r.n == rows
        if r.feature is not None:
            left, right = by[(r.tree, r.node + "L")], by[(r.tree, r.node + "R")]
            assert left.n + right.n == r.n and r.prediction is None
        else:
            assert r.prediction is not None and (r.tree, r.node + "L") not in by


def test_chained_model_scores_raw_rows_like_filled_rows(spark, sf01, scratch):
    spec_rows = spark.read.parquet(f"{sf01}/sold_homes.parquet")
    from pricewise.sources.tables import catalog_spec
    spec = catalog_spec(spark, sf01)
    model = models.fit(models.training_rows(spec_rows, spec), spec, "tree")
    model.write().save(f"{scratch}/m")
    from pyspark.ml import PipelineModel
    again = PipelineModel.load(f"{scratch}/m")
    listed = spark.read.parquet(f"{sf01}/unsold_homes.parquet")
    raw = {(r.Id, r.loaded_at): r.prediction for r in again.transform(listed).collect()}
    filled = {(r.Id, r.loaded_at): r.prediction
              for r in model.transform(listed.na.fill(0, list(spec.features))).collect()}
    assert raw == filled


def test_indexed_tree_accepts_unseen_values(spark):
    spec = TableSpec(columns=(("Id", "int"), ("q", "int"), ("z", "int"), ("y", "double")),
                     key="Id", label="y", features=("q", "z"))
    train = spark.createDataFrame([(i, i % 3, i, float(10 * (i % 3))) for i in range(60)], spec.schema())
    model = models.fit(train, spec, "tree", index=True)
    new = spark.createDataFrame([(1, 7, 5, None)], spec.schema())
    assert models.score(model, new).count() == 1


def test_comparisons(spark, sf01):
    cmp = {r.model: r for r in modeling.compare_models(spark, sf01).collect()}
    assert set(cmp) == {"decision_tree", "random_forest", "boosted_trees"}
    assert len({r.n for r in cmp.values()}) == 1
    fills = {r.fill: r for r in modeling.compare_fill_strategies(spark, sf01).collect()}
    assert set(fills) == {"zero", "mean"} and fills["zero"].n == fills["mean"].n
    res = modeling.holdout_residuals(spark, sf01)
    r = res.agg(F.sqrt(F.avg(F.col("residual") ** 2)), F.count(F.lit(1)),
                F.count_distinct("prediction"), F.max(F.abs(F.col("residual") - (F.col("label") - F.col("prediction"))))).first()
    assert r[1] == cmp["decision_tree"].n and r[2] <= 32 and r[3] == 0
    # The training mean's error on the same holdout is the bar every model must clear.
    from pricewise.operators.prepare import holdout_flag
    sold = spark.read.parquet(f"{sf01}/sold_homes.parquet").withColumn("h", holdout_flag(42)).withColumn(
        "y", F.coalesce("SalePrice", F.lit(0)).cast("double"))
    m = sold.where(~F.col("h")).agg(F.avg("y")).first()[0]
    bar = sold.where("h").agg(F.sqrt(F.avg((F.col("y") - m) ** 2))).first()[0]
    assert all(v.rmse <= 0.8 * bar for v in list(cmp.values()) + list(fills.values()))


def test_tree_text_names_features(spark, sf01):
    lines = [r.text for r in modeling.describe_tree_text(spark, sf01).orderBy("line_no").collect()]
    assert lines[0].startswith("DecisionTreeRegressionModel")
    assert any("GrLivArea" in ln for ln in lines) and not any("feature " in ln for ln in lines[1:])
    assert sum("Predict:" in ln for ln in lines) == modeling.fit_decision_tree(spark, sf01).count()
