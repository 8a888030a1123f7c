"""Jobs that train models on sold homes and price listings, compare and inspect them.

Training rows are every sale row, repeats included, with missing features and labels read as
0, as the pricing job reads them.  Listings are priced from each key's latest row (greatest load
time).  Only fitted models reach the Spark driver; scoring is a parallel projection.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..housing import COARSE_FEATURES, LOADED_AT
from ..operators import models
from ..operators.evaluate import submission_shape
from ..operators.prepare import split
from ..operators.versions import latest_rows
from ..session import fresh_dir
from ..sources.conform import conform
from ..sources.sinks import read_predictions, write_run
from ..sources.tables import LISTED, SOLD, catalog_spec, table

MODEL_NAMES = {"tree": "decision_tree", "forest": "random_forest", "boosted": "boosted_trees"}


def _inputs(spark, root):
    spec = catalog_spec(spark, root)
    sold = conform(table(spark, root, SOLD), spec.schema(labeled=True), keep=(LOADED_AT,))
    listed = conform(table(spark, root, LISTED), spec.schema(labeled=False), keep=(LOADED_AT,))
    return spec, sold, listed


def current_listings(listed: DataFrame, spec) -> DataFrame:
    """One row per listing key: its latest delivery, features only."""
    return latest_rows(listed, spec.key, LOADED_AT, list(spec.features), wide=True)


def price_listings(model: PipelineModel, listed: DataFrame, spec) -> DataFrame:
    """(key, label name holding the price) for every current listing."""
    return submission_shape(models.score(model, current_listings(listed, spec)), spec)


def _fit_and_price(spark, root, kind="tree", fill="zero", index=False):
    spec, sold, listed = _inputs(spark, root)
    model = models.fit(models.training_rows(sold, spec, fill_label=True), spec, kind, fill, index)
    return price_listings(model, listed, spec)


def write_prediction_run(spark: SparkSession, root: str, out_root: str, run_id: str | None = None) -> str:
    """Fit the regression tree on sold homes, price every listing, and return the path of the written run.

    The prediction file (``Id,SalePrice``, one headered CSV sorted by key) goes to the new folder
    ``run_id=<run id>`` under ``out_root``; an existing run is refused and left as it is.
    """
    return write_run(_fit_and_price(spark, root), out_root, catalog_spec(spark, root).key, run_id)


def predict_sale_prices(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The pricing job: every listing's price by the tree, read back from the written prediction run."""
    return read_predictions(spark, write_prediction_run(spark, root, out_root or fresh_dir(spark, "predictions")))


def fit_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    """The default tree's leaves: path from the root, depth, training rows, predicted price."""
    spec, sold, _ = _inputs(spark, root)
    model = models.fit(models.training_rows(sold, spec, fill_label=True), spec, "tree")
    nodes = models.tree_nodes(spark, model, fresh_dir(spark, "models") + "/tree", spec.features)
    return (nodes.where(F.col("feature").isNull())
            .select(F.col("node").alias("leaf"), F.length("node").cast("int").alias("depth"), "n", "prediction"))


def describe_tree_text(spark: SparkSession, root: str) -> DataFrame:
    """The default tree as indented split/leaf text, one row per line (line_no, text)."""
    spec, sold, _ = _inputs(spark, root)
    model = models.fit(models.training_rows(sold, spec, fill_label=True), spec, "tree")
    lines = models.debug_text(model, spec.features).splitlines()
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no int, text string")


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Listings priced by the default 20-tree random forest."""
    return _fit_and_price(spark, root, "forest")


def fit_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Listings priced by the default 10-round boosted trees."""
    return _fit_and_price(spark, root, "boosted")


def fit_linear(spark: SparkSession, root: str) -> DataFrame:
    """Listings priced by an ordinary least-squares fit on the 32 features."""
    return _fit_and_price(spark, root, "linear")


def predict_with_mean_fill(spark: SparkSession, root: str) -> DataFrame:
    """Listings priced by the tree, missing features filled with training means."""
    return _fit_and_price(spark, root, "tree", fill="mean")


def predict_with_indexed_features(spark: SparkSession, root: str) -> DataFrame:
    """Listings priced by the tree with few-valued features treated as categories."""
    return _fit_and_price(spark, root, "tree", index=True)


def fit_chained_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """One saved model (fill, assemble, tree) that prices raw listing rows directly.

    The fitted pipeline is saved, reloaded with stock ``PipelineModel.load`` and applied to the
    raw current listing rows, so the prices come from the reloaded model.
    """
    spec, sold, listed = _inputs(spark, root)
    model = models.fit(models.training_rows(sold, spec, fill_label=True), spec, "tree")
    model_path = model_path or fresh_dir(spark, "models") + "/chained"
    model.write().save(model_path)
    reloaded = PipelineModel.load(model_path)
    current = latest_rows(listed, spec.key, LOADED_AT, [c for c in listed.columns if c != spec.key], wide=True)
    return submission_shape(reloaded.transform(current), spec)


def holdout_residuals(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Holdout rows of a seeded 80/20 split with label, tree prediction and residual."""
    spec, train, hold = _split_filled_raw(spark, root, seed)
    model = models.fit(train, spec, "tree")
    scored = models.score(model, hold)
    return scored.select(spec.key, LOADED_AT, F.col(spec.label).alias("label"), "prediction",
                         (F.col(spec.label) - F.col("prediction")).alias("residual"))


def compare_models(spark: SparkSession, root: str, seed: int = 42,
                   kinds: tuple[str, ...] = ("tree", "forest", "boosted")) -> DataFrame:
    """Holdout RMSE of tree, forest and boosted trees fitted on the same training part."""
    spec, train, hold = _split_filled_raw(spark, root, seed)
    return models.compare(train, hold, spec, {MODEL_NAMES.get(k, k): {"kind": k} for k in kinds}, seed)


def compare_fill_strategies(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Holdout RMSE of the tree with zero fill and with training-mean fill, on one split.

    Mean fill learns its means from the training part only (inside the fitted pipeline).
    """
    spec, train, hold = _split_filled_raw(spark, root, seed)
    variants = {fill: {"kind": "tree", "fill": fill} for fill in ("zero", "mean")}
    return models.compare(train, hold, spec, variants, seed, name_col="fill")


def _split_filled_raw(spark, root, seed=42):
    """Split with features left raw (the pipeline fills them) and the label read as 0."""
    spec, sold, _ = _inputs(spark, root)
    rows = sold.select(spec.key, LOADED_AT, spec.label, *spec.features) \
        .withColumn(spec.label, F.coalesce(F.col(spec.label), F.lit(0)))
    train, hold = split(rows, seed=seed)
    return spec, train, hold


def describe_model(spark: SparkSession, root: str) -> DataFrame:
    """Every node of the default 10-round boosted model: splits, leaves, weights, rows."""
    spec, sold, _ = _inputs(spark, root)
    model = models.fit(models.training_rows(sold, spec, fill_label=True), spec, "boosted")
    return models.tree_nodes(spark, model, fresh_dir(spark, "models") + "/boosted", spec.features)


def fit_tree_on_coarse_features(spark: SparkSession, root: str) -> DataFrame:
    """Depth-5 tree on four few-valued features, exactly defined, pricing every listing."""
    return _coarse(spark, root, "tree")


def boosted_trees_on_coarse_features(spark: SparkSession, root: str) -> DataFrame:
    """10 boosted rounds on four few-valued features, exactly defined, pricing every listing."""
    return _coarse(spark, root, "boosted")


def _coarse(spark, root, kind):
    spec, sold, listed = _inputs(spark, root)
    model = models.fit_on_distinct_rows(sold, COARSE_FEATURES, spec.label, kind)
    current = latest_rows(listed, spec.key, LOADED_AT, list(COARSE_FEATURES))
    return submission_shape(models.score(model, current), spec)
