"""Model fitting, scoring and inspection with stock ``pyspark.ml`` stages.

A fitted model is a ``PipelineModel`` whose stages fill, assemble (optionally index) and
regress, so it accepts raw rows and saves and loads with no custom code.  Only the fitted
model reaches the Spark driver; training data stays distributed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler, VectorIndexer
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..spec import TableSpec

FEATURES = "features"
INDEXED = "features_indexed"
PREDICTION = "prediction"
WEIGHT = "weight"

# Shared tree settings: variance impurity, depth 5, 32 bins (at most 31 thresholds per
# feature), at least one row per child, any positive gain.
TREE_PARAMS = dict(maxDepth=5, maxBins=32, minInstancesPerNode=1, minInfoGain=0.0)

MODEL_KINDS = ("tree", "forest", "boosted", "linear")

# Tasks of a fit: small tables are spread over up to SMALL_TASKS tasks of at least LEAST_ROWS rows,
# large ones over tasks of about TASK_ROWS rows.
SMALL_TASKS, LEAST_ROWS, TASK_ROWS = 64, 10_000, 500_000


def estimator(kind: str, label: str, features: str = FEATURES, seed: int = 42, **params):
    """A regressor with the pricing job's defaults.

    tree: one regression tree.  forest: 20 trees on bootstrap samples, a third of the features
    per split.  boosted: 10 rounds, squared loss, step 0.1, every row every round.  linear:
    ordinary least squares with an intercept and no penalty.
    """
    common = dict(labelCol=label, featuresCol=features, predictionCol=PREDICTION)
    if kind == "tree":
        return DecisionTreeRegressor(**common, seed=seed, **{**TREE_PARAMS, **params})
    if kind == "forest":
        return RandomForestRegressor(**common, seed=seed, **{
            **TREE_PARAMS, "numTrees": 20, "featureSubsetStrategy": "onethird", "bootstrap": True,
            "subsamplingRate": 1.0, **params})
    if kind == "boosted":
        return GBTRegressor(**common, seed=seed, **{
            **TREE_PARAMS, "maxIter": 10, "stepSize": 0.1, "lossType": "squared",
            "subsamplingRate": 1.0, "featureSubsetStrategy": "all", **params})
    if kind == "linear":
        return LinearRegression(**common, **{"regParam": 0.0, "elasticNetParam": 0.0,
                                             "fitIntercept": True, "solver": "normal", **params})
    raise ValueError(f"unknown model kind {kind!r}; expected one of {MODEL_KINDS}")


def _q(name: str) -> str:
    return f"`{name}`"


def preparation_stages(features: Sequence[str], fill: str = "zero", index: bool = False,
                       max_categories: int = 20) -> tuple[list, str]:
    """Stages that turn raw rows into a feature vector, and the name of that vector column.

    fill "zero": a null feature reads as 0.  fill "mean": as the training mean of the feature
    (``Imputer`` over double casts, so means are not truncated).  With ``index``, features with
    at most ``max_categories`` distinct training values become categorical; values first seen
    when scoring get an extra category instead of failing.
    """
    filled = [f"{f}__in" for f in features]
    if fill == "zero":
        sql = ", ".join(f"CAST(COALESCE({_q(f)}, 0) AS DOUBLE) AS {_q(o)}" for f, o in zip(features, filled))
        stages = [SQLTransformer(statement=f"SELECT *, {sql} FROM __THIS__")]
    elif fill == "mean":
        as_double = [f"{f}__num" for f in features]
        sql = ", ".join(f"CAST({_q(f)} AS DOUBLE) AS {_q(o)}" for f, o in zip(features, as_double))
        stages = [SQLTransformer(statement=f"SELECT *, {sql} FROM __THIS__"),
                  Imputer(strategy="mean", inputCols=as_double, outputCols=filled)]
    else:
        raise ValueError(f"unknown fill {fill!r}; expected 'zero' or 'mean'")
    stages.append(VectorAssembler(inputCols=filled, outputCol=FEATURES, handleInvalid="error"))
    if not index:
        return stages, FEATURES
    stages.append(VectorIndexer(inputCol=FEATURES, outputCol=INDEXED, maxCategories=max_categories,
                                handleInvalid="keep"))
    return stages, INDEXED


def build_pipeline(spec: TableSpec, kind: str = "tree", fill: str = "zero", index: bool = False,
                   seed: int = 42, **params) -> Pipeline:
    """Fill, assemble, optionally index, then regress: one estimator over raw rows."""
    stages, vec = preparation_stages(spec.features, fill, index)
    return Pipeline(stages=[*stages, estimator(kind, spec.label, vec, seed, **params)])


def fit_mean_fill(train: DataFrame, features: Sequence[str]) -> PipelineModel:
    """A fitted transformer that adds ``<feature>__in``: the feature as double, nulls replaced
    by its training mean (not truncated).  An all-null feature fails, naming the column."""
    stages, _ = preparation_stages(features, "mean")
    return Pipeline(stages=stages[:-1]).fit(train)


def fit_indexer(train: DataFrame, features: Sequence[str], max_categories: int = 20) -> PipelineModel:
    """A fitted transformer that zero-fills and assembles ``features`` and marks the slots with
    at most ``max_categories`` distinct training values as categorical (``features_indexed``);
    values first seen later get an extra category instead of failing."""
    stages, _ = preparation_stages(features, "zero", index=True, max_categories=max_categories)
    return Pipeline(stages=stages).fit(train)


def compare(train: DataFrame, holdout: DataFrame, spec: TableSpec,
            variants: dict[str, dict] | Sequence[str] = ("tree", "forest", "boosted"), seed: int = 42,
            name_col: str = "model") -> DataFrame:
    """(name, n, rmse) of each model variant fitted on ``train`` and scored on ``holdout``.

    ``variants`` maps a name to :func:`fit` keyword arguments (``kind``, ``fill``, ``index``,
    hyperparameters); a plain list of kinds names each variant by its kind.  The training rows
    are dealt over tasks once and persisted while the models fit.  The holdout is
    scored in one pass: each model appends its own prediction column, then the columns are
    unpivoted and the squared errors averaged per variant.
    """
    if not isinstance(variants, dict):
        variants = {k: {"kind": k} for k in variants}
    train = dealt(train).persist()
    try:
        fitted = {name: build_pipeline(spec, seed=seed, **opts).fit(train) for name, opts in variants.items()}
    finally:
        train.unpersist()
    scored = holdout.select(spec.label, *spec.features)
    for name, m in fitted.items():
        scored = score(m, scored).select(*scored.columns, F.col(PREDICTION).alias(f"p__{name}"))
    long = scored.select(spec.label, F.inline(F.array(*[
        F.struct(F.lit(n).alias(name_col), F.col(f"p__{n}").alias(PREDICTION)) for n in fitted])))
    err = F.col(PREDICTION) - F.col(spec.label).cast("double")
    return long.groupBy(name_col).agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))


def training_rows(df: DataFrame, spec: TableSpec, fill_label: bool = True) -> DataFrame:
    """Key, label and raw features; a missing label trains as 0 (or the row is dropped)."""
    out = df.select(spec.key, spec.label, *spec.features)
    if fill_label:
        return out.withColumn(spec.label, F.coalesce(F.col(spec.label), F.lit(0)))
    return out.where(F.col(spec.label).isNotNull())


def dealt(train: DataFrame) -> DataFrame:
    """Training rows spread over tasks by their content, in an order that follows from it too.

    MLlib runs one task per partition and draws its samples partition by partition.  Dealt rows train
    on many cores even where the table is a single file, and give the same model on any number of
    cores and however the table's files are laid out.  An empty table is an error.
    """
    rows = train.count()
    if not rows:
        raise ValueError("cannot fit a model: the training table has no rows")
    tasks = max(min(SMALL_TASKS, 1 + rows // LEAST_ROWS), rows // TASK_ROWS)
    columns = [F.col(_q(c)) for c in train.columns]
    content = F.xxhash64(*columns, *[c.isNull() for c in columns])
    return train.repartition(tasks, content).sortWithinPartitions(content)


def fit(train: DataFrame, spec: TableSpec, kind: str = "tree", fill: str = "zero",
        index: bool = False, seed: int = 42, **params) -> PipelineModel:
    """Fit the pipeline of :func:`build_pipeline` on raw training rows, dealt over tasks by :func:`dealt`."""
    return build_pipeline(spec, kind, fill, index, seed, **params).fit(dealt(train))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append a double ``prediction`` to every row; no label is needed."""
    return model.transform(df)


def fit_on_distinct_rows(train: DataFrame, features: Sequence[str], label: str, kind: str = "tree",
                         seed: int = 42, **params) -> PipelineModel:
    """Fit on one weighted row per distinct feature tuple instead of on every row.

    For few-valued features this is exact: split gains and leaf means depend only on label
    sums and counts per tuple, so a row carrying the tuple's mean label with weight = its row
    count gives the same tree (and, for boosting, the same gradients summed per tuple).  The
    grouping is a map-side-combined aggregation whose output is bounded by the product of the
    features' cardinalities, not by the data; with that few rows, split candidates are every
    midpoint between adjacent values, with no sampling.
    """
    filled = [F.coalesce(F.col(f), F.lit(0)).cast("double").alias(f) for f in features]
    y = F.coalesce(F.col(label), F.lit(0)).cast("double")
    tuples = (train.select(*filled, y.alias(label))
              .groupBy(*features)
              .agg((F.sum(label) / F.count(F.lit(1))).alias(label), F.count(F.lit(1)).cast("double").alias(WEIGHT)))
    est = estimator(kind, label, FEATURES, seed, **params).setWeightCol(WEIGHT)
    tuples = tuples.persist()
    try:
        if kind in ("tree", "boosted"):
            # Enough bins that every distinct value gets its own threshold, and that MLlib
            # never samples the tuple table for split candidates (it samples only inputs with
            # more than max(maxBins^2, 10000) rows).
            stats = tuples.agg(F.count(F.lit(1)).alias("_rows"),
                               *[F.count_distinct(f).alias(f) for f in features]).first()
            widest = max(stats[f] for f in features)
            est.setMaxBins(max(32, widest + 1, math.isqrt(stats["_rows"]) + 1))
        stages, _ = preparation_stages(features, "zero")
        return Pipeline(stages=[*stages, est]).fit(tuples)
    finally:
        tuples.unpersist()


def debug_text(model, feature_names: Sequence[str] | None = None) -> str:
    """The fitted tree (or ensemble) as indented split/leaf text, with feature names if given."""
    text = _tree_stage(model).toDebugString
    for i, name in reversed(list(enumerate(feature_names or []))):
        text = text.replace(f"feature {i} ", f"{name} ")
    return text


def _tree_stage(model):
    return model.stages[-1] if isinstance(model, PipelineModel) else model


def tree_nodes(spark: SparkSession, model, path: str, feature_names: Sequence[str]) -> DataFrame:
    """Every node of a fitted tree, forest or boosted model as a table.

    PySpark exposes no node API, so the model is saved (Parquet, one row per node) and read
    back.  Node paths are rebuilt from the child links on the driver: a tree has at most
    2^(depth+1) - 1 nodes, so this is bounded by the model, not the data.  Output: tree,
    weight, node ('L'/'R' path), feature, threshold, prediction (leaves only), n.
    """
    stage = _tree_stage(model)
    stage.write().save(path)
    data = spark.read.parquet(f"{path}/data")
    if "treeID" in data.columns:
        rows = data.select("treeID", "nodeData.*").collect()
        weights = list(getattr(stage, "treeWeights", None) or [1.0] * (max(r["treeID"] for r in rows) + 1))
    else:
        rows = [dict(r.asDict(), treeID=0) for r in data.collect()]
        weights = [1.0]
    by_tree: dict[int, dict[int, dict]] = {}
    for r in rows:
        r = r if isinstance(r, dict) else r.asDict()
        by_tree.setdefault(r["treeID"], {})[r["id"]] = r
    out = []
    for tree_id, nodes in sorted(by_tree.items()):
        children = {c for n in nodes.values() for c in (n["leftChild"], n["rightChild"]) if c >= 0}
        root = next(i for i in nodes if i not in children)
        stack = [(root, "")]
        while stack:
            node_id, node_path = stack.pop()
            n = nodes[node_id]
            leaf = n["leftChild"] < 0
            split = n["split"]
            threshold = None
            if not leaf and split["numCategories"] < 0:
                threshold = float(split["leftCategoriesOrThreshold"][0])
            out.append((tree_id, float(weights[tree_id]), node_path,
                        None if leaf else feature_names[split["featureIndex"]],
                        threshold, float(n["prediction"]) if leaf else None, int(n["rawCount"])))
            if not leaf:
                stack += [(n["rightChild"], node_path + "R"), (n["leftChild"], node_path + "L")]
    return spark.createDataFrame(
        out, "tree int, weight double, node string, feature string, threshold double, "
             "prediction double, n bigint")
