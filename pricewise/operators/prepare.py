"""Projection, missing-value fill, feature assembly, categorical indexing and the holdout split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.predicates import exact_mean
from ..session import work_root
from ..spec import TableSpec

FEATURES = "features"


def project(df: DataFrame, spec: TableSpec, labeled: bool = True) -> DataFrame:
    """Key, label (when ``labeled``) and the features in slot order; nothing else is read."""
    cols = [spec.key] + ([spec.label] if labeled else []) + list(spec.features)
    return df.select(*cols)


def fill_constant(df: DataFrame, value: int | float = 0, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls in numeric columns (all of them, or ``cols``) by ``value``; types are kept.

    Strings are left alone.  Compiles to a projection of ``coalesce(column, value)``.
    """
    return df.na.fill(value, subset=list(cols) if cols is not None else None)


def prepared_rows(df: DataFrame, spec: TableSpec, labeled: bool = True,
                  fill_label: bool = True) -> DataFrame:
    """The model's input table: projected, with every missing feature set to 0.

    With ``fill_label`` a missing label trains as 0 (the pricing job's behaviour); otherwise rows
    without a label are dropped.
    """
    out = fill_constant(project(df, spec, labeled), 0, [spec.key, *spec.features])
    if labeled:
        out = (fill_constant(out, 0, [spec.label]) if fill_label
               else out.where(F.col(spec.label).isNotNull()))
    return out


def feature_means(df: DataFrame, features: Sequence[str], slots: Sequence[int | None] | None = None) -> DataFrame:
    """Per feature: slot, mean of non-null values (not truncated) and null count, in one pass.

    A single aggregation computes every feature's exact sum and count, so the table is read
    once whatever the number of features; the 1-row result is then unpivoted.
    """
    aggs = []
    for f in features:
        # An all-null feature has no mean to fill with: fail, naming it, when evaluated.
        mean = F.when(F.count(f) > 0, exact_mean(f)).otherwise(
            F.raise_error(F.lit(f"cannot learn a mean for all-null column: {f}")).cast("double"))
        aggs += [mean.alias(f"m__{f}"), F.count_if(F.col(f).isNull()).alias(f"n__{f}")]
    wide = df.agg(*aggs)
    slots = list(slots) if slots is not None else list(range(len(features)))
    stacked = F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(s).cast("int").alias("slot"),
                 F.col(f"m__{f}").alias("mean"), F.col(f"n__{f}").alias("nulls"))
        for f, s in zip(features, slots)]))
    return wide.select(stacked)


def learned_means(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """The fill values: one scalar per feature.  An all-null feature is an error naming it."""
    row = df.agg(*[exact_mean(f).alias(f) for f in features]).first()
    empty = [f for f in features if row[f] is None]
    if empty:
        raise ValueError(f"cannot learn a mean for all-null column(s): {', '.join(empty)}")
    return {f: float(row[f]) for f in features}


def fill_with_means(df: DataFrame, means: dict[str, float]) -> DataFrame:
    """Cast the features to double and replace their nulls by the learned means."""
    return df.select(*[
        F.coalesce(F.col(c).cast("double"), F.lit(means[c])).alias(c) if c in means else F.col(c)
        for c in df.columns])


def assemble(df: DataFrame, spec: TableSpec, labeled: bool = True, out: str = FEATURES) -> DataFrame:
    """Pack the (already filled) features, in slot order, into one double vector.

    The result keeps only key, label (if present) and the vector.
    """
    vec = VectorAssembler(inputCols=list(spec.features), outputCol=out, handleInvalid="error")
    cols = [spec.key] + ([spec.label] if labeled else []) + [out]
    return vec.transform(df).select(*cols)


def as_array(df: DataFrame, col: str = FEATURES) -> DataFrame:
    """Replace an ML vector column by an ``array<double>`` (for storage and SQL)."""
    return df.withColumn(col, vector_to_array(F.col(col)))


def holdout_flag(seed: int = 42, fraction: float = 0.2, cols: Sequence[str] = ("Id",)) -> Column:
    """True for rows drawn into the holdout part.

    The draw is a 64-bit hash of the seed and the key, scaled to [0, 1): it is the same however the
    input is partitioned or ordered, all versions of a key fall on the same side (so no model is
    tested on a home that it was trained on), and it runs inside whole-stage codegen with no sampling pass.  (A seeded
    ``randomSplit`` changes with partitioning.)
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    u = F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)
    return u < F.lit(float(fraction))


def split(df: DataFrame, seed: int = 42, fraction: float = 0.2,
          cols: Sequence[str] = ("Id",)) -> tuple[DataFrame, DataFrame]:
    """(training, holdout): disjoint, together exactly the input rows."""
    flag = holdout_flag(seed, fraction, cols)
    return df.where(~flag), df.where(flag)


def categorical_values(df: DataFrame, features: Sequence[str], max_categories: int = 20,
                       slots: Sequence[int | None] | None = None) -> DataFrame:
    """For features with at most ``max_categories`` distinct values: each value's category.

    Output: feature, slot, value (double), category (0-based rank in ascending order).  The
    features are unpivoted into (feature, value) pairs and de-duplicated with a map-side
    combine, so only distinct pairs are shuffled; the ranking runs over that small table.
    """
    slots = list(slots) if slots is not None else list(range(len(features)))
    pairs = F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(s).cast("int").alias("slot"),
                 F.col(f).cast("double").alias("value"))
        for f, s in zip(features, slots)]))
    # Both the per-feature counts and the ranking read the distinct pairs; checkpointing them
    # (in the session's shared checkpoint folder) scans and unpivots the table once.
    work_root(df.sparkSession)
    distinct = df.select(pairs).distinct().checkpoint()
    few = (distinct.groupBy("feature").agg(F.count(F.lit(1)).alias("_k"))
           .where(F.col("_k") <= max_categories).select("feature"))
    # Only features that qualify reach the window, so each window partition holds at most
    # max_categories rows; a high-cardinality feature never lands whole in one task.
    small = distinct.join(few, on="feature", how="left_semi")
    rank = F.dense_rank().over(Window.partitionBy("feature").orderBy("value")) - 1
    return small.select("feature", F.col("slot").cast("int").alias("slot"), "value",
                        rank.cast("int").alias("category"))
