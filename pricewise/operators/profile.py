"""Data-quality profiles of a table: nulls, value counts, value-rule breaks, label spread."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def _unpivot_row(wide: DataFrame, rows: Sequence[tuple[dict, str]], value_name: str) -> DataFrame:
    """Turn a one-row aggregate into one row per entry; each entry is (constant columns, agg column)."""
    return wide.select(F.inline(F.array(*[
        F.struct(*[F.lit(v).alias(k) for k, v in consts.items()], F.col(agg).alias(value_name))
        for consts, agg in rows])))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: position (1-based), null count and share of rows, from one scan."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_total"),
                  *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    out = wide.select("_total", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"), F.col(f"_n{i}").alias("nulls"))
        for i, c in enumerate(cols)])))
    return out.select("column", F.col("position").cast("int").alias("position"), "nulls",
                      F.try_divide(F.col("nulls"), F.col("_total")).cast("double").alias("share"))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value, rows) for every value of the given text columns, null included.

    The columns are unpivoted into (column, value) pairs and counted with a map-side combine,
    so a hot value costs one counter per task.
    """
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                               for c in cols]))
    return df.select(pairs).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


def rule_counts(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """(rule, rows): rows where each rule's condition is true; null conditions do not count."""
    wide = df.agg(*[F.count_if(cond).alias(f"_r{i}") for i, cond in enumerate(rules.values())])
    return _unpivot_row(wide, [({"rule": name}, f"_r{i}") for i, name in enumerate(rules)], "rows")


def approx_cardinality(df: DataFrame, features: Sequence[str], rsd: float = 0.01,
                       slots: Sequence[int | None] | None = None) -> DataFrame:
    """(feature, slot, approx_distinct): one HyperLogLog++ sketch per feature, merged across tasks.

    The features are unpivoted into (feature, value) pairs and grouped by feature, so each
    group carries a single sketch buffer; 32 sketches side by side in one wide aggregation
    buffer are an order of magnitude slower.
    """
    slots = list(slots) if slots is not None else list(range(len(features)))
    pairs = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(s).cast("int").alias("slot"),
                                        F.col(f).cast("double").alias("value"))
                               for f, s in zip(features, slots)]))
    return (df.select(pairs).groupBy("feature", "slot")
            .agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"))
            .select("feature", F.col("slot").cast("int").alias("slot"), "approx_distinct"))
