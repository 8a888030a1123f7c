"""Evaluation: submission shaping, revealed truth, RMSE, and grading of prediction runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from ..functions.predicates import is_number, squared_error
from ..spec import TableSpec
from .versions import latest_rows

TRUTH = "truth"


def submission_shape(scored: DataFrame, spec: TableSpec, prediction: str = "prediction") -> DataFrame:
    """Key and the label's name holding the prediction, nothing else; values unchanged."""
    return scored.select(spec.key, F.col(prediction).cast("double").alias(spec.label))


def rmse(scored: DataFrame, label: str, prediction: str = "prediction",
         by: Sequence[str] = ()) -> DataFrame:
    """(*by, n, rmse): root mean squared difference, in double precision."""
    agg = [F.count(F.lit(1)).alias("n"),
           F.sqrt(F.avg(squared_error(prediction, label))).alias("rmse")]
    return scored.groupBy(*by).agg(*agg) if by else scored.agg(*agg)


def truth_prices(outcomes: DataFrame, key: str = "Id", price: str = "SalePrice",
                 recorded: str = "recorded_at") -> DataFrame:
    """(key, truth): the price of each key's latest outcome; a null latest price is no truth."""
    latest = latest_rows(outcomes, key, recorded, [price])
    return (latest.where(F.col(price).isNotNull())
            .select(key, F.col(price).cast("double").alias(TRUTH)))


def per_key_scores(subs: DataFrame, truth: DataFrame, key: str = "Id", price: str = "SalePrice",
                   run: str = "run_id") -> DataFrame:
    """Per (run, key) with a non-null key: row and valid-row counts, truth flag, squared error.

    Rows with a null key are left out before the join: null keys would all hash to one
    shuffle partition.  The join and the aggregation share the shuffle on ``key``.
    """
    keyed = subs.select(run, key, price).where(F.col(key).isNotNull())
    ok = is_number(price)
    has = F.col(TRUTH).isNotNull()
    return (keyed.join(truth, on=key, how="left")
            .groupBy(run, key)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(ok).alias("n_valid"),
                 F.max(has).alias("has_truth"),
                 F.count_if(ok & has).alias("scored"),
                 F.sum(F.when(ok & has, squared_error(price, TRUTH))).alias("sse")))


def grade_runs(subs: DataFrame, truth: DataFrame, key: str = "Id", price: str = "SalePrice",
               run: str = "run_id") -> DataFrame:
    """One row per run: matched, missing, extra, duplicate, invalid, null_ids, rmse.

    matched: truth keys with at least one valid row; missing: truth keys with none; extra:
    distinct keys of the run without truth; duplicate: keys on more than one row; invalid:
    keyed rows with a null or NaN prediction; null_ids: rows without a key; rmse over valid
    rows whose key has truth, each row counting once.
    """
    n_truth = truth.count()
    per_run = (per_key_scores(subs, truth, key, price, run).groupBy(run)
               .agg(F.count_if(F.col("has_truth") & (F.col("n_valid") > 0)).alias("matched"),
                    F.count_if(~F.col("has_truth")).alias("extra"),
                    F.count_if(F.col("n_rows") > 1).alias("duplicate"),
                    F.sum(F.col("n_rows") - F.col("n_valid")).alias("invalid"),
                    F.sum("scored").alias("scored"), F.sum("sse").alias("sse")))
    runs = subs.groupBy(run).agg(F.count_if(F.col(key).isNull()).alias("null_ids"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return (runs.join(per_run, on=run, how="left")
            .select(run, z("matched").alias("matched"),
                    (F.lit(n_truth) - z("matched")).cast("bigint").alias("missing"),
                    z("extra").alias("extra"), z("duplicate").alias("duplicate"),
                    z("invalid").alias("invalid"), F.col("null_ids").cast("bigint").alias("null_ids"),
                    F.when(z("scored") > 0, F.sqrt(F.col("sse") / F.col("scored"))).alias("rmse")))


def run_rmse(subs: DataFrame, truth: DataFrame, key: str = "Id", price: str = "SalePrice",
             run: str = "run_id") -> DataFrame:
    """(run, n, rmse) over valid rows whose key has truth; a run with none has n 0, rmse null."""
    per_run = (per_key_scores(subs, truth, key, price, run).groupBy(run)
               .agg(F.sum("scored").alias("scored"), F.sum("sse").alias("sse")))
    runs = subs.select(run).distinct()
    return (runs.join(per_run, on=run, how="left")
            .select(run, F.coalesce(F.col("scored"), F.lit(0)).cast("bigint").alias("n"),
                    F.when(F.col("scored") > 0, F.sqrt(F.col("sse") / F.col("scored"))).alias("rmse")))


def preview(scored: DataFrame, key: str, n: int = 50, cols: Sequence[str] | None = None,
            then: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows in key order (nulls last), then by ``then``: repeatable, unlike
    an unordered ``show``.  Planned as a per-partition top-n merged once, not a full sort."""
    order = [F.asc_nulls_last(c) for c in (key, *then)]
    out = scored.orderBy(*order).limit(n)
    return out.select(*cols) if cols else out


def latest_run(subs: DataFrame, run: str = "run_id") -> str | None:
    """The greatest run id (run ids are UTC time stamps, so the latest)."""
    return subs.agg(F.max(run)).first()[0]
