"""Jobs over prediction runs: grading against revealed prices, summaries, serving table.

A prediction row is valid when it has a key and a real-number price.  The truth for a key is
the price of its latest revealed outcome; a null price there means the key has no truth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.predicates import exact_mean, is_number, squared_error, valid_prediction
from ..functions.text import fold_spelling
from ..housing import LOADED_AT, NEIGHBORHOOD
from ..operators import evaluate as ev
from ..operators.versions import latest_rows
from ..sources.tables import LISTED, OUTCOMES, SOLD, SUBMISSIONS, table

# Truth and validity, as shared SQL building blocks of the statements below.
_TRUTH_CTE = (
    "truth AS (SELECT Id, CAST(SalePrice AS DOUBLE) AS t FROM ("
    "SELECT Id, SalePrice, ROW_NUMBER() OVER (PARTITION BY Id ORDER BY recorded_at DESC) AS rn "
    "FROM sale_outcomes) WHERE rn = 1 AND SalePrice IS NOT NULL)")
def _valid(t: str = "") -> str:
    """SQL condition for a gradable prediction row (``t``: optional table alias)."""
    p = f"{t}." if t else ""
    return f"({p}Id IS NOT NULL AND {p}SalePrice IS NOT NULL AND NOT isnan({p}SalePrice))"


_VALID = _valid()
_PER_ID_CTE = (
    "per_id AS (SELECT s.run_id, s.Id, COUNT(*) AS n_rows, "
    f"COUNT(*) FILTER (WHERE {_valid('s')}) AS n_valid, "
    "MAX(t.t) AS t, "
    "COUNT(*) FILTER (WHERE NOT isnan(s.SalePrice) AND t.t IS NOT NULL) AS scored, "
    "SUM(CASE WHEN NOT isnan(s.SalePrice) AND t.t IS NOT NULL THEN (s.SalePrice - t.t) * (s.SalePrice - t.t) END) AS sse "
    "FROM price_submissions s LEFT JOIN truth t ON s.Id = t.Id WHERE s.Id IS NOT NULL "
    "GROUP BY s.run_id, s.Id)")


def _subs(spark, root):
    return table(spark, root, SUBMISSIONS).select("run_id", "Id", "SalePrice")


def _truth(spark, root):
    return ev.truth_prices(table(spark, root, OUTCOMES))


def grade_submission_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every past run graded against revealed prices: key accounting and RMSE."""
    return ev.grade_runs(_subs(spark, root), _truth(spark, root))


GRADE_SUBMISSION_RUNS_SQL = (
    f"WITH {_TRUTH_CTE}, {_PER_ID_CTE}, "
    "runs AS (SELECT run_id, COUNT(*) FILTER (WHERE Id IS NULL) AS null_ids FROM price_submissions GROUP BY run_id), "
    "agg AS (SELECT run_id, COUNT(*) FILTER (WHERE t IS NOT NULL AND n_valid > 0) AS matched, "
    "COUNT(*) FILTER (WHERE t IS NULL) AS extra, COUNT(*) FILTER (WHERE n_rows > 1) AS duplicate, "
    "SUM(n_rows - n_valid) AS invalid, SUM(scored) AS scored, SUM(sse) AS sse FROM per_id GROUP BY run_id) "
    "SELECT r.run_id, CAST(COALESCE(a.matched, 0) AS BIGINT) AS matched, "
    "CAST((SELECT COUNT(*) FROM truth) - COALESCE(a.matched, 0) AS BIGINT) AS missing, "
    "CAST(COALESCE(a.extra, 0) AS BIGINT) AS extra, CAST(COALESCE(a.duplicate, 0) AS BIGINT) AS duplicate, "
    "CAST(COALESCE(a.invalid, 0) AS BIGINT) AS invalid, CAST(r.null_ids AS BIGINT) AS null_ids, "
    "CASE WHEN COALESCE(a.scored, 0) > 0 THEN SQRT(a.sse / a.scored) END AS rmse "
    "FROM runs r LEFT JOIN agg a ON r.run_id = a.run_id")


def grade_predictions(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """One run (default: the latest) graded against revealed prices."""
    subs = _subs(spark, root)
    run_id = run_id or ev.latest_run(subs)
    graded = ev.grade_runs(subs.where(F.col("run_id") == run_id), _truth(spark, root))
    return graded.drop("run_id")


GRADE_PREDICTIONS_SQL = (
    "SELECT matched, missing, extra, duplicate, invalid, null_ids, rmse FROM ("
    + GRADE_SUBMISSION_RUNS_SQL + ") WHERE run_id = (SELECT MAX(run_id) FROM price_submissions)")


def evaluate_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Each run's RMSE against revealed prices, over its valid rows that have truth."""
    return ev.run_rmse(_subs(spark, root), _truth(spark, root))


EVALUATE_RMSE_SQL = (
    f"WITH {_TRUTH_CTE}, {_PER_ID_CTE}, "
    "runs AS (SELECT DISTINCT run_id FROM price_submissions), "
    "agg AS (SELECT run_id, SUM(scored) AS scored, SUM(sse) AS sse FROM per_id GROUP BY run_id) "
    "SELECT r.run_id, CAST(COALESCE(a.scored, 0) AS BIGINT) AS n, "
    "CASE WHEN a.scored > 0 THEN SQRT(a.sse / a.scored) END AS rmse "
    "FROM runs r LEFT JOIN agg a ON r.run_id = a.run_id")


def rmse_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Each run's error broken down by the (spelling-unified) neighborhood of the listing.

    Scored rows are aggregated by raw spelling first; only those few groups go through the
    spelling fold before the final regrouping, so no per-row Python runs.
    """
    subs = _subs(spark, root).where(valid_prediction())
    where = latest_rows(table(spark, root, LISTED), "Id", LOADED_AT, [NEIGHBORHOOD])
    scored = subs.join(_truth(spark, root), on="Id", how="inner").join(where, on="Id", how="left")
    by_spelling = (scored.groupBy("run_id", NEIGHBORHOOD)
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.sum(squared_error("SalePrice", ev.TRUTH)).alias("sse")))
    folded = by_spelling.withColumn("_folded", fold_spelling(F.col(NEIGHBORHOOD)))
    return (folded.groupBy("run_id", F.col("_folded").alias("neighborhood"))
            .agg(F.sum("n").cast("bigint").alias("n"), F.sum("sse").alias("_sse"))
            .select("run_id", "neighborhood", "n", F.sqrt(F.col("_sse") / F.col("n")).alias("rmse")))


RMSE_BY_NEIGHBORHOOD_SQL = (
    f"WITH {_TRUTH_CTE}, "
    "nb AS (SELECT Id, lower(trim(nfc_normalize(Neighborhood))) AS neighborhood FROM ("
    "SELECT Id, Neighborhood, ROW_NUMBER() OVER (PARTITION BY Id ORDER BY loaded_at DESC) AS rn "
    "FROM unsold_homes) WHERE rn = 1) "
    "SELECT s.run_id, nb.neighborhood, COUNT(*) AS n, "
    "SQRT(AVG((s.SalePrice - t.t) * (s.SalePrice - t.t))) AS rmse "
    f"FROM price_submissions s JOIN truth t ON s.Id = t.Id LEFT JOIN nb ON s.Id = nb.Id "
    f"WHERE {_valid('s')} "
    "GROUP BY s.run_id, nb.neighborhood")


def rmse_by_sale_month(spark: SparkSession, root: str) -> DataFrame:
    """Each run's error by the sale month (YrSold, MoSold) of the listing's latest delivery.

    Scored rows are valid predictions whose key has truth, repeats counting each time; a key
    with no listing falls in the null month.  All columns are numeric, so the latest-row step
    and both aggregations are hash aggregations.
    """
    subs = _subs(spark, root).where(valid_prediction())
    when = latest_rows(table(spark, root, LISTED), "Id", LOADED_AT, ["YrSold", "MoSold"])
    scored = subs.join(_truth(spark, root), on="Id", how="inner").join(when, on="Id", how="left")
    return (scored.groupBy("run_id", "YrSold", "MoSold")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sqrt(F.avg(squared_error("SalePrice", ev.TRUTH))).alias("rmse")))


RMSE_BY_SALE_MONTH_SQL = (
    f"WITH {_TRUTH_CTE}, "
    "m AS (SELECT Id, YrSold, MoSold FROM (SELECT Id, YrSold, MoSold, "
    "ROW_NUMBER() OVER (PARTITION BY Id ORDER BY loaded_at DESC) AS rn FROM unsold_homes) WHERE rn = 1) "
    "SELECT s.run_id, m.YrSold, m.MoSold, COUNT(*) AS n, "
    "SQRT(AVG((s.SalePrice - t.t) * (s.SalePrice - t.t))) AS rmse "
    "FROM price_submissions s JOIN truth t ON s.Id = t.Id LEFT JOIN m ON s.Id = m.Id "
    f"WHERE {_valid('s')} GROUP BY s.run_id, m.YrSold, m.MoSold")


def run_prediction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: rows, distinct and null keys, invalid values, spread of the predicted prices."""
    subs = _subs(spark, root)
    num = F.when(is_number("SalePrice"), F.col("SalePrice"))
    return (subs.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("Id").alias("distinct_ids"),
                 F.count_if(F.col("Id").isNull()).alias("null_ids"),
                 F.count_if(~is_number("SalePrice")).alias("invalid"),
                 F.min(num).alias("min_price"), F.max(num).alias("max_price"),
                 F.avg(num).alias("mean_price"),
                 F.count_distinct(num).alias("distinct_prices")))


RUN_PREDICTION_SUMMARY_SQL = (
    "SELECT run_id, COUNT(*) AS rows, COUNT(DISTINCT Id) AS distinct_ids, "
    "COUNT(*) FILTER (WHERE Id IS NULL) AS null_ids, "
    "COUNT(*) FILTER (WHERE SalePrice IS NULL OR isnan(SalePrice)) AS invalid, "
    "MIN(SalePrice) FILTER (WHERE NOT isnan(SalePrice)) AS min_price, "
    "MAX(SalePrice) FILTER (WHERE NOT isnan(SalePrice)) AS max_price, "
    "AVG(SalePrice) FILTER (WHERE NOT isnan(SalePrice)) AS mean_price, "
    "COUNT(DISTINCT SalePrice) FILTER (WHERE NOT isnan(SalePrice)) AS distinct_prices "
    "FROM price_submissions GROUP BY run_id")


def latest_run_prediction_per_id(spark: SparkSession, root: str) -> DataFrame:
    """The serving table: per key, the price from the latest run that priced it validly.

    Rows are averaged per (key, run) first, and then the run is chosen per key; both steps combine
    within tasks before the shuffle, so a key with many rows costs no task more than others.
    """
    valid = _subs(spark, root).where(valid_prediction())
    per_run = valid.groupBy("Id", "run_id").agg(F.avg("SalePrice").alias("SalePrice"))
    pick = per_run.groupBy("Id").agg(F.max_by(F.struct("run_id", "SalePrice"), "run_id").alias("_p"))
    return pick.select("Id", "_p.run_id", "_p.SalePrice")


LATEST_RUN_PREDICTION_PER_ID_SQL = (
    f"WITH v AS (SELECT * FROM price_submissions WHERE {_VALID}), "
    "pr AS (SELECT Id, run_id, AVG(SalePrice) AS SalePrice FROM v GROUP BY Id, run_id) "
    "SELECT Id, run_id, SalePrice FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY Id ORDER BY run_id DESC) AS rn "
    "FROM pr) WHERE rn = 1")


def prediction_changes_between_runs(spark: SparkSession, root: str) -> DataFrame:
    """Listing by listing, the price in the second latest and the latest run, and the change."""
    subs = _subs(spark, root)
    runs = [r[0] for r in subs.select("run_id").distinct().orderBy(F.desc("run_id")).limit(2).collect()]
    after_run, before_run = (runs + [None, None])[:2]  # with fewer than two runs nothing has both prices
    pair = subs.where(valid_prediction() & F.col("run_id").isin(before_run, after_run))
    both = (pair.groupBy("Id")
            .agg(F.avg(F.when(F.col("run_id") == before_run, F.col("SalePrice"))).alias("before"),
                 F.avg(F.when(F.col("run_id") == after_run, F.col("SalePrice"))).alias("after")))
    return (both.where(F.col("before").isNotNull() & F.col("after").isNotNull())
            .select("Id", "before", "after", (F.col("after") - F.col("before")).alias("change")))


PREDICTION_CHANGES_BETWEEN_RUNS_SQL = (
    "WITH r AS (SELECT run_id, ROW_NUMBER() OVER (ORDER BY run_id DESC) AS k FROM (SELECT DISTINCT run_id FROM price_submissions)), "
    f"v AS (SELECT * FROM price_submissions WHERE {_VALID}), "
    "a AS (SELECT Id, AVG(SalePrice) AS p FROM v WHERE run_id = (SELECT run_id FROM r WHERE k = 2) GROUP BY Id), "
    "b AS (SELECT Id, AVG(SalePrice) AS p FROM v WHERE run_id = (SELECT run_id FROM r WHERE k = 1) GROUP BY Id) "
    "SELECT a.Id, a.p AS before, b.p AS after, b.p - a.p AS change FROM a JOIN b ON a.Id = b.Id")


def preview_predictions(spark: SparkSession, root: str, run_id: str | None = None, n: int = 50) -> DataFrame:
    """The first ``n`` rows of a run (default: the latest) in key order, repeatably.

    Sorting by key then price makes the top-n unique up to equal rows; Spark plans it as a
    per-partition top-n merged on the driver side of the sort, not a full sort.
    """
    subs = _subs(spark, root)
    run_id = run_id or ev.latest_run(subs)
    return ev.preview(subs.where(F.col("run_id") == run_id), "Id", n, ["Id", "SalePrice"], then=["SalePrice"])


PREVIEW_PREDICTIONS_SQL = (
    "SELECT Id, SalePrice FROM price_submissions WHERE run_id = (SELECT MAX(run_id) FROM price_submissions) "
    "ORDER BY Id ASC NULLS LAST, SalePrice ASC NULLS LAST LIMIT 50")


def _mean_price(spark, root) -> float:
    m = table(spark, root, SOLD).agg(exact_mean("SalePrice")).first()[0]
    if m is None:
        raise ValueError("no sold home has a price")
    return float(m)


def baseline_mean_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every listing priced at the mean sold price: the baseline every model must beat."""
    m = _mean_price(spark, root)
    return (table(spark, root, LISTED).select("Id").distinct()
            .select("Id", F.lit(m).cast("double").alias("SalePrice")))


BASELINE_MEAN_PREDICTIONS_SQL = (
    "SELECT DISTINCT Id, (SELECT AVG(SalePrice) FROM sold_homes)::DOUBLE AS SalePrice FROM unsold_homes")


def baseline_grade(spark: SparkSession, root: str) -> DataFrame:
    """The mean-price baseline graded against revealed prices."""
    m = _mean_price(spark, root)
    listed = table(spark, root, LISTED).select("Id").distinct().withColumn("_listed", F.lit(True))
    joined = _truth(spark, root).join(listed, on="Id", how="left")
    is_listed = F.col("_listed").isNotNull()
    err = squared_error(F.lit(m), F.col(ev.TRUTH))
    return joined.agg(F.count_if(is_listed).alias("matched"),
                      F.count_if(~is_listed).alias("missing"),
                      F.sqrt(F.avg(F.when(is_listed, err))).alias("rmse"))


BASELINE_GRADE_SQL = (
    f"WITH {_TRUTH_CTE}, m AS (SELECT AVG(SalePrice)::DOUBLE AS m FROM sold_homes), "
    "l AS (SELECT DISTINCT Id FROM unsold_homes) "
    "SELECT COUNT(*) FILTER (WHERE l.Id IS NOT NULL) AS matched, COUNT(*) FILTER (WHERE l.Id IS NULL) AS missing, "
    "SQRT(AVG(CASE WHEN l.Id IS NOT NULL THEN ((SELECT m FROM m) - t.t) * ((SELECT m FROM m) - t.t) END)) AS rmse "
    "FROM truth t LEFT JOIN l ON t.Id = l.Id")
