"""Jobs that export prediction runs: one sorted CSV file, and one folder per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.evaluate import latest_run
from ..session import fresh_dir
from ..sources.sinks import read_predictions, read_runs, write_predictions, write_runs
from ..sources.tables import SUBMISSIONS, table


def write_predictions_csv(spark: SparkSession, root: str, run_id: str | None = None,
                          out: str | None = None) -> DataFrame:
    """One run (default: the latest) written as one headered CSV file sorted by key, read back."""
    subs = table(spark, root, SUBMISSIONS)
    run_id = run_id or latest_run(subs)
    path = write_predictions(subs.where(F.col("run_id") == run_id).select("Id", "SalePrice"),
                             out or fresh_dir(spark, "predictions_csv") + "/predictions", "Id")
    return read_predictions(spark, path)


WRITE_PREDICTIONS_CSV_SQL = (
    "SELECT Id, SalePrice FROM price_submissions WHERE run_id = (SELECT MAX(run_id) FROM price_submissions)")


def write_run_output(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every run written into its own folder under one root, read back as one table."""
    out_root = out_root or fresh_dir(spark, "runs")
    write_runs(table(spark, root, SUBMISSIONS).select("run_id", "Id", "SalePrice"), out_root)
    return read_runs(spark, out_root).select("run_id", "Id", "SalePrice")


WRITE_RUN_OUTPUT_SQL = "SELECT run_id, Id, SalePrice FROM price_submissions"
