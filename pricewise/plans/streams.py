"""Streaming jobs run to completion over the arrived files: pricing listings as they arrive,
and keeping run grades current as sale prices are revealed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import models
from .grading import GRADE_SUBMISSION_RUNS_SQL
from ..session import fresh_dir
from ..sources.files import exists
from ..sources.tables import LISTED, OUTCOMES, SOLD, SUBMISSIONS, catalog_spec, stream_source, table
from ..streaming import grade_outcomes, score_listings


def stream_score_listings(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Fit and save the default pricing tree, stream the listings through it, return the appended table.

    ``work`` holds the saved model, the checkpoint and the table; calling again with the same
    folder reuses the saved model and resumes the stream instead of starting over.
    """
    spec = catalog_spec(spark, root)
    resume = work is not None
    work = work or fresh_dir(spark, "stream_score_listings")
    model_path = f"{work}/model"
    if not (resume and exists(spark, f"{model_path}/stages")):
        model = models.fit(models.training_rows(table(spark, root, SOLD), spec, fill_label=True), spec, "tree")
        model.write().save(model_path)
    query = score_listings.start_scoring(spark, stream_source(root, LISTED), model_path, f"{work}/table",
                                         f"{work}/checkpoint", spec)
    query.awaitTermination()
    return spark.read.parquet(f"{work}/table")


def stream_grade_outcomes(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the revealed prices, regrading every run after each batch; return the final grades."""
    work = work or fresh_dir(spark, "stream_grade_outcomes")
    subs = table(spark, root, SUBMISSIONS).select("run_id", "Id", "SalePrice")
    return grade_outcomes.run_grading(spark, stream_source(root, OUTCOMES), subs, f"{work}/grades", f"{work}/checkpoint")


# After every outcome has arrived, the streamed grades equal the batch grading of all runs.
STREAM_GRADE_OUTCOMES_SQL = GRADE_SUBMISSION_RUNS_SQL
