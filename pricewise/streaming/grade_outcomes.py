"""Grades of prediction runs kept current while revealed sale prices stream in.

Outcomes arrive in any order.  A streaming aggregation keeps, per key, the price with the greatest
record time, so a late or corrected price replaces an earlier one whatever the arrival order.  Each
micro-batch brings the keys it touched; their earlier truth is in a small table of its own, and the
grades change by the difference:

- counts (matched, extra, scored rows, truth keys) change by +/-1 per changed key, looked
  up in a per-(run, key) summary of the prediction runs that is written once, partitioned by
  key bucket, so a batch reads only the buckets its changed keys fall in;
- the squared-error sum changes by the changed keys' valid rows only.

So a batch never joins every prediction with every price.  Batch ``n`` writes the truth to
``<out>/_truth/<n>`` and the grades to ``<out>/batch_id=<n>``, both from version ``n-1``; a replayed
batch writes the same again, so stops and restarts do not change the result.  Counts are exact; the
error sum is a running double sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.predicates import is_number, squared_error
from ..sources.files import child_folders, exists, remove_made

OUTCOME_SCHEMA = "Id bigint, SalePrice int, recorded_at timestamp"
TRUTH_SCHEMA = "Id bigint, truth double"
GRADE_COLUMNS = ["run_id", "matched", "missing", "extra", "duplicate", "invalid", "null_ids", "rmse"]
COUNTERS = ["run_id", "matched", "extra", "duplicate", "invalid", "null_ids", "scored", "sse", "n_truth"]


def latest_truth_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """(Id, truth) of the keys that each batch touched; a null truth is a withdrawn price.

    A batch takes all files that have arrived, unless ``max_files_per_trigger`` limits it.
    """
    reader = spark.readStream.schema(OUTCOME_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(source).where(F.col("Id").isNotNull()).groupBy("Id")
            .agg(F.max_by("SalePrice", "recorded_at").cast("double").alias("truth")))


def run_summaries(submissions: DataFrame, key: str = "Id", price: str = "SalePrice",
                  run: str = "run_id") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Truth-independent parts of the grades, computed once.

    Returns (per_key: run, key, n_rows, n_valid for non-null keys; valid: run, key, price of
    valid rows; start: the grade counters of every run before any truth is known).
    """
    per_key = (submissions.where(F.col(key).isNotNull()).groupBy(run, key)
               .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(is_number(price)).alias("n_valid")))
    valid = submissions.where(F.col(key).isNotNull() & is_number(price)).select(run, key, price)
    keyed = (per_key.groupBy(run)
             .agg(F.count(F.lit(1)).alias("extra"), F.count_if(F.col("n_rows") > 1).alias("duplicate"),
                  F.sum(F.col("n_rows") - F.col("n_valid")).alias("invalid")))
    runs = submissions.groupBy(run).agg(F.count_if(F.col(key).isNull()).alias("null_ids"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    start = (runs.join(keyed, on=run, how="left")
             .select(run, F.lit(0).cast("bigint").alias("matched"), z("extra").alias("extra"),
                     z("duplicate").alias("duplicate"), z("invalid").alias("invalid"),
                     z("null_ids").alias("null_ids"), F.lit(0).cast("bigint").alias("scored"),
                     F.lit(0.0).alias("sse"), F.lit(0).cast("bigint").alias("n_truth")))
    return per_key, valid, start


def apply_changes(totals: DataFrame, changes: DataFrame, per_key: DataFrame, valid: DataFrame,
                  key: str = "Id", price: str = "SalePrice", run: str = "run_id") -> DataFrame:
    """Grade counters after one batch of truth changes."""
    had, has = F.col("old_truth").isNotNull().cast("int"), F.col("new_truth").isNotNull().cast("int")
    changes = changes.select(key, "old_truth", "new_truth", (has - had).alias("d"))
    n_truth = changes.agg(F.coalesce(F.sum("d"), F.lit(0))).first()[0]
    counts = (per_key.join(changes, on=key, how="inner").groupBy(run)
              .agg(F.sum(F.when(F.col("n_valid") > 0, F.col("d")).otherwise(0)).alias("dm"),
                   F.sum("d").alias("dt"), F.sum(F.col("n_valid") * F.col("d")).alias("ds")))
    err = (F.when(F.col("new_truth").isNotNull(), squared_error(price, "new_truth")).otherwise(0.0)
           - F.when(F.col("old_truth").isNotNull(), squared_error(price, "old_truth")).otherwise(0.0))
    errors = valid.join(changes, on=key, how="inner").groupBy(run).agg(F.sum(err).alias("de"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0))
    return (totals.join(counts, on=run, how="left").join(errors, on=run, how="left")
            .select(run, (F.col("matched") + z("dm")).cast("bigint").alias("matched"),
                    (F.col("extra") - z("dt")).cast("bigint").alias("extra"),
                    "duplicate", "invalid", "null_ids",
                    (F.col("scored") + z("ds")).cast("bigint").alias("scored"),
                    (F.col("sse") + F.coalesce(F.col("de"), F.lit(0.0))).alias("sse"),
                    (F.col("n_truth") + F.lit(n_truth)).cast("bigint").alias("n_truth")))


def with_grades(totals: DataFrame) -> DataFrame:
    """The counters with the grades that follow from them."""
    return (totals.withColumn("missing", (F.col("n_truth") - F.col("matched")).cast("bigint"))
            .withColumn("rmse", F.when(F.col("scored") > 0, F.sqrt(F.greatest(F.col("sse"), F.lit(0.0)) / F.col("scored")))))


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _write_summaries(spark: SparkSession, submissions: DataFrame, out_dir: str, buckets: int) -> None:
    """Write what does not depend on outcomes, the number of buckets last."""
    def by_bucket(df: DataFrame, path: str) -> None:
        keyed = df.withColumn("bucket", _bucket("Id", buckets))
        keyed.repartition(buckets, "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)

    per_key, valid, start = run_summaries(submissions)
    by_bucket(per_key, f"{out_dir}/_summary/per_key")
    by_bucket(valid, f"{out_dir}/_summary/valid")
    with_grades(start).write.mode("overwrite").parquet(f"{out_dir}/batch_id=-1")
    spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("overwrite").parquet(f"{out_dir}/_summary/layout")


def start_grading(spark: SparkSession, source: str, submissions: DataFrame, out_dir: str,
                  checkpoint: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None, buckets: int | None = None) -> StreamingQuery:
    """Start the grading stream.  ``out_dir`` holds one version of the grades per batch.

    The summaries of the prediction runs are written once to ``out_dir/_summary``, partitioned by a
    hash bucket of the key.  The first start fixes the number of buckets (the session's shuffle
    partitions, unless given) and stores it with them; later starts read it back.
    """
    out_dir = out_dir.rstrip("/")
    summary = f"{out_dir}/_summary"
    if not exists(spark, f"{summary}/layout/_SUCCESS"):
        _write_summaries(spark, submissions, out_dir, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    buckets = spark.read.schema("buckets int").parquet(f"{summary}/layout").first()[0]
    made: list[str] = []

    def part(name: str, schema: str, touched: list[int]) -> DataFrame:
        stored = spark.read.schema(f"run_id string, Id bigint, {schema}, bucket int").parquet(f"{summary}/{name}")
        return stored.where(F.col("bucket").isin(touched)).drop("bucket")

    def update(latest: DataFrame, batch_id: int) -> None:
        previous = max(n for f in child_folders(spark, out_dir) if f.startswith("batch_id=") and (n := int(f[9:])) < batch_id)
        truth = spark.createDataFrame([], TRUTH_SCHEMA)
        if previous >= 0:
            truth = spark.read.schema(TRUTH_SCHEMA).parquet(f"{out_dir}/_truth/{previous}")
        here = f"{out_dir}/_truth/{batch_id}"
        now = latest.select("Id", F.col("truth").alias("new_truth"), F.lit(True).alias("touched"))
        merged = truth.withColumnRenamed("truth", "old_truth").join(now, "Id", "full")
        (merged.select("Id", F.when(F.col("touched"), F.col("new_truth")).otherwise(F.col("old_truth")).alias("truth"),
                       "old_truth").write.mode("overwrite").parquet(here))
        changes = (spark.read.schema(f"{TRUTH_SCHEMA}, old_truth double").parquet(here)
                   .where(~F.col("truth").eqNullSafe(F.col("old_truth")))
                   .select("Id", "old_truth", F.col("truth").alias("new_truth")))
        touched = [r[0] for r in changes.select(_bucket("Id", buckets)).distinct().collect()]
        totals = spark.read.parquet(f"{out_dir}/batch_id={previous}").select(COUNTERS)
        changed = apply_changes(totals, changes, part("per_key", "n_rows bigint, n_valid bigint", touched),
                                part("valid", "SalePrice double", touched))
        with_grades(changed).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        # A restart replays at most the last batch, which needs the version before it.
        made.append(here)
        while len(made) > 2:
            remove_made(spark, made.pop(0))

    writer = (latest_truth_stream(spark, source, max_files_per_trigger).writeStream
              .outputMode("update").foreachBatch(update).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_grades(spark: SparkSession, out_dir: str) -> DataFrame:
    """The grades after the latest processed batch (before any outcome: no truth yet)."""
    last = max(int(f[9:]) for f in child_folders(spark, out_dir) if f.startswith("batch_id="))
    return spark.read.parquet(f"{out_dir.rstrip('/')}/batch_id={last}").select(GRADE_COLUMNS)


def run_grading(spark: SparkSession, source: str, submissions: DataFrame, out_dir: str,
                checkpoint: str) -> DataFrame:
    """Process every outcome that has arrived, then return the current grades."""
    start_grading(spark, source, submissions, out_dir, checkpoint).awaitTermination()
    return current_grades(spark, out_dir)
