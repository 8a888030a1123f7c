"""Streaming jobs: arrival order, grouping and restarts do not change the result."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from compare import normalized
from pricewise.operators import models
from pricewise.operators.evaluate import grade_runs, truth_prices
from pricewise.sources.tables import catalog_spec, stream_source
from pricewise.streaming import grade_outcomes, score_listings


def _drop_chunk(spark, df, folder, name):
    """Write ``df`` as one Parquet file named ``name`` inside ``folder`` (an arriving file)."""
    tmp = f"{folder}-staging-{name}"
    df.coalesce(1).write.parquet(tmp)
    part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
    os.makedirs(folder, exist_ok=True)
    shutil.copy(part, os.path.join(folder, name))


def _chunks(df, k, seed):
    b = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(k))
    return [df.where(b == i) for i in range(k)]


def test_grading_stream_equals_batch_across_restarts(spark, sf01, scratch):
    outcomes = spark.read.parquet(f"{sf01}/sale_outcomes.parquet")
    subs = spark.read.parquet(f"{sf01}/price_submissions.parquet").select("run_id", "Id", "SalePrice")
    src, out, ckpt = f"{scratch}/in", f"{scratch}/grades", f"{scratch}/ckpt"
    parts = _chunks(outcomes, 4, 11)
    # Later chunks arrive first, and one chunk arrives twice: order and repeats must not matter.
    for i, part in enumerate([parts[3], parts[1]]):
        _drop_chunk(spark, part, src, f"o{i}.parquet")
    grade_outcomes.run_grading(spark, src, subs, out, ckpt)
    for i, part in enumerate([parts[0], parts[2], parts[1]], start=2):
        _drop_chunk(spark, part, src, f"o{i}.parquet")
    final = grade_outcomes.run_grading(spark, src, subs, out, ckpt)
    batch = grade_runs(subs, truth_prices(outcomes))
    assert normalized([tuple(r) for r in final.select(*batch.columns).collect()]) == \
        normalized([tuple(r) for r in batch.collect()])
    assert len(os.listdir(out)) >= 2


def test_scoring_stream_is_exactly_once(spark, sf01, scratch):
    spec = catalog_spec(spark, sf01)
    sold = spark.read.parquet(f"{sf01}/sold_homes.parquet")
    model_path = f"{scratch}/model"
    models.fit(models.training_rows(sold, spec), spec, "tree").write().save(model_path)
    listed = spark.read.parquet(f"{sf01}/unsold_homes.parquet")
    src, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    parts = _chunks(listed, 3, 5)
    _drop_chunk(spark, parts[2], src, "l0.parquet")
    q = score_listings.start_scoring(spark, src, model_path, table, ckpt, spec)
    q.awaitTermination()
    # Re-delivery of a whole file and new files after a restart.
    for i, part in enumerate([parts[0], parts[2], parts[1]], start=1):
        _drop_chunk(spark, part, src, f"l{i}.parquet")
    score_listings.start_scoring(spark, src, model_path, table, ckpt, spec).awaitTermination()
    got = spark.read.parquet(table)
    keys = listed.select("Id", "loaded_at").distinct().count()
    assert got.count() == keys == got.select("Id", "loaded_at").distinct().count()
    from pyspark.ml import PipelineModel
    batch = (PipelineModel.load(model_path).transform(listed.dropDuplicates(["Id", "loaded_at"]))
             .select("Id", "loaded_at", F.col("prediction").alias("SalePrice")))
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    assert got.select("SalePrice").distinct().count() <= 32


def test_late_and_corrected_prices(spark, scratch):
    # Made-up outcomes in three arrivals: a correction, a late older record, a withdrawn price.
    arrivals = [
        [(1, 100, "2024-01-01"), (2, 200, "2024-01-01")],
        [(1, 150, "2024-03-01"), (2, 999, "2023-12-01"), (3, 300, "2024-01-01")],
        [(3, None, "2024-05-01"), (1, 150, "2024-03-01")],
    ]
    subs = spark.createDataFrame([("r", 1, 140.0), ("r", 2, 210.0), ("r", 3, 1.0), ("r", 4, 5.0)],
                                 "run_id string, Id bigint, SalePrice double")
    src, out, ckpt = f"{scratch}/in", f"{scratch}/g", f"{scratch}/c"
    for i, rows in enumerate(arrivals):
        df = spark.createDataFrame(rows, "Id bigint, SalePrice int, t string").select(
            "Id", "SalePrice", F.to_timestamp("t").alias("recorded_at"))
        _drop_chunk(spark, df, src, f"a{i}.parquet")
        g = grade_outcomes.run_grading(spark, src, subs, out, ckpt).first()
    assert (g.matched, g.missing, g.extra, g.duplicate, g.invalid, g.null_ids) == (2, 0, 2, 0, 0, 0)
    assert abs(g.rmse - ((10 ** 2 + 10 ** 2) / 2) ** 0.5) < 1e-9


def test_grading_summaries_are_read_by_bucket(spark, sf01, scratch):
    subs = spark.read.parquet(f"{sf01}/price_submissions.parquet").select("run_id", "Id", "SalePrice")
    grade_outcomes.run_grading(spark, stream_source(sf01, "sale_outcomes"), subs, f"{scratch}/g", f"{scratch}/c")
    summary = spark.read.parquet(f"{scratch}/g/_summary/per_key")
    part = summary.where(F.col("bucket").isin([1, 5]))
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket" in plan and "IN (1,5)" in plan
    assert part.count() < summary.count()


def test_grading_restarts_under_other_settings_and_from_a_folder(spark, sf01, scratch):
    outcomes = spark.read.parquet(f"{sf01}/sale_outcomes.parquet")
    subs = spark.read.parquet(f"{sf01}/price_submissions.parquet").select("run_id", "Id", "SalePrice")
    source, before = stream_source(scratch, "sale_outcomes"), spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions, part in zip(("16", "4"), _chunks(outcomes, 2, 3)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            part.repartition(3).write.mode("append").parquet(f"{scratch}/sale_outcomes.parquet")
            final = grade_outcomes.run_grading(spark, source, subs, f"{scratch}/g", f"{scratch}/c")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    batch = grade_runs(subs, truth_prices(outcomes))
    assert normalized([tuple(r) for r in final.select(*batch.columns).collect()]) == \
        normalized([tuple(r) for r in batch.collect()])


def test_grading_without_a_valid_submission(spark, scratch):
    # Made-up outcome and prediction.
    truth = spark.createDataFrame([(1, 100, "2024-01-01")], "Id bigint, SalePrice int, t string").select(
        "Id", "SalePrice", F.to_timestamp("t").alias("recorded_at"))
    truth.write.parquet(f"{scratch}/in")
    subs = spark.createDataFrame([("r", 1, None)], "run_id string, Id bigint, SalePrice double")
    g = grade_outcomes.run_grading(spark, f"{scratch}/in", subs, f"{scratch}/g", f"{scratch}/c").first()
    assert tuple(g) == ("r", 0, 1, 0, 0, 1, 0, None)
