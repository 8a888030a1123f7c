"""Physical plans keep the properties the jobs are designed around at scale."""

import re

from pricewise.plans import grading, profiles


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_version_is_a_pruned_hash_aggregation(spark, sf01):
    plan = _plan(profiles.sales_by_month(spark, sf01))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["Id", "MoSold", "SalePrice", "YrSold", "loaded_at"]
    assert "SortAggregate" not in plan and "Window" not in plan


def test_serving_table_combines_before_each_shuffle(spark, sf01):
    plan = _plan(grading.latest_run_prediction_per_id(spark, sf01))
    assert "REPARTITION" not in plan
    assert plan.count("partial_avg(SalePrice") and plan.count("partial_max_by(")
    assert "IsNotNull(Id)" in plan and "IsNotNull(SalePrice)" in plan


def test_preview_is_a_top_n_not_a_sort(spark, sf01):
    plan = _plan(grading.preview_predictions(spark, sf01))
    assert "TakeOrderedAndProject" in plan and "Exchange rangepartitioning" not in plan


def test_grading_keeps_null_keys_out_of_the_join(spark, sf01):
    plan = _plan(grading.grade_submission_runs(spark, sf01))
    join_scan = [ln for ln in plan.splitlines() if "FileScan" in ln and "SalePrice:double" in ln]
    assert join_scan and all("IsNotNull(Id)" in ln for ln in join_scan)


def test_spelling_fold_runs_after_pre_aggregation(spark, sf01):
    plan = _plan(profiles.price_stats_by_neighborhood(spark, sf01))
    python_at = plan.index("ArrowEvalPython") if "ArrowEvalPython" in plan else plan.index("Python")
    # The plan string lists operators top-down: the raw-spelling aggregate sits below the fold.
    assert plan.find("HashAggregate(keys=[Neighborhood", python_at) > python_at
