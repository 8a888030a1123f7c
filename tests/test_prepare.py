"""Projection, fills, split and categorical indexing, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from pricewise.operators import prepare as prep
from pricewise.plans import preparation
from pricewise.spec import TableSpec, catalog_frame, spec_from_catalog
from pricewise.housing import housing_spec


def test_zero_fill_keeps_types_and_strings(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (None, "c")], "x int, s string")
    out = prep.fill_constant(df, 0)
    assert [tuple(r) for r in out.collect()] == [(1, "a"), (2, None), (0, "c")]
    assert dict(out.dtypes)["x"] == "int"


def test_mean_fill_is_not_truncated(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    means = prep.learned_means(df, ["x"])
    assert means == {"x": 1.5}
    assert [r.x for r in prep.fill_with_means(df, means).collect()] == [1.0, 2.0, 1.5]


def test_mean_fill_uses_training_means(spark):
    train = spark.createDataFrame([(10,), (20,)], "x int")
    score = spark.createDataFrame([(1000,), (None,)], "x int")
    out = prep.fill_with_means(score, prep.learned_means(train, ["x"]))
    assert [r.x for r in out.collect()] == [1000.0, 15.0]


def test_all_null_feature_is_an_error_naming_it(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "x int, empty int")
    with pytest.raises(ValueError, match="empty"):
        prep.learned_means(df, ["x", "empty"])
    with pytest.raises(Exception, match="empty"):
        prep.feature_means(df, ["x", "empty"]).collect()


def test_digit_leading_names_resolve(spark):
    spec = TableSpec(columns=(("Id", "int"), ("1stFlrSF", "int"), ("3SsnPorch", "int"), ("SalePrice", "int")),
                     key="Id", label="SalePrice", features=("1stFlrSF", "3SsnPorch"))
    df = spark.createDataFrame([(1, 5, None, 100)], spec.schema())
    out = prep.as_array(prep.assemble(prep.prepared_rows(df, spec), spec)).first()
    assert out.features == [5.0, 0.0]


def test_split_is_stable_disjoint_and_whole(spark, sf01):
    sold = spark.read.parquet(f"{sf01}/sold_homes.parquet").select("Id", "loaded_at")
    flag = prep.holdout_flag(42)
    a = {(r.Id, r.loaded_at, r.h) for r in sold.select("*", flag.alias("h")).collect()}
    shuffled = sold.repartition(7).orderBy(F.rand(3))
    b = {(r.Id, r.loaded_at, r.h) for r in shuffled.select("*", flag.alias("h")).collect()}
    assert a == b
    train, hold = prep.split(sold, 42)
    assert train.count() + hold.count() == sold.count()
    assert train.join(hold, ["Id", "loaded_at"]).count() == 0
    share = hold.count() / sold.count()
    assert 0.19 <= share <= 0.21
    other = {(r.Id, r.loaded_at) for r in prep.split(sold, 7)[1].collect()}
    assert other != {(r.Id, r.loaded_at) for r in hold.collect()}


def test_holdout_split_job_keeps_every_row(spark, sf01):
    out = preparation.holdout_split(spark, sf01)
    assert out.count() == spark.read.parquet(f"{sf01}/sold_homes.parquet").count()
    assert out.columns == ["Id", "loaded_at", "holdout"]


def test_categorical_index_laws(spark, sf01):
    out = preparation.index_categorical(spark, sf01).collect()
    by_feature = {}
    for r in out:
        by_feature.setdefault(r.feature, []).append((r.value, r.category))
    for f, pairs in by_feature.items():
        pairs.sort()
        assert [c for _, c in pairs] == list(range(len(pairs))), f
        assert len(pairs) <= 20


def test_catalog_round_trip(spark):
    spec = housing_spec()
    assert spec_from_catalog(catalog_frame(spark, spec)) == spec


def test_catalog_without_a_slot_puts_feature_last(spark):
    rows = [("Id", 1, "bigint", "key", None, True), ("b", 2, "int", "feature", None, True),
            ("a", 3, "int", "feature", 0, True), ("SalePrice", 4, "int", "label", None, False)]
    cat = spark.createDataFrame(rows, "column_name string, position int, data_type string, role string, "
                                      "feature_slot int, in_unlabeled boolean")
    spec = spec_from_catalog(cat)
    assert spec.features == ("a", "b") and spec.slots == (0, None)


def test_fitted_mean_fill_and_indexer(spark):
    from pricewise.operators.models import fit_indexer, fit_mean_fill
    train = spark.createDataFrame([(1, 3), (2, 3), (None, 4)], "x int, c int")
    filled = fit_mean_fill(train, ["x"]).transform(spark.createDataFrame([(None, 1)], "x int, c int"))
    assert filled.first()["x__in"] == 1.5
    idx = fit_indexer(train, ["x", "c"], max_categories=2)
    meta = idx.stages[-1].categoryMaps
    assert set(meta) == {1} and sorted(meta[1]) == [3.0, 4.0]
    assert idx.transform(spark.createDataFrame([(5, 9)], "x int, c int")).count() == 1


def test_null_labels_drop_or_train_as_zero(spark):
    from pricewise.operators.models import training_rows
    spec = TableSpec(columns=(("Id", "int"), ("f", "int"), ("y", "int")), key="Id", label="y", features=("f",))
    df = spark.createDataFrame([(1, 1, 10), (2, 2, None)], spec.schema())
    assert sorted(tuple(r) for r in training_rows(df, spec, fill_label=True).collect()) == [(1, 10, 1), (2, 0, 2)]
    assert [r.Id for r in training_rows(df, spec, fill_label=False).collect()] == [1]


def test_empty_training_table_is_an_error(spark):
    from pricewise.operators.models import fit
    spec = TableSpec(columns=(("Id", "int"), ("f", "int"), ("y", "int")), key="Id", label="y", features=("f",))
    with pytest.raises(ValueError, match="no rows"):
        fit(spark.createDataFrame([], spec.schema()), spec, "tree")
