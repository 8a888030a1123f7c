"""Profiles and run summaries on a small made-up market whose answers were worked out by hand."""

import math
import statistics
from datetime import datetime

import pytest

from pricewise.housing import housing_spec
from pricewise.plans import grading, profiles
from pricewise.spec import catalog_frame

SPEC = housing_spec()
EARLY, LATE = datetime(2024, 1, 1), datetime(2024, 2, 1)


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """Made-up sales, listings, revealed prices and runs, with nulls, repeats and corrections."""
    root = str(tmp_path_factory.mktemp("known"))

    def save(name, rows, columns):
        schema = ", ".join(f"{c} {t}" for c, t in columns)
        spark.createDataFrame([tuple(r.get(c) for c, _ in columns) for r in rows], schema).write.parquet(f"{root}/{name}.parquet")

    oak = dict(YrSold=2020, MoSold=5)
    elm = dict(Neighborhood="Elm", YrSold=2021, MoSold=1)
    sold = [
        dict(oak, Id=1, loaded_at=EARLY, Neighborhood="Oak", SalePrice=100),
        dict(oak, Id=1, loaded_at=LATE, Neighborhood="Oak", SalePrice=120),
        dict(oak, Id=2, loaded_at=EARLY, Neighborhood=" OAK "),
        dict(oak, Id=2, loaded_at=EARLY, Neighborhood=" OAK "),
        dict(Id=3, loaded_at=EARLY, YrSold=2021, MoSold=13, SalePrice=300),
        dict(Id=3, loaded_at=LATE, YrSold=2021, MoSold=13, SalePrice=300),
        dict(Id=4, loaded_at=EARLY, Neighborhood="Elm", SalePrice=0, OverallQual=11, YearBuilt=2000, YearRemodAdd=1990,
             LotArea=-1, GrLivArea=10, FirstFlrSF=6, SecondFlrSF=5, LowQualFinSF=0),
        dict(elm, Id=6, loaded_at=EARLY, MSZoning="x", GrLivArea=5),
        dict(elm, Id=6, loaded_at=LATE, Street="x", SalePrice=50),
        dict(elm, Id=7, loaded_at=EARLY, MSZoning="x", SalePrice=70, YearBuilt=2022),
        dict(elm, Id=7, loaded_at=LATE, Street="x", SalePrice=70, YearBuilt=2022),
    ]
    listed = [dict(oak, Id=2, loaded_at=EARLY, Neighborhood="Oak"), dict(elm, Id=2, loaded_at=LATE, Neighborhood="ELM"),
              dict(Id=5, loaded_at=EARLY), dict(oak, Id=8, loaded_at=EARLY, Neighborhood="Oak")]
    delivery = [("source_file", "string"), ("loaded_at", "timestamp")]
    save("sold_homes", sold, [*SPEC.columns, *delivery])
    save("unsold_homes", listed, [*((c, t) for c, t in SPEC.columns if c != "SalePrice"), *delivery])
    catalog_frame(spark, SPEC).write.parquet(f"{root}/home_columns.parquet")
    outcomes = [(2, 100, EARLY), (2, 200, LATE), (5, 50, EARLY), (8, 1, EARLY), (8, None, LATE), (9, 10, EARLY)]
    spark.createDataFrame(outcomes, "Id bigint, SalePrice int, recorded_at timestamp").write.parquet(f"{root}/sale_outcomes.parquet")
    nan = float("nan")
    runs = [("a", 2, 210.0), ("a", 5, 50.0),
            ("b", 2, 190.0), ("b", 2, 230.0), ("b", 5, nan), ("b", 9, 10.0), ("b", None, 7.0), ("b", 8, 5.0),
            ("c", 2, None), ("c", 5, 80.0), ("c", 5, 80.0), ("c", 8, 9.0), ("c", 8, 11.0)]
    spark.createDataFrame(runs, "run_id string, Id bigint, SalePrice double").write.parquet(f"{root}/price_submissions.parquet")
    return root


EVERY_ERROR = {("a", "elm", 1, 10.0), ("a", None, 1, 0.0), ("b", "elm", 2, round(math.sqrt(500), 6)), ("b", None, 1, 0.0), ("c", None, 2, 30.0)}
MONTH = {"elm": (2021, 1), None: (None, None)}

EXPECTED = {
    profiles.sales_by_month: {(2020, 5, 2, 1, 120, 120.0), (2021, 13, 1, 1, 300, 300.0), (None, None, 1, 1, 0, 0.0), (2021, 1, 2, 2, 120, 60.0)},
    profiles.price_stats_by_neighborhood: {("oak", 2, 1, 120, 120, 120.0), (None, 1, 1, 300, 300, 300.0), ("elm", 3, 3, 0, 70, 40.0)},
    profiles.approx_price_quantiles_by_neighborhood: {("oak", 1, 120, 120, 120), (None, 1, 300, 300, 300), ("elm", 3, 0, 50, 70)},
    profiles.id_overlap_check: {(2, 2, 2)},
    profiles.validate_value_ranges: {
        ("month_out_of_range", 2), ("quality_out_of_range", 1), ("remodel_before_built", 1), ("built_after_sale", 2),
        ("negative_area", 1), ("non_positive_price", 1), ("living_area_mismatch", 1)},
    profiles.conflicting_sale_versions: {(1, 2, 2, EARLY, LATE, True), (6, 2, 2, EARLY, LATE, True), (7, 2, 2, EARLY, LATE, False)},
    profiles.label_profile: {(11, 6, 3, 0, 300, 126.25, round(statistics.stdev([100, 120, 300, 300, 0, 50, 70, 70]), 6))},
    grading.rmse_by_neighborhood: EVERY_ERROR,
    grading.rmse_by_sale_month: {(run, *MONTH[where], n, error) for run, where, n, error in EVERY_ERROR},
    grading.run_prediction_summary: {("a", 2, 2, 0, 0, 50.0, 210.0, 130.0, 2), ("b", 6, 4, 1, 1, 5.0, 230.0, 88.4, 5), ("c", 5, 3, 0, 1, 9.0, 80.0, 45.0, 3)},
    grading.latest_run_prediction_per_id: {(2, "b", 210.0), (5, "c", 80.0), (8, "c", 10.0), (9, "b", 10.0)},
    grading.prediction_changes_between_runs: {(8, 5.0, 10.0, 5.0)},
    grading.baseline_mean_predictions: {(2, 126.25), (5, 126.25), (8, 126.25)},
    grading.baseline_grade: {(2, 1, round(math.sqrt((73.75 ** 2 + 76.25 ** 2) / 2), 6))},
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_known_answers(spark, market, job):
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in job(spark, market).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == EXPECTED[job]


def test_nulls_and_values_of_each_column(spark, market):
    nulls = {r["column"]: (r.position, r.nulls, r.share) for r in profiles.column_null_profile(spark, market).collect()}
    assert len(nulls) == 83
    assert (nulls["Id"], nulls["SalePrice"], nulls["Neighborhood"]) == ((1, 0, 0.0), (81, 3, 3 / 11), (13, 2, 2 / 11))
    values = {(r["column"], r["value"]): r["rows"] for r in profiles.categorical_value_counts(spark, market).collect()}
    assert {v: n for (c, v), n in values.items() if c == "Neighborhood"} == {"Oak": 2, " OAK ": 2, None: 2, "Elm": 5}
    assert {v: n for (c, v), n in values.items() if c == "Street"} == {"x": 2, None: 9}


def test_preview_is_sorted_with_nulls_last(spark, market):
    assert [tuple(r) for r in grading.preview_predictions(spark, market).collect()] == [(2, None), (5, 80.0), (5, 80.0), (8, 9.0), (8, 11.0)]
