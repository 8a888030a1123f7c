"""Approximate profiles stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from pricewise.functions.text import fold_text
from pricewise.operators.versions import latest_rows
from pricewise.plans import profiles


def test_cardinality_within_ten_percent(spark, sf01):
    sold = spark.read.parquet(f"{sf01}/sold_homes.parquet")
    approx = {r.feature: r.approx_distinct for r in profiles.approx_feature_cardinality(spark, sf01).collect()}
    assert len(approx) == 32
    exact = sold.agg(*[F.count_distinct(f).alias(f) for f in approx]).first().asDict()
    for f, n in exact.items():
        assert abs(approx[f] - n) <= 0.1 * n, f


def test_quartiles_within_one_percent_rank(spark, sf01):
    got = {r.neighborhood: r for r in profiles.approx_price_quantiles_by_neighborhood(spark, sf01).collect()}
    cur = latest_rows(spark.read.parquet(f"{sf01}/sold_homes.parquet"), "Id", "loaded_at",
                      ["Neighborhood", "SalePrice"]).where("SalePrice IS NOT NULL").collect()
    groups = {}
    for r in cur:
        groups.setdefault(fold_text(r.Neighborhood), []).append(r.SalePrice)
    assert set(groups) == set(got)
    for name, prices in groups.items():
        prices.sort()
        n = len(prices)
        row = got[name]
        assert row.homes == n and row.p25 <= row.median <= row.p75
        for q, v in ((0.25, row.p25), (0.5, row.median), (0.75, row.p75)):
            assert v in prices
            rank = sum(1 for p in prices if p <= v)
            assert abs(rank - q * n) <= max(1.0, 0.01 * n), (name, q)


def test_fold_unifies_spellings():
    # Made-up spellings of one name: composed, decomposed, upper case, trailing space.
    names = ["Côte Verte", "Côte Verte", "CÔTE VERTE", "Côte Verte "]
    assert {fold_text(n) for n in names} == {"côte verte"}
    assert fold_text(None) is None
