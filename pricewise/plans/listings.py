"""Jobs that set current listings beside the homes already sold: drift of features, comparable sales.

Both sides count each home once, by its latest row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..functions.text import fold_spelling
from ..housing import HOME_FEATURES, LOADED_AT, NEIGHBORHOOD
from ..operators.versions import latest_rows
from ..sources.tables import LISTED, SOLD, catalog_spec, table

AREA = "GrLivArea"
COMPARABLES = 5


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far listings are from the sold homes in each feature: missing shares, and the greatest gap
    between the two cumulative distributions (0 equal, 1 apart).

    Rows are counted by feature and value before they are shuffled, so the running sums see distinct
    values only.
    """
    spec = catalog_spec(spark, root)

    def values(name: str, sold: int) -> DataFrame:
        rows = latest_rows(table(spark, root, name), spec.key, LOADED_AT, list(spec.features), wide=True)
        pairs = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("bigint").alias("value")) for f in spec.features]))
        return rows.select(pairs).groupBy("feature", "value").agg(
            (F.count(F.lit(1)) * sold).alias("sold"), (F.count(F.lit(1)) * (1 - sold)).alias("listed"))

    counts = values(SOLD, 1).union(values(LISTED, 0)).groupBy("feature", "value").agg(F.sum("sold").alias("sold"), F.sum("listed").alias("listed"))
    whole = Window.partitionBy("feature")
    upto = whole.orderBy(F.col("value").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = lambda side: F.when(F.col("value").isNotNull(), F.col(side))
    share = lambda side: F.try_divide(F.sum(known(side)).over(upto), F.sum(known(side)).over(whole))
    missing = lambda side: F.try_divide(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(side))), F.lit(0)), F.sum(side))
    found = counts.withColumn("gap", F.abs(share("sold") - share("listed"))).groupBy("feature").agg(
        missing("sold").alias("sold_missing"), missing("listed").alias("listed_missing"), F.max("gap").alias("distance"))
    names = spark.createDataFrame([(f,) for f in spec.features], "feature string")
    return names.join(found, "feature", "left")


def _latest_sql(name: str) -> str:
    return f"(SELECT * FROM {name} QUALIFY ROW_NUMBER() OVER (PARTITION BY Id ORDER BY loaded_at DESC) = 1)"


FEATURE_DRIFT_SQL = (
    f"WITH s AS MATERIALIZED {_latest_sql(SOLD)}, l AS MATERIALIZED {_latest_sql(LISTED)} " + " UNION ALL ".join(
        f"(WITH c AS (SELECT v, SUM(a) AS a, SUM(b) AS b FROM (SELECT {f} AS v, 1 AS a, 0 AS b FROM s UNION ALL SELECT {f}, 0, 1 FROM l) "
        "GROUP BY v), d AS (SELECT ABS(SUM(a) OVER (ORDER BY v) / SUM(a) OVER () - SUM(b) OVER (ORDER BY v) / SUM(b) OVER ()) AS gap "
        f"FROM c WHERE v IS NOT NULL) SELECT '{f}' AS feature, (SELECT 1 - COUNT({f}) / COUNT(*) FROM s) AS sold_missing, "
        f"(SELECT 1 - COUNT({f}) / COUNT(*) FROM l) AS listed_missing, (SELECT MAX(gap) FROM d) AS distance)" for f in HOME_FEATURES))


def _ranked(difference: Column) -> Column:
    """A sale as a struct that sorts by likeness: area difference, latest sale first, least id."""
    late = lambda c: -F.coalesce(F.col(c).cast("bigint"), F.lit(-(1 << 40)))
    return F.struct(difference.alias("away"), late("YrSold").alias("year"), late("MoSold").alias("month"),
                    "Id", F.col("SalePrice").alias("price"), F.col(AREA).cast("bigint").alias("area"))


def _best(sales: DataFrame, name: str) -> DataFrame:
    """The first sales of each neighborhood and area: all that any listing can need of them."""
    order = Window.partitionBy(name, AREA).orderBy("sale")
    return sales.withColumn("place", F.row_number().over(order)).where(F.col("place") <= COMPARABLES).drop("place")


def comparable_sales(spark: SparkSession, root: str) -> DataFrame:
    """The five sold homes of a listing's neighborhood that are nearest to it in living area.

    Listings are matched by their distinct areas.  The five nearest sales lie among those of the five
    sold areas at or below the listing's and the five above it, so each area gathers a bounded
    number of sales from its neighbors in order, and no listing meets all sales of its neighborhood.
    """
    usable = F.col(NEIGHBORHOOD).isNotNull() & F.col(AREA).isNotNull()
    sold = latest_rows(table(spark, root, SOLD), "Id", LOADED_AT, [NEIGHBORHOOD, AREA, "SalePrice", "YrSold", "MoSold"])
    sales = sold.where(usable & F.col("SalePrice").isNotNull()).select(NEIGHBORHOOD, AREA, _ranked(F.lit(0).cast("bigint")).alias("sale"))
    # The spelling is folded after the first cut, on few rows; the second merges the spellings.
    folded = _best(sales, NEIGHBORHOOD).select(fold_spelling(NEIGHBORHOOD).alias("name"), AREA, "sale")
    areas = _best(folded, "name").groupBy("name", AREA).agg(F.collect_list("sale").alias("sales"))
    up = Window.partitionBy("name").orderBy(AREA)
    near = areas.select("name", AREA,
                        F.flatten(F.collect_list("sales").over(up.rowsBetween(1 - COMPARABLES, 0))).alias("below"),
                        F.flatten(F.collect_list("sales").over(up.rowsBetween(0, COMPARABLES - 1))).alias("above"))

    listed = latest_rows(table(spark, root, LISTED), "Id", LOADED_AT, [NEIGHBORHOOD, AREA]).where(usable)
    wanted = listed.select(NEIGHBORHOOD, AREA).distinct().withColumn("name", fold_spelling(NEIGHBORHOOD))
    down = Window.partitionBy("name").orderBy(F.desc(AREA))
    around = near.join(wanted.select("name", AREA).distinct(), ["name", AREA], "full").select(
        "name", AREA,
        F.last("below", ignorenulls=True).over(up.rowsBetween(Window.unboundedPreceding, 0)).alias("below"),
        F.last("above", ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, -1)).alias("above"))
    both = F.concat(F.coalesce("below", F.array()), F.coalesce("above", F.array()))
    picked = wanted.join(around, ["name", AREA]).select(NEIGHBORHOOD, AREA, F.slice(F.array_sort(F.transform(
        both, lambda s: s.withField("away", F.abs(s["area"] - F.col(AREA))))), 1, COMPARABLES).alias("picks"))
    return (listed.join(picked, [NEIGHBORHOOD, AREA]).select("Id", AREA, F.posexplode("picks").alias("place", "sale"))
            .select("Id", (F.col("place") + 1).alias("rank"), F.col("sale.Id").alias("sold_id"), F.col("sale.price").alias("sold_price"),
                    (F.col("sale.area") - F.col(AREA)).alias("area_difference")))


_NAME = f"lower(trim(nfc_normalize({NEIGHBORHOOD})))"
COMPARABLE_SALES_SQL = (
    "SELECT l.Id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS rank, s.Id AS sold_id, s.SalePrice AS sold_price, "
    f"CAST(s.{AREA} - l.{AREA} AS BIGINT) AS area_difference "
    f"FROM (SELECT *, {_NAME} AS name FROM {_latest_sql(LISTED)}) l JOIN (SELECT *, {_NAME} AS name FROM {_latest_sql(SOLD)}) s "
    f"ON l.name = s.name AND l.{AREA} IS NOT NULL AND s.{AREA} IS NOT NULL AND s.SalePrice IS NOT NULL "
    f"WINDOW w AS (PARTITION BY l.Id ORDER BY ABS(s.{AREA} - l.{AREA}), s.YrSold DESC NULLS LAST, s.MoSold DESC NULLS LAST, s.Id) "
    f"QUALIFY ROW_NUMBER() OVER w <= {COMPARABLES}")
