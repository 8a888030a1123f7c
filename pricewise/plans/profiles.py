"""Profiles of the sale records: nulls, text values, rule breaks, labels, versions, summaries.

"Current version" means the latest row of each key by load time; rows that tie on key and load
time are copies of one delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.predicates import exact_mean
from ..functions.text import fold_spelling, spelling_map
from ..housing import HOME_COLUMNS, LOADED_AT, NEIGHBORHOOD
from ..operators import profile
from ..operators.versions import content_versions, latest_rows
from ..sources.tables import LISTED, SOLD, catalog_spec, table

_ALL_COLUMNS = [n for n, _ in HOME_COLUMNS] + ["source_file", "loaded_at"]
_STRINGS = [n for n, t in HOME_COLUMNS if t == "string"]
_LATEST = ("(SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY Id ORDER BY loaded_at DESC) AS rn "
           "FROM sold_homes) WHERE rn = 1)")
_FOLD = "lower(trim(nfc_normalize(Neighborhood)))"


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the sale records (empty text and 'NA' are values)."""
    return profile.null_profile(table(spark, root, SOLD))


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {i + 1} AS position, COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
    f"(COUNT(*) FILTER (WHERE \"{c}\" IS NULL))::DOUBLE / COUNT(*) AS share FROM sold_homes"
    for i, c in enumerate(_ALL_COLUMNS))


def categorical_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every value of every text attribute, exactly as stored, null included."""
    spec = catalog_spec(spark, root)
    return profile.value_counts(table(spark, root, SOLD), spec.string_columns())


CATEGORICAL_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", \"{c}\" AS value, COUNT(*) AS rows FROM sold_homes GROUP BY \"{c}\""
    for c in _STRINGS)


def _value_rules() -> dict:
    c = F.col
    areas = ["LotArea", "GrLivArea", "TotalBsmtSF", "GarageArea", "FirstFlrSF", "SecondFlrSF"]
    neg = c(areas[0]) < 0
    for a in areas[1:]:
        neg = neg | (c(a) < 0)
    parts = ["GrLivArea", "FirstFlrSF", "SecondFlrSF", "LowQualFinSF"]
    all_there = c(parts[0]).isNotNull()
    for p in parts[1:]:
        all_there = all_there & c(p).isNotNull()
    total = c("FirstFlrSF").cast("bigint") + c("SecondFlrSF") + c("LowQualFinSF")
    return {
        "month_out_of_range": (c("MoSold") < 1) | (c("MoSold") > 12),
        "quality_out_of_range": (c("OverallQual") < 1) | (c("OverallQual") > 10)
                                | (c("OverallCond") < 1) | (c("OverallCond") > 9),
        "remodel_before_built": c("YearRemodAdd") < c("YearBuilt"),
        "built_after_sale": c("YearBuilt") > c("YrSold"),
        "negative_area": neg,
        "non_positive_price": c("SalePrice") <= 0,
        "living_area_mismatch": all_there & (c("GrLivArea") != total),
    }


def validate_value_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each basic value rule; a comparison with null never breaks a rule."""
    return profile.rule_counts(table(spark, root, SOLD), _value_rules())


_RULES_SQL = {
    "month_out_of_range": "MoSold < 1 OR MoSold > 12",
    "quality_out_of_range": "OverallQual < 1 OR OverallQual > 10 OR OverallCond < 1 OR OverallCond > 9",
    "remodel_before_built": "YearRemodAdd < YearBuilt",
    "built_after_sale": "YearBuilt > YrSold",
    "negative_area": "LotArea < 0 OR GrLivArea < 0 OR TotalBsmtSF < 0 OR GarageArea < 0 OR FirstFlrSF < 0 OR SecondFlrSF < 0",
    "non_positive_price": "SalePrice <= 0",
    "living_area_mismatch": "GrLivArea IS NOT NULL AND FirstFlrSF IS NOT NULL AND SecondFlrSF IS NOT NULL "
                            "AND LowQualFinSF IS NOT NULL AND GrLivArea <> FirstFlrSF + SecondFlrSF + LowQualFinSF",
}
VALIDATE_VALUE_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{k}' AS rule, COUNT(*) FILTER (WHERE {v}) AS rows FROM sold_homes" for k, v in _RULES_SQL.items())


def label_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing labels and the spread of sale prices over all sale rows."""
    sold = table(spark, root, SOLD)
    return sold.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("Id").alias("distinct_ids"),
                    F.count_if(F.col("SalePrice").isNull()).alias("null_labels"),
                    F.min("SalePrice").alias("min_price"), F.max("SalePrice").alias("max_price"),
                    exact_mean("SalePrice").alias("mean_price"),
                    F.stddev_samp("SalePrice").alias("stddev_price"))


LABEL_PROFILE_SQL = (
    "SELECT COUNT(*) AS rows, COUNT(DISTINCT Id) AS distinct_ids, "
    "COUNT(*) FILTER (WHERE SalePrice IS NULL) AS null_labels, MIN(SalePrice) AS min_price, "
    "MAX(SalePrice) AS max_price, AVG(SalePrice)::DOUBLE AS mean_price, STDDEV_SAMP(SalePrice) AS stddev_price "
    "FROM sold_homes")


def id_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    """Keys present among both sold homes and listings, with their row counts on each side.

    Both sides are counted per key first (map-side combined), so the join is between two
    key-partitioned aggregates and needs no further shuffle.
    """
    sold = table(spark, root, SOLD).groupBy("Id").agg(F.count(F.lit(1)).alias("sold_rows"))
    listed = table(spark, root, LISTED).groupBy("Id").agg(F.count(F.lit(1)).alias("listed_rows"))
    return sold.join(listed, on="Id", how="inner")


ID_OVERLAP_CHECK_SQL = (
    "SELECT s.Id, s.n AS sold_rows, l.n AS listed_rows FROM "
    "(SELECT Id, COUNT(*) AS n FROM sold_homes GROUP BY Id) s JOIN "
    "(SELECT Id, COUNT(*) AS n FROM unsold_homes GROUP BY Id) l ON s.Id = l.Id")


def conflicting_sale_versions(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose sale record exists in more than one content, and whether the price changed."""
    spec = catalog_spec(spark, root)
    return content_versions(table(spark, root, SOLD), spec.key, spec.names, LOADED_AT, spec.label)


_CONTENT = ", ".join(f'"{n}"' for n, _ in HOME_COLUMNS)
CONFLICTING_SALE_VERSIONS_SQL = (
    f"SELECT Id, COUNT(*) AS versions, SUM(r)::BIGINT AS rows, MIN(f) AS first_loaded, MAX(l) AS last_loaded, "
    "(COUNT(DISTINCT SalePrice) + MAX(CASE WHEN SalePrice IS NULL THEN 1 ELSE 0 END)) > 1 AS price_changed "
    f"FROM (SELECT {_CONTENT}, COUNT(*) AS r, MIN(loaded_at) AS f, MAX(loaded_at) AS l FROM sold_homes "
    f"GROUP BY {_CONTENT}) GROUP BY Id HAVING COUNT(*) > 1")


def sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Homes sold and their total and mean price per month of sale, current versions only."""
    cur = latest_rows(table(spark, root, SOLD), "Id", LOADED_AT, ["YrSold", "MoSold", "SalePrice"])
    return (cur.groupBy("YrSold", "MoSold")
            .agg(F.count(F.lit(1)).alias("homes"), F.count("SalePrice").alias("priced"),
                 F.sum(F.col("SalePrice").cast("bigint")).alias("total_price"))
            .withColumn("mean_price", (F.col("total_price") / F.col("priced")).cast("double")))


SALES_BY_MONTH_SQL = (
    "SELECT YrSold, MoSold, COUNT(*) AS homes, COUNT(SalePrice) AS priced, SUM(SalePrice)::BIGINT AS total_price, "
    f"(SUM(SalePrice)::DOUBLE / COUNT(SalePrice)) AS mean_price FROM {_LATEST} GROUP BY YrSold, MoSold")


def price_stats_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Price summary per unified neighborhood name, current versions only.

    Aggregated by raw spelling first (count, min, max, exact sum), then the few spelling groups
    are folded and merged: the fold runs once per spelling, not once per row.
    """
    cur = latest_rows(table(spark, root, SOLD), "Id", LOADED_AT, [NEIGHBORHOOD, "SalePrice"])
    raw = (cur.groupBy(NEIGHBORHOOD)
           .agg(F.count(F.lit(1)).alias("homes"), F.count("SalePrice").alias("priced"),
                F.min("SalePrice").alias("min_price"), F.max("SalePrice").alias("max_price"),
                F.sum(F.col("SalePrice").cast("bigint")).alias("total")))
    folded = raw.withColumn("_folded", fold_spelling(F.col(NEIGHBORHOOD)))
    return (folded.groupBy(F.col("_folded").alias("neighborhood"))
            .agg(F.sum("homes").cast("bigint").alias("homes"), F.sum("priced").cast("bigint").alias("priced"),
                 F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
                 F.sum("total").alias("_total"))
            .select("neighborhood", "homes", "priced", "min_price", "max_price",
                    (F.col("_total") / F.col("priced")).cast("double").alias("mean_price")))


PRICE_STATS_BY_NEIGHBORHOOD_SQL = (
    f"SELECT {_FOLD} AS neighborhood, COUNT(*) AS homes, COUNT(SalePrice) AS priced, MIN(SalePrice) AS min_price, "
    f"MAX(SalePrice) AS max_price, AVG(SalePrice)::DOUBLE AS mean_price FROM {_LATEST} GROUP BY {_FOLD}")


def approx_price_quantiles_by_neighborhood(spark: SparkSession, root: str,
                                           accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per unified neighborhood, current priced versions only.

    ``percentile_approx`` keeps a mergeable quantile summary per group (partial aggregation),
    so the skewed neighborhood is summarized in every task rather than sorted in one; its rank
    error is at most 1/accuracy of the group size.  The spelling fold joins a map of distinct
    spellings, taken from a scan of that column alone and broadcast by AQE when small.
    """
    cur = (latest_rows(table(spark, root, SOLD), "Id", LOADED_AT, [NEIGHBORHOOD, "SalePrice"])
           .where(F.col("SalePrice").isNotNull()))
    spellings = spelling_map(table(spark, root, SOLD), NEIGHBORHOOD, "_folded")
    named = cur.join(spellings, on=NEIGHBORHOOD, how="left")
    q = F.percentile_approx("SalePrice", [0.25, 0.5, 0.75], accuracy)
    return (named.groupBy(F.col("_folded").alias("neighborhood")).agg(F.count(F.lit(1)).alias("homes"), q.alias("_q"))
            .select("neighborhood", "homes", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("p75")))


def approx_feature_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct values per model feature, to choose the categorical ones."""
    spec = catalog_spec(spark, root)
    return profile.approx_cardinality(table(spark, root, SOLD), spec.features, slots=spec.slots)
