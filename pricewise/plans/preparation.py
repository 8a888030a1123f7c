"""Jobs that prepare model input: projections, fills, feature vectors, categories, the split.

Each job takes a Spark session and the folder holding the Parquet tables, and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..housing import HOME_FEATURES, LOADED_AT
from ..operators import prepare as prep
from ..sources.tables import LISTED, SOLD, catalog_spec, table

_FEATS = ", ".join(HOME_FEATURES)
_FILLED = ", ".join(f"COALESCE({f}, 0) AS {f}" for f in HOME_FEATURES)


def project_labeled(spark: SparkSession, root: str) -> DataFrame:
    """Key, label and the 32 features of sold homes, in declared order; rows untouched."""
    spec = catalog_spec(spark, root)
    return prep.project(table(spark, root, SOLD), spec, labeled=True)


PROJECT_LABELED_SQL = f"SELECT Id, SalePrice, {_FEATS} FROM sold_homes"


def project_unlabeled(spark: SparkSession, root: str) -> DataFrame:
    """Key and the 32 features of listed homes, in declared order; rows untouched."""
    spec = catalog_spec(spark, root)
    return prep.project(table(spark, root, LISTED), spec, labeled=False)


PROJECT_UNLABELED_SQL = f"SELECT Id, {_FEATS} FROM unsold_homes"


def prepare_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """The training table of the pricing job: every missing number, label too, is 0."""
    spec = catalog_spec(spark, root)
    return prep.prepared_rows(table(spark, root, SOLD), spec, labeled=True, fill_label=True)


PREPARE_TRAINING_ROWS_SQL = (
    f"SELECT COALESCE(Id, 0) AS Id, COALESCE(SalePrice, 0) AS SalePrice, {_FILLED} FROM sold_homes")


def prepare_scoring_rows(spark: SparkSession, root: str) -> DataFrame:
    """The scoring table: key and features of listings, every missing number 0."""
    spec = catalog_spec(spark, root)
    return prep.prepared_rows(table(spark, root, LISTED), spec, labeled=False)


PREPARE_SCORING_ROWS_SQL = f"SELECT COALESCE(Id, 0) AS Id, {_FILLED} FROM unsold_homes"


def mean_fill_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: the training mean used for mean fill, and its null count."""
    spec = catalog_spec(spark, root)
    stats = prep.feature_means(table(spark, root, SOLD), spec.features, spec.slots)
    return stats.select("feature", F.col("slot").cast("int").alias("slot"), "mean", "nulls")


_SLOT = "(SELECT feature_slot FROM home_columns WHERE column_name = '{f}')"
MEAN_FILL_STATISTICS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {_SLOT.format(f=f)} AS slot, AVG({f})::DOUBLE AS mean, "
    f"COUNT(*) FILTER (WHERE {f} IS NULL) AS nulls FROM sold_homes"
    for i, f in enumerate(HOME_FEATURES))


def fill_mean(spark: SparkSession, root: str) -> DataFrame:
    """Listings with missing features replaced by the means learned from sold homes."""
    spec = catalog_spec(spark, root)
    means = prep.learned_means(table(spark, root, SOLD), spec.features)
    listed = prep.project(table(spark, root, LISTED), spec, labeled=False)
    return prep.fill_with_means(listed, means)


FILL_MEAN_SQL = (
    "SELECT Id, " + ", ".join(
        f"COALESCE(CAST({f} AS DOUBLE), (SELECT AVG({f}) FROM sold_homes)) AS {f}"
        for f in HOME_FEATURES) + " FROM unsold_homes")


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Each sold home's 32 zero-filled features packed into one vector (as array<double>)."""
    spec = catalog_spec(spark, root)
    sold = table(spark, root, SOLD)
    filled = prep.fill_constant(prep.project(sold, spec), 0, list(spec.features))
    return prep.as_array(prep.assemble(filled, spec))


ASSEMBLE_FEATURES_SQL = (
    "SELECT Id, SalePrice, [" + ", ".join(f"CAST(COALESCE({f}, 0) AS DOUBLE)" for f in HOME_FEATURES)
    + "] AS features FROM sold_homes")


def index_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Category index of every value of the features that have at most 20 distinct values."""
    spec = catalog_spec(spark, root)
    filled = prep.fill_constant(table(spark, root, SOLD).select(*spec.features), 0)
    return prep.categorical_values(filled, spec.features, max_categories=20, slots=spec.slots)


INDEX_CATEGORICAL_SQL = (
    "WITH pairs AS (" + " UNION ".join(
        f"SELECT '{f}' AS feature, {_SLOT.format(f=f)} AS slot, CAST(COALESCE({f}, 0) AS DOUBLE) AS value "
        "FROM sold_homes"
        for i, f in enumerate(HOME_FEATURES)) + "), "
    "few AS (SELECT feature FROM pairs GROUP BY feature HAVING COUNT(*) <= 20) "
    "SELECT feature, slot, value, CAST(DENSE_RANK() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) "
    "AS category FROM pairs WHERE feature IN (SELECT feature FROM few)")


def holdout_split(spark: SparkSession, root: str, seed: int = 42, fraction: float = 0.2) -> DataFrame:
    """Every sold row once, flagged with its side of a seeded 80/20 split."""
    sold = table(spark, root, SOLD)
    return sold.select("Id", LOADED_AT, prep.holdout_flag(seed, fraction).alias("holdout"))
