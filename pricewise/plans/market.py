"""Jobs on the market as a whole, by least squares from stored sums: the price level, and what each feed changes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..housing import LOADED_AT
from ..operators.moments import SUMS, centred, least_squares, linear_fit, matrix, moments
from ..operators.versions import latest_rows
from ..sources.tables import LISTED, SOLD, catalog_spec, table
from .modeling import current_listings

MONTH = ["YrSold", "MoSold"]


def house_price_index(spark: SparkSession, root: str) -> DataFrame:
    """The price level of homes of equal quality by month of sale; the first month reads 100.

    The logarithm of the price is fitted on the features and one level for each month.  The features' part comes from
    differences within months alone, so a month's level is its mean price less what its homes' features explain.  Only one
    small matrix for each month reaches the driver.
    """
    spec = catalog_spec(spark, root)
    features = [f for f in spec.features if f not in MONTH]
    rows = latest_rows(table(spark, root, SOLD), spec.key, LOADED_AT, [spec.label, *MONTH, *features], wide=True)
    rows = rows.where(F.col(spec.label) > 0).where("YrSold IS NOT NULL AND MoSold IS NOT NULL")
    months = {(r.YrSold, r.MoSold): matrix(r[SUMS]) for r in moments(rows, [*map(F.col, features), F.log(spec.label)], MONTH).collect()}
    out = []
    if months:
        slopes = least_squares(sum(map(centred, months.values())))
        level = {month: (m[0, -1] - m[0, 1:-1] @ slopes) / m[0, 0] for month, m in months.items()}
        first = level[min(level)]
        out = [(*month, int(months[month][0, 0]), float(100 * np.exp(level[month] - first))) for month in sorted(months)]
    return spark.createDataFrame(out, "YrSold int, MoSold int, homes bigint, price_index double")


def feed_influence(spark: SparkSession, root: str) -> DataFrame:
    """How far each feed of sales moves the prices of a linear model: a bad feed stands out.

    A feed is the last part of the source file's path; it delivers many files.  For every feed the model is fitted without
    it, by taking its sums away from those of all rows.  Columns: feed, n (its rows), and mean_change: what its rows add to the
    mean price of the current listings.  Where a feed holds all rows there is no model without it, and the change is null.
    """
    spec = catalog_spec(spark, root)
    columns = [F.col(c) for c in (*spec.features, spec.label)]
    sold = table(spark, root, SOLD).withColumn("feed", F.substring_index("source_file", "/", -1))
    feeds = moments(sold, columns, ["feed"]).persist()
    listed = current_listings(table(spark, root, LISTED), spec)
    mean = listed.agg(F.count(F.lit(1)), *[F.avg(F.coalesce(f, F.lit(0))) for f in spec.features]).first()
    parts = feeds.select(F.posexplode(SUMS)).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    if not parts or not mean[0]:
        return spark.createDataFrame([], "feed string, n bigint, mean_change double")
    every, at = matrix([r["sum"] for r in parts]), np.array([1.0, *mean[1:]])
    price = at @ linear_fit(every)

    def change(batches):
        for batch in batches:
            rows = []
            for name, sums in zip(batch["feed"], batch[SUMS]):
                own = matrix(sums)
                rest = every - own
                rows.append((name, int(own[0, 0]), price - at @ linear_fit(rest) if rest[0, 0] > 0 else None))
            yield pd.DataFrame(rows, columns=["feed", "n", "mean_change"])

    return feeds.mapInPandas(change, "feed string, n bigint, mean_change double")
