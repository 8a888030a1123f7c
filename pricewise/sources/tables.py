"""Parquet tables of a data folder, and the column catalog that declares their layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..spec import TableSpec, spec_from_catalog

SOLD = "sold_homes"
LISTED = "unsold_homes"
OUTCOMES = "sale_outcomes"
SUBMISSIONS = "price_submissions"
CSV_LINES = "home_csv_lines"
CATALOG = "home_columns"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder; Parquet, so filters and column pruning reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_source(root: str, name: str) -> str:
    """Path of a table for a streaming read: a pattern, which serves a single file and a folder alike."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


_SPECS: dict[tuple[str, str], TableSpec] = {}


def catalog_spec(spark: SparkSession, root: str) -> TableSpec:
    """The declared layout, read from the folder's column catalog.

    The catalog declares the schema of the folder's tables, so it is read once per session
    and folder and kept (a frozen spec of a few hundred bytes).
    """
    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    if key not in _SPECS:
        _SPECS[key] = spec_from_catalog(table(spark, root, CATALOG))
    return _SPECS[key]
