"""Record versions: the current row of each key, and keys delivered in conflicting versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


#: Tasks that look for the latest rows of a wide table hold about so many rows at most.
TASK_ROWS = 250_000


def latest_rows(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str],
                cols: Sequence[str] | None = None, wide: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value(s), carrying ``cols``.

    Written as an aggregation with a map-side combine: repeated and superseded rows of a key
    collapse inside each task before any data moves, and a hot key costs one buffer per task
    instead of one sorted run in one task (as a ``row_number`` window would).  Rows that tie on
    the order columns must be copies; then one ``max_by`` per column picks a consistent row,
    and when every carried column is fixed-width (numbers, timestamps) the buffers are too, so
    Spark plans a hash aggregation rather than a sort-based one.  A null value on the latest
    row is kept (``max_by`` skips only null orderings).

    A task keeps a buffer for each key it meets, and every carried column adds to it.  With ``wide``, for tables that
    carry many columns, the rows are counted and a large table is first spread over tasks of about TASK_ROWS rows, so
    that the memory of a task does not grow with the table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    cols = [c for c in (cols if cols is not None else df.columns) if c not in keys]
    tasks = df.count() // TASK_ROWS if wide else 0
    if tasks > 1:
        # By order too, so that the versions of a key that has very many do not meet in one task.
        df = df.select(*dict.fromkeys([*keys, *orders, *cols])).repartition(tasks, *dict.fromkeys([*keys, *orders]))
    rank = F.col(orders[0]) if len(orders) == 1 else F.struct(*orders)
    return df.groupBy(*keys).agg(*[F.max_by(F.col(c), rank).alias(c) for c in cols])


def content_versions(df: DataFrame, key: str, content: Sequence[str], loaded: str,
                     price: str) -> DataFrame:
    """Keys whose rows hold more than one distinct content (nulls compare equal).

    Rows are compared by a digest of their content as JSON that keeps null fields, so only key,
    digest, price and load time are shuffled.  Exact copies collapse map-side, then the versions of
    a key.  Output: key, versions, rows, first_loaded, last_loaded, price_changed (more than one
    distinct ``price``, null counting as a value).
    """
    digest = F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256)
    per_version = (df.select(key, digest.alias("_digest"), price, loaded).groupBy(key, "_digest", price)
                   .agg(F.count(F.lit(1)).alias("_rows"), F.min(loaded).alias("_first"),
                        F.max(loaded).alias("_last"))
                   .select(key, price, "_rows", "_first", "_last"))
    per_key = (per_version.groupBy(key)
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("_rows").alias("rows"),
                 F.min("_first").alias("first_loaded"), F.max("_last").alias("last_loaded"),
                 F.min(price).alias("_lo"), F.max(price).alias("_hi"), F.count(price).alias("_priced"),
                 F.max(F.col(price).isNull()).alias("_unpriced"))
            .where(F.col("versions") > 1))
    # More than one distinct price, null counting as a value: two different prices, or a price
    # and a null.  Plain min/max/count keep this a hash aggregation (no distinct count).
    changed = F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)) | (F.col("_unpriced") & (F.col("_priced") > 0))
    return per_key.select(key, "versions", "rows", "first_loaded", "last_loaded", changed.alias("price_changed"))
