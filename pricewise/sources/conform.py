"""Binding a table to its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns, in declared order and type, plus ``keep``.

    A declared column missing from the table is an error naming it.  Only columns whose stored
    type differs are cast, so Parquet pruning and pushdown are unaffected.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table lacks declared column(s): {', '.join(missing)}")
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = [F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    return df.select(*cols, *[F.col(k) for k in keep if k not in schema.fieldNames()])
