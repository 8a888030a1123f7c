"""Spelling unification for free-text keys such as neighborhood names.

A name can reach the tables in upper case, with surrounding white space or with decomposed
accents.  The folded form is Unicode NFC, stripped of white space at both ends and lower-cased.
Spark has no NFC function, so folding runs in a vectorized pandas UDF -- but only over the
distinct spellings of a column, never once per row: jobs first aggregate (or de-duplicate) by
the raw spelling, fold that small set, then re-aggregate by the folded name.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_text(value: str | None) -> str | None:
    """NFC, stripped, lower-cased; None stays None."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", value).strip().lower())


@pandas_udf(StringType())
def fold_spelling(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")


def spelling_map(df: DataFrame, col: str, out: str) -> DataFrame:
    """(raw spelling, folded name) for every distinct non-null spelling of ``col``.

    The distinct step is a partial aggregation, so each task ships only the spellings it saw.
    The map is as large as the number of spellings, not the table; joins against it are left to
    AQE, which broadcasts it when its materialized size is under the broadcast threshold and
    keeps a shuffle join (with skew splitting) otherwise.
    """
    return (df.select(col).where(F.col(col).isNotNull()).distinct()
            .select(col, fold_spelling(F.col(col)).alias(out)))
