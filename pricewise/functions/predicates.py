"""Column expressions shared by the jobs: validity of predictions and exact arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def is_number(price: str | Column) -> Column:
    """A double that is neither null nor NaN."""
    c = F.col(price) if isinstance(price, str) else price
    return c.isNotNull() & ~F.isnan(c)


def valid_prediction(key: str = "Id", price: str = "SalePrice") -> Column:
    """A prediction row that can be graded: a key and a real number."""
    return F.col(key).isNotNull() & is_number(price)


def exact_mean(col: str) -> Column:
    """Mean of an integer column with an exact 64-bit sum (a double sum loses digits past 2^53)."""
    return F.sum(F.col(col).cast("bigint")) / F.count(col)


def squared_error(prediction: str | Column, label: str | Column) -> Column:
    """(prediction - label)^2 in double precision; integer labels would overflow under ANSI."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    y = F.col(label) if isinstance(label, str) else label
    d = p.cast("double") - y.cast("double")
    return d * d
