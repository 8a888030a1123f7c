"""Least-squares fits from stored sums, so that rows can be added to a fit or taken out of it without reading the rest.

The sums of a group of rows are those of all products of two of its columns, a leading 1 included: a matrix whose size
depends on the columns only.  Sums of groups add up to those of their union, and taking a group's sums away withdraws it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

SUMS = "_sums"


def moments(rows: DataFrame, columns: Sequence[Column], by: Sequence[str]) -> DataFrame:
    """(*by, _sums): for each group of rows the sums of products of ``columns``, flattened by rows.

    Every task adds up its own rows first, so one row for each task and group is shuffled.  Null values count as 0.
    """
    width = len(columns) + 1
    values = F.array(F.lit(1.0), *[F.coalesce(c.cast("double"), F.lit(0.0)) for c in columns])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, schema = defaultdict(lambda: np.zeros((width, width))), None
        for batch in batches:
            schema = batch.schema
            x = batch.column(SUMS).flatten().to_numpy().reshape(-1, width)
            keys = list(zip(*(batch.column(c).to_pylist() for c in by)))
            places = defaultdict(list)
            for i, key in enumerate(keys):
                places[key].append(i)
            for key, at in places.items():
                sums[key] += x[at].T @ x[at]
        if sums:
            columns = [pa.array(c, schema.field(name).type) for c, name in zip(zip(*sums), by)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([m.ravel().tolist() for m in sums.values()])], [*by, SUMS])

    def total(parts: pa.Table) -> pa.Table:
        whole = parts[SUMS].combine_chunks().flatten().to_numpy().reshape(-1, width * width).sum(axis=0)
        return parts.slice(0, 1).select(list(by)).append_column(SUMS, pa.array([whole.tolist()]))

    keyed = rows.select(*by, values.alias(SUMS))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keyed.schema)
    return keyed.mapInArrow(add, schema).groupBy(*by).applyInArrow(total, schema)


def matrix(sums: Sequence[float]) -> np.ndarray:
    """The flattened sums of one group as a square matrix."""
    return np.reshape(np.asarray(sums, float), (-1, int(len(sums) ** 0.5)))


def least_squares(products: np.ndarray) -> np.ndarray:
    """Coefficients for the last column on the others, from their sums of products.

    Columns that others determine get the smallest coefficients that fit; a column of zeros gets 0.
    """
    x, y = products[:-1, :-1], products[:-1, -1]
    scale = np.sqrt(np.maximum(np.diag(x), 0))
    scale[scale == 0] = 1
    return np.linalg.pinv(x / np.outer(scale, scale), rcond=1e-10, hermitian=True) @ (y / scale) / scale


def centred(products: np.ndarray) -> np.ndarray:
    """Sums of products of each column's distance from its mean, without the leading 1."""
    means = products[0, 1:] / products[0, 0]
    return products[1:, 1:] - products[0, 0] * np.outer(means, means)


def linear_fit(products: np.ndarray) -> np.ndarray:
    """Intercept and coefficients of the last column on the others."""
    slopes, means = least_squares(centred(products)), products[0, 1:] / products[0, 0]
    return np.append(means[-1] - means[:-1] @ slopes, slopes)
