"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

from ..session import fresh_dir

_paths: ContextVar[list[str] | None] = ContextVar("paths", default=None)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then read a finished table: the work is done once, and a lost executor costs only
    its own tasks.
    """
    path = fresh_dir(df.sparkSession, purpose)
    if (paths := _paths.get()) is not None:
        paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_paths() -> Iterator[list[str]]:
    """The folders of the tables stored within the block, in order, so that they can be deleted when no longer needed."""
    token = _paths.set([])
    try:
        yield _paths.get()
    finally:
        _paths.reset(token)
