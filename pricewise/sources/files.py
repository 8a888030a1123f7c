"""Folders in any store that Spark can reach, through Hadoop's file system API."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    store, where = _located(spark, path)
    return store.exists(where)


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it does not exist."""
    store, where = _located(spark, path)
    if not store.exists(where):
        return []
    return sorted(s.getPath().getName() for s in store.listStatus(where) if s.isDirectory())


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has written in this run."""
    store, where = _located(spark, path)
    store.delete(where, True)
