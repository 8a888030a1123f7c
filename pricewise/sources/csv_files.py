"""CSV files against a declared schema, and the source job over files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..spec import TableSpec


def read_table(spark: SparkSession, path: str, schema: StructType, null_token: str = "NA",
               sep: str = ",", strict: bool = False, recursive: bool = False) -> DataFrame:
    """Headered CSV bound to ``schema`` by position; ``null_token`` and empty fields are null.

    Permissive by default: the header is skipped, not matched, and unreadable values become
    null.  ``strict`` matches the header names against the schema and fails on the first
    malformed value -- of the columns actually read, since pruned columns are not parsed.
    No inference pass runs: the schema is always given.  ``recursive`` reads every file
    below ``path`` without treating sub-folders as partition columns.
    """
    reader = (spark.read.schema(schema).option("header", True).option("nullValue", null_token)
              .option("sep", sep))
    if strict:
        reader = reader.option("enforceSchema", False).option("mode", "FAILFAST")
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.csv(path)


def read_labeled(spark: SparkSession, path: str, spec: TableSpec, **options) -> DataFrame:
    return read_table(spark, path, spec.schema(labeled=True), **options)


def read_unlabeled(spark: SparkSession, path: str, spec: TableSpec, **options) -> DataFrame:
    """The same scan with the label removed from the schema by name."""
    return read_table(spark, path, spec.schema(labeled=False), **options)


def predict_from_files(spark: SparkSession, train_path: str, test_path: str, out_root: str,
                       spec: TableSpec, kind: str = "tree", fill_label: bool = True,
                       run_id: str | None = None) -> str:
    """The source job over CSV files: train on labeled files, score every unlabeled row.

    Writes one headered ``key,label`` file sorted by key under ``out_root/run_id=<id>`` and
    returns that folder.  ``fill_label=False`` drops training rows without a label instead
    of training them as 0.
    """
    from ..operators import models
    from ..operators.evaluate import submission_shape
    from .sinks import write_run

    train = models.training_rows(read_labeled(spark, train_path, spec), spec, fill_label)
    model = models.fit(train, spec, kind)
    scored = models.score(model, read_unlabeled(spark, test_path, spec))
    return write_run(submission_shape(scored, spec), out_root, spec.key, run_id)
