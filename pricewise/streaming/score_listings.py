"""Continuous pricing of listings with a saved model, appended exactly once to a table.

Listing files arrive in a folder; each micro-batch de-duplicates rows on (key, load time) --
an exact repeat of a delivery prices once, whenever it arrives -- scores them with the saved
pipeline and appends (key, load time, price) to a Parquet table.  The file sink commits each
batch through its own log, and the checkpoint records source offsets and the de-duplication
state, so a stopped query restarts where it left off without losing or repeating a row.
De-duplication state grows with the number of distinct deliveries; the session keeps it in
RocksDB so it spills to local disk and is checkpointed incrementally.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, TimestampType

from ..spec import TableSpec


def listing_stream_schema(spec: TableSpec, loaded: str = "loaded_at", source: str = "source_file"):
    schema = spec.schema(labeled=False)
    return schema.add(StructField(source, StringType(), True)).add(StructField(loaded, TimestampType(), True))


def scored_listing_stream(spark: SparkSession, source_dir: str, model_path: str, spec: TableSpec,
                          max_files_per_trigger: int | None = None,
                          loaded: str = "loaded_at") -> DataFrame:
    """The streaming DataFrame of (key, load time, price) for every distinct delivery.

    A batch takes all files that have arrived, unless ``max_files_per_trigger`` limits it.
    """
    reader = spark.readStream.schema(listing_stream_schema(spec, loaded))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = (reader.parquet(source_dir)
            .select(spec.key, loaded, *spec.features)
            .dropDuplicates([spec.key, loaded]))
    model = PipelineModel.load(model_path)
    return model.transform(rows).select(spec.key, loaded, F.col("prediction").alias(spec.label))


def start_scoring(spark: SparkSession, source_dir: str, model_path: str, table_path: str,
                  checkpoint: str, spec: TableSpec, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the pricing stream; ``available_now`` processes what has arrived, then stops."""
    scored = scored_listing_stream(spark, source_dir, model_path, spec, max_files_per_trigger)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
