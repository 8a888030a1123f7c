"""From raw documents to a training corpus, in five stages.

Each stage takes (session, documents, data folder) and returns the documents that go on, with the
columns they came with; the last adds the shard of each.  ``run`` writes every stage's result to the
cluster's shared folder and gives the next stage the written table.  What a stage stored on its way,
and the table it read, are deleted once its result is written, so a run leaves only the corpus behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm import decontaminate, language_id, mixing, near_duplicates, sharding
from pricewise.llm.stored import stored, stored_paths
from pricewise.sources.files import remove_made
from pricewise.sources.tables import table

SHARDS = 24


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the models, learned from the labelled ones, recognise."""
    models = language_id.train(docs.select("doc_id", "text", "lang"))
    judged = language_id.identify(docs, models)
    return judged.where(~F.col("lang_rejected")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in mixed order, repeated or left out as their source's weight asks."""
    return mixing.mix(docs, ["doc_id"])


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to, and their place in the mix.

    The mix was written in order, so a document's place is the number of its file, then that of its row.
    """
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    place = F.shiftleft(file, 40) + F.col("_metadata.row_index")
    return sharding.assign_shards(docs.withColumn("mix_place", place), SHARDS)


STAGES = [
    ("language identification", keep_identified),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded training corpus made from the folder's documents."""
    docs, last = table(spark, sf_dir, "documents"), []
    for _, stage in STAGES:
        with stored_paths() as made:
            docs = stored(stage(spark, docs, sf_dir), "corpus")
        for path in last + made[:-1]:
            remove_made(spark, path)
        last = made[-1:]
    return docs
