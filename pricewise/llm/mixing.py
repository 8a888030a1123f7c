"""Mix sources to target weights by weighted fair queueing.

Each source plays its documents in a shuffled but repeatable order, up to three times over.  A
document's virtual finish time is the source's tokens up to and including it, divided by the
source's target; all sources therefore reach their targets at time 1, which is where the total
budget is spent.  Sorting by finish time gives the order of the mix.

Defined results for odd input: null sources form one source, last in order; a null text has no
words and is never taken; repeated rows are separate documents; an empty table gives an empty mix;
other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table
from .stored import stored

MAX_PASSES = 3
#: The shuffled order of a source is summed in this many stretches, so that no task holds a source.
STRETCHES = 4096


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Weights repeat over the sources in code-point order.  All tokens are shared out by weight; no
    source gets more than ``max_passes`` times its size, and what it cannot take goes to the rest
    by weight.  In order of size per weight, the capped sources come first, so running sums give
    the common rate at which the rest is filled.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(max_passes)
    whole = Window.partitionBy()
    by_ratio = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rated = (sizes.withColumn("weight", weight)
             .withColumn("rate", (F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
                         / F.sum("weight").over(rest)))
    level = F.max(F.when(F.col("rate") * F.col("weight") <= cap, F.col("rate"))).over(whole)
    return rated.withColumn("target", F.least(cap, F.coalesce(level * F.col("weight"), cap))).drop("rate")


def queue(docs: DataFrame, key: list[str], size: str = "size", source: str = "source",
          weights: tuple[int, ...] = (1, 2, 3), max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``source_size``, ``target`` and ``finish_times`` (one for each time the mix plays the row).

    A row is played while at least half of it lies before its source's target, so a source ends
    within half a document of it.  ``key`` names the columns that fix the shuffled order.
    """
    order = F.xxhash64(F.lit("mix"), *key)
    rows = docs.withColumn("__order", order).withColumn("__stretch", F.pmod(F.shiftright("__order", 20), F.lit(STRETCHES)).cast("int"))
    earlier = Window.partitionBy(source).orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (rows.groupBy(source, "__stretch").agg(F.sum(size).alias("__tokens"))
                 .withColumn("__start", F.coalesce(F.sum("__tokens").over(earlier), F.lit(0))))
    sizes = rows.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    targets = source_targets(sizes, weights, max_passes).drop("weight").withColumnRenamed("source", "__source")
    starts = (stretches.withColumnRenamed(source, "__from").join(targets, F.col("__from").eqNullSafe(F.col("__source")))
              .select(F.col("__source"), F.col("__stretch").alias("__part"), "__start", "source_size", "target"))
    within = Window.partitionBy(source, "__stretch").orderBy("__order", *key)
    played = rows.withColumn("__end", F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    joined = played.join(starts, F.col(source).eqNullSafe(F.col("__source")) & (F.col("__stretch") == F.col("__part")))
    end = F.col("__start") + F.col("__end")
    passes = F.array(*[F.lit(i) for i in range(max_passes)])
    times = F.transform(passes, lambda i: (i * F.col("source_size") + end) / F.col("target"))
    taken = F.filter(times, lambda t: t - F.col(size) / 2 / F.col("target") <= 1.0)
    return (joined.withColumn("finish_times", F.when((F.col(size) > 0) & (F.col("target") > 0), taken)
                              .otherwise(F.array().cast("array<double>")))
            .drop("__order", "__stretch", "__source", "__part", "__start", "__end"))


def mix(docs: DataFrame, key: list[str], text: str = "text", source: str = "source",
        weights: tuple[int, ...] = (1, 2, 3), max_passes: int = MAX_PASSES) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, a row for each time a document is played, in order
    of finish time.

    Finish times are worked out on sizes and sources alone.  Texts move twice: to meet their times, and to be sorted.
    """
    # Numbered rows must stay the same whenever they are read again, so they are written first.
    kept = stored(docs.select(F.monotonically_increasing_id().alias("row"), word_count(f"`{text}`").alias("size"), F.struct("*").alias("doc")), "mix")
    keys = [f"key{i}" for i in range(len(key))]
    sizes = kept.select("row", "size", F.col(f"doc.`{source}`").alias("source"),
                        *[F.col(f"doc.`{k}`").alias(name) for k, name in zip(key, keys)])
    times = queue(sizes, [*keys, "size"], weights=weights, max_passes=max_passes).select("row", *keys, F.explode("finish_times").alias("time"))
    return kept.join(times, "row").sort("time", *keys).select("doc.*")


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's target."""
    docs = stored(table(spark, sf_dir, "documents").select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", word_count().alias("size")), "sizes")
    queued = stored(queue(docs, ["doc_id", "size"]), "queue")
    mixed = stored(queued.select("row", "doc_id", F.explode("finish_times").alias("time")).sort("time", "doc_id"), "mixed")
    plays = mixed.groupBy("row").agg(F.count("*").alias("plays"))
    return queued.join(plays, "row", "left").select(
        "doc_id", "size", "source_size", "target", (F.coalesce("plays", F.lit(0)) * F.col("size")).cast("long").alias("taken"), "source")
