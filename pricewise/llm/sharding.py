"""Shards of near equal size that never part equal texts.

Texts are hashed to a fixed number of ordered bins; equal texts share a bin, and a bin is the unit
that is never cut.  The smallest capacity for which the ordered bins fit into the wanted number of
shards is found by binary search with a greedy check.  Within it the bins are cut as evenly as they
go, so a bin larger than a fair share fills one shard and the others share the rest.  The Spark
driver sees one number per bin (at most 65,536), however large the table is.

Defined results for odd input: a null text weighs like an empty one and stays with them; repeated
rows each get their own slot; with no rows there are no shards to fill; other columns pass through.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table
from .stored import stored

BINS = 1 << 16
#: Documents have this many bytes of their own in a shard besides the text.
ROW_BYTES = 8
#: Rows of a shard are numbered in runs of about this many.
RUN_ROWS = 1 << 18


def text_bin(text: str = "text") -> Column:
    return F.pmod(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), F.lit(BINS)).cast("int")


def row_size(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def smallest_capacity(sizes: list[int], shards: int) -> tuple[int, list[int]]:
    """The least capacity that lets ``sizes``, in order, fill at most ``shards`` shards; and the
    index at which each shard after the first begins."""
    ends = list(accumulate(sizes))

    def cuts(capacity: int) -> list[int]:
        found, at, filled = [], 0, 0
        while at < len(ends):
            at = bisect_right(ends, filled + capacity, lo=at)
            if at < len(ends):
                found.append(at)
                filled = ends[at - 1] if at else 0
            if len(found) >= shards:
                break
        return found

    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(cuts(middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return low, even_cuts(sizes, shards, low)


def even_cuts(sizes: list[int], shards: int, capacity: int) -> list[int]:
    """The index at which each shard after the first begins: none holds more than ``capacity``, none
    is empty while there are enough ``sizes``, and those without an oversized one are about equal."""
    before, count = [0, *accumulate(sizes)], len(sizes)
    fair, oversized = sum(sizes) / shards, -1
    while oversized != (large := sum(s > fair for s in sizes)) and large < shards:
        oversized, fair = large, sum(s for s in sizes if s <= fair) / (shards - large)
    light = [0, *accumulate(s if s <= fair else 0 for s in sizes)]
    heavy = [0, *accumulate(int(s > fair) for s in sizes)]
    first = [count]  # where the sizes begin that fit into the last 0, 1, 2, ... shards
    for _ in range(shards):
        first.append(bisect_left(before, before[first[-1]] - capacity))
    found, at = [], 0
    for left in range(shards - 1, 0, -1):
        share = (light[-1] - light[at]) / max(1, left + 1 - (heavy[-1] - heavy[at]))
        end = min(count, bisect_left(before, before[at] + share))
        if end and before[at] + share - before[end - 1] < before[end] - before[at] - share:
            end -= 1
        most = min(bisect_right(before, before[at] + capacity) - 1, count - left)
        at = max(at + 1, first[left], min(end, most))
        if at >= count:
            break
        found.append(at)
    return found


def shard_of_bin(docs: DataFrame, shards: int, text: str = "text") -> Column:
    """The shard of each row, as an expression on its text."""
    sizes = {r["bin"]: r["bytes"] for r in
             docs.groupBy(text_bin(text).alias("bin")).agg(F.sum(row_size(text)).alias("bytes")).collect()}
    order = sorted(sizes)
    _, cuts = smallest_capacity([sizes[b] for b in order], shards)
    firsts = F.array(*[F.lit(order[i]) for i in cuts]).cast("array<int>")
    return F.size(F.filter(firsts, lambda first: first <= text_bin(text)))


def assign_shards(docs: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """Add ``shard`` (0 to shards - 1) to every row; no row is moved."""
    return docs.withColumn("shard", shard_of_bin(docs, shards, text))


def number_rows(rows: DataFrame, within: str, by: list[str], name: str = "slot", run_rows: int = RUN_ROWS) -> DataFrame:
    """Number the rows of each ``within`` from 0 without gaps.

    Rows are hashed on ``by`` into runs, each numbered by itself; a run starts where the runs
    before it end.  So no task holds a whole shard.  The rows are written once and read three
    times: to count them, to size the runs and to number them.
    """
    rows = stored(rows, "rows-to-number")
    runs = max(1, -(-rows.count() // run_rows))
    rows = rows.withColumn("__run", F.pmod(F.xxhash64(*by), F.lit(runs)).cast("int"))
    before = Window.partitionBy(within).orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(within, "__run").agg(F.count("*").alias("__n"))
              .select(within, "__run", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    place = F.row_number().over(Window.partitionBy(within, "__run").orderBy(*by))
    return (rows.withColumn("__place", place).join(starts, [within, "__run"])
            .withColumn(name, F.col("__start") + F.col("__place") - 1)
            .drop("__run", "__start", "__place"))


def shard_documents(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """Spread all documents over 24 shards of near equal bytes, with a gapless slot in each."""
    docs = assign_shards(table(spark, sf_dir, "documents").select("doc_id", "text"), shards)
    narrow = docs.select("doc_id", row_size().alias("size"),
                         F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"), "shard")
    return number_rows(narrow, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
