"""Find benchmark passages in documents by winnowed fingerprints.

A window is ten consecutive words of a benchmark item.  Of the five-word grams in each window, the
one with the smallest hash is its fingerprint; a document that holds the window has the same gram
as a fingerprint, so no shared window is missed.  Document fingerprints that occur in the benchmark
are extended to the windows around them, and those are joined with the benchmark's windows.  An
item of fewer than ten words is one window and is looked up whole.

Defined results for odd input: a null or wordless text has no words and no hits, and such an item
has no windows; repeated rows get equal results; an empty benchmark leaves every document clean;
other columns of either table are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table
from .bitmaps import key_bitmap, maybe_in
from .stored import stored
from .textblocks import NOT_ALPHANUMERIC, blocks, gram_hashes, inner_grams, signed, words

WINDOW = 10
GRAM = 5


def _fingerprints(grams: np.ndarray) -> np.ndarray:
    """For each window, the position of its smallest gram (the first of equals)."""
    per_window = WINDOW - GRAM + 1
    if len(grams) < per_window:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, per_window)
    return np.arange(len(views)) + views.argmin(axis=1)


def benchmark_windows(items: DataFrame) -> DataFrame:
    """(item_id, length, window, fingerprint) of every window of the items."""

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            w = words(block.lowered(), NOT_ALPHANUMERIC)
            texts, lengths = w.texts(), np.diff(w.first)
            found = []
            grams = gram_hashes(w.hashes, GRAM)
            at = np.flatnonzero(inner_grams(w, WINDOW))
            if len(at):
                found.append((at, WINDOW, gram_hashes(w.hashes, WINDOW)[at], grams[_fingerprints(grams)[at]]))
            for n in range(1, WINDOW):
                at = w.first[:-1][lengths == n]
                if len(at):
                    whole = gram_hashes(w.hashes, n)[at]
                    found.append((at, n, whole, whole))
            for at, n, window, fingerprint in found:
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("item_id").take(pa.array(texts[at])), pa.array(np.full(len(at), n, np.int32)),
                     pa.array(signed(window)), pa.array(signed(fingerprint))],
                    ["item_id", "length", "window", "fingerprint"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(
        windows, f"item_id {kind}, length int, window bigint, fingerprint bigint")


def candidate_windows(docs: DataFrame, lengths: list[int], bitmap) -> DataFrame:
    """(key, n_words, candidates): for each text its windows around known fingerprints."""

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = bitmap.value
        for block in blocks(batches, "text"):
            w = words(block.lowered(), NOT_ALPHANUMERIC)
            found = []
            for n in lengths:
                inner = inner_grams(w, n)
                if n < WINDOW:
                    whole = gram_hashes(w.hashes, n)
                    at = np.flatnonzero(inner & maybe_in(known, whole))
                else:
                    grams = gram_hashes(w.hashes, GRAM)
                    at = np.flatnonzero(inner)
                    at = at[maybe_in(known, grams)[_fingerprints(grams)[at]]]
                    whole = gram_hashes(w.hashes, n)
                found.append((at, np.full(len(at), n, np.int32), whole[at]))
            at = np.concatenate([np.zeros(0, np.int64), *[f[0] for f in found]])
            texts = w.texts()[at]
            order = np.argsort(texts, kind="stable")
            at, texts = at[order], texts[order]
            length = np.concatenate([np.zeros(0, np.int32), *[f[1] for f in found]])[order]
            window = np.concatenate([np.zeros(0, np.uint64), *[f[2] for f in found]])[order]
            rows = pa.StructArray.from_arrays(
                [pa.array(signed(window)), pa.array(at - w.first[texts]), pa.array(length)], ["window", "start", "length"])
            ends = np.searchsorted(texts, np.arange(len(block.rows) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("key"), pa.array(np.diff(w.first)), pa.ListArray.from_arrays(pa.array(ends), rows)],
                ["key", "n_words", "candidates"])

    return docs.select("key", "text").mapInArrow(
        candidates, "key bigint, n_words bigint, candidates array<struct<window bigint, start bigint, length int>>")


def _hit_words(spans):
    """Number of words covered by spans (start, length)."""
    none = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(F.array_sort(spans), none, lambda acc, s: F.struct(
        (acc["hit"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(s["start"], acc["end"]))).alias("hit"),
        F.greatest(acc["end"], s["start"] + s["length"]).alias("end")))["hit"]


def find_benchmark_text(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per distinct (doc_id, text): key, n_words, n_hit and the array ``items`` found in it.

    ``key`` is ``text_key`` of the document's row.
    """
    windows = stored(benchmark_windows(items), "benchmark-windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())
    bitmap = key_bitmap(windows, "fingerprint")
    keyed = docs.select(text_key().alias("key"), "text")
    found = stored(candidate_windows(keyed, lengths, bitmap), "benchmark-candidates")
    by_window = windows.groupBy("window", "length").agg(F.collect_set("item_id").alias("ids"))
    hits = found.select("key", F.inline("candidates")).join(by_window, ["window", "length"])
    per_text = hits.groupBy("key").agg(
        _hit_words(F.collect_set(F.struct("start", "length"))).alias("n_hit"),
        F.array_distinct(F.flatten(F.collect_set("ids"))).alias("items"))
    return (found.select("key", "n_words").dropDuplicates(["key"]).join(per_text, "key", "left")
            .select("key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast(per_text.schema["items"].dataType)).alias("items")))


def text_key():
    """Identity of a document's row: its id and text."""
    return F.xxhash64("doc_id", "text")


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    hit = find_benchmark_text(docs, items).where("n_hit > 0").select(F.col("key").alias("__hit"))
    return docs.join(hit, text_key() == F.col("__hit"), "left_anti")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    docs = table(spark, sf_dir, "documents")
    found = find_benchmark_text(docs, table(spark, sf_dir, "benchmark"))
    ids = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return docs.select("doc_id", text_key().alias("key")).join(found, "key").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
