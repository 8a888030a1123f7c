"""Remove passages that occur more than once anywhere in the corpus, to the byte.

A window is a string of 200 bytes.  A byte goes if some window over it also starts at another place
of any document.  Windows are compared through anchors: of the 64-byte strings in a window, the one
with the smallest hash is its anchor, so equal windows have equal anchors.  Neighbouring windows
mostly share an anchor and form a stretch.  The corpus is then settled in three steps:

1. anchors that occur once rule out all windows around them;
2. equal stretches settle all their windows at once (long copies);
3. where stretches around one anchor differ (the edges of copied passages), one of each kind is
   brought together with its like, and its windows are compared one by one.

Defined results for odd input: a null text is empty; texts under 200 bytes lose nothing; repeated
rows are copies of each other and lose all their windows; other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table
from .bitmaps import key_bitmap, maybe_in
from .stored import stored
from .textblocks import Block, blocks, complete_groups, signed, span_hashes

WINDOW = 200
ANCHOR = 64
#: Anchors with more kinds of stretches than this are compared by a shuffle instead of in one task.
KINDS = 20_000


@dataclass
class Stretches:
    """Runs of windows with one anchor: first and last window start, anchor and content hashes."""

    first: np.ndarray
    last: np.ndarray
    anchors: np.ndarray
    contents: np.ndarray


def _window_minima(x: np.ndarray, width: int) -> np.ndarray:
    """The least value of each ``width`` consecutive ones."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(x)] = x
    tiles = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(tiles, axis=1).ravel()
    behind = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def stretches(block: Block) -> Stretches:
    none = np.zeros(0, np.int64)
    if len(block.data) < WINDOW:
        return Stretches(none, none, none.view(np.uint64), none.view(np.uint64))
    prefix = block.prefix_hashes()
    places = np.arange(len(block.data) - ANCHOR + 1)
    grams = span_hashes(prefix, places, places + ANCHOR)
    # Hash above, place below: the least of a window is its smallest gram, the first of equals.
    ranked = (grams >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
    anchor = (_window_minima(ranked, WINDOW - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.ones(len(anchor), bool)
    for end in block.offsets[1:-1]:
        whole[max(0, end - WINDOW + 1) : end] = False
    starts = np.flatnonzero(whole)
    anchor = anchor[starts]
    edges = np.flatnonzero(np.diff(anchor, prepend=-1, append=-1)) if len(starts) else none
    first, last = starts[edges[:-1]], starts[edges[1:] - 1]
    return Stretches(first, last, grams[anchor[edges[:-1]]], span_hashes(prefix, first, last + WINDOW))


def _anchor_counts(docs: DataFrame) -> DataFrame:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            anchors, n = np.unique(signed(stretches(block).anchors), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(n.astype(np.int32))], ["anchor", "n"])

    return docs.select("text").mapInArrow(count, "anchor bigint, n int").groupBy("anchor").agg(F.sum("n").alias("n"))


def _places(docs: DataFrame, repeated) -> DataFrame:
    """(key, first, last, anchor, content) of stretches whose anchor may be repeated."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            s = stretches(block)
            at = np.flatnonzero(maybe_in(repeated.value, s.anchors))
            text = np.searchsorted(block.offsets, s.first[at], "right") - 1
            begin = block.offsets[text]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("key").take(pa.array(text)), pa.array((s.first[at] - begin).astype(np.int64)),
                 pa.array((s.last[at] - begin).astype(np.int64)), pa.array(signed(s.anchors[at])), pa.array(signed(s.contents[at]))],
                ["key", "first", "last", "anchor", "content"])

    return docs.mapInArrow(find, "key bigint, first bigint, last bigint, anchor bigint, content bigint")


def _samples(docs: DataFrame, wanted) -> DataFrame:
    """(anchor, content, bytes) of the stretches that stand for their kind.

    A few more may pass the bitmap; they are copies of a stretch that is settled anyway.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            s = stretches(block)
            text = np.searchsorted(block.offsets, s.first, "right") - 1
            keys = block.rows.column("key").to_numpy()[text]
            at = np.flatnonzero(maybe_in(wanted.value, _sample_key(keys, s.first - block.offsets[text], signed(s.contents))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(s.anchors[at])), pa.array(signed(s.contents[at])),
                 pa.array([block.data[a : b + WINDOW].tobytes() for a, b in zip(s.first[at], s.last[at])], pa.binary())],
                ["anchor", "content", "bytes"])

    return docs.mapInArrow(find, "anchor bigint, content bigint, bytes binary")


def _sample_key(key, first, content):
    """One long for a stretch at a place; works on NumPy arrays, and on columns through SQL below."""
    return key ^ content ^ (first << 3)


def _windows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and place of every window in the ``bytes`` of a table."""
    lengths = [len(x.as_buffer()) for x in rows.column("bytes")]
    data = np.frombuffer(b"".join(x.as_py() for x in rows.column("bytes")), np.uint8)
    begins = np.concatenate([[0], np.cumsum(lengths)])
    prefix = Block(None, data, begins).prefix_hashes()
    counts = np.array(lengths) - WINDOW + 1
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = begins[row] + place
    return span_hashes(prefix, starts, starts + WINDOW), row, place


def _compare_kinds(samples: DataFrame) -> DataFrame:
    """(content, start, end): repeated windows of stretches around one anchor, as runs."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in complete_groups(batches, "anchor"):
            hashes, row, place = _windows(rows)
            _, at, n = np.unique(hashes, return_inverse=True, return_counts=True)
            hit = np.flatnonzero(n[at] > 1)
            new = np.flatnonzero(np.diff(hit, prepend=-2) > 1) if len(hit) else hit
            new = np.union1d(new, np.flatnonzero(np.diff(row[hit], prepend=-1))) if len(hit) else new
            ends = np.append(new[1:], len(hit)) - 1 if len(hit) else new
            yield pa.RecordBatch.from_arrays(
                [rows.column("content").combine_chunks().take(pa.array(row[hit[new]])), pa.array(place[hit[new]]), pa.array(place[hit[ends]] + WINDOW)],
                ["content", "start", "end"])

    return samples.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "content bigint, start bigint, end bigint")


def _compare_windows(samples: DataFrame) -> DataFrame:
    """The same by a shuffle of single windows, for anchors with very many kinds."""

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                rows = pa.Table.from_batches([batch.slice(at, 4096)])
                hashes, row, place = _windows(rows)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("content").combine_chunks().take(pa.array(row)), pa.array(place), pa.array(signed(hashes))], ["content", "start", "window"])

    windows = stored(samples.mapInArrow(spread, "content bigint, start bigint, window bigint"), "windows")
    repeated = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    return windows.join(repeated, "window").select("content", "start", (F.col("start") + WINDOW).alias("end"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(key, spans): byte spans (start, end) of repeated windows in each text of (key, text)."""
    repeated = _anchor_counts(docs).where("n > 1")
    places = stored(_places(docs, key_bitmap(repeated, "anchor")), "places")
    kinds = stored(places.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first")).alias("sample")), "kinds")
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    sampled = kinds.join(mixed, "anchor").select(
        F.expr("sample.key ^ content ^ shiftleft(sample.first, 3)").alias("sample"), "anchor", "kinds")
    samples = _samples(docs, key_bitmap(sampled, "sample"))
    large = mixed.where(F.col("kinds") > KINDS).select("anchor")
    if large.isEmpty():
        edges = _compare_kinds(samples)
    else:
        samples = stored(samples, "samples")
        edges = (_compare_kinds(samples.join(large, "anchor", "left_anti"))
                 .union(_compare_windows(samples.join(large, "anchor", "left_semi"))))
    single = places.join(kinds.where("n = 1").select("content"), "content", "left_semi")
    copied = places.join(kinds.where("n > 1").select("content").distinct(), "content", "left_semi")
    spans = (copied.select("key", F.col("first").alias("start"), (F.col("last") + WINDOW).alias("end"))
             .union(single.join(edges, "content").select("key", F.col("first") + F.col("start"), F.col("first") + F.col("end"))))
    return spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) of each row of (doc_id, text); ``kept`` is binary,
    as a cut may part a character."""
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    joined = keyed.join(repeated_spans(keyed.select("key", "text")), "key", "left")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks([batch], "text"):
                rows = []
                for i, spans in enumerate(block.rows.column("spans")):
                    text = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes()
                    kept, at, removed, runs = [], 0, 0, 0
                    for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                        if start > at or not runs:
                            kept.append(text[at:start])
                            runs += 1
                        removed += max(0, end - max(start, at))
                        at = max(at, end)
                    rows.append((b"".join([*kept, text[at:]]), len(text), removed, runs))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [block.rows.column("doc_id"), pa.array(columns[0], pa.binary()), *[pa.array(c, pa.int64()) for c in columns[1:]]],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once passages found elsewhere are cut, as a digest."""
    left = remove_repeats(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
