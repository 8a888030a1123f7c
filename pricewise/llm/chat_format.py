"""Format conversations for training as prefix trees, so that shared initial turns are emitted once.

Every turn is written as ``<|role|>ROLE<|text|>TEXT<|end|>``.  Backslashes and the opening ``<|`` inside roles and
texts are escaped, so the three marks stand only where the template puts them and texts can be read back.

Conversations that begin with the same turns form a tree.  Sorted by their turns, they stand in depth-first order, and
each one adds only the turns that it does not share with the one before it.  A tree is thus one stream of text, of
which a conversation's row holds the new part:

- ``tree``: the stream, named by its first turn; ``start``: where the new part begins in it, null if nothing is new;
- ``position``: the position id of its first character, that is the number of characters before it in the conversation
  itself; the ids of the rest follow without gaps;
- ``attends``: the intervals of the stream that hold the conversation's earlier turns.  The new part may attend to
  them and to itself, and to nothing else in the stream;
- ``text``: the new part; ``loss``: the intervals in it to learn from, the texts of the ``assistant``.

The sorted rows are scanned in parallel.  What a part of them ends with is all that the next part needs, so one row for
each part goes through the driver, and the seams are mended in a second pass.

A conversation must fit in a task's memory, as it must in that of a model; a tree need not.

Defined results for odd input: a null role or text is empty; null turns come first; turns of the same number are ordered
by role, then text, and all kept; a null conversation id is an id; an empty table gives an empty result; other columns are
not used.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from .stored import stored

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
SPAN = "struct<start:bigint,end:bigint>"
#: Conversations that read a shared text from the same copy when they are put together again.
READERS = 1000


def escaped(text: Column) -> Column:
    """The text without any ``<|``: backslashes are doubled, and one is put between the two characters."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def templated(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as structs of head (role) and body (text)."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select("conv_id", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(ROLE), escaped(t["role"]), F.lit(TEXT)).alias("head"), F.concat(escaped(t["text"]), F.lit(END)).alias("body"),
        (t["role"] == "assistant").alias("learn"))).alias("turns"))


def keyed(conversations: DataFrame) -> DataFrame:
    """Add ``path``: a hash for each turn of all turns up to it, so that shared initial turns have equal hashes."""

    def chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for turns in batch.column("turns").to_pylist():
                last, path = b"", []
                for turn in turns:
                    last = blake2b((turn["head"] + turn["body"]).encode(), key=last, digest_size=16).digest()
                    path.append(last)
                paths.append(path)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, pa.list_(pa.binary()))], [*batch.schema.names, "path"])

    schema = "conv_id bigint, turns array<struct<head:string,body:string,learn:boolean>>, path array<binary>"
    return conversations.mapInArrow(chain, schema)


@dataclass
class Stream:
    """Where a depth-first scan stands: the last conversation's hashes, the length of its text up to each turn, the
    intervals that hold it, and the end of its tree's stream."""

    path: list[bytes] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    end: int = 0

    def shared(self, path: list[bytes]) -> int:
        """How many characters of the last conversation another one shares."""
        same = next((i for i, (a, b) in enumerate(zip(self.path, path)) if a != b), min(len(self.path), len(path)))
        return self.ends[same - 1] if same else 0


def leading(spans: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """The intervals that hold the first ``length`` characters."""
    out = []
    for start, end in spans:
        if length <= 0:
            break
        out.append((start, min(end, start + length)))
        length -= end - start
    return out


def moved(spans: list[tuple[int, int]], before: Stream, shared: int) -> list[tuple[int, int]]:
    """Intervals of a part's stream as intervals of the tree that the part before it began.

    The first ``shared`` characters of the part's stream are text that the tree already has.
    """
    out = []
    for start, end in spans:
        if start < shared:  # such intervals begin at 0
            out += leading(before.spans, min(end, shared))
            start = shared
        if start < end:
            out.append((start - shared + before.end, end - shared + before.end))
    return out


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
FOREST_TYPES = [("row", pa.int64()), ("conv_id", pa.int64()), ("tree", pa.binary()), ("start", pa.int64()), ("position", pa.int64()),
                ("attends", SPANS), ("text", pa.string()), ("loss", SPANS)]
STREAM_TYPE = pa.struct([("path", pa.list_(pa.binary())), ("ends", pa.list_(pa.int64())), ("spans", SPANS), ("end", pa.int64())])
FOREST = f"row bigint, conv_id bigint, tree binary, start bigint, position bigint, attends array<{SPAN}>, text string, loss array<{SPAN}>"
STREAM = f"struct<path:array<binary>,ends:array<bigint>,spans:array<{SPAN}>,end:bigint>"


def _record(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _spans(spans: list[tuple[int, int]]) -> list[dict]:
    return [{"start": start, "end": end} for start, end in spans]


def _pairs(spans: list[dict]) -> list[tuple[int, int]]:
    return [(s["start"], s["end"]) for s in spans]


def scanned(conversations: DataFrame) -> DataFrame:
    """Forest rows of conversations in order of their paths, each part of them scanned for itself.

    A part closes with a row that holds, as ``first`` and ``last``, the state after its first and its last conversation.
    """
    schema = pa.schema([*FOREST_TYPES, ("part", pa.int32()), ("first", STREAM_TYPE), ("last", STREAM_TYPE)])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, now, first, n = TaskContext.get().partitionId(), Stream(), None, 0
        for batch in batches:
            rows = []
            for conv in batch.to_pylist():
                path, turns = conv["path"], conv["turns"]
                kept = now.shared(path)
                spans, end = leading(now.spans, kept), now.end if kept else 0
                text, loss, ends, length = [], [], [], 0
                for turn in turns:
                    start = length + len(turn["head"])
                    length += len(turn["head"]) + len(turn["body"])
                    ends.append(length)
                    if length > kept:
                        text += turn["head"], turn["body"]
                        if turn["learn"]:
                            loss.append((start - kept, length - len(END) - kept))
                new = length - kept
                rows.append((part << 40 | n, conv["conv_id"], path[0], end if new else None, kept, _spans(spans), "".join(text), _spans(loss), part))
                now = Stream(path, ends, [*spans, (end, end + new)] if new else spans, end + new)
                first, n = first or now, n + 1
            yield _record(rows, schema)
        if first:
            edge = [dict(vars(state), spans=_spans(state.spans)) for state in (first, now)]
            yield _record([(*[None] * 8, part, *edge)], schema)

    return conversations.mapInArrow(scan, f"{FOREST}, part int, first {STREAM}, last {STREAM}")


def seams(edges: list[Row]) -> dict[int, tuple[bytes, int, Stream]]:
    """For each part that continues the tree before it: the tree, how much text it repeats, and the state before it."""
    state = lambda edge: Stream([bytes(h) for h in edge.path], edge.ends, [tuple(s) for s in edge.spans], edge.end)
    before, out = Stream(), {}
    for edge in edges:
        first, last = state(edge.first), state(edge.last)
        shared = before.shared(first.path)
        if shared:
            out[edge.part] = first.path[0], shared, before
            if last.path[0] == first.path[0]:
                last.spans, last.end = moved(last.spans, before, shared), last.end - shared + before.end
        before = last
    return out


def format_conversations(turns: DataFrame) -> DataFrame:
    """The prefix trees of all conversations in (conv_id, turn, role, text), one row for each conversation.

    Rows with greater ``row`` come later in depth-first order.
    """
    ordered = keyed(templated(turns)).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = stored(scanned(ordered), "chat")
    joined = seams(parts.where("last IS NOT NULL").select("part", "first", "last").orderBy("part").collect())

    def mend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                tree, shared, before = joined.get(row.pop("part"), (None, 0, None))
                if row["tree"] == tree:
                    if row["position"] == 0:  # the part's first conversation, which repeats shared text
                        row["text"], row["position"], row["attends"] = row["text"][shared:], shared, _spans(leading(before.spans, shared))
                        row["loss"] = [{"start": s["start"] - shared, "end": s["end"] - shared} for s in row["loss"] if s["start"] >= shared]
                        row["start"] = before.end if row["text"] else None
                    else:
                        row["attends"] = _spans(moved(_pairs(row["attends"]), before, shared))
                        row["start"] = None if row["start"] is None else row["start"] - shared + before.end
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, pa.schema(FOREST_TYPES))

    return parts.where("last IS NULL").drop("first", "last").mapInArrow(mend, FOREST)


def read_back(forest: DataFrame) -> DataFrame:
    """(conv_id, text, learned, turns): every conversation put together again from the trees.

    ``text`` is the formatted text, ``learned`` what stands under the loss mask and ``turns`` the roles and texts, the
    last two without escapes.  A text that many conversations share is copied once for every thousand rows, so
    that no task serves all of them.
    """
    readers = forest.select("row", F.floor(F.col("row") / READERS).alias("group"), "tree", F.posexplode("attends").alias("place", "span"))
    readers = readers.select("row", "group", "tree", "place", F.col("span.start").alias("start"), (F.col("span.end") - F.col("span.start")).alias("length"))
    copies = readers.select("group", "tree", "start").distinct().join(forest.where("start IS NOT NULL").select("tree", "start", "text", "loss"), ["tree", "start"])
    earlier = readers.join(copies, ["group", "tree", "start"]).select("row", "place", F.left("text", F.col("length").cast("int")).alias("text"), F.filter(
        "loss", lambda s: s["end"] <= F.col("length")).alias("loss"), F.lit(None).cast("bigint").alias("conv_id"))
    own = forest.select("row", F.size("attends").alias("place"), "text", "loss", "conv_id")
    learned = F.array_join(F.transform("loss", lambda s: F.substring("text", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))), "")
    pieces = own.unionByName(earlier).select("row", "conv_id", F.struct("place", "text", learned.alias("learned")).alias("piece"))
    whole = pieces.groupBy("row").agg(F.max("conv_id").alias("conv_id"), F.array_sort(F.collect_list("piece")).alias("pieces")).select(
        "conv_id", F.array_join("pieces.text", "").alias("text"), unescaped(F.array_join("pieces.learned", "")).alias("learned"))
    turns = F.transform(F.filter(F.split("text", r"<\|end\|>"), lambda t: t != ""), lambda t: F.struct(
        unescaped(F.substring_index(F.substring(t, len(ROLE) + 1, 1 << 30), TEXT, 1)).alias("role"),
        unescaped(F.substring_index(t, TEXT, -1)).alias("text")))
    return whole.withColumn("turns", turns)
