"""Near duplicates by a chosen-path similarity join over minwise tokens.

A document is the set of its five-word shingles; documents are linked if the sets' Jaccard
similarity reaches a threshold.  Each set has a sketch of 64 minwise tokens.  In several independent
trees, sets are branched by one chosen token after another until a node is small: similar sets
share most tokens and so end in the same node.  In a small node all sets are compared, first by
sketch, then on the full sets, and links are joined to components.  The deeper a node, the likelier
a tree has parted two linked sets on the way; so sets in large nodes get more trees, as many as the
target recall takes at the depth reached.

Sets are branched once however many documents share them, so groups of equal texts cost one entry.
Nodes have a fixed size.  A large node that tokens do not split (its sets are nearly equal) is first
cut into parts that all hold its smallest set, which joins most of it; then every two of its sets
that are still in different components are compared, block by block.

Defined results for odd input: a text without words, or null, is alone in its component; repeated
rows are equal texts; rows without id are in the component of their text but never name it while
another member has an id; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from math import ceil, log
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table
from .bitmaps import key_bitmap, maybe_in
from .components import connected
from .stored import stored
from .textblocks import Block, blocks, complete_groups, gram_hashes, mix, signed, words

SHINGLE = 5
TOKENS = 64
#: Trees for every set, and the chance that two sets at the threshold meet in a tree at all.
TREES = 6
RECALL = 0.99
NODE = 1024
LEVELS = 16
#: Estimated similarities up to this far below the threshold are checked on the full sets.  The
#: estimate's standard deviation is at most 0.0625.
DOUBT = 0.2

NODE_COLUMNS = ["node", "set_key", "tree", "crowded", "sketch"]

_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(block: Block) -> list[np.ndarray]:
    """The distinct shingle hashes of each text; a shorter text is one shingle."""
    w = words(block.lowered())
    grams = gram_hashes(w.hashes, SHINGLE)
    out = []
    for first, last in zip(w.first[:-1], w.first[1:]):
        n = last - first
        out.append(np.unique(grams[first : last - SHINGLE + 1]) if n >= SHINGLE else gram_hashes(w.hashes[first:last], n) if n else grams[:0])
    return out


def _set_keys(sets: list[np.ndarray]) -> np.ndarray:
    return mix(np.array([(s * _ODD).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64))


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Minwise tokens (32 bits each) of non-empty sets; an empty set gets zeros."""
    out = np.zeros((len(sets), TOKENS), np.uint32)
    full = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
    if len(full):
        together = np.concatenate([sets[i] for i in full])
        starts = np.concatenate([[0], np.cumsum([len(sets[i]) for i in full])[:-1]])
        for j, m in enumerate(_MULTIPLIERS):
            out[full, j] = np.minimum.reduceat(together * m, starts) >> np.uint64(32)
    return out


def sketch(docs: DataFrame) -> DataFrame:
    """(doc_id, set_key, n_shingles, sketch) of every row of (doc_id, text)."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sets = shingle_sets(block)
            tokens = pa.ListArray.from_arrays(np.arange(0, len(sets) * TOKENS + 1, TOKENS, dtype=np.int32),
                                              pa.array(_sketches(sets).view(np.int32).ravel()))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(signed(_set_keys(sets))), pa.array([len(s) for s in sets], pa.int64()), tokens],
                ["doc_id", "set_key", "n_shingles", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {kind}, set_key bigint, n_shingles bigint, sketch array<int>")


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of small nodes, and of large ones, with the node's size; single rows go."""
    sizes = rows.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    sized = stored(rows.join(sizes, "node"), "nodes")
    return sized.where(F.col("n") <= NODE), sized.where(F.col("n") > NODE)


def _likeness() -> Column:
    """Mean similarity of any two sets of a group, estimated from the sketches.

    The last bit of a token serves as its random sign.  The square of the mean sign at a place is on
    average the chance that two sets have the same token there.
    """
    signs = [F.avg(1 - 2 * F.get("sketch", F.lit(i)).bitwiseAND(F.lit(1))) for i in range(TOKENS)]
    return reduce(add, [s * s for s in signs]) / TOKENS


def _chosen(node: Column, used: Column, threshold: float) -> Column:
    """One token place that the node's path has not used, and now and then a second: 1 / threshold on average."""
    free = F.array_except(F.sequence(F.lit(0), F.lit(TOKENS - 1)), used)
    draw = lambda salt, n: F.pmod(F.xxhash64(node, F.lit(salt)), n)
    one = draw("a", F.size(free))
    other = F.pmod(one + 1 + draw("b", F.size(free) - 1), F.size(free))
    place = lambda at: F.get(free, at.cast("int"))
    return F.when(draw("second", F.lit(1000)) < int(1000 * (1 / threshold - 1)), F.array(place(one), place(other))).otherwise(F.array(place(one)))


def _deepen(large: DataFrame, threshold: float) -> tuple[list[DataFrame], list[DataFrame], int]:
    """Branch large nodes: the small nodes reached, the large ones whose sets are too alike to be
    split, and the number of levels."""
    reached, alike = [], []
    for level in range(LEVELS + 1):
        if large.isEmpty():
            return reached, alike, level
        nodes = large.groupBy("node").agg(_likeness().alias("likeness"), F.min("set_key").alias("hub"))
        stuck = stored(nodes.where(F.col("likeness") >= (threshold if level < LEVELS else 0.0)).select("node", "hub"), "stuck-nodes")
        if not stuck.isEmpty():
            alike.append(large.join(stuck, "node").select(*NODE_COLUMNS, "n", "hub"))
            large = large.join(stuck, "node", "left_anti")
        children = (large.select("set_key", "tree", "crowded", "sketch", "node", "used",
                                 F.explode(_chosen(F.col("node"), F.col("used"), threshold)).alias("place"))
                    .withColumn("node", F.xxhash64("node", "place", F.get("sketch", F.col("place"))))
                    .withColumn("used", F.array_append("used", F.col("place"))).drop("place"))
        small, large = _split(children)
        reached.append(small.select(NODE_COLUMNS))
    return reached, alike, LEVELS


def trees_needed(threshold: float, recall: float, depth: int) -> int:
    """Trees in which two sets at the threshold meet with chance ``recall`` if nodes are small only
    after ``depth`` levels.

    A level draws one place or two, and the sets stay together at each with chance ``threshold``.
    """
    second, together = 1 / threshold - 1, 1.0
    for _ in range(depth):
        parted = 1 - threshold * together
        together = 1 - (1 - second) * parted - second * parted**2
    return ceil(log(1 - recall) / log(max(1e-9, 1 - threshold * together)))


def _first_nodes(sets: DataFrame, trees: range) -> DataFrame:
    """The columns of ``sets`` with the node that each set starts from in each of the trees."""
    tokens = F.slice("sketch", trees.start + 1, len(trees))
    return (sets.select("*", F.posexplode(tokens).alias("tree", "token")).withColumn("tree", F.col("tree") + trees.start)
            .withColumn("node", F.xxhash64("tree", "token")).drop("token"))


def branch(sets: DataFrame, threshold: float, recall: float = RECALL) -> tuple[DataFrame, DataFrame]:
    """Small nodes of all trees: (node, set_key, tree, crowded, sketch); and large nodes of sets too
    alike to be split, with their size and smallest set (n, hub).

    ``crowded`` has bit i set if the set's first node in tree i was large, or if tree i was added for
    sets in large nodes.  Where it is not, two sets with the same first token were already compared
    in that tree.
    """
    small, large = _split(_first_nodes(sets, range(TREES)).select("set_key", "tree", "node"))
    entry = F.struct("tree", "node", "n")
    sized = small.union(large).groupBy("set_key").agg(
        F.collect_list(entry).alias("entries"),
        F.bit_or(F.when(F.col("n") > NODE, F.expr("shiftleft(1L, tree)")).otherwise(F.lit(0).cast("long"))).alias("crowded"))
    rows = stored(sized.join(sets.select("set_key", "sketch"), "set_key")
                  .select("set_key", "sketch", "crowded", F.inline("entries")), "nodes")
    small, large = rows.where(F.col("n") <= NODE), rows.where(F.col("n") > NODE)
    done, alike, depth, trees = [small.select(NODE_COLUMNS)], [], 0, TREES
    again = large.groupBy("set_key").agg(F.any_value("sketch").alias("sketch"), F.any_value("crowded").alias("crowded"))
    again = again.withColumn("crowded", F.col("crowded").bitwiseOR(F.lit(-1 << TREES)))
    while True:
        reached, stuck, levels = _deepen(large.withColumn("used", F.array("tree")), threshold)
        done, alike, depth = done + reached, alike + stuck, max(depth, levels)
        wanted = min(TOKENS, trees_needed(threshold, recall, depth))
        if wanted <= trees:
            break
        small, large = _split(_first_nodes(again, range(trees, wanted)))
        done.append(small.select(NODE_COLUMNS))
        trees = wanted
    none = rows.where("false").select(*NODE_COLUMNS, "n", F.col("set_key").alias("hub"))
    return reduce(DataFrame.union, done), stored(reduce(DataFrame.union, alike), "alike") if alike else none


def _parts(alike: DataFrame) -> DataFrame:
    """Large nodes cut by set into nodes of the right size, each with the smallest set of all."""
    parts = F.ceil(F.col("n") / (NODE - 1)).cast("int")
    part = F.when(F.col("set_key") == F.col("hub"), F.sequence(F.lit(0), parts - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("set_key"), parts).cast("int")))
    return alike.withColumn("part", F.explode(part)).withColumn("node", F.xxhash64("node", "part")).select(NODE_COLUMNS)


def _unjoined(alike: DataFrame, stars: DataFrame) -> DataFrame:
    """Blocks of the large nodes that links have not made one component, with each set's ``root``.

    Sets outside the node's main component are dealt over rows of blocks, all its sets over columns;
    so any two sets that are not both in the main component meet in a block of about a node's size.
    """
    joined = (alike.join(stars.withColumnRenamed("a", "set_key"), "set_key", "left")
              .withColumn("root", F.coalesce("b", "set_key")).drop("b"))
    roots = joined.groupBy("node", "root").agg(F.count("*").alias("held"))
    apart = roots.groupBy("node").agg(F.max_by("root", F.struct("held", "root")).alias("main"),
                                      (F.sum("held") - F.max("held")).alias("rest")).where("rest > 0")
    dealt = lambda salt, n: F.pmod(F.xxhash64("set_key", F.lit(salt)), n).cast("int")
    down, across = (F.ceil(F.col(c) / (NODE / 2)).cast("int") for c in ("rest", "n"))
    column = F.transform(F.sequence(F.lit(0), down - 1), lambda i: i * across + dealt("column", across))
    row = F.transform(F.sequence(F.lit(0), across - 1), lambda j: dealt("row", down) * across + j)
    block = F.when(F.col("root") == F.col("main"), column).otherwise(F.array_union(column, row))
    return (joined.join(apart, "node").withColumn("block", F.explode(block))
            .withColumn("node", F.xxhash64("node", F.lit("block"), "block")).select(*NODE_COLUMNS, "root"))


def candidates(nodes: DataFrame, threshold: float) -> DataFrame:
    """(node, set_key) of the sets whose sketch is like that of another set in the node, with another
    ``root``."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = (threshold - DOUBT) * TOKENS
        for rows in complete_groups(batches, "node"):
            rows = rows.combine_chunks()
            node, tree, crowded, root = (rows.column(c).to_numpy() for c in ("node", "tree", "crowded", "root"))
            tokens = rows.column("sketch").chunk(0).flatten().to_numpy().reshape(len(node), TOKENS)
            edges = np.flatnonzero(np.diff(node, prepend=node[0] + 1, append=node[-1] + 1))
            keep = np.zeros(len(node), bool)
            for a, b in zip(edges[:-1], edges[1:]):
                group = tokens[a:b]
                if b - a == 2:
                    equal = group[0] == group[1]
                    open_trees = ~(crowded[a] >> np.arange(tree[a])) & 1
                    keep[a:b] = root[a] != root[a + 1] and equal.sum() >= least and not (equal[: tree[a]] & (open_trees == 1)).any()
                    continue
                for i in range(a, b):
                    equal = tokens[i] == group
                    alike = equal.sum(axis=1) >= least
                    open_trees = (~(crowded[i] >> np.arange(tree[a])) & 1) == 1
                    alike &= ~(equal[:, : tree[a]] & open_trees).any(axis=1)
                    alike &= root[a:b] != root[i]
                    keep[i] = alike.any()
            yield from rows.select(["node", "set_key"]).filter(pa.array(keep)).to_batches()

    return nodes.repartition("node").sortWithinPartitions("node").mapInArrow(compare, "node bigint, set_key bigint")


def _full_sets(docs: DataFrame, wanted) -> DataFrame:
    """(set_key, shingles) of the documents whose id may be wanted."""

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(maybe_in(wanted.value, batch.column("id_hash").to_numpy())))
            for block in blocks([batch], "text"):
                sets = shingle_sets(block)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed(_set_keys(sets))), pa.array([s.tobytes() for s in sets], pa.binary())], ["set_key", "shingles"])

    return docs.select(F.xxhash64("doc_id").alias("id_hash"), "text").mapInArrow(collect, "set_key bigint, shingles binary")


def link_group(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of a group, the first set of its component under the exact threshold."""
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    root, marked = np.full(len(sets), -1), np.zeros(len(ids) + 1, bool)
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed], reached = seed, [seed]
        while reached:
            here = reached.pop()
            open_rows = root[owners] < 0
            if not open_rows.any():
                break
            mine = ids[starts[here] : starts[here + 1]]
            marked[mine] = True
            common = np.bincount(owners[open_rows], marked[ids[open_rows]], len(sets))
            marked[mine] = False
            linked = np.flatnonzero((root < 0) & ((100 + percent) * common >= percent * (sizes + sizes[here])))
            root[linked] = seed
            reached.extend(linked)
    return root


def links(members: DataFrame, percent: int) -> DataFrame:
    """(a, b): links between sets of one node, confirmed on the full sets."""

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in complete_groups(batches, "node"):
            node, keys = rows.column("node").to_numpy(), rows.column("set_key").to_numpy()
            shingles = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("shingles")]
            edges = np.flatnonzero(np.diff(node, prepend=node[0] + 1, append=node[-1] + 1))
            found = [np.arange(0)]
            for a, b in zip(edges[:-1], edges[1:]):
                found.append(a + link_group(shingles[a:b], percent))
            roots = keys[np.concatenate(found)]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(roots)], ["a", "b"]).filter(pa.array(keys != roots))

    return members.repartition("node").sortWithinPartitions("node").mapInArrow(confirm, "a bigint, b bigint")


def _links_within(nodes: DataFrame, docs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): links between sets that share a node and have different roots."""
    found = stored(candidates(nodes, percent / 100), "candidates")
    wanted = found.select("set_key").distinct().join(sets.select("set_key", "first_id"), "set_key")
    full = _full_sets(docs, key_bitmap(wanted.select(F.xxhash64("first_id").alias("id_hash")), "id_hash"))
    return links(found.join(full, "set_key"), percent)


def near_duplicates(docs: DataFrame, percent: int = 80, recall: float = RECALL) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of (doc_id, text).

    ``component_id`` is the smallest id that links of at least ``percent`` similarity lead to.  A link
    right at that similarity is found with a chance of about ``recall``, closer ones more surely.
    """
    rows = stored(sketch(docs), "sketches")
    sets = stored(rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.any_value("sketch").alias("sketch")), "sets")
    small, alike = branch(sets, percent / 100, recall)
    nodes = small.union(_parts(alike)).withColumn("root", F.col("set_key"))
    stars = connected(_links_within(nodes, docs, sets, percent))
    unjoined = stored(_unjoined(alike, stars), "unjoined")
    if not unjoined.isEmpty():
        stars = connected(stars.union(_links_within(unjoined, docs, sets, percent)))
    members = (sets.select("set_key", "first_id").join(stars, F.col("set_key") == F.col("a"), "left")
               .select("set_key", "first_id", F.coalesce("b", "set_key").alias("root")))
    names = members.groupBy("root").agg(F.min("first_id").alias("name"))
    named = members.join(names, "root").select("set_key", "name")
    return (rows.select("doc_id", "set_key", "n_shingles").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("name")).otherwise(F.col("doc_id")).alias("component_id")))


def is_kept() -> Column:
    """Whether a row of ``near_duplicates`` is the document that stands for its component."""
    return F.col("doc_id").eqNullSafe(F.col("component_id"))


def one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each component, with all its columns.

    Rows are told apart by id and text, so a document that shares its id with a near duplicate stays;
    of rows that repeat both, one stays.  Documents without words all stay.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("content"))
    found = stored(near_duplicates(docs.select(row.alias("doc_id"), "text"), percent)
                   .select(F.xxhash64("doc_id").alias("row"), "n_shingles", is_kept().alias("kept")), "representatives")
    gone = found.where("not kept").select("row").distinct()
    repeated = stored(found.where("kept and n_shingles > 0").groupBy("row").agg(F.count("*").alias("n")).where("n > 1").select("row"),
                      "repeated-rows")
    if repeated.isEmpty():
        return docs.join(gone, F.xxhash64(row) == gone["row"], "left_anti")
    once = docs.join(repeated, F.xxhash64(row) == repeated["row"], "left_semi").dropDuplicates(["doc_id", "text"])
    out = gone.union(repeated)
    return docs.join(out, F.xxhash64(row) == out["row"], "left_anti").union(once)


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of near-equal texts (85%) that each document belongs to, and which one stays."""
    found = near_duplicates(table(spark, sf_dir, "documents"), 85)
    return found.select("doc_id", "n_shingles", "component_id", is_kept().alias("kept"))
