"""Mine hard negatives by Fagin's threshold algorithm.

A hard negative of an anchor is a row of another label that scores nearly as high as a positive, a row of the
anchor's own label.  Scores are inner products of integer vectors.  Candidates are dealt into blocks; in a block every
dimension has a list of rows in order of that component.  An anchor reads each list from the end that its own sign
favours, scores every row it meets, and stops once no row that it has not met can still matter: the products of the
anchor with the components reached so far, summed, fall strictly below the last score kept in every window.  When fewer
rows are left than the next reading would touch places, they are scored at once.

Each anchor reads every block, so blocks of candidates meet blocks of anchors in tasks of bounded size, and the best of
each block are merged.  The result is exact.

Defined results for odd input: rows with a null id, label or vector take no part, nor do vectors with a null or
non-finite component; a shorter vector counts as followed by zeros; of rows with equal ids the one with the smallest
label, then vector, counts; an empty table gives an empty result; other columns are not used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored

#: Rows in a block of candidates and anchors in a block of anchors, about.
BLOCK_ROWS = 4096
BLOCK_ANCHORS = 2048
#: Places of every list that are read before the first look at the threshold.
FIRST_DEPTH = 8


def usable(vector: str = "vector") -> Column:
    """Whether every component is a finite number."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def scaled(vector: str = "vector", factor: int = 256) -> Column:
    """Components as integers: the floor of ``factor`` times each."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integers, short ones filled up with zeros."""
    column = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width), np.int64)
    starts = np.cumsum(lengths) - lengths
    out[np.repeat(np.arange(len(column)), lengths), np.arange(lengths.sum()) - np.repeat(starts, lengths)] = column.flatten().to_numpy()
    return out


@dataclass
class Block:
    """Candidates and, for every dimension, their order from the greatest component down [0] and from the least up [1]."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lists: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, anchors: np.ndarray) -> Block:
        ascending = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        # No partial sum of a score exceeds the product of the lengths, so the smallest exact type can be chosen.
        longest = np.prod([np.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for x in (vectors, anchors)])
        kind = np.float32 if longest < 1 << 23 else np.float64 if longest < 1 << 52 else np.int64
        return cls(ids, labels, vectors.astype(kind), np.stack([ascending[:, ::-1], ascending]))

    def met(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows first met at each depth, their scores, and the highest score that a row not met can have."""
        n, used = len(self.ids), np.flatnonzero(anchor)
        anchor = anchor.astype(self.vectors.dtype)
        from_least = (anchor[used] < 0).astype(int)
        unmet, done, depth = np.ones(n, bool), 0, FIRST_DEPTH
        while unmet.any():
            if (depth - done) * len(used) < np.count_nonzero(unmet) and len(used):
                reached = np.zeros(n, bool)
                reached[self.lists[from_least, used, done:depth]] = True
                rows, done, depth = np.flatnonzero(reached & unmet), depth, 4 * depth
            else:  # reading on would touch more places than there are rows left
                rows, done = np.flatnonzero(unmet), n
            unmet[rows] = False
            last = self.lists[from_least, used, done - 1]
            yield rows, self.vectors.take(rows, axis=0) @ anchor, (float(self.vectors[last, used] @ anchor[used]) if done < n else -np.inf)


def search(block: Block, anchor: np.ndarray, fits: Callable[[np.ndarray], np.ndarray], k: int, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each window from ``low`` to ``high``, ids and scores of the k best rows in it that fit.

    The lists are read until no row that was not met can enter any window's k best.
    """
    scores, ids, least, most = None, None, low.min(), high.max()
    for rows, found, threshold in block.met(anchor):
        inside = fits(rows) & (found >= least) & (found <= most)
        more = found[inside], block.ids[rows[inside]]
        scores, ids = more if scores is None else (np.append(scores, more[0]), np.append(ids, more[1]))
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        first, end = np.searchsorted(-scores, -high), np.searchsorted(-scores, -low, "right")
        last = [scores[a + k - 1] if a + k <= b else l for a, b, l in zip(first, end, low)]
        if threshold < min(last):
            break
    for a, b in zip(first, end):
        yield ids[a:min(b, a + k)], scores[a:min(b, a + k)]


FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def searched(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, k: int, windows: tuple[int, int] | None) -> DataFrame:
    """The k best rows for each anchor and window in every block.

    Without ``windows`` these are rows of the anchor's label.  Otherwise they are rows of other labels, for each of
    the anchor's ``positives``, that score between those two percentages of the positive's score.
    """
    def find(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        out = {name: [] for name in ("anchor_id", "positive_id", "positive_score", "id", "score")}
        if left.num_rows and right.num_rows:
            width = max(pc.max(pc.list_value_length(x)).as_py() for x in (left["vector"], right["anchor_vector"]))
            wanted, labels = matrix(right["anchor_vector"], width), right["anchor_label"].to_numpy()
            block = Block.of(left["id"].to_numpy(), left["label"].to_numpy(), matrix(left["vector"], width), wanted)
            for i, own in enumerate(right["anchor_id"].to_pylist()):
                if windows:
                    # A window of a negative score is empty: its low end lies above its high end.
                    positives = [p for p in right["positives"][i].as_py() if p["score"] >= 0]
                    score = np.array([p["score"] for p in positives])
                    low, high = -(-windows[0] * score // 100), windows[1] * score // 100
                    fits = lambda rows, label=labels[i]: block.labels[rows] != label
                else:
                    positives, low, high = [{"id": None, "score": None}], np.array([-np.inf]), np.array([np.inf])
                    fits = lambda rows, label=labels[i], own=own: (block.labels[rows] == label) & (block.ids[rows] != own)
                for positive, (ids, scores) in zip(positives, search(block, wanted[i], fits, k, low, high) if positives else ()):
                    out["anchor_id"] += [own] * len(ids)
                    out["positive_id"] += [positive["id"]] * len(ids)
                    out["positive_score"] += [positive["score"]] * len(ids)
                    out["id"] += ids.tolist()
                    out["score"] += scores.astype(np.int64).tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    blocks, anchor_blocks = -(-n_rows // BLOCK_ROWS), -(-n_anchors // BLOCK_ANCHORS)
    part = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["block", "anchor_block"]
    # Half of the partitions stay empty or nearly so; with fewer, more tasks would get several pairs of blocks.
    dealt = lambda df: df.repartition(2 * blocks * anchor_blocks, *keys).groupBy(*keys)
    asking = anchors.select(*[F.col(c).alias(c if c == "positives" else f"anchor_{c}") for c in anchors.columns])
    return dealt(rows.withColumn("block", part("id", blocks)).withColumn("anchor_block", every(anchor_blocks))).cogroup(
        dealt(asking.withColumn("anchor_block", part("anchor_id", anchor_blocks)).withColumn("block", every(blocks)))).applyInArrow(find, FOUND)


def first(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The k best rows of each key, numbered by ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives for the rows of (id, label, vector) that the condition ``anchors`` on their id picks.

    Vectors hold integers, and scores must fit a long.  An anchor's positives are the ``positives`` best other rows of
    its label.  For each of them come the ``negatives`` best rows of other labels whose scores lie within ``window``, in
    percent of the positive's.  Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    usable_rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<bigint>").alias("vector")))
    rows = stored(usable_rows.groupBy(F.col("id").cast("long").alias("id")).agg(one.alias("row")).select("id", "row.*"), "vectors")
    chosen = rows.where(anchors)
    n_rows, n_anchors = rows.count(), chosen.count()
    if not n_anchors:
        return rows.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    near = first(searched(rows, chosen, n_rows, n_anchors, positives, None), positives, "anchor_id")
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asking = stored(chosen.join(near, "id"), "positives")
    found = searched(rows, asking, n_rows, n_anchors, negatives, window)
    return first(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
