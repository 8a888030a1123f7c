"""Split a tree model's prediction into what each feature adds to it (Shapley values).

Let v(S) be the model's mean answer for a row of which only the features S are known: a split on a known feature
is followed, and at any other split both sides count, by their shares of the training rows.  A feature's contribution is
the change in v from adding it, averaged over all orders of adding the features.

v is a sum over leaves, and a leaf's term is its value times one factor for each feature on its path: 1 or 0 if the
feature is known, by whether it leads there, and otherwise the share of rows that its splits send there.  So the
contributions at a leaf depend only on which of the few features on its path lead there.  They are worked out once for every
such pattern; pricing a row then only looks them up, without Python code.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, Row, functions as F

#: A leaf of k features has 2^k patterns.
MOST_FEATURES_ON_A_PATH = 12


def product_contributions(value: float, shares: Sequence[float], leads: Sequence[bool]) -> list[float]:
    """Contributions of the factors of ``value``, each ``shares[i]`` if unknown and ``leads[i]`` if known."""
    m, out = len(shares), []
    for i in range(m):
        sums = [1.0]  # sums[s]: over all sets of s known factors among the others, their products
        for j in range(m):
            if j != i:
                sums = [a * shares[j] + b * leads[j] for a, b in zip([*sums, 0.0], [0.0, *sums])]
        weights = (math.factorial(s) * math.factorial(m - 1 - s) / math.factorial(m) for s in range(m))
        out.append(value * (leads[i] - shares[i]) * sum(w * s for w, s in zip(weights, sums)))
    return out


def _paths(nodes: Iterable[Row]) -> Iterable[tuple[float, dict[str, tuple[float, float, float]]]]:
    """Each leaf's value and, by feature, the range (low, high] that leads to it and the share of rows sent there."""
    trees = defaultdict(dict)
    for node in nodes:
        trees[node.tree][node.node] = node
    for tree in trees.values():
        for leaf in tree.values():
            if leaf.feature is not None:
                continue
            path = {}
            for depth, side in enumerate(leaf.node):
                split, taken = tree[leaf.node[:depth]], tree[leaf.node[:depth + 1]]
                if split.threshold is None:
                    raise ValueError(f"{split.feature} is split by categories; only numeric splits can be explained")
                low, high, share = path.get(split.feature, (-math.inf, math.inf, 1.0))
                low, high = (low, min(high, split.threshold)) if side == "L" else (max(low, split.threshold), high)
                path[split.feature] = low, high, share * taken.n / split.n
            yield leaf.weight * leaf.prediction, path


def contributions(nodes: Iterable[Row]) -> tuple[float, dict[str, Column]]:
    """The model's mean training prediction, and for each feature it uses, in name order, its contribution to a row's.

    ``nodes`` are the rows of ``models.tree_nodes``, of one tree or several.  Null features read as 0.
    """
    base, terms = 0.0, defaultdict(list)
    for value, path in _paths(nodes):
        base += value * math.prod(share for *_, share in path.values())
        if len(path) > MOST_FEATURES_ON_A_PATH:
            raise ValueError(f"a path uses {len(path)} features; at most {MOST_FEATURES_ON_A_PATH} can be explained")
        shares = [share for *_, share in path.values()]
        patterns = [product_contributions(value, shares, [bool(p >> i & 1) for i in range(len(path))]) for p in range(1 << len(path))]
        pattern = F.lit(1)
        for i, (feature, (low, high, _)) in enumerate(path.items()):
            x = F.coalesce(F.col(f"`{feature}`"), F.lit(0)).cast("double")
            pattern = pattern + F.when((x > low) & (x <= high), 1 << i).otherwise(0)
        for i, feature in enumerate(path):
            terms[feature].append(F.element_at(F.array(*[F.lit(p[i]) for p in patterns]), pattern))
    return base, {feature: reduce(add, terms[feature]) for feature in sorted(terms)}
