"""Brute-force regression trees by the exact rule, for checking the distributed jobs.

Works on distinct feature tuples with their row counts and target sums, which is exact for
the variance gain and leaf means.  Candidates are midpoints between adjacent distinct values
of each feature over all training rows; a node splits on the greatest positive gain
sl^2/nl + sr^2/nr - s^2/n with both sides non-empty, ties going to the earlier feature and
then the lower threshold; values at or below the threshold go left.
"""

import numpy as np


def grow(x, s, n, candidates, depth=5):
    """x: (k, d) tuple values; s, n: per-tuple target sums and row counts."""
    def node(idx, level):
        S, N = s[idx].sum(), n[idx].sum()
        best = None
        if level < depth:
            base = S * S / N
            for f in range(x.shape[1]):
                for t in candidates[f]:
                    left = x[idx, f] <= t
                    nl, nr = n[idx][left].sum(), n[idx][~left].sum()
                    if nl == 0 or nr == 0:
                        continue
                    sl, sr = s[idx][left].sum(), s[idx][~left].sum()
                    gain = sl * sl / nl + sr * sr / nr - base
                    if gain > 0 and (best is None or gain > best[0]):
                        best = (gain, f, t, idx[left], idx[~left])
        if best is None:
            return ("leaf", S / N)
        _, f, t, li, ri = best
        return ("split", f, t, node(li, level + 1), node(ri, level + 1))
    return node(np.arange(len(s)), 0)


def predict(tree, row):
    while tree[0] == "split":
        _, f, t, l, r = tree
        tree = l if row[f] <= t else r
    return tree[1]


def midpoints(values):
    v = np.unique(values)
    return (v[:-1] + v[1:]) / 2.0


def boosted(x, label_sum, n, candidates, rounds=10, step=0.1, depth=5):
    f_now = np.zeros(len(n))
    trees = []
    for k in range(rounds):
        target = label_sum if k == 0 else 2.0 * (label_sum - n * f_now)
        tree = grow(x, target, n, candidates, depth)
        w = 1.0 if k == 0 else step
        f_now = f_now + w * np.array([predict(tree, r) for r in x])
        trees.append((w, tree))
    return trees


def predict_boosted(trees, row):
    return sum(w * predict(t, row) for w, t in trees)
