"""Character sequences of texts as integers, and back-off tables that score them."""

from __future__ import annotations

import numpy as np

SPACE = 0x20


def sequence_codes(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The last ``order`` bytes at each place as one integer, and which places count.

    ``data`` has spaces between words; of a run of spaces only the first counts.  The start of a
    text reads as spaces.
    """
    data = data.astype(np.int64)
    counts = (data != SPACE) | (np.concatenate([[SPACE], data[:-1]]) != SPACE)
    codes = data.copy()
    begins = offsets[:-1][np.diff(offsets) > 0]
    for back in range(1, order):
        earlier = np.concatenate([np.full(back, SPACE, np.int64), data[:-back]])[: len(data)]
        for place in range(back):
            at = begins + place
            earlier[at[at < len(data)]] = SPACE
        codes |= earlier << (8 * back)
    return codes, counts


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys``, and which are really there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class BackoffTables:
    """Log-probabilities of sequences under one or more models side by side.

    For each length n there are sorted sequences with a row of log-probabilities, and sorted contexts
    (sequences without their last byte) with a row of log-weights for going on to length n - 1.
    """

    def __init__(self, sequences: list[tuple[np.ndarray, np.ndarray]], contexts: list[tuple[np.ndarray, np.ndarray]]):
        self.sequences, self.contexts = sequences, contexts

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        order = len(self.sequences)
        at, known = find(self.sequences[-1][0], codes)
        out = self.sequences[-1][1].take(at, axis=0)
        left = np.flatnonzero(~known)
        out[left] = 0
        for n in range(order, 0, -1):
            wanted = codes[left] & ((1 << 8 * n) - 1)
            if n < order:
                at, known = find(self.sequences[n - 1][0], wanted)
                out[left[known]] += self.sequences[n - 1][1][at[known]]
                left, wanted = left[~known], wanted[~known]
            if not len(left):
                return out
            at, known = find(self.contexts[n - 1][0], wanted >> 8)
            out[left[known]] += self.contexts[n - 1][1][at[known]]
        out[left] -= np.float32(np.log(256))
        return out


def mean_by_text(values: np.ndarray, counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean of the rows of ``values``, one for each place that counts, over each text (0 if none)."""
    places = np.concatenate([[0], np.cumsum(counts)])[offsets]
    sums = np.zeros((len(places) - 1, values.shape[1]))
    filled = np.flatnonzero(np.diff(places))
    if len(filled):
        sums[filled] = np.add.reduceat(values, places[filled], axis=0, dtype=np.float64)
    return sums / np.maximum(np.diff(places), 1)[:, None]
