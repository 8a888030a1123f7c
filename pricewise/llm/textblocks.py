"""Vectorised splitting and hashing of words in blocks of UTF-8 text.

Spark hands text to Python as Arrow batches.  A batch is cut into blocks of a few megabytes, so
that memory follows the block (or the longest single text), and each block is handled by NumPy as
one byte array.  Separators are ASCII, so splitting bytes equals splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Separators of words made of letters and digits: all ASCII but 0-9, a-z (text is lower-cased first).
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A))

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(1, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that order and remainders are as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Block:
    """Rows of a batch with their texts as one byte array; text i is data[offsets[i]:offsets[i+1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def lowered(self) -> Block:
        return Block(self.rows, _LOWER[self.data], self.offsets)

    def prefix_hashes(self) -> np.ndarray:
        """P with P[i] the hash sum of the first i bytes; see span_hashes."""
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * powers(len(self.data))[0], out=out[1:])
        return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal spans have equal hashes wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts] + (ends - starts).astype(np.uint64))


def blocks(batches: Iterable[pa.RecordBatch], text: str, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of about ``size`` bytes of text; a null text counts as empty."""
    for batch in batches:
        column = pc.fill_null(batch.column(text).cast(pa.large_binary()), b"")
        if not len(column):
            continue
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(column):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            end = min(end, len(column))
            yield Block(batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
            at = end


@dataclass
class Words:
    """Words of a block: byte spans, hashes, and for each text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def texts(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(block: Block, separators: bytes = WHITESPACE) -> Words:
    """Maximal runs of bytes that are no separators, within each text."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[block.data]
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    edges = block.offsets
    before[edges] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after[edges] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(starts, ends, span_hashes(block.prefix_hashes(), starts, ends), np.searchsorted(starts, edges))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n consecutive word hashes; the last n - 1 words start none."""
    count = max(0, len(hashes) - n + 1)
    total = np.full(count, n, np.uint64)
    for place in range(n):
        total += hashes[place : place + count] * _PLACES[place]
    return mix(total)


def inner_grams(w: Words, n: int) -> np.ndarray:
    """Which runs of n words, by first word, lie within one text."""
    count = max(0, len(w.hashes) - n + 1)
    last = np.repeat(w.first[1:], np.diff(w.first))[:count]
    return np.arange(count) + n <= last


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed longs."""
    return x.view(np.int64)


def complete_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key``; at most one group is held over."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1]
        cut = pc.index(keys, last).as_py()
        if held and (cut or held[-1].column(key)[-1] != keys[0]):
            whole = pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            yield whole
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
