"""Words of many texts at once: Arrow string columns to numpy arrays of word bounds and 64-bit word hashes.

Every function works on one chunk of an Arrow batch, so the memory a task needs follows ``CHUNK_BYTES``
(or the longest single text), not the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20

#: Space and the control characters tab to carriage return part words.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True

_U = np.uint64
_ODD = 0x9E3779B97F4A7C15
_LOW_BYTES = np.array([(1 << (8 * i)) - 1 for i in range(9)], np.uint64)
_LONG_WORD = 256


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding about ``size`` bytes of text each; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


@dataclass
class Words:
    """Words of a chunk in text order: byte bounds in ``data``, and the text (row) each belongs to."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    first: np.ndarray  # index of each row's first word, with the number of words at the end
    bounds: np.ndarray  # where each row's bytes begin, with the number of bytes at the end

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, seed: int) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))
        at, left = self.starts, self.ends - self.starts
        h = mix((left.astype(np.uint64) + _U(1)) * _U(0x9E3779B97F4A7C15) + _U(seed))
        h = mix(h ^ (eight[at] & _LOW_BYTES[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        for i in more[left[more] > _LONG_WORD]:
            h[i] = xxhash.xxh64_intdigest(self.data[self.starts[i] : self.ends[i]].tobytes(), seed)
        more = more[left[more] <= _LONG_WORD]
        done = 8
        while len(more):
            rest = left[more] - done
            h[more] = mix(h[more] ^ (eight[at[more] + done] & _LOW_BYTES[np.minimum(rest, 8)]))
            more, done = more[rest > 8], done + 8
        return h


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)


def words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, fold: np.ndarray | None = None) -> Words:
    """Split every text at ``separators`` (a mask over byte values); ``fold`` maps bytes first, e.g. to lower case.

    A null text has no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if fold is not None:
        data = fold[data]
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True  # a text's end parts words too
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    first = np.searchsorted(starts, bounds)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, starts, ends, row, first, bounds)


def ngram_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive word hashes, by doubling; the last ``n - 1`` runs don't exist."""
    size, out = 1, h
    while size < n:
        step = min(size, n - size)
        length = max(len(out) - step, 0)
        out = mix(out[:length] * _U(0x9E3779B97F4A7C15) + (out[step:] ^ _U(step)))
        size += step
    return out


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2^64, and their inverses."""
    up, down = np.full(n, _ODD, np.uint64), np.full(n, pow(_ODD, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


def sequence_hashes(h: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of word hashes ``h[start:end]``, equal for equal runs anywhere."""
    up, down = _powers(len(h) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * up[:-1])])
    return mix((sums[ends] - sums[starts]) * down[starts])


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as the signed numbers that a Spark ``long`` holds."""
    return np.ascontiguousarray(h, np.uint64).view(np.int64)
