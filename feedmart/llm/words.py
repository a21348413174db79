"""Words of whole texts, found and hashed for a block of documents at once.

A block is one Arrow string column. Its bytes are lower-cased (A-Z only), split where bytes of a
separator class stand, and every word gets a 64-bit hash, all with numpy passes over the bytes.
Two different words share a hash with a probability of about 2**-60.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space and the control characters tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes that separate words when only ASCII letters, digits and non-ASCII characters count.
NOT_ALPHANUMERIC = np.isin(np.arange(256), [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_RUN = 1 << 16
_UP, _DOWN = _powers(_BASE, _RUN), _powers(_BASE_INVERSE, _RUN + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Words:
    """The words of a block: byte ranges in ``data``, hashes, and each document's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one more entry than documents: document i has words first[i]:first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The index of each word's document."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def text(self, which: np.ndarray) -> pa.Array:
        """The words at the given places as an Arrow string array."""
        sizes = (self.ends - self.starts)[which]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[which] - (ends - sizes), sizes) + np.arange(sizes.sum())
        offsets = np.concatenate([[0], ends]).astype(np.int64)
        held = pa.LargeStringArray.from_buffers(
            len(which), pa.py_buffer(offsets), pa.py_buffer(self.data[at]))
        return held.cast(pa.string())


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split every text of a string column into lower-cased words and hash them."""
    raw, offsets = column_bytes(column)
    data = _LOWER[raw]
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(separators[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    # A word also starts with its text and ends with it, whatever the neighbouring text holds.
    filled = np.flatnonzero(np.diff(offsets) > 0)
    heads, tails = offsets[filled], offsets[filled + 1] - 1
    begins[heads] = inside[1:-1][heads]
    finishes[tails] = inside[1:-1][tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    first = np.searchsorted(starts, offsets)
    return Words(data, starts, ends, hash_ranges(data, starts, ends), first)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each byte range, from running sums over runs of bytes."""
    out = np.zeros(len(starts), dtype=np.uint64)
    low = 0
    while low < len(starts):
        base = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, base + _RUN, side="right")))
        if ends[low] - base > _RUN:  # one word longer than a run: fold it piece by piece
            out[low] = _hash_long(data[base:ends[low]])
            low += 1
            continue
        codes = _BYTE_CODES[data[base:ends[high - 1]]]
        codes *= _UP[:len(codes)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
        s, e = starts[low:high] - base, ends[low:high] - base
        out[low:high] = (sums[e] - sums[s]) * _DOWN[s]
        low = high
    return mix(out)


def _hash_long(word: np.ndarray) -> np.uint64:
    total = 0
    for at in range(0, len(word), _RUN):
        codes = _BYTE_CODES[word[at:at + _RUN]]
        part = int((codes * _UP[:len(codes)]).sum(dtype=np.uint64))
        total = (total + part * pow(_BASE, at, 2**64)) % 2**64
    return np.uint64(total)


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, document by document, and each document's first.

    A document of fewer words, but not none, has one run of all its words; repeats are kept.
    """
    counts = words.counts
    h = words.hashes
    n_runs = np.where(counts >= width, counts - width + 1, (counts > 0).astype(counts.dtype))
    first = np.concatenate([[0], np.cumsum(n_runs)])
    long = counts >= width
    out = np.zeros(first[-1], dtype=np.uint64)
    lengths = np.where(long, n_runs, 0)
    at = np.repeat(words.first[:-1] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) \
        + np.arange(lengths.sum())
    runs = np.full(len(at), width, dtype=np.uint64)
    for k in range(width):
        runs *= np.uint64(_BASE)
        runs += h[at + k]
        runs ^= runs >> np.uint64(29)
    out[np.repeat(long, n_runs)] = mix(runs)
    for i in np.flatnonzero((counts > 0) & ~long):
        total = int(counts[i])
        for x in h[words.first[i]:words.first[i + 1]].tolist():
            total = (total * _BASE + x) % 2**64
            total ^= total >> 29
        out[first[i]] = mix(np.array([total], dtype=np.uint64))[0]
    return out, first
