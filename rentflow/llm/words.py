"""Words of Arrow text columns as numpy arrays: splitting, hashing and word windows without a loop per word.

A chunk of documents is one byte buffer with a space between documents.  Words are runs of bytes, given
by start and end offsets.  Every hash is a 64-bit polynomial over prefix sums, finished by a bit mixer,
so the hash of any run of bytes, or of any window of words, costs two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Longer words are hashed byte by byte: unlike short ones, some of them share their polynomial.
LONG_WORD = 256

# Text per numpy chunk, small enough for its arrays to stay in a processor's cache.
CHUNK_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the information of every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


# A random-looking number for each byte.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        known = np.cumprod(known)
        if n <= 4 * CHUNK_BYTES:
            _powers[base] = known
    return known[:n]


def hash_runs(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``codes[start:end]`` for each run, independent of where the run lies."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(codes) + 1)[starts] + (ends - starts).astype(np.uint64))


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with at most ``limit`` bytes of text each, or a single row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total, first = np.cumsum(sizes), 0
    while first < len(sizes):
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last


def texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """UTF-8 bytes of a text column; null is an empty text."""
    return pc.fill_null(batch.column(column).cast(pa.binary()), b"").to_pylist()


class Words:
    """The words of some texts, in order: ``starts`` and ``ends`` in ``data``, and per text its ``first`` word.

    ``first`` has one more entry than there are texts: text ``i`` has words ``first[i]`` to ``first[i + 1] - 1``.
    """

    def __init__(self, docs: list[bytes], outside: np.ndarray = WHITE_SPACE, cuts=None):
        self.data = np.frombuffer(b" ".join([*docs, b""]), dtype=np.uint8)
        inside = ~outside[self.data]
        edges = np.empty(len(inside) + 1, dtype=bool)
        edges[0], edges[-1] = inside[:1].any(), inside[-1:].any()
        np.not_equal(inside[1:], inside[:-1], out=edges[1:-1])
        at = np.flatnonzero(edges)
        self.starts, self.ends = at[::2], at[1::2]
        if cuts is not None:
            more = cuts(self.data)
            self.starts = np.sort(np.concatenate([self.starts, more]))
            self.ends = np.sort(np.concatenate([self.ends, more]))
        begins = np.cumsum([0, *(len(d) + 1 for d in docs)])
        self.first = np.searchsorted(self.starts, begins)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word."""
        hashes = hash_runs(BYTE_CODES[self.data], self.starts, self.ends)
        for i in np.flatnonzero(self.ends - self.starts > LONG_WORD):
            hashes[i] = xxhash.xxh64_intdigest(self.data[self.starts[i] : self.ends[i]])
        return hashes

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())
