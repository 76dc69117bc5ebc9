"""Words of Arrow string columns as numpy arrays, without a Python object per word.

A word is a run of bytes other than space and the control characters 9 to 13.
Words and word windows are named by 64-bit hashes. Text is worked off in
chunks, so scratch memory does not grow with the length of a document.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_CHUNK = 1 << 18
_WORD_BASE = 0x9E3779B97F4A7C55
_WINDOW_BASE = 0xD6E8FEB86659FD95


class Words(NamedTuple):
    """``first[i]:first[i + 1]`` are the words of row i; ``starts`` and ``ends``
    are byte positions in ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            base = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(at, to - at)
            at = to
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system: worker processes live on between tasks,
    and several of them wait beside the one that works."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the row offsets into them; a null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64, for i below n."""
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(n, b, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of values[start:end] for each span, from one running sum."""
    n = 1 << max(18, int(len(values)).bit_length())
    up, down = _powers(base, n)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return (total[ends] - total[starts]) * down[starts]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every row, hashed; ``lower`` folds A-Z to a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    starts, ends, hashes, at = [], [], [], 0
    while at < len(data):
        size = _CHUNK
        while True:  # end the chunk at a space or row boundary
            to = min(len(data), at + size)
            if to == len(data):
                break
            row = int(offsets[np.searchsorted(offsets, to, "right") - 1])
            gaps = np.flatnonzero(SPACES[data[max(at, to - 4096) : to]])
            cut = max(row, max(at, to - 4096) + int(gaps[-1]) + 1 if len(gaps) else 0)
            if cut > at:
                to = cut
                break
            size *= 2
        piece = data[at:to]
        inside = ~SPACES[piece]
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        lo, hi = np.searchsorted(offsets, [at, to], "right")
        rows = np.unique(offsets[lo:hi]) - at
        rows = rows[(rows > 0) & (rows < len(piece))]
        begin[rows] = inside[rows]
        end[rows - 1] = inside[rows - 1]
        s, e = np.flatnonzero(begin), np.flatnonzero(end) + 1
        h = _span_hashes(piece.astype(np.uint64) + np.uint64(1), s, e, _WORD_BASE)
        hashes.append(mix(h + (e - s).astype(np.uint64)))
        starts.append(s + at)
        ends.append(e + at)
        at = to
    flat = [np.concatenate(x) if x else np.zeros(0, t) for x, t in ((starts, np.int64), (ends, np.int64), (hashes, np.uint64))]
    return Words(data, offsets, *flat, np.searchsorted(flat[0], offsets))


def window_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of each window of ``width`` words that lies in one row."""
    where, out = [], []
    row_end = np.repeat(first[1:], np.diff(first))
    for at in range(0, max(0, len(hashes) - width + 1), _CHUNK):
        part = hashes[at : at + _CHUNK + width - 1]
        s = np.arange(len(part) - width + 1)
        s = s[s + at + width <= row_end[at : at + len(s)]]
        out.append(mix(_span_hashes(part, s, s + width, _WINDOW_BASE)))
        where.append(s + at)
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(where), np.concatenate(out)


def row_of(first: np.ndarray) -> np.ndarray:
    """Row number of each word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of values[offsets[i]:offsets[i + 1]] for each row i."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted unsigned integers as compressed gaps, split into bytes of equal weight."""
    gaps = np.diff(values, prepend=values.dtype.type(0))
    return pack(gaps)


def unpack_sorted(packed: bytes, n: int, kind: type) -> np.ndarray:
    return np.cumsum(unpack(packed, n, kind), dtype=kind)


def pack(values: np.ndarray) -> bytes:
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, n: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(packed, width * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(width, -1).T).view(kind).ravel()
