"""Hashed word shingles of whole texts, computed on the UTF-8 bytes of Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 18  # bytes of text hashed at once


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all others (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTES = np.arange(256)
SPACE = np.isin(BYTES, [32, *range(9, 14)])
LETTER = mix(np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint64) + np.uint64(1))
BASE = 0x9E3779B97F4A7C15
POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """The powers of BASE and of its inverse modulo 2^64, at least n."""
    if len(POWERS[0]) < n:
        size = max(n, 2 * PIECE)
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            POWERS[k] = np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]).cumprod()
    return POWERS


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every word of a text, A-Z lower-cased."""
    edges = np.flatnonzero(np.diff(SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data) + PIECE, PIECE)))
    out = [np.zeros(0, np.uint64)]
    for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
        first, piece = starts[lo], data[starts[lo] : ends[hi - 1]]
        up, down = powers(len(piece))
        sums = np.concatenate([np.zeros(1, np.uint64), (LETTER[piece] * up[: len(piece)]).cumsum(dtype=np.uint64)])
        out.append((sums[ends[lo:hi] - first] - sums[starts[lo:hi] - first]) * down[starts[lo:hi] - first])
    return mix(np.concatenate(out))


def shingle_set(data: np.ndarray, words: int) -> np.ndarray:
    """The distinct shingles of a text in ascending order; a text with fewer words is one shingle, without words none."""
    hashes = word_hashes(data)
    if not len(hashes):
        return hashes
    n = min(words, len(hashes))
    weights = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    windows = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        windows += hashes[k : len(hashes) - n + 1 + k] * weights[k]
    windows = np.sort(mix(windows))
    return windows[np.concatenate([[True], windows[1:] != windows[:-1]])]


def byte_views(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text, without copying; null counts as empty."""
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    ends = np.frombuffer(offsets, np.int64 if pa.types.is_large_string(texts.type) else np.int32)[texts.offset : texts.offset + len(texts) + 1].tolist()
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    for lo, hi in zip(ends[:-1], ends[1:], strict=True):
        yield data[lo:hi]
