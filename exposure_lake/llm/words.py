"""Hashes of words and word n-grams for whole batches of texts at once.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return, in the text's UTF-8 form. Every function works on numpy
arrays that cover many texts, so no Python runs for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 18
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number and of its inverse modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, CHUNK_BYTES + 64)
        both = []
        for x in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, x, np.uint64)
            p[0] = 1
            both.append(np.cumprod(p))
        _powers[base] = (both[0], both[1])
    return _powers[base]


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _WORD_BASE) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair of bounds; equal runs hash alike."""
    up, down = _powers_of(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts, and the offsets at which each text's words begin."""
    buf = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    blank = (buf == 32) | ((buf >= 9) & (buf <= 13))
    edge = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edge[0::2], edge[1::2]
    hashes = rolling(_BYTE_CODES[buf], starts, ends, _BYTE_BASE)
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, bounds)


def chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Split texts into runs of about a quarter of a megabyte; a longer text stands alone."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > CHUNK_BYTES:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(t) + 1
    if first < len(texts):
        yield first, texts[first:]


def utf8(column) -> list[bytes]:
    """The UTF-8 bytes of an Arrow string column; null becomes empty."""
    return [b"" if t is None else t for t in column.cast("binary").to_pylist()]


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``width`` words.

    A text with fewer words has its whole sequence as its only member; a text
    without words has none. ASCII letters compare without case.
    """
    for _, some in chunks([t.lower() for t in texts]):
        words, offsets = hash_words(some)
        counts = np.diff(offsets)
        n_windows = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
        begin = np.cumsum(n_windows) - n_windows
        starts = np.arange(n_windows.sum()) - np.repeat(begin - offsets[:-1], n_windows)
        lengths = np.repeat(np.minimum(counts, width), n_windows)
        grams = rolling(words, starts, starts + lengths) + lengths.astype(np.uint64)
        for b, n in zip(begin, n_windows):
            yield np.unique(grams[b:b + n])
