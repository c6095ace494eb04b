"""Words and word runs of many texts as 64-bit hashes, worked out on their UTF-8 bytes.

A word is a run of bytes other than ASCII white space; A-Z count as a-z. Whole batches are
handled by numpy, in pieces of a few MB, so memory follows the piece and the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the SplitMix64 finisher)."""
    x = np.asarray(x, _U)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    lower = np.arange(256)
    lower[65:91] += 32
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    return mix(lower.astype(_U) + _U(0x1234567)), space


_VALUE, _SPACE = _byte_tables()
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for at least n places."""
    size = max(PIECE_BYTES, n) + 1
    if not _powers or next(iter(_powers)) < size:
        up, down = np.full(size, _BASE, _U), np.full(size, pow(_BASE, -1, 1 << 64), _U)
        up[0] = down[0] = 1
        _powers.clear()
        _powers[size] = np.cumprod(up, dtype=_U), np.cumprod(down, dtype=_U)
    return next(iter(_powers.values()))


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about `size` bytes (one text at least), each with its first row."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    ends = np.cumsum(np.asarray(pc.binary_length(texts)))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield first, texts[first:last]
        first = last
    pa.default_memory_pool().release_unused()  # a worker lives on, and shares its executor's memory with others


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the bounds of each; `texts` is a slice from `pieces`."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def word_hashes(texts: pa.Array, prefix: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds of each text's words among them.

    `prefix` > 0 hashes only the first so many bytes of each word. `texts` is a slice from `pieces`.
    """
    raw, offsets = text_bytes(texts)
    solid = ~_SPACE[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    gap = np.concatenate(([False], solid))
    starts = np.flatnonzero(solid & (~gap[:-1] | cut[:-1]))
    ends = np.flatnonzero(solid & (~np.concatenate((solid[1:], [False])) | cut[1:])) + 1
    bounds = np.searchsorted(starts, offsets)
    if prefix:
        ends = np.minimum(ends, starts + prefix)
    up, down = power_tables(len(raw))
    total = np.zeros(len(raw) + 1, _U)
    np.cumsum(_VALUE[raw] * up[: len(raw)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(_U)), bounds


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, words: int) -> list[np.ndarray]:
    """Each text's sorted distinct runs of `words` words; a shorter text is one run, an empty one none."""
    factors = mix(np.arange(1, words + 1, dtype=_U)) | _U(1)
    runs = np.zeros(max(0, len(hashes) - words + 1), _U)
    for j in range(words):
        runs += hashes[j : j + len(runs)] * factors[j]
    runs = mix(runs)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            own = np.sort(runs[a : b - words + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        elif b > a:
            sets.append(mix(np.array([(hashes[a:b] * factors[: b - a]).sum(dtype=_U) + _U(b - a)], _U)))
        else:
            sets.append(np.zeros(0, _U))
    return sets
