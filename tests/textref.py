"""Independent, plain-Python statements of the text features for testing.

MurmurHash3 x86 32-bit is written out from its public definition; the
tokeniser follows Java's ``String.split`` on single white-space characters.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

_M = 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & _M


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Signed 32-bit MurmurHash3 (x86) of ``data``."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & _M
    n = len(data)
    body = n - n % 4
    for i in range(0, body, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = _rotl((k * c1) & _M, 15)
        h ^= (k * c2) & _M
        h = (_rotl(h, 13) * 5 + 0xE6546B64) & _M
    k = 0
    for j, b in enumerate(data[body:]):
        k |= b << (8 * j)
    if n % 4:
        h ^= (_rotl((k * c1) & _M, 15) * c2) & _M
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & _M
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & _M
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket(token: str, num_features: int = 100) -> int:
    return murmur3_32(token.encode("utf-8")) % num_features


def tokens(item: str) -> list[str]:
    text = item.lower()
    if text == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def term_frequency(item: str, num_features: int = 100) -> list[float]:
    tf = [0.0] * num_features
    for t in tokens(item):
        tf[bucket(t, num_features)] += 1.0
    return tf


def tfidf(lines: list[str | None], num_features: int = 100) -> dict[str, np.ndarray]:
    counts = Counter(x for x in lines if x is not None)
    docs = sum(counts.values())
    tfs = {item: np.array(term_frequency(item, num_features)) for item in counts}
    df = np.zeros(num_features)
    for item, n in counts.items():
        df += n * (tfs[item] > 0)
    idf = np.array([math.log((docs + 1.0) / (d + 1.0)) for d in df])
    return {item: tf * idf for item, tf in tfs.items()}


def ranked(scores: dict[str, float], k: int, decimals: int = 9) -> list[tuple[str, float]]:
    order = sorted(scores.items(), key=lambda kv: (-round(kv[1], decimals), kv[0]))
    return order[:k]


def top_k(vectors: dict[str, np.ndarray], k: int = 2) -> dict[str, list[tuple[str, float]]]:
    out = {}
    for a, va in vectors.items():
        scores = {b: float(va @ vb) for b, vb in vectors.items() if b != a}
        out[a] = ranked(scores, k)
    return out
