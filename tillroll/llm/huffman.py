"""Canonical, length-limited Huffman codes for token ids, packed and unpacked by numpy."""

from __future__ import annotations

import numpy as np

LONGEST = 20  # bits of a code
STRIDE = 256  # ids between two checkpoints
_U = np.uint64


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code lengths of at most `longest` bits for positive counts (package-merge)."""
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} ids don't fit codes of {longest} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    is_leaf, weights = [], leaves
    for _ in range(longest):
        merged = np.argsort(weights, kind="stable")
        is_leaf.append(merged < n)
        row = weights[merged]
        packages = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate((leaves, packages))
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for row in reversed(is_leaf):
        chosen = int(row[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """The canonical code of `ids` (ascending) with the given lengths."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.bits = np.asarray(ids)[order].astype("<u4"), np.asarray(lengths)[order].astype(np.int64)
        room = np.int64(1) << (LONGEST - self.bits)  # table slots of each code
        first = np.cumsum(room) - room
        width = int(self.ids.max(initial=0)) + 1
        self.value, self.size = np.zeros(width, _U), np.zeros(width, np.int64)
        self.value[self.ids] = (first >> (LONGEST - self.bits)).astype(_U)
        self.size[self.ids] = self.bits
        self.table_id, self.table_bits = np.repeat(self.ids, room), np.repeat(self.bits, room)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream of `ids`, and the bit offset of every STRIDE-th one."""
        value, size = self.value[ids], self.size[ids]
        end = np.cumsum(size)
        start = end - size
        words = np.zeros((int(end[-1]) + 63 >> 6) + 1 if len(ids) else 1, _U)
        word, over = start >> 6, (start & 63) + size - 64  # over > 0: bits that go into the next word
        head = np.where(over > 0, value >> np.maximum(over, 0).astype(_U), value << np.maximum(-over, 0).astype(_U))
        if len(ids):
            firsts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            words[word[firsts]] = np.bitwise_or.reduceat(head, firsts)
            split = over > 0
            words[word[split] + 1] |= value[split] << (64 - over[split]).astype(_U)
        return words.astype(">u8").tobytes(), start[::STRIDE]

    def unpack(self, stream: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """The `n` ids of a stream: all stretches between checkpoints advance together, by table."""
        raw = np.frombuffer(stream + bytes(4), np.uint8).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        at, out = np.array(offsets, np.int64), np.zeros((len(offsets), STRIDE), "<u4")
        last = len(window) - 1
        for k in range(STRIDE):
            bits = (window[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - LONGEST)
            bits = np.minimum(bits, len(self.table_id) - 1)
            out[:, k] = self.table_id[bits]
            at += self.table_bits[bits]
        return out.ravel()[:n]
