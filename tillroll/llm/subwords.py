"""Token ids of whole texts, exactly as the `tokenizers` library gives them, at corpus speed.

For BPE tokenizers with word ends that lower-case, drop white space and split by character class.
A batch of texts is split into pre-tokens on its UTF-8 bytes, and each different one is encoded once:

* a pre-token proven to encode alone as one vocabulary entry is looked up,
* other pre-tokens of ASCII and accented Latin-1 letters are merged here, thousands of words at a
  time, by the merge list of the tokenizer's file,
* white-space separated chunks with anything else in them (other scripts, apostrophes, special
  tokens, very long words) go whole to the library itself.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillroll.llm.words import mix, power_tables, text_bytes

LONGEST = 48  # bytes of a pre-token merged here
KNOWN = 1_000_000  # pre-tokens remembered from one batch to the next
_BLOCK = 16384  # words merged at a time
_SLOTS = 1 << 20
_NONE = np.iinfo(np.int32).max
_U = np.uint64
_SPACE, _LETTER, _DIGIT, _OTHER, _ODD = range(5)


def _byte_classes() -> np.ndarray:
    kind = np.full(256, _ODD, np.uint8)
    kind[33:127] = _OTHER
    kind[[0x20, *range(0x09, 0x0E)]] = _SPACE
    kind[48:58] = _DIGIT
    kind[[*range(65, 91), *range(97, 123)]] = _LETTER
    kind[ord("'")] = _ODD  # may begin a contraction
    return kind


_CLASS = _byte_classes()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUE = mix(np.arange(256) + 0xC0FFEE)

def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable Latin-1, else the next one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class _Merges:
    """Merge ranks and results by pair of ids: two hash tables, the second for what collides in the first."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.width = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs], np.int64)
        values = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        ranks = np.arange(len(pairs), dtype=np.int32)
        self.result = np.append(values, -1)
        self.tables = []
        while len(keys):
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.tables) * 0x51ED27)
            slot = self._slot(keys, factor)
            _, first = np.unique(slot, return_index=True)
            held, rank = np.full(_SLOTS, -1, np.int64), np.full(_SLOTS, _NONE, np.int32)
            held[slot[first]], rank[slot[first]] = keys[first], ranks[first]
            self.tables.append((factor, held, rank))
            keys, ranks = np.delete(keys, first), np.delete(ranks, first)

    @staticmethod
    def _slot(keys: np.ndarray, factor: np.uint64) -> np.ndarray:
        return (keys.astype(np.uint64) * factor >> np.uint64(44)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, _NONE where it doesn't merge; -1 pads words."""
        keys = left.astype(np.int64) * self.width + right
        keys[(left < 0) | (right < 0)] = -2
        out = np.full(keys.shape, _NONE, np.int32)
        for factor, held, rank in self.tables:
            slot = self._slot(keys, factor)
            np.copyto(out, rank[slot], where=held[slot] == keys)
        return out


def _pretokens(raw: np.ndarray, offsets: np.ndarray, specials: list[bytes]) -> tuple[np.ndarray, ...]:
    """Lower-cased bytes, and start, end and oddness of every pre-token or odd chunk in order."""
    kind, low = _CLASS[raw], _LOWER[raw]
    accent = np.flatnonzero(raw[:-1] == 0xC3)  # U+00C0 to U+00FF
    sign = np.isin(raw[accent + 1], (0x97, 0xB7))
    kind[accent] = kind[accent + 1] = np.where(sign, _OTHER, _LETTER)
    upper = accent[(raw[accent + 1] < 0x9F) & ~sign]
    low[upper + 1] += 32
    begins = np.zeros(len(raw) + 1, bool)
    begins[offsets] = True
    begins = begins[:-1]
    solid = kind != _SPACE
    chunk = np.flatnonzero(solid & (begins | ~np.r_[False, solid[:-1]]))
    odd = kind == _ODD
    if len(raw) > 1:
        for special in specials:
            odd[:-1] |= (raw[:-1] == special[0]) & (raw[1:] == special[1])
    for c in np.unique(np.searchsorted(chunk, np.flatnonzero(odd), "right") - 1).tolist():
        stop = chunk[c + 1] if c + 1 < len(chunk) else len(raw)
        kind[chunk[c] : stop][solid[chunk[c] : stop]] = _ODD
        low[chunk[c] : stop] = raw[chunk[c] : stop]
    edge = begins | (kind == _DIGIT) | (kind != np.r_[np.uint8(_SPACE), kind[:-1]])
    starts = np.flatnonzero(solid & edge)
    ends = np.flatnonzero(solid & np.r_[edge[1:], True]) + 1
    return low, starts, ends, kind[starts] == _ODD


class TextEncoder:
    """Encodes batches of texts with one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.special = [t["content"].encode() for t in spec["added_tokens"]]
        self.end = spec["model"]["end_of_word_suffix"]
        vocabulary = spec["model"]["vocab"]
        self.merges = _Merges(vocabulary, spec["model"]["merges"])
        letters = _byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int32)
        self.final = np.array([vocabulary[c + self.end] for c in letters], np.int32)
        self.whole = self._whole_tokens(vocabulary, letters)
        self._forget()

    def _forget(self) -> None:
        """Known pre-tokens: sorted hashes, and where their ids lie in the pool of ids."""
        self.known, self.pool = self.whole
        self.place, self.count = np.arange(len(self.known)), np.ones(len(self.known), np.int64)

    def _whole_tokens(self, vocabulary: dict[str, int], letters: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and ids of the vocabulary strings that the library, given them alone, encodes as that entry."""
        byte = {c: b for b, c in enumerate(letters)}
        texts, ids = [], []
        for entry, i in vocabulary.items():
            if entry.endswith(self.end) and all(c in byte for c in entry[: -len(self.end)]):
                raw = bytes(byte[c] for c in entry[: -len(self.end)])
                if raw and len(raw.split()) == 1 and raw.decode("utf-8", "ignore").encode() == raw:
                    texts.append(raw.decode())
                    ids.append(i)
        alone = []
        for first in range(0, len(texts), 1000):  # the library's results are large
            some = texts[first : first + 1000]
            found = self.library.encode_batch_fast(some, add_special_tokens=False)
            alone += [(t, i) for t, i, e in zip(some, ids[first:], found) if e.ids == [i]]
        raw, offsets = text_bytes(pa.array([t for t, _ in alone], pa.large_string()))
        hashes = self._hashes(raw, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        return hashes[order], np.array([i for _, i in alone], np.int32)[order]

    @staticmethod
    def _hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        up, down = power_tables(len(raw))
        total = np.zeros(len(raw) + 1, _U)
        np.cumsum(_VALUE[raw] * up[: len(raw)], out=total[1:])
        return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(_U))

    def _merge(self, low: np.ndarray, starts: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Ids (padded by -1) of words: the first pair of lowest rank merges, until none is left."""
        place = np.arange(int(size.max()))
        inside = place < size[:, None]
        raw = low[np.minimum(starts[:, None] + place, len(low) - 1)]
        ids = np.where(inside, self.inner[raw], -1)
        last = np.arange(len(size)), size - 1
        ids[last] = self.final[raw[last]]
        active, work = np.arange(len(size)), np.append(ids, np.full((len(ids), 1), -1, np.int32), axis=1)
        rank = self.merges.rank(work[:, :-1], work[:, 1:])  # of each id with the next; never the last column
        while len(work):
            at = rank.argmin(axis=1)
            best = rank[np.arange(len(work)), at]
            go = best < _NONE
            if not go.all():
                ids[active[~go]] = -1
                ids[active[~go], : work.shape[1] - 1] = work[~go, :-1]
                active, work, rank, at, best = active[go], work[go], rank[go], at[go], best[go]
            row = np.arange(len(work))
            work[row, at] = self.merges.result[best]
            later = np.arange(1, work.shape[1] - 1) > at[:, None]
            work = np.append(work[:, :1], np.where(later, work[:, 2:], work[:, 1:-1]), axis=1)
            rank = np.where(np.arange(rank.shape[1] - 1) >= at[:, None], rank[:, 1:], rank[:, :-1])
            inner = at < rank.shape[1]
            rank[row[inner], at[inner]] = self.merges.rank(work[row[inner], at[inner]], work[row[inner], at[inner] + 1])
            before = np.maximum(at - 1, 0)
            rank[row[at > 0], before[at > 0]] = self.merges.rank(work[row, before], work[row, at])[at > 0]
            if not rank.shape[1]:
                break
        ids[active] = -1
        ids[active, : min(work.shape[1], ids.shape[1])] = work[:, : ids.shape[1]]
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the bounds of each text's ids; `texts` is a slice from `pieces`."""
        raw, offsets = text_bytes(texts)
        low, starts, ends, odd = _pretokens(raw, offsets, self.special)
        hashes = self._hashes(low, starts, ends)
        hashes[odd] = mix(hashes[odd] + _U(1))
        different, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        size, odd, starts_of = (ends - starts)[first], odd[first], starts[first]

        at = np.minimum(np.searchsorted(self.known, different), len(self.known) - 1)
        known = self.known[at] == different
        count, place, pool, used = self.count[at], self.place[at], [self.pool], len(self.pool)

        rest = np.flatnonzero(~known & ~odd & (size <= LONGEST))
        rest = rest[np.argsort(size[rest], kind="stable")]
        for block in np.split(rest, range(_BLOCK, len(rest), _BLOCK)) if len(rest) else []:
            ids = self._merge(low, starts_of[block], size[block])
            held = ids >= 0
            count[block] = held.sum(axis=1)
            place[block] = used + np.cumsum(count[block]) - count[block]
            pool.append(ids[held])
            used += len(pool[-1])

        rest = np.flatnonzero(~known & (odd | (size > LONGEST)))
        strings = [low[starts_of[i] : starts_of[i] + size[i]].tobytes().decode() for i in rest.tolist()]
        for i, found in zip(rest.tolist(), self.library.encode_batch_fast(strings, add_special_tokens=False)):
            count[i], place[i] = len(found.ids), used
            pool.append(np.array(found.ids, np.int32))
            used += len(found.ids)

        self.pool = np.concatenate(pool)
        n = count[which]
        before = np.concatenate(([0], np.cumsum(n)))
        ids = self.pool[np.repeat(place[which] - before[:-1], n) + np.arange(before[-1])]
        new = np.flatnonzero(~known)
        where = np.searchsorted(self.known, different[new])
        self.known, self.place, self.count = (
            np.insert(old, where, own[new])
            for old, own in ((self.known, different), (self.place, place), (self.count, count))
        )
        if len(self.known) > KNOWN:
            self._forget()
        return ids.astype("<u4"), before[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    return TextEncoder(path)
