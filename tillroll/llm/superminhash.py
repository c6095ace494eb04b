"""SuperMinHash signatures: one correlated permutation of ranks for each element.

Element e gives signature place p(e, j) the value j + u(e, j), for ranks j = 0, 1, ...; each
place keeps its smallest value. The places of one element are all different, which lowers the
variance of the similarity estimate against independent hashes. Ranks stop as soon as every place
holds a smaller value than the next rank could give; most texts need one or two ranks.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.words import mix

_U = np.uint64
_RANK_BITS = _U(48)


def signatures(sets: list[np.ndarray], places: int) -> np.ndarray:
    """Signature rows (len(sets), places) of non-empty hash sets; `places` must be a prime.

    An element's permutation walks the places from a hashed start by a hashed step, which visits
    every place once because their number is prime.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets) if sets else np.zeros(0, _U)
    best = np.full(len(sets) * places, np.iinfo(_U).max, _U)
    step = (mix(element + _U(1)) % _U(places - 1) + _U(1)).astype(np.int64)
    place = (mix(element + _U(2)) % _U(places)).astype(np.int64)
    for rank in range(places):
        value = (mix(element + _U(3 + rank)) >> _U(16)) | (_U(rank) << _RANK_BITS)
        np.minimum.at(best, owner * places + place, value)
        open_sets = best.reshape(-1, places).max(axis=1) >= _U(rank + 1) << _RANK_BITS
        if not open_sets.any():
            break
        keep = open_sets[owner]
        owner, element, step, place = owner[keep], element[keep], step[keep], place[keep]
        place = (place + step) % places
    return best.reshape(-1, places)


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key (len(signature), bands) for each band of `rows` places."""
    factors = mix(np.arange(1, rows + 1, dtype=_U)) | _U(1)
    grouped = signature[:, : bands * rows].reshape(-1, bands, rows)
    return mix((grouped * factors).sum(axis=2, dtype=_U) + np.arange(bands, dtype=_U))
