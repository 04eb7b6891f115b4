"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted, distinct hashes of all runs of ``width`` words.

    Words are what stands between ASCII white space, A-Z lower-cased.  A text
    with fewer words is one run; without words the set is empty.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return hashes
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for at in range(width):
        runs = _mix(runs * _FACTOR + hashes[at : at + len(runs)])
    return np.unique(runs)
