"""Cuts texts into runs of windows that are chosen by content alone."""

from __future__ import annotations

import numpy as np

#: Usual length of the piece of text at the heart of a run.
CORE = 24
#: Positions that fit beside a hash in one integer; longer texts are cut in
#: sections that share ``width - 1`` bytes.
_SECTION = 2**18
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(100).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    out = np.full(_SECTION + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any substrings of one section of text."""

    def __init__(self, text: np.ndarray):
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTES[text] * _UP[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * _DOWN[start])


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values)
    grid = np.full(-(-n // width) * width, np.uint64(2**64 - 1))
    grid[:n] = values
    grid = grid.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def window_runs(text: bytes, width: int, core: int = CORE) -> np.ndarray:
    """Runs of windows of ``width`` bytes, as rows (``core``, ``whole``,
    ``start``, ``stop``): the run's windows start at ``start`` to ``stop - 1``.

    In each window, the piece of ``core`` bytes with the least hash is its
    heart; neighbouring windows with the same heart are a run.  The choice
    depends on the window's own bytes only.  So equal windows have equal
    hearts at the same place, and can only lie in runs of equal ``core``, the
    heart's hash.  Runs with equal ``core`` and ``whole``, the hash of all
    bytes that the windows cover, hold the same windows throughout.  With a
    ``core`` of ``width`` bytes each window is a run of its own.
    """
    parts = []
    data = np.frombuffer(text, np.uint8)
    for at in range(0, max(0, len(data) - width + 1), _SECTION - width + 1):
        some = data[at : at + _SECTION]
        if len(some) < width:
            break
        hashes = Hashes(some)
        place = np.arange(len(some) - core + 1)
        keys = hashes.of(place, place + core)
        low = np.uint64(_SECTION - 1)
        heart = (_least_within((keys & ~low) | place.astype(np.uint64), width - core + 1) & low).astype(np.int64)
        start = np.append(0, np.flatnonzero(np.diff(heart)) + 1)
        stop = np.append(start[1:], len(heart))
        whole = _mixed(hashes.of(start, stop + width - 1) + (heart[start] - start).astype(np.uint64))
        parts.append(np.stack([keys[heart[start]].view(np.int64), whole.view(np.int64), start + at, stop + at], axis=1))
    return np.concatenate(parts) if parts else np.zeros((0, 4), np.int64)
