"""64-bit hashes of all words of a text at once, made from running sums of its bytes."""

from __future__ import annotations

import numpy as np

CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
STEP = 0x9E3779B97F4A7C15
INVERSE = pow(STEP, -1, 1 << 64)
#: Byte tables: which bytes part words. ASCII white space only, or all ASCII but letters and digits.
SPACED = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
SEPARATED = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64; the longest table so far is kept."""
    if base not in _powers or len(_powers[base]) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_hashes(text: str | None, parting: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words, with where their bytes start and end. A-Z count as a-z."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    gap = np.ones(len(raw) + 2, bool)
    gap[1:-1] = parting[raw]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(CODES[raw] * powers(STEP, len(raw)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(raw) + 1)[starts]), starts, ends


def word_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` words, in order; none if there are fewer words."""
    if len(words) < n:
        return words[:0]
    rolled = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        rolled = rolled * np.uint64(STEP) + words[i:len(words) - n + 1 + i]
    return mixed(rolled)
