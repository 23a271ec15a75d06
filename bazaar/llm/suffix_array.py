"""Suffix arrays by induced sorting, in whole-array steps, and permuted common prefixes."""

from __future__ import annotations

import numpy as np

from bazaar.llm.hashing import CODES, INVERSE, STEP, mixed, powers


class Runs:
    """Equality of byte runs of one text by 64-bit hashes."""

    def __init__(self, text: np.ndarray):
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(CODES[text] * powers(STEP, len(text)), out=self.sums[1:])
        self.back = powers(INVERSE, len(text) + 1)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


def _types(text: np.ndarray) -> np.ndarray:
    """True for suffixes that are smaller than the next one; the last suffix counts as such."""
    change = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.zeros(len(text), bool)
    smaller[change] = text[change] < text[change + 1]
    following = np.searchsorted(change, np.arange(len(text)))
    inside = following < len(change)
    smaller[inside] = smaller[change[following[inside]]]
    smaller[-1] = True
    return smaller


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the ``leftmost`` smaller ones, given in order.

    The buckets of first bytes are passed once upwards, which places the larger suffixes,
    and once downwards, which places the smaller ones. Within a bucket, suffixes that
    induce others of the same byte do so in waves."""
    counts = np.bincount(text, minlength=256)
    tails = np.cumsum(counts)
    heads = tails - counts
    larger_ends = heads + np.bincount(text[~smaller], minlength=256)
    order = np.full(len(text), -1, np.int64)

    def put(found: np.ndarray, at: np.ndarray, step: int) -> None:
        first = text[found]
        by = np.argsort(first, kind="stable")
        found, first = found[by], first[by]
        begin = np.flatnonzero(np.diff(first, prepend=-1)) if len(first) else first
        sizes = np.diff(begin, append=len(first))
        rank = np.arange(len(first)) - np.repeat(begin, sizes)
        order[at[first] + step * rank] = found
        at[first[begin]] += step * sizes

    used = np.flatnonzero(counts)
    seeds = np.split(leftmost, np.cumsum(np.bincount(text[leftmost], minlength=256))[:-1])
    at = heads.copy()
    for c in used:
        done = heads[c]
        while done < at[c]:
            wave, done = order[done:at[c]], at[c]
            before = wave[wave > 0] - 1
            put(before[~smaller[before]], at, 1)
        before = seeds[c][seeds[c] > 0] - 1
        put(before[~smaller[before]], at, 1)
    at = tails - 1
    for c in used[::-1]:
        done = tails[c] - 1
        while done > at[c]:
            wave, done = order[at[c] + 1:done + 1][::-1], at[c]
            before = wave[wave > 0] - 1
            put(before[smaller[before]], at, -1)
        wave = order[heads[c]:larger_ends[c]][::-1]
        before = wave[wave > 0] - 1
        put(before[smaller[before]], at, -1)
    order[0] = len(text) - 1
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` in order. The text ends with its only 0.

    Leftmost smaller suffixes are first sorted by the substring up to the next one, then
    named; names that repeat are told apart by joining pairs of neighbours again and
    again. Inducing from them sorts all suffixes."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _types(text)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    by_byte = starts[np.argsort(text[starts], kind="stable")]
    order = _induce(text, smaller, by_byte)
    rank_of = np.full(len(text), -1, np.int64)
    rank_of[starts] = np.arange(len(starts))
    in_order = rank_of[order]
    in_order = in_order[in_order >= 0]
    ends = np.append(starts[1:] + 1, len(text))
    pieces = Runs(text).hash(starts, ends)
    same = (pieces[in_order[1:]] == pieces[in_order[:-1]]) & ((ends - starts)[in_order[1:]] == (ends - starts)[in_order[:-1]])
    names = np.empty(len(starts), np.int64)
    names[in_order] = np.concatenate([[0], np.cumsum(~same)])
    reach = 1
    while names.max() < len(names) - 1:
        joined = names * (len(names) + 1)
        joined[:-reach] += names[reach:] + 1
        by = np.argsort(joined, kind="stable")
        names[by] = np.concatenate([[0], np.cumsum(joined[by[1:]] != joined[by[:-1]])])
        reach *= 2
    return _induce(text, smaller, starts[np.argsort(names)])


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix in text order, the length of its common prefix with the suffix
    before it in ``order``, up to ``most``.

    Lengths grow by halving steps over hashed runs. Suffixes that can't reach ``most`` any
    more drop out, so shorter lengths may be understated."""
    before = np.full(len(text), len(text), np.int64)
    before[order[1:]] = order[:-1]
    runs, shared = Runs(text), np.zeros(len(text), np.int64)
    at = np.flatnonzero(np.maximum(before, np.arange(len(text))) + most <= len(text))
    done = 0
    while done < most:
        step = -(-(most - done) // 2)
        a, b = at + done, before[at] + done
        at = at[runs.hash(a, a + step) == runs.hash(b, b + step)]
        done += step
        shared[at] = done
    return shared
