"""Find stretches of a text that repeat the same words over and over, and collapse them.

Loops that a broken page template or a stuck text generator leaves behind teach a model to
loop. A run is a longest stretch of words in which words ``period`` apart are equal. Runs
are found by seeds: a run that is long enough holds a window of words that occurs again
one period later. Windows are named by doubling, pairs of nearest equal windows are
extended to both sides, and a table of how far each distance is covered keeps a run from
being extended twice. A text of n words takes time in proportion to n times the square of
its logarithm, even if it is one single loop."""

from __future__ import annotations

import re
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUN = "struct<start: long, length: long, period: long>"


def shared_window(least_period: int, min_length: int, min_repeats: int) -> int:
    """How many words a run shares at least with itself shifted by its period, over all
    runs of ``least_period`` or more."""
    turn = max(least_period, min_length // min_repeats + 1)
    return min(max(min_length, min_repeats * q) - q for q in range(least_period, turn + 1))


def matching(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning of ``a`` and ``b``, compared in growing pieces."""
    done, step, most = 0, 32, min(len(a), len(b))
    while done < most:
        differs = np.flatnonzero(a[done:min(done + step, most)] != b[done:min(done + step, most)])
        if len(differs):
            return done + int(differs[0])
        done, step = min(done + step, most), step * 2
    return most


def periodic_runs(words: np.ndarray, min_length: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    """All runs of ``words`` (numbers below their count) as (start, length, period), by
    start and period.

    A run has at least ``min_length`` words and ``min_repeats`` (3 or more) periods. Its
    period is the smallest, and no word beside it continues it. Periods are searched in
    ranges that double. In each, the window is at least as long as the longest period, so
    within a run it cannot occur again before a whole period is over: looking at nearest
    occurrences is enough."""
    if min_repeats < 3:
        raise ValueError("runs of fewer than 3 periods may lack a window as long as their period")
    n, found = len(words), {}
    names, width, low = words.astype(np.int64), 1, 1
    while max(min_length, min_repeats * low) <= n:
        window = shared_window(low, min_length, min_repeats)
        while 2 * width <= window:
            names = np.unique(names[:-width] * n + names[width:], return_inverse=True)[1]
            width *= 2
        last = n - window + 1
        grams = names[:last] * n + names[window - width:window - width + last]
        order = np.argsort(grams, kind="stable")
        again = grams[order[1:]] == grams[order[:-1]]
        if not again.any():
            break  # Longer windows can't repeat either.
        at = order[:-1][again]
        lag = order[1:][again] - at
        near = (lag >= low) & (lag < 2 * low)
        at, lag = at[near], lag[near]
        by_lag = np.lexsort((at, lag))
        at, lag = at[by_lag], lag[by_lag]
        first = np.ones(len(at), bool)
        first[1:] = (np.diff(at) != 1) | (np.diff(lag) != 0)  # The others lie in the same run.
        covered: dict[int, int] = {}
        for i, q in zip(at[first].tolist(), lag[first].tolist()):
            if i < covered.get(q, 0):
                continue
            end = i + matching(words[i:], words[i + q:])
            start = i - matching(words[:i][::-1], words[:i + q][::-1])
            covered[q] = end
            if end + q - start >= max(min_length, min_repeats * q):
                found.setdefault((start, end + q), q)  # A multiple of the period covers the same words.
        low *= 2
    return sorted((start, end - start, q) for (start, end), q in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, with only the first period of each run."""
    if not runs:
        return " ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return " ".join([w for w, drop in zip(words, np.cumsum(edges).tolist()) if not drop])


def as_row(run: tuple[int, int, int]) -> dict[str, int]:
    return dict(zip(("start", "length", "period"), run))


def collapse_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """Runs of words in each document, and its text without their repetitions.

    Returns for each row ``doc_id``, ``runs`` (by start and period), ``strongest`` (the run
    with most periods; of equal ones the first, then the shortest period; null without
    runs) and ``text``. Words are separated by ASCII white space and keep their case. Null
    and empty texts have no runs and give an empty text. A word is dropped if any run holds
    it after its first period."""
    @pandas_udf(f"runs array<{RUN}>, strongest {RUN}, text string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words, numbers = WORD.findall(text or ""), {}
            ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
            runs = periodic_runs(ids, min_length, min_repeats)
            best = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None)
            rows.append(([as_row(run) for run in runs], best and as_row(best), collapsed(words, runs)))
        return pd.DataFrame(rows, columns=["runs", "strongest", "text"])

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")
