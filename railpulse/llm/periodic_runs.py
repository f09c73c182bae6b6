"""Stretches of a text that repeat themselves at once: a word, phrase or passage over and over.

Suffixes of the word sequence that share their first words form classes.  Taken
by decreasing length of the longest common prefix (LCP), neighbours in suffix
order unite their classes, as Kruskal's algorithm unites trees; each class keeps
its positions in order.  Two positions that come to be neighbours in a class at a
distance within their LCP start a repetition with that distance as its period.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.text import CASED_VALUES, mixed, prepare, slices, word_hashes

# A run has at least so many words and so many of its periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
# The least LCP of a run's start and the word one period later.
LEAST_SHARED = min(max(LEAST_WORDS - d, (LEAST_PERIODS - 1) * d) for d in range(1, LEAST_WORDS))
RUNS = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def neighbours(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order within each row that share ``LEAST_SHARED`` words or more: (position, position, LCP).

    Suffixes are told apart by their first 1, 2, 4, ... words until no two are
    left alike; a suffix that is alone takes no part any more.
    """
    n = len(words)
    sizes = np.diff(bounds)
    end = np.repeat(bounds[1:], sizes)
    # Any order of words will do. Those of different rows never count as equal, so only repeats within a row are followed up.
    key = mixed(words + np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    live = np.argsort(key)
    first = np.ones(n, bool)
    first[1:] = key[live[1:]] != key[live[:-1]]
    rank = np.empty(n, np.int64)
    rank[live] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    live = live[~(first & np.append(first[1:], True))]
    ranks, alike = [rank], live[:0]
    while len(live):
        later = live + (1 << len(ranks) - 1)
        second = np.where(later < end[live], rank[np.minimum(later, n - 1)] + 1, 0)
        order = np.argsort(rank[live] * (n + 1) + second)
        live, second = live[order], second[order]
        old, place = rank[live], np.arange(len(live))
        opens = np.diff(old, prepend=-1) != 0
        first = opens | (np.diff(second, prepend=-1) != 0)
        rank = rank.copy()
        rank[live] = old + np.maximum.accumulate(np.where(first, place, 0)) - np.maximum.accumulate(np.where(opens, place, 0))
        ranks.append(rank)
        live = live[~(first & np.append(first[1:], True))]
        if 1 << len(ranks) - 1 <= LEAST_SHARED:
            alike = live
    order = alike[np.argsort(rank[alike])]
    left, right = order[:-1], order[1:]
    shared = np.zeros(len(left), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        a, b = left + shared, right + shared
        within = (a < end[left]) & (b < end[right])
        shared += ((ranks[k][np.minimum(a, n - 1)] == ranks[k][np.minimum(b, n - 1)]) & within).astype(np.int64) << k
    some = shared >= LEAST_SHARED
    return left[some], right[some], shared[some]


def periodic_pairs(left: np.ndarray, right: np.ndarray, shared: np.ndarray) -> list[tuple[int, int, int]]:
    """(position, period, LCP) where a position and the one a period later become neighbours in a class, the LCP being long enough."""
    order = np.argsort(-shared, kind="stable")
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    found = []
    for a, b, lcp in zip(left[order].tolist(), right[order].tolist(), shared[order].tolist()):
        a, b = root(a), root(b)
        few, many = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(few) > len(many):
            a, b, few, many = b, a, many, few
        most = lcp // (LEAST_PERIODS - 1)
        for k, p in enumerate(few):
            at = bisect_left(many, p)
            # Only positions with none of their own class in between are new neighbours.
            if at and p - many[at - 1] <= most and (not k or few[k - 1] < many[at - 1]):
                found.append((many[at - 1], p - many[at - 1], lcp))
            if at < len(many) and many[at] - p <= most and (k + 1 == len(few) or few[k + 1] > many[at]):
                found.append((p, many[at] - p, lcp))
        if len(few) == 1:
            insort(many, few[0])
        else:
            many += few
            many.sort()
        parent[a] = b
        members[b] = many
    return found


def runs(words: np.ndarray, bounds: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of each row's runs, in order."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in bounds[1:]]
    if len(words):
        found = [(p, d, lcp) for p, d, lcp in periodic_pairs(*neighbours(words, bounds)) if d + lcp >= LEAST_WORDS]
        rows = np.searchsorted(bounds, [p for p, _, _ in found], "right") - 1
        for row, (p, d, lcp) in zip(rows.tolist(), found):
            # The pair at a run's start has the whole run behind it; later pairs of the same run are parts.
            if p == bounds[row] or words[p - 1] != words[p + d - 1]:
                out[row].append((p - int(bounds[row]), d + lcp, d))
    return [sorted(r) for r in out]


def collapsed(text: bytes, found: list[tuple[int, int, int]]) -> bytes:
    """The words of ``text``, joined by single spaces, without the repetitions after each run's first period."""
    words = text.split()
    if found:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in found:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, inside in zip(words, np.cumsum(change).tolist()) if not inside]
    return b" ".join(words)


def _searched(texts: pa.Array) -> pa.Array:
    sizes, found, plain = [], [], []
    for data, bounds in slices(texts):
        words, ends = word_hashes(data, bounds, CASED_VALUES)
        some = runs(words, ends)
        sizes += np.diff(ends).tolist()
        found += [[dict(zip(("start", "length", "period"), r)) for r in row] for row in some]
        plain += [collapsed(data[a:b].tobytes(), row) for a, b, row in zip(bounds[:-1], bounds[1:], some)]
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(found, pa.list_(RUN)), pa.array(plain, pa.binary()).cast(pa.string())],
                                      ["n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of words in each document, and its text without them: ``doc_id, n_words, runs, collapsed``.

    A run is a longest stretch of six words or more in which each word equals
    the one a period earlier, and which holds its smallest such period at least
    four times; ``start`` counts words from 0.  ``collapsed`` keeps the first
    period of each run and joins all words by single spaces.  Words are cut at
    ASCII white space and differ by case.  A null or empty text has no words;
    rows that repeat an id, or have none, each give a row.
    """
    prepare(docs.sparkSession)
    return docs.select("doc_id", F.arrow_udf(_searched, RUNS)("text").alias("found")).select("doc_id", "found.*")
