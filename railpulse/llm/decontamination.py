"""Benchmark passages in documents, by q-gram counting and banded alignment.

An item of n characters that stands in a document with at most e edits shares at
least n + 1 - q (e + 1) of its q-grams with it, and the diagonals of those shared
q-grams lie within e of each other.  Shared q-grams are therefore counted in
bands of diagonals, each overlapping the next by half; bands that reach the
bound are aligned with the item, and passages within e edits are reported.

Parts of longer items are found in the same way by overlapping segments, which
join to regions as long as these keep to the edits for their own length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.text import characters, prepare

Q = 8
SHORT_Q = 4
EDIT_SHARE = 0.1
# Characters of the segments by which parts of items are found, and from one segment's start to the next.
SEGMENT, STEP = 64, 16
# Characters of benchmark items that tasks hold at a time; a larger benchmark is searched in blocks.
BLOCK_CHARACTERS = 4_000_000
FILTER_BITS = 20

_FOLDED = 0x530
_LOWER = np.array([ord(chr(c).lower()) if len(chr(c).lower()) == 1 else c for c in range(_FOLDED)], np.uint32)
_LOWER[[9, 10, 11, 12, 13]] = 32


def folded(points: np.ndarray) -> np.ndarray:
    """Code points in lower case, white space as plain spaces, one for one."""
    return np.where(points < _FOLDED, _LOWER[np.minimum(points, _FOLDED - 1)], points)


def grams(points: np.ndarray, q: int = Q) -> np.ndarray:
    """A 64-bit hash of the q-gram that starts at each position (the last q - 1 positions have none); q is a power of two."""
    h, width = points.astype(np.uint64) + np.uint64(1), 1
    while width < q:
        h = h[:-width] * np.uint64(pow(0x9E3779B97F4A7C15, width, 2**64)) + h[width:]
        width *= 2
    return h * np.uint64(0xFF51AFD7ED558CCD)


def allowed(length: int) -> int:
    """Edits that a passage of so many characters may have."""
    return int(length * EDIT_SHARE)


def _run_starts(keys: np.ndarray, at: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of the same q-gram at one place after another, as a repeated character makes them."""
    opens = np.ones(len(keys), bool)
    opens[1:] = (keys[1:] != keys[:-1]) | (at[1:] != at[:-1] + 1) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(opens)
    return first, np.diff(first, append=len(keys))


class Grams:
    """The q-grams of some items, to find where rows of characters share them."""

    def __init__(self, points: list[np.ndarray], q: int):
        self.q, self.points = q, points
        self.length = np.array([len(p) for p in points], np.int64)
        keys = [grams(p, q) for p in points]
        flat = np.concatenate([*keys, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(keys)), self.length - q + 1)
        place = np.concatenate([*(np.arange(len(k)) for k in keys), np.zeros(0, np.int64)]).astype(np.int64)
        first, size = _run_starts(flat, place, item)
        order = np.argsort(flat[first], kind="stable")
        self.item, self.place, self.size = item[first][order], place[first][order], size[order]
        self.keys, self.first, self.count = np.unique(flat[first][order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def shared(self, points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row, item, place in the row, place in the item and the lengths of both runs, for each run of a q-gram that folded rows share with an item."""
        if len(points) < self.q or not self.points:
            return (np.zeros(0, np.int64),) * 6
        h = grams(points, self.q)
        at = np.flatnonzero(self.filter[h >> np.uint64(64 - FILTER_BITS)])
        key = np.minimum(np.searchsorted(self.keys, h[at]), len(self.keys) - 1)
        row = np.searchsorted(bounds, at, "right") - 1
        hit = (self.keys[key] == h[at]) & (at + self.q <= bounds[row + 1])
        at, key, row = at[hit], key[hit], row[hit]
        first, size = _run_starts(key, at, row)
        at, key, row = at[first], key[first], row[first]
        times = self.count[key]
        which = np.repeat(self.first[key] - np.cumsum(times) + times, times) + np.arange(times.sum())
        row, at, size = np.repeat(row, times), np.repeat(at, times), np.repeat(size, times)
        return row, self.item[which], at - bounds[row], self.place[which], size, self.size[which]

    def near(self, shared: tuple[np.ndarray, ...], length: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(row, item, lowest and highest diagonal) where a passage of ``length`` characters of the item may stand."""
        row, item, at, place, many, own = shared
        edits = (length * EDIT_SHARE).astype(np.int64)
        least, half = length + 1 - self.q * (edits + 1), edits + 1
        # A band covers two half-widths from its first one on, so each q-gram counts in two bands; two runs meet on a range of diagonals.
        low, high = (at - place - own + 1) // half[item] - 1, (at - place + many - 1) // half[item]
        times = high - low + 1
        band = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        hits = np.repeat((row * len(self.points) + item) << 35, times) | band + (1 << 33)
        codes, of = np.unique(hits, return_inverse=True)
        enough = np.bincount(of, np.repeat(np.minimum(many, own), times), len(codes)) >= least[(codes >> 35) % max(1, len(self.points))]
        if not enough.any():
            return []
        # Common q-grams meet many times in one band: count the places in the item and in the row that take part.
        part = np.flatnonzero(enough[of])
        which = np.repeat(np.arange(len(row)), times)[part]
        for where, size in ((place, own), (at, many)):
            taken, first = np.unique(of[part] << 33 | where[which], return_index=True)
            enough &= np.bincount(taken >> 33, size[which[first]], len(codes)) >= least[(codes >> 35) % len(self.points)]
        codes = codes[enough]
        # Bands side by side are searched as one.
        opens = np.diff(codes, prepend=-9) != 1
        first, last = codes[opens], codes[np.append(opens[1:], True)[: len(codes)]]
        row, item = np.divmod(first >> 35, len(self.points))
        low, high = ((c & ((1 << 35) - 1)) - (1 << 33) for c in (first, last))
        return list(zip(*(x.tolist() for x in (row, item, (low - 1) * half[item], (high + 3) * half[item]))))


class Items:
    """A block of benchmark items, prepared for searching."""

    def __init__(self, ids: list[int], texts: list[str]):
        points = [folded(np.frombuffer(t.encode("utf-32-le"), np.uint32)) for t in texts]
        kept = [(i, p) for i, p in zip(ids, points) if len(p) >= Q]
        # Short items with edits may share no q-gram of the usual length, so theirs are shorter.
        short = [len(p) < Q * (allowed(len(p)) + 1) for _, p in kept]
        self.parts = []
        for few, q in ((False, Q), (True, SHORT_Q)):
            some = [k for k, s in zip(kept, short) if s == few]
            self.parts.append(([i for i, _ in some], Grams([p for _, p in some], q)))

    def found(self, points: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(row, item id, begin, end, edits) of the passages in rows of characters."""
        points, out = folded(points), set()
        for ids, index in self.parts:
            shared = index.shared(points, bounds)
            best: dict[tuple[int, int], dict[int, tuple[int, int]]] = {}
            for row, item, low, high in index.near(shared, index.length):
                edits, begin, end = aligned(index.points[item], points[bounds[row] : bounds[row + 1]], low, high)
                if edits <= allowed(len(index.points[item])):
                    ends = best.setdefault((row, item), {})
                    ends[end] = min(ends.get(end, (edits, begin)), (edits, begin))
            hits: dict[tuple[int, int], set[tuple[int, int, int, int]]] = {}
            for row, item, low, high in index.near(shared, np.minimum(index.length, SEGMENT)):
                whole = [(begin, end) for end, (_, begin) in best.get((row, item), {}).items()]
                text = points[bounds[row] : bounds[row + 1]]
                hits.setdefault((row, item), set()).update(segments(index.points[item], text, low, high, whole))
            out |= {(row, ids[item], begin, end, edits) for (row, item), ends in best.items() for end, (edits, begin) in ends.items()}
            out |= {(row, ids[item], *region) for (row, item), some in hits.items()
                    for region in joined(index.points[item], points[bounds[row] : bounds[row + 1]], sorted(some))}
        return sorted(out)


def segments(item: np.ndarray, text: np.ndarray, low: int, high: int, whole: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """(place in the item, begin, end, edits) of the item's segments on these diagonals of ``text``, outside the ``whole`` copies."""
    if len(item) <= SEGMENT:
        return []
    known = np.isin(grams(item), grams(text[max(0, low) : max(0, high + len(item))]))
    known = np.concatenate([[0], np.cumsum(known)])
    most, out = allowed(SEGMENT), []
    for a in (*range(0, len(item) - SEGMENT, STEP), len(item) - SEGMENT):
        if (known[a + SEGMENT - Q + 1] - known[a] < SEGMENT + 1 - Q * (most + 1)
                or any(begin <= high + a and low + a + SEGMENT <= end for begin, end in whole)):
            continue
        edits, begin, end = aligned(item[a : a + SEGMENT], text, low + a, high + a)
        if edits <= most and not any(begin < e and b < end for b, e in whole):
            out.append((a, begin, end, edits))
    return out


def joined(item: np.ndarray, text: np.ndarray, hits: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int]]:
    """Regions (begin, end, edits) of ``text`` made of segments of ``item`` found there, given as (place in the item, begin, end, edits).

    A segment joins the region that it continues if the longer region keeps to
    its edits.  At both ends a region takes in the characters that still agree.
    """
    regions: list[tuple[int, int, int, int, int]] = []
    for a, begin, end, edits in hits:
        for k, (first, last, b, e, _) in enumerate(regions):
            if a > last or not b <= begin <= e:
                continue
            if a + SEGMENT <= last and end <= e:
                break
            start, most = begin - (a - first), allowed(a + SEGMENT - first)
            n, b, e = aligned(item[first : a + SEGMENT], text, min(b, start) - most, max(b, start) + most)
            if n <= most:
                regions[k] = (first, a + SEGMENT, b, e, n)
                break
        else:
            regions.append((a, a + SEGMENT, begin, end, edits))
    out = set()
    for first, last, begin, end, edits in regions:
        while first and begin and item[first - 1] == text[begin - 1]:
            first, begin = first - 1, begin - 1
        while last < len(item) and end < len(text) and item[last] == text[end]:
            last, end = last + 1, end + 1
        out.add((begin, end, edits))
    return sorted(out)


def aligned(item: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """Fewest edits that turn a passage of ``text`` on the diagonals ``low`` to ``high`` into ``item``: (edits, begin, end)."""
    wide = high - low + 1
    padded = np.full(len(item) + wide, 2**32 - 1, np.uint32)
    a, b = max(0, low), min(len(text), low + len(padded))
    if a >= b:  # no text on these diagonals
        return len(item), 0, 0
    padded[a - low : b - low] = text[a:b]
    same = padded.tobytes().find(item.tobytes())
    if same >= 0 and same % 4 == 0:  # an unedited copy needs no table of costs
        return 0, same // 4 + low, same // 4 + low + len(item)
    # Costs count in the high bits; the low bits carry the diagonal on which a path began.
    one = 1 << 24
    step = np.arange(wide, dtype=np.int64) * one
    cost = np.arange(wide, dtype=np.int64)
    for i, c in enumerate(item):
        across = cost + (padded[i : i + wide] != c) * one
        across[:-1] = np.minimum(across[:-1], cost[1:] + one)
        cost = np.minimum.accumulate(across - step) + step
    k = int(np.argmin(cost))
    begin, end = int(cost[k] & (one - 1)) + low, k + low + len(item)
    return int(cost[k] >> 24), max(0, begin), min(len(text), end)


PASSAGES = "array<struct<item_id: bigint, begin: int, end: int, edits: int>>"


def blocks(benchmark: DataFrame) -> list:
    """Column functions from a text to its passages, one for each block of the benchmark.

    Items are dealt to blocks by id, so that what a task holds stays bounded
    however large the benchmark is.
    """
    prepare(benchmark.sparkSession)
    benchmark = benchmark.select(F.col("item_id").cast("bigint"), "text").where("item_id is not null and text is not null")
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-size // BLOCK_CHARACTERS)

    def searcher(items: Items):
        def search(texts: pa.Array) -> pa.Array:
            out = []
            for points, bounds in characters(texts):
                rows: list[list] = [[] for _ in bounds[1:]]
                for row, *passage in items.found(points, bounds):
                    rows[row].append(tuple(passage))
                out += rows
            kind = pa.struct([("item_id", pa.int64()), ("begin", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])
            return pa.array([[dict(zip(("item_id", "begin", "end", "edits"), p)) for p in r] for r in out], pa.list_(kind))
        return F.arrow_udf(search, PASSAGES)

    found = []
    for k in range(n):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == k).distinct().orderBy("item_id", "text").collect()
        found.append(searcher(Items([r.item_id for r in rows], [r.text for r in rows])))
    return found


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where benchmark items stand in documents: ``doc_id, item_id, begin, end, edits``.

    A passage counts when at most a tenth of its item's characters have to be
    edited; case and the kind of white space don't matter.  Where a document
    holds only part of an item, the part counts by the same measure if it has a
    whole segment of the item; any copied run of 79 characters has one.  ``begin`` and
    ``end`` are code points of the document.  Items of fewer than eight
    characters say nothing about a document and are never found.  Null or empty
    texts hold no passages; rows that repeat each give their own.
    """
    docs = docs.select("doc_id", "text")
    found = None
    for search in blocks(benchmark):
        part = docs.select("doc_id", F.explode(search("text")).alias("p")).select("doc_id", "p.*")
        found = part if found is None else found.union(part)
    if found is None:
        return docs.where("false").select("doc_id", F.lit(0).cast("bigint").alias("item_id"),
                                          *(F.lit(0).alias(c) for c in ("begin", "end", "edits")))
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for search in blocks(benchmark):
        docs = docs.where(F.size(search("text")) == 0)
    return docs
