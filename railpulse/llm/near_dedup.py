"""Near-duplicate documents by SetSketch registers.

A document is the set of its five-word shingles.  Its sketch holds, for each of
128 hash functions, the smallest hash of the set on an exponential scale, cut
to a whole number.  Sketches of two sets merge by taking the larger registers,
and two sets agree in a register about as often as they share their union's
elements.  Bands of registers therefore find candidate pairs, the registers'
joint likelihood rules out pairs that are clearly too far apart, and the rest
are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.components import components, free_shuffles
from railpulse.llm.text import mixed, prepare, slices, word_hashes
from railpulse.operators.joins import bounded_broadcast

SHINGLE_WORDS = 5
REGISTERS = 128
BASE, RATE, TOP = 1.001, 20.0, 65535
BANDS, BAND_ROWS = 56, 6
# Log-likelihood by which a pair must be less likely at the threshold than at its best fit to be ruled out.
MARGIN = 9.0
BROADCAST_IDS = 2_000_000
# Members up to which a bucket's groups are compared directly; documents up to which a shingle counts as rare.
FEW, RARE = 32, 64

_random = np.random.default_rng(1573)
_FACTORS = _random.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _random.integers(0, 2**32, REGISTERS, dtype=np.uint32)
_BAND_REGISTERS = np.stack([_random.permutation(REGISTERS)[:BAND_ROWS] for _ in range(BANDS)])
_BAND_FACTORS = _random.integers(0, 2**63, BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; a text of fewer words is one shingle."""
    for data, bounds in slices(column):
        words, ends = word_hashes(data, bounds)
        grams = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for k in range(SHINGLE_WORDS):
            grams = mixed(grams + words[k : k + len(grams)])
        for a, b in zip(ends[:-1], ends[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(grams[a : b - SHINGLE_WORDS + 1])
            else:
                whole = np.full(min(1, b - a), b - a, np.uint64)
                for word in words[a:b]:
                    whole = mixed(whole + word)
                yield whole


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch of one non-empty set of hashes."""
    low = np.full(REGISTERS, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 512):
        np.minimum(low, ((short[k : k + 512, None] ^ _MASKS) * _FACTORS).min(axis=0), out=low)
    exponential = -np.log1p(-(low + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(np.uint16)


SKETCH = "struct<n_shingles: bigint, set_id: binary, registers: binary, bands: array<bigint>>"


def sketch(texts: pa.Array) -> pa.Array:
    """Size, identity, registers and band keys of each text's shingle set; no bands for an empty set."""
    out = []
    numbers = np.arange(BANDS, dtype=np.uint64)
    for s in shingle_sets(texts):
        if not len(s):
            out.append((0, None, None, None))
            continue
        k = registers(s)
        keys = mixed((k.astype(np.uint64)[_BAND_REGISTERS] * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) * np.uint64(BANDS) + numbers)
        same = np.array([s.sum(dtype=np.uint64), mixed(s ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)])
        out.append((len(s), same.tobytes(), k.tobytes(), keys.view(np.int64)))
    n, same, k, keys = zip(*out) if out else ((),) * 4
    return pa.StructArray.from_arrays(
        [pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(k, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
        ["n_shingles", "set_id", "registers", "bands"])


def shingles_of(texts: pa.Array) -> pa.Array:
    sets = [np.zeros(0, np.uint64), *shingle_sets(texts)]
    ends = np.cumsum([len(s) for s in sets])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))


def _collision(x: np.ndarray) -> np.ndarray:
    """Chance that a register is larger in one set, from the part of the union that only this set holds."""
    return -np.log(1 - x * (BASE - 1) / BASE) / np.log(BASE)


def likely(n_a: np.ndarray, n_b: np.ndarray, above: np.ndarray, below: np.ndarray, threshold: float) -> np.ndarray:
    """Whether a similarity of ``threshold`` or more stays plausible given the sizes and the register counts.

    ``above`` and ``below`` count the registers that are larger in the first
    and in the second set.
    """
    u = (n_a / (n_a + n_b))[:, None]
    most = np.minimum(n_a, n_b) / np.maximum(n_a, n_b)
    grid = np.linspace(0, 1, 41)[None, :] * most[:, None]
    up, down = _collision(np.maximum(u - (1 - u) * grid, 1e-9)), _collision(np.maximum(1 - u - u * grid, 1e-9))
    fit = (above[:, None] * np.log(up) + below[:, None] * np.log(down)
           + (REGISTERS - above - below)[:, None] * np.log(np.maximum(1 - up - down, 1e-9)))
    near = np.where(grid >= np.minimum(threshold, most)[:, None] - 0.0125, fit, -np.inf)
    return near.max(axis=1) >= fit.max(axis=1) - MARGIN


def plausible(threshold: float):
    """Column function of two sizes and two register strings: may the sets be as similar as ``threshold``?"""
    def test(n_a: pa.Array, n_b: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        if not len(n_a):
            return pa.array([], pa.bool_())
        x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in (a, b))
        sizes = [np.asarray(n, float) for n in (n_a, n_b)]
        return pa.array(likely(*sizes, (x > y).sum(axis=1), (x < y).sum(axis=1), threshold))
    return F.arrow_udf(test, "boolean")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Each document with its group of near copies: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` has ``doc_id`` (integer) and ``text``.  Words are lower-cased in
    A-Z and split at ASCII white space.  Two documents are linked when their
    shared shingles are at least ``percent`` per cent of their joint ones;
    ``component_id`` is the smallest id that links lead to and ``kept`` marks
    that document.  A null, empty or blank text has no shingles and no links.
    Rows that repeat an id count as one document and each get a result row;
    rows without an id are left out.

    Documents with equal sets count once from the start.  In each band bucket
    every member is compared with three of them, which joins groups of any size
    at a cost in proportion to it.  Only members that this leaves in different
    groups are then compared with each other, as far as their shingles allow a link.
    """
    prepare(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sketches = docs.select("doc_id", F.arrow_udf(sketch, SKETCH)("text").alias("s")).select("doc_id", "s.*").checkpoint()
    filled = sketches.where("n_shingles > 0")
    firsts = filled.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = (filled.select("doc_id", "set_id").join(firsts.where("first < last"), "set_id")
              .select(F.col("first").alias("a"), F.col("doc_id").alias("b")).where("a < b").distinct().checkpoint())
    single = filled.join(copies.select(F.col("b").alias("doc_id")), "doc_id", "left_anti")

    banded = single.select("doc_id", F.explode("bands").alias("band"))
    heads = (banded.groupBy("band").agg(F.min("doc_id").alias("h1"), F.max("doc_id").alias("h2"),
                                        F.min_by("doc_id", F.xxhash64("doc_id")).alias("h3")).where("h1 < h2"))
    members = banded.join(heads, "band").checkpoint()
    stars = (members.select("doc_id", F.explode(F.array("h1", "h2", "h3")).alias("head")).where("doc_id <> head")
             .select(F.least("doc_id", "head").alias("a"), F.greatest("doc_id", "head").alias("b")).distinct())
    links = _confirmed(stars, sketches, docs, percent).union(copies)

    groups = components(links)
    placed = (members.select("band", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("band", "doc_id", F.coalesce("component", "doc_id").alias("group")))
    rest = _mixed(placed).checkpoint()
    free_shuffles(docs.sparkSession)
    small = rest.where(F.col("n") <= FEW)
    across = _pairs(small, small).union(_crowded(rest.where(F.col("n") > FEW).drop("n"), docs, percent)).distinct()
    more = _confirmed(across.join(stars, ["a", "b"], "left_anti"), sketches, docs, percent)
    if not more.isEmpty():
        groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    return (sketches.select("doc_id", "n_shingles").join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _mixed(rows: DataFrame) -> DataFrame:
    """The rows of bands that hold members of several groups, with ``n``, the number of members."""
    bands = rows.groupBy("band").agg(F.min("group").alias("g1"), F.max("group").alias("g2"), F.count("*").alias("n"))
    return rows.join(bands.where("g1 < g2").select("band", "n"), "band")


def _pairs(left: DataFrame, right: DataFrame, key: str = "band", also=None) -> DataFrame:
    """Pairs ``a``, ``b`` of documents from different groups with the same key."""
    pairs = left.alias("x").join(right.alias("y"), key).where("x.group <> y.group")
    return (pairs if also is None else pairs.where(also)).select(
        F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))


def _crowded(rows: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs from different groups of large buckets that can still be similar enough.

    Two such documents may share a shingle that few others have; these pairs are
    listed.  All other pairs share only common shingles, so a document with too
    few of them for any partner in its bucket drops out.  Variants of one text,
    each with changes of its own, therefore don't meet in all pairs.
    """
    crowd = rows.select("doc_id", "group").distinct().checkpoint()
    sets = (docs.join(bounded_broadcast(crowd.select("doc_id"), BROADCAST_IDS), "doc_id", "left_semi")
            .select("doc_id", F.arrow_udf(shingles_of, "array<bigint>")("text").alias("s")))
    words = sets.select("doc_id", F.explode("s").alias("w"), F.size("s").alias("size")).distinct().checkpoint()
    counts = words.groupBy("w").agg(F.count("*").alias("n"), F.min("doc_id").alias("only")).where(F.col("n") <= RARE).checkpoint()
    shared = words.join(counts.where("n > 1").select("w"), "w").join(crowd, "doc_id").checkpoint()
    alone = counts.where("n = 1").select(F.col("only").alias("doc_id"))
    sizes = (words.groupBy("doc_id").agg(F.max("size").alias("size"))
             .join(alone.union(shared.select("doc_id")).groupBy("doc_id").agg(F.count("*").alias("rare")), "doc_id", "left")
             .select("doc_id", "size", (F.col("size") - F.coalesce("rare", F.lit(0))).alias("common")))
    enough = lambda common, one, other: common * (100 + percent) >= (one + other) * percent
    rows = rows.join(sizes, "doc_id").where(F.col("common") * 100 >= F.col("size") * percent)
    least = rows.groupBy("band").agg(F.min("size").alias("least"))
    rows = _mixed(rows.join(least, "band").where(enough(F.col("common"), F.col("size"), F.col("least")))).checkpoint()
    free_shuffles(docs.sparkSession)
    main = (rows.groupBy("band", "group").agg(F.count("*").alias("n")).groupBy("band")
            .agg(F.max_by("group", F.struct("n", "group")).alias("main")))
    minor = rows.join(main, "band").where("group <> main")
    both = enough(F.least("x.common", "y.common"), F.col("x.size"), F.col("y.size"))
    return _pairs(minor, rows, also=both).union(_pairs(shared, shared, "w"))


def _confirmed(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that are similar enough on their full shingle sets."""
    short = sketches.where("n_shingles > 0").select("doc_id", "n_shingles", "registers")
    for side in "ab":
        pairs = pairs.join(short.toDF(side, f"n_{side}", f"registers_{side}"), side)
    pairs = (pairs.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
             .where(plausible(percent / 100)("n_a", "n_b", "registers_a", "registers_b")).select("a", "b").checkpoint())
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    free_shuffles(docs.sparkSession)
    sets = (docs.join(bounded_broadcast(ids, BROADCAST_IDS), "doc_id", "left_semi")
            .select("doc_id", F.arrow_udf(shingles_of, "array<bigint>")("text").alias("s")).checkpoint())
    for side in "ab":
        pairs = pairs.join(sets.toDF(side, f"set_{side}"), side)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - F.col("shared")
    return pairs.withColumn("shared", shared).where(F.col("shared") * 100 >= union * percent).select("a", "b").checkpoint()
