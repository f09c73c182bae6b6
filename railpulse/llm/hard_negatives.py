"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

All vectors are stored as blocks of neighbours along a Hilbert curve, each with
the least and greatest value of every dimension.  Interval arithmetic on these
gives the least and greatest score that an anchor can have with a block, which
chooses the blocks to read: first the most promising ones, then those that can
still hold one of the anchor's best positives, and at last those that can hold a
score within the windows below its positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.session import run_folder

BLOCK_ROWS = 1024
ANCHOR_ROWS = 256
# Zone maps that a task compares with a group of anchors at a time.
PAGE_BLOCKS = 4096
# Blocks between which the search of a group of anchors is split.
SPLIT_BLOCKS = 64
CURVE_BITS = 2
# Rows of blocks that a Python worker gets at a time.
BATCH_BLOCKS = 8

BLOCK = "ids array<bigint>, labels array<int>, vectors binary, least binary, greatest binary"
SCORED = "anchor_id bigint, below bigint, id bigint, score bigint"  # ``below`` is the positive's score, where there is one


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Blocks are large rows: hand workers few of them at a time."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_BLOCKS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Places along the Hilbert curve of cells given by one number below ``2 ** bits`` in each dimension, as rows of bytes.

    Follows J. Skilling, "Programming the Hilbert curve" (2004), for all rows at once.
    """
    x, dims = cells.astype(np.uint8).T.copy(), cells.shape[1]
    for bit in range(bits - 1, 0, -1):
        low = np.uint8((1 << bit) - 1)
        for i in range(dims):
            high = (x[i] >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (x[0] ^ x[i]) & low).astype(np.uint8)
            x[0] ^= np.where(high, low, 0).astype(np.uint8) ^ swapped
            if i:
                x[i] ^= swapped
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turned = np.zeros(x.shape[1], np.uint8)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0).astype(np.uint8)
    x ^= turned
    planes = np.stack([x >> bit & 1 for bit in range(bits - 1, -1, -1)]).reshape(bits * dims, -1)
    return np.packbits(planes.T, axis=1)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of numbers as a matrix, shorter rows filled up with zeros."""
    size = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _blocks(rows: DataFrame, width: int, spread: float, size: int) -> DataFrame:
    """``rows`` (vec_id, label, vector) along the curve, packed into blocks of up to ``size`` rows."""
    def place(vectors: pa.Array) -> pa.Array:
        cells = np.clip((_matrix(vectors, width) / spread + 1) * 2 ** (CURVE_BITS - 1), 0, 2 ** CURVE_BITS - 1)
        return pa.array([k.tobytes() for k in hilbert_keys(cells)], pa.binary())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= size:
                table = pa.Table.from_batches(held)
                yield block(table.slice(0, size))
                held = table.slice(size).to_batches()
        if sum(map(len, held)):
            yield block(pa.Table.from_batches(held))

    def block(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        vectors = _matrix(table["vector"].combine_chunks(), width)
        data = [table["vec_id"].to_pylist()], [table["label"].to_pylist()], *([v.tobytes()] for v in (vectors, vectors.min(0), vectors.max(0)))
        return pa.record_batch([pa.array(d, t) for d, t in zip(data, kinds)], names)

    kinds = [pa.list_(pa.int64()), pa.list_(pa.int32()), *[pa.binary()] * 3]
    names = ["ids", "labels", "vectors", "least", "greatest"]
    # The id is part of the order, so that equal vectors don't have to share a task.
    placed = rows.withColumn("place", F.arrow_udf(place, "binary")("vector"))
    ordered = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    return ordered.select("vec_id", "label", "vector").mapInArrow(pack, BLOCK)


def score_bounds(vectors: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each vector with any point of each box."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ least.T + down @ greatest.T, up @ greatest.T + down @ least.T


def _stored(blocks: DataFrame, folder: str) -> DataFrame:
    """Blocks written as Parquet, each with a number ``block`` and the ``page`` of zone maps that it is in."""
    blocks.withColumn("block", F.monotonically_increasing_id()).write.parquet(folder)
    stored = blocks.sparkSession.read.parquet(folder)
    return stored.withColumn("page", F.pmod(F.xxhash64("block"), F.lit(stored.count() // PAGE_BLOCKS + 1)))


def _reads(groups: DataFrame, blocks: DataFrame, width: int, probe: bool = False) -> DataFrame:
    """Which blocks can hold a score in the window, ``low`` to ``high``, of any anchor of a group: ``anchors, block``.

    With ``probe`` each anchor instead chooses the block that may hold its greatest score.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, width)
                least, greatest = (np.frombuffer(b"".join(z[c] for z in row["zones"]), np.float64).reshape(-1, width) for c in ("least", "greatest"))
                lowest, highest = score_bounds(vectors, least, greatest)
                if probe:
                    chosen = np.unique(highest.argmax(axis=1))
                else:
                    low, high = (np.array(row[c], np.float64)[:, None] for c in ("low", "high"))
                    chosen = np.flatnonzero(((highest >= low) & (lowest <= high)).any(axis=0))
                found = np.array([z["block"] for z in row["zones"]], np.int64)[chosen]
                yield pa.record_batch([pa.array(np.full(len(found), row["anchors"])), pa.array(found)], ["anchors", "block"])

    # Only the zone maps are read here, not the vectors.
    zones = blocks.groupBy("page").agg(F.collect_list(F.struct("block", "least", "greatest")).alias("zones"))
    pages = F.explode(F.sequence(F.lit(0), F.lit(blocks.agg(F.max("page")).first()[0])))
    return (groups.select("anchors", "vectors", "low", "high", pages.alias("page")).join(zones, "page")
            .drop("page").mapInArrow(choose, "anchors bigint, block bigint"))


def _best(reads: DataFrame, groups: DataFrame, blocks: DataFrame, width: int, most: int, percent: tuple[int, int] | None = None) -> DataFrame:
    """The ``most`` best rows for each anchor within the blocks it reads: ``anchor_id, below, id, score, rank``.

    These are other rows of the anchor's label or, with ``percent``, rows of
    other labels that score within this range of the score ``below``, for each
    of the anchor's scores in ``below``.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, best = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if group != row["anchors"]:
                    yield result(best)
                    group, best = row["anchors"], {}
                vectors, anchors = (np.frombuffer(row[c], np.float64).reshape(-1, width) for c in ("vectors", "anchor_vectors"))
                ids, labels = np.array(row["ids"]), np.array(row["labels"])
                for anchor, label, below, scores in zip(row["anchor_ids"], row["anchor_labels"], row["below"], anchors @ vectors.T):
                    alike = labels == label
                    for top in below:
                        fits = alike & (ids != anchor) if percent is None else (
                            ~alike & (percent[0] * top <= 100 * scores) & (100 * scores <= percent[1] * top))
                        some = np.flatnonzero(fits)
                        some = some[np.lexsort((ids[some], -scores[some]))[:most]]
                        held = best.get((anchor, top), []) + list(zip((-scores[some]).tolist(), ids[some].tolist()))
                        best[anchor, top] = sorted(held)[:most]
        yield result(best)

    def result(best: dict) -> pa.RecordBatch:
        rows = [(anchor, top, i, -int(s)) for (anchor, top), some in best.items() for s, i in some]
        return pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)], ["anchor_id", "below", "id", "score"])

    anchors = groups.select("anchors", "below", *(F.col(c).alias(f"anchor_{c}") for c in ("ids", "labels", "vectors")))
    part = F.pmod(F.xxhash64("block"), F.lit(blocks.count() // SPLIT_BLOCKS + 1))
    found = (reads.join(anchors, "anchors").join(blocks.select("block", "ids", "labels", "vectors"), "block")
             .repartition("anchors", part).sortWithinPartitions("anchors").mapInArrow(search, SCORED))
    order = Window.partitionBy("anchor_id", "below").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).checkpoint()


def _with_windows(groups: DataFrame, windows: DataFrame) -> DataFrame:
    """Groups of anchors with the arrays ``low, high, below`` of ``windows`` (one row for each ``anchor_id``) in the order of their ids.

    An anchor without a window gets an empty one.
    """
    each = groups.select("anchors", F.posexplode("ids").alias("place", "anchor_id")).join(windows, "anchor_id", "left")
    window = F.struct("place", F.coalesce("low", F.lit(float("inf"))).alias("low"), F.coalesce("high", F.lit(-float("inf"))).alias("high"),
                      F.coalesce("below", F.array().cast("array<bigint>")).alias("below"))
    listed = each.groupBy("anchors").agg(F.array_sort(F.collect_list(window)).alias("w"))
    return (groups.select("anchors", "ids", "labels", "vectors").join(listed, "anchors")
            .select("*", *(F.col(f"w.{c}").alias(c) for c in ("low", "high", "below"))).drop("w").checkpoint())


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5,
                   percent: tuple[int, int] = (80, 100), scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score in a range just below.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` is a
    condition on its rows.  Components are multiplied by ``scale`` and rounded
    down, so that scores, the inner products, are whole numbers.  Positives are
    the other rows of the anchor's label with the highest scores; negatives score
    at least ``percent[0]`` and at most ``percent[1]`` hundredths of the positive.
    Ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows without an id, label or vector, or with a component
    that is null or not finite, take no part.  Of rows that repeat an id, the one
    with the smallest label counts, then the smallest vector.  Shorter vectors
    count as if zeros followed.  Scores are exact up to 2^53.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "hard_negatives")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (vectors.select("vec_id", "label", "embedding", anchor.alias("anchor")).where("vec_id is not null and label is not null").where(finite)
            .groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "anchor")).alias("r"))
            .select("vec_id", F.col("r.label").cast("int").alias("label"), "r.anchor",
                    F.transform("r.embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    size = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    width, spread = max(1, size[0] or 0), size[1] or 1.0
    with _small_batches(spark):
        blocks = _stored(_blocks(rows, width, spread, BLOCK_ROWS), f"{folder}/blocks")
        groups = _stored(_blocks(rows.where("anchor"), width, spread, ANCHOR_ROWS), f"{folder}/anchors").withColumnRenamed("block", "anchors")
        if groups.isEmpty():
            return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
        every = groups.select(F.explode("ids").alias("anchor_id")).withColumns(
            {"low": F.lit(-float("inf")), "high": F.lit(float("inf")), "below": F.array(F.lit(0).cast("bigint"))})
        groups = _with_windows(groups, every)
        # The last of enough positives found in one block bounds what the others must offer.
        known = _best(_reads(groups, blocks, width, probe=True), groups, blocks, width, positives)
        known = known.where(F.col("rank") == positives).select("anchor_id", F.col("score").cast("double").alias("least"))
        groups = _with_windows(groups, every.join(known, "anchor_id", "left").withColumn("low", F.coalesce("least", "low")).drop("least"))
        best = _best(_reads(groups, blocks, width), groups, blocks, width, positives)
        windows = best.groupBy("anchor_id").agg((F.min("score") * percent[0] / 100).alias("low"), (F.max("score") * percent[1] / 100).alias("high"),
                                                F.collect_set("score").alias("below"))
        groups = _with_windows(groups, windows)
        found = _best(_reads(groups, blocks, width), groups, blocks, width, negatives, percent)
    best = best.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("below"))
    return (best.join(found, ["anchor_id", "below"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("below").alias("positive_score"),
                    F.col("score").alias("negative_score")))
