"""Text quality learnt from preferences: a Bradley-Terry model on counted features.

Each document has a worth, a weighted sum of features of its text, and the
chance that a good document beats a poor one is the logistic function of the
difference between their worths.  The weights come from pairs of labelled
documents.  The cut between good and poor is a quantile of the worths: as many
fall below it as are labelled poor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.text import prepare, slices, word_hashes

# Labelled documents that the model is fitted on at most, taken in the order of a hash of their ids.
TRAINING_DOCUMENTS = 20_000
PAIRS = 200_000
CUT = 0.3  # the score at the quantile
PENALTY = 1e-3

_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t\x0b\x0c", ".,", "!?", "|",
            "#$%&*", "'\"()[]{}<>", "-_+=/\\:;@^~`"]
_CLASS = np.full(256, len(_CLASSES), np.uint8)  # the last class: bytes outside ASCII and control characters
for _k, _characters in enumerate(_CLASSES):
    _CLASS[list(_characters.encode())] = _k
_KINDS = len(_CLASSES) + 1
FEATURES = _KINDS + 6


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of character classes, lengths, and how much its words repeat."""
    out = [np.zeros((0, FEATURES))]
    for data, bounds in slices(texts):
        n = len(bounds) - 1
        size = np.diff(bounds)
        kinds = np.bincount(np.repeat(np.arange(n) * _KINDS, size) + _CLASS[data], minlength=n * _KINDS).reshape(n, _KINDS)
        words, ends = word_hashes(data, bounds)
        count = np.diff(ends)
        same = np.concatenate([[0], np.cumsum(words[1:] == words[:-1]), [0]]) if len(words) else np.zeros(1)
        again = np.array([same[max(a, b - 1)] - same[a] for a, b in zip(ends[:-1], ends[1:])])
        distinct, top, pairs = np.zeros(n), np.zeros(n), np.zeros(n)
        for k, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
            if b > a:
                _, times = np.unique(words[a:b], return_counts=True)
                distinct[k], top[k] = len(times), times.max()
                pairs[k] = len(np.unique(words[a : b - 1] * np.uint64(3) + words[a + 1 : b])) + 1
        many = np.maximum(count, 1)
        # Repeats grow with length even in good prose, so distinct words count against a power of the length.
        out.append(np.column_stack([np.sqrt(kinds / np.maximum(size, 1)[:, None]), np.log1p(size), size / many / 10,
                                    np.sqrt(again / many), np.log(np.maximum(distinct, 1)) - 0.8 * np.log(many),
                                    np.sqrt(top / many), pairs / many]))
    return np.concatenate(out)


def fitted(x: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and the worth at the cut.  Without documents of both kinds there is no preference, and all weights are 0."""
    if good.all() or not good.any():
        return np.zeros(FEATURES), 0.0
    scale = x.std(axis=0) + 1e-6
    random = np.random.default_rng(11)
    better, worse = (random.choice(np.flatnonzero(g), PAIRS) for g in (good, ~good))
    gap = (x[better] - x[worse]) / scale
    w = np.zeros(x.shape[1])
    for _ in range(12):  # Newton's method on the logistic loss of the differences
        p = 1 / (1 + np.exp(-np.clip(gap @ w, -30, 30)))
        slope = gap.T @ (1 - p) / PAIRS - PENALTY * w
        w += np.linalg.solve((gap * (p * (1 - p))[:, None]).T @ gap / PAIRS + PENALTY * np.eye(len(w)), slope)
    w /= scale
    return w, float(np.quantile(x @ w, 1 - good.mean()))


def quality_model(docs: DataFrame, labels: DataFrame):
    """A column function from a text to its quality, 0 to 1, where 0.3 and more means good.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor).  At most
    ``TRAINING_DOCUMENTS`` of them are used.  Labels that are null, or that
    disagree about a document, are not.  With labels of one kind only, every
    text scores 0.3.
    """
    prepare(docs.sparkSession)
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other")
             .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))

    def measure(texts: pa.Array) -> pa.Array:
        return pa.array(list(features(texts)), pa.list_(pa.float64()))

    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .select("doc_id", "quality", F.arrow_udf(measure, "array<double>")("text").alias("x")).toArrow())
    rows = rows.sort_by("doc_id")
    x = np.array(rows["x"].to_pylist(), float).reshape(-1, FEATURES)
    weights, cut = fitted(x, rows["quality"].to_numpy() == 1)

    def score(texts: pa.Array) -> pa.Array:
        worth = np.clip(features(texts) @ weights - cut, -30, 30)
        return pa.array(1 / (1 + (1 - CUT) / CUT * np.exp(-worth)))

    return F.arrow_udf(score, "double")


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's quality: ``doc_id, held_out, score, predicted``; labels of held-out documents are not learnt from.

    Null counts as the empty text; every row is scored.
    """
    score = quality_model(docs, labels.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= CUT).cast("int")))
