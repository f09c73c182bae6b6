"""Document scores by masked pseudo-likelihood.

A small network sees the two characters on either side of a position and
predicts the one between them.  A document's score is the sum of the
log-probabilities of all its characters, each predicted from both sides.

The network learns from the counts of all five-character windows of the corpus.
Each round, every part of that table trains a copy of the network on its windows
in proportion to their counts, and the copies' weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.text import characters, prepare

SYMBOLS = 64  # the edge of a text, all rare characters, and the 62 most frequent ones
EDGE, RARE = 0, 1
HIDDEN = 32
TRAINERS, ROUNDS, STEPS, BATCH, SPEED = 8, 6, 120, 1024, 0.01
SLICE = 1 << 20
_PLACES = np.arange(4) * SYMBOLS
_SHIFTS = (24, 18, 6, 0)  # of the four neighbours in a window's code; the character itself is at 12


def lowered(points: np.ndarray) -> np.ndarray:
    """Code points with A-Z in lower case and ASCII white space as plain spaces."""
    points = np.where((points >= 65) & (points <= 90), points + 32, points)
    return np.where((points >= 9) & (points <= 13), 32, points)


def symbol_table(alphabet: np.ndarray) -> np.ndarray:
    """The symbol of every code point."""
    table = np.full(0x110000, RARE, np.uint8)
    table[alphabet] = np.arange(len(alphabet)) + 2
    return table[lowered(np.arange(0x110000))]


def windows(points: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The code of the window around each character: five symbols of six bits, cut off at the text's edges."""
    # Two edge symbols stand around each row.
    place = np.repeat(2 * np.arange(1, len(bounds)), np.diff(bounds)) + np.arange(len(points))
    spread = np.full(len(points) + 2 * len(bounds), EDGE, np.int32)
    spread[place] = table[points]
    code = spread[:-4]
    for step in range(1, 5):
        code = code << 6 | spread[step : len(spread) - 4 + step]
    return code[place - 2]


def fresh() -> dict[str, np.ndarray]:
    random = np.random.default_rng(7)
    return {"e": random.normal(0, 0.3, (4 * SYMBOLS, HIDDEN)).astype(np.float32), "h": np.zeros(HIDDEN, np.float32),
            "w": random.normal(0, 0.2, (HIDDEN, SYMBOLS)).astype(np.float32), "b": np.zeros(SYMBOLS, np.float32)}


def packed(net: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([v.ravel() for v in net.values()]).astype(np.float64)


def unpacked(flat) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for k, v in fresh().items():
        out[k] = np.asarray(flat[at : at + v.size], np.float32).reshape(v.shape)
        at += v.size
    return out


def _neighbours(codes: np.ndarray) -> np.ndarray:
    return np.stack([codes >> s & 63 for s in _SHIFTS], axis=1) + _PLACES


def log_probabilities(net: dict[str, np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden layer and log-probability of every symbol in the middle of each window."""
    hidden = np.tanh(net["e"][_neighbours(codes)].sum(axis=1) + net["h"])
    out = hidden @ net["w"] + net["b"]
    out -= out.max(axis=1, keepdims=True)
    return hidden, out - np.log(np.exp(out).sum(axis=1, keepdims=True))


def trained(net: dict[str, np.ndarray], codes: np.ndarray, counts: np.ndarray, seed: int) -> dict[str, np.ndarray]:
    """The network after some steps of Adam on windows drawn in proportion to their counts."""
    random, ends = np.random.default_rng(seed), np.cumsum(counts)
    mean = {k: np.zeros_like(v) for k, v in net.items()}
    square = {k: np.zeros_like(v) for k, v in net.items()}
    for t in range(1, STEPS + 1):
        batch = codes[np.searchsorted(ends, random.integers(0, ends[-1], BATCH), "right")]
        hidden, out = log_probabilities(net, batch)
        wrong = np.exp(out)
        wrong[np.arange(BATCH), batch >> 12 & 63] -= 1
        wrong /= BATCH
        back = (wrong @ net["w"].T) * (1 - hidden**2)
        inputs = np.zeros_like(net["e"])
        np.add.at(inputs, _neighbours(batch), back[:, None, :])
        slope = {"e": inputs, "h": back.sum(axis=0), "w": hidden.T @ wrong, "b": wrong.sum(axis=0)}
        for k in net:
            mean[k] = 0.9 * mean[k] + 0.1 * slope[k]
            square[k] = 0.99 * square[k] + 0.01 * slope[k] ** 2
            net[k] = net[k] - SPEED * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.99**t)) + 1e-8)
    return net


class Scorer:
    """Log-probabilities of windows; the network runs once for each new pair of sides and a bounded number is kept."""

    MOST = 1 << 18

    def __init__(self, net: dict[str, np.ndarray]):
        self.net, self.n = net, 0
        self.place = np.full(1 << 24, -1, np.int32)
        self.table = np.empty((self.MOST, SYMBOLS), np.float32)

    def scores(self, codes: np.ndarray) -> np.ndarray:
        parts = [self._scores(codes[k : k + self.MOST]) for k in range(0, len(codes), self.MOST)]
        return np.concatenate([*parts, np.zeros(0, np.float32)])

    def _scores(self, codes: np.ndarray) -> np.ndarray:
        sides = codes >> 18 << 12 | codes & 4095
        new = np.unique(sides[self.place[sides] < 0])
        if self.n + len(new) > self.MOST:
            self.place[:], self.n = -1, 0
            new = np.unique(sides)
        for k in range(0, len(new), 4096):
            some = new[k : k + 4096]
            self.place[some] = np.arange(self.n, self.n + len(some))
            self.table[self.n : self.n + len(some)] = log_probabilities(self.net, some >> 12 << 18 | some & 4095)[1]
            self.n += len(some)
        return self.table[self.place[sides], codes >> 12 & 63]


def alphabet_of(docs: DataFrame) -> np.ndarray:
    """The most frequent characters of all texts, most frequent first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0x110000, np.int64)
        for batch in batches:
            for points, _ in characters(batch.column(0)):
                part = np.bincount(lowered(points))
                total[: len(part)] += part
        used = np.flatnonzero(total)
        yield pa.record_batch({"c": pa.array(used, pa.int32()), "n": pa.array(total[used])})
    rows = (docs.select("text").mapInArrow(count, "c int, n bigint").groupBy("c").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "c").limit(SYMBOLS - 2).collect())
    return np.array([r.c for r in rows], np.uint32)


def window_counts(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """How often each window stands in the corpus: ``code, n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, np.int32), np.zeros(0, np.int64)
        for batch in batches:
            for points, bounds in characters(batch.column(0), 4 * SLICE):
                more, n = np.unique(windows(points, bounds, table), return_counts=True)
                both, at = np.unique(np.concatenate([codes, more]), return_inverse=True)
                codes, counts = both, np.bincount(at, np.concatenate([counts, n]), len(both)).astype(np.int64)
        yield pa.record_batch({"code": pa.array(codes, pa.int32()), "n": pa.array(counts)})
    return docs.select("text").mapInArrow(count, "code int, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


def fitted(counts: DataFrame) -> np.ndarray:
    """Weights of a network trained on ``code, n``, as one flat array."""
    parts = counts.repartition(TRAINERS, "code").checkpoint()
    weights = packed(fresh())
    for turn in range(ROUNDS):
        def train(batches: Iterator[pa.RecordBatch], start=weights, turn=turn) -> Iterator[pa.RecordBatch]:
            table = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
            if sum(len(c) for c, _ in table):
                codes, n = (np.concatenate(x) for x in zip(*table))
                order = np.argsort(codes)
                net = trained(unpacked(start), codes[order], n[order], turn)
                yield pa.record_batch({"n": pa.array([n.sum()], pa.int64()), "net": pa.array([packed(net)], pa.list_(pa.float64()))})
        nets = parts.mapInArrow(train, "n bigint, net array<double>").collect()
        if nets:
            weights = np.average([r.net for r in nets], axis=0, weights=[r.n for r in nets])
    return weights


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """Each document's score: ``doc_id, n_chars, log_likelihood, mean_log_likelihood``.

    ``log_likelihood`` sums the natural logarithms of the characters'
    probabilities and ``mean_log_likelihood`` divides them by their number, so
    that texts of any length compare; higher is more like the corpus.  A null or
    empty text has the sum 0 and no mean.  All rare characters share one symbol.
    Every row gets its score, also where ids repeat or are null.
    """
    prepare(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    table = symbol_table(alphabet_of(docs))
    weights = fitted(window_counts(docs, table))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(unpacked(weights))
        for texts in batches:
            sums = []
            for points, bounds in characters(texts):
                total = np.concatenate([[0], np.cumsum(scorer.scores(windows(points, bounds, table)), dtype=float)])
                sums.append(total[bounds[1:]] - total[bounds[:-1]])
            yield pa.array(np.concatenate([*sums, np.zeros(0)]))

    n = F.coalesce(F.length("text"), F.lit(0)).cast("bigint")
    return (docs.select("doc_id", n.alias("n_chars"), F.arrow_udf(score, "double")("text").alias("log_likelihood"))
            .withColumn("mean_log_likelihood", F.expr("try_divide(log_likelihood, n_chars)")))
