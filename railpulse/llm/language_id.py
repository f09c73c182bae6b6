"""Language identification by unigram models over a fixed vocabulary of pieces.

Each language gives every piece a probability.  A word's probability is the sum
over all ways to cut it into pieces, which a forward pass over its characters
adds up; a text's score is the product over its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from railpulse.llm.text import hashed_in_blocks, mixed, prepare, slices

# Documents of each language that the probabilities are learnt from at most, taken in the order of a hash of their ids.
DOCUMENTS_PER_LANGUAGE = 1000
LONGEST_RUN = 48  # bytes of a word; longer ones are scored in parts, which keeps products within a double
SMOOTHING = 0.5
BLOCK_WORDS = 16384
SLICE = 1 << 22
BATCH_ROWS = 2000  # the more words at a time, the fewer are scored again

_LETTER = np.zeros(256, np.uint8)  # A-Z as a-z, all bytes of other scripts' characters, and 0 for the rest
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)
_MULTIPLIER = 0x9E3779B97F4A7C15


def _longer(h: np.ndarray, data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the ``width`` bytes from each place on, from those of one byte less."""
    n = max(0, len(data) - width + 1)
    return h[:n] * np.uint64(_MULTIPLIER) + data[width - 1 : width - 1 + n]


def _top(h: np.ndarray, bits: int) -> np.ndarray:
    return (h * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(64 - bits)


class Vocabulary:
    """The letter pieces of a SentencePiece model and all single bytes; a space opens a word."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto()
        proto.ParseFromString(model)
        pieces = {p.piece.lower().replace("▁", " ").encode() for p in proto.pieces if p.type == 1 and p.piece.strip("▁").isalpha()}
        self.by_width = []
        self.size = 256
        self.longest = max([1, *map(len, pieces)])
        for width in range(2, self.longest + 1):
            some = sorted(p for p in pieces if len(p) == width)
            keys = np.zeros(len(some), np.uint64)
            for c in np.frombuffer(b"".join(some), np.uint8).reshape(-1, width).T:
                keys = keys * np.uint64(_MULTIPLIER) + c
            order = np.argsort(keys)
            maybe = np.zeros(1 << 18, bool)
            maybe[_top(keys, 18)] = True
            self.by_width.append((width, keys[order], self.size + order, maybe))
            self.size += len(some)

    def pieces(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each width, the places in the flat ``words`` where pieces begin, and the pieces."""
        yield 1, np.arange(len(words)), words.astype(np.int64)
        word_end = np.repeat(ends, ends - starts)
        h = words.astype(np.uint64)
        for width, keys, ids, maybe in self.by_width:
            h = _longer(h, words, width)
            if not len(keys):
                continue
            at = np.flatnonzero(maybe[_top(h, 18)])
            at = at[at + width <= word_end[at]]
            k = np.minimum(np.searchsorted(keys, h[at]), len(keys) - 1)
            hit = keys[k] == h[at]
            yield width, at[hit], ids[k[hit]]


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of some rows as flat bytes with starts and ends, each word's number, and each row's bounds in them."""
    letters = _LETTER[data]
    opens = letters > 0
    first = opens.copy()
    first[1:] &= ~opens[:-1]
    rows = bounds[:-1][bounds[:-1] < len(data)]
    first[rows] = opens[rows]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint8), *(np.zeros(0, np.int64),) * 3, np.zeros(len(bounds), np.int64)
    size = np.add.reduceat(opens, starts, dtype=np.int64)
    # A run continues up to the next start, where only its first letters belong to it.
    parts = -(-size // LONGEST_RUN)
    if parts.max() > 1:
        extra = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        size = np.minimum(np.repeat(size, parts) - extra * LONGEST_RUN, LONGEST_RUN)
        starts = np.repeat(starts, parts) + extra * LONGEST_RUN
    values = lambda x: mixed(x.astype(np.uint64) + np.uint64(1)) * (x > 0)
    _, some, which = np.unique(hashed_in_blocks(letters, starts, values), return_index=True, return_inverse=True)
    size, begin = size[some] + 1, starts[some]
    ends = np.cumsum(size)
    flat = letters[np.repeat(begin - 1 - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
    flat[ends - size] = 32
    return flat, ends - size, ends, which, np.searchsorted(starts, bounds)


def log_probabilities(vocabulary: Vocabulary, table: np.ndarray, flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Logarithm of each word's summed probability in each language (the columns of ``table``)."""
    if len(starts) > BLOCK_WORDS:  # blocks whose forward table stays in the processor's cache
        cuts = range(0, len(starts), BLOCK_WORDS)
        return np.concatenate([log_probabilities(vocabulary, table, flat[starts[k] : ends[min(k + BLOCK_WORDS, len(starts)) - 1]],
                                                 starts[k : k + BLOCK_WORDS] - starts[k], ends[k : k + BLOCK_WORDS] - starts[k]) for k in cuts])
    # forward[i] is the chance of the letters from a word's start up to place i; words stand one place apart.
    word = np.repeat(np.arange(len(starts)), ends - starts)
    forward = np.zeros((len(flat) + len(starts), table.shape[1]))
    forward[starts + np.arange(len(starts))] = 1
    depth = np.arange(len(flat)) - starts[word]
    found = [(at + word[at], np.full(len(at), width, np.int64), ids, depth[at] + width) for width, at, ids in vocabulary.pieces(flat, starts, ends)]
    at, width, ids, end = (np.concatenate(c) for c in zip(*found))
    turn = end * (vocabulary.longest + 1) + width
    order = np.argsort(turn.astype(np.int16 if (LONGEST_RUN + 2) * (vocabulary.longest + 1) < 1 << 15 else np.int64), kind="stable")
    at, ids, step = at[order], ids[order], turn[order]
    cuts = np.flatnonzero(np.diff(step, prepend=-1))
    for a, b in zip(cuts, np.append(cuts[1:], len(step))):
        # All pieces of one width that end at one depth belong to different words.
        begin = at[a:b]
        forward[begin + step[a] % (vocabulary.longest + 1)] += forward[begin] * table[ids[a:b]]
    return np.log(forward[ends + np.arange(len(starts))])


def language_model(docs: DataFrame, model_file: str):
    """Languages, and a column function from a text to ``struct<lang: string, score: double>``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows with a null among them
    teach nothing.  A piece's probability in a language is its share of all
    occurrences of pieces there.  The score is the language's probability among
    the learnt ones.
    """
    prepare(docs.sparkSession, BATCH_ROWS)
    with open(model_file, "rb") as file:
        model = file.read()
    vocabulary = Vocabulary(model)
    known = docs.where("doc_id is not null and lang is not null and text is not null").select("doc_id", "lang")
    # Hashes are spread evenly, so the lowest ones lie under a bound that follows from a language's rows; only these are ranked.
    share = F.least(F.lit(1.0), F.lit(2.0 * DOCUMENTS_PER_LANGUAGE) / F.col("rows"))
    low = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("low")
    place = Window.partitionBy("lang").orderBy("low", "doc_id")
    known = (known.select("*", low).join(known.groupBy("lang").agg(F.count("*").alias("rows")), "lang").where(F.col("low") < share * (1 << 30))
             .withColumn("k", F.row_number().over(place)).where(F.col("k") <= DOCUMENTS_PER_LANGUAGE).select("doc_id", "lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                n = total.setdefault(lang, np.zeros(vocabulary.size))
                for data, bounds in slices(texts):
                    flat, starts, ends, which, _ = words(data, bounds)
                    times = np.repeat(np.bincount(which, minlength=len(starts)), ends - starts)
                    for _, at, ids in vocabulary.pieces(flat, starts, ends):
                        n += np.bincount(ids, times[at], vocabulary.size)
        for lang, n in total.items():
            used = np.flatnonzero(n)
            yield pa.record_batch({"lang": [lang] * len(used), "piece": pa.array(used, pa.int32()), "n": pa.array(n[used])})

    sample = docs.select("doc_id", "text", "lang").join(F.broadcast(known), ["doc_id", "lang"], "left_semi").select("lang", "text")
    counts = (sample.mapInArrow(count, "lang string, piece int, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
              .toArrow().to_pydict())
    langs = sorted(set(counts["lang"]))
    table = np.full((vocabulary.size, len(langs)), SMOOTHING)
    for lang, piece, n in zip(*counts.values()):
        table[piece, langs.index(lang)] += n
    table /= table.sum(axis=0)

    def identify(texts: pa.Array) -> pa.Array:
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for data, bounds in slices(texts, SLICE):
            flat, starts, ends, which, rows = words(data, bounds)
            each = log_probabilities(vocabulary, table, flat, starts, ends)[which] if len(starts) else np.zeros((0, len(langs)))
            total = np.concatenate([np.zeros((1, len(langs))), np.cumsum(each, axis=0)])
            odds = total[rows[1:]] - total[rows[:-1]]
            chance = np.exp(odds - odds.max(axis=1, keepdims=True))
            best.append(odds.argmax(axis=1))
            score.append(chance.max(axis=1) / chance.sum(axis=1))
        names = pa.array(langs, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(score))], ["lang", "score"])

    return langs, F.arrow_udf(identify, "struct<lang: string, score: double>")


def identified(docs: DataFrame, training: DataFrame, model_file: str) -> DataFrame:
    """Each document's language: ``doc_id, lang_pred, score``; ``und`` with score 0 where no letter stands or nothing was learnt.

    Every row gets a result, also where ids repeat or are null.
    """
    langs, identify = language_model(training, model_file)
    if not langs:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.select("doc_id", lettered.alias("lettered"), identify("text").alias("p"))
            .select("doc_id", F.when(F.col("lettered"), F.col("p.lang")).otherwise("und").alias("lang_pred"),
                    F.when(F.col("lettered"), F.col("p.score")).otherwise(0.0).alias("score")))
