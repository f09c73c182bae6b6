"""SentencePiece encoding and decoding in numpy, for BPE models with byte fallback.

Pieces never cross from a word into the next word's leading spaces, so words
merge independently.  All different words of a slice lie in one flat array of
symbols.  In each round every word merges its pair of lowest rank, leftmost
first, and the array closes up, until no pair is left anywhere.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from railpulse.llm.text import hashed_in_blocks, mixed, prepare, slices

SPACE = 0x2581  # the character that stands for a space in pieces
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
NONE = np.iinfo(np.int32).max  # the rank of a pair that doesn't merge
# The more words at a time, the fewer are merged again, but the more memory a worker takes.
SLICE = 1 << 20
BATCH_ROWS = 500


def _slot(key: np.ndarray) -> np.ndarray:
    return (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


class Pieces:
    """Lookup tables of one model."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm, kinds = proto.normalizer_spec, {p.type for p in proto.pieces}
        if (proto.trainer_spec.model_type != model_pb2.TrainerSpec.BPE or not proto.trainer_spec.byte_fallback
                or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix
                or not norm.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix
                or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}):
            raise ValueError("the model must be BPE with byte fallback, no normalisation and only plain pieces")
        self.size = len(proto.pieces)
        self.end = next(i for i, p in enumerate(proto.pieces) if p.piece == (proto.trainer_spec.eos_piece or "</s>"))
        ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        if any("▁" in p.lstrip("▁") for p in ids):
            raise ValueError("a piece reaches from one word into the next")
        # Characters that stand in pieces but aren't pieces themselves get numbers after the pieces.
        symbols = dict(ids)
        for c in sorted({c for p in ids for c in p} - set(ids)):
            symbols[c] = self.size + len(symbols) - len(ids)
        self.bytes = np.array([next((i for i, p in enumerate(proto.pieces) if p.piece == f"<0x{b:02X}>"), -1) for b in range(256)])
        self.symbol = np.full(0x110000, -1, np.int64)
        for s, i in symbols.items():
            if len(s) == 1:
                self.symbol[ord(s)] = i
        self.letters = {i: s for s, i in symbols.items() if i >= self.size}
        # A pair's rank is the place of the joined piece's score; equal scores share a rank.
        score = {p: -proto.pieces[i].score for p, i in ids.items()}
        place = {s: k for k, s in enumerate(sorted(set(score.values())))}
        pairs = sorted((symbols[p[:k]] << 20 | symbols[p[k:]], place[score[p]], i) for p, i in ids.items()
                       for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols)
        self.pair, self.rank, self.joined = (np.array(c, np.int64) for c in zip(*pairs))
        # Most pairs join to nothing; a table of bits by hash turns them away before the search.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[_slot(self.pair)] = True
        spelt = [b"" if p.type == CONTROL else bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else
                 " ⁇ ".encode() if p.type == UNKNOWN else p.piece.replace("▁", " ").encode() for p in proto.pieces]
        self.spelt = np.frombuffer(b"".join(spelt), np.uint8)
        self.spelt_end = np.cumsum([len(s) for s in spelt])
        self.spelt_size = np.diff(self.spelt_end, prepend=0)

    def ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols and the piece that it makes."""
        rank, piece = np.full(len(left), NONE, np.int64), np.zeros(len(left), np.int64)
        key = left << 20 | right
        some = np.flatnonzero(self.maybe[_slot(key)] & (left >= 0) & (right >= 0))
        at = np.minimum(np.searchsorted(self.pair, key[some]), len(self.pair) - 1)
        hit = self.pair[at] == key[some]
        some, at = some[hit], at[hit]
        rank[some], piece[some] = self.rank[at], self.joined[at]
        return rank, piece

    def merged(self, points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of words given as code points, and the number of ids of each word."""
        known = self.symbol[points]
        symbol = np.where(known >= 0, known, -1 - points.astype(np.int64))
        word = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(points)))
        rank, piece = np.full(len(symbol), NONE, np.int64), np.zeros(len(symbol), np.int64)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner], piece[inner] = self.ranked(symbol[inner], symbol[inner + 1])
        done = []
        while len(symbol):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            size = np.diff(first, append=len(word))
            low = np.repeat(np.minimum.reduceat(rank, first), size)
            open_ = low < NONE
            if not open_.all():
                done.append((word[~open_], symbol[~open_]))
                symbol, word, rank, piece, low = (a[open_] for a in (symbol, word, rank, piece, low))
                if not len(symbol):
                    break
            at = self._chosen(symbol, word, rank, piece, low)
            symbol[at] = piece[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            new = np.cumsum(keep)[at] - 1
            symbol, word, rank, piece = (a[keep] for a in (symbol, word, rank, piece))
            # Only pairs with a new symbol have changed.
            changed = np.zeros(len(symbol), bool)
            changed[new] = changed[new[new > 0] - 1] = True
            again = np.flatnonzero(changed)
            last = (again + 1 == len(word)) | (word[again] != word[np.minimum(again + 1, len(word) - 1)])
            rank[again[last]] = NONE
            again = again[~last]
            rank[again], piece[again] = self.ranked(symbol[again], symbol[again + 1])
        word, symbol = (np.concatenate(c) for c in zip(*done)) if done else (np.zeros(0, np.int64),) * 2
        order = np.argsort(word, kind="stable")
        return self._with_bytes(word[order], symbol[order], len(starts))

    def _chosen(self, symbol, word, rank, piece, low) -> np.ndarray:
        """Where each word merges in this round: its lowest pairs from the left, without overlap.

        A merge can make a pair that ranks even lower and so comes before the
        word's other merges; these then wait for a later round.
        """
        at = np.flatnonzero(rank == low)
        run = np.diff(at, prepend=-2) != 1
        index = np.arange(len(at))
        at = at[(index - np.maximum.accumulate(np.where(run, index, 0))) % 2 == 0]
        more = np.zeros(len(at), bool)
        more[1:] = word[at[1:]] == word[at[:-1]]
        if not more.any():
            return at
        made, r = piece[at], rank[at]
        end = len(symbol) - 1
        left, right = np.maximum(at - 1, 0), np.minimum(at + 2, end)
        before = symbol[left]
        joined = np.flatnonzero(np.diff(at, prepend=-9) == 2)
        before[joined] = made[joined - 1]
        lower = ((self.ranked(before, made)[0] <= r) & (at > 0) & (word[left] == word[at])
                 | (self.ranked(made, symbol[right])[0] <= r) & (at + 2 <= end) & (word[right] == word[at]))
        passed = np.cumsum(lower) - lower  # such merges to the left, in any word
        start = np.maximum.accumulate(np.where(more, 0, index[: len(at)]))
        return at[passed == passed[start]]

    def _with_bytes(self, word: np.ndarray, symbol: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        odd = (symbol < 0) | (symbol >= self.size)
        if odd.any():
            spelt = [(chr(-1 - s) if s < 0 else self.letters[s]).encode() for s in symbol[odd].tolist()]
            times = np.ones(len(symbol), np.int64)
            times[odd] = [len(s) for s in spelt]
            word, symbol, odd = (np.repeat(a, times) for a in (word, symbol, odd))
            symbol[odd] = self.bytes[np.frombuffer(b"".join(spelt), np.uint8)]
        return symbol, np.bincount(word, minlength=words)

    def encoded(self, texts: pa.Array) -> pa.Array:
        """Lists of ids, each with the end id last."""
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for data, bounds in slices(texts, SLICE):
            rows = [data[a:b].tobytes().decode() for a, b in zip(bounds[:-1], bounds[1:])]
            text = "".join("▁" + r if r else "" for r in rows).replace(" ", "▁")
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            ends = np.cumsum([len(r) + 1 if r else 0 for r in rows])
            opens = points == SPACE
            opens[1:] &= points[:-1] != SPACE
            opens[ends[:-1][ends[:-1] < len(points)]] = True  # a row starts with its own space, whatever came before
            starts = np.flatnonzero(opens)
            flat, counts, n = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
            if len(starts):
                # Equal words are merged once; 64-bit hashes tell words apart.
                hashes = hashed_in_blocks(points, starts, lambda p: mixed(p.astype(np.uint64) + np.uint64(1)))
                _, some, which = np.unique(hashes, return_index=True, return_inverse=True)
                size = np.diff(starts, append=len(points))
                place = _runs(starts[some], size[some])
                flat, counts = self.merged(points[place], np.cumsum(size[some]) - size[some])
                n = counts[which]
                flat = flat[_runs((np.cumsum(counts) - counts)[which], n)]
            total = np.concatenate([[0], np.cumsum(n)])[np.searchsorted(starts, np.concatenate([[0], ends]))]
            ids.append(np.insert(flat, total[1:], self.end).astype(np.int32))
            sizes.append(np.diff(total) + 1)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], *map(np.cumsum, [np.concatenate(sizes)])]), pa.int32()),
                                        pa.array(np.concatenate(ids), pa.int32()))

    def decoded(self, ids: pa.Array) -> pa.Array:
        """Texts of lists of ids; null for a null list."""
        out: list[str | None] = []
        for k in range(0, len(ids), 512):
            part = ids.slice(k, 512)
            flat = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            size = self.spelt_size[flat]
            data = self.spelt[_runs(self.spelt_end[flat] - size, size)].tobytes()
            rows = np.concatenate([[0], np.cumsum(part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            ends = np.concatenate([[0], np.cumsum(size)])[rows]
            for null, a, b in zip(part.is_null().to_pylist(), ends[:-1], ends[1:]):
                text = data[a:b].decode(errors="replace")
                out.append(None if null else text[1:] if text[:1] == " " else text)
        return pa.array(out, pa.string())


def _runs(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``size`` of them, one run after another."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def _model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """The documents with ``ids``, the piece ids of ``text`` and the end id; a null text is encoded as an empty one.

    A column ``ids`` of the input is replaced; the others stay.
    """
    prepare(docs.sparkSession, BATCH_ROWS)
    model = _model(model_file)
    return docs.withColumn("ids", F.arrow_udf(lambda texts: _pieces(model).encoded(texts), "array<int>")("text"))


def decode(docs: DataFrame, model_file: str) -> DataFrame:
    """The documents with ``decoded``, the text that ``ids`` spell; bytes that aren't UTF-8 become U+FFFD."""
    prepare(docs.sparkSession, BATCH_ROWS)
    model = _model(model_file)
    return docs.withColumn("decoded", F.arrow_udf(lambda ids: _pieces(model).decoded(ids), "string")("ids"))
