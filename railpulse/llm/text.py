"""Arrow text columns as flat numpy arrays: slices of bounded size, word hashes and characters."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from railpulse.session import checkpoint_root

# Rows that a Python worker gets at a time; texts are long, and Spark's default of 10,000 would fill its memory.
BATCH_ROWS = 500
SLICE_BYTES = 1 << 18
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_random = np.random.default_rng(20240229)
_STEP = 0x9E3779B97F4A7C15
# A random value for each byte; A-Z share the values of a-z and white space counts as nothing.
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[WHITE_SPACE] = 0
CASED_VALUES = _BYTE_VALUES.copy()
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


def prepare(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Set the session up for an operator on texts: a checkpoint folder, and Arrow batches of ``rows`` unless they are smaller still."""
    checkpoint_root(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) < BATCH_ROWS:
        spark.conf.set(setting, rows)


def release_memory() -> None:
    """Give memory that this process has freed back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_STEP, SLICE_BYTES)
_INVERSE_POWERS = _powers(pow(_STEP, -1, 2**64), SLICE_BYTES)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes and row bounds for runs of rows of at most ``most`` bytes; a longer row comes alone.

    Null counts as the empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last
    release_memory()  # workers live on after the batch, often beside others


def span_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``values`` from one start to the next; zeros at its end don't count."""
    if len(values) <= SLICE_BYTES:
        return mixed(np.add.reduceat(values * _POWERS[: len(values)], starts) * _INVERSE_POWERS[starts])
    # One very long text: powers by distance from the run's start.
    at = np.arange(len(values)) - np.repeat(starts, np.diff(starts, append=len(values)))
    powers = _POWERS if at.max() < SLICE_BYTES else _powers(_STEP, int(at.max()) + 1)
    return mixed(np.add.reduceat(values * powers[at], starts))


def hashed_in_blocks(elements: np.ndarray, starts: np.ndarray, values) -> np.ndarray:
    """:func:`span_hashes` of ``values(elements)``, in blocks of whole runs so that the wide values stay small."""
    out, first = [np.zeros(0, np.uint64)], 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + SLICE_BYTES, "right")) - 1)
        end = starts[last] if last < len(starts) else len(elements)
        if last == len(starts) - 1 and len(elements) - starts[first] <= SLICE_BYTES:
            last, end = len(starts), len(elements)
        out.append(span_hashes(values(elements[starts[first] : end]), starts[first:last] - starts[first]))
        first = last
    return np.concatenate(out)


def word_hashes(data: np.ndarray, bounds: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word (split at white space) and each row's bounds in them.

    Words that differ only in the case of A-Z hash alike, unless ``values`` are :data:`CASED_VALUES`.
    """
    first = ~WHITE_SPACE[data]
    opens = first[bounds[:-1][bounds[:-1] < len(data)]]
    first[1:] &= WHITE_SPACE[data[:-1]]
    first[bounds[:-1][bounds[:-1] < len(data)]] = opens
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    head = starts[0]  # only white space comes before the first word
    return span_hashes(values[data[head:]], starts - head), np.searchsorted(starts, bounds)


def characters(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """As :func:`slices`, in code points instead of bytes."""
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.utf8_length(column), 0))]).astype(np.int64)
    row = 0
    for data, bounds in slices(column, most):
        last = row + len(bounds) - 1
        yield np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32), ends[row : last + 1] - ends[row]
        row = last
