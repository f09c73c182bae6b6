"""Exact duplicates, found through an index of text digests behind cuckoo filters.

The index holds the digest of every live document, dealt to buckets by digest,
and one cuckoo filter per bucket.  A new digest that its filter doesn't know is
new for certain; one that the filter may know is looked up in the stored
digests.  Cuckoo filters also forget: deleting the last document of a digest
takes its fingerprint out again.  A filter that runs full is built anew, larger,
from the bucket's stored digests.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.text import mixed
from railpulse.session import checkpoint_root

SLOTS = 4
# Swaps of fingerprints between their two bins before a filter counts as full.
MOST_ROUNDS = 200
BUCKET_DIGESTS = 100_000


@dataclass(frozen=True)
class DigestIndex:
    """``members``: doc_id, digest, bucket.  ``filters``: bucket, slots.  ``repeated``: digests met more than once."""

    members: DataFrame
    filters: DataFrame
    repeated: DataFrame


# --- one cuckoo filter: an array of bins with four 16-bit fingerprints each, 0 for a free slot


def places(digests) -> tuple[np.ndarray, np.ndarray]:
    """First bin (to be cut to the filter's size) and fingerprint of binary digests."""
    head = np.frombuffer(b"".join(d[:8] for d in digests), np.uint64)
    return (head & np.uint64(0xFFFFFFFF)).astype(np.int64), ((head >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)


def _other(bins: np.ndarray, prints: np.ndarray, table: np.ndarray) -> np.ndarray:
    return bins ^ ((mixed(prints.astype(np.uint64)) & np.uint64(len(table) - 1)).astype(np.int64))


def contains(table: np.ndarray, bins: np.ndarray, prints: np.ndarray) -> np.ndarray:
    bins = bins & (len(table) - 1)
    return ((table[bins] == prints[:, None]) | (table[_other(bins, prints, table)] == prints[:, None])).any(axis=1)


def insert(table: np.ndarray, bins: np.ndarray, prints: np.ndarray) -> bool:
    """Add fingerprints in place; False (and a spoilt table) if they don't fit."""
    bins, prints = bins & (len(table) - 1), prints.copy()
    random = np.random.default_rng(len(bins))
    for _ in range(MOST_ROUNDS):
        if not len(bins):
            return True
        order = np.argsort(bins, kind="stable")
        bins, prints = bins[order], prints[order]
        at = np.arange(len(bins))
        place = at - np.maximum.accumulate(np.where(np.diff(bins, prepend=-1) != 0, at, 0))
        free = table[bins] == 0
        fits = place < free.sum(axis=1)
        slot = np.argsort(~free[fits], axis=1, kind="stable")[np.arange(fits.sum()), place[fits]]
        table[bins[fits], slot] = prints[fits]
        bins, prints = bins[~fits], prints[~fits]
        # One leftover of each full bin takes the place of a fingerprint there; all then try their other bins.
        one = np.flatnonzero(np.diff(bins, prepend=-1) != 0)
        slot = random.integers(0, SLOTS, len(one))
        table[bins[one], slot], prints[one] = prints[one], table[bins[one], slot]
        bins = _other(bins, prints, table)
    return False


def delete(table: np.ndarray, bins: np.ndarray, prints: np.ndarray) -> None:
    """Take one copy of each fingerprint out, in place; all must have been inserted."""
    bins = bins & (len(table) - 1)
    for first, second, p in zip(bins, _other(bins, prints, table), prints):
        for b in (first, second):
            found = np.flatnonzero(table[b] == p)
            if len(found):
                table[b, found[0]] = 0
                break


def built(digests) -> np.ndarray:
    """A filter of these distinct digests, a third to two thirds full."""
    size = 1 << max(4, int(np.ceil(np.log2(len(digests) * 1.5 / SLOTS + 1))))
    while True:
        table = np.zeros((size, SLOTS), np.uint16)
        if insert(table, *places(digests)):
            return table
        size *= 2


# --- the index


def digests(docs: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, digest, bucket``: SHA-256 of the text with runs of white space as one space; null is empty."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return (docs.where("doc_id is not null").select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"))
            .withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")))


def _rebuilt(keys: DataFrame) -> DataFrame:
    def build(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": frame.bucket[:1], "slots": [built(frame.digest).tobytes()]})
    return keys.groupBy("bucket").applyInPandas(build, "bucket int, slots binary")


def _changed(filters: DataFrame, keys: DataFrame, change) -> DataFrame:
    """Filters after ``change(table, bins, prints)`` with each bucket's keys; slots null where it returned False."""
    def apply(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        if not len(new):
            return old
        slots = None
        if len(old):
            table = np.frombuffer(old.slots[0], np.uint16).reshape(-1, SLOTS).copy()
            if change(table, *places(new.digest)) is not False:
                slots = table.tobytes()
        return pd.DataFrame({"bucket": new.bucket[:1], "slots": pd.Series([slots], dtype=object)})
    return (filters.groupBy("bucket").cogroup(keys.groupBy("bucket"))
            .applyInPandas(apply, "bucket int, slots binary").checkpoint())


def _maybe_known(filters: DataFrame, keys: DataFrame) -> DataFrame:
    """Each key with ``hit``: whether its bucket's filter may know it."""
    def probe(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        hit = (contains(np.frombuffer(old.slots[0], np.uint16).reshape(-1, SLOTS), *places(new.digest))
               if len(old) and len(new) else False)
        return new.assign(hit=hit)
    return (filters.groupBy("bucket").cogroup(keys.groupBy("bucket"))
            .applyInPandas(probe, "digest binary, bucket int, copies long, hit boolean").checkpoint())


def with_inserted(index: DigestIndex | None, batch: DataFrame) -> DigestIndex:
    """The index with a batch of ``doc_id, digest, bucket`` rows added."""
    # Copies within the batch meet in a combining aggregate, however many there are.
    keys = batch.groupBy("digest", "bucket").agg(F.count("*").alias("copies"))
    if index is None:
        keys = keys.checkpoint()
        return DigestIndex(batch, _rebuilt(keys).checkpoint(), keys.where("copies > 1").select("digest"))
    keys = _maybe_known(index.filters, keys)
    known = keys.where("hit").join(index.members.select("digest"), "digest", "left_semi").select("digest").checkpoint()
    new = keys.join(known, "digest", "left_anti").select("digest", "bucket")
    filters = _changed(index.filters, new, insert)
    members = index.members.union(batch)
    full = filters.where("slots is null").select("bucket")
    if not full.isEmpty():
        stored = members.join(F.broadcast(full), "bucket", "left_semi").select("digest", "bucket").distinct()
        filters = filters.where("slots is not null").union(_rebuilt(stored)).checkpoint()
    return DigestIndex(members, filters, index.repeated.union(known).union(keys.where("copies > 1").select("digest")).distinct())


def with_deleted(index: DigestIndex, doc_ids: DataFrame) -> DigestIndex:
    """The index without the documents in ``doc_ids``; ids that it doesn't hold change nothing."""
    members = index.members.join(doc_ids.select("doc_id"), "doc_id", "left_anti").checkpoint()
    gone = (index.members.join(doc_ids.select("doc_id"), "doc_id", "left_semi").select("digest", "bucket").distinct()
            .join(members, "digest", "left_anti"))
    return replace(index, members=members, filters=_changed(index.filters, gone, delete))


def groups(index: DigestIndex) -> DataFrame:
    """Digests of two or more live documents: ``digest, keep_id, group_size``."""
    return (index.members.join(index.repeated, "digest", "left_semi").groupBy("digest")
            .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"))


def exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Each document with its group of equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are identical once each run of ASCII white space is
    one space; null counts as empty.  The smallest ``doc_id`` stays.  Rows that
    repeat an id each count and get a row; rows without an id are left out.
    The documents enter an empty index in ``batches``, as later arrivals would.
    """
    checkpoint_root(docs.sparkSession)
    rows = digests(docs.select("doc_id", "text"), 1).checkpoint()
    buckets = max(1, -(-rows.count() // BUCKET_DIGESTS))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int"))
    index = None
    for k in range(batches):
        index = with_inserted(index, rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == k))
    return (index.members.join(groups(index), "digest", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"), F.lower(F.hex("digest")).alias("text_sha256"))
            .withColumn("kept", F.col("doc_id") == F.col("keep_id"))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))
