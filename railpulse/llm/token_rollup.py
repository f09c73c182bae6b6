"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are sums, so an arriving document adds its counts, a deleted one
subtracts them, and a revised one does both.  Each batch is summed before it is
stored, and counts once however often it is committed.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.text import prepare
from railpulse.session import run_folder

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
SUMS = ["n_docs", "n_chars", "n_tokens"]


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs},
                             special_tokens={})


def counted(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Each document's counts: ``doc_id, source, lang, tokenizer, n_docs, n_chars, n_tokens``.

    ``ranks_file`` holds a byte-level vocabulary, a base64 token and its rank in
    each line.  The tokenizer's version is the start of the file's SHA-256.  A
    null text counts as an empty one.
    """
    prepare(docs.sparkSession)
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def count(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks)
        return pa.array([len(encoding.encode_ordinary(t.as_py() or "")) for t in texts], pa.int64())

    return docs.select("doc_id", "source", "lang", F.lit(hashlib.sha256(ranks).hexdigest()[:12]).alias("tokenizer"),
                       F.lit(1).cast("bigint").alias("n_docs"), F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"),
                       F.arrow_udf(count, "bigint")("text").alias("n_tokens"))


def changes(before: DataFrame | None = None, after: DataFrame | None = None) -> DataFrame:
    """Signed counts of a batch: ``after`` alone inserts, ``before`` alone deletes, both together revise."""
    signed = [df.select(*KEYS, *(F.col(c) * sign for c in SUMS)).toDF(*KEYS, *SUMS)
              for df, sign in ((before, -1), (after, 1)) if df is not None]
    return signed[0] if len(signed) == 1 else signed[0].union(signed[1])


def commit(store: str, batch_id: str, signed: DataFrame) -> None:
    """Add a batch of signed counts to the totals in the folder ``store``, unless that batch already counts.

    The sums are written first, under a name of this attempt, and one row then
    makes the attempt count.  An attempt that breaks off leaves no trace in the
    totals; of two that both finish, the first by name counts.
    """
    attempt = uuid.uuid4().hex
    record = signed.sparkSession.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"))
    if batch_id in committed(signed.sparkSession, store):
        return
    (signed.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS)).withColumn("attempt", F.lit(attempt))
     .write.mode("append").parquet(f"{store}/changes"))
    record.coalesce(1).write.mode("append").parquet(f"{store}/commits")


def _commits(spark: SparkSession, store: str) -> DataFrame:
    empty = spark.createDataFrame([], "batch_id string, attempt string")
    try:
        found = spark.read.schema(empty.schema).parquet(f"{store}/commits")
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        found = empty
    return found.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def committed(spark: SparkSession, store: str) -> set[str]:
    """Ids of the batches that count."""
    return {r.batch_id for r in _commits(spark, store).collect()}


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Current totals: ``source, lang, tokenizer, n_docs, n_chars, n_tokens``; keys without documents are left out.

    Null is a source or language of its own.
    """
    return (spark.read.parquet(f"{store}/changes").join(_commits(spark, store), "attempt", "left_semi")
            .groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS)).where("n_docs <> 0"))


def token_totals(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Totals of a whole table, committed as the first batch of a new store."""
    store = run_folder(docs.sparkSession, "token_totals")
    commit(store, "initial", changes(after=counted(docs, ranks_file)))
    return totals(docs.sparkSession, store)
