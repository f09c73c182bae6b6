"""From raw documents to token ids: each stage's result is written as Parquet and read again by the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import decontamination, exact_dedup, near_dedup, pieces, quality
from railpulse.llm.jobs import read, tokenizer_file
from railpulse.operators.joins import bounded_broadcast
from railpulse.session import run_folder


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, a key of each row's own, written once, as rows read anew may be numbered otherwise."""
    if "row_key" in docs.columns:
        return docs
    folder = run_folder(spark, "corpus_rows")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def _one_of_each(docs: DataFrame, found: DataFrame, group: str) -> DataFrame:
    """``docs`` with one row of each group in ``found``, which names rows by ``doc_id``.

    The smallest document id stays, a row without an id only where the whole
    group has none, and the first of rows with the same id.
    """
    others = found.where("not kept").select(F.col("doc_id").alias("row_key"), F.col(group).alias("group")).checkpoint()
    members = others.union(others.select("group", "group").distinct())
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = docs.select("row_key", "doc_id").join(members, "row_key").groupBy("group").agg(F.min_by("row_key", order).alias("row_key"))
    dropped = members.join(first.select("row_key"), "row_key", "left_anti").select("row_key").checkpoint()
    return docs.join(bounded_broadcast(dropped, near_dedup.BROADCAST_IDS), "row_key", "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, each row with a key ``row_key`` for the stages that look for copies."""
    score = quality.quality_model(docs, read(spark, base_dir, "labels").where(~quality.held_out()))
    return docs.where(score("text") >= quality.CUT).withColumn("row_key", F.monotonically_increasing_id())


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of equal texts."""
    docs = _numbered(spark, docs)
    return _one_of_each(docs, exact_dedup.exact_duplicates(docs.select(F.col("row_key").alias("doc_id"), "text")), "keep_id")


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of near copies."""
    docs = _numbered(spark, docs)
    found = near_dedup.near_duplicates(docs.select(F.col("row_key").alias("doc_id"), "text"))
    return _one_of_each(docs, found, "component_id").drop("row_key")


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.without_contaminated(docs, read(spark, base_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document's piece ids, with the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = pieces.decode(pieces.encode(docs, model), model)
    return docs.select("doc_id", "lang", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("quality", good_quality),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmark),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs, folder = read(spark, base_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
