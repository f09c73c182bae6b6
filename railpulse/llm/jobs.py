"""One job per corpus operator: ``job(spark, base_dir)`` over ``<base_dir>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import (decontamination, exact_dedup, language_id, line_dedup, masked_lm, near_dedup, periodic_runs, personal_data,
                           pieces, quality, token_rollup, url_filter)

# Sections of sites that the corpus takes (allow) or leaves out (block); the longest that fits a URL decides.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items, and longer parts of them, in documents with at most a tenth of the characters edited."""
    return decontamination.contaminated_passages(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents, characters and tokens by source, language and tokenizer version."""
    return token_rollup.token_totals(read(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def pseudo_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well a two-sided character model, learnt from all documents, predicts each of them."""
    return masked_lm.pseudo_likelihood(read(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learnt from labelled ones that aren't held out."""
    return quality.scored(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_dedup.near_duplicates(read(spark, base_dir, "documents"))


def piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's number of pieces, with digests of its ids and of the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = pieces.decode(pieces.encode(read(spark, base_dir, "documents").select("doc_id", "text"), model), model)
    return docs.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages the site rules allow and block."""
    rows = [F.struct(*(F.lit(v).alias(c) for v, c in zip(rule, ("host", "path", "verdict")))) for rule in SITE_RULES]
    rules = spark.range(1).select(F.inline(F.array(*rows)))
    return url_filter.judged(read(spark, base_dir, "pages"), rules)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with the same text up to white space."""
    return exact_dedup.exact_duplicates(read(spark, base_dir, "documents"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of each document's exact matches by kind, their digest, and all spans as ``kind:begin:end``."""
    found = personal_data.personal_data(read(spark, base_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    of_kind = lambda kind: F.filter("exact", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(k)).cast("bigint").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("exact"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language, learnt from documents that aren't held out."""
    docs = read(spark, base_dir, "documents")
    found = language_id.identified(docs, docs.where(~quality.held_out()), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", quality.held_out().alias("held_out"), "lang_pred", "score")


def uncommon_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's number of lines and of those that ten or more documents share, with a digest of the text without these."""
    found = line_dedup.without_common_lines(read(spark, base_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, the run with most periods, and digests of all runs and of the text without them."""
    found = periodic_runs.periodic_runs(docs)
    # Fractions compare exactly by their cross products; of equal ones the first stays.
    best = F.reduce("runs", F.get("runs", F.lit(0)),
                    lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
