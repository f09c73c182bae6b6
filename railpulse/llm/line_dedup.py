"""Lines that many documents share, found through sorted runs of line hashes.

The index counts, for each line, the documents that hold it.  A batch of
documents is counted on its own, anti-joined with the runs, which leaves out the
lines that a run already knows to be common, and stored as one more run.  Runs
are bucketed and sorted by hash, so these joins merge without moving the runs.
Once a level holds several runs they are compacted into one of the next level.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators.joins import bounded_broadcast
from railpulse.session import run_folder

# Runs of one level that are compacted into one of the next.
FAN = 2
BATCHES = 4

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TRIMMED = " \t\n\x0b\f\r"
# Two hashes together tell lines apart, however many there are.
LINE = ["line", "line_check"]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    # Translating is slow, so it is left to texts with other capitals, which lower() would change as well.
    others = (F.octet_length(text) > F.char_length(text)) & text.rlike(r"[\p{javaUpperCase}\p{Lt}&&[^A-Z]]")
    return F.when(others, F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))


def lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_keys(text: Column, min_length: int) -> Column:
    """For each line, the hashes of its key: the line without outer white space and in lower case; null for shorter keys."""
    # One step at a time, as a step's result would be worked out again at each of its uses within a lambda.
    keys = F.transform(F.transform(lines(text), lambda line: F.btrim(line, F.lit(TRIMMED))), lower_ascii)
    return F.transform(keys, lambda key: F.when(F.char_length(key) >= min_length, F.struct(F.xxhash64(key).alias(LINE[0]), F.hash(key).alias(LINE[1]))))


@dataclass
class LineRuns:
    """Runs of ``line, line_check, documents``, by level; lines in ``min_documents`` documents are common."""

    spark: SparkSession
    min_documents: int
    levels: list[list[str]] = field(default_factory=list)

    def __post_init__(self):
        self.folder = run_folder(self.spark, "line_runs")
        self.buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _store(self, counts: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (counts.write.format("parquet").option("path", f"{self.folder}/{name}")
         .bucketBy(self.buckets, *LINE).sortBy(*LINE).saveAsTable(name))
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def _merged(self, names: list[str]) -> DataFrame:
        """Runs added up by merge joins; the first two are sorted alike, so their rows don't move."""
        first, *others = (self.spark.table(name) for name in names)
        for n, other in enumerate(others):
            more = other.withColumnRenamed("documents", f"more_{n}")
            first = first.join(more.hint("merge"), LINE, "full")
        counts = [F.coalesce(c, F.lit(0)) for c in first.columns if c not in LINE]
        return first.select(*LINE, sum(counts[1:], counts[0]).alias("documents"))

    def add(self, keys: DataFrame) -> None:
        """Count a batch, given as one row for each line of each of its documents."""
        counts = keys.groupBy(*LINE).agg(F.count("*").alias("documents"))
        for name in [n for level in self.levels for n in level]:
            common = self.spark.table(name).where(F.col("documents") >= self.min_documents)
            counts = counts.join(common.hint("merge"), LINE, "left_anti")
        self._store(counts, 0)
        for level, names in enumerate(self.levels):
            if len(names) >= FAN:
                self.levels[level] = []
                self._store(self._merged(names), level + 1)
                self._forget(names)

    def common(self) -> DataFrame:
        """``line, line_check`` of all common lines, stored apart from the runs."""
        names, path = [n for level in self.levels for n in level], f"{self.folder}/common"
        self._merged(names).where(F.col("documents") >= self.min_documents).select(*LINE).write.parquet(path)
        return self.spark.read.parquet(path)

    def _forget(self, names: list[str]) -> None:
        """Take tables out of the catalog; their files stay."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        self._forget([n for level in self.levels for n in level])
        self.levels = []


def without_common_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1, batches: int = BATCHES,
                         broadcast_rows: int = 200_000) -> DataFrame:
    """Each document without the lines that ``min_documents`` or more documents hold: ``doc_id, n_lines, n_dropped, text``.

    Lines are the same if they agree without outer ASCII white space and with
    A-Z in lower case; a common line goes from every document, the first one
    included.  Keys of fewer than ``min_length`` characters always stay.  A null
    or empty text has one empty line.  Rows that repeat an id, or have none, are
    documents of their own and each give a row.
    """
    docs = docs.select("doc_id", "text")
    index = LineRuns(docs.sparkSession, min_documents)
    keys = line_keys(F.col("text"), min_length)
    for k in range(batches):
        batch = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == k)
        index.add(batch.select(F.inline(F.array_compact(F.array_distinct(keys)))))
    common = bounded_broadcast(index.common(), broadcast_rows)
    index.close()
    # Equal rows lose the same lines, so the content itself is the key by which a row finds its common lines.
    row = [F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.xxhash64("doc_id", "text").alias("_text")]
    placed = docs.select(*row, F.posexplode(keys).alias("place", "key")).where("key is not null").select("_id", "_text", "place", "key.*")
    dropped = (placed.join(common, LINE, "left_semi").groupBy("_id", "_text")
               .agg(F.array_sort(F.collect_set("place")).alias("places")))
    # One flag for each line up to the last dropped one, so that long texts are cut in one pass.
    before = lambda k: F.when(k == 0, -1).otherwise(F.get("places", k - 1))
    flags = F.flatten(F.transform("places", lambda p, k: F.concat(F.array_repeat(F.lit(True), p - before(k) - 1), F.array(F.lit(False)))))
    dropped = dropped.select("_id", "_text", F.size("places").alias("n"), flags.alias("stays"))
    kept = F.filter(lines(F.col("text")), lambda line, k: F.coalesce(F.get("stays", k), F.lit(True)))
    return (docs.select("doc_id", "text", *row).join(dropped, ["_id", "_text"], "left")
            .select("doc_id", F.size(lines(F.col("text"))).cast("bigint").alias("n_lines"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n_dropped"),
                    F.when(F.col("n") > 0, F.array_join(kept, "\n")).otherwise(F.coalesce("text", F.lit(""))).alias("text")))
