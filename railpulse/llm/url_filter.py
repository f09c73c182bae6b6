"""Allow and block verdicts for URLs from a list of canonical host and path prefixes.

Every URL stands for the pairs of a host suffix and a path prefix that could be
listed.  A blocked Bloom filter (all bits of a key lie in one 64-bit word, so a
test is one lookup) passes the few that may be, and an exact hash join with the
list removes the false ones.  Only Spark's own functions run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.operators.joins import bounded_broadcast

KEYS_PER_WORD = 4
BITS_PER_KEY = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def word_and_bits(host: Column, path: Column, words: int) -> tuple[Column, Column]:
    """The filter word of a key, and the bits that the key sets there."""
    h = F.xxhash64(host, path)
    one = [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright(h, 6 * k).bitwiseAND(63).cast("int"))
           for k in range(BITS_PER_KEY)]
    return F.pmod(F.xxhash64(host, path, F.lit(1)), F.lit(words)), reduce(Column.bitwiseOR, one)


def judged(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Each page's verdict: ``page_id, host, path, rule, verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains where the URL's path starts with the rule's.  The longest
    rule wins, of equally long ones the one with the longer host, then ``block``.
    ``rule`` is its host and path; a page that no rule fits has a null rule and is
    allowed.  Every row gets a verdict, also where ids repeat or are null.
    """
    rules = (rules.where("host is not null and path is not null and verdict is not null")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    labels = F.split("host", r"\.")
    n, lengths, depths = rules.agg(F.count("*"), F.collect_set(F.length("path")), F.collect_set(F.size(labels))).first()
    words = max(1, -(-n // KEYS_PER_WORD))
    word, bits = word_and_bits(F.col("host"), F.col("path"), words)
    bloom = rules.select(word.alias("word"), bits.alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("filter"))

    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    # Pages of one host and path share a verdict, so each such pair is looked up once.
    # Only suffixes of as many labels, and prefixes as long, as some rule has can be listed.
    suffixes = F.transform(F.filter(F.array(*map(F.lit, sorted(depths))).cast("array<int>"), lambda k: k <= F.size(labels)),
                           lambda k: F.array_join(F.slice(labels, -k, k), "."))
    prefixes = F.transform(F.filter(F.array(*map(F.lit, sorted(lengths))).cast("array<int>"), lambda k: k <= F.length("path")),
                           lambda k: F.substr(F.col("path"), F.lit(1), k))
    keys = (pages.select("host", "path").distinct()
            .select("host", "path", F.explode(suffixes).alias("key_host"), prefixes.alias("prefixes"))
            .select("host", "path", "key_host", F.explode("prefixes").alias("key_path")))
    word, bits = word_and_bits(F.col("key_host"), F.col("key_path"), words)
    possible = (keys.withColumn("word", word).withColumn("bits", bits).join(bounded_broadcast(bloom), "word")
                .where(F.col("filter").bitwiseAND(F.col("bits")) == F.col("bits")))
    listed = rules.toDF("key_host", "key_path", "verdict")
    best = F.struct(F.length("key_host") + F.length("key_path"), F.length("key_host"), "verdict")
    found = (possible.join(bounded_broadcast(listed), ["key_host", "key_path"]).groupBy("host", "path")
             .agg(F.max_by(F.struct(F.concat("key_host", "key_path").alias("rule"), "verdict"), best).alias("r")))
    return (pages.join(found, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("r.rule").alias("rule"), F.coalesce("r.verdict", F.lit("allow")).alias("verdict")))
