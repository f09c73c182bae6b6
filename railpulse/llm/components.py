"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.session import checkpoint_root


def free_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of finished jobs, which they keep until the driver collects its garbage.

    For work of many small jobs: it leaves too little garbage for a collection of its own accord.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge: ``node``, ``component``.

    ``edges`` has the integer columns ``a`` and ``b``; order, repeats and loops
    don't matter.  Each round hangs every node's larger neighbours, then its
    smaller ones, under the smallest node in sight, so even long chains collapse
    in a number of rounds that grows with the logarithm of their length.  A
    node with very many edges is only ever aggregated or joined, never gathered.
    """
    checkpoint_root(edges.sparkSession)
    pairs = (edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            return (pairs.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
                    .union(pairs.select("v", "v").distinct()))
        before, both, least = state, None, None
        free_shuffles(edges.sparkSession)
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        pairs = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = pairs.groupBy("u").agg(F.min("v").alias("m"))
        pairs = (pairs.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least).distinct().checkpoint())
