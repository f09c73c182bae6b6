"""Marts stored as numbered pages, so that any page is read as cheaply as the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators.paging import STANDARD_ORDERS, check_page_request, sort_columns
from railpulse.plans import refresh
from railpulse.session import run_folder

# Pages in one folder: few enough to skip most of a mart by its folders, enough to keep files large.
SHELF_PAGES = 1000
MART_ORDERS = {"load_mart": "load", "punctuality_mart": "punctuality", "trend_mart": "trend", "feature_mart": "features"}
MART_KEYS = {
    "load_mart": ["line_code", "station_id", "hour", "dow"],
    "punctuality_mart": ["travel_date", "line_code"],
    "trend_mart": ["travel_date", "line_code", "station_id"],
    "feature_mart": ["travel_date", "hour", "line_code", "station_id"],
}
FIRST_ROW = {"travel_date": "date", "hour": "int", "dow": "int", "line_code": "string", "station_id": "bigint"}


def paged(rows: DataFrame, order: list[str], size: int) -> DataFrame:
    """``rows`` with ``page``, ``place`` on the page and ``shelf``, the group of pages that share a folder.

    The rows are sorted by ranges, each in a task of its own, and written once.
    A row's position is then the number of rows in earlier ranges, of which there
    are only as many as tasks, plus its place in its own.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "sorted_rows")
    columns = sort_columns(order)
    # The number of a row gives its partition in the high bits and its place there in the low 33.
    rows.repartitionByRange(*columns).sortWithinPartitions(*columns).withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    rows = spark.read.parquet(folder)
    part = F.shiftright("_row", 33)
    before, starts = 0, []
    for number, n in sorted(map(tuple, rows.groupBy(part).count().collect())):
        starts.append((number, before - (number << 33)))
        before += n
    start = F.broadcast(spark.createDataFrame(starts, "_part bigint, _start bigint"))
    position = F.col("_row") + F.col("_start")
    placed = rows.withColumn("_part", part).join(start, "_part")
    return (placed.withColumn("page", (F.floor(position / size) + 1).cast("int")).withColumn("place", (position % size + 1).cast("int"))
            .withColumn("shelf", F.floor((F.col("page") - 1) / SHELF_PAGES).cast("int"))
            .drop("_part", "_row", "_start").sortWithinPartitions("shelf", "page", "place"))


def publish_pages(spark: SparkSession, root: str, marts: dict[str, DataFrame], size: int = 5000) -> DataFrame:
    """Replace the stored pages of all marts at once; returns a row per page with its size and first key."""
    check_page_request(1, size)
    pages = {name: paged(rows, STANDARD_ORDERS[MART_ORDERS[name]], size) for name, rows in marts.items()}
    version, _ = refresh.publish(spark, root, pages, partition_by={name: ("shelf",) for name in marts})
    found = None
    for name in marts:
        key = F.struct(*(F.col(c) if c in MART_KEYS[name] else F.lit(None).cast(kind).alias(c) for c, kind in FIRST_ROW.items()))
        part = (refresh.read_published(spark, root, name, version).groupBy("page")
                .agg(F.count("*").alias("n_rows"), F.min_by(key, "place").alias("first"))
                .select(F.lit(name).alias("mart"), "page", "n_rows", "first.*"))
        found = part if found is None else found.union(part)
    return found


def read_page(spark: SparkSession, root: str, mart: str, page: int) -> DataFrame:
    """One stored page in order, with the mart's columns; the folder and the files' statistics lead to its rows."""
    check_page_request(page, 1)
    rows = refresh.read_published(spark, root, mart)
    rows = rows.where((F.col("shelf") == (page - 1) // SHELF_PAGES) & (F.col("page") == page))
    return rows.orderBy("place").drop("shelf", "page", "place")
