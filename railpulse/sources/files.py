"""Delimited-file readers and file, catalog and JSON/CSV sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPARE_COLUMN = "_extra_field"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   sep: str = ";") -> DataFrame:
    """Read a delimited file with a header row.

    A UTF-8 byte-order mark is dropped by the CSV reader.  With a schema the
    values are parsed to it (bad values become null); without one every column
    is read as text, never inferred, so no extra pass over the data runs.
    """
    reader = spark.read.options(header=True, sep=sep, encoding="UTF-8", mode="PERMISSIVE")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.csv(path)


def read_delimited_lenient(spark: SparkSession, path: str, columns: list[str],
                           sep: str = ";") -> DataFrame:
    """Read text columns, padding short rows with nulls and skipping rows with too many fields.

    The file is read with one spare column after ``columns``; a row that fills
    it has more fields than the header and is left out.  Short rows keep their
    missing fields as null.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns + [SPARE_COLUMN]])
    raw = (spark.read.options(header=True, sep=sep, encoding="UTF-8", mode="PERMISSIVE",
                              enforceSchema=True)
           .schema(schema).csv(path))
    return raw.where(F.col(SPARE_COLUMN).isNull()).drop(SPARE_COLUMN)


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the folder's contents with the DataFrame as Snappy Parquet, in a folder for each value of ``partition_by``."""
    df.write.mode("overwrite").option("compression", "snappy").partitionBy(*partition_by).parquet(path)


DAY_FOLDERS = ("year", "month", "day")


def with_day_folders(df: DataFrame, date_col: str = "travel_date") -> DataFrame:
    """Add the columns ``DAY_FOLDERS`` of a date."""
    d = F.col(date_col)
    return df.withColumn("year", F.year(d)).withColumn("month", F.month(d)).withColumn("day", F.dayofmonth(d))


def laid_out_by_day(df: DataFrame, date_col: str = "travel_date", cluster_cols: tuple[str, ...] = ()) -> DataFrame:
    """Rows with the columns ``DAY_FOLDERS``, arranged to be written into a folder for each day.

    Rows are range-partitioned on the date first, so each task holds a
    contiguous run of days and writes a few large files instead of one small
    file per day per task.  Within a day the rows are sorted by
    ``cluster_cols`` so Parquet min/max statistics can skip row groups.
    """
    return (with_day_folders(df, date_col)
            .repartitionByRange(date_col, *cluster_cols)
            .sortWithinPartitions(*DAY_FOLDERS, *cluster_cols))


def write_by_day(df: DataFrame, path: str, date_col: str = "travel_date",
                 cluster_cols: tuple[str, ...] = ()) -> None:
    """Write partitioned by ``year=/month=/day=`` of ``date_col``, replacing earlier output."""
    write_parquet(laid_out_by_day(df, date_col, cluster_cols), path, DAY_FOLDERS)


def save_table(df: DataFrame, database: str, table: str, path: str,
               bucket_by: tuple[str, int] | None = None, database_location: str | None = None) -> str:
    """Create the database if absent and replace an external catalog table stored at ``path``.

    ``database_location`` places a newly created database's folder (otherwise
    the session's warehouse folder is used).

    With ``bucket_by=(column, n)`` the table is bucketed on the column, so later
    aggregates and joins keyed by it read co-located rows without a shuffle.
    When ``df`` is already hash-partitioned on that column into ``n``
    partitions, each task writes exactly one bucket.
    """
    spark = df.sparkSession
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    name = f"`{database}`.`{table}`"
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if bucket_by is not None:
        column, n = bucket_by
        writer = writer.bucketBy(n, column)
    writer.saveAsTable(name)
    return name


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(f"`{database}`.`{table}`")


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 1000, keep_definition: bool = True) -> None:
    """Replace a database table's rows with ``df``.

    With ``keep_definition`` the table is truncated rather than dropped, so
    its DDL (types, indexes, defaults) survives; rows go in batches of
    ``batch_size``, one connection per task.
    """
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url)
              .option("dbtable", table).option("batchsize", str(batch_size))
              .option("truncate", "true" if keep_definition else "false"))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              properties: dict[str, str] | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a table or a query result; a numeric partition column splits a table read over tasks."""
    reader = spark.read.format("jdbc").option("url", url)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
        if partition_column is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                      .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN in floating-point columns with null."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(field.name)
            cols.append(F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def export_records(df: DataFrame, json_path: str, csv_path: str | None = None) -> None:
    """Write JSON records with every field present (null included) and NaN as null.

    Optionally the same rows go to ``csv_path`` as CSV with a header, taken from
    the JSON records, so ``df`` is computed once.  Both folders are replaced.
    """
    nan_to_null(df).write.mode("overwrite").option("ignoreNullFields", "false").json(json_path)
    if csv_path is not None:
        read_records(df.sparkSession, json_path, df.schema).write.mode("overwrite").option("header", "true").csv(csv_path)


def read_records(spark: SparkSession, json_path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(json_path)
