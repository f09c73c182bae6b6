"""Reading the source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.schemas import SIDE_SOURCES, SOURCES


def source_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Scan one source table.

    With ``declared`` the known schema is imposed, so no inference pass runs
    and the scan reads only the columns a plan asks for.  Without it the
    file's own schema is used, which is what a column check must look at.
    """
    reader, schemas = spark.read, SOURCES | SIDE_SOURCES
    if declared and name in schemas:
        reader = reader.schema(schemas[name])
    return reader.parquet(source_path(base_dir, name))


def read_sources(spark: SparkSession, base_dir: str, names, declared: bool = True) -> dict[str, DataFrame]:
    return {name: read_source(spark, base_dir, name, declared) for name in names}
