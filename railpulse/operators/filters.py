"""Row filters shared by marts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_measured(df: DataFrame, column: str, positive: bool = False) -> DataFrame:
    """Rows whose measure is present (or, with ``positive``, above 0)."""
    c = F.col(column)
    return df.where(c > 0) if positive else df.where(c.isNotNull())


def filter_by(df: DataFrame, **equals) -> DataFrame:
    """Equality filters given as column=value; a None value means no filter on that column."""
    for column, value in equals.items():
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df
