"""Punctuality reports: latest daily publication and parsed monthly rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.parse import parse_decimal_comma, parse_month, upper_trimmed


def latest_daily_punctuality(raw: DataFrame) -> DataFrame:
    """One row per (service_date, line_letter): the latest publication.

    Line letters are trimmed and upper-cased; a rate outside 0-100 becomes
    null.  The latest row is picked with ``max_by`` over the publication time
    inside a hash aggregate, so earlier publications never cross the shuffle.
    """
    rate = F.when(F.col("on_time_pct").between(0, 100), F.col("on_time_pct"))
    rows = raw.select("service_date", upper_trimmed("line_letter").alias("line_letter"),
                      F.struct(rate.alias("on_time_pct"), "n_delays", "delay_min",
                               "published_at").alias("v"), "published_at")
    latest = rows.groupBy("service_date", "line_letter").agg(F.max_by("v", "published_at").alias("v"))
    return latest.select("service_date", "line_letter", "v.on_time_pct", "v.n_delays",
                         "v.delay_min", "v.published_at")


def parse_monthly_punctuality(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Monthly rows with parsed month and rate.

    Strict cleaning drops rows whose month, line letter or rate is null; loose
    cleaning keeps a null rate.  Exact repeats after parsing count once.
    """
    parsed = raw.select(
        parse_month("month_text").alias("month"),
        F.when(upper_trimmed("line_letter") != "", upper_trimmed("line_letter")).alias("line_letter"),
        F.col("line_name"),
        parse_decimal_comma("on_time_pct_text").alias("on_time_pct"),
        F.col("on_time_ratio"),
    )
    required = ["month", "line_letter", "on_time_pct"] if strict else ["month", "line_letter"]
    return parsed.dropna(subset=required).distinct()


DAILY_PUNCTUALITY_SQL_CTE = """
daily_punct AS (
  SELECT service_date, line_letter,
         CASE WHEN on_time_pct BETWEEN 0 AND 100 THEN on_time_pct END AS on_time_pct,
         n_delays, delay_min, published_at FROM (
    SELECT *, upper(trim(line_letter)) AS ll,
           row_number() OVER (PARTITION BY service_date, upper(trim(line_letter))
                              ORDER BY published_at DESC) AS rn
    FROM punctuality_daily) t
  WHERE rn = 1
), daily_punctuality AS (
  SELECT d.service_date, upper(trim(d.line_letter)) AS line_letter, d.on_time_pct, d.n_delays,
         d.delay_min, d.published_at FROM daily_punct d
)"""

MONTHLY_PARSED_SQL = """
SELECT CASE WHEN regexp_matches(trim(month_text), '^[0-9]{4}-(0[1-9]|1[0-2])$')
            THEN CAST(trim(month_text) || '-01' AS DATE) END AS month,
       nullif(upper(trim(line_letter)), '') AS line_letter, line_name,
       CASE WHEN isfinite(try_cast(replace(trim(on_time_pct_text), ',', '.') AS DOUBLE))
            THEN try_cast(replace(trim(on_time_pct_text), ',', '.') AS DOUBLE) END AS on_time_pct,
       on_time_ratio
FROM punctuality_monthly"""

MONTHLY_PUNCTUALITY_SQL_CTE = f"""
monthly_parsed AS ({MONTHLY_PARSED_SQL}
), monthly_punct AS (
  SELECT DISTINCT * FROM monthly_parsed
  WHERE month IS NOT NULL AND line_letter IS NOT NULL AND on_time_pct IS NOT NULL
)"""

INGEST_DAILY_PUNCTUALITY_SQL = "WITH " + DAILY_PUNCTUALITY_SQL_CTE.strip() + "\nSELECT * FROM daily_punctuality"
INGEST_MONTHLY_PUNCTUALITY_SQL = "WITH " + MONTHLY_PUNCTUALITY_SQL_CTE.strip() + "\nSELECT * FROM monthly_punct"
PUNCTUALITY_WITH_FALLBACK_SQL = f"""WITH {DAILY_PUNCTUALITY_SQL_CTE.strip()}, {MONTHLY_PUNCTUALITY_SQL_CTE.strip()},
use_daily AS (SELECT count(*) > 0 AND coalesce(sum(on_time_pct), 0) <> 0 AS ok FROM daily_punctuality)
SELECT service_date AS period, line_letter, on_time_pct, 'daily' AS source FROM daily_punctuality
WHERE (SELECT ok FROM use_daily)
UNION ALL
SELECT month AS period, line_letter, on_time_pct, 'monthly' AS source FROM monthly_punct
WHERE NOT (SELECT ok FROM use_daily)"""
