"""Reports that bring crowding and punctuality together, to decide where to act first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.labels import SATURATION_TAPS
from railpulse.operators.enrich import ENRICHED_SQL_CHAIN
from railpulse.operators.joins import bounded_broadcast
from railpulse.operators.punctuality import MONTHLY_PUNCTUALITY_SQL_CTE
from railpulse.operators.windows import value_ranks
from railpulse.sqltext import with_ctes

TARGET_PCT = 95


def action_priorities(enriched: DataFrame, threshold: int = SATURATION_TAPS, target: float = TARGET_PCT) -> DataFrame:
    """Weekly hours of a station and line that were saturated while the line was below its target, most urgent first.

    An hour's rank counts the hours with more critical ones, from a list with an entry for each such
    number, and its rank among those with as many, so no task ranks the whole network.
    """
    saturated = F.col("n_taps") > threshold
    critical = saturated & F.coalesce(F.col("on_time_pct") < target, F.lit(False))
    hours = (enriched.groupBy("line_code", "station_id", "station_name", "dow", "hour")
             .agg(F.count("*").alias("n_obs"), F.count_if(saturated).alias("n_saturated"), F.count_if(critical).alias("n_critical"),
                  F.sum(F.when(critical, F.col("n_taps") - threshold)).alias("n_excess")).where("n_critical > 0"))
    sizes = hours.groupBy(F.col("n_critical").alias("n")).agg(F.count("*").alias("size"))
    sizes = sizes.agg(F.collect_list(F.struct("n", "size"))).scalar()
    before = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda total, s: total + F.when(s.n > F.col("n_critical"), s.size).otherwise(0))
    ranks = value_ranks(hours, ["n_critical"], "n_excess", "rank")
    priority = (F.col("rank") + before).cast("int").alias("priority")
    ranked = hours.join(ranks, ["n_critical", "n_excess"]).withColumn("sizes", sizes)
    return ranked.select(priority, "line_code", "station_id", "station_name", "dow", "hour",
                         "n_obs", "n_saturated", "n_critical", "n_excess")


def late_travellers(enriched: DataFrame, monthly: DataFrame) -> DataFrame:
    """Estimated travellers on late trains per month and line, next to the published share of late trains."""
    rated = F.when(F.col("on_time_pct").isNotNull(), F.col("n_taps"))
    months = (enriched.groupBy(F.trunc("travel_date", "month").alias("month"), "line_code", "line_letter")
              .agg(F.sum("n_taps").alias("n_total"), F.coalesce(F.sum(rated), F.lit(0)).alias("n_rated"),
                   F.coalesce(F.sum(rated * (100 - F.col("on_time_pct")) / 100), F.lit(0.0)).alias("n_late")))
    published = monthly.groupBy("month", "line_letter").agg((100 - F.avg("on_time_pct")).alias("published_late_pct"))
    late = F.when(F.col("n_rated") > 0, F.col("n_late") / F.col("n_rated") * 100)
    return (months.join(bounded_broadcast(published), ["month", "line_letter"], "left")
            .select("month", "line_code", "n_total", "n_rated", "n_late", late.alias("late_pct"), "published_late_pct"))


# DuckDB reference SQL of both reports.
ACTION_PRIORITIES_SQL = with_ctes(ENRICHED_SQL_CHAIN, """
SELECT CAST(rank() OVER (ORDER BY n_critical DESC, n_excess DESC) AS INTEGER) AS priority, line_code, station_id, station_name,
       dow, hour, n_obs, n_saturated, n_critical, n_excess
FROM (SELECT line_code, station_id, station_name, dow, hour, count(*) AS n_obs, count(*) FILTER (n_taps > 5000) AS n_saturated,
             count(*) FILTER (n_taps > 5000 AND on_time_pct < 95) AS n_critical,
             CAST(sum(n_taps - 5000) FILTER (n_taps > 5000 AND on_time_pct < 95) AS BIGINT) AS n_excess
      FROM enriched GROUP BY ALL) WHERE n_critical > 0""")

LATE_TRAVELLERS_SQL = with_ctes([*ENRICHED_SQL_CHAIN, MONTHLY_PUNCTUALITY_SQL_CTE], """
SELECT m.month, m.line_code, m.n_total, m.n_rated, m.n_late, CASE WHEN m.n_rated > 0 THEN m.n_late / m.n_rated * 100 END AS late_pct,
       (SELECT 100 - avg(p.on_time_pct) FROM monthly_punct p WHERE p.month = m.month AND p.line_letter = m.line_letter) AS published_late_pct
FROM (SELECT CAST(date_trunc('month', travel_date) AS DATE) AS month, line_code, line_letter, CAST(sum(n_taps) AS BIGINT) AS n_total,
             CAST(coalesce(sum(n_taps) FILTER (on_time_pct IS NOT NULL), 0) AS BIGINT) AS n_rated,
             coalesce(sum(n_taps * (100 - on_time_pct) / 100), 0) AS n_late
      FROM enriched GROUP BY ALL) m""")
