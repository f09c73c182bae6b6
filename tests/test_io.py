"""Readers and writers: delimited files, day layout, catalog tables and JSON/CSV export."""

import datetime as dt
import os

from pyspark.sql import functions as F

from railpulse.sources import files


def test_delimited_bom_and_lenient_rows(spark, scratch):
    path = os.path.join(scratch, "links.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("﻿annee;reseau_ferre\n2015;a\n2016\n2017;b;extra\n")
    strict = files.read_delimited(spark, path)
    assert strict.columns == ["annee", "reseau_ferre"]
    lenient = files.read_delimited_lenient(spark, path, ["annee", "reseau_ferre"])
    assert sorted((r.annee, r.reseau_ferre) for r in lenient.collect()) == [("2015", "a"), ("2016", None)]


def test_write_by_day_layout_and_replace(spark, scratch):
    df = spark.createDataFrame([(dt.date(2024, 2, 29), "801", 1), (dt.date(2024, 3, 1), "802", 2)],
                               "travel_date date, line_code string, n int")
    path = os.path.join(scratch, "by_day")
    files.write_by_day(df, path, cluster_cols=("line_code",))
    files.write_by_day(df, path, cluster_cols=("line_code",))
    assert os.path.isdir(os.path.join(path, "year=2024", "month=2", "day=29"))
    back = spark.read.parquet(path)
    assert back.count() == 2
    assert back.where((F.col("year") == 2024) & (F.col("month") == 3)).count() == 1


def test_export_keeps_nulls_and_nan(spark, scratch):
    df = spark.createDataFrame([(1, float("nan"), None), (2, 1.5, "x")], "k int, v double, s string")
    jpath, cpath = os.path.join(scratch, "json"), os.path.join(scratch, "csv")
    files.export_records(df, jpath, cpath)
    text = "".join(open(os.path.join(jpath, f)).read() for f in os.listdir(jpath) if f.endswith(".json"))
    assert '"v":null' in text and '"s":null' in text
    back = sorted(tuple(r) for r in files.read_records(spark, jpath, df.schema).collect())
    assert back == [(1, None, None), (2, 1.5, "x")]
    assert spark.read.option("header", True).csv(cpath).count() == 2


def test_save_table_replaces_external_table(spark, scratch):
    df = spark.range(3)
    name = files.save_table(df, "railpulse_test", "t", os.path.join(scratch, "t"),
                            database_location=os.path.join(scratch, "catalog"))
    files.save_table(df, "railpulse_test", "t", os.path.join(scratch, "t"))
    assert spark.table(name).count() == 3


def test_bucketed_table_aggregates_without_shuffle(spark, scratch):
    df = spark.range(1000).select((F.col("id") % 37).alias("station_id"), (F.col("id") % 5).alias("hour"),
                                  F.col("id").alias("n"))
    name = files.save_table(df.repartition(4, "station_id"), "railpulse_test_b", "bucketed",
                            os.path.join(scratch, "bucketed"), bucket_by=("station_id", 4),
                            database_location=os.path.join(scratch, "catalog"))
    agg = spark.table(name).groupBy("station_id", "hour").agg(F.sum("n").alias("s"))
    plan = agg._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert agg.count() == df.select("station_id", "hour").distinct().count()


def test_header_only_file_reads_empty(spark, scratch):
    path = os.path.join(scratch, "empty.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("ArRId;ArRName;ArRTown\n")
    df = files.read_delimited_lenient(spark, path, ["ArRId", "ArRName", "ArRTown"])
    assert df.count() == 0 and df.columns == ["ArRId", "ArRName", "ArRTown"]


def test_padded_accented_headers_and_typed_read(spark, scratch):
    from pyspark.sql import types as T

    from railpulse.operators.profile import FEED_HEADER_RULES, normalize_headers

    path = os.path.join(scratch, "monthly.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("﻿ Date ;Ligne;Nom de la ligne;Taux de ponctualité ;"
                 "Nombre de voyageurs à l'heure pour un voyageur en retard\n"
                 "2024-01;A;Ligne A;93,4;4.5\n2024-02;B;Ligne B;ND;abc\n")
    raw = normalize_headers(files.read_delimited(spark, path), FEED_HEADER_RULES)
    assert raw.columns == ["month_text", "line_letter", "line_name", "on_time_pct_text", "on_time_ratio"]
    typed = files.read_delimited(spark, path, T.StructType([
        T.StructField("month", T.StringType()), T.StructField("line", T.StringType()),
        T.StructField("name", T.StringType()), T.StructField("rate", T.StringType()),
        T.StructField("ratio", T.DoubleType())]))
    assert [r.ratio for r in typed.orderBy("line").collect()] == [4.5, None]
