"""Next-hour saturation model trained on the feature mart.

The label is whether the same station and line is saturated in the following
hour.  It is null when that hour is absent or still to come; such a row is
scored but not learnt from.  Training
uses the earlier part of the calendar and scoring the later part, so the score
is always for hours the model has not seen.  Training is Spark ML: the
optimiser aggregates gradients over the partitions; only the coefficients
reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.operators.windows import next_hour_label, next_saturated

NUMERIC_FEATURES = ["n_taps", "on_time_pct_filled", "is_vacation", "is_holiday", "is_saturated"]
CATEGORICAL_FEATURES = ["hour", "dow"]
KEY = ["travel_date", "hour", "line_code", "station_id"]


def feature_rows(features: DataFrame, taps: DataFrame | None = None) -> DataFrame:
    """The model's columns of the feature rows with the next-hour label (null where no following hour is known).

    The following hour is looked up among the feature rows themselves, which
    needs no join, or in ``taps``, where the features cover only some of the hours.
    """
    if taps is None:
        rows = features.withColumn("label", next_saturated().cast("double"))
    else:
        rows = features.join(next_hour_label(taps).select(*KEY, F.col("next_saturated").cast("double").alias("label")), KEY, "left")
    rows = rows.withColumn("on_time_pct_filled", F.coalesce("on_time_pct", F.lit(100.0)))
    return rows.select(*dict.fromkeys([*KEY, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "label"]))


def split_by_time(rows: DataFrame, train_share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Earlier dates for training, later dates for scoring; the cut is an approximate date quantile."""
    cut = rows.agg(F.percentile_approx(F.unix_date("travel_date"), train_share).alias("c")).first()["c"]
    day = F.unix_date("travel_date")
    return rows.where(day <= cut), rows.where(day > cut)


def build_features() -> Pipeline:
    encoder = OneHotEncoder(inputCols=CATEGORICAL_FEATURES, outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
                            handleInvalid="keep")
    numeric = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="numeric")
    scaler = StandardScaler(inputCol="numeric", outputCol="numeric_scaled")
    assembler = VectorAssembler(inputCols=["numeric_scaled"] + [f"{c}_vec" for c in CATEGORICAL_FEATURES],
                                outputCol="features")
    return Pipeline(stages=[encoder, numeric, scaler, assembler])


def train(rows: DataFrame) -> PipelineModel:
    """Fit the feature steps on all rows and the model on their distinct values, weighted by how many rows have them.

    The weights give the model of all rows.  The optimiser passes over its rows
    many times and holds them in memory, and there are ever fewer distinct
    ones per tap row as the network grows.
    """
    steps = build_features().fit(rows)
    distinct = (rows.groupBy(*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "label")
                .agg(F.count("*").cast("double").alias("n_rows"))).persist(StorageLevel.MEMORY_AND_DISK)
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="n_rows", maxIter=50, regParam=0.001)
    try:
        return PipelineModel([*steps.stages, model.fit(steps.transform(distinct))])
    finally:
        distinct.unpersist()


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Probability of saturation in the next hour, and the 0/1 prediction, per row."""
    scored = model.transform(rows)
    return scored.select(*KEY, "n_taps", "is_saturated", F.col("label").cast("int").alias("next_saturated"),
                         vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction").cast("int").alias("prediction"))
