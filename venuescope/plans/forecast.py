"""How likely a licence is to fail its next inspection.

Every feature is taken as of the day before an inspection: it comes from the
licence's earlier inspections only, so neither an inspection's own outcome nor
later ones can change its probability. A logistic regression is fitted on the
inspections before a date and saved with all its steps, so that it can be loaded
to score any later table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuescope.operators.incremental import append_report

NUMBERS = ["fail_log_odds", "last_failed", "mean_violations", "last_violations", "last_severity", "is_first"]
#: How many average inspections are added to a licence's own record.
PRIOR_WEIGHT = 4.0
#: Strength of the penalty on coefficients; it keeps fits on few rows near the average.
PENALTY = 0.01
LEAST_PROBABILITY = 0.001


def point_in_time_features(events: DataFrame) -> DataFrame:
    """events: one row per license_no and inspection_date (see
    `inspections.inspection_events`). Adds the licence's record before that date.
    A licence has at most one row a day, which bounds its window."""
    in_time = Window.partitionBy("license_no").orderBy("inspection_date")
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    prior, failures = F.count("failed").over(earlier), F.coalesce(F.sum("failed").over(earlier), F.lit(0))
    halves = PRIOR_WEIGHT / 2
    return events.select(
        "license_no", "inspection_date", "failed", "category", prior.alias("prior_inspections"), failures.alias("prior_failures"),
        F.log((failures + halves) / (prior - failures + halves)).alias("fail_log_odds"),
        F.coalesce(F.lag("failed").over(in_time).cast("double"), F.lit(0.5)).alias("last_failed"),
        F.log1p(F.coalesce(F.avg("n_violations").over(earlier), F.lit(0.0))).alias("mean_violations"),
        F.log1p(F.coalesce(F.lag("n_violations").over(in_time), F.lit(0))).alias("last_violations"),
        F.coalesce(F.lag("worst_severity").over(in_time), F.lit(0)).cast("double").alias("last_severity"),
        (prior == 0).cast("double").alias("is_first"),
    )


def fit_failure_model(features: DataFrame) -> PipelineModel:
    """Fits failed on the features. Categories not seen here count as one of their own."""
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="_category", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_category"], outputCols=["_kind"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMBERS, "_kind"], outputCol="_features"),
        LogisticRegression(labelCol="failed", featuresCol="_features", probabilityCol="_probability", regParam=PENALTY),
    ]).fit(features)


def score_failures(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds failure_probability, strictly between 0 and 1."""
    probability = vector_to_array("_probability")[1]
    bounded = F.least(F.greatest(probability, F.lit(LEAST_PROBABILITY)), F.lit(1 - LEAST_PROBABILITY))
    return model.transform(features).withColumn("failure_probability", bounded).select(*features.columns, "failure_probability")


def log_loss(failed: Column, probability: Column) -> Column:
    """Mean log loss of predicted probabilities."""
    return F.avg(-F.log(F.when(failed == 1, probability).otherwise(1 - probability)))


def forecast_failures(events: DataFrame, first_day: dt.date, last_day: dt.date, path: str) -> DataFrame:
    """Learns from the inspections before first_day and scores those from then to
    last_day. The model is saved at `<path>/model` and the scores at
    `<path>/scores`. The report beside `path` holds their log loss and that of
    always predicting the earlier share of failures. Without earlier inspections
    there is nothing to learn from, and every probability is one half."""
    spark = events.sparkSession
    point_in_time_features(events).write.parquet(f"{path}/features")
    features = spark.read.parquet(f"{path}/features")
    known = features.filter(F.col("inspection_date") < F.lit(first_day))
    asked = features.filter(F.col("inspection_date").between(F.lit(first_day), F.lit(last_day)))
    n, share = known.agg(F.count("*"), F.avg("failed")).first()
    if n:
        fit_failure_model(known).write().overwrite().save(f"{path}/model")
        scored = score_failures(asked, PipelineModel.load(f"{path}/model"))
    else:
        scored = asked.withColumn("failure_probability", F.lit(0.5))
    scored.select("license_no", "inspection_date", "prior_inspections", "prior_failures", "failed", "failure_probability").write.parquet(f"{path}/scores")
    scores = spark.read.parquet(f"{path}/scores")
    constant = F.lit(min(max(share if n else 0.5, LEAST_PROBABILITY), 1 - LEAST_PROBABILITY))
    losses = scores.agg(
        F.count("*").alias("scored"), log_loss(F.col("failed"), F.col("failure_probability")).alias("log_loss"),
        log_loss(F.col("failed"), constant).alias("log_loss_of_constant"),
    ).first()
    append_report(spark, path, {"learned_from": n, **losses.asDict()})
    return scores
