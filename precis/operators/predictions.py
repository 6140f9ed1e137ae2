"""Stored fold predictions: cleaning, per-model means, ensembles and scores.

Exact repeated prediction rows are collapsed first (a distinct with
map-side combining, so a mass of copies never reaches one task).  The
cleaned rows are then hash-partitioned once by student_id: after that, every
per-student aggregation and the join to the (equally partitioned) curated
summaries run without another shuffle.  A student has at most one row per
model, target and fold after the dedupe, so no partition key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precis.operators.joins import bounded

TARGETS = ("content", "wording")


def clean_predictions(fold_predictions: DataFrame) -> DataFrame:
    """Distinct rows with NaN pred read as NULL."""
    pred = F.when(~F.isnan("pred"), F.col("pred"))
    return fold_predictions.select("student_id", "model_id", "target", "fold", pred.alias("pred")).distinct()


def by_student(clean: DataFrame) -> DataFrame:
    return clean.repartition("student_id")


def model_means(clean: DataFrame) -> DataFrame:
    """Per (student, target, model): mean of non-null preds, their count, least fold."""
    return (by_student(clean).groupBy("student_id", "target", "model_id")
            .agg(F.avg("pred").alias("pred_mean"), F.count("pred").alias("n_folds"),
                 F.min("fold").alias("fold")))


def blended_scores(clean: DataFrame) -> DataFrame:
    """Per student: content and wording = mean over models of each model's mean pred."""
    means = model_means(clean)
    per_target = means.groupBy("student_id", "target").agg(F.avg("pred_mean").alias("score"))
    return per_target.groupBy("student_id").agg(
        *[F.max(F.when(F.col("target") == t, F.col("score"))).alias(t) for t in TARGETS])


def weighted_scores(clean: DataFrame, weights: DataFrame) -> DataFrame:
    """Per (student, target): sum of weight x model mean over models having both; models used."""
    w = bounded(weights.select("model_id", "target", "weight").distinct())
    means = model_means(clean).where(F.col("pred_mean").isNotNull()).join(w, ["model_id", "target"])
    return means.groupBy("student_id", "target").agg(
        F.count("*").alias("models"), F.sum(F.col("weight") * F.col("pred_mean")).alias("pred"))


def truth_rows(scored: DataFrame, clean: DataFrame) -> DataFrame:
    """Prediction rows with a non-null pred for scored students, with the true score of the target."""
    truth = scored.select("student_id", "content", "wording")
    j = by_student(clean).where(F.col("pred").isNotNull()).join(truth, "student_id")
    return j.withColumn("truth", F.when(F.col("target") == "content", F.col("content"))
                        .when(F.col("target") == "wording", F.col("wording")))


def sq_err() -> F.Column:
    return F.pow(F.col("pred") - F.col("truth"), 2)


def rmse_of(target: str) -> F.Column:
    return F.sqrt(F.avg(F.when(F.col("target") == target, sq_err())))


def mcrmse_cols() -> list[F.Column]:
    c, w = rmse_of("content"), rmse_of("wording")
    return [c.alias("content_rmse"), w.alias("wording_rmse"), ((c + w) / 2).alias("mcrmse")]
