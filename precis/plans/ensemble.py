"""Scoring-path jobs over stored fold predictions: ensembles, submission, hand-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.functions.text import tokens
from precis.operators import predictions as pr
from precis.operators.joins import bounded
from precis.plans.common import Inputs, with_current
from precis.session import run_path
from precis.sources.sinks import write_csv, write_parquet


def clean_preds(inp: Inputs) -> DataFrame:
    return pr.clean_predictions(inp.table("fold_predictions"))


# Cleaned predictions and the per-model means, in DuckDB.  A NaN is also
# recognised by its text form: DuckDB can fold isnan() to false from the
# Parquet column statistics even when the column holds NaN.
PRED_SQL = """,
fp AS (SELECT DISTINCT student_id, model_id, target, fold,
              CASE WHEN isnan(pred) OR pred::VARCHAR ILIKE '%nan%' THEN NULL ELSE pred END AS pred FROM fold_predictions),
mm AS (SELECT student_id, target, model_id, avg(pred) AS pred_mean, count(pred) AS n_folds, min(fold) AS fold
       FROM fp GROUP BY ALL),
blend AS (SELECT student_id, avg(pred_mean) FILTER (WHERE target = 'content') AS content,
                 avg(pred_mean) FILTER (WHERE target = 'wording') AS wording FROM mm GROUP BY student_id)
"""


def ensemble_mean(spark: SparkSession, root: str) -> DataFrame:
    """Per unscored summary, model and target: folds with a pred and their mean."""
    inp = Inputs(spark, root)
    means = pr.model_means(clean_preds(inp))
    return (inp.unscored.select("student_id").join(means, "student_id")
            .select("student_id", "model_id", "target", "n_folds", "pred_mean"))


ENSEMBLE_MEAN_SQL = with_current(PRED_SQL + """
SELECT m.student_id, m.model_id, m.target, m.n_folds, m.pred_mean FROM mm m JOIN unscored u USING (student_id)""")


def ensemble_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Per unscored summary and target: weighted blend of the model means."""
    inp = Inputs(spark, root)
    blend = pr.weighted_scores(clean_preds(inp), inp.table("ensemble_weights"))
    return inp.unscored.select("student_id").join(blend, "student_id").select("student_id", "target", "models", "pred")


ENSEMBLE_WEIGHTED_SQL = with_current(PRED_SQL + """,
w AS (SELECT DISTINCT model_id, target, weight FROM ensemble_weights)
SELECT m.student_id, m.target, count(*) AS models, sum(w.weight * m.pred_mean) AS pred
FROM mm m JOIN w USING (model_id, target) JOIN unscored u USING (student_id)
WHERE m.pred_mean IS NOT NULL GROUP BY m.student_id, m.target""")


def submission_frame(inp: Inputs) -> DataFrame:
    """Template of unscored summaries left-joined to the blended fold predictions."""
    scores = pr.blended_scores(clean_preds(inp))
    return inp.unscored.select("student_id").join(scores, "student_id", "left").select("student_id", *pr.TARGETS)


def submission_write(spark: SparkSession, root: str) -> DataFrame:
    """Submission of every summary awaiting a score, written as CSV with a header."""
    out = submission_frame(Inputs(spark, root))
    path = run_path(spark, root, "submission_csv")
    write_csv(out, path)
    return spark.read.schema(out.schema).option("header", True).option("escape", '"').csv(path)


SUBMISSION_WRITE_SQL = with_current(PRED_SQL + """
SELECT u.student_id, b.content, b.wording FROM unscored u LEFT JOIN blend b USING (student_id)""")


def submission_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """First ``n`` submission rows by student id (a distributed top-n)."""
    return submission_frame(Inputs(spark, root)).orderBy("student_id").limit(n)


SUBMISSION_PREVIEW_SQL = with_current(PRED_SQL + """
SELECT u.student_id, b.content, b.wording FROM unscored u LEFT JOIN blend b USING (student_id)
ORDER BY u.student_id LIMIT 5""")


def stage_one_handoff(spark: SparkSession, root: str) -> DataFrame:
    """Typed hand-off of the scoring path: token lengths and first-stage scores of unscored summaries."""
    inp = Inputs(spark, root)
    plen = bounded(inp.prompts.select("prompt_id", F.size(tokens("prompt_text")).cast("long").alias("prompt_length")))
    scores = pr.blended_scores(clean_preds(inp))
    out = (inp.unscored.select("student_id", "prompt_id", "text").join(plen, "prompt_id")
           .join(scores, "student_id", "left")
           .select("student_id", "prompt_id", "prompt_length",
                   F.size(tokens("text")).cast("long").alias("summary_length"),
                   F.col("content").alias("stage_1_content"), F.col("wording").alias("stage_1_wording")))
    return write_parquet(out, run_path(spark, root, "stage_one_handoff"))


STAGE_ONE_HANDOFF_SQL = with_current(PRED_SQL + r"""
SELECT u.student_id, u.prompt_id,
       len(regexp_extract_all(p.prompt_text, '[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]')) AS prompt_length,
       len(regexp_extract_all(u.text, '[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]')) AS summary_length,
       b.content AS stage_1_content, b.wording AS stage_1_wording
FROM unscored u JOIN prompts p USING (prompt_id) LEFT JOIN blend b USING (student_id)""")


def predictions_by_fold(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, distinct fold predictions written partitioned by fold."""
    clean = clean_preds(Inputs(spark, root))
    stored = write_parquet(clean, run_path(spark, root, "fold_predictions_by_fold"), partition_by=["fold"])
    return stored.select("student_id", "model_id", "target", F.col("fold").cast("int").alias("fold"), "pred")


PREDICTIONS_BY_FOLD_SQL = """
SELECT DISTINCT student_id, model_id, target, fold, CASE WHEN isnan(pred) OR pred::VARCHAR ILIKE '%nan%' THEN NULL ELSE pred END AS pred
FROM fold_predictions"""
