"""Evaluation jobs: RMSE per target, mean column-wise RMSE, per fold, batched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.operators import predictions as pr
from precis.operators.ordering import with_group_positions
from precis.plans.common import Inputs, with_current
from precis.plans.ensemble import PRED_SQL, clean_preds

BATCH_SIZE = 32

TRUTH_SQL = PRED_SQL + """,
tr AS (SELECT f.*, CASE WHEN f.target = 'content' THEN s.content WHEN f.target = 'wording' THEN s.wording END AS truth
       FROM fp f JOIN scored s USING (student_id) WHERE f.pred IS NOT NULL)
"""


def truth_rows(inp: Inputs) -> DataFrame:
    return pr.truth_rows(inp.scored, clean_preds(inp))


def rmse_by_target(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and rows used per model and target."""
    t = truth_rows(Inputs(spark, root))
    return t.groupBy("model_id", "target").agg(F.count("*").alias("n"), F.sqrt(F.avg(pr.sq_err())).alias("rmse"))


RMSE_BY_TARGET_SQL = with_current(TRUTH_SQL + """
SELECT model_id, target, count(*) AS n, sqrt(avg((pred - truth) ^ 2)) AS rmse FROM tr GROUP BY ALL""")


def mcrmse(spark: SparkSession, root: str) -> DataFrame:
    """Per model: content and wording RMSE and their mean."""
    t = truth_rows(Inputs(spark, root))
    return t.groupBy("model_id").agg(*pr.mcrmse_cols())


MCRMSE_SQL = with_current(TRUTH_SQL + """
SELECT model_id, sqrt(avg((pred - truth) ^ 2) FILTER (WHERE target = 'content')) AS content_rmse,
       sqrt(avg((pred - truth) ^ 2) FILTER (WHERE target = 'wording')) AS wording_rmse,
       (content_rmse + wording_rmse) / 2 AS mcrmse
FROM tr GROUP BY model_id""")


def mcrmse_by_fold(spark: SparkSession, root: str) -> DataFrame:
    """Per model and fold, plus the pooled row (fold NULL): rows and column-wise RMSEs.

    One rollup over (model_id, fold) computes both levels in a single
    aggregation; its grand-total level is dropped.
    """
    t = truth_rows(Inputs(spark, root))
    r = t.rollup("model_id", "fold").agg(F.count("*").alias("rows"), *pr.mcrmse_cols(),
                                          F.grouping("model_id").alias("_gm"))
    return r.where(F.col("_gm") == 0).select("model_id", "fold", "rows", "content_rmse", "wording_rmse", "mcrmse")


MCRMSE_BY_FOLD_SQL = with_current(TRUTH_SQL + """
SELECT model_id, fold, count(*) AS rows,
       sqrt(avg((pred - truth) ^ 2) FILTER (WHERE target = 'content')) AS content_rmse,
       sqrt(avg((pred - truth) ^ 2) FILTER (WHERE target = 'wording')) AS wording_rmse,
       (content_rmse + wording_rmse) / 2 AS mcrmse
FROM tr GROUP BY GROUPING SETS ((model_id, fold), (model_id))""")


def oof_frame(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """True scores beside one model's out-of-fold predictions, keyed by student."""
    inp = Inputs(spark, root)
    means = pr.model_means(clean_preds(inp).where(F.col("model_id") == model_id))
    per_student = means.groupBy("student_id").agg(
        F.min("fold").alias("fold"),
        *[F.max(F.when(F.col("target") == t, F.col("pred_mean"))).alias(f"pred_{t}") for t in pr.TARGETS])
    return (inp.scored.join(per_student, "student_id")
            .select("student_id", "fold", "content", "wording", "pred_content", "pred_wording"))


OOF_FRAME_SQL = with_current(PRED_SQL + """
SELECT s.student_id, min(f.fold) AS fold, any_value(s.content) AS content, any_value(s.wording) AS wording,
       avg(f.pred) FILTER (WHERE f.target = 'content') AS pred_content,
       avg(f.pred) FILTER (WHERE f.target = 'wording') AS pred_wording
FROM scored s JOIN fp f USING (student_id) WHERE f.model_id = 1 GROUP BY s.student_id""")


def batched_loss(spark: SparkSession, root: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch-size-weighted mean of per-batch MCRMSE beside the pooled MCRMSE, per model and fold."""
    inp = Inputs(spark, root)
    means = pr.model_means(clean_preds(inp))
    per_student = means.groupBy("student_id", "model_id").agg(
        F.min("fold").alias("fold"),
        *[F.max(F.when(F.col("target") == t, F.col("pred_mean"))).alias(f"p_{t}") for t in pr.TARGETS])
    rows = (per_student.where(F.col("p_content").isNotNull() & F.col("p_wording").isNotNull())
            .join(inp.scored.select("student_id", "content", "wording"), "student_id")
            .select("model_id", "fold", "student_id",
                    F.pow(F.col("p_content") - F.col("content"), 2).alias("ec"),
                    F.pow(F.col("p_wording") - F.col("wording"), 2).alias("ew")))
    placed = with_group_positions(rows, ["model_id", "fold"], [F.col("student_id")], "pos")
    batches = (placed.groupBy("model_id", "fold", F.floor(F.col("pos") / batch_size).alias("batch"))
               .agg(F.count("*").alias("n"), F.sum("ec").alias("sec"), F.sum("ew").alias("sew")))
    loss = (F.sqrt(F.col("sec") / F.col("n")) + F.sqrt(F.col("sew") / F.col("n"))) / 2
    return (batches.groupBy("model_id", "fold").agg(
        F.sum("n").alias("rows"),
        (F.sum(loss * F.col("n")) / F.sum("n")).alias("batched_loss"),
        ((F.sqrt(F.sum("sec") / F.sum("n")) + F.sqrt(F.sum("sew") / F.sum("n"))) / 2).alias("pooled_mcrmse")))


BATCHED_LOSS_SQL = with_current(PRED_SQL + """,
ps AS (SELECT student_id, model_id, min(fold) AS fold,
              avg(pred_mean) FILTER (WHERE target = 'content') AS pc,
              avg(pred_mean) FILTER (WHERE target = 'wording') AS pw
       FROM mm GROUP BY student_id, model_id),
r AS (SELECT ps.*, (pc - s.content) ^ 2 AS ec, (pw - s.wording) ^ 2 AS ew,
             (row_number() OVER (PARTITION BY model_id, fold ORDER BY student_id) - 1) // 32 AS batch
      FROM ps JOIN scored s USING (student_id) WHERE pc IS NOT NULL AND pw IS NOT NULL),
b AS (SELECT model_id, fold, batch, count(*) AS n, sum(ec) AS sec, sum(ew) AS sew FROM r GROUP BY ALL)
SELECT model_id, fold, sum(n) AS rows,
       sum((sqrt(sec / n) + sqrt(sew / n)) / 2 * n) / sum(n) AS batched_loss,
       (sqrt(sum(sec) / sum(n)) + sqrt(sum(sew) / sum(n))) / 2 AS pooled_mcrmse
FROM b GROUP BY model_id, fold""")
