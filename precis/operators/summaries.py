"""Current and usable summaries.

The raw summary log holds exact repeats and re-submissions.  The *current*
row of a student is the latest by submitted_at, then ingested_at, then the
greatest text (NULL lowest).  It is picked with ``max`` over a struct, an
aggregate that combines map-side, so a student (or any key) holding a large
share of the rows never lands whole on one task.  The result is
hash-partitioned by student_id, which later per-student aggregations reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precis.functions.text import has_text
from precis.operators.joins import bounded


def nan_to_null(c: str) -> F.Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def current_summaries(summaries: DataFrame) -> DataFrame:
    """One row per student_id: its current submission, NaN scores read as NULL.

    Adds ``has_text`` (a non-blank character present) and ``scored`` (both
    scores non-null).
    """
    # student_id is never NULL; saying so up front gives every branch that
    # starts here the same plan, so Spark computes the aggregation once and
    # reuses its shuffle output.
    s = summaries.where(F.col("student_id").isNotNull()).select("student_id", "prompt_id", "text", nan_to_null("content").alias("content"),
                         nan_to_null("wording").alias("wording"), "submitted_at", "ingested_at")
    latest = F.max(F.struct("submitted_at", "ingested_at", "text", "prompt_id", "content", "wording"))
    cur = s.groupBy("student_id").agg(latest.alias("r"))
    return cur.select(
        "student_id", "r.prompt_id", "r.text", "r.content", "r.wording", "r.submitted_at",
        "r.ingested_at",
        has_text("r.text").alias("has_text"),
        (F.col("r.content").isNotNull() & F.col("r.wording").isNotNull()).alias("scored"))


def usable_summaries(current: DataFrame, prompts: DataFrame) -> DataFrame:
    """Current rows with non-blank text whose prompt_id names a prompt."""
    ids = bounded(prompts.select("prompt_id").where(F.col("prompt_id").isNotNull()).distinct())
    return current.where("has_text").join(ids, "prompt_id", "left_semi")


def quarantined_summaries(current: DataFrame, prompts: DataFrame) -> DataFrame:
    """Current rows that are not usable, with reason 'blank_text' or 'unknown_prompt'."""
    ids = bounded(prompts.select("prompt_id").where(F.col("prompt_id").isNotNull()).distinct()
                  .withColumn("_known", F.lit(True)))
    flagged = current.join(ids, "prompt_id", "left")
    reason = (F.when(~F.col("has_text"), F.lit("blank_text"))
              .when(F.col("_known").isNull(), F.lit("unknown_prompt")))
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_known")


def scored_usable(current: DataFrame, prompts: DataFrame) -> DataFrame:
    return usable_summaries(current, prompts).where("scored")


def unscored_usable(current: DataFrame, prompts: DataFrame) -> DataFrame:
    return usable_summaries(current, prompts).where(~F.col("scored"))
