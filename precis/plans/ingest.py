"""Ingest jobs: curated summary and prompt tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.functions.text import code_points, has_text, strip_quotes_trim
from precis.operators.joins import bounded
from precis.operators.summaries import quarantined_summaries
from precis.plans.common import Inputs, with_current
from precis.session import run_path
from precis.sources.sinks import write_parquet
from precis.sources.tables import read_csv_table

SUMMARY_COLUMNS = ["student_id", "prompt_id", "text", "content", "wording", "scored", "submitted_at"]


def summary_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Curated summaries: one usable current row per student.

    Unusable current rows are written to a quarantine table with a reason;
    superseded submissions go to neither.  Both outputs are overwritten, so a
    rerun on the same input gives the same tables.
    """
    inp = Inputs(spark, root)
    write_parquet(quarantined_summaries(inp.current, inp.prompts)
                  .select("student_id", "prompt_id", "text", "submitted_at", "reason"),
                  run_path(spark, root, "summaries_quarantine"))
    return write_parquet(inp.usable.select(*SUMMARY_COLUMNS), run_path(spark, root, "summaries_curated"))


SUMMARY_INGEST_SQL = with_current("""
SELECT student_id, prompt_id, text, content, wording,
       content IS NOT NULL AND wording IS NOT NULL AS scored, submitted_at
FROM usable""")


def summary_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine rows of :func:`summary_ingest`, computed without writing."""
    inp = Inputs(spark, root)
    return (quarantined_summaries(inp.current, inp.prompts)
            .select("student_id", "prompt_id", "text", "submitted_at", "reason"))


def prompt_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Curated prompts: normalised title, missing-question flag and text size."""
    p = Inputs(spark, root).prompts
    out = p.select("prompt_id", "prompt_title",
                   strip_quotes_trim("prompt_title").alias("title_norm"),
                   "prompt_question", "prompt_text",
                   (~F.coalesce(has_text("prompt_question"), F.lit(False))).alias("question_missing"),
                   code_points("prompt_text").alias("text_chars"))
    return write_parquet(out, run_path(spark, root, "prompts_curated"))


PROMPT_INGEST_SQL = r"""
SELECT prompt_id, prompt_title,
       regexp_replace(replace(prompt_title, '"', ''), '^\s+|\s+$', '', 'g') AS title_norm,
       prompt_question, prompt_text,
       prompt_question IS NULL OR NOT regexp_matches(prompt_question, '\S') AS question_missing,
       length(prompt_text) AS text_chars
FROM prompts"""


SUMMARY_QUARANTINE_SQL = with_current(r"""
SELECT student_id, prompt_id, text, submitted_at,
       CASE WHEN text IS NULL OR NOT regexp_matches(text, '\S') THEN 'blank_text' ELSE 'unknown_prompt' END AS reason
FROM cur
WHERE text IS NULL OR NOT regexp_matches(text, '\S') OR prompt_id IS NULL
   OR prompt_id NOT IN (SELECT prompt_id FROM prompts WHERE prompt_id IS NOT NULL)""")


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered summary with its prompt's title and question, from the CSV files in ``folder``.

    Reads summaries_train, summaries_test, prompts_train, prompts_test and
    sample_submission (each ``.csv``) with explicit types, and writes typed
    tables of the summaries, the prompts and the submission template.  Empty
    fields are NULL.  A prompt named in both files counts once, and summaries
    without a known prompt stay.
    """
    def read(name: str, schema: str | None = None) -> DataFrame:
        return read_csv_table(spark, f"{folder.rstrip('/')}/{name}.csv", schema or name)

    summaries = write_parquet(read("summaries_train").withColumn("split", F.lit("train")).unionByName(
        read("summaries_test").withColumn("split", F.lit("test")), allowMissingColumns=True), run_path(spark, folder, "delivered_summaries"))
    both = read("prompts_train", "prompts").unionByName(read("prompts_test", "prompts"))
    rest = [c for c in both.columns if c != "prompt_id"]
    prompts = write_parquet(both.groupBy("prompt_id").agg(F.max(F.struct(*rest)).alias("p")).select("prompt_id", "p.*"),
                            run_path(spark, folder, "delivered_prompts"))
    write_parquet(read("sample_submission"), run_path(spark, folder, "submission_template"))
    names = bounded(prompts.select("prompt_id", "prompt_title", "prompt_question"))
    return summaries.join(names, "prompt_id", "left").select(
        "split", "student_id", "prompt_id", "text", "content", "wording", "prompt_title", "prompt_question")
