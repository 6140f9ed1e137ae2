"""Streaming upsert of current summaries and daily per-prompt submission counts.

Both jobs read the summary log as a file stream and go on after a restart with
the files not yet read.  No row is ever too late to count, and copies that
arrive in different batches count once.

The upsert merges each micro-batch into a table that is split by student, and
rewrites only the splits with new rows.  What a batch writes counts from the
moment it is entered in the list of merges, and every batch builds on the
entries before its own, so a batch repeated after a failure changes nothing.
The daily counts are taken over the stored distinct rows of all batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.functions.times import utc_day
from precis.session import output_path, source_tag
from precis.sources.tables import SCHEMAS

#: Matches the table as one file and as a folder of part files.  The brackets make it a pattern, which a
#: file stream resolves itself; it takes a plain path for a folder.
TABLE = "summaries.parque[t]"


#: Splits of the keyed table.  A batch rewrites a split as soon as one of its students has a new row.
SPLITS = 64
MERGES = "batch_id long, split int, path string"
LATEST = ["submitted_at", "ingested_at", "text", "prompt_id", "content", "wording"]


def stream_batches(spark: SparkSession, folder: str, files: str, checkpoint: str, store: Callable[[DataFrame, int], None],
                   max_files_per_trigger: int | None = None) -> None:
    """Pass the new ``files`` of ``folder`` to ``store``, batch by batch, until all are read."""
    reader = spark.readStream.schema(SCHEMAS["summaries"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    (reader.parquet(f"{folder.rstrip('/')}/{files}").writeStream.foreachBatch(store)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def arrived_rows(spark: SparkSession, folder: str, target: str, checkpoint: str, files: str = TABLE,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the new ``files`` of ``folder`` into ``target``; return the distinct rows that ever arrived."""
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates().write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    stream_batches(spark, folder, files, checkpoint, store, max_files_per_trigger)
    return spark.read.schema(SCHEMAS["summaries"]).parquet(target).drop("batch_id").dropDuplicates()


def merges(spark: SparkSession, target: str, before: int | None = None) -> list[tuple[int, int, str]]:
    """(batch, split, folder) of the merges into ``target``, oldest first; only of batches before ``before`` if given."""
    try:
        found = spark.read.schema(MERGES).parquet(f"{target}/merges").distinct().collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    once = {(r["batch_id"], r["split"]): r["path"] for r in sorted(found, reverse=True)}  # a repeated batch has two equal merges
    return [(*key, path) for key, path in sorted(once.items()) if before is None or key[0] < before]


def read_splits(spark: SparkSession, part: str, entries: list[tuple[int, int, str]], schema: str) -> DataFrame:
    paths = [f"{path}/{part}/split={split}" for _, split, path in entries]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def newest(entries: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The last merge of each split."""
    return list({split: (batch, split, path) for batch, split, path in entries}.values())


STATE = ("student_id string, submitted_at timestamp, ingested_at timestamp, text string, prompt_id string, content double, "
         "wording double, revisions long")


def row_digest(columns: list[str]) -> F.Column:
    """128 bits and more of all values of a row, so that copies are known by it; times count to the microsecond."""
    exact = [F.unix_micros(c).alias(c) if c.endswith("_at") else F.col(c) for c in columns]
    return F.unhex(F.sha2(F.to_json(F.struct(*exact)), 256))


def merge_batch(batch: DataFrame, batch_id: int, target: str, splits: int = SPLITS) -> None:
    """Merge the rows of one micro-batch into the keyed table below ``target``."""
    spark, path = batch.sparkSession, f"{target}/batch={batch_id}-{uuid.uuid4().hex}"
    rows = (batch.withColumn("digest", row_digest(batch.columns)).dropDuplicates(["digest"])
            .withColumn("split", F.pmod(F.xxhash64("student_id"), F.lit(splits)).cast("int")))
    earlier = merges(spark, target, batch_id)
    arriving = {r["split"] for r in rows.select("split").distinct().collect()}
    known = read_splits(spark, "rows", [e for e in earlier if e[1] in arriving], "digest binary")
    (rows.join(known, "digest", "left_anti").hint("rebalance", "split")
     .write.partitionBy("split").parquet(f"{path}/rows"))
    new = spark.read.schema(f"{STATE}, split int").parquet(f"{path}/rows").withColumn("revisions", F.lit(1).cast("long"))
    touched = {r["split"] for r in new.select("split").distinct().collect()}
    if not touched:
        return
    stored = read_splits(spark, "students", [e for e in newest(earlier) if e[1] in touched], STATE)
    merged = (new.drop("split").unionByName(stored).groupBy("student_id")
              .agg(F.max(F.struct(*LATEST)).alias("r"), F.sum("revisions").alias("revisions"))
              .select("student_id", "r.*", "revisions")
              .withColumn("split", F.pmod(F.xxhash64("student_id"), F.lit(splits)).cast("int")))
    merged.hint("rebalance", "split").write.partitionBy("split").parquet(f"{path}/students")
    entries = spark.createDataFrame([(batch_id, s, path) for s in sorted(touched)], MERGES)
    entries.coalesce(1).write.mode("append").parquet(f"{target}/merges")


def upserted_students(spark: SparkSession, folder: str, target: str, checkpoint: str, files: str = TABLE,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the new ``files`` of ``folder`` into the keyed table below ``target`` and return it."""
    stream_batches(spark, folder, files, checkpoint, lambda batch, batch_id: merge_batch(batch, batch_id, target), max_files_per_trigger)
    return (read_splits(spark, "students", newest(merges(spark, target)), STATE)
            .select("student_id", "prompt_id", "text", "content", "wording", "submitted_at", "revisions"))


def daily_counts(rows: DataFrame, late_hours: int = 24) -> DataFrame:
    """Submissions, students and late rows per prompt and UTC day of submitted_at."""
    late = (F.unix_micros("ingested_at") - F.unix_micros("submitted_at")) > late_hours * 3600 * 1_000_000
    per_student = (rows.where(F.col("prompt_id").isNotNull())
                   .groupBy("prompt_id", utc_day("submitted_at").alias("day"), "student_id")
                   .agg(F.count("*").alias("rows"), F.count(F.when(late, 1)).alias("late")))
    return per_student.groupBy("prompt_id", "day").agg(
        F.sum("rows").alias("submissions"), F.count("*").alias("students"), F.sum("late").alias("late"))


def stream_paths(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    """Folders of the stored rows and of the progress of one job on one input."""
    return tuple(output_path(spark, "streams", name, source_tag(root), part) for part in ("rows", "progress"))


def summary_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Keyed table of each student's latest submission, kept current by a restartable stream."""
    return upserted_students(spark, root, *stream_paths(spark, "latest_submissions", root))


def prompt_daily_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Submissions, students and late rows per prompt and UTC day, from the summary stream."""
    return daily_counts(arrived_rows(spark, root, *stream_paths(spark, "daily", root)))


SUMMARY_STREAM_UPSERT_SQL = """
WITH s AS (SELECT DISTINCT * FROM summaries),
r AS (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC, ingested_at DESC,
             text DESC NULLS LAST, prompt_id DESC NULLS LAST, content DESC NULLS LAST, wording DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY student_id) AS revisions FROM s)
SELECT student_id, prompt_id, text, content, wording, submitted_at, revisions FROM r WHERE rn = 1"""

PROMPT_DAILY_SUBMISSIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM summaries WHERE prompt_id IS NOT NULL)
SELECT prompt_id, (submitted_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS submissions,
       count(DISTINCT student_id) AS students,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(submitted_at) > 86400000000) AS late
FROM s GROUP BY ALL"""
