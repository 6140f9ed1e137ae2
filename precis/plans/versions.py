"""Versions of the curated summary table, one for each month in which summaries arrived.

A version is written to a folder of its own and only then entered in the list
of versions, so readers find complete versions only, and a run that breaks off
leaves the earlier ones as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precis.operators.joins import bounded
from precis.operators.summaries import current_summaries
from precis.plans.common import Inputs, with_current
from precis.session import output_path, run_path, source_tag
from precis.sources.sinks import write_parquet

LISTED = "month string, path string, published_at timestamp"


def list_path(spark: SparkSession, root: str) -> str:
    return output_path(spark, "summary_version_list", source_tag(root))


def publish(state: DataFrame, prompts: DataFrame, root: str, month: str) -> tuple[DataFrame, DataFrame]:
    """Write the current summaries ``state``, the usable ones in a folder of their own, and list that as the version of ``month``.

    Returns the whole state and the version, as stored.
    """
    spark = state.sparkSession
    known = bounded(prompts.select("prompt_id").where("prompt_id is not null").distinct().withColumn("_known", F.lit(True)))
    usable = (F.col("has_text") & F.col("_known").isNotNull()).cast("int")
    whole = run_path(spark, root, f"summary_versions/month={month}")
    kept = write_parquet(state.join(known, "prompt_id", "left").withColumn("usable", usable).drop("_known"), whole, ["usable"])
    path = f"{whole}/usable=1"
    if kept.where("usable = 1").isEmpty():
        write_parquet(kept.drop("usable").limit(0), path)
    stored = spark.read.parquet(path)
    entry = spark.range(1).select(F.lit(month).alias("month"), F.lit(path).alias("path"), F.current_timestamp().alias("published_at"))
    entry.write.mode("append").parquet(list_path(spark, root))
    return kept, stored


def listed_versions(spark: SparkSession, root: str) -> DataFrame:
    """All published versions; ``place`` counts those of a month from the newest, which is 1."""
    place = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("published_at"), "path"))
    return spark.read.schema(LISTED).parquet(list_path(spark, root)).withColumn("place", place)


def read_version(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """The usable summaries as known at the end of ``month``, or of the last month published."""
    found = listed_versions(spark, root).where("place = 1")
    entry = (found.where(F.col("month") == month) if month else found.orderBy(F.desc("month"))).first()
    if entry is None:
        raise LookupError(f"no version {month or ''} of the summaries below {root}")
    return spark.read.parquet(entry["path"])


def expired_versions(spark: SparkSession, root: str, keep_from: str) -> DataFrame:
    """Folders that nobody needs to read any more and that may be deleted: of months before ``keep_from``, or replaced by a later run."""
    return listed_versions(spark, root).where((F.col("month") < keep_from) | (F.col("place") > 1)).select("month", "path")


def summary_versions(spark: SparkSession, root: str) -> DataFrame:
    """Publish a version for each month and report its size and what changed since the one before.

    A month's state follows from that of the month before and the rows that have arrived since.
    Versions are compared by the SHA-256 of their texts, so the texts stay where they are.
    """
    inp = Inputs(spark, root)
    rows = inp.table("summaries").withColumn("month", F.date_format(F.to_utc_timestamp("ingested_at", F.current_timezone()), "yyyy-MM"))
    columns = [c for c in inp.table("summaries").columns]
    state = before = None
    changes = []
    for month in [r["month"] for r in rows.select("month").distinct().orderBy("month").collect()]:
        new = rows.where(F.col("month") == month).select(*columns)
        state, version = publish(current_summaries(new if state is None else state.select(*columns).unionByName(new)), inp.prompts, root, month)
        compared = F.struct("prompt_id", F.unhex(F.sha2("text", 256)).alias("text"), "content", "wording")
        old = (version.limit(0) if before is None else before).select("student_id", compared.alias("old"))
        both = version.select("student_id", "scored", compared.alias("new")).join(old, "student_id", "full")
        changes.append(both.agg(
            F.lit(month).alias("month"), F.count("new").alias("rows"), F.count_if("scored").alias("scored"),
            F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("new").isNull()).alias("removed"),
            F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed")))
        before = version
    report = spark.createDataFrame([], "month string, rows long, scored long, added long, removed long, changed long")
    for change in changes:
        report = report.unionByName(change)
    return report


SUMMARY_VERSIONS_SQL = with_current(r""",
mo AS (SELECT month, lag(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT strftime(ingested_at, '%Y-%m') AS month FROM s0)),
st AS (SELECT mo.month, s0.*, row_number() OVER (PARTITION BY mo.month, student_id ORDER BY submitted_at DESC, ingested_at DESC,
              text DESC NULLS LAST, prompt_id DESC NULLS LAST, content DESC NULLS LAST, wording DESC NULLS LAST) AS rn
       FROM mo JOIN s0 ON strftime(ingested_at, '%Y-%m') <= mo.month),
v AS (SELECT * FROM st WHERE rn = 1 AND text IS NOT NULL AND regexp_matches(text, '\S') AND prompt_id IN (SELECT prompt_id FROM prompts)),
o AS (SELECT mo.month, v.* EXCLUDE (month) FROM v JOIN mo ON v.month = mo.before)
SELECT coalesce(v.month, o.month) AS month, count(v.student_id) AS rows,
       count(*) FILTER (WHERE v.content IS NOT NULL AND v.wording IS NOT NULL) AS scored,
       count(*) FILTER (WHERE o.student_id IS NULL) AS added, count(*) FILTER (WHERE v.student_id IS NULL) AS removed,
       count(*) FILTER (WHERE v.student_id IS NOT NULL AND o.student_id IS NOT NULL AND (v.prompt_id, v.text, v.content, v.wording)
                        IS DISTINCT FROM (o.prompt_id, o.text, o.content, o.wording)) AS changed
FROM v FULL JOIN o ON v.month = o.month AND v.student_id = o.student_id GROUP BY 1""")
