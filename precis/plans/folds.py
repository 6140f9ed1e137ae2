"""Splitting jobs: grouped, stratified and binned folds and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precis.operators import folds
from precis.operators.catalog import prompt_grades
from precis.operators.joins import bounded
from precis.plans.catalog import FIRST_CATALOG_SQL
from precis.plans.common import Inputs, with_current
from precis.session import run_path
from precis.sources.sinks import write_parquet

N_FOLDS = 4


def prompt_folds(inp: Inputs, k: int = N_FOLDS) -> DataFrame:
    """Scored usable summaries with the fold of their prompt (prompts are groups)."""
    return folds.group_kfold(inp.scored, "prompt_id", k)


def train_fold_split(spark: SparkSession, root: str) -> DataFrame:
    """Every scored summary with its prompt-grouped fold; written."""
    out = prompt_folds(Inputs(spark, root)).select("student_id", "prompt_id", "fold")
    return write_parquet(out, run_path(spark, root, "train_folds"))


# Greedy grouped split stated in DuckDB: a recursive walk over the groups in
# (rows desc, key asc) order carrying the four fold loads.
GROUP_FOLDS_SQL = """
gcount AS (SELECT {g} AS g, count(*) AS n FROM {rows} WHERE {g} IS NOT NULL GROUP BY {g}),
gord AS (SELECT g, n, row_number() OVER (ORDER BY n DESC, g) AS i FROM gcount),
walk(i, g, fold, loads) AS (
  SELECT 0, (SELECT g FROM gord WHERE i = 1), NULL::INTEGER, [0, 0, 0, 0]::BIGINT[]
  UNION ALL
  SELECT o.i, o.g, list_position(w.loads, list_min(w.loads)) - 1,
         list_transform(w.loads, lambda l, j: CASE WHEN j = list_position(w.loads, list_min(w.loads)) THEN l + o.n ELSE l END)
  FROM walk w JOIN gord o ON o.i = w.i + 1),
gfold AS (SELECT g, fold::INTEGER AS fold FROM walk WHERE i > 0)
"""

TRAIN_FOLD_SPLIT_SQL = with_current(", " + GROUP_FOLDS_SQL.format(g="prompt_id", rows="scored") + """
SELECT s.student_id, s.prompt_id, f.fold FROM scored s JOIN gfold f ON s.prompt_id = f.g""")


def fold_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct prompts per fold 0..3 of the prompt-grouped split (empty folds as 0)."""
    assigned = prompt_folds(Inputs(spark, root))
    sizes = assigned.groupBy("fold").agg(F.count("*").alias("rows"), F.countDistinct("prompt_id").alias("prompts"))
    all_folds = spark.range(N_FOLDS).select(F.col("id").cast("int").alias("fold"))
    return (all_folds.join(sizes, "fold", "left")
            .select("fold", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("prompts", F.lit(0)).cast("long").alias("prompts")))


FOLD_SIZES_SQL = with_current(", " + GROUP_FOLDS_SQL.format(g="prompt_id", rows="scored") + """,
a AS (SELECT s.student_id, s.prompt_id, f.fold FROM scored s JOIN gfold f ON s.prompt_id = f.g)
SELECT r.fold::INTEGER AS fold, count(a.student_id) AS rows, count(DISTINCT a.prompt_id) AS prompts
FROM range(4) r(fold) LEFT JOIN a ON a.fold = r.fold GROUP BY r.fold""")


def fold_split(spark: SparkSession, root: str, k: int = 0) -> DataFrame:
    """Training and validation roles for held-out fold ``k``."""
    assigned = prompt_folds(Inputs(spark, root))
    return assigned.select("student_id", "fold",
                           F.when(F.col("fold") == k, "valid").otherwise("train").alias("role"))


FOLD_SPLIT_SQL = with_current(", " + GROUP_FOLDS_SQL.format(g="prompt_id", rows="scored") + """
SELECT s.student_id, f.fold, CASE WHEN f.fold = 0 THEN 'valid' ELSE 'train' END AS role
FROM scored s JOIN gfold f ON s.prompt_id = f.g""")


def prompt_fold_map(spark: SparkSession, root: str) -> DataFrame:
    """Every prompt with its fold; NULL for prompts without scored summaries."""
    inp = Inputs(spark, root)
    fmap = folds.group_fold_map(inp.scored, "prompt_id", N_FOLDS)
    return inp.prompts.select("prompt_id").join(fmap, "prompt_id", "left")


PROMPT_FOLD_MAP_SQL = with_current(", " + GROUP_FOLDS_SQL.format(g="prompt_id", rows="scored") + """
SELECT p.prompt_id, f.fold FROM prompts p LEFT JOIN gfold f ON p.prompt_id = f.g""")


def oof_mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Each scored summary predicted by the mean scores of the other folds.

    Per-fold sums and counts (k rows) minus the fold's own give the other
    folds' means, joined back by fold.
    """
    assigned = prompt_folds(Inputs(spark, root))
    per_fold = assigned.groupBy("fold").agg(F.count("*").alias("n"), F.sum("content").alias("sc"),
                                            F.sum("wording").alias("sw"))
    tot = Window.partitionBy()
    # k rows only: the window over the whole per-fold table is bounded by k
    others = per_fold.select(
        "fold",
        (F.sum("n").over(tot) - F.col("n")).alias("on"),
        (F.sum("sc").over(tot) - F.col("sc")).alias("osc"),
        (F.sum("sw").over(tot) - F.col("sw")).alias("osw"))
    base = others.select("fold",
                         F.when(F.col("on") > 0, F.col("osc") / F.col("on")).alias("base_content"),
                         F.when(F.col("on") > 0, F.col("osw") / F.col("on")).alias("base_wording"))
    return assigned.join(F.broadcast(base), "fold").select("student_id", "fold", "base_content", "base_wording")


OOF_MEAN_BASELINE_SQL = with_current(", " + GROUP_FOLDS_SQL.format(g="prompt_id", rows="scored") + """,
a AS (SELECT s.student_id, s.content, s.wording, f.fold FROM scored s JOIN gfold f ON s.prompt_id = f.g)
SELECT a.student_id, a.fold,
       (SELECT avg(b.content) FROM a b WHERE b.fold <> a.fold) AS base_content,
       (SELECT avg(b.wording) FROM a b WHERE b.fold <> a.fold) AS base_wording
FROM a""")


def graded_scored(inp: Inputs) -> DataFrame:
    grades = bounded(prompt_grades(inp.prompts, inp.table("text_catalog")), rows_of=inp.prompts)
    return inp.scored.join(grades, "prompt_id")


def group_kfold_grade(spark: SparkSession, root: str) -> DataFrame:
    """Scored summaries in four folds grouped by their prompt's grade."""
    rows = graded_scored(Inputs(spark, root))
    return folds.group_kfold(rows, "grade", N_FOLDS).select("student_id", "grade", "fold")


GROUP_KFOLD_GRADE_SQL = with_current(", " + FIRST_CATALOG_SQL + """,
graded AS (SELECT s.student_id, g.grade FROM scored s JOIN prompt_grade g USING (prompt_id)), """
                                     + GROUP_FOLDS_SQL.format(g="grade", rows="graded") + """
SELECT s.student_id, s.grade, f.fold FROM graded s JOIN gfold f ON s.grade = f.g""")


def grade_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Scored summaries per prompt grade, most frequent first, with rank."""
    counts = graded_scored(Inputs(spark, root)).groupBy("grade").agg(F.count("*").alias("count"))
    # one row per distinct grade: ranking the aggregated table whole is bounded by the grades
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("grade"))).cast("int")
    return counts.select("grade", "count", rank.alias("rank"))


GRADE_VALUE_COUNTS_SQL = with_current(", " + FIRST_CATALOG_SQL + """
SELECT g.grade, count(*) AS count, (row_number() OVER (ORDER BY count(*) DESC, g.grade))::INTEGER AS rank
FROM scored s JOIN prompt_grade g USING (prompt_id) GROUP BY g.grade""")


def stratified_kfold(spark: SparkSession, root: str, k: int = N_FOLDS, seed: int = 42) -> DataFrame:
    """Scored summaries in k seeded folds stratified by prompt."""
    rows = Inputs(spark, root).scored.select("student_id", "prompt_id")
    return folds.stratified_kfold(rows, "prompt_id", "student_id", k, seed).select("student_id", "prompt_id", "fold")


def binned_stratified_kfold(spark: SparkSession, root: str, k: int = 5, seed: int = 0,
                            bins: int = 10) -> DataFrame:
    """Content score in ten equal-width bins; five seeded folds stratified by bin."""
    rows = Inputs(spark, root).scored.select("student_id", "content")
    binned = folds.equal_width_bin(rows, "content", bins, "content_bin")
    return (folds.stratified_kfold(binned, "content_bin", "student_id", k, seed)
            .select("student_id", "content", "content_bin", "fold"))


BINNED_CONTENT_SQL = with_current("""
SELECT student_id, content,
       CASE WHEN max(content) OVER () = min(content) OVER () THEN 0
            ELSE greatest(ceil((content - min(content) OVER ()) / (max(content) OVER () - min(content) OVER ()) * 10) - 1, 0)
       END::INTEGER AS content_bin
FROM scored""")
