"""Training-log jobs: idempotent metric appends, best epochs, running best,
search trials and checkpoint configurations."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precis.operators.trials import next_settings
from precis.plans.common import Inputs
from precis.session import output_path, source_tag

RUN_KEY = ["run_id", "model_id", "fold"]
METRIC_COLUMNS = ["run_id", "model_id", "fold", "epoch", "train_loss", "valid_loss", "content_rmse",
                  "wording_rmse", "logged_at"]


def append_distinct(new_rows: DataFrame, path: str) -> DataFrame:
    """Append the rows of ``new_rows`` not yet stored at ``path``; return the stored table.

    Rows already present (all columns equal, NULL equal to NULL) are skipped,
    so appending the same input again, or resuming after a stop, leaves the
    table unchanged.
    """
    spark = new_rows.sparkSession
    fresh = new_rows.dropDuplicates()
    try:
        stored = spark.read.schema(new_rows.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    if stored is not None:
        cond = [stored[c].eqNullSafe(fresh[c]) for c in fresh.columns]
        fresh = fresh.join(stored, cond, "left_anti")
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(new_rows.schema).parquet(path)


def run_metrics_append(spark: SparkSession, root: str) -> DataFrame:
    """Per-epoch training log appended idempotently to the run-metrics table."""
    rows = Inputs(spark, root).table("run_metrics").select(*METRIC_COLUMNS)
    return append_distinct(rows, output_path(spark, "run_metrics", source_tag(root)))



RUN_METRICS_APPEND_SQL = "SELECT DISTINCT * FROM run_metrics"


def best_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Per run, model and fold: epochs logged and the epoch of least valid loss (lowest on ties)."""
    m = Inputs(spark, root).table("run_metrics").dropDuplicates()
    best = F.min(F.when(F.col("valid_loss").isNotNull(), F.struct("valid_loss", "epoch")))
    return (m.groupBy(*RUN_KEY)
            .agg(F.countDistinct("epoch").alias("epochs"), best.alias("b"))
            .select(*RUN_KEY, "epochs", F.col("b.epoch").alias("best_epoch"), F.col("b.valid_loss").alias("best_valid_loss")))


BEST_EPOCH_SQL = """
WITH m AS (SELECT DISTINCT * FROM run_metrics)
SELECT run_id, model_id, fold, count(DISTINCT epoch) AS epochs,
       arg_min(epoch, (valid_loss, epoch)) FILTER (WHERE valid_loss IS NOT NULL) AS best_epoch,
       min(valid_loss) AS best_valid_loss
FROM m GROUP BY ALL"""


def running_best(spark: SparkSession, root: str) -> DataFrame:
    """Per epoch: best earlier validation loss of the run and fold, and whether it improved.

    One row per epoch is chosen by an aggregate (latest logged_at, then least
    loss); the running minimum is a window over one run and fold's epochs,
    a group bounded by the epoch count.
    """
    m = Inputs(spark, root).table("run_metrics")
    pick = F.max(F.struct("logged_at", (-F.col("valid_loss")).alias("neg"), "valid_loss"))
    per_epoch = (m.groupBy(*RUN_KEY, "epoch").agg(pick.alias("p"))
                 .select(*RUN_KEY, "epoch", F.col("p.valid_loss").alias("valid_loss")))
    w = Window.partitionBy(*RUN_KEY).orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    before = F.min("valid_loss").over(w)
    return (per_epoch.withColumn("best_before", before)
            .withColumn("improved", F.col("valid_loss").isNotNull()
                        & (F.col("best_before").isNull() | (F.col("valid_loss") < F.col("best_before")))))


RUNNING_BEST_SQL = """
WITH m AS (SELECT DISTINCT * FROM run_metrics),
pick AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, model_id, fold, epoch
                        ORDER BY logged_at DESC, valid_loss ASC NULLS LAST) AS rn FROM m) WHERE rn = 1),
b AS (SELECT run_id, model_id, fold, epoch, valid_loss,
             min(valid_loss) OVER (PARTITION BY run_id, model_id, fold ORDER BY epoch
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before FROM pick)
SELECT *, valid_loss IS NOT NULL AND (best_before IS NULL OR valid_loss < best_before) AS improved FROM b"""


def best_trial(spark: SparkSession, root: str) -> DataFrame:
    """Per study: the completed trial of least value (lowest trial_no on ties) and its parameters."""
    t = Inputs(spark, root).table("search_trials").where((F.col("state") == "COMPLETE") & F.col("value").isNotNull())
    params = ["target", "fold", "learning_rate", "max_depth", "lambda_l1", "lambda_l2", "num_leaves"]
    t = t.dropDuplicates(["study_id", "trial_no"])
    best = F.min(F.struct("value", "trial_no", *params))
    return (t.groupBy("study_id").agg(best.alias("b"), F.count("*").alias("trials"))
            .select("study_id", "b.target", "b.fold", "b.trial_no", "b.value", "b.learning_rate", "b.max_depth",
                    "b.lambda_l1", "b.lambda_l2", "b.num_leaves", "trials"))


BEST_TRIAL_SQL = """
WITH t AS (SELECT DISTINCT * FROM search_trials WHERE state = 'COMPLETE' AND value IS NOT NULL)
SELECT study_id, b.target, b.fold, b.trial_no, b.value, b.learning_rate, b.max_depth, b.lambda_l1, b.lambda_l2,
       b.num_leaves, trials FROM (
  SELECT study_id, arg_min(t, (value, trial_no)) AS b, count(*) AS trials FROM t GROUP BY study_id)"""


def parsed_configs(checkpoints: DataFrame) -> DataFrame:
    """Checkpoints with valid_json, best_metric and best_epoch read from config_json.

    The text is parsed as the only element of a JSON array, which also rejects
    text after the object.  A metric counts when it is a JSON number, an epoch
    when it is an integer.
    """
    kind = lambda path: F.schema_of_variant(F.variant_get("_v", path, "variant"))
    c = checkpoints.withColumn("_v", F.try_parse_json(F.concat(F.lit("["), "config_json", F.lit("]"))))
    valid = F.coalesce(kind("$[0]").startswith("OBJECT") & F.variant_get("_v", "$[1]", "variant").isNull(), F.lit(False))
    metric = F.when(valid & kind("$[0].best_metric").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"),
                    F.try_variant_get("_v", "$[0].best_metric", "double"))
    epoch = F.when(valid & (kind("$[0].best_epoch") == "BIGINT"), F.try_variant_get("_v", "$[0].best_epoch", "int"))
    return c.select("checkpoint_path", "run_id", "model_id", "fold", valid.alias("valid_json"),
                    metric.alias("best_metric"), epoch.alias("best_epoch"))


def metric_json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Best metric and epoch of every checkpoint configuration; unreadable ones flagged."""
    return parsed_configs(Inputs(spark, root).table("checkpoints"))


METRIC_JSON_SCAN_SQL = """
WITH c AS (SELECT *, try(json(config_json)) AS j FROM checkpoints),
v AS (SELECT *, j IS NOT NULL AND json_type(j) = 'OBJECT' AS valid_json FROM c)
SELECT checkpoint_path, run_id, model_id, fold, coalesce(valid_json, false) AS valid_json,
       CASE WHEN valid_json AND json_type(j, '$.best_metric') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN (j ->> '$.best_metric')::DOUBLE END AS best_metric,
       CASE WHEN valid_json AND json_type(j, '$.best_epoch') IN ('UBIGINT', 'BIGINT')
            THEN (j ->> '$.best_epoch')::INTEGER END AS best_epoch
FROM v"""


def cv_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean best metric per run, then per model, then over models (model_id NULL)."""
    c = parsed_configs(Inputs(spark, root).table("checkpoints")).where(F.col("best_metric").isNotNull())
    runs = c.groupBy("run_id", "model_id").agg(F.avg("best_metric").alias("run_cv"))
    per_model = runs.groupBy("model_id").agg(F.avg("run_cv").alias("cv_score"), F.count("*").alias("runs"))
    overall = per_model.agg(F.lit(None).cast("int").alias("model_id"), F.avg("cv_score").alias("cv_score"),
                            F.sum("runs").cast("long").alias("runs"))
    return per_model.unionByName(overall)


CV_AVERAGE_SQL = """
WITH c AS (SELECT *, try(json(config_json)) AS j FROM checkpoints),
m AS (SELECT run_id, model_id, (j ->> '$.best_metric')::DOUBLE AS metric FROM c
      WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.best_metric') IN ('DOUBLE', 'UBIGINT', 'BIGINT')),
r AS (SELECT run_id, model_id, avg(metric) AS run_cv FROM m GROUP BY ALL),
pm AS (SELECT model_id, avg(run_cv) AS cv_score, count(*) AS runs FROM r GROUP BY model_id)
SELECT * FROM pm UNION ALL SELECT NULL, avg(cv_score), sum(runs) FROM pm"""


def next_trial_settings(spark: SparkSession, root: str) -> DataFrame:
    """Settings of the next ten trials of every parameter study."""
    return next_settings(Inputs(spark, root).table("search_trials"))
