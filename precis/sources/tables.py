"""Explicit schemas of the raw tables and a typed Parquet reader.

Schemas are never inferred: identifiers such as hex student ids must stay
strings, and a wrong type should fail at the scan, not deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L, TS, B = (T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(),
                     T.TimestampType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "summaries": _schema(("student_id", S), ("prompt_id", S), ("text", S), ("content", D),
                         ("wording", D), ("submitted_at", TS), ("ingested_at", TS)),
    "prompts": _schema(("prompt_id", S), ("prompt_question", S), ("prompt_title", S),
                       ("prompt_text", S)),
    "text_catalog": _schema(("catalog_row", L), ("title", S), ("author", S), ("genre", S),
                            ("grade", S), ("lexile", S), ("description", S), ("path", S),
                            ("date", S), ("intro", S), ("excerpt", S), ("license", S),
                            ("notes", S)),
    "fold_predictions": _schema(("student_id", S), ("model_id", I), ("target", S), ("fold", I),
                                ("pred", D)),
    "epoch_predictions": _schema(("student_id", S), ("model_id", I), ("fold", I), ("epoch", I),
                                 ("target", S), ("pred", D)),
    "run_metrics": _schema(("run_id", S), ("model_id", I), ("fold", I), ("epoch", I),
                           ("train_loss", D), ("valid_loss", D), ("content_rmse", D),
                           ("wording_rmse", D), ("logged_at", TS)),
    "checkpoints": _schema(("checkpoint_path", S), ("run_id", S), ("model_id", I), ("fold", I),
                           ("config_json", S)),
    "search_trials": _schema(("study_id", S), ("target", S), ("fold", I), ("trial_no", I),
                             ("state", S), ("learning_rate", D), ("max_depth", I),
                             ("lambda_l1", D), ("lambda_l2", D), ("num_leaves", I),
                             ("value", D), ("finished_at", TS)),
    "token_states": _schema(("student_id", S), ("pos", I), ("attention", I),
                            ("hidden", T.ArrayType(T.FloatType(), True))),
    "stop_words": _schema(("word", S), ("list_name", S)),
    "word_freq": _schema(("word", S), ("freq", L)),
    "gazetteer": _schema(("phrase", S), ("label", S)),
    "ensemble_weights": _schema(("model_id", I), ("target", S), ("weight", D)),
    # the CSV files in which summaries are delivered
    "summaries_train": _schema(("student_id", S), ("prompt_id", S), ("text", S), ("content", D), ("wording", D)),
    "summaries_test": _schema(("student_id", S), ("prompt_id", S), ("text", S)),
    "sample_submission": _schema(("student_id", S), ("content", D), ("wording", D)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan CSV files of table ``name`` (header row, RFC 4180 quoting) with its declared schema.

    Quoted fields may hold commas, doubled quotes and line breaks, so records
    may span lines (``multiLine``); such files are read whole per file rather
    than split, which keeps every record intact.  Empty fields, quoted or
    not, read as NULL, as CSV readers of data frames commonly do; text that
    must stay distinct from NULL belongs in Parquet.
    Line breaks inside fields stay as they are where records end in LF; in
    files whose records end in CR LF, Spark's parser reads them as LF.
    """
    return (spark.read.schema(SCHEMAS[name]).option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("mode", "FAILFAST").csv(path))
