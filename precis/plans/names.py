"""Find names in texts with a tagger that learns from the name list, and tell persons from organisations among authors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precis.functions.text import ngrams, tokens
from precis.models import name_tagger as nt
from precis.operators.joins import bounded
from precis.operators.ordering import with_positions
from precis.plans.common import Inputs
from precis.session import run_path
from precis.sources.sinks import write_parquet

N_FOLDS = 4
#: Number of the tagger that is told all phrases; no fold has it.
FULL = N_FOLDS
CHARACTERS_PER_TASK = 50_000


def name_list(gazetteer: DataFrame) -> DataFrame:
    """Distinct lower-cased phrases with their label (the least of several), fold and tokens."""
    phrases = (gazetteer.groupBy(F.lower("phrase").alias("lower")).agg(F.min("label").alias("label"), F.min("phrase").alias("text")))
    placed = with_positions(phrases, ["lower"]).withColumn("fold", (F.col("pos") % N_FOLDS).cast("int")).drop("pos")
    return placed.withColumn("tokens", tokens("text")).where(F.size("tokens") > 0)


def joined_tokens(words: str) -> F.Column:
    return F.lower(F.concat_ws(" ", words))


def with_names(texts: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """``texts`` (key, text) with their tokens and the listed names that stand in them, as (at, n, label, fold)."""
    texts = texts.withColumn("tokens", tokens("text"))
    longest = names.agg(F.max(F.size("tokens"))).first()[0] or 0
    low = texts.select(key, F.transform("tokens", F.lower).alias("low"))
    listed = bounded(names.select(joined_tokens("tokens").alias("run"), "label", "fold", F.size("tokens").alias("n"))
                     .dropDuplicates(["run"]), rows_of=names)
    if not longest:
        return texts.withColumn("names", F.array().cast("array<struct<at:int,n:int,label:string,fold:int>>"))
    runs = F.flatten(F.array(*[F.transform(ngrams("low", n), lambda run, at: F.struct(at.alias("at"), run.alias("run")))
                               for n in range(1, longest + 1)]))
    found = (low.select(key, F.explode(runs).alias("r")).select(key, "r.*").join(listed, "run")
             .groupBy(key).agg(F.sort_array(F.collect_list(F.struct("at", "n", "label", "fold"))).alias("names")))
    return texts.join(found, key, "left").withColumn("names", F.coalesce("names", F.array()))


def training_texts(texts: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """Texts and, each as a text of its own, the phrases of the list; ``only_told`` is the fold of such a phrase."""
    marked = with_names(texts, names, key).select(F.col(key).cast("string").alias("key"), "tokens", "names", F.lit(None).cast("int").alias("only_told"))
    whole = F.array(F.struct(F.lit(0).alias("at"), F.size("tokens").alias("n"), "label", "fold"))
    alone = names.select(F.col("lower").alias("key"), "tokens", whole.alias("names"), F.col("fold").alias("only_told"))
    return marked.unionByName(alone).repartition(tasks_for(texts), "key").sortWithinPartitions("key")


def tasks_for(texts: DataFrame) -> int:
    """Tasks among which ``texts`` are shared out; a small file of long texts would otherwise be left to one."""
    return 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARACTERS_PER_TASK


def save_tagger(spark: SparkSession, weights: np.ndarray, labels: list[str], path: str) -> None:
    """One row for each feature in use, and the labels in the order of their tags."""
    used = np.flatnonzero(weights.any(axis=1))
    rows = [(int(i), weights[i].tolist(), labels) for i in used]
    write_parquet(spark.createDataFrame(rows, "feature int, weights array<double>, labels array<string>").coalesce(1), path)


def load_tagger(spark: SparkSession, path: str) -> tuple[np.ndarray, list[str]]:
    rows = spark.read.parquet(path).collect()
    labels = list(rows[0]["labels"]) if rows else []
    weights = np.zeros((nt.FEATURES + nt.Tags(labels).count, nt.Tags(labels).count))
    for row in rows:
        weights[row["feature"]] = row["weights"]
    return weights, labels


def author_classes(catalog: DataFrame, weights: np.ndarray, labels: list[str]) -> DataFrame:
    """``catalog_row, author, author_class``: person when the tagger finds a person and no organisation in the name, else organisation.

    Without an author there is no class.
    """
    authors = catalog.select("catalog_row", "author", F.col("author").alias("text"), tokens("author").alias("tokens"))
    found = (nt.find_names(authors.where("author is not null"), "catalog_row", {FULL: weights}, labels)
             .groupBy("catalog_row").agg((F.bool_or(F.col("label") == "PERSON") & ~F.bool_or(F.col("label") == "ORG")).alias("person")))
    named = F.when(F.col("person"), "person").otherwise("organisation")
    return (authors.join(found, "catalog_row", "left")
            .select("catalog_row", "author", F.when(F.col("author").isNotNull(), named).alias("author_class")))


def entity_tagger(spark: SparkSession, root: str) -> DataFrame:
    """Names found in the prompt texts by taggers that were told only the other folds' phrases.

    A last tagger is told all phrases; it is saved, and the class of every
    author in the catalog that follows from it is written beside the result.
    """
    inp = Inputs(spark, root)
    names = write_parquet(name_list(inp.table("gazetteer")), run_path(spark, root, "name_list"))
    labels = sorted(r["label"] for r in names.select("label").distinct().collect())
    texts = inp.prompts.select("prompt_id", F.col("prompt_text").alias("text"))
    examples = write_parquet(training_texts(texts, names, "prompt_id"), run_path(spark, root, "name_examples"))
    weights = nt.train(examples, list(range(N_FOLDS + 1)), labels)
    full = weights.pop(FULL)
    save_tagger(spark, full, labels, run_path(spark, root, "name_tagger"))
    write_parquet(author_classes(inp.table("text_catalog"), full, labels), run_path(spark, root, "author_classes"))
    found = nt.find_names(texts.repartition(tasks_for(texts)).withColumn("tokens", tokens("text")), "prompt_id", weights, labels)
    told = bounded(names.select("lower", F.col("fold").alias("told_fold")), rows_of=names)
    new = found.join(told, (F.lower("phrase") == F.col("lower")) & (F.col("tagger") != F.col("told_fold")), "left_anti")
    return new.select(F.col("tagger").alias("fold"), "prompt_id", "start", "phrase", "label")
