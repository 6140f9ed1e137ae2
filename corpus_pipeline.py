"""The corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame that
is stored before the next stage reads it.  All stages but the last return the
columns of ``documents``.

1. Rules reject junk documents, and hosts that hold little else.
2. Passages that earlier documents already hold are cut out; a document that
   loses all its lines that way goes.
3. One document of each group of near-duplicates stays; texts count as such from
   SIMILAR_PERCENT common five-word shingles on.
4. Documents that hold benchmark items go.
5. What is left is encoded into pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from precis.llm import benchmark_overlap, line_dedup, near_duplicates, piece_lattice, quality_rules
from precis.llm.frames import free_name, read_rows, stored

SIMILAR_PERCENT = 80


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality_rules.passing_documents(docs)


def new_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    removed = free_name(docs, "removed")
    cut = line_dedup.without_repeated_lines(docs, removed)
    return cut.where(f"{removed} = 0 or text rlike '\\\\S'").drop(removed)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs, SIMILAR_PERCENT)


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return benchmark_overlap.without_leaks(docs, read_rows(spark, root, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return piece_lattice.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", good_documents),
    ("line_dedup", new_passages),
    ("near_duplicates", one_of_each),
    ("benchmark_overlap", unseen_by_benchmark),
    ("piece_encoding", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``, storing the result of each."""
    docs = read_rows(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"stage-{name}")
    return docs
